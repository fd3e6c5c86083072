"""DuckDB reference queries that the tests compare job results against.

Each query is stored as ``sql/<job>.sql`` next to the job's module and reads the datasets as views.
It may use the CTEs in ``plans/sql/common.sql``, and the ``$states``, ``$measures`` and ``$columns``
placeholders for the table's column lists.
"""

from importlib.resources import files
from string import Template

from clareira.layout import AMAZON

_SQL_PACKAGES = ("clareira.plans", "clareira.streaming")


def get_job_queries() -> dict[str, str]:
    """Return a self-contained ``SELECT`` for each job with a SQL equivalent, keyed by job name."""
    column_lists = {
        name: ", ".join(getattr(AMAZON, name))
        for name in ("states", "measures", "columns")
    }
    queries = {
        file.name.removesuffix(".sql"): Template(file.read_text("utf-8"))
        .substitute(column_lists)
        .strip()
        for package in _SQL_PACKAGES
        for file in files(package).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }
    common_ctes = queries.pop("common")
    return {
        name: f"{common_ctes}\nSELECT * FROM (\n{queries[name]}\n)"
        for name in sorted(queries)
    }

"""Test keyed tables in a catalog with ``MERGE`` support. Spark plans and runs the real statement."""

import shutil
import subprocess
import uuid
from pathlib import Path

import pyspark
import pytest

from clareira import Workspace
from clareira.jobs import discover_jobs
from clareira.sources.keyed_tables import CatalogTable, ChangeCounts
from tests.helpers import assert_same_rows, run_reference_sql, rows_of

SCHEMA = "id string, cell string"

pytestmark = pytest.mark.skipif(
    not shutil.which("javac"), reason="the test catalog needs a JDK"
)


@pytest.fixture(scope="module", autouse=True)
def lake(spark):
    jars_dir = Path(pyspark.__file__).with_name("jars")
    classpath_key = "spark.driver.extraClassPath"
    source = Path(__file__).with_name("MemoryCatalog.java")
    options = [
        "-proc:none",
        "-cp",
        f"{jars_dir}/*",
        "-d",
        spark.conf.get(classpath_key),
    ]
    subprocess.run(["javac", *options, source], check=True)
    spark.conf.set("spark.sql.catalog.lake", "MemoryCatalog")


@pytest.fixture
def name():
    return f"lake.forest.areas_{uuid.uuid4().hex}"


def get_merge_count(spark, table_name):
    return int(dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())["merges"])


def test_merge_skips_unchanged_rows_and_replay_is_noop(spark, name):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), SCHEMA)

    table = CatalogTable(spark, name, SCHEMA, ["id"])
    table.seed(make_df(("a", "1"), ("b", "2"), (None, "3"), ("d", None)))
    upserts_df = make_df((None, "4"), ("c", "5"), ("d", None))
    assert table.merge(
        upserts_df, make_df(("b", ""), ("c", ""), ("x", "")), "one"
    ) == ChangeCounts(1, 1, 1)
    reopened = CatalogTable(spark, name, SCHEMA, ["id"])
    reopened.seed(make_df(("b", "2")))
    assert (
        reopened.delete(upserts_df, "one")
        == reopened.upsert(upserts_df)
        == ChangeCounts()
    )
    assert rows_of(spark.table(name)) == [
        ("a", "1"),
        ("c", "5"),
        ("d", None),
        (None, "4"),
    ]
    assert get_merge_count(spark, name) == 2


@pytest.mark.parametrize(
    "job", ["audit_and_purge", "refresh_state_totals", "stream_upsert"]
)
def test_job_results_match_parquet_backend(spark, folders, tmp_path, name, job):
    result_df = discover_jobs()[job](
        spark, folders["awkward"], Workspace(spark, tmp_path, store_name=name)
    )
    assert_same_rows(
        rows_of(result_df), run_reference_sql(job, folders["awkward"]).rows
    )
    assert get_merge_count(spark, name) == 2

"""Helpers for building test inputs and comparing results."""

import math
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from clareira import Workspace
from clareira.duckdb_sql import get_job_queries
from clareira.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]

    @classmethod
    def of(cls, frame: DataFrame) -> "Result":
        table = frame.toArrow()
        return cls(
            table.column_names, list(zip(*[col.to_pylist() for col in table.columns]))
        )

    @property
    def records(self) -> list[dict]:
        return [dict(zip(self.columns, row)) for row in self.rows]


class FailingWorkspace(Workspace):
    """A workspace that injects a failure into one table write to simulate a mid-job crash."""

    writes, failing_write = 0, 2

    def keyed_table(self, *args):
        return self._watch(super().keyed_table(*args), "merge")

    def append_table(self, *args):
        return self._watch(super().append_table(*args), "append")

    def offset_log(self, *args):
        return self._watch(super().offset_log(*args), "append")

    def _watch(self, table, method_name):
        original_write = getattr(table, method_name)

        def write_or_fail(*args, **kwargs):
            self.writes += 1
            if self.writes == self.failing_write:
                raise RuntimeError("a crash made up for the test")
            return original_write(*args, **kwargs)

        setattr(table, method_name, write_or_fail)
        return table


def rows_of(frame: DataFrame) -> list[tuple]:
    return sort_rows(Result.of(frame).rows)


def evaluate_column_function(
    spark: SparkSession, function, texts: list[str | None]
) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = spark.createDataFrame(pa.table({"cell": pa.array(texts, pa.string())}))
    return [row[0] for row in Result.of(df.select(function(df["cell"]))).rows]


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([cell for cell in row if not isinstance(cell, float)]),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_cells_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _cells_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted and type(got) is type(wanted)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.replace("`", "").split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_datasets(
    folder: Path, datasets: dict[str, list[tuple]], part: int = 0
) -> str:
    """Write one Parquet part file per dataset; those missing from ``datasets`` get an empty one."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        path = folder / f"{name}.parquet" / f"part-{part}.parquet"
        pq.write_table(to_arrow_table(name, datasets.get(name, [])), path)
    return str(folder)


def read_records(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> Result:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        cursor = conn.execute(statement)
        return Result([column[0] for column in cursor.description], cursor.fetchall())


def run_reference_sql(job: str, folder: str) -> Result:
    return run_sql(folder, get_job_queries()[job])

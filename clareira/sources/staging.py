"""Readers for the relational staging table that holds scraped rows before Spark ingests them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clareira.sources.datasets import SCHEMAS


@dataclass(frozen=True)
class StagingFiles:
    """An export of the staging table, in any file format that Spark reads."""

    path: str
    file_format: str = "parquet"
    schema: str = SCHEMAS["staged_rows"]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).format(self.file_format).load(self.path)

    def count(self, spark: SparkSession) -> int:
        return self.read(spark).count()


@dataclass(frozen=True)
class StagingDatabase:
    """The staging table, read over JDBC with roughly ``readers`` parallel connections.

    The read is partitioned by time, because one source may account for a large share of the rows.
    A skewed time slice, such as a bulk load with one timestamp, is split further by the SQL integer
    expression ``spread_by``. ``properties`` takes the JDBC options, such as the user and password.
    """

    url: str
    table: str
    readers: int = 16
    time_column: str = "scraped_at"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    spread_by: str = "source_id + row_no"

    def read(self, spark: SparkSession) -> DataFrame:
        bounds_sql = (
            f"MIN({self.time_column}) AS earliest, MAX({self.time_column}) AS latest"
        )
        bounds_df = self._ask(spark, bounds_sql)
        string_bounds_df = bounds_df.select(
            *[col(name).cast("string") for name in bounds_df.columns]
        )
        slices = build_time_predicates(
            self.time_column, *string_bounds_df.first(), self.readers
        )
        row_counts = self._ask(spark, build_slice_counts_sql(slices)).first()
        predicates = split_skewed_slices(
            slices, list(map(int, row_counts)), self.spread_by, self.readers
        )
        return spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self._options
        )

    def count(self, spark: SparkSession) -> int:
        return int(self._ask(spark, "COUNT(*) AS row_count").first()[0])

    def _ask(self, spark: SparkSession, aggregates: str) -> DataFrame:
        query = f"(SELECT {aggregates} FROM {self.table}) summary"
        return spark.read.jdbc(self.url, query, properties=self._options)

    @property
    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}


StagingSource = StagingFiles | StagingDatabase


def build_time_predicates(
    column: str, earliest: str | None, latest: str | None, num_slices: int
) -> list[str]:
    """Build up to ``num_slices`` SQL predicates such that every row matches exactly one.

    The bounds only determine the split points: the first and last slices are open-ended, and the
    first also includes nulls.
    """
    if num_slices < 2 or earliest is None or earliest == latest:
        return ["1 = 1"]
    start = datetime.fromisoformat(earliest)
    end = datetime.fromisoformat(latest)
    split_points = sorted(
        {start + (end - start) * step / num_slices for step in range(1, num_slices)}
    )
    boundaries = [
        f"TIMESTAMP '{timestamp.isoformat(' ')}'" for timestamp in split_points
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *[
            f"{column} >= {low} AND {column} < {high}"
            for low, high in zip(boundaries, boundaries[1:])
        ],
        f"{column} >= {boundaries[-1]}",
    ]


def build_slice_counts_sql(slices: Sequence[str]) -> str:
    """Build the SQL aggregates that count the rows of every slice in a single pass."""
    counts = (
        f"COUNT(CASE WHEN {predicate} THEN 1 END) AS size_{i}"
        for i, predicate in enumerate(slices)
    )
    return ", ".join(counts)


def split_skewed_slices(
    slices: Sequence[str], row_counts: Sequence[int], spread_by: str, num_readers: int
) -> list[str]:
    """Split each slice large enough for several readers into buckets, by ``spread_by`` modulo N.

    Every row still matches exactly one predicate, even if ``spread_by`` is null or negative, or the
    table has grown since it was counted.
    """
    total_rows = max(sum(row_counts), 1)
    predicates = []
    for predicate, row_count in zip(slices, row_counts):
        num_buckets = round(row_count * num_readers / total_rows)
        bucket_expr = f"ABS(MOD(COALESCE({spread_by}, 0), {num_buckets}))"
        bucket_predicates = [
            f"({predicate}) AND {bucket_expr} = {bucket}"
            for bucket in range(num_buckets)
        ]
        predicates += bucket_predicates if num_buckets > 1 else [predicate]
    return predicates

"""Catalog tables on plain Parquet that support appends, upserts and deletes.

Parquet has no ``MERGE`` or ``DELETE``, so each write goes to a new folder that becomes visible once
it is committed. Files are never overwritten or removed, so a failed job leaves the table unchanged
and a DataFrame read earlier stays valid. Each table must have only one writer at a time.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, pmod
from pyspark.sql.types import StructType

from clareira.execution import cached
from clareira.operators.keyed import (
    ACTION_COLUMN,
    IS_UPSERT_COLUMN,
    filter_new_keys,
    drop_noop_changes,
    null_safe_anti_join,
)
from clareira.sources.catalog import (
    to_nullable_schema,
    conform_to_schema,
    sql_name,
    sql_string_literal,
)
from clareira.sources.folders import (
    as_glob,
    glob_paths,
    make_folder,
    create_marker_file,
)
from clareira.sources.keyed_tables import ChangeCounts, KeyedTable

COMMIT_COLUMN = "commit_no"
BUCKET_COLUMN = "bucket_no"
BUCKETS_SETTING = "spark.clareira.table.buckets"

_MIN_BUCKETS = 8
_MIN_ROWS_PER_BUCKET = 4_096
_PARTITIONS_PER_STATEMENT = 500

log = logging.getLogger(__name__)


class Commit(NamedTuple):
    number: int
    tag: str

    @property
    def folder_name(self) -> str:
        return f"{self.number:08d}-{self.tag}" if self.tag else f"{self.number:08d}"

    @classmethod
    def from_folder_name(cls, name: str) -> "Commit":
        number, _, tag = name.partition("-")
        return cls(int(number), tag)


class _BaseTable:
    """A catalog table with one folder of partitions per commit, created if it does not exist.

    A write may carry an idempotency tag, such as a micro-batch id; each tag is written only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType | str,
        *parts: str,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = to_nullable_schema(schema)
        self._table, self._parts = sql_name(name), parts
        make_folder(spark, folder)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({' int, '.join([COMMIT_COLUMN, *parts])} int) LOCATION {sql_string_literal(folder)}"
        )
        # The folders are the source of truth: the catalog may be new or missing the last commit.
        started_commits = [
            Commit.from_folder_name(p[-1]) for p in glob_paths(spark, folder, "[0-9]*")
        ]
        success_markers = glob_paths(spark, folder, "[0-9]*/_SUCCESS")
        self.commits = sorted(
            Commit.from_folder_name(path[-2]) for path in success_markers
        )
        self._last_number = max(
            (commit.number for commit in started_commits), default=0
        )

    @property
    def version(self) -> int:
        """The number of the latest successful commit, or 0 if there is none."""
        return self.commits[-1].number if self.commits else 0

    def find(self, tag: str) -> Commit | None:
        return next(
            (commit for commit in reversed(self.commits) if tag and commit.tag == tag),
            None,
        )

    def _folder_of(self, commit: Commit) -> str:
        return f"{self.folder}/{commit.folder_name}"

    def _write(self, df: DataFrame | None, tag: str, *subfolders: str) -> Commit:
        self._last_number += 1
        commit = Commit(self._last_number, tag)
        path = self._folder_of(commit)
        make_folder(self.spark, path, *subfolders)
        if df is None:
            create_marker_file(self.spark, f"{path}/_SUCCESS")
        else:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(path, mode="append", partitionBy=list(self._parts) or None)
        self.commits.append(commit)
        log.info("added write %s to %s", commit.folder_name, self._table)
        return commit

    def _register(self, partitions: Sequence[tuple[Commit, Sequence[str]]]) -> None:
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            clauses = (
                f"PARTITION ({', '.join([f'{COMMIT_COLUMN}={commit.number}', *spec])}) "
                f"LOCATION {sql_string_literal('/'.join([self._folder_of(commit), *spec]))}"
                for commit, spec in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )


class AppendTable(_BaseTable):
    """An append-only table, partitioned by commit and then by the integer columns ``parts``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType | str,
        *parts: str,
    ):
        super().__init__(spark, name, folder, schema, *parts)
        self.name = name
        self._show(self.commits)

    def read(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Read commits ``first`` through ``last``, by default all that currently exist."""
        in_range = col(COMMIT_COLUMN).between(
            first, self.version if last is None else last
        )
        return self.spark.table(self._table).filter(in_range).drop(COMMIT_COLUMN)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df`` unless ``tag`` is already committed, and return that commit's rows."""
        commit = self.find(tag)
        if commit is None:
            commit = self._write(conform_to_schema(df, self.schema, *self._parts), tag)
            self._show([commit])
        return self.read(commit.number, commit.number)

    def append_new(self, df: DataFrame, key: Sequence[str], tag: str = "") -> DataFrame:
        """Deduplicate ``df``, then append and return the rows whose key is not in the table.

        Rows with the same key must be exact duplicates. The first key column should increase over
        time, because only the files that overlap its range are read.
        """
        deduplicated_df = df.distinct()
        return self.append(
            deduplicated_df if self.find(tag) else self.lacking(deduplicated_df, key),
            tag,
        )

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return filter_new_keys(df, self.read(), key) if self.commits else df

    def _show(self, commits: Sequence[Commit]) -> None:
        def list_partitions(commit: Commit) -> list[list[str]]:
            pattern = "/".join(f"{name}=*" for name in self._parts)
            depth = len(self._parts)
            paths = (
                glob_paths(self.spark, self._folder_of(commit), pattern)
                if depth
                else [[]]
            )
            return [path[-depth:] for path in paths]

        self._register(
            [(commit, spec) for commit in commits for spec in list_partitions(commit)]
        )


def compute_num_buckets(row_count: int) -> int:
    """Return the bucket count for a table of ``row_count`` rows.

    For large tables, both bucket count and bucket size grow with the square root of the row count.
    """
    return row_count // max(_MIN_ROWS_PER_BUCKET, 4 * math.isqrt(row_count))


class BucketedTable(_BaseTable, KeyedTable):
    """A keyed table hash-bucketed by the key columns ``bucket_by``, exposed as the view ``name``.

    A write reads only the buckets for its keys and rewrites those with changed rows. The bucket
    count scales with table size: once the target count has doubled, the whole table is rebucketed.
    ``spark.clareira.table.buckets`` sets the minimum bucket count for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        bucket_by: Sequence[str],
    ):
        super().__init__(spark, f"{name}_buckets", folder, schema, BUCKET_COLUMN)
        self.name = name
        self.key = list(key)
        self._bucket_by = bucket_by
        self._newest = self._holders(self.version)
        self._show(self._newest)

    @property
    def buckets(self) -> int:
        return len(self._newest)

    def read(self) -> DataFrame:
        return self._scan(self._newest)

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        previous = self._holders(version).items()
        current = self._newest.items()
        return self._scan(dict(previous - current)), self._scan(
            dict(current - previous)
        )

    def _near(self, keys_df: DataFrame) -> DataFrame:
        if not self.buckets or not set(self._bucket_by) <= set(keys_df.columns):
            return self.read()
        return self._scan(self._holding(keys_df))

    def _apply(self, changes_df: DataFrame, tag: str) -> ChangeCounts:
        if not self.buckets:
            df = changes_df.filter(IS_UPSERT_COLUMN).drop(IS_UPSERT_COLUMN)
            row_count = df.count()
            min_buckets = self.spark.conf.get(BUCKETS_SETTING, None)
            self._fill(
                df,
                max(compute_num_buckets(row_count), int(min_buckets or _MIN_BUCKETS)),
                tag,
            )
            return ChangeCounts(inserted=row_count)
        with cached(
            drop_noop_changes(changes_df, self._near(changes_df), self.key), fill=False
        ) as delta_df:
            if not (affected_buckets := self._holding(delta_df)):
                self._write(None, tag)
                return ChangeCounts()
            df = null_safe_anti_join(
                self._scan(affected_buckets), delta_df, self.key
            ).unionByName(delta_df, True)
            # Collect metrics after the shuffle, in the write tasks, so retries do not double-count.
            observation = Observation()
            metrics = [
                count_if(col(ACTION_COLUMN) == action)
                for action in ChangeCounts._fields
            ]
            df = self._deal(df, self.buckets).observe(observation, count("*"), *metrics)
            remaining_df = df.filter(~col(ACTION_COLUMN).eqNullSafe("deleted")).drop(
                ACTION_COLUMN
            )
            self._replace(remaining_df, list(affected_buckets), self.buckets, tag)
        processed_count, *change_counts = observation.get.values()
        if (
            compute_num_buckets(processed_count * self.buckets // len(affected_buckets))
            >= 2 * self.buckets
        ):
            if (
                target_buckets := compute_num_buckets(self.read().count())
            ) >= 2 * self.buckets:
                self._fill(self.read(), target_buckets, tag)
        return ChangeCounts(*change_counts)

    def _bucket(self, num_buckets: int) -> Column:
        typed_cols = [
            col(name).cast(self.schema[name].dataType) for name in self._bucket_by
        ]
        return pmod(F.hash(*typed_cols), num_buckets).alias(BUCKET_COLUMN)

    def _holding(self, keys_df: DataFrame) -> dict[int, Commit]:
        bucket_ids = keys_df.agg(collect_set(self._bucket(self.buckets))).first()[0]
        return {bucket: self._newest[bucket] for bucket in bucket_ids}

    def _deal(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.select("*", self._bucket(num_buckets)).hint(
            "rebalance", col(BUCKET_COLUMN)
        )

    def _fill(self, df: DataFrame, num_buckets: int, tag: str) -> None:
        self._replace(self._deal(df, num_buckets), range(num_buckets), num_buckets, tag)

    def _replace(
        self,
        bucketed_df: DataFrame,
        bucket_ids: Sequence[int],
        num_buckets: int,
        tag: str,
    ) -> None:
        # A bucket that is now empty still needs a folder to supersede its previous version.
        folders = [
            f"_of_{num_buckets}",
            *(f"{BUCKET_COLUMN}={bucket}" for bucket in bucket_ids),
        ]
        bucket_commits = dict.fromkeys(
            bucket_ids, self._write(bucketed_df, tag, *folders)
        )
        self._newest |= bucket_commits
        self._show(bucket_commits)

    def _holders(self, version: int) -> dict[int, Commit]:
        """Map each bucket to the latest commit that wrote it, as of ``version``."""
        bucket_commits: dict[int, Commit] = {}
        for commit in (c for c in reversed(self.commits) if c.number <= version):
            names = [
                path[-1]
                for path in glob_paths(self.spark, self._folder_of(commit), "*")
            ]
            bucket_ids = (
                int(name.partition("=")[2])
                for name in names
                if name.startswith(BUCKET_COLUMN)
            )
            bucket_commits = dict.fromkeys(bucket_ids, commit) | bucket_commits
            if f"_of_{len(bucket_commits)}" in names:
                break
        return bucket_commits

    def _scan(self, bucket_commits: Mapping[int, Commit]) -> DataFrame:
        paths = [
            f"{self._folder_of(commit)}/{BUCKET_COLUMN}={bucket}"
            for bucket, commit in bucket_commits.items()
        ]
        df = self.spark.read.schema(self.schema).parquet(*map(as_glob, paths))
        return df if paths else df.limit(0)

    def _show(self, bucket_commits: Mapping[int, Commit]) -> None:
        self._register(
            [
                (commit, [f"{BUCKET_COLUMN}={bucket}"])
                for bucket, commit in bucket_commits.items()
            ]
        )
        active_partition_ids = [
            str(commit.number << 32 | bucket) for bucket, commit in self._newest.items()
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {sql_name(self.name)} AS "
            f"SELECT {', '.join(map(sql_name, self.columns))} FROM {self._table} "
            f"WHERE {COMMIT_COLUMN} * {2**32} + {BUCKET_COLUMN} IN ({', '.join(active_partition_ids) or 0})"
        )

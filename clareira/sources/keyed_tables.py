"""Tables with a unique key, whose writes skip unchanged rows.

:class:`CatalogTable` delegates to the catalog's ``MERGE`` support. Where only plain Parquet is
available, use :class:`clareira.sources.tables.BucketedTable` instead.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error, struct, when
from pyspark.sql.types import StructType

from clareira.execution import cached, scratch
from clareira.operators.keyed import (
    ACTION_COLUMN,
    IS_UPSERT_COLUMN,
    latest_by_key,
    drop_noop_changes,
    null_safe_key_match,
    null_safe_anti_join,
)
from clareira.sources.catalog import (
    to_nullable_schema,
    conform_to_schema,
    sql_name,
    sql_string_literal,
)

_SEED_TAG = "seed"


class ChangeCounts(NamedTuple):
    """The number of rows inserted, updated and deleted by a write."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class KeyedTable(ABC):
    """A table that supports upserts and deletes by key. Key comparisons are null-safe.

    A write may carry an idempotency tag, such as a micro-batch id, which makes a replay a no-op.
    ``version`` starts at 0 and increases with every write.
    """

    name: str
    schema: StructType
    key: list[str]
    version: int

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows in the table."""

    @abstractmethod
    def find(self, tag: str) -> object:
        """Return a truthy value if the write with this tag is known to be committed."""

    @abstractmethod
    def _apply(self, changes_df: DataFrame, tag: str) -> ChangeCounts:
        """Apply ``changes_df``, which has one row per key, flagged as an upsert or a delete."""

    def _near(self, keys_df: DataFrame) -> DataFrame:
        """Return the subset of the table that may contain the keys in ``keys_df``."""
        return self.read()

    def rewritten_since(self, version: int) -> tuple[DataFrame | None, DataFrame]:
        """Return before and after snapshots of the data rewritten since ``version``.

        A table that does not track rewrites returns None and all its rows.
        """
        return None, self.read()

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match a row of ``keys_df`` on all of its columns."""
        matched_df = self._near(keys_df).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return matched_df.select(*self.columns)

    def seed(self, df: DataFrame) -> None:
        """Load the table's initial rows once, leaving existing keys unchanged."""
        if not self.find(_SEED_TAG):
            new_df = null_safe_anti_join(
                conform_to_schema(df, self.schema), self.read(), self.key
            )
            self._apply(new_df.withColumn(IS_UPSERT_COLUMN, lit(True)), _SEED_TAG)

    def upsert(self, df: DataFrame, tag: str = "") -> ChangeCounts:
        """Upsert ``df``, replacing matched rows in full. Its keys must be unique."""
        return self.merge(df, None, tag)

    def upsert_by_key(self, df: DataFrame, order_by: Sequence[str]) -> ChangeCounts:
        """Upsert the latest row for each key. A null or empty key fails the whole write."""
        validated_keys = {
            name: when(col(name).cast("string") != "", col(name)).otherwise(
                raise_error(f"{name} is part of the key and cannot be null or empty")
            )
            for name in self.key
        }
        return self.upsert(
            latest_by_key(df.withColumns(validated_keys), self.key, order_by)
        )

    def upsert_newer(self, df: DataFrame, order_by: Sequence[str]) -> ChangeCounts:
        """Like :meth:`upsert`, but only replace a row with a strictly newer one by ``order_by``.

        Late and duplicate rows are therefore ignored. ``df`` is read more than once, so cache it.
        """
        existing_df = self.matching(df.select(*self.key))
        existing_order_df = existing_df.select(
            *self.key, struct(*order_by).alias("_kept")
        )
        is_newer = coalesce(struct(*order_by) > col("_kept"), lit(True))
        return self.upsert(
            df.join(existing_order_df, self.key, "left").filter(is_newer)
        )

    def delete(self, keys_df: DataFrame, tag: str = "") -> ChangeCounts:
        return self.merge(None, keys_df, tag)

    def merge(
        self, upserts_df: DataFrame | None, deletes_df: DataFrame | None, tag: str = ""
    ) -> ChangeCounts:
        """Apply deletes and upserts in a single write. If a key is in both, the upsert wins.

        Upserts identical to the existing row and deletes of missing keys are skipped.
        """
        if self.find(tag):
            return ChangeCounts()
        conformed_df = conform_to_schema(
            self.read().limit(0) if upserts_df is None else upserts_df, self.schema
        )
        changes_df = conformed_df.withColumn(IS_UPSERT_COLUMN, lit(True))
        if deletes_df is not None:
            keys_df = conform_to_schema(
                deletes_df, StructType([self.schema[name] for name in self.key])
            ).distinct()
            changes_df = changes_df.unionByName(
                keys_df.withColumn(IS_UPSERT_COLUMN, lit(False)), True
            )
            if upserts_df is not None:
                changes_df = latest_by_key(changes_df, self.key, [IS_UPSERT_COLUMN])
        with cached(changes_df, fill=False) as changes_df:
            return self._apply(changes_df, tag)


class CatalogTable(KeyedTable):
    """A ``catalog.namespace.name`` table that supports ``MERGE``, as lakehouse formats do.

    A missing table is created in the catalog's default format; create it beforehand to choose its
    format and layout. The version and last tag are stored as table properties. They are set after
    the merge, so a write interrupted between the two steps is retried and finds nothing to change.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.spark = spark
        self.name = name
        self.schema = to_nullable_schema(schema)
        self.key = list(key)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {sql_name(name.rpartition('.')[0])}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {sql_name(name)} ({self.schema.toDDL()})"
        )
        self._properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {sql_name(name)}").collect()
        )

    @property
    def version(self) -> int:
        return int(self._properties.get("clareira.version", 0))

    def read(self) -> DataFrame:
        return self.spark.table(sql_name(self.name)).select(*self.columns)

    def find(self, tag: str) -> bool:
        return bool(tag) and self._properties.get(self._property_of(tag)) == tag

    def _property_of(self, tag: str) -> str:
        return "clareira.seeded" if tag == _SEED_TAG else "clareira.tag"

    def _apply(self, changes_df: DataFrame, tag: str) -> ChangeCounts:
        with scratch(self.spark) as materialize:
            source_df = materialize(
                drop_noop_changes(changes_df, self.read(), self.key)
            )
            counts = ChangeCounts(
                **dict(source_df.groupBy(ACTION_COLUMN).count().collect())
            )
            if any(counts):
                self._merge_into(source_df)
        properties = {
            "clareira.version": str(self.version + 1),
            self._property_of(tag): tag,
        }
        properties_sql = ", ".join(
            f"{sql_string_literal(name)} = {sql_string_literal(value)}"
            for name, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {sql_name(self.name)} SET TBLPROPERTIES ({properties_sql})"
        )
        self._properties |= properties
        return counts

    def _merge_into(self, source_df: DataFrame) -> None:
        target = sql_name(self.name)
        assignments = {
            sql_name(name): col(f"_new.{sql_name(name)}") for name in self.columns
        }
        (
            source_df.alias("_new")
            .mergeInto(target, null_safe_key_match("_new", target, self.key))
            .whenMatched(col(ACTION_COLUMN) == "deleted")
            .delete()
            .whenMatched()
            .update(assignments)
            .whenNotMatched(col(ACTION_COLUMN) != "deleted")
            .insert(assignments)
            .merge()
        )

"""Key-based deduplication, joins and change detection."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

IS_UPSERT_COLUMN = "_is_upsert"
ACTION_COLUMN = "_action"


def latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order_by``.

    Implemented as an aggregate, so each task shuffles one row per key, however skewed the key is.
    """
    value_columns = [name for name in df.columns if name not in key]
    grouped = df.groupBy(*key)
    if len(order_by) == 1:
        latest = grouped.agg(
            *[max_by(name, order_by[0]).alias(name) for name in value_columns]
        )
    else:
        latest_struct = max_by(struct(*value_columns), struct(*order_by))
        latest = grouped.agg(latest_struct.alias("_row")).select(*key, "_row.*")
    return latest.select(*df.columns)


def latest_by_key_and_matching(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Keep each row matching ``condition`` once, and apply :func:`latest_by_key` to the rest.

    A single pass over a large input yields a small result from which both sets can be written.
    """
    tagged = df.withColumn("_alone", when(condition, struct(*order_by)))
    return latest_by_key(tagged, [*key, "_alone"], order_by).drop("_alone")


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup``, which has one row per key.

    Spark splits a skewed join partition across tasks, but only when both sides come directly from
    a shuffle and no later step relies on their partitioning. Neither holds next to an aggregate
    on the same key. Adding the key's hash to the join key satisfies both conditions.
    """
    left, right = (side.withColumn("_route", xxhash64(*key)) for side in (df, lookup))
    return left.join(right, [*key, "_route"], how).drop("_route")


def key_range_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate that restricts ``column`` to its min/max range in ``df``.

    The bounds are computed eagerly and inlined as literals, which enables file skipping. For a
    struct, only the first field is bounded.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, StructType):
        column, data_type = f"{column}.{data_type[0].name}", data_type[0].dataType
    # Strings round-trip a value of any type through the driver without time zone conversion.
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower, upper = (lit(bound).cast(data_type) for bound in bounds)
    return col(column).between(lower, upper)


def filter_new_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is absent from ``existing``.

    The scan of ``existing`` is pruned to the range that the first key column has in ``df``.
    """
    existing_keys = existing.filter(key_range_predicate(df, key[0])).select(*key)
    return df.join(existing_keys, list(key), "left_anti").select(*df.columns)


def null_safe_key_match(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``key`` between two aliased DataFrames."""
    conditions = (
        col(f"{left_alias}.`{name}`").eqNullSafe(col(f"{right_alias}.`{name}`"))
        for name in key
    )
    return reduce(and_, conditions)


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key has no match in ``other``, treating nulls as equal."""
    other_keys = other.select(*key).alias("_others")
    return df.alias("_rows").join(
        other_keys, null_safe_key_match("_rows", "_others", key), "left_anti"
    )


def drop_noop_changes(
    changes: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the upserts and deletes that would modify ``stored``, and add ``ACTION_COLUMN``.

    ``changes`` must have one row per key.
    """
    existing = stored.select(*key, struct("*").alias("_stored")).alias("_old")
    joined = changes.alias("_new").join(
        existing, null_safe_key_match("_new", "_old", key), "left"
    )
    action = (
        when(~col(IS_UPSERT_COLUMN), when(isnotnull("_stored"), "deleted"))
        .when(isnull("_stored"), "inserted")
        .when(~struct(*stored.columns).eqNullSafe(col("_stored")), "updated")
    )
    classified = joined.select("_new.*", "_stored").select(
        *stored.columns, action.alias(ACTION_COLUMN)
    )
    return classified.filter(isnotnull(ACTION_COLUMN))

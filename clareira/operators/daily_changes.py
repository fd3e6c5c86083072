"""Compute daily changes to the keyed table from loads and confirmed deletes.

Any number of days is processed in one pass: each key's first event is compared with the table, and
each later event with the previous one. A row image is a struct of measures, or null if the row does
not exist.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    nvl,
    nvl2,
    struct,
    when,
)

from clareira.functions.times import truncate_to_day
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import store
from clareira.operators.keyed import latest_by_key
from clareira.operators.reports import count_rows

DAY_COLUMN = "change_day"
OUTCOMES = ("inserted", "updated", "unchanged", "deleted", "not_found")


def get_last_daily_events(
    staged: DataFrame, delete_requests: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Return the last event's ``after`` image per key and day. Deletes win timestamp ties."""
    loads = store.clean_keyed_rows(staged, layout).select(
        *layout.key,
        col("scraped_at").alias("moment"),
        "row_no",
        struct(*layout.measures).alias("after"),
    )
    confirmed = delete_requests.filter(store.is_confirmed() & isnotnull(layout.period))
    deletes = confirmed.select(*layout.key, col("requested_at").alias("moment"))
    events = loads.unionByName(deletes, allowMissingColumns=True).withColumns(
        {DAY_COLUMN: truncate_to_day("moment"), "is_delete": isnull("after")}
    )
    latest = latest_by_key(
        events, [*layout.key, DAY_COLUMN], ["moment", "is_delete", "row_no"]
    )
    return latest.select(*layout.key, DAY_COLUMN, "after")


def build_change_log(
    events: DataFrame,
    stored: DataFrame,
    partial_log: DataFrame | None,
    layout: Layout = AMAZON,
) -> DataFrame:
    """Build the change log by source, day and ``outcome``.

    Each changed key gets a row with its ``change``. Keys with no change are only counted, in
    ``keys``.

    ``partial_log`` is the change log of a day that was applied before it ended. Its keys are
    compared with their start-of-day rows instead of their current rows in ``stored``.
    """
    key_cols = list(layout.key)
    after = col("after")
    before = col("before")
    joined = events.join(
        stored.select(*key_cols, struct(*layout.measures).alias("stored")),
        key_cols,
        "left",
    )
    baseline = col("stored")
    if partial_log is not None:
        start_of_day = partial_log.filter(isnotnull("change")).select(
            SOURCE_KEY, DAY_COLUMN, "change.*"
        )
        start_of_day = start_of_day.select(
            *key_cols, DAY_COLUMN, struct("before").alias("began")
        ).distinct()
        joined = joined.join(start_of_day, [*key_cols, DAY_COLUMN], "left")
        baseline = nvl2("began", "began.before", "stored")
    # Each key has at most one row per calendar day here.
    key_window = Window.partitionBy(*key_cols).orderBy(DAY_COLUMN)
    is_first = lag(DAY_COLUMN).over(key_window).isNull()
    previous = lag(after).over(key_window)
    with_before = joined.withColumn(
        "before", when(is_first, baseline).otherwise(previous)
    )
    outcome = (
        when(after.isNull(), when(before.isNull(), "not_found").otherwise("deleted"))
        .when(before.isNull(), "inserted")
        .otherwise(when(after.eqNullSafe(before), "unchanged").otherwise("updated"))
    )
    is_change = ~after.eqNullSafe(before) | ~after.eqNullSafe(col("stored"))
    change = when(is_change, struct(layout.period, "before", "after"))
    classified = with_before.select(
        SOURCE_KEY, DAY_COLUMN, outcome.alias("outcome"), change.alias("change")
    )
    return count_rows(classified, classified.columns, "keys")


def net_changes(
    change_log: DataFrame, layout: Layout = AMAZON
) -> tuple[DataFrame, DataFrame]:
    """Collapse all days from :func:`build_change_log` into rows to upsert and keys to delete."""
    changes = (
        change_log.filter(isnotnull("change"))
        .select(SOURCE_KEY, DAY_COLUMN, "change.*")
        .drop("before")
    )
    latest = latest_by_key(changes, layout.key, [DAY_COLUMN])
    upserts = latest.filter(isnotnull("after")).select(*layout.key, "after.*")
    return upserts, latest.filter(isnull("after")).select(*layout.key)


def daily_counts(change_log: DataFrame, final_rows: DataFrame) -> DataFrame:
    """Count keys by outcome for each source and day from :func:`build_change_log`.

    The end-of-day row count, ``rows_after``, is computed backwards from ``final_rows``, the table
    after all days are applied.
    """
    outcome_counts = [
        F.sum(when(col("outcome") == name, col("keys")).otherwise(0)).alias(name)
        for name in OUTCOMES
    ]
    daily = change_log.groupBy(SOURCE_KEY, DAY_COLUMN).agg(*outcome_counts)
    row_delta = col("inserted") - col("deleted")
    later_delta = (
        F.sum(row_delta).over(Window.partitionBy(SOURCE_KEY).orderBy(desc(DAY_COLUMN)))
        - row_delta
    )
    with_final_count = daily.join(
        count_rows(final_rows, [SOURCE_KEY], "final"), SOURCE_KEY, "left"
    )
    return with_final_count.select(
        *daily.columns, (nvl("final", lit(0)) - later_delta).alias("rows_after")
    )

"""Operators that prepare rows for the keyed table, audit it, and compute the impact of changes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from clareira.functions.cells import (
    clean,
    count_true,
    is_missing,
    is_year,
    join_matching_names,
    number,
)
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.keyed import (
    skew_safe_join,
    latest_by_key,
    latest_by_key_and_matching,
)
from clareira.operators.reports import count_rows
from clareira.operators.reshape import clean_for_store, to_long

STAGED_ORDER = ("scraped_at", "row_no")

# The only answers that confirm a deletion.
CONFIRM_ANSWERS = ("s", "S")

# Cleaning turns a footer's label into two years, months or days joined by a hyphen.
_PERIOD_PATTERN = "[0-9]{4}(?:-[0-9]{2}){0,2}"
_FOOTER_KEY_PATTERN = rf"\A{_PERIOD_PATTERN}-{_PERIOD_PATTERN}\z"


def has_key(layout: Layout = AMAZON) -> Column:
    return coalesce(clean(layout.period) != "", lit(False))


def rows_without_key(raw_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return raw rows that cannot be stored because their period is null or empty after cleaning."""
    return raw_df.filter(~has_key(layout))


def get_latest_rows(
    raw_df: DataFrame, order_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """Return the latest raw row per key, ordered by ``order_cols`` and cleaned for the store."""
    keyed_df = clean_for_store(raw_df.filter(has_key(layout)), [layout.period])
    projected_df = keyed_df.select(*order_cols, SOURCE_KEY, *layout.columns)
    return clean_for_store(
        latest_by_key(projected_df, layout.key, order_cols), layout.measures
    )


def get_latest_and_keyless_rows(
    raw_df: DataFrame, order_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """Return the raw rows that :func:`get_latest_rows` would select, plus those without a key."""
    keyed_df = raw_df.withColumn("_key", clean(layout.period))
    return latest_by_key_and_matching(
        keyed_df, [SOURCE_KEY, "_key"], order_cols, ~has_key(layout)
    ).drop("_key")


def clean_keyed_rows(raw_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return the raw rows that have a key, cleaned for the store."""
    return clean_for_store(raw_df.filter(has_key(layout)), layout.columns)


def is_confirmed() -> Column:
    return coalesce(col("answer").isin(*CONFIRM_ANSWERS), lit(False))


def missing_cell_flags(layout: Layout = AMAZON) -> dict[str, Column]:
    return {name: is_missing(name) for name in layout.columns}


def is_invalid(layout: Layout = AMAZON) -> Column:
    """Return true for rows with a missing cell in any table column, including the key."""
    return count_true(missing_cell_flags(layout)) > 0


def invalid_rows(df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return the invalid rows, with ``missing_count`` and ``missing_columns`` added."""
    missing_flags = missing_cell_flags(layout)
    return df.filter(is_invalid(layout)).withColumns(
        {
            "missing_count": count_true(missing_flags),
            "missing_columns": join_matching_names(missing_flags),
        }
    )


def split_incomplete(
    raw_df: DataFrame, layout: Layout = AMAZON
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into cleaned complete rows and raw incomplete rows with ``faulty_columns``."""
    empty_flags = {
        name: ~coalesce(col(name).rlike("[0-9-]"), lit(False))
        for name in layout.columns
    }
    faulty_columns = join_matching_names(empty_flags)
    complete_df = clean_for_store(raw_df.filter(faulty_columns == ""), layout.columns)
    return complete_df, raw_df.filter(faulty_columns != "").withColumn(
        "faulty_columns", faulty_columns
    )


def purge_outcomes(
    invalid_df: DataFrame, purged_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    """Return each source's row counts before and after a purge, and the purge outcome."""
    dfs_by_label = {
        "invalid_rows": invalid_df,
        "deleted_rows": purged_df,
        "rows_after": remaining_df,
    }
    labeled_dfs = (
        df.select(SOURCE_KEY, lit(label).alias("side"))
        for label, df in dfs_by_label.items()
    )
    count_exprs = [
        count_if(col("side") == label).alias(label) for label in dfs_by_label
    ]
    outcome = (
        when(col("invalid_rows") == 0, "nothing_found")
        .when(col("deleted_rows") > 0, "deleted")
        .otherwise("cancelled")
    )
    rows_before = (col("rows_after") + col("deleted_rows")).alias("rows_before")
    counts_df = (
        reduce(DataFrame.union, labeled_dfs).groupBy(SOURCE_KEY).agg(*count_exprs)
    )
    return counts_df.select(
        SOURCE_KEY, rows_before, *dfs_by_label, outcome.alias("outcome")
    )


def delete_outcomes(
    requests_df: DataFrame, stored_df: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Return the request counts and delete outcome per requested key, matched without cleaning."""
    key_cols = list(layout.key)
    deduplicated_df = requests_df.select(
        "request_id", *key_cols, is_confirmed().alias("yes")
    ).distinct()
    counts_df = deduplicated_df.groupBy(*key_cols).agg(
        count("*").alias("requests"), count_if("yes").alias("confirmed")
    )
    joined_df = counts_df.join(
        stored_df.select(*key_cols, lit(True).alias("found")), key_cols, "left"
    )
    outcome = (
        when(isnull("found"), "not_found")
        .when(col("confirmed") > 0, "deleted")
        .otherwise("cancelled")
    )
    return joined_df.withColumn("outcome", outcome).drop("found")


def classify_upserts(
    upserts_df: DataFrame, stored_df: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Add ``action``, ``changed_cells`` and ``old_total`` to rows about to be upserted."""
    existing_df = stored_df.select(*layout.key, struct(*layout.measures).alias("old"))
    change_flags = {
        name: ~col(name).eqNullSafe(col("old")[name]) for name in layout.measures
    }
    changed_count = when(isnotnull("old"), count_true(change_flags))
    action = (
        when(isnull("old"), "insert")
        .when(changed_count == 0, "unchanged")
        .otherwise("update")
    )
    return upserts_df.join(existing_df, list(layout.key), "left").select(
        *upserts_df.columns,
        action.alias("action"),
        changed_count.alias("changed_cells"),
        col("old")[layout.total].alias("old_total"),
    )


def find_withdrawn_keys(
    stored_df: DataFrame, current_df: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Return the stored keys missing from ``current_df``, only for sources that appear in it."""
    unmatched_df = stored_df.select(*layout.key).join(
        current_df, list(layout.key), "left_anti"
    )
    return skew_safe_join(
        unmatched_df,
        current_df.select(SOURCE_KEY).distinct(),
        [SOURCE_KEY],
        "left_semi",
    )


def replay_events(
    stored_df: DataFrame,
    staged_df: DataFrame,
    requests_df: DataFrame,
    layout: Layout = AMAZON,
) -> DataFrame:
    """Return the keyed table after all loads and confirmed deletes, with each row's ``written_at``.

    Only the latest event per key matters, so the log needs no sorting. Stored rows have no
    timestamp and count as oldest; on equal timestamps a delete takes precedence over a load.
    """
    loads_df = get_latest_rows(staged_df, STAGED_ORDER, layout).select(
        SOURCE_KEY, *layout.columns, col("scraped_at").alias("written_at")
    )
    deletes_df = requests_df.filter(is_confirmed() & isnotnull(layout.period)).select(
        *layout.key,
        col("requested_at").alias("written_at"),
        lit(True).alias("is_delete"),
    )
    events_df = stored_df.unionByName(loads_df, True).unionByName(deletes_df, True)
    latest_df = latest_by_key(events_df, layout.key, ["written_at", "is_delete"])
    return latest_df.filter(isnull("is_delete")).drop("is_delete")


def state_total_deltas(
    added_df: DataFrame, removed_df: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Compute the all-time total's ``delta`` per source and state from added and removed yearly rows."""
    signed_df = added_df.withColumn("sign", lit(1)).unionByName(
        removed_df.withColumn("sign", lit(-1))
    )
    delta_exprs = [
        coalesce(F.sum(col("sign") * number(state).cast("bigint")), lit(0)).alias(state)
        for state in layout.states
    ]
    wide_df = (
        signed_df.filter(is_year(layout.period)).groupBy(SOURCE_KEY).agg(*delta_exprs)
    )
    return wide_df.unpivot(SOURCE_KEY, list(layout.states), layout.state_field, "delta")


def column_profile(stored_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return each column's missing, unparseable and distinct value counts and its numeric range.

    Cells are pre-aggregated by text, so each distinct value is parsed only once.
    """
    long_df = stored_df.unpivot([], list(layout.columns), "column_name", "text")
    value_counts_df = count_rows(long_df, ["column_name", "text"], "cells")
    all_columns_df = stored_df.sparkSession.range(1).select(
        explode(lit(list(layout.columns))).alias("column_name"), lit(0).alias("cells")
    )

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("cells")).otherwise(0))

    return (
        value_counts_df.unionByName(all_columns_df, True)
        .withColumns({"missing": is_missing("text"), "number": number("text")})
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            count_cells_where(isnull("text")).alias("null_cells"),
            count_cells_where(col("missing")).alias("missing_cells"),
            count_cells_where(~col("missing") & isnull("number")).alias(
                "unreadable_cells"
            ),
            count("text").alias("distinct_texts"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max(length("text")).alias("max_length"),
        )
    )


def purge_impact(stored_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return each state's all-time total with and without invalid rows, for sources that have any."""
    yearly_df = stored_df.filter(is_year(layout.period)).select(
        SOURCE_KEY,
        is_invalid(layout).alias("invalid"),
        *[number(s).alias(s) for s in layout.states],
    )
    invalid_flag = col("invalid")
    impact_exprs = [
        struct(
            F.sum(state).alias("total_before"),
            F.sum(when(~invalid_flag, col(state))).alias("total_after"),
            count(when(invalid_flag, col(state))).alias("figures_lost"),
        ).alias(state)
        for state in layout.states
    ]
    wide_df = yearly_df.groupBy(SOURCE_KEY).agg(
        bool_or(invalid_flag).alias("affected"), *impact_exprs
    )
    fields_by_state = {state: {"impact": col(state)} for state in layout.states}
    long_df = to_long(
        wide_df.filter("affected"), [SOURCE_KEY], layout.state_field, fields_by_state
    )
    return long_df.select(SOURCE_KEY, layout.state_field, "impact.*")


def find_stale_footers(stored_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return the keys of stored footers that are older than their source's ``current_footer``."""
    period = col(layout.period)
    footers_df = stored_df.select(*layout.key).filter(period.rlike(_FOOTER_KEY_PATTERN))
    latest_df = footers_df.groupBy(SOURCE_KEY).agg(
        F.max(period).alias("current_footer")
    )
    return skew_safe_join(footers_df, latest_df, [SOURCE_KEY]).filter(
        period < col("current_footer")
    )


def stratified_sample(
    stored_df: DataFrame, size: int = 5, seed: int = 0, layout: Layout = AMAZON
) -> DataFrame:
    """Sample up to ``size`` valid and ``size`` invalid rows per source, with sampling weights.

    Rows are ranked by a hash of their key, so the sample depends on ``seed`` and not on row order.
    Spark keeps only ``size`` rows per stratum and task before the shuffle.
    """
    stratum_cols = [SOURCE_KEY, "is_invalid"]
    flagged_df = stored_df.withColumn("is_invalid", is_invalid(layout))
    key_hash = xxhash64(lit(seed), *layout.key)
    sample_window = Window.partitionBy(*stratum_cols).orderBy(key_hash, layout.period)
    sample_df = flagged_df.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    with_counts_df = sample_df.join(
        count_rows(flagged_df, stratum_cols, "stratum_rows"), stratum_cols
    )
    return with_counts_df.select(
        *flagged_df.columns, "stratum_rows", weight.alias("weight")
    )

"""Change tracking for published values across consecutive snapshots and messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
    year,
)

from clareira.functions.cells import is_year, safe_divide
from clareira.functions.times import truncate_to_month
from clareira.layout import AMAZON, SNAPSHOT_KEY, SOURCE_KEY, Layout
from clareira.operators.keyed import skew_safe_join
from clareira.operators.ordered import (
    RunningAggregate,
    filter_changed_rows,
    with_running_aggregates,
)
from clareira.operators.reports import total_by_state
from clareira.operators.reshape import to_long
from clareira.operators.snapshots import (
    mark_footer_rows,
    latest_row_per_period,
    to_typed_rows,
)


def find_revisions(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return the values added, removed or revised between consecutive snapshots of each source."""
    adjacent_snapshots = with_running_aggregates(
        staged.select(*SNAPSHOT_KEY).distinct(),
        [SOURCE_KEY],
        ["scraped_at"],
        previous_at=RunningAggregate(F.max, "scraped_at"),
        next_at=RunningAggregate(F.min, "scraped_at", "after"),
    )
    period_rows = latest_row_per_period(staged, layout).join(
        adjacent_snapshots, list(SNAPSHOT_KEY)
    )

    # Each row takes part in two comparisons: as the new side of one and the old side of the next.
    def build_side(earlier_col: str, later_col: str, is_new: bool):
        return struct(
            col(earlier_col).alias("previous_at"),
            col(later_col).alias("scraped_at"),
            lit(is_new).alias("is_new"),
        )

    sides = array(
        build_side("previous_at", "scraped_at", True),
        build_side("scraped_at", "next_at", False),
    )
    exploded = period_rows.select(SOURCE_KEY, *layout.columns, inline(sides))
    diff_key = [*SNAPSHOT_KEY, "previous_at", layout.period]
    is_new = col("is_new")
    compared = (
        exploded.dropna(subset=["previous_at", "scraped_at"])
        .groupBy(*diff_key)
        .agg(
            when(bool_and(is_new), "added")
            .when(~bool_or(is_new), "removed")
            .otherwise("revised")
            .alias("change_type"),
            *[F.max(when(~is_new, col(m))).alias(f"old_{m}") for m in layout.measures],
            *[F.max(when(is_new, col(m))).alias(f"new_{m}") for m in layout.measures],
        )
    )
    columns_by_measure = {
        name: {"old_value": col(f"old_{name}"), "new_value": col(f"new_{name}")}
        for name in layout.measures
    }
    cells = to_long(compared, [*diff_key, "change_type"], "measure", columns_by_measure)
    value_changed = ~col("old_value").eqNullSafe(col("new_value"))
    changed = cells.filter((col("change_type") != "revised") | value_changed)
    return changed.select(*diff_key, "measure", "old_value", "new_value", "change_type")


def revisions_by_age(revisions: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Aggregate the count and size of yearly revisions by the revised value's age in years.

    ``revisions`` is the output of :func:`find_revisions`.
    """
    age = year("scraped_at") - col(layout.period).try_cast("int")
    delta = col("new_value").cast("bigint") - col("old_value")
    yearly_revisions = revisions.filter(is_year(layout.period) & delta.isNotNull())
    return yearly_revisions.groupBy(age.alias("age_years")).agg(
        count("*").alias("revised"),
        count_if(delta > 0).alias("raised"),
        F.sum(delta).alias("net_change"),
        safe_divide(
            F.sum(F.abs(delta)), F.sum(F.abs(col("old_value").cast("bigint")))
        ).alias("size"),
    )


def build_version_history(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Build an SCD Type 2 history of each period, with version numbers and validity intervals."""
    period_rows = latest_row_per_period(staged, layout)
    typed_rows = to_typed_rows(staged, layout)
    changed = filter_changed_rows(
        period_rows, layout.key, ["scraped_at"], struct(*layout.measures), typed_rows
    )
    versions = with_running_aggregates(
        changed.drop("previous"),
        layout.key,
        ["scraped_at"],
        typed_rows,
        older=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(F.min, "scraped_at", "after"),
    )
    return versions.select(
        *layout.key,
        (coalesce("older", lit(0)) + 1).cast("int").alias("version_no"),
        col("scraped_at").alias("valid_from"),
        "valid_to",
        *layout.measures,
    )


def state_totals_by_month(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return each source's state totals as of the end of every month with at least one scrape."""
    month = truncate_to_month("scraped_at").alias("month")
    month_end_snapshots = staged.groupBy(SOURCE_KEY, month).agg(
        F.max("scraped_at").alias("scraped_at")
    )
    # Both the collected set and each window partition are bounded by the number of months.
    months = month_end_snapshots.agg(collect_set("month")).scalar()
    next_snapshot_month = lead("month").over(
        Window.partitionBy(SOURCE_KEY).orderBy("month")
    )
    intervals = month_end_snapshots.withColumns(
        {"months": months, "replaced": next_snapshot_month}
    )
    valid_months = F.filter(
        "months",
        lambda m: (m >= col("month")) & coalesce(m < col("replaced"), lit(True)),
    )
    snapshot_months = intervals.select(
        *SNAPSHOT_KEY, explode(valid_months).alias("report_month")
    )

    rows = mark_footer_rows(
        to_typed_rows(
            staged.join(month_end_snapshots, list(SNAPSHOT_KEY), "left_semi"), layout
        )
    )
    totals = total_by_state(rows, SNAPSHOT_KEY, layout)
    return snapshot_months.join(totals, list(SNAPSHOT_KEY)).select(
        "report_month", SOURCE_KEY, layout.state_field, "scraped_at", "total"
    )


def find_stale_records(
    records: DataFrame, last_changes: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Return the late or replayed ``records`` that precede their cell's row in ``last_changes``."""
    cell_key = [*layout.key, layout.state_field]
    last_offsets = last_changes.select(
        *cell_key, col("msg_offset").alias("known_offset")
    )
    stale = skew_safe_join(records, last_offsets, cell_key).filter(
        col("msg_offset") < col("known_offset")
    )
    return stale.select(*records.columns).distinct()


def find_changed_cells(
    records: DataFrame, last_changes: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Return the ``records`` that add a cell or whose text differs from the cell's previous record.

    ``last_changes`` holds each cell's last change from an earlier call. Records at or before that
    offset are skipped as replays.
    """
    cell_key = [*layout.key, layout.state_field]
    known = last_changes.select(
        *cell_key,
        col("msg_offset").alias("known_offset"),
        col("new_value").alias("known_value"),
    )
    is_new = coalesce(col("msg_offset") > col("known_offset"), lit(True))
    new_records = skew_safe_join(records.distinct(), known, cell_key, "left").filter(
        is_new
    )
    changes = filter_changed_rows(
        new_records, cell_key, ["msg_offset"], layout.value_field, records
    ).select(
        "msg_offset",
        *cell_key,
        coalesce("previous", "known_value").alias("old_value"),
        col(layout.value_field).alias("new_value"),
    )
    return changes.filter(~col("old_value").eqNullSafe(col("new_value")))

"""Build the period, state and variation reports for a published table.

``group_cols`` lists the columns that identify a table, so one call can report on many tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from clareira.functions.cells import (
    clean,
    empty_to_null,
    label_band,
    label_sign,
    number,
)
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.keyed import skew_safe_join
from clareira.operators.ordered import RunningAggregate, with_running_aggregates
from clareira.operators.reshape import footer_to_long


def count_rows(
    df: DataFrame, group_cols: Sequence[str], output_col: str = "row_count"
) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias(output_col))


def total_by_period(
    body: DataFrame, group_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """Sum the published ``total`` per non-null period, including duplicates; 0 if all are null."""
    total = coalesce(F.sum(layout.total), lit(0))
    with_period = body.filter(col(layout.period).isNotNull())
    return with_period.groupBy(*group_cols, layout.period).agg(total.alias("total"))


def total_by_state(
    df: DataFrame, group_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """Return each state's ``total`` across all periods, or null if it has no values.

    Rows flagged ``is_footer`` are not summed, but they keep footer-only tables in the result.
    """
    is_body = ~col("is_footer")
    sum_exprs = [
        F.sum(when(is_body, col(state))).alias(state) for state in layout.states
    ]
    wide = df.groupBy(*group_cols).agg(*sum_exprs)
    return wide.unpivot(
        list(group_cols), list(layout.states), layout.state_field, "total"
    )


def value_bounds(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.min(value_col).alias("lowest"), F.max(value_col).alias("highest")
    )


def label_extremes(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``band``, which marks the minimum and maximum values of each table, including ties."""
    with_bounds = skew_safe_join(
        df, value_bounds(df, value_col, group_cols), group_cols
    )
    return with_bounds.select(
        *df.columns, label_band(value_col, "lowest", "highest").alias("band")
    )


def sort_by_period(
    periods: DataFrame,
    group_cols: Sequence[str],
    layout: Layout = AMAZON,
    like: DataFrame | None = None,
    **extra_aggs: RunningAggregate,
) -> DataFrame:
    """Add ``sort_no``, the 1-based lexicographic position of each period within its table.

    ``extra_aggs`` are computed in the same pass. For ``like``, see ``with_running_aggregates``.
    """
    preceding_count = RunningAggregate(F.sum, lit(1))
    ranked = with_running_aggregates(
        periods,
        group_cols,
        [layout.period],
        like,
        sort_no=preceding_count,
        **extra_aggs,
    )
    return ranked.withColumn("sort_no", (coalesce("sort_no", lit(0)) + 1).cast("int"))


def sort_by_state(states: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Add ``sort_no``, the 1-based alphabetical position of each row's state."""
    position = array_position(lit(sorted(layout.states)), col(layout.state_field))
    return states.withColumn("sort_no", position.cast("int"))


def period_report(
    totals: DataFrame,
    group_cols: Sequence[str],
    layout: Layout = AMAZON,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``band`` and ``sort_no`` to the output of :func:`total_by_period`."""
    ranked = sort_by_period(
        totals,
        group_cols,
        layout,
        like,
        lowest=RunningAggregate(F.min, "total", "all"),
        highest=RunningAggregate(F.max, "total", "all"),
    )
    band = label_band("total", "lowest", "highest")
    return ranked.select(
        *group_cols, layout.period, "total", band.alias("band"), "sort_no"
    )


def state_report(
    df: DataFrame, group_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """Sum typed rows by state, adding the total as a string ``label`` and a ``sort_no``."""
    totals = total_by_state(df, group_cols, layout)
    return sort_by_state(
        totals.withColumn("label", col("total").cast("string")), layout
    )


def variation_report(
    footers: DataFrame, group_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """Return the percent change published in the footer for each measure, and its direction."""
    # Adding 0.0 normalizes the negative zero parsed from "-0%".
    changes = footer_to_long(footers, group_cols, layout).withColumn(
        "pct", number("cell", "double") + 0.0
    )
    return changes.drop("cell").withColumn("direction", label_sign("pct"))


def combined_report(
    df: DataFrame, group_cols: Sequence[str], layout: Layout = AMAZON
) -> DataFrame:
    """All three reports on typed rows flagged ``is_footer``, as (report, label, amount, tag)."""

    def format_section(name, section_df, label_col, amount_col, tag):
        return section_df.select(
            *group_cols,
            lit(name).alias("report"),
            col(label_col).alias("label"),
            col(amount_col).cast("bigint").alias("amount"),
            tag.cast("string").alias("tag"),
        )

    periods = label_extremes(
        total_by_period(df.filter("NOT is_footer"), group_cols, layout),
        "total",
        group_cols,
    )
    states = total_by_state(df, group_cols, layout)
    changes = footer_to_long(df.filter("is_footer"), group_cols, layout)
    return (
        format_section("period", periods, layout.period, "total", col("band"))
        .unionByName(
            format_section("state", states, layout.state_field, "total", lit(None))
        )
        .unionByName(
            format_section("variation", changes, "measure", "cell", label_sign("cell"))
        )
    )


def file_reports(records: DataFrame) -> DataFrame:
    """Build all three reports for each file, as numbered lines.

    ``records`` is the output of ``csv_files.records_with_header_positions``. Each record is
    exploded into the report lines it contributes to, so one aggregation produces all three reports.
    Each window partition holds one file's report lines, which are fewer than the file's fields.
    """
    sections = ("period", "variation", "state")
    is_footer = col("is_footer")

    def parse_amount(header: Column) -> Column:
        return number(get("fields", header["place"])).cast("bigint")

    def make_line(
        section: str, label: Column, amount: Column, position: Column | None = None
    ) -> Column:
        section_index = lit(sections.index(section)).alias("section")
        position = lit(0) if position is None else position
        return struct(
            section_index,
            position.alias("place"),
            label.alias("label"),
            amount.alias("amount"),
        )

    period = clean(empty_to_null(get("fields", "_period.place")))
    period_lines = array(
        make_line("period", period, coalesce(parse_amount(col("_total")), lit(0)))
    )
    variation_lines = transform(
        array_append("_states", col("_total")),
        lambda header: make_line(
            "variation", header["name"], parse_amount(header), header["place"]
        ),
    )
    state_lines = transform(
        "_states",
        lambda header: make_line(
            "state", header["name"], when(~is_footer, parse_amount(header))
        ),
    )
    entries = inline(
        concat(when(is_footer, variation_lines).otherwise(period_lines), state_lines)
    )
    lines = (
        records.select("file_id", SOURCE_KEY, entries)
        .filter(isnotnull("label"))
        .groupBy("file_id", SOURCE_KEY, "section", "place", "label")
        .agg(F.sum("amount").alias("amount"))
    )
    file_window = Window.partitionBy("file_id")
    report = get(lit(list(sections)), "section")
    total = when(report == "period", col("amount"))
    band = label_band(
        total, F.min(total).over(file_window), F.max(total).over(file_window)
    )
    return lines.select(
        "file_id",
        SOURCE_KEY,
        row_number()
        .over(file_window.orderBy("section", "place", "label"))
        .alias("line_no"),
        report.alias("report"),
        "label",
        "amount",
        when(report == "variation", label_sign("amount")).otherwise(band).alias("tag"),
    )

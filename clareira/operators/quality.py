"""Data quality checks on staged snapshots, for issues that would distort a load or a report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    reverse,
    row_number,
    struct,
    when,
)

from clareira.functions.cells import (
    clean,
    intended_number,
    is_footer_label,
    is_missing,
    number,
    percent_change,
    extract_percent_text,
)
from clareira.layout import AMAZON, SNAPSHOT_KEY, SOURCE_KEY, STAGED_ROW_KEY, Layout
from clareira.operators.reports import count_rows
from clareira.operators.reshape import cast_measures, to_long
from clareira.operators.snapshots import body_rows, deduplicate_rows, mark_last_row

_THOUSANDS_PATTERN = r"\A[0-9]{1,3}(?:[.,\xA0][0-9]{3})++\z"
_SHORT_DIGITS_PATTERN = r"\A[0-9]{0,9}\z"
_UNICODE_MINUS = "\N{MINUS SIGN}"


def profile_snapshots(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Profile each snapshot: row counts, footer validity, and empty or duplicate keys."""
    row_counts = count_rows(staged, [*STAGED_ROW_KEY, layout.period], "copies")
    flagged = mark_last_row(row_counts, SNAPSHOT_KEY, "row_no")
    is_body = ~col("is_footer")
    key = when(is_body, nullif(clean(layout.period), lit("")))
    key_stats = flagged.groupBy(*SNAPSHOT_KEY, key.alias("key")).agg(
        F.sum("copies").alias("copies"),
        count_if(is_body).alias("body_rows"),
        bool_or(~is_body & is_footer_label(layout.period)).alias("footer_ok"),
    )
    body_count = F.sum("body_rows")
    empty_key_count = F.sum(when(isnull("key"), col("body_rows")).otherwise(0))
    return key_stats.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("copies").alias("delivered_rows"),
        (body_count + 1).alias("distinct_rows"),
        body_count.alias("body_rows"),
        bool_or("footer_ok").alias("footer_ok"),
        empty_key_count.alias("empty_keys"),
        count("key").alias("periods"),
        (body_count - empty_key_count - count("key")).alias("overwritten_rows"),
    )


def find_key_collisions(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Find period keys shared by multiple body rows of a snapshot after cleaning."""
    projected = staged.select(
        *STAGED_ROW_KEY,
        col(layout.period).alias("spelling"),
        number(layout.total).alias("total"),
    )
    body = body_rows(projected).withColumn(layout.period, clean("spelling"))
    group_cols = [*SNAPSHOT_KEY, layout.period]
    raw_key_stats = (
        body.filter(col(layout.period) != "")
        .groupBy(*group_cols, "spelling")
        .agg(
            count("*").alias("rows"),
            F.max("row_no").alias("row_no"),
            max_by("total", "row_no").alias("total"),
            F.sum("total").alias("summed"),
        )
    )
    period_stats = raw_key_stats.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("spellings"),
        F.max("row_no").alias("kept_row_no"),
        max_by("total", "row_no").alias("kept_total"),
        coalesce(F.sum("summed"), lit(0)).alias("summed_total"),
    )
    return period_stats.filter(col("row_count") > 1)


def find_total_mismatches(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Find body rows with no null measures whose published total differs from the state sum."""
    state_sum = sum(col(state).cast("bigint") for state in layout.states)
    published = col(layout.total).alias("published")
    totals = cast_measures(staged, layout.measures).select(
        *STAGED_ROW_KEY, layout.period, published, state_sum.alias("state_sum")
    )
    diffs = body_rows(totals).withColumn("gap", col("published") - col("state_sum"))
    return diffs.filter(col("gap") != 0)


def check_variation(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Compare each valid footer's percentages with those computed from the last two body rows."""
    # Spark keeps only three rows per snapshot in each task before this window's shuffle.
    reverse_rank = row_number().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(desc("row_no"))
    )
    tail = (
        deduplicate_rows(staged)
        .withColumn("from_end", reverse_rank)
        .filter(col("from_end") <= 3)
    )
    pivot_exprs = [
        first(when(col("from_end") == rank, struct(*layout.columns)), True).alias(name)
        for rank, name in enumerate(("footer", "newer", "older"), start=1)
    ]
    pivoted = tail.groupBy(*SNAPSHOT_KEY).agg(*pivot_exprs)
    eligible = pivoted.filter(
        isnotnull("older") & is_footer_label(col("footer")[layout.period])
    )
    entries = {
        name: {row: col(row)[name] for row in ("footer", "newer", "older")}
        for name in layout.measures
    }
    cells = to_long(eligible, SNAPSHOT_KEY, "measure", entries).withColumns(
        {
            "footer": extract_percent_text("footer"),
            "newer": number("newer"),
            "older": number("older"),
        }
    )
    computed = percent_change("newer", "older")
    is_match = _is_within_rounding_tolerance(col("footer"), col("newer"), col("older"))
    return cells.select(
        *SNAPSHOT_KEY,
        "measure",
        col("footer").cast("double").alias("published"),
        computed.alias("computed"),
        when(isnotnull("footer") & computed.isNotNull(), is_match).alias("agrees"),
    )


def _is_within_rounding_tolerance(
    published: Column, newer: Column, older: Column
) -> Column:
    """Check that the decimal string ``published`` is within 0.5 of 100 * (newer - older) / older.

    Rounded percentages often fall exactly on the tolerance limit, so both sides are multiplied by
    2 * abs(older) and compared as integers. The fractional part can be arbitrarily long, so it is
    multiplied digit by digit.
    """
    tolerance = F.abs(older.cast("bigint"))
    sign = when(published.startswith("-") != (older < 0), -1).otherwise(1)
    expected = sign * 200 * (newer.cast("bigint") - older)

    def multiply_digit(acc: Column, digit: Column) -> Column:
        product = digit.cast("bigint") * 2 * tolerance + acc["whole"]
        carry = call_function("div", product, lit(10))
        return struct(
            carry.alias("whole"), (acc["rest"] | (product % 10 != 0)).alias("rest")
        )

    digits = regexp_extract_all(
        regexp_extract(published, r"\.([0-9]+)", 1), lit("."), 0
    )
    initial = struct(lit(0).cast("bigint").alias("whole"), lit(False).alias("rest"))
    fraction = aggregate(reverse(digits), initial, multiply_digit)
    # A percent change between 32-bit values has fewer than 13 digits, so longer ones cannot match.
    integer_part = regexp_extract(published, "[0-9]+", 0).try_cast("decimal(13, 0)")
    scaled = integer_part * 2 * tolerance + fraction["whole"]
    in_range = (scaled >= expected - tolerance) & (
        scaled + fraction["rest"].cast("int") <= expected + tolerance
    )
    return coalesce(in_range, lit(False))


def classify_cell(text: Column) -> Column:
    """Classify how digits-only cleaning affects a raw cell, using the first matching class."""
    return (
        when(is_missing(text), "missing")
        .when(number(text).isNull(), "unreadable")
        .when(clean(text) == text, "plain")
        .when(text.rlike(_THOUSANDS_PATTERN), "thousands")
        .when(text.contains(_UNICODE_MINUS), "sign_lost")
        .when(text.rlike("[0-9][^0-9]++[0-9]"), "digits_joined")
        .otherwise("decorated")
    )


def audit_cleaning(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Count body cells and their distinct values per source and :func:`classify_cell` class."""
    cells = body_rows(staged).select(
        SOURCE_KEY, explode(array(*layout.measures)).alias("text")
    )
    value_counts = count_rows(cells, [SOURCE_KEY, "text"], "cells")
    return value_counts.groupBy(
        SOURCE_KEY, classify_cell(col("text")).alias("cell_class")
    ).agg(F.sum("cells").alias("cells"), count("text").alias("distinct_texts"))


def find_misread_cells(staged: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Find body cells whose ``loaded`` value is null or differs from the ``intended`` number."""
    cells = body_rows(staged).unpivot(
        list(STAGED_ROW_KEY), list(layout.measures), "measure", "cell"
    )
    parsed = cells.filter(~col("cell").rlike(_SHORT_DIGITS_PATTERN)).withColumns(
        {"loaded": number("cell"), "intended": intended_number("cell")}
    )
    return parsed.filter(
        isnotnull("intended") & ~col("intended").eqNullSafe(col("loaded"))
    )

"""Operators for snapshots: copies of a source's table, staged row by row and possibly duplicated.

A snapshot's last row is its footer, regardless of content; the other rows are its body.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clareira.functions.cells import clean
from clareira.layout import AMAZON, SNAPSHOT_KEY, SOURCE_KEY, STAGED_ROW_KEY, Layout
from clareira.operators.keyed import skew_safe_join, latest_by_key
from clareira.operators.reshape import cast_measures


def _last_row_positions(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.max(order_col).alias(order_col))


def mark_last_row(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``is_footer``, true for the row of each group that sorts last by ``order_col``.

    The join key includes the row position, so a large group is spread across all tasks.
    """
    footers_df = _last_row_positions(df, group_cols, order_col).withColumn(
        "is_footer", lit(True)
    )
    joined_df = df.join(footers_df, [*group_cols, order_col], "left")
    return joined_df.select(
        *df.columns, col("is_footer").isNotNull().alias("is_footer")
    )


def drop_last_row(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Drop the last row of each group."""
    return df.join(
        _last_row_positions(df, group_cols, order_col),
        [*group_cols, order_col],
        "left_anti",
    ).select(*df.columns)


def take_last_row(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the last row of each group."""
    return latest_by_key(df, group_cols, [order_col])


def deduplicate_rows(staged_df: DataFrame) -> DataFrame:
    return staged_df.dropDuplicates(list(STAGED_ROW_KEY))


def mark_footer_rows(staged_df: DataFrame) -> DataFrame:
    """Deduplicate the rows of every snapshot and add ``is_footer``."""
    return mark_last_row(deduplicate_rows(staged_df), SNAPSHOT_KEY, "row_no")


def body_rows(staged_df: DataFrame) -> DataFrame:
    """Deduplicate the rows of every snapshot and drop its footer. Both steps share one shuffle."""
    return drop_last_row(deduplicate_rows(staged_df), SNAPSHOT_KEY, "row_no")


def footer_rows(staged_df: DataFrame) -> DataFrame:
    return take_last_row(staged_df, SNAPSHOT_KEY, "row_no")


def to_typed_rows(df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Clean the period column and cast the measures to numbers."""
    return cast_measures(
        df.withColumn(layout.period, clean(layout.period)), layout.measures
    )


def typed_body(staged_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    return body_rows(to_typed_rows(staged_df, layout))


def latest_row_per_period(staged_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return the last typed body row for each snapshot and non-empty period."""
    body_df = drop_last_row(to_typed_rows(staged_df, layout), SNAPSHOT_KEY, "row_no")
    keyed_df = body_df.filter(col(layout.period) != "")
    return latest_by_key(keyed_df, [*SNAPSHOT_KEY, layout.period], ["row_no"]).drop(
        "row_no"
    )


def latest_scrape_times(staged_df: DataFrame) -> DataFrame:
    return staged_df.groupBy(SOURCE_KEY).agg(F.max("scraped_at").alias("scraped_at"))


def latest_snapshots(staged_df: DataFrame) -> DataFrame:
    """Return the rows of each source's most recent snapshot, including duplicates."""
    return skew_safe_join(
        staged_df, latest_scrape_times(staged_df), SNAPSHOT_KEY, "left_semi"
    )

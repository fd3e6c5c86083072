"""Parse fetched pages and extract the rows of their published tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from clareira.functions.html import extract_table_rows
from clareira.functions.times import truncate_to_day
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.keyed import latest_by_key
from clareira.operators.ordered import filter_changed_rows
from clareira.operators.reshape import name_cells

FETCH_ORDER = ("fetched_at", "fetch_id")


def parse_pages(fetches: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Parse each fetch into table ``rows`` and an ``outcome`` (``ok``/``http_error``/``no_table``).

    Only HTTP status 200 counts as a success; other response bodies are not parsed.
    """
    succeeded = col("status").eqNullSafe(200)
    rows = extract_table_rows(when(succeeded, col("page_bytes")), layout.table_class)
    parsed = fetches.select(
        "fetch_id", SOURCE_KEY, "fetched_at", "status", rows.alias("rows")
    )
    outcome = (
        when(~succeeded, "http_error").when(isnull("rows"), "no_table").otherwise("ok")
    )
    return parsed.withColumn("outcome", outcome)


def failed_fetches(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("outcome") != "ok").drop("rows")


def get_latest_tables(
    parsed: DataFrame, group_cols: Sequence[str] = (SOURCE_KEY,)
) -> DataFrame:
    """Return the latest fetch containing a table for each group (by default, each source)."""
    return latest_by_key(parsed.filter(col("outcome") == "ok"), group_cols, FETCH_ORDER)


def get_newer_tables(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each source's latest table if it is newer than all of its tables in ``existing``."""
    watermarks = get_latest_tables(existing).select(
        SOURCE_KEY, struct(*FETCH_ORDER).alias("_known")
    )
    is_newer = coalesce(struct(*FETCH_ORDER) > col("_known"), lit(True))
    return (
        get_latest_tables(parsed)
        .join(watermarks, SOURCE_KEY, "left")
        .filter(is_newer)
        .drop("_known")
    )


def non_empty_rows() -> Column:
    """Return a parsed page's ``rows`` array without the header and rows that have no cells."""
    return F.filter("rows", lambda cells, index: (index > 0) & (size(cells) > 0))


def explode_html_rows(parsed: DataFrame) -> DataFrame:
    """Explode each table, header included, into rows of 0-based ``row_no`` and ``cells``."""
    id_cols = [name for name in parsed.columns if name != "rows"]
    return parsed.select(*id_cols, posexplode("rows").alias("row_no", "cells"))


def skip_header_rows(df: DataFrame, count: int = 1) -> DataFrame:
    return df.filter(col("row_no") >= count)


def data_rows(parsed: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Explode :func:`non_empty_rows` into the layout's columns, with a 1-based ``row_no``."""
    id_cols = [name for name in parsed.columns if name != "rows"]
    exploded = parsed.select(
        *id_cols, posexplode(non_empty_rows()).alias("row_no", "cells")
    )
    return name_cells(exploded.withColumn("row_no", col("row_no") + 1), layout.columns)


def daily_runs(parsed: DataFrame) -> DataFrame:
    """Return one run per source and fetch day, with the latest successful fetch as of day's end."""
    ok_fetch = when(col("outcome") == "ok", struct(*FETCH_ORDER))
    run_day = truncate_to_day("fetched_at").alias("run_day")
    daily = parsed.groupBy(SOURCE_KEY, run_day).agg(F.max(ok_fetch).alias("good"))
    # Window partitions stay small: each source has at most one row per calendar day.
    latest_fetch = F.max("good").over(Window.partitionBy(SOURCE_KEY).orderBy("run_day"))
    return daily.select(
        SOURCE_KEY,
        "run_day",
        latest_fetch["fetch_id"].alias("used_fetch_id"),
        (truncate_to_day(latest_fetch["fetched_at"]) < col("run_day")).alias(
            "is_stale"
        ),
        latest_fetch["fetched_at"].alias("fetched_at"),
    )


def find_header_changes(fetches: DataFrame) -> DataFrame:
    """Find successful fetches whose header differs from the source's previous successful fetch."""
    header = coalesce(get("rows", 0), array()).alias("header")
    headers = (
        parse_pages(fetches)
        .filter(col("outcome") == "ok")
        .select(SOURCE_KEY, *FETCH_ORDER, header)
    )
    changed = filter_changed_rows(headers, [SOURCE_KEY], FETCH_ORDER, "header", fetches)
    change_type = (
        when(size("previous") != size("header"), "resized")
        .when(sort_array("previous") == sort_array("header"), "reordered")
        .otherwise("renamed")
    )
    return changed.filter(isnotnull("previous")).select(
        SOURCE_KEY,
        *FETCH_ORDER,
        change_type.alias("change_type"),
        col("previous").alias("old_header"),
        col("header").alias("new_header"),
    )

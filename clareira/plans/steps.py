"""Individual steps of the larger jobs, each run in isolation over a full dataset.

Use them to inspect intermediate results when debugging a job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl, posexplode

from clareira.execution import repartition_small_scan
from clareira.functions import cells
from clareira.layout import AMAZON, SNAPSHOT_KEY, SOURCE_KEY
from clareira.operators import (
    fetch_log,
    messages,
    pages,
    reports,
    reshape,
    snapshots,
    store,
)
from clareira.plans.loading import open_store
from clareira.sources.csv_exports import export_csv
from clareira.sources.csv_folders import scan_csv
from clareira.sources.datasets import read_dataset
from clareira.workspace import OutputTarget, Workspace, read_store


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_rows")


def _read_successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_dataset(spark, data_dir, "page_fetches")).filter(
        fetch_log.is_success()
    )


def cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each cell in the fetched tables, with zero-based row and column indexes."""
    rows_df = pages.explode_html_rows(
        pages.parse_pages(_read_successful_fetches(spark, data_dir))
    )
    return rows_df.select(
        "fetch_id", "row_no", posexplode("cells").alias("cell_no", "text")
    )


def skip_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each fetched table, excluding the header row."""
    rows_df = pages.explode_html_rows(
        pages.parse_pages(_read_successful_fetches(spark, data_dir))
    )
    return pages.skip_header_rows(rows_df).select("fetch_id", "row_no", "cells")


def name_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cells of each fetched row to the table's column names by position."""
    return reshape.name_cells(skip_header_rows(spark, data_dir), AMAZON.columns)


def write_csv(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Export the keyed table as CSV part files sorted by key, and read them back."""
    export_dir = Workspace.of(spark, out).path("stored_csv")
    exported_df = scan_csv(
        spark, export_csv(read_store(spark, data_dir), export_dir, AMAZON.key)
    )
    return exported_df.select(col(SOURCE_KEY).cast("bigint"), *AMAZON.columns)


def drop_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw body rows of each snapshot."""
    return snapshots.body_rows(_staged(spark, data_dir))


def take_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw footer row of each snapshot."""
    return snapshots.footer_rows(_staged(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows in each snapshot, including the footer."""
    return reports.count_rows(
        snapshots.deduplicate_rows(_staged(spark, data_dir)), SNAPSHOT_KEY
    )


def strip_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except digits and hyphens from each cell of the staged rows."""
    return reshape.strip_non_numeric(_staged(spark, data_dir), AMAZON.columns)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measure columns of the stored rows to ``bigint``."""
    return reshape.cast_measures(read_store(spark, data_dir), AMAZON.measures, "bigint")


def is_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each measure of the stored rows with a flag indicating whether it is missing."""
    missing_flags = {name: cells.is_missing(name) for name in AMAZON.measures}
    return read_store(spark, data_dir).withColumns(missing_flags)


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the published total column from the stored rows."""
    return reshape.exclude_columns(read_store(spark, data_dir), [AMAZON.total])


def _to_long_records(stored_df: DataFrame) -> DataFrame:
    return reshape.unpivot_states(stored_df).select(SOURCE_KEY, *AMAZON.record_fields)


def stored_long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored rows to long format, with one record per period and state."""
    return _to_long_records(read_store(spark, data_dir))


def footer_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw cells of each footer to one row per measure."""
    return reshape.footer_to_long(take_last_row(spark, data_dir), SNAPSHOT_KEY)


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each footer cell as a decimal number between percent signs."""
    return footer_to_long(spark, data_dir).withColumn(
        "pct", cells.parse_percent("cell")
    )


def label_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each footer percentage according to whether it is a decrease."""
    return parse_percent(spark, data_dir).withColumn(
        "direction", cells.label_sign("pct")
    )


def total_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published total for each snapshot and period."""
    return reports.total_by_period(
        snapshots.typed_body(_staged(spark, data_dir)), SNAPSHOT_KEY
    )


def value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum period total of each snapshot."""
    return reports.value_bounds(total_by_period(spark, data_dir), "total", SNAPSHOT_KEY)


def label_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each period total as its snapshot's minimum, maximum or neither."""
    return reports.label_extremes(
        total_by_period(spark, data_dir), "total", SNAPSHOT_KEY
    )


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the period totals within each snapshot, ordered by period as a string."""
    typed_df = snapshots.to_typed_rows(_staged(spark, data_dir))
    return reports.sort_by_period(
        total_by_period(spark, data_dir), SNAPSHOT_KEY, like=typed_df
    )


def total_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each state's values across all periods of each snapshot."""
    marked_df = snapshots.mark_footer_rows(
        snapshots.to_typed_rows(_staged(spark, data_dir))
    )
    return reports.total_by_state(marked_df, SNAPSHOT_KEY)


def sort_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the state totals of each snapshot, ordered by state name."""
    return reports.sort_by_state(total_by_state(spark, data_dir))


def latest_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state report from the latest snapshot of each source."""
    latest_df = snapshots.to_typed_rows(
        snapshots.latest_snapshots(_staged(spark, data_dir))
    )
    return reports.state_report(snapshots.mark_footer_rows(latest_df), [SOURCE_KEY])


def _format_stored_records(stored_df: DataFrame) -> DataFrame:
    return messages.format_record(
        _to_long_records(stored_df).withColumn("period", col(AMAZON.period))
    )


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored long-format record as a message key and a dict string."""
    return _format_stored_records(read_store(spark, data_dir))


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the message key and dict string of each stored long-format record as UTF-8."""
    return messages.encode_message(format_record(spark, data_dir))


def publish_messages(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Publish the stored rows as one message per period and state, and read the topic back."""
    topic = Workspace.of(spark, out).topic(
        "publish_messages", f"{SOURCE_KEY} bigint, period string"
    )
    stored_df = read_store(spark, data_dir)
    topic.publish_new(
        stored_df, lambda df: messages.encode_message(_format_stored_records(df))
    )
    return messages.decode_message(topic.read())


def ensure_table(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Create the namespace and the keyed table if they do not exist, and count rows per source."""
    _, table = open_store(spark, data_dir, out)
    return reports.count_rows(table.read(), [SOURCE_KEY])


def scan_table(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Read the full keyed table through the catalog, as a SQL user would."""
    _, table = open_store(spark, data_dir, out)
    return spark.table(table.name)


def upsert_by_key(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Upsert the raw staged rows, rejecting those without a period, and return the keyed table."""
    workspace, table = open_store(spark, data_dir, out)
    staged_df = _staged(spark, data_dir)
    has_period = nvl(col(AMAZON.period), lit("")) != ""
    workspace.save(staged_df.filter(~has_period).distinct(), "rejected_rows")
    table.upsert_by_key(staged_df.filter(has_period), store.STAGED_ORDER)
    return table.read()

"""Batch jobs for publishing to, repairing and monitoring the topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, greatest, isnotnull, isnull, lit, octet_length

from clareira.execution import TABLE_ROWS, cached, partition_count_for_rows
from clareira.layout import AMAZON, SOURCE_KEY, STAGED_ROW_KEY, Layout
from clareira.operators import csv_files, messages, reports, traffic
from clareira.operators.csv_files import HeaderNames
from clareira.operators.reshape import unpivot_states
from clareira.operators.snapshots import deduplicate_rows
from clareira.sources.datasets import read_dataset
from clareira.sources.outbox import Outbox
from clareira.sources.topics import Topic
from clareira.workspace import OutputTarget, Workspace, read_store

FILE_HEADERS_SCHEMA = f"file_id bigint, {SOURCE_KEY} bigint, row_no int"
STAGED_HEADERS_SCHEMA = f"scraped_at timestamp_ntz, {SOURCE_KEY} bigint, row_no int"

# Approximate size of a CSV field, including its delimiter. Each field becomes one message.
_FIELD_BYTES = 8


def _read_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.filter_by_topic(read_dataset(spark, data_dir, "topic_messages"))


def send_files(
    files: DataFrame, outbox: Outbox, names: HeaderNames, layout: Layout = AMAZON
) -> None:
    """Send one dict-style message per record and state of each unsent file, in arrival order."""

    def build_messages(unsent_files: DataFrame) -> DataFrame:
        publishable_files = unsent_files.filter(csv_files.can_publish(names))
        return messages.to_messages(
            csv_files.long_records(publishable_files, names, layout), "dict", layout
        )

    estimated_fields = ceil(octet_length("csv_text") / _FIELD_BYTES)
    estimated_size = greatest(estimated_fields, lit(TABLE_ROWS))
    outbox.send(
        files, build_messages, csv_files.ARRIVAL_ORDER, ["file_id"], size=estimated_size
    )


def file_outbox(workspace: Workspace, job: str) -> Outbox:
    return workspace.outbox(job, FILE_HEADERS_SCHEMA, "file_id bigint")


def publish_files(
    files: DataFrame,
    workspace: Workspace,
    layout: Layout = AMAZON,
    names: HeaderNames | None = None,
) -> Topic:
    """Publish ``files`` and record those skipped for a missing period or total column."""
    names = names or HeaderNames.of(layout)
    outbox = file_outbox(workspace, "csv_to_messages")
    workspace.save(
        files.filter(~csv_files.can_publish(names)).drop("csv_text"), "unsent_files"
    )
    send_files(files, outbox, names, layout)
    return outbox.topic


def csv_to_messages(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    periods: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Publish landed CSV files as one message per period and state, and read the topic back.

    ``periods`` and ``totals`` are the accepted header names for the period and total columns.
    """
    workspace = Workspace.of(spark, out)
    names = HeaderNames.of(AMAZON, periods, totals)
    topic = publish_files(workspace.landed_files(data_dir), workspace, names=names)
    return messages.decode_message(topic.read())


def publish_and_report_any_layout(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    periods: Sequence[str] = ("ano", "ANO"),
    totals: Sequence[str] = ("area_total", "AREA_TOTAL", "soma"),
) -> DataFrame:
    """Publish CSV files with any state columns and return three reports each as numbered lines.

    A file is processed if it has records and its header contains exactly one of ``periods`` and
    one of ``totals``. Other files are recorded with the reason they were skipped.
    """
    workspace = Workspace.of(spark, out)
    names = HeaderNames(periods, totals)
    skip_reason = csv_files.report_skip_reason(names)
    landed_files = workspace.landed_files(data_dir)
    files = landed_files.withColumn("reason", skip_reason)
    workspace.save(files.filter(isnotnull("reason")).drop("csv_text"), "unused_files")
    valid_files = files.filter(isnull("reason")).drop("reason")
    send_files(valid_files, file_outbox(workspace, "publish_any_layout"), names)
    # Partition by file_id so each file is parsed, aggregated and numbered in the same task.
    partitioned_files = valid_files.repartition(
        partition_count_for_rows(spark, landed_files.count() * TABLE_ROWS), "file_id"
    )
    report_lines = reports.file_reports(
        csv_files.records_with_header_positions(partitioned_files, names)
    )
    return workspace.save(report_lines, "file_reports")


def publish_staged(
    staged: DataFrame,
    topic: Topic,
    style: messages.PayloadStyle,
    layout: Layout = AMAZON,
    count: int | None = None,
) -> None:
    """Publish one message per distinct staged row and state, scaling partitions with row count.

    Pass ``count`` if the source can provide it, since Spark fetches every row to count a database
    table.
    """

    def build_messages(rows: DataFrame) -> DataFrame:
        return messages.to_messages(unpivot_states(rows, layout), style, layout)

    count = staged.count() if count is None else count
    num_partitions = partition_count_for_rows(
        staged.sparkSession, count * len(layout.states)
    )
    topic.publish_new(
        deduplicate_rows(staged.repartition(num_partitions, *STAGED_ROW_KEY)),
        build_messages,
    )


def publish_json_messages(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Publish the staged rows as JSON, which any consumer can decode losslessly."""
    topic = Workspace.of(spark, out).topic(
        "publish_json_messages", STAGED_HEADERS_SCHEMA
    )
    publish_staged(read_dataset(spark, data_dir, "staged_rows"), topic, "json")
    return messages.decode_message(topic.read()).select(
        *STAGED_ROW_KEY, "topic", "msg_key", "msg_value"
    )


def recover_corrupt_messages(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Recover corrupt messages that contain a complete record and save the rest unchanged."""
    workspace = Workspace.of(spark, out)
    log = _read_topic_log(spark, data_dir)
    columns = ["msg_offset", SOURCE_KEY, "recovered"]
    with cached(messages.recover_corrupt(log)) as parsed_df:
        recovered_df = parsed_df.filter("recovered").select(
            *columns, *AMAZON.record_fields
        )
        recovered_df = workspace.save(recovered_df, "recovered_records")
        corrupt_df = workspace.save(
            parsed_df.filter("NOT recovered").select(*log.columns), "still_corrupt"
        )
    corrupt_df = corrupt_df.withColumn("recovered", lit(False)).select(*columns)
    return recovered_df.unionByName(corrupt_df, allowMissingColumns=True)


def compact_topic(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Compact the log to the latest message per cell so new consumers can bootstrap from it."""
    log = Workspace.of(spark, out).save(
        messages.compact(_read_topic_log(spark, data_dir)), "compacted_log"
    )
    period, state, value, total = AMAZON.record_fields
    return messages.parse_usable_messages(log).select(
        SOURCE_KEY, period, state, "msg_offset", value, total, "sent_at", "superseded"
    )


def register_payload_schemas(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Version the observed payload schemas and flag those incompatible with consumers."""
    registry = messages.build_schema_registry(
        read_dataset(spark, data_dir, "topic_messages")
    )
    return Workspace.of(spark, out).save(registry, "payload_schemas")


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each source's messages arrive, to choose a watermark delay."""
    return traffic.message_lateness(_read_topic_log(spark, data_dir))


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose values differ between the keyed table and the latest messages."""
    return messages.reconcile(
        _read_topic_log(spark, data_dir), read_store(spark, data_dir)
    )


def misrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose key does not match their state, which can break per-state ordering."""
    return messages.find_misrouted(_read_topic_log(spark, data_dir))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sources and payloads per day, month and overall to measure duplication."""
    return traffic.estimate_distinct_counts(_read_topic_log(spark, data_dir))


def heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that account for more than 1% of the topic's rows."""
    return traffic.find_heavy_hitters(_read_topic_log(spark, data_dir))

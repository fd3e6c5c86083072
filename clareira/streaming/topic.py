"""Streaming jobs that publish to and consume from the topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clareira.execution import cached
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import history, messages
from clareira.operators.csv_files import HeaderNames, can_publish
from clareira.operators.keyed import latest_by_key
from clareira.plans.messaging import file_outbox, send_files
from clareira.sources.topics import Topic
from clareira.streaming.landing import read_landing_stream
from clareira.streaming.runner import drain, each_batch, read_message_stream
from clareira.workspace import OutputTarget, Workspace

_VALUE_CHANGE_SCHEMA = "old_value string, new_value string"


def publish_landed_files(
    files: DataFrame, workspace: Workspace, names: HeaderNames, layout: Layout = AMAZON
) -> Topic:
    """Publish each file in a stream once, and record those missing a period or total column."""
    outbox = file_outbox(workspace, "stream_publish")
    unsendable_table = workspace.append_table(
        "unsendable_files", files.drop("csv_text").schema
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        unsendable_table.append(batch.filter(~can_publish(names)), tag)
        send_files(batch, outbox, names, layout)

    drain(
        workspace.spark,
        each_batch(files, workspace.checkpoint("publish"), process_batch),
    )
    return outbox.topic


def stream_publish(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    periods: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Publish each newly landed CSV file as keyed messages, and return the decoded topic.

    A file overwritten with different content counts as newly landed. ``periods`` and ``totals``
    list the accepted header names for those columns.
    """
    workspace = Workspace.of(spark, out)
    names = HeaderNames.of(AMAZON, periods, totals)
    topic = publish_landed_files(
        read_landing_stream(workspace, data_dir), workspace, names
    )
    published = messages.from_messages(topic.read())
    period, state, value, total = AMAZON.record_fields
    return published.select(
        "file_id", SOURCE_KEY, "row_no", state, period, value, total
    )


def consume(
    stream: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Append each topic offset once to a table of decoded records, and return that table.

    Corrupt messages also get a row, and are kept with their raw bytes in a quarantine table.
    Messages are deduplicated against the table's partitions for their offset ranges, which avoids
    unbounded streaming state.
    """
    columns = ["msg_offset", SOURCE_KEY, "sent_at", *layout.record_fields, "is_corrupt"]
    is_corrupt = col("is_corrupt")
    # Keep raw bytes only for corrupt messages, so the decoded batch is small enough to cache.
    raw_cols = {name: when(is_corrupt, col(name)) for name in ("msg_key", "msg_value")}
    decoded = messages.decode(stream, layout).withColumns(raw_cols)
    records_table = workspace.offset_log(
        "decoded_records", decoded.select(*columns).schema
    )
    quarantine = workspace.append_table("corrupt_messages", stream.schema)

    def process_batch(batch: DataFrame, tag: str) -> None:
        # The records table is written last, so it alone determines which messages are new.
        with cached(batch.distinct(), fill=False) as deduplicated:
            new_records = records_table.lacking(deduplicated, ["msg_offset"])
            quarantine.append(new_records.filter(is_corrupt), tag)
            records_table.append(new_records, tag)

    drain(
        workspace.spark,
        each_batch(decoded, workspace.checkpoint("consume"), process_batch),
    )
    return records_table.read()


def consume_messages(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Decode the topic into long records, quarantining corrupt messages instead of dropping them."""
    workspace = Workspace.of(spark, out)
    return consume(read_message_stream(workspace, data_dir), workspace)


def track_cell_changes(
    stream: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Append messages that add a cell or change its value to a change table, and return that table.

    Batches must arrive in offset order for each cell, as they do from Kafka; order within a batch
    does not matter. Messages older than their cell's last change go to ``overtaken_messages``.
    """
    cell_key = [*layout.key, layout.state_field]
    records = messages.parse_usable_messages(stream, layout).select(
        *cell_key, "msg_offset", layout.value_field
    )
    schema = f"{records.select('msg_offset', *cell_key).schema.toDDL()}, {_VALUE_CHANGE_SCHEMA}"
    changes_table = workspace.append_table("changed_cells", schema)
    stale_table = workspace.append_table("overtaken_messages", records.schema)
    last_changes_table = workspace.keyed_table("last_changes", schema, cell_key)

    def process_batch(batch: DataFrame, tag: str) -> None:
        previous_changes = last_changes_table.matching(batch.select(*cell_key))
        if last_changes_table.version and not last_changes_table.find(tag):
            stale_table.append(
                history.find_stale_records(batch, previous_changes, layout), tag
            )
        new_changes = changes_table.append(
            history.find_changed_cells(batch, previous_changes, layout), tag
        )
        last_changes_table.upsert(
            latest_by_key(new_changes, cell_key, ["msg_offset"]), tag
        )

    drain(
        workspace.spark,
        each_batch(records, workspace.checkpoint("changed_cells"), process_batch),
    )
    return changes_table.read()


def stream_changed_cells(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Filter the messages resent each day down to new cells and changed values."""
    workspace = Workspace.of(spark, out)
    # Backlog files may not be listed in offset order; Kafka batches are always bounded.
    return track_cell_changes(
        read_message_stream(workspace, data_dir, in_one_batch=True), workspace
    )

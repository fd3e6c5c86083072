"""Copy a topic into one partitioned by key, so that consumers can read it in parallel."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, nvl, octet_length

from clareira.execution import cached, partition_count_for_rows
from clareira.functions.hashing import kafka_partition
from clareira.layout import SOURCE_KEY
from clareira.operators import messages
from clareira.operators.ordered import RunningAggregate, with_running_aggregates
from clareira.sources.offset_log import OffsetLog
from clareira.streaming.runner import drain, each_batch, read_message_stream
from clareira.workspace import OutputTarget, Workspace

PARTITION = "partition_no"
OFFSET_COLUMN = "partition_offset"

# Approximate size of a typical row in a sort, and of a message excluding its key and payload.
_ROW_BYTES = 100
# Block size, in typical rows. Blocks vary in length, so each task gets about ten of them.
_BLOCK_ROWS = 50_000


def _estimate_batch_size(batch_df: DataFrame) -> tuple[int, float]:
    """Return the message count and the mean memory per message, as a multiple of a typical row."""
    message_bytes = sum(
        nvl(octet_length(name), lit(0)) for name in ("msg_key", "msg_value")
    )
    message_count, mean_bytes = batch_df.agg(count("*"), avg(message_bytes)).first()
    return message_count, 1 + (mean_bytes or 0) / _ROW_BYTES


def _add_prior_message_count(
    new_df: DataFrame, routed_df: DataFrame, row_weight: float
) -> DataFrame:
    """Add ``earlier``, the count of preceding messages in the same partition (null for the first)."""
    # A task buffers its messages twice: in the sort for numbering and for the partitioned write.
    buffered_weight = 2 * row_weight
    prior_count = RunningAggregate(F.sum, lit(1))
    block_size = math.ceil(_BLOCK_ROWS / buffered_weight)
    return with_running_aggregates(
        new_df,
        [PARTITION],
        ["msg_offset"],
        routed_df,
        block_size,
        buffered_weight,
        earlier=prior_count,
    )


def repartition_by_key(
    stream_df: DataFrame, workspace: Workspace, target: str, partitions: int
) -> OffsetLog:
    """Append each message exactly once, unchanged, to its key's partition of the ``target`` topic.

    The topic is stored as the workspace table ``topic_<target>``, with one folder per partition.
    Each partition gets consecutive offsets from 0, in source offset order; late messages are
    appended at the end. Offsets are assigned in blocks, so all tasks stay busy even with few keys.
    """
    table_name = "topic_" + re.sub(r"\W", "_", target)
    target_log = workspace.offset_log(
        table_name, f"{stream_df.schema.toDDL()}, {OFFSET_COLUMN} bigint", PARTITION
    )
    # Each write has one row per partition, holding the next offset to assign.
    end_offsets_table = workspace.append_table(
        f"{table_name}_ends", f"{PARTITION} int, next bigint"
    )
    initial_offsets_df = workspace.spark.range(partitions, numPartitions=1).select(
        "id", lit(0)
    )
    if (
        partition_count := end_offsets_table.append(
            initial_offsets_df.toDF(PARTITION, "next"), "created"
        ).count()
    ) != partitions:
        raise ValueError(
            f"{target} has {partition_count} partitions; others would break each key's order"
        )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if end_offsets_table.find(batch_tag):
            return
        start_offsets_df = end_offsets_table.read(end_offsets_table.version)
        message_count, row_weight = _estimate_batch_size(batch_df)
        num_tasks = partition_count_for_rows(
            workspace.spark, round(message_count * row_weight)
        )
        deduplicated_df = batch_df.repartition(num_tasks, "msg_offset").distinct()
        routed_df = deduplicated_df.withColumn(
            PARTITION, kafka_partition("msg_key", partitions)
        )
        with cached(routed_df, fill=False):
            numbered_df = _add_prior_message_count(
                target_log.lacking(routed_df, ["msg_offset"]), routed_df, row_weight
            )
            target_cols = {
                "topic": lit(target),
                OFFSET_COLUMN: col("next") + nvl("earlier", lit(0)),
            }
            output_df = numbered_df.join(
                broadcast(start_offsets_df), PARTITION
            ).withColumns(target_cols)
            appended_df = target_log.append(output_df, batch_tag)
        next_offsets_df = start_offsets_df.union(
            appended_df.select(PARTITION, col(OFFSET_COLUMN) + 1)
        )
        end_offsets_table.append(
            next_offsets_df.groupBy(PARTITION).agg(F.max("next").alias("next")),
            batch_tag,
        )

    drain(
        workspace.spark,
        each_batch(stream_df, workspace.checkpoint(table_name), process_batch),
    )
    return target_log


def repartition_topic(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    target: str = "",
    partitions: int = 6,
) -> DataFrame:
    """Copy the topic into one partitioned by key, with consecutive offsets in each partition.

    ``target`` defaults to ``<topic>_by_key``. Returns each message's partition, offset and size.
    """
    if partitions < 1:
        raise ValueError("a topic needs at least one partition")
    workspace = Workspace.of(spark, out)
    # Backlog files may be listed out of offset order, so read them in a single batch.
    # Kafka batches are always bounded.
    stream_df = read_message_stream(workspace, data_dir, in_one_batch=True)
    target_log = repartition_by_key(
        stream_df, workspace, target or f"{workspace.topic_name}_by_key", partitions
    )
    payload_bytes = octet_length("msg_value").cast("bigint").alias("payload_bytes")
    key_text = messages.key_text().alias("key_text")
    return target_log.read().select(
        PARTITION,
        OFFSET_COLUMN,
        "msg_offset",
        SOURCE_KEY,
        "sent_at",
        key_text,
        payload_bytes,
    )

"""Helpers for opening streams and running them until all available input is processed."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clareira.execution import is_local
from clareira.layout import SOURCE_KEY
from clareira.operators.messages import filter_by_topic
from clareira.session import temporary_settings
from clareira.sources.datasets import stream_dataset
from clareira.sources.topics import KafkaTopic
from clareira.workspace import Workspace

log = logging.getLogger(__name__)

# Use RocksDB because the state has one row per table key, too many to keep on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_log_stream(
    workspace: Workspace, data_dir: str, in_one_batch: bool = False
) -> DataFrame:
    """Stream the message log from Kafka if the workspace has servers, otherwise from ``data_dir``."""
    spark = workspace.spark
    servers = workspace.kafka_servers
    if servers:
        return KafkaTopic(
            spark, f"{SOURCE_KEY} bigint", servers, workspace.topic_name
        ).read_stream()
    return stream_dataset(spark, data_dir, "topic_messages", in_one_batch)


def read_message_stream(
    workspace: Workspace, data_dir: str, in_one_batch: bool = False
) -> DataFrame:
    """Return :func:`read_log_stream` filtered to the workspace's topic."""
    return filter_by_topic(
        read_log_stream(workspace, data_dir, in_one_batch), workspace.topic_name
    )


def each_batch(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``handle(batch_df, batch_tag)`` for each micro-batch.

    A replayed batch gets the same tag.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, f"{query_id}_{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def drain(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the writers concurrently with the ``availableNow`` trigger. A failure stops all of them."""
    queries = []
    settings = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        # Each state partition is a separate RocksDB instance, and Spark defaults to 200 partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    try:
        with temporary_settings(spark, settings):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
            log.info("stream %s has taken all that had arrived", query.id)
    finally:
        for query in queries:
            query.stop()

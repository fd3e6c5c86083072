"""Topics that jobs publish to and consume from.

A message is a row of ``topic``, ``msg_key`` and ``msg_value``; other columns are sent as headers.
The topic adds ``sent_at`` and a unique, monotonically increasing ``msg_offset``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    lit,
    struct,
    try_element_at,
    unix_millis,
)
from pyspark.sql.types import StructType

from clareira.layout import TOPIC
from clareira.operators.keyed import filter_new_keys
from clareira.operators.ordered import numbered
from clareira.sources.datasets import stream_options
from clareira.sources.folders import as_glob, draft_of, glob_paths, make_folder

_MESSAGE_SCHEMA = "topic string, msg_key binary, msg_value binary"
_MESSAGES_PER_CORE_AND_BATCH = 5_000_000

MessageRenderer = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


class Topic(ABC):
    """A named log of messages. ``headers`` is the DDL schema of the header columns."""

    def __init__(self, spark: SparkSession, headers: str, name: str = TOPIC):
        self.spark, self.name = spark, name
        self.headers = StructType.fromDDL(headers)
        self.schema = StructType.fromDDL(f"{headers}, {_MESSAGE_SCHEMA}")

    @abstractmethod
    def publish(self, rows: DataFrame, render: MessageRenderer = unchanged) -> None:
        """Render ``rows`` as messages and append them, blocking until all are written.

        A topic may have to materialize ``rows``, so steps that explode one row into many messages
        belong in ``render``. It must be deterministic and must not shuffle.
        """

    @abstractmethod
    def log(self) -> DataFrame:
        """Return all published messages with their offsets and timestamps."""

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Read the log as a stream, starting from the earliest offset."""

    def read(self) -> DataFrame:
        """Return the published messages without their offsets and timestamps."""
        return self.log().select(*self.schema.names)

    def is_empty(self) -> bool:
        return self.log().isEmpty()

    def publish_new(self, rows: DataFrame, render: MessageRenderer = unchanged) -> None:
        """Publish only the :meth:`unsent` messages, so that a retry creates no duplicates."""
        if self.is_empty():
            self.publish(rows, render)
        else:
            self.publish(self.unsent(render(rows)))

    def unsent(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages that are not yet in the topic.

        A message is identified by its headers and key. The first header should increase over time.
        """
        return filter_new_keys(
            messages_df, self.read(), [*self.headers.names, "msg_key"]
        )

    def _addressed(self, messages_df: DataFrame, *extra_cols: str) -> DataFrame:
        return messages_df.withColumn("topic", lit(self.name)).select(
            *self.schema.names, *extra_cols
        )


class FolderTopic(Topic):
    """One producer's portion of a topic stored as Parquet files under ``folder``.

    Each write goes to ``<producer>/first_offset=<n>`` and is assigned the topic's next contiguous
    offsets, in partition and row order. It is renamed to that path only once complete, so
    consumers never see a partial write. Producers must not write concurrently.
    """

    def __init__(
        self, spark: SparkSession, headers: str, folder: str, producer: str, name: str
    ):
        super().__init__(spark, headers, name)
        self.folder = folder
        self.path = f"{folder}/{producer}"
        self._logged = (
            f"{self.schema.toDDL()}, msg_offset bigint, sent_at timestamp_ntz"
        )
        make_folder(spark, self.path)

    def publish(self, rows: DataFrame, render: MessageRenderer = unchanged) -> None:
        first_offset = self._next_offset()
        now = convert_timezone(None, lit("UTC"), F.now())
        with numbered(rows, "msg_offset", first_offset, render) as (
            messages_df,
            message_count,
        ):
            if message_count:
                timestamped_df = self._addressed(messages_df, "msg_offset").withColumn(
                    "sent_at", now
                )
                with draft_of(
                    self.spark, f"{self.path}/first_offset={first_offset}"
                ) as temp_path:
                    timestamped_df.write.parquet(temp_path, mode="append")

    def log(self) -> DataFrame:
        reader = self.spark.read.schema(self._logged)
        return reader.parquet(as_glob(self.path), recursiveFileLookup=True)

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._logged).options(
            **stream_options(self.spark)
        )
        return reader.parquet(as_glob(self.path), recursiveFileLookup=True)

    def is_empty(self) -> bool:
        return not glob_paths(self.spark, self.path, "first_offset=*/*.parquet")

    def _next_offset(self) -> int:
        write_paths = glob_paths(self.spark, self.folder, "*/first_offset=*")
        if not write_paths:
            return 0
        first_offset, latest_path = max(
            (int(parts[-1].partition("=")[2]), "/".join(parts)) for parts in write_paths
        )
        offsets_df = self.spark.read.schema("msg_offset bigint").parquet(
            as_glob(latest_path)
        )
        return (offsets_df.agg(F.max("msg_offset")).first()[0] or first_offset) + 1


class KafkaTopic(Topic):
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        headers: str,
        bootstrap_servers: str,
        name: str = TOPIC,
    ):
        super().__init__(spark, headers, name)
        self.options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "includeHeaders": "true",
        }
        num_cores = spark.sparkContext.defaultParallelism
        # Low-cardinality keys land in only a few Kafka partitions, so read each with several tasks.
        self.read_options = {"startingOffsets": "earliest", "minPartitions": num_cores}
        self.stream_options = {
            "maxOffsetsPerTrigger": _MESSAGES_PER_CORE_AND_BATCH * num_cores
        }

    def publish(self, rows: DataFrame, render: MessageRenderer = unchanged) -> None:
        records_df = to_kafka_records(self._addressed(render(rows)), self.headers.names)
        records_df.write.format("kafka").options(**self.options).save()

    def log(self) -> DataFrame:
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        return self._load(self.spark.readStream.options(**self.stream_options))

    def _load(self, reader) -> DataFrame:
        reader = reader.format("kafka").options(**self.options, **self.read_options)
        return from_kafka_records(reader.load(subscribe=self.name), self.headers)


def to_kafka_records(messages_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    header_entries = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in headers
    ]
    return messages_df.select(
        "topic",
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*header_entries).alias("headers"),
    )


def from_kafka_records(records_df: DataFrame, headers: StructType) -> DataFrame:
    """Convert Kafka source records to the schema of the ``topic_messages`` dataset.

    Kafka offsets are only unique within a partition, so ``msg_offset`` is a struct of timestamp,
    partition and offset: the last two identify a message, and the timestamp orders it across
    partitions. Use broker-assigned timestamps (``LogAppendTime``) so that they never decrease.
    """

    def get_header(name: str):
        header_entries = F.filter("headers", lambda entry: entry["key"] == name)
        return try_element_at(header_entries, lit(-1))["value"].cast("string")

    composite_offset = struct(
        unix_millis("timestamp").alias("millis"), "partition", "offset"
    )
    return records_df.select(
        composite_offset.alias("msg_offset"),
        "topic",
        *[
            get_header(field.name).try_cast(field.dataType).alias(field.name)
            for field in headers
        ],
        convert_timezone(None, lit("UTC"), "timestamp").alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )

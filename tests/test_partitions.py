"""Tests for repartitioning a topic by message key."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from clareira import execution
from clareira.functions.hashing import murmur2, kafka_partition
from clareira.operators.ordered import BLOCK_ROWS_SETTING
from clareira.streaming import partitions
from clareira.streaming.partitions import repartition_topic
from clareira.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    evaluate_column_function,
    run_reference_sql,
    rows_of,
    write_datasets,
)

DAY = datetime(2026, 9, 7)

# Signed murmur2 test vectors published by Kafka clients for validating other implementations.
KNOWN_HASHES = {
    "21": -973932308,
    "abc": 479470107,
    "foobar": -790332482,
    "a-little-bit-long-string": -985981536,
    "a-little-bit-longer-string": -1486304829,
}


def test_partition_assignment_matches_kafka_producer(spark):
    hashes = evaluate_column_function(
        spark, lambda key: murmur2(key.cast("binary")), list(KNOWN_HASHES)
    )
    assert hashes == [value % 2**32 for value in KNOWN_HASHES.values()]
    keys = ["acre", "amazonas", "rondonia", None]
    assert evaluate_column_function(
        spark, lambda key: kafka_partition(key.cast("binary"), 6), keys
    ) == [1, 4, 5, 0]


def test_blockwise_repartition_preserves_messages_and_rejects_partition_count_change(
    spark, folders, tmp_path
):
    session = spark.newSession()
    data_dir = folders["awkward"]
    session.conf.set(BLOCK_ROWS_SETTING, 20)
    workspace = Workspace(session, tmp_path)
    assignments = rows_of(repartition_topic(session, data_dir, workspace, "by-state"))
    assert_same_rows(assignments, run_reference_sql("repartition_topic", data_dir).rows)
    repartitioned_df = session.table(f"{workspace.namespace}.topic_by_state")
    messages = brute_force.read_topic_log(data_dir).items()
    expected = [
        (offset, "by-state", message["msg_key"], message["msg_value"])
        for offset, message in messages
    ]
    actual_df = repartitioned_df.select("msg_offset", "topic", "msg_key", "msg_value")
    assert_same_rows(rows_of(actual_df), expected)
    with pytest.raises(ValueError, match="has 6 partitions"):
        repartition_topic(session, data_dir, workspace, "by-state", partitions=7)


def test_task_count_scales_with_payload_size(spark, tmp_path, monkeypatch):
    session, task_counts = spark.newSession(), []
    session.conf.set(execution.ROWS_PER_TASK_KEY, 25_000)

    def cached_spy(df, **kwargs):
        task_counts.append(df.rdd.getNumPartitions())
        return execution.cached(df, **kwargs)

    # Synthetic data: a small number of large messages, all with the same key.
    messages = [
        (offset, "dados", 7, DAY, b"para", b"x" * 25_000) for offset in range(2_000)
    ]
    data_dir = write_datasets(tmp_path / "in", {"topic_messages": messages})
    monkeypatch.setattr(partitions, "cached", cached_spy)
    repartitioned_df = repartition_topic(session, data_dir, str(tmp_path / "out"))
    offsets = rows_of(repartitioned_df.select("partition_offset", "msg_offset"))
    assert sorted(offsets) == [(offset, offset) for offset in range(2_000)]
    files = tmp_path.glob("out/tables/topic_dados_by_key/*/*/*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 700
    assert task_counts[0] >= 20


def test_repartition_preserves_order_with_null_messages_and_duplicate_offsets(
    spark, tmp_path
):
    # Synthetic data: offset 1 is an exact duplicate, and offset 2 comes from two sources.
    offset_source_pairs = [(1, 7), (1, 7), (2, 7), (2, 8), (3, 7)]
    messages = [
        (offset, "dados", source, DAY, None, None)
        for offset, source in offset_source_pairs
    ]
    data_dir = write_datasets(tmp_path / "in", {"topic_messages": messages})
    repartitioned_df = repartition_topic(spark, data_dir, str(tmp_path / "out")).drop(
        "source_id"
    )
    expected = [
        (0, partition_offset, offset, DAY, None, None)
        for partition_offset, offset in enumerate([1, 2, 2, 3])
    ]
    assert rows_of(repartitioned_df) == expected

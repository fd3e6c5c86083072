"""Tests for keyed tables, append-only tables and their storage folders."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from clareira import Workspace
from clareira.execution import materialize, scratch, get_checkpoint_dir
from clareira.sources.datasets import read_dataset
from clareira.sources.folders import exists
from clareira.sources.keyed_tables import ChangeCounts
from clareira.sources.offset_log import RANGE_BITS
from clareira.sources.tables import BUCKETS_SETTING
from clareira.workspace import read_store
from tests.helpers import rows_of

SCHEMA = "id string, cell string, seq int"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(workspace, frame):
    return workspace.keyed_table(
        "cells", SCHEMA, ["id"], frame(("a", "1", 0), ("b", "2", 0))
    )


def test_latest_record_replaces_whole_row_and_deleted_keys_can_be_reinserted(
    spark, table, frame
):
    snapshot_df = table.read()
    table.upsert_by_key(frame(("a", None, 2), ("a", "9", 1), ("c", "3", 1)), ["seq"])
    table.delete(frame(("b", None, 0), ("c", None, 0), ("unknown", None, 0)))
    table.upsert(frame(("c", "4", 3)))
    assert rows_of(table.read()) == [("a", None, 2), ("c", "4", 3)]
    assert rows_of(spark.table(table.name)) == rows_of(table.read())
    assert rows_of(snapshot_df) == [("a", "1", 0), ("b", "2", 0)]


@pytest.mark.parametrize("key", ["", None])
def test_invalid_key_fails_write_and_leaves_table_unchanged(
    workspace, table, frame, key
):
    with pytest.raises(Exception, match="cannot be null or empty"):
        table.upsert_by_key(frame(("a", "9", 1), (key, "9", 1)), ["seq"])
    reopened = workspace.keyed_table("cells", SCHEMA, ["id"])
    reopened.upsert(frame(("c", "3", 1)))
    assert rows_of(reopened.read()) == [("a", "1", 0), ("b", "2", 0), ("c", "3", 1)]


def test_late_rows_and_replayed_writes_are_ignored(table, frame):
    table.upsert(frame(("a", "new", 5)), tag="batch-1")
    table.upsert(frame(("a", "replayed", 6)), tag="batch-1")
    table.upsert_newer(frame(("a", "late", 4), ("b", "newer", 1)), ["seq"])
    assert rows_of(table.read()) == [("a", "new", 5), ("b", "newer", 1)]


def test_table_reopened_from_folder_retains_rows(spark, workspace, table, frame):
    table.delete(frame(("a", None, 0)))
    new_workspace = Workspace(
        spark, workspace.folder, namespace=f"{workspace.namespace}_new"
    )
    reopened = new_workspace.keyed_table(
        "cells", SCHEMA, ["id"], frame(("ignored", "0", 0))
    )
    assert rows_of(spark.table(reopened.name)) == [("b", "2", 0)]


def test_single_key_update_reads_and_writes_one_bucket(workspace, frame):
    rows = [(str(i), "old", 0) for i in range(100)]
    table = workspace.keyed_table("wide", SCHEMA, ["id"], frame(*rows))
    initial_files = set(table.read().inputFiles())
    update_df = frame(("7", "new", 1))
    assert len(initial_files) == table.buckets
    assert len(table.matching(update_df.select("id")).inputFiles()) == 1
    table.upsert(update_df)
    assert len(set(table.read().inputFiles()) - initial_files) == 1
    old_rows, new_rows = map(set, map(rows_of, table.rewritten_since(1)))
    assert (
        old_rows ^ new_rows == {("7", "old", 0), ("7", "new", 1)} and len(old_rows) < 30
    )


def test_table_retains_bucket_count_from_first_write(spark, workspace, frame):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, 3)
    Workspace(session, workspace.folder).keyed_table(
        "few", SCHEMA, ["id"], frame((None, "1", 0))
    )
    reopened = workspace.keyed_table("few", SCHEMA, ["id"])
    reopened.upsert(frame((None, "2", 1)))
    assert reopened.buckets == 3 and rows_of(reopened.read()) == [(None, "2", 1)]


def get_input_files(table):
    return set(table.read().inputFiles())


def test_merge_returns_change_counts_and_skips_noop_rewrites(table, frame):
    initial_files = get_input_files(table)
    assert table.merge(frame(("a", "1", 0)), frame(("a", "", 0), ("x", "", 0))) == (
        0,
        0,
        0,
    )
    assert get_input_files(table) == initial_files
    upserts_df = frame(("a", None, 0), ("c", "3", 0))
    deletes_df = frame(*[("b", "", 0), ("x", "", 0)] * 2)
    assert table.merge(upserts_df, deletes_df) == ChangeCounts(
        inserted=1, updated=1, deleted=1
    )
    assert table.delete(table.read()).deleted == 2 and table.read().isEmpty()


def test_small_upsert_to_skewed_source_rewrites_small_fraction_of_table(
    spark, workspace
):
    source_col = (
        when(col("id") % 3 == 0, 1).otherwise(col("id") % 5_000).alias("source_id")
    )
    df = spark.range(1_000_000).select(
        source_col, col("id").alias("period"), lit(0).alias("n")
    )
    key_columns = ["source_id", "period"]
    table = workspace.keyed_table("large", df.schema, key_columns, df, key_columns)
    initial_files = get_input_files(table)
    updates_df = df.filter("source_id = 1 AND period < 86")
    assert table.buckets == 244
    assert (
        table.upsert(updates_df) == (0, 0, 0)
        and get_input_files(table) == initial_files
    )
    assert table.upsert(updates_df.withColumn("n", lit(1))).updated == 30
    assert (
        spark.read.parquet(*get_input_files(table) - initial_files).count()
        < 0.125 * 1_000_000
    )


def test_bucket_count_increases_as_table_grows(spark, workspace):
    def make_df(num_rows):
        return spark.range(num_rows).withColumn("n", lit(0))

    table = workspace.keyed_table("growing", make_df(0).schema, ["id"], make_df(10))
    table.upsert(make_df(70_000), "grown")
    reopened = workspace.keyed_table("growing", make_df(0).schema, ["id"])
    assert (table.buckets, reopened.buckets) == (17, 17) and reopened.find("grown")
    assert (
        reopened.delete(make_df(1)).deleted == 1
        and spark.table(table.name).count() == 69_999
    )
    assert [df.count() for df in reopened.rewritten_since(1)] == [10, 69_999]


def test_seed_rows_are_inserted_even_if_another_job_wrote_first(workspace, frame):
    workspace.keyed_table("late", SCHEMA, ["id"]).upsert(frame(("a", "newer", 1)))
    table = workspace.keyed_table(
        "late", SCHEMA, ["id"], frame(("a", "1", 0), ("b", "2", 0))
    )
    assert rows_of(table.read()) == [("a", "newer", 1), ("b", "2", 0)]


def test_read_store_resolves_custom_table_name_and_rejects_ambiguity(
    spark, workspace, folders
):
    stored_df = read_dataset(spark, folders["awkward"], "stored_rows")
    Workspace(spark, workspace.folder, store_name="areas").store(stored_df)
    assert read_store(spark, workspace.folder).count() == stored_df.count()
    workspace.store()
    with pytest.raises(ValueError, match="areas, store"):
        read_store(spark, workspace.folder)


def scans_of(plan):
    """Return the Parquet scan nodes of an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return scans_of(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return scans_of(plan.plan())
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return (
        [plan]
        if "Scan parquet" in plan.nodeName()
        else sum(map(scans_of, children), [])
    )


def test_batch_with_one_old_duplicate_scans_only_two_log_partitions(spark, workspace):
    range_size = 2**RANGE_BITS
    log = workspace.offset_log("log", "msg_offset bigint")
    for start in (-5 * range_size, 5 * range_size):
        log.append(
            spark.range(start, start + 10 * range_size, range_size // 4, 1).toDF(
                "msg_offset"
            )
        )
    batch = [(-3 * range_size,), (14 * range_size + 1,), (15 * range_size,)]
    unseen_df = log.lacking(
        spark.createDataFrame(batch, "msg_offset bigint"), ["msg_offset"]
    )
    assert sorted(unseen_df.collect()) == batch[1:]
    (scan,) = scans_of(unseen_df._jdf.queryExecution().executedPlan())
    assert (
        scan.metrics().apply("numPartitions").value()
        == 2
        < len(log.read().inputFiles())
        == 20
    )


def test_append_new_deduplicates_by_key_and_is_idempotent(workspace, frame):
    log = workspace.append_table("log", SCHEMA)
    log.append_new(frame(("a", "", 1), ("a", "", 1), ("c", "", 3)), ["seq"], "one")
    second_df = frame(("b", "", 2), ("c", "", 3))
    assert [rows_of(log.append_new(second_df, ["seq"], "two")) for _ in "12"] == [
        [("b", "", 2)]
    ] * 2
    assert rows_of(log.read().select("seq")) == [(1,), (2,), (3,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    file_path = (
        materialize(spark.range(3)).select(col("_metadata.file_path")).first()[0]
    )
    assert get_checkpoint_dir(spark).removeprefix("file:") in file_path


def test_scratch_files_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3).coalesce(1))
        result_df = materialize(temp_df)
    assert not exists(spark, temp_df.inputFiles()[0]) and result_df.count() == 3


def test_missing_checkpoint_dir_on_cluster_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))

"""Tests for the CSV file, staging table and topic sources."""

from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql.functions import lit, raise_error, timestamp_seconds
from pyspark.sql.types import StructType

from clareira.operators.snapshots import drop_last_row, take_last_row
from clareira.plans.files import copy_staging
from clareira.sources import csv_folders, topics
from clareira.sources.datasets import read_dataset
from clareira.sources.source_files import (
    file_name,
    read_source_files,
    write_source_files,
)
from clareira.sources.staging import (
    StagingFiles,
    split_skewed_slices,
    build_slice_counts_sql,
    build_time_predicates,
)
from tests import awkward
from tests.helpers import rows_of, write_datasets

ROW_SCHEMA = "source_id bigint, place int, a string, b string"


def test_writes_one_file_per_source_and_overwrite_preserves_other_sources(
    spark, tmp_path
):
    folder = tmp_path / "odd name %41 #é"
    rows = [(1, 2, 'say "x"', "a,b"), (1, 1, None, " é\\"), (2, 1, "1", "")]
    rows.append((-7, None, None, None))
    written_df = write_source_files(
        spark.createDataFrame(rows, ROW_SCHEMA), str(folder), "ab", "place"
    )
    assert rows_of(written_df) == [(-7, 0), (1, 2), (2, 1)]
    overwrite_df = spark.createDataFrame([(2, 1, "x\ny", "2")], ROW_SCHEMA)
    write_source_files(overwrite_df, str(folder), "ab", "place")

    records = {-7: "", 1: ', é\\\r\n"say ""x""","a,b"\r\n', 2: '"x\ny",2\r\n'}
    expected = {source: f"a,b\r\n{text}" for source, text in records.items()}
    on_disk = {
        path: path.read_bytes().decode() for path in folder.rglob("*") if path.is_file()
    }
    assert on_disk == {
        folder / file_name(source): text for source, text in expected.items()
    }
    assert (
        dict(rows_of(read_source_files(written_df.drop("records"), str(folder))))
        == expected
    )


def test_failed_write_leaves_existing_file_intact(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, "old", "")], ROW_SCHEMA)
    write_source_files(df, str(tmp_path), "ab", "place")
    failing_df = df.withColumn("a", raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        write_source_files(failing_df, str(tmp_path), "ab", "place")
    assert (tmp_path / file_name(1)).read_bytes() == b"a,b\r\nold,\r\n"


def test_parses_source_id_from_file_name_and_lists_unidentified_files(spark, tmp_path):
    (tmp_path / "later").mkdir()
    contents = {"12.csv": "a\r\n", "later/12_b.csv": "b\n\n", "7.CSV": "c"}
    unidentified_names = ["2024-05-01_east.csv", "9_notes.txt", "north.csv"]
    for name, text in (contents | dict.fromkeys(unidentified_names, "d")).items():
        (tmp_path / name).write_bytes(text.encode())
    files_df = csv_folders.read_landing_folder(spark, str(tmp_path))
    expected = [(12, "a\r\n"), (12, "b\n\n"), (7, "c")]
    assert rows_of(files_df.select("source_id", "csv_text")) == expected
    assert files_df.select("file_id").distinct().count() == 3
    unidentified_rows = rows_of(
        csv_folders.find_unidentified_files(spark, str(tmp_path))
    )
    assert [
        path.rpartition("/")[2] for path, in unidentified_rows
    ] == unidentified_names


def test_configured_source_id_overrides_file_name(spark, tmp_path):
    (tmp_path / "2024_05_01.csv").write_text("a")
    session = spark.newSession()
    session.conf.set(csv_folders.SOURCE_SETTING, 9)
    assert (
        csv_folders.read_landing_folder(session, str(tmp_path)).first().source_id == 9
    )


def test_reads_parquet_and_raw_csv_files_but_rejects_two_message_logs(
    spark, workspace, tmp_path
):
    timestamp = awkward.START_TIMES[0]
    output_dir = tmp_path / "out"
    log = [(0, "dados", 1, timestamp, b"", b"")]
    data_dir = write_datasets(
        output_dir, {"csv_files": [(1, 1, timestamp, "a")], "topic_messages": log}
    )
    (output_dir / "csv_files").mkdir()
    (output_dir / "csv_files" / "2.csv").write_text("b")
    assert rows_of(read_dataset(spark, data_dir, "csv_files").select("csv_text")) == [
        ("a",),
        ("b",),
    ]
    messages_df = read_dataset(spark, data_dir, "topic_messages").drop("msg_offset")
    workspace.topic("job", "source_id bigint").publish(messages_df)
    with pytest.raises(ValueError, match="two message logs"):
        read_dataset(spark, data_dir, "topic_messages")


def test_finds_footer_in_file_with_multiple_splits(spark, tmp_path):
    path = tmp_path / "large.csv"
    body = "".join(f"{i},1\n" for i in range(5000))
    path.write_text(f"x,y\n{body}Var.,2%,extra\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    schema = StructType.fromDDL("ano string, total string")
    scanned_df = csv_folders.scan_csv(session, str(path), schema, multi_line=False)
    assert scanned_df.rdd.getNumPartitions() > 4
    footer_df = take_last_row(scanned_df, ["file_path"], "place").select("ano", "total")
    assert rows_of(footer_df) == [("Var.", "2%")]
    assert (
        drop_last_row(scanned_df, ["file_path"], "place").filter("total = '1'").count()
        == 5000
    )


@pytest.mark.parametrize("readers", [1, 2, 7, 500])
@pytest.mark.parametrize(
    "step", [timedelta(0), timedelta(microseconds=1), timedelta(days=3)]
)
def test_partition_predicates_match_every_row_exactly_once(readers, step):
    timestamps = [datetime(2026, 9, 1) + i * step for i in range(20)]
    # Rows inserted after the bounds were read may fall outside them.
    predicates = build_time_predicates(
        "seen", str(timestamps[2]), str(timestamps[-3]), readers
    )
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE staged AS SELECT unnest(?) AS seen", [[*timestamps, None]]
        )
        match_count_sql = " + ".join(
            f"coalesce(CAST(({predicate}) AS INTEGER), 0)" for predicate in predicates
        )
        assert conn.execute(
            f"SELECT DISTINCT {match_count_sql} FROM staged"
        ).fetchall() == [(1,)]
    assert len(predicates) <= readers


@pytest.mark.parametrize("bulk_rows", [0, 1000, 3000])
def test_single_timestamp_bulk_load_is_balanced_across_readers(bulk_rows):
    # Synthetic skew: a bulk load of one source, then a row per minute with negative or null row_no.
    table_sql = f"""
        SELECT TIMESTAMP '2026-09-01' + INTERVAL (greatest(n - {bulk_rows}, 0)) MINUTE AS seen,
            CASE WHEN n < {bulk_rows} THEN n WHEN n % 50 > 0 THEN -n END AS row_no
        FROM range(3000) numbers(n)
    """
    with duckdb.connect() as conn:

        def run_query(columns):
            return conn.execute(f"SELECT {columns} FROM ({table_sql})").fetchall()

        time_predicates = build_time_predicates(
            "seen", *run_query("min(seen)::text, max(seen)::text")[0], 8
        )
        predicates = split_skewed_slices(
            time_predicates,
            run_query(build_slice_counts_sql(time_predicates))[0],
            "row_no",
            8,
        )
        match_count_sql = " + ".join(
            f"coalesce(CAST(({predicate}) AS INTEGER), 0)" for predicate in predicates
        )
        assert run_query(f"DISTINCT {match_count_sql}") == [(1,)]
        assert max(run_query(build_slice_counts_sql(predicates))[0]) <= 1.5 * 3000 / 8


def test_empty_staging_table_uses_one_reader():
    assert split_skewed_slices(
        build_time_predicates("seen", None, None, 8), [0], "row_no", 8
    ) == ["1 = 1"]


def test_copy_staging_overwrites_on_rerun_and_validates_row_count(workspace, tmp_path):
    staged_rows = awkward.generate_datasets()["staged_rows"]
    path = f"{write_datasets(tmp_path / 'data', {'staged_rows': staged_rows})}/staged_rows.parquet"
    assert [copy_staging(StagingFiles(path), workspace).count() for _ in "12"] == [
        len(staged_rows)
    ] * 2

    class OvercountingStagingFiles(StagingFiles):
        def count(self, spark):
            return super().count(spark) + 1

    with pytest.raises(RuntimeError, match="were copied"):
        copy_staging(OvercountingStagingFiles(path), workspace)


def test_republishing_appends_only_new_messages(spark, workspace):
    def make_messages(*file_ids):
        rows = [
            (file_id, key, b"{}") for file_id in file_ids for key in (b"acre", b"para")
        ]
        return spark.createDataFrame(
            rows, "file_id bigint, msg_key binary, msg_value binary"
        )

    topic = workspace.topic("job", "file_id bigint")
    topic.publish_new(make_messages(1, 3))
    topic.publish_new(make_messages(1, 2, 3, 4))
    assert rows_of(topic.read().drop("topic")) == rows_of(make_messages(1, 2, 3, 4))


def test_headers_round_trip_through_kafka_records(spark):
    header_schema = StructType.fromDDL("source_id bigint, scraped_at timestamp_ntz")
    sent_rows = [(7, datetime(2026, 3, 8, 2, 30, 0, 1), "dados", b"acre", b"\xff")]
    schema = f"{header_schema.toDDL()}, topic string, msg_key binary, msg_value binary"
    messages_df = spark.createDataFrame(sent_rows, schema)
    kafka_df = topics.to_kafka_records(messages_df, header_schema.names).withColumns(
        {"offset": lit(5), "partition": lit(2), "timestamp": timestamp_seconds(lit(60))}
    )
    received_df = topics.from_kafka_records(kafka_df, header_schema)
    assert rows_of(received_df.select(*messages_df.columns)) == sent_rows
    metadata_df = received_df.select(
        "msg_offset.partition", "msg_offset.offset", "sent_at"
    )
    assert rows_of(metadata_df) == [(2, 5, datetime(1970, 1, 1, 0, 1))]


def test_producers_share_folder_topic_with_increasing_offsets(spark, workspace):
    for job, value in (("one", b"1"), ("two", b"2"), ("one", b"3")):
        df = spark.createDataFrame(
            [(7, b"k", value)] * 2, ["source_id", "msg_key", "msg_value"]
        )
        workspace.topic(job, "source_id bigint").publish(df)
    log = (
        read_dataset(spark, workspace.folder, "topic_messages")
        .orderBy("msg_offset")
        .collect()
    )
    assert b"".join(message.msg_value for message in log) == b"112233"
    assert len({message.msg_offset for message in log if message.sent_at}) == 6


def test_offsets_are_consecutive_and_in_order_at_any_task_count(spark, workspace):
    topic = workspace.topic("job", "id bigint")
    sent_ids = []
    for start, num_partitions in ((0, 1), (100, 7), (200, 40), (300, 3)):
        # Some partitions are empty, and the last write has no messages at all.
        df = spark.range(start, start + 100, 1, num_partitions).filter(
            "id % 50 > 30 AND id < 300"
        )
        topic.publish(df.withColumns({"msg_key": lit(b""), "msg_value": lit(b"")}))
        sent_ids += [i for i in range(start, min(start + 100, 300)) if i % 50 > 30]
    assert sorted(rows_of(topic.log().select("msg_offset", "id"))) == list(
        enumerate(sent_ids)
    )


def test_kafka_reads_are_parallelized_and_rate_limited(spark):
    topic = topics.KafkaTopic(spark, "source_id bigint", "broker.invalid:9092")
    assert topic.read_options["minPartitions"] == spark.sparkContext.defaultParallelism
    assert topic.stream_options["maxOffsetsPerTrigger"] > 0

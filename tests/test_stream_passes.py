"""Tests that streams into the keyed table avoid redundant reads. All rows are synthetic."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from clareira import AMAZON
from clareira.sources.datasets import SCHEMAS
from clareira.streaming import store
from tests.helpers import assert_same_rows, rows_of, write_datasets

DAY = date(2026, 9, 7)
MOMENT = datetime(2026, 9, 7, 6)
RUN_MESSAGE_SCHEMA = (
    "run_day date, source_id bigint, used_fetch_id bigint, fetched_at timestamp_ntz, row_no int, "
    "msg_offset bigint, msg_value binary"
)


def make_record(offset, period, state, value, source=7):
    return DAY, source, 1, MOMENT, offset // 9, offset, period, state, value, "45"


def make_row_records(row_no, period, value, source=7):
    indexed_states = enumerate(AMAZON.states, start=9 * row_no)
    return [
        make_record(offset, period, state, value, source)
        for offset, state in indexed_states
    ]


def make_payload(values):
    return str(dict(zip(AMAZON.record_fields, values))).encode()


@pytest.fixture
def stream_of(spark, tmp_path):
    def make_stream(records):
        messages = [(*record[:6], make_payload(record[6:])) for record in records]
        spark.createDataFrame(messages, RUN_MESSAGE_SCHEMA).write.parquet(
            str(tmp_path / "topic")
        )
        return spark.readStream.schema(RUN_MESSAGE_SCHEMA).parquet(
            str(tmp_path / "topic")
        )

    return make_stream


def test_merge_runs_reads_batch_once_for_valid_and_rejected_records(
    workspace, stream_of, monkeypatch
):
    input_row_counts = []

    def drain(_, writer):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )

    keyed = [
        *make_row_records(0, "2020", "1"),
        *make_row_records(1, "2020*", "2"),
        *make_row_records(2, "1", "3", None),
    ]
    invalid_states = [
        make_record(27, "2020", "bahia", "4"),
        make_record(28, "2020", None, "4"),
    ]
    duplicates = [make_record(29, "total", "para", "it's")] * 2
    keyless = [
        *duplicates,
        make_record(30, None, None, None, None),
        *make_row_records(4, "", ""),
    ]
    monkeypatch.setattr(store, "drain", drain)
    table = workspace.store()
    records = [*keyed, *invalid_states, *keyless]
    runs_table = store.merge_runs(stream_of(records), table, workspace)
    expected = [(7, "2020", *"2" * 9, "45"), (None, "1", *"3" * 9, "45")]
    assert_same_rows(rows_of(table.read()), expected)
    assert rows_of(runs_table.read().select("ano", "messages")) == [
        ("1", 9),
        ("2020", 20),
    ]
    assert runs_table.columns == [*table.columns, "messages"]
    rejected_df = workspace.spark.table(f"{workspace.namespace}.rejected_run_records")
    assert_same_rows(rows_of(rejected_df.drop("commit_no")), keyless)
    assert input_row_counts == [len(records)]


def test_merge_runs_looks_up_only_incomplete_rows(
    spark, workspace, stream_of, monkeypatch
):
    existing_rows = [(7, period, *"0" * 10) for period in ("2020", "2021")]
    table = workspace.store(
        spark.createDataFrame(existing_rows, f"source_id bigint, {AMAZON.ddl}")
    )
    lookup_keys = []
    original_matching = table.matching
    monkeypatch.setattr(
        table,
        "matching",
        lambda df: lookup_keys.extend(rows_of(df)) or original_matching(df),
    )
    records = [
        *make_row_records(0, "2020", ""),
        make_record(9, "2021", "acre", "1.234"),
    ]
    store.merge_runs(stream_of(records), table, workspace)
    expected = [(7, "2020", *[None] * 9, "45"), (7, "2021", "1234", *"0" * 8, "45")]
    assert_same_rows(rows_of(table.read()), expected)
    assert lookup_keys == [(7, "2021")]


def test_staged_rows_are_cleaned_once_and_stored_without_extra_jobs(
    spark, workspace, tmp_path, monkeypatch
):
    plans = []
    job_ids = []
    original_each_batch = store.each_batch
    sc = spark.sparkContext

    def spy_each_batch(df, checkpoint, handler, mode):
        def handle_and_record_jobs(batch_df, tag):
            handler(batch_df, tag)
            job_group = sc.getLocalProperty("spark.jobGroup.id")
            job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))

        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_each_batch(df, checkpoint, handle_and_record_jobs, mode)

    older = (7, MOMENT, 1, "2020", *"1" * 10)
    newer = (7, MOMENT, 2, "2020*", None, "", *"x2345678")
    keyless = [
        (7, MOMENT, 3 + n, period, *"3" * 10)
        for n, period in enumerate([None, "", "soma"])
    ]
    data_dir = write_datasets(
        tmp_path / "in", {"staged_rows": [older, newer, *keyless] * 2}
    )
    monkeypatch.setattr(store, "each_batch", spy_each_batch)
    stored_df = store.staging_to_store(spark, data_dir, workspace)
    assert rows_of(stored_df) == [(7, "2020", None, None, "", *"2345678")]
    rejected_df = spark.table(f"{workspace.namespace}.rejected_staged_rows")
    assert_same_rows(rows_of(rejected_df.drop("commit_no")), keyless)
    # One job quarantines rejected rows, one sizes the new table and one writes it.
    assert 0 < len(job_ids) <= 3
    assert plans[0].count("regexp_replace") == 1


def test_staging_source_with_row_count_is_scanned_once(spark, workspace):
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(
        [(7, MOMENT, n, str(n), *"1" * 10) for n in range(5)], 1
    )
    staged_df = spark.createDataFrame(
        rdd.map(lambda row: rows_read.add(1) or row), SCHEMAS["staged_rows"]
    )
    staging = SimpleNamespace(read=lambda _: staged_df, count=lambda _: 5)
    assert store.staging_to_store(spark, "", workspace, staging).count() == 5
    assert rows_read.value == 5

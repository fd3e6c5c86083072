"""Incremental runs in one workspace: next-day runs, retries and late data, on synthetic pages."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, timestamp_seconds
from pyspark.sql.types import StructType

from clareira import AMAZON
from clareira.operators import csv_files, fetch_log, pages, traffic
from clareira.plans.messaging import csv_to_messages
from clareira.plans.scraping import scrape_and_publish, scrape_to_csv
from clareira.sources.datasets import read_dataset
from clareira.sources.topics import from_kafka_records
from clareira.streaming.cell_offsets import STATE_NAME, _combine_by_state_key
from clareira.streaming.monitoring import stream_fetch_outages, stream_publish_runs
from clareira.streaming.store import (
    daily_chain_to_store,
    merge_cells,
    stream_scrape_to_store,
    stream_upsert,
)
from clareira.streaming.topic import (
    consume,
    consume_messages,
    track_cell_changes,
    stream_changed_cells,
    stream_publish,
)
from tests import awkward, brute_force
from tests.helpers import FailingWorkspace, assert_same_rows, rows_of, write_datasets

MONDAY = datetime(2026, 9, 7, 6)


def make_fetch(fetch_id, hours, values_by_year, source=7):
    """Build a page fetch with one value per year, or a failed fetch if no values are given."""
    rows = [
        AMAZON.columns,
        *([year, *[value] * 10] for year, value in (values_by_year or {}).items()),
    ]
    body = "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in rows)
    page = f'<table class="{AMAZON.table_class}">{body}'.encode()
    fetched_at = MONDAY + timedelta(hours=hours)
    return (
        fetch_id,
        source,
        "url",
        fetched_at,
        200 if values_by_year else 503,
        None,
        page,
        None,
    )


def make_payload(state, value, total="9"):
    return str(dict(zip(AMAZON.record_fields, ["2020", state, value, total]))).encode()


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends rows to a dataset in the test's data folder."""
    part_numbers = iter(range(100))
    return lambda name, *rows: write_datasets(
        tmp_path / "data", {name: rows}, next(part_numbers)
    )


def read_published_messages(workspace):
    return read_dataset(workspace.spark, workspace.folder, "topic_messages")


def test_value_revised_next_day_propagates_to_table(spark, workspace, arrive):
    daily_fetches = [
        make_fetch(1, 0, {"2020": "10"}),
        make_fetch(2, 24, {"2020": "11", "2021": "20"}),
    ]
    for fetch in daily_fetches:
        scrape_to_csv(spark, arrive("page_fetches", fetch), workspace)
        stream_publish(spark, workspace.folder, workspace)
        stored_df = stream_upsert(spark, workspace.folder, workspace)
    assert rows_of(stored_df) == [(7, "2020", *["11"] * 10), (7, "2021", *["20"] * 10)]
    decoded_df = consume_messages(spark, workspace.folder, workspace)
    assert decoded_df.filter("NOT is_corrupt").count() == 27


def test_same_day_retry_publishes_only_changes(spark, workspace, arrive):
    def run(*fetches):
        runs_df = scrape_and_publish(spark, arrive("page_fetches", *fetches), workspace)
        assert (
            runs_df.agg(F.sum("messages")).first()[0]
            == read_published_messages(workspace).count()
        )
        return rows_of(runs_df.select("used_fetch_id", "is_stale", "messages"))

    assert run(make_fetch(1, 0, {"2020": "10"}), make_fetch(2, 24, None)) == [
        (1, False, 9),
        (1, True, 9),
    ]
    assert run(make_fetch(3, 25, {"2020": "10"})) == [(1, False, 9), (3, False, 9)]
    assert run(make_fetch(4, 26, {"2020": "10", "2021": "5"})) == [
        (1, False, 9),
        (4, False, 18),
    ]


def test_latest_snapshot_of_day_wins_regardless_of_row_positions(
    spark, workspace, arrive
):
    scenarios = {
        "removed": [{"2019": "1", "2020": "2"}, {"2020": "777"}],
        "inserted": [{"2020": "2"}, {"2018": "5", "2020": "2", "2021": "6"}],
        "reordered": [{"2019": "1", "2020": "2"}, {"2020": "3", "2019": "1"}],
        "repeat removed": [{"2020": "1", "2020*": "2"}, {"2020": "1"}],
        "loser revised": [{"2020": "1", "2020*": "2"}, {"2020": "5", "2020*": "2"}],
    }
    for run_no in (0, 1):
        # Later fetches do not necessarily have higher IDs.
        snapshots = enumerate(versions[run_no] for versions in scenarios.values())
        data_dir = arrive(
            "page_fetches",
            *[make_fetch(n - 10 * run_no, run_no, rows, n) for n, rows in snapshots],
        )
        stored_df = daily_chain_to_store(spark, data_dir, workspace)
    stored_rows = {row[:2]: row[:-1] for row in rows_of(stored_df)}
    single_run_rows = {
        row[:2]: row[:-1] for row in brute_force.daily_chain_to_store(data_dir)
    }
    assert stored_rows.pop((0, "2019")) and stored_rows == single_run_rows


def test_daily_chain_resumes_after_crash_on_later_day(
    spark, workspace, folders, tmp_path
):
    datasets = awkward.generate_datasets()
    fetches_by_is_early = {True: [], False: []}
    for fetch in datasets["page_fetches"]:
        fetches_by_is_early[fetch[3].date() <= awkward.START_TIMES[0].date()].append(
            fetch
        )
    data_dir = write_datasets(
        tmp_path / "data", {**datasets, "page_fetches": fetches_by_is_early[True]}
    )
    daily_chain_to_store(spark, data_dir, workspace)
    write_datasets(tmp_path / "data", {"page_fetches": fetches_by_is_early[False]}, 1)
    fails_after_publish = FailingWorkspace(spark, workspace.folder)
    fails_after_publish.failing_write = 4
    with pytest.raises(RuntimeError, match="made up"):
        daily_chain_to_store(spark, data_dir, fails_after_publish)
    stored_rows = rows_of(daily_chain_to_store(spark, data_dir, workspace))
    assert_same_rows(stored_rows, brute_force.daily_chain_to_store(folders["awkward"]))


def test_daily_chain_can_fetch_sites_directly(spark, workspace, arrive):
    data_dir = arrive("sites", (7, "http://tables.invalid/amazônia", None, None, None))
    page = make_fetch(1, 0, {"2020": "1.234"})[6]
    (row,) = daily_chain_to_store(
        spark, data_dir, workspace, lambda *_: (200, None, page)
    ).collect()
    assert (row.para, row.messages) == ("1234", 9) and isinstance(row.sent_day, date)


def spy_on(monkeypatch, module, name, column):
    """Patch a function to record the sorted values of one input column on each call."""
    original, calls = getattr(module, name), []

    def spy(df, *args):
        calls.append(sorted(row[0] for row in df.select(column).collect()))
        return original(df, *args)

    monkeypatch.setattr(module, name, spy)
    return calls


def test_second_scrape_parses_and_writes_only_new_data(
    spark, workspace, arrive, monkeypatch
):
    parsed_ids = spy_on(monkeypatch, pages, "parse_pages", "fetch_id")
    initial_fetches = make_fetch(1, 0, {"2020": "1"}), make_fetch(
        2, 0, {"2020": "2"}, source=8
    )
    scrape_to_csv(spark, arrive("page_fetches", *initial_fetches), workspace)
    new_fetch = make_fetch(3, 24, {"2020": "3"})
    late_fetch = make_fetch(4, -24, {"2020": "4"}, source=8)
    records_df = scrape_to_csv(
        spark, arrive("page_fetches", new_fetch, late_fetch), workspace
    )
    assert parsed_ids == [[1, 2], [3, 4]]
    assert rows_of(records_df.select("source_id", "para")) == [(7, "3"), (8, "2")]
    landed_files = Path(workspace.folder.removeprefix("file:"), "csv_arrivals").rglob(
        "*.csv"
    )
    assert sorted(path.name for path in landed_files) == [
        "7_1.csv",
        "7_3.csv",
        "8_2.csv",
    ]


def test_second_publish_processes_only_new_files_in_order(
    spark, workspace, arrive, monkeypatch
):
    def make_file(file_id, hours):
        return (
            file_id,
            7,
            MONDAY + timedelta(hours=hours),
            f"ano,para,area_total\n2020,{hours},9",
        )

    unpivoted_ids = spy_on(monkeypatch, csv_files, "long_records", "file_id")
    csv_to_messages(
        spark,
        arrive("csv_files", make_file(5, 1), make_file(4, 2), make_file(6, 0)),
        workspace,
    )
    csv_to_messages(spark, arrive("csv_files", make_file(1, 3)), workspace)
    assert unpivoted_ids == [[4, 5, 6], [1]]
    values = [
        row.msg_value
        for row in read_published_messages(workspace).orderBy("msg_offset").collect()
    ]
    assert values == [make_payload("para", str(hours)) for hours in range(4)]


def make_message(offset, state, value):
    return offset, "dados", 7, MONDAY, state.encode(), make_payload(state, value)


def test_upsert_preserves_cells_from_other_writers(spark, workspace, arrive):
    stored_df = stream_upsert(
        spark, arrive("topic_messages", make_message(5, "acre", "111")), workspace
    )
    workspace.store().upsert(stored_df.withColumn("acre", lit("5")))
    data_dir = arrive(
        "topic_messages", make_message(6, "para", "2"), make_message(4, "acre", "0")
    )
    assert rows_of(
        stream_upsert(spark, data_dir, workspace).select("acre", "para")
    ) == [("5", "2")]


def test_unchanged_resends_skip_bucket_rewrites_and_update_only_own_state(
    spark, workspace, arrive
):
    def append_messages(first_offset, sources):
        fields = MONDAY, b"para", make_payload("para", "1.234")
        return arrive(
            "topic_messages",
            *[(first_offset + n, "dados", n, *fields) for n in sources],
        )

    initial_files = stream_upsert(
        spark, append_messages(0, range(40)), workspace
    ).inputFiles()
    assert sorted(
        stream_upsert(spark, append_messages(100, [3, 4]), workspace).inputFiles()
    ) == sorted(initial_files)
    change_feed_options = {
        "readChangeFeed": True,
        "changeStartBatchId": 1,
        "stateVarName": STATE_NAME,
    }
    state_changes_df = spark.read.load(
        workspace.checkpoint("store_offsets"), "statestore", **change_feed_options
    )
    assert rows_of(state_changes_df.select("key.source_id")) == [(3,), (4,)]
    # Resent values advance the tracked offsets even though the values were not rewritten.
    late_messages = [
        (50 + source, "dados", source, MONDAY, b"", make_payload("para", "5"))
        for source in (4, 5)
    ]
    stored_df = stream_upsert(
        spark, arrive("topic_messages", *late_messages), workspace
    )
    assert rows_of(stored_df.filter("para = '5'").select("source_id")) == [(5,)]
    assert len(set(stored_df.inputFiles()) - set(initial_files)) == 1


def test_hot_key_messages_are_combined_into_one_row_per_batch():
    hot_key_rows = [
        (7, "202", "2020", n % 9, f"{n:016X}", str(n), "9")
        for n in reversed(range(9_000))
    ]
    columns = ["source_id", "stem", "period", "place", "offset", "text", "total"]
    (combined,) = _combine_by_state_key(
        iter([pa.record_batch(list(zip(*hot_key_rows)), names=columns)])
    )
    assert combined["text"].to_pylist() == [[str(n) for n in range(8_991, 9_000)]]


def test_outages_are_recomputed_only_since_last_success(
    spark, workspace, arrive, monkeypatch
):
    history = [make_fetch(day, 24 * day, {"2020": "1"}) for day in range(1, 6)]
    stream_fetch_outages(
        spark, arrive("page_fetches", *history, make_fetch(6, 121, None)), workspace
    )
    processed_ids = spy_on(monkeypatch, fetch_log, "outages", "fetch_id")
    failures = [make_fetch(fetch_id, 140 + fetch_id, None) for fetch_id in (7, 8, 9)]
    alerts_df = stream_fetch_outages(
        spark, arrive("page_fetches", *failures), workspace
    )
    assert processed_ids[-1] == [6, 7, 8, 9]
    assert rows_of(alerts_df.select("first_fetch_id", "failures")) == [(6, 4)]


def test_publish_runs_recomputes_only_runs_adjacent_to_batch(
    spark, workspace, arrive, monkeypatch
):
    def make_message_at(offset, minutes):
        return offset, "dados", 7, MONDAY + timedelta(minutes=minutes), b"", b""

    stream_publish_runs(
        spark,
        arrive("topic_messages", make_message_at(1, 0), make_message_at(2, 100)),
        workspace,
    )
    merged_offsets = spy_on(monkeypatch, traffic, "merge_bursts", "first_offset")
    runs_df = stream_publish_runs(
        spark, arrive("topic_messages", make_message_at(3, 101)), workspace
    )
    assert merged_offsets == [[2, 3]]
    assert rows_of(runs_df.select("first_offset", "messages")) == [(1, 1), (2, 2)]


def test_out_of_order_message_is_recorded(spark, workspace, arrive):
    initial_messages = make_message(1, "acre", "a"), make_message(3, "acre", "c")
    stream_changed_cells(spark, arrive("topic_messages", *initial_messages), workspace)
    stream_changed_cells(
        spark, arrive("topic_messages", make_message(2, "acre", "b")), workspace
    )
    out_of_order_df = spark.table(f"{workspace.namespace}.overtaken_messages")
    assert rows_of(out_of_order_df.select("msg_offset", "valor_estado")) == [(2, "b")]


def test_scraped_rows_are_upserted_into_audited_table(spark, workspace, arrive):
    for fetch in (
        make_fetch(2, 24, {"2020": "new"}),
        make_fetch(1, 0, {"2020": "1", "2019": "2"}),
    ):
        stream_scrape_to_store(spark, arrive("page_fetches", fetch), workspace)
    assert rows_of(workspace.store().read().select("ano", "para")) == [
        ("2019", "2"),
        ("2020", ""),
    ]


def test_kafka_messages_are_deduplicated_per_partition_and_ordered_by_time(
    spark, workspace, tmp_path
):
    schema = "partition int, offset bigint, seconds int, value binary"
    kafka_columns = {
        "topic": lit("dados"),
        "key": lit(b""),
        "timestamp": timestamp_seconds("seconds"),
        "headers": array(
            struct(lit("source_id").alias("key"), lit(b"7").alias("value"))
        ),
    }
    records_df = (
        spark.readStream.schema(schema)
        .parquet(str(tmp_path / "drop*"))
        .withColumns(kafka_columns)
    )
    stream_df = from_kafka_records(records_df, StructType.fromDDL("source_id bigint"))
    batches = [
        [
            (4096, 0, 1, make_payload("acre", "1", "10")),
            (1, 1000, 2, make_payload("para", "2", "20")),
        ],
        [
            (0, 1, 3, make_payload("acre", "3", "30")),
            (1, 1000, 2, make_payload("para", "2", "20")),
        ],
    ]
    for batch_no, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).write.parquet(
            str(tmp_path / f"drop{batch_no}")
        )
        table = workspace.store()
        merge_cells(stream_df, table, workspace)
        decoded_df = consume(stream_df, workspace)
        changes_df = track_cell_changes(stream_df, workspace)
    assert rows_of(table.read().select("acre", "para", "area_total")) == [
        ("3", "2", "30")
    ]
    assert decoded_df.count() == changes_df.count() == 3


def test_scrape_records_only_own_failures_without_duplicates_on_retry(
    spark, workspace, arrive
):
    def read_failures():
        failures_df = spark.read.parquet(workspace.path("failed_fetches"))
        return rows_of(
            failures_df.select("fetch_id", "scrape_no", "_metadata.file_path")
        )

    scrape_to_csv(spark, arrive("page_fetches", make_fetch(1, 0, None)), workspace)
    initial_failures = read_failures()
    data_dir = arrive("page_fetches", make_fetch(2, 24, None))
    fails_before_logging = FailingWorkspace(spark, workspace.folder)
    fails_before_logging.failing_write = 1
    with pytest.raises(RuntimeError, match="made up"):
        scrape_to_csv(spark, data_dir, fails_before_logging)
    scrape_to_csv(spark, data_dir, workspace)
    first, second = read_failures()
    assert [first] == initial_failures and second[:2] == (2, 2)

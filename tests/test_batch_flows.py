"""Test the workspace outputs and idempotency of the batch jobs."""

from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import col, raise_error, when

from clareira import AMAZON
from clareira.operators import csv_files
from clareira.plans import files, loading, messaging, scraping, snapshots
from clareira.sources.datasets import read_dataset
from clareira.sources.source_files import file_name
from tests import awkward, brute_force
from tests.helpers import (
    FailingWorkspace,
    assert_same_rows,
    run_reference_sql,
    read_records,
    rows_of,
    write_datasets,
)


@pytest.fixture
def data(folders):
    return folders["awkward"]


def read_output(workspace, name):
    return workspace.spark.read.parquet(workspace.path(name))


def read_store_rows(workspace):
    return rows_of(workspace.spark.table(f"{workspace.namespace}.store"))


def read_initial_rows(data_dir):
    return [tuple(row.values()) for row in read_records(data_dir, "stored_rows")]


def exclude_purged_rows(rows):
    def is_invalid(row):
        return any(
            cell is None or cell == "None" or not cell.strip() for cell in row[1:]
        )

    confirmed_sources = [
        source
        for source, answer in awkward.CONFIRMATION_ANSWERS.items()
        if answer in ("s", "S")
    ]
    return [
        row for row in rows if not (row[0] in confirmed_sources and is_invalid(row))
    ]


def test_failed_scrape_is_reported_and_preserves_previous_file(
    spark, workspace, tmp_path
):
    fetch_ids = count()

    def scrape(run_name, *responses):
        fetched_at = awkward.START_TIMES[0]
        fetches = [
            (next(fetch_ids), source, "url", fetched_at, *rest)
            for source, *rest in responses
        ]
        data_dir = write_datasets(tmp_path / run_name, {"page_fetches": fetches})
        return scraping.scrape_to_csv(spark, data_dir, workspace).select(
            "source_id", "ano"
        )

    def make_page(period):
        return f'<table class="{AMAZON.table_class}"><tr></tr><tr><td>{period}'.encode()

    scrape(
        "first", *[(source, 200, None, make_page("old"), None) for source in (1, 2, 3)]
    )
    new_responses = [
        (1, 200, None, make_page("new"), None),
        (2, 503, None, make_page("new"), None),
    ]
    assert rows_of(scrape("second", *new_responses, (3, 200, None, b"<p>", None))) == [
        (1, "new")
    ]

    failures_df = read_output(workspace, "failed_fetches").select(
        "source_id", "outcome"
    )
    assert rows_of(failures_df) == [(2, "http_error"), (3, "no_table")]
    preserved_csv = (
        (tmp_path / "out" / "csv_files" / file_name(2)).read_bytes().decode()
    )
    assert preserved_csv == f"{','.join(AMAZON.columns)}\r\nold,,,,,,,,,,\r\n"
    landed_df = files.read_csv_fixed(spark, workspace.folder).select("source_id", "ano")
    assert rows_of(landed_df) == [(1, "new"), (2, "old"), (3, "old")]


def test_daily_runs_use_history_and_publish_no_duplicates(
    spark, workspace, data, tmp_path
):
    fetches = sorted(
        awkward.generate_datasets()["page_fetches"], key=lambda fetch: fetch[3]
    )
    initial_fetches = [
        fetch for fetch in fetches if fetch[3].date() <= awkward.START_TIMES[0].date()
    ]
    initial_dir = write_datasets(tmp_path, {"page_fetches": initial_fetches})
    scraping.scrape_and_publish(spark, initial_dir, workspace)
    runs = rows_of(scraping.scrape_and_publish(spark, data, workspace))
    assert_same_rows(runs, brute_force.scrape_and_publish(data))
    published_df = read_output(workspace, "topics/dados/scrape_and_publish")
    assert published_df.count() == sum(run[4] for run in runs)


def test_files_are_published_once_and_unpublishable_files_are_reported(
    spark, workspace, data
):
    messaging.csv_to_messages(spark, data, workspace)
    published = rows_of(messaging.csv_to_messages(spark, data, workspace))
    assert_same_rows(published, brute_force.csv_to_messages(data))
    headers = {
        file["file_id"]: set(file["header"] or []) for file in brute_force.files(data)
    }
    unsent = [
        (file_id,)
        for file_id, columns in headers.items()
        if not {"ano", "area_total"} <= columns
    ]
    assert_same_rows(
        rows_of(read_output(workspace, "unsent_files").select("file_id")), unsent
    )


def test_files_with_mismatched_headers_are_quarantined(spark, workspace, data):
    mismatched_df = files.check_csv_files(spark, data, workspace).filter(
        "header_status != 'ok'"
    )
    quarantined_df = read_output(workspace, "files_set_aside")
    assert rows_of(quarantined_df.select("file_id")) == rows_of(
        mismatched_df.select("file_id")
    )


def test_failed_load_leaves_table_intact_and_can_be_retried(spark, workspace, data):
    _, table = loading.open_store(spark, data, workspace)
    records_df = csv_files.read_by_position(read_dataset(spark, data, "csv_files"))
    failing_column = when(col("source_id") == 2, raise_error("lost")).otherwise("1")
    with pytest.raises(Exception, match="lost"):
        loading.load_records(
            records_df.withColumn("para", failing_column), table, workspace
        )
    assert_same_rows(read_store_rows(workspace), read_initial_rows(data))

    for _ in range(2):
        loading.load_csv_to_store(spark, data, workspace)
        assert_same_rows(
            read_store_rows(workspace), brute_force.load_csv_to_store(data)
        )
    missing_key_rows = [
        row for row in brute_force.read_csv_fixed(data) if not brute_force.clean(row[4])
    ]
    assert (
        read_output(workspace, "rejected_records").count() == len(missing_key_rows) > 0
    )


def test_purge_deletes_only_confirmed_invalid_rows_and_is_idempotent(
    spark, workspace, data
):
    loading.audit_and_purge(spark, data, workspace)
    reported_df = read_output(workspace, "invalid_rows").select("source_id", "ano")
    invalid_rows = run_reference_sql("find_invalid_rows", data).rows
    assert_same_rows(rows_of(reported_df), [row[:2] for row in invalid_rows])
    rerun_df = loading.audit_and_purge(spark, data, workspace)
    assert rows_of(rerun_df.select("deleted_rows").distinct()) == [(0,)]
    assert_same_rows(
        read_store_rows(workspace), exclude_purged_rows(read_initial_rows(data))
    )


def test_load_and_report_is_idempotent(spark, workspace, data):
    expected = exclude_purged_rows(
        brute_force.loaded(data, brute_force.get_latest_files(data))
    )
    for _ in range(2):
        loading.load_and_report(spark, data, workspace)
        assert_same_rows(read_store_rows(workspace), expected)
    reports_df = read_output(workspace, "reports").select("report").distinct()
    assert rows_of(reports_df) == [("period",), ("state",), ("variation",)]


def test_delete_by_keys_removes_exactly_the_reported_keys(spark, workspace, data):
    outcomes = rows_of(loading.delete_by_keys(spark, data, workspace))
    deleted_keys = {row[:2] for row in outcomes if row[-1] == "deleted"}
    assert_same_rows(
        read_store_rows(workspace),
        [row for row in read_initial_rows(data) if row[:2] not in deleted_keys],
    )
    assert (
        rows_of(read_output(workspace, "rows_removed"))
        == [(len(deleted_keys),)]
        != [(0,)]
    )


def test_upsert_recovers_full_change_feed_after_failure_and_is_idempotent(
    spark, workspace, data
):
    with pytest.raises(RuntimeError, match="made up"):
        loading.upsert_change_feed(
            spark, data, FailingWorkspace(spark, workspace.folder)
        )
    feed = rows_of(loading.upsert_change_feed(spark, data, workspace))
    assert_same_rows(feed, run_reference_sql("upsert_change_feed", data).rows)
    rerun_feed = rows_of(loading.upsert_change_feed(spark, data, workspace))
    assert Counter(row[2] for row in rerun_feed) == {"unchanged": len(feed)}
    upserted = run_reference_sql("staging_to_store", data).rows
    expected_by_key = {row[:2]: row for row in read_initial_rows(data) + upserted}
    assert_same_rows(read_store_rows(workspace), expected_by_key.values())
    assert read_output(workspace, "rejected_rows").count() > 0


def test_rows_staged_after_crash_are_written_to_feed_and_table(
    spark, workspace, tmp_path
):
    def stage_row(part, period):
        row = (1, awkward.START_TIMES[0], part + 1, period, *["5"] * 10)
        return write_datasets(tmp_path / "data", {"staged_rows": [row]}, part)

    with pytest.raises(RuntimeError, match="made up"):
        loading.upsert_change_feed(
            spark, stage_row(0, "2020"), FailingWorkspace(spark, workspace.folder)
        )
    assert read_store_rows(workspace) == []
    feed_df = loading.upsert_change_feed(spark, stage_row(1, "2021"), workspace)
    assert rows_of(feed_df.select("ano", "action")) == [
        ("2020", "insert"),
        ("2021", "insert"),
    ]
    assert [row[1] for row in read_store_rows(workspace)] == ["2020", "2021"]


def test_sync_reports_deleted_keys(spark, workspace, data):
    synced = rows_of(loading.sync_store_to_latest(spark, data, workspace))
    deleted_keys = {row[:2] for row in read_initial_rows(data)} - {
        row[:2] for row in synced
    }
    assert_same_rows(rows_of(read_output(workspace, "deleted_keys")), deleted_keys)
    assert rows_of(loading.sync_store_to_latest(spark, data, workspace)) == synced


def test_state_totals_recover_after_crash_and_external_deletes(spark, workspace, data):
    totals_failure_workspace = FailingWorkspace(spark, workspace.folder)
    totals_failure_workspace.failing_write = 3
    with pytest.raises(RuntimeError, match="made up"):
        loading.refresh_state_totals(spark, data, totals_failure_workspace)
    table = workspace.store()
    table.delete(table.read().filter("source_id = 10"))

    expected = [
        (source, state, *([0, 0, 0] if source == 10 else [total, 0, total]))
        for source, state, _, _, total in run_reference_sql(
            "refresh_state_totals", data
        ).rows
    ]
    assert_same_rows(
        rows_of(loading.refresh_state_totals(spark, data, workspace)), expected
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, workspace, data):
    key_columns = ["source_id", "scraped_at", "row_no"]
    valid_df = snapshots.drop_invalid_rows(spark, data, workspace)
    quarantined_df = read_output(workspace, "quarantined_rows").filter(
        "faulty_columns != ''"
    )
    staged_keys = {tuple(row.values())[:3] for row in read_records(data, "staged_rows")}
    assert_same_rows(
        rows_of(
            valid_df.select(*key_columns).union(quarantined_df.select(*key_columns))
        ),
        staged_keys,
    )


def test_single_state_partition_is_readable_after_unpivot_rerun(spark, workspace, data):
    counts = [
        snapshots.unpivot_states(spark, data, workspace).count() for _ in range(2)
    ]
    assert counts == [9 * read_output(workspace, "long_rows/estado=para").count()] * 2


def test_log_compaction_retains_original_messages_and_is_idempotent(
    spark, workspace, data, tmp_path
):
    messaging.compact_topic(spark, data, workspace)
    log = rows_of(read_output(workspace, "compacted_log").drop("superseded"))
    assert set(log) <= {
        tuple(row.values()) for row in read_records(data, "topic_messages")
    }
    messaging.compact_topic(
        spark, write_datasets(tmp_path, {"topic_messages": log}), workspace
    )
    assert rows_of(read_output(workspace, "compacted_log")) == [
        (*message, 0) for message in log
    ]


def test_unrecoverable_messages_retain_raw_bytes(spark, workspace, data):
    unrecovered_df = messaging.recover_corrupt_messages(spark, data, workspace).filter(
        "NOT recovered"
    )
    log = brute_force.read_topic_log(data)
    expected = [
        tuple(log[offset].values())
        for offset, in rows_of(unrecovered_df.select("msg_offset"))
    ]
    assert_same_rows(rows_of(read_output(workspace, "still_corrupt")), expected)

"""Tests that streaming results are unaffected by incremental input, late data and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from clareira import Workspace
from clareira.duckdb_sql import get_job_queries
from clareira.jobs import discover_jobs
from tests import awkward, brute_force
from tests.helpers import (
    FailingWorkspace,
    assert_same_rows,
    run_reference_sql,
    rows_of,
    write_datasets,
)

# Exclude the daily chain: it expects fetches day by day, but the batches below are shuffled.
STREAMING_JOBS = [
    name
    for name, job in discover_jobs().items()
    if ".streaming." in job.__module__ and name != "daily_chain_to_store"
]
ORDER_DEPENDENT_JOBS = [
    "stream_changed_cells",
    "repartition_topic",
    "publish_replaced_csv",
]
WRITE_ONCE_JOBS = ["stream_period_report"]


def split_into_batches(ordered):
    """Split the shuffled datasets into three batches, with some topic messages overlapping."""
    batches = [{}, {}, {}]
    for name, rows in awkward.generate_datasets().items():
        if name == "stored_rows":
            batches[0][name] = rows
            continue
        if name == "topic_messages" and ordered:
            rows = sorted(rows, key=lambda message: message[0])
        if name == "csv_files" and ordered:
            rows = sorted(rows, key=lambda file: (file[2], file[0]))
        for batch_no, batch in enumerate(batches):
            start, end = (
                len(rows) * boundary // 3 for boundary in (batch_no, batch_no + 1)
            )
            batch[name] = rows[max(start - 40 * (name == "topic_messages"), 0) : end]
    return batches


def uncommit_last_batch(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash after the batch was written."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Run each streaming job through three input batches, a crash and a replay.

    Yields a mapping from job name to a future of its final rows and workspace. The files of the
    last batch are backdated by a month, as they might be in a backfill.
    """

    def run_scenario(job, folder):
        def run_attempt(workspace_cls, attempt):
            # A new namespace simulates a new process with no tables registered in its catalog.
            workspace = workspace_cls(spark, str(folder / "out"), f"{job}_{attempt}")
            return (
                discover_jobs()[job](spark, str(folder / "data"), workspace),
                workspace,
            )

        first, second, third = split_into_batches(job in ORDER_DEPENDENT_JOBS)
        write_datasets(folder / "data", first, 0)
        run_attempt(Workspace, "first")
        write_datasets(folder / "data", second, 1)
        expect_crash = pytest.raises(StreamingQueryException, match="made up")
        with nullcontext() if job in WRITE_ONCE_JOBS else expect_crash:
            run_attempt(FailingWorkspace, "crash")
        write_datasets(folder / "data", third, 2)
        a_month_ago = time.time() - 30 * 24 * 3600
        for late_file in folder.glob("data/*/part-2.parquet"):
            os.utime(late_file, (a_month_ago, a_month_ago))
        run_attempt(Workspace, "recovery")
        uncommit_last_batch(folder / "out")
        result_df, workspace = run_attempt(Workspace, "replay")
        return rows_of(result_df), workspace

    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(run_scenario, job, tmp_path_factory.mktemp(job))
        for job in STREAMING_JOBS
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data(folders):
    return folders["awkward"]


def read_job_table(resumed, job, table_name):
    _, workspace = resumed[job].result()
    return workspace.spark.table(f"{workspace.namespace}.{table_name}").drop(
        "commit_no"
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_result_after_restarts_matches_single_run(resumed, data, job):
    rows, _ = resumed[job].result()
    if job == "publish_replaced_csv":
        rows, expected = [
            row[:-1] for row in rows
        ], brute_force.expected_version_messages(data)
    elif job in get_job_queries():
        expected = run_reference_sql(job, data).rows
    else:
        expected = getattr(brute_force, job)(data)
    assert_same_rows(rows, expected)


def test_corrupt_messages_are_quarantined_once_with_raw_payload(resumed, data):
    log = brute_force.read_topic_log(data).values()
    expected = [
        tuple(message.values())
        for message in log
        if not brute_force.parse_payload_strict(message["msg_value"])
    ]
    assert_same_rows(
        rows_of(read_job_table(resumed, "consume_messages", "corrupt_messages")),
        expected,
    )


def test_messages_that_cannot_be_stored_are_quarantined_once(resumed, data):
    expected = []
    for offset, message in brute_force.read_topic_log(data).items():
        fields = brute_force.parse_payload_strict(message["msg_value"])
        if (
            not fields
            or not brute_force.clean(fields[0])
            or fields[1] not in brute_force.STATES
        ):
            expected.append((offset, not fields))
    skipped_df = read_job_table(resumed, "stream_upsert", "skipped_messages")
    assert_same_rows(rows_of(skipped_df.select("msg_offset", "is_corrupt")), expected)


def test_keyless_staged_rows_are_quarantined_once_unmodified(resumed):
    keyless = {
        row
        for row in awkward.generate_datasets()["staged_rows"]
        if not brute_force.clean(row[3])
    }
    rejected_df = read_job_table(resumed, "staging_to_store", "rejected_staged_rows")
    assert_same_rows(rows_of(rejected_df), keyless)


def test_failed_pages_and_keyless_rows_are_recorded_once(resumed, data):
    fetches = brute_force.fetches(data)
    failed_df = read_job_table(
        resumed, "stream_scrape_to_store", "failed_pages"
    ).select("fetch_id")
    ids_without_table = [
        (fetch["fetch_id"],) for fetch in fetches if fetch["table"] is None
    ]
    assert_same_rows(rows_of(failed_df), ids_without_table)
    rows = [
        row for fetch in fetches for row in brute_force.data_rows(fetch["table"] or [])
    ]
    rejected_df = read_job_table(
        resumed, "stream_scrape_to_store", "rejected_page_rows"
    )
    assert rejected_df.count() == sum(not brute_force.clean(row[0]) for row in rows) > 0

"""Test applying daily changes incrementally across multiple runs, using synthetic rows."""

from datetime import date, datetime

import pytest

from clareira.plans.daily import apply_daily_changes
from tests.helpers import (
    FailingWorkspace,
    assert_same_rows,
    run_reference_sql,
    rows_of,
    write_datasets,
)


def test_recovery_from_write_failures_matches_uninterrupted_run(
    spark, workspace, folders
):
    data_dir = folders["awkward"]
    # Fail before the ledger write, before the table write, and between the table and counts writes.
    for failing_write in (3, 4, 2):
        failing_workspace = FailingWorkspace(spark, workspace.folder)
        failing_workspace.failing_write = failing_write
        with pytest.raises(RuntimeError, match="made up"):
            apply_daily_changes(spark, data_dir, failing_workspace, date(2026, 3, 8))
    counts = rows_of(apply_daily_changes(spark, data_dir, workspace))
    assert_same_rows(counts, run_reference_sql("apply_daily_changes", data_dir).rows)
    replayed = run_reference_sql("replay_upserts_and_deletes", data_dir).rows
    assert_same_rows(rows_of(workspace.store().read()), [row[:-1] for row in replayed])
    rejected_df = spark.table(f"{workspace.namespace}.store_rejected_rows").drop(
        "commit_no"
    )
    assert rejected_df.count() == rejected_df.distinct().count() > 0


def test_incremental_runs_write_only_changes_and_complete_partial_day(
    spark, workspace, tmp_path
):
    def run_batch(part, *loads):
        staged = [
            (n, datetime(2026, 9, *day_hour), 1, "2020", *[value] * 10)
            for day_hour, n, value in loads
        ]
        stored = [(source, "2020", *["1"] * 10) for source in range(40) if not part]
        data_dir = write_datasets(
            tmp_path / "in", {"staged_rows": staged, "stored_rows": stored}, part
        )
        counts = rows_of(
            apply_daily_changes(spark, data_dir, workspace).filter("source_id = 7")
        )
        files = set(workspace.store().read().inputFiles())
        return [(row[1].day, *row[2:]) for row in counts], files

    counts, initial_files = run_batch(
        0, *[((1, 8), n, "1") for n in range(40)], ((2, 8), 7, "2")
    )
    assert counts == [(1, 0, 0, 1, 0, 0, 1), (2, 0, 1, 0, 0, 0, 1)]
    assert sum("seed" not in path for path in initial_files) == 1
    # The afternoon load reverts the morning's update, and a day 1 row arrives too late to apply.
    counts, files = run_batch(1, ((2, 16), 7, "1"), ((1, 9), 7, "5"), ((3, 8), 9, "1"))
    assert counts == [(1, 0, 0, 1, 0, 0, 1), (2, 0, 0, 1, 0, 0, 1)]
    assert len(files - initial_files) == 1 and run_batch(2) == (counts, files)
    assert rows_of(workspace.store().read().select("para").distinct()) == [("1",)]
    late_df = spark.table(f"{workspace.namespace}.store_days").filter("late > 0")
    assert rows_of(late_df.select("change_day", "late")) == [(date(2026, 9, 1), 1)]

"""Tests that the physical plans of read-only jobs have no scalability bottlenecks."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from clareira.execution import repartition_small_scan
from clareira.jobs import discover_jobs
from clareira.layout import SNAPSHOT_KEY
from clareira.operators import history, reports, snapshots
from clareira.sources.datasets import read_dataset

# Maximum number of shuffles per job when no input is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "read_csv_fixed": 1,
    "read_csv_by_header": 1,
    "find_invalid_rows": 0,
    "state_share_rank": 0,
    "year_over_year": 1,
    "running_totals": 1,
    "state_extremes": 1,
    "longest_decline": 1,
    "flag_outlier_cells": 1,
    "carried_forward_years": 1,
    "area_trend": 1,
    "level_shifts": 1,
    "impute_missing_cells": 1,
    "repair_from_totals": 1,
    "purge_impact": 1,
    "take_last_row": 1,
    "column_profile": 2,
    "reconcile_topic_with_store": 2,
    "check_published_totals": 3,
    "top_sources_per_year": 3,
    "late_messages": 3,
    "skip_unchanged_files": 1,
    "snapshot_revisions": 9,
    "label_extremes": 11,
}


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_plan_avoids_unscalable_operators_and_extra_shuffles(cluster, folders, job):
    plan = get_executed_plan(discover_jobs()[job](cluster, folders["sample"]))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert plan.count("Exchange ") <= EXPECTED_SHUFFLES[job]


def test_state_totals_as_of_uses_single_partition_only_for_month_list(cluster, folders):
    plan = get_executed_plan(
        discover_jobs()["state_totals_as_of"](cluster, folders["sample"])
    )
    assert plan.count("SinglePartition") == 1 and plan.count("Exchange ") <= 14


def test_ordered_reports_add_one_window_shuffle_after_aggregation(cluster, folders):
    staged_df = read_dataset(cluster, folders["sample"], "staged_rows")
    totals_df = reports.total_by_period(snapshots.typed_body(staged_df), SNAPSHOT_KEY)
    for aggregated_df, report_df in [
        (totals_df, reports.period_report(totals_df, SNAPSHOT_KEY)),
        (
            snapshots.latest_row_per_period(staged_df),
            history.build_version_history(staged_df),
        ),
    ]:
        assert (
            get_executed_plan(report_df).count("Exchange ")
            == get_executed_plan(aggregated_df).count("Exchange ") + 1
            <= 5
        )


def test_pages_are_parsed_once_and_status_filter_is_pushed_down(cluster, folders):
    plan = get_executed_plan(
        discover_jobs()["extract_html_table"](cluster, folders["sample"])
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [EqualNullSafe(status,200)]" in plan


def test_single_row_group_is_repartitioned_but_large_scan_is_unchanged(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    pq.write_table(pa.table({"id": range(50_000)}), path)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    small_df = session.read.parquet(path)
    assert small_df.rdd.getNumPartitions() >= parallelism
    assert repartition_small_scan(small_df).select(
        spark_partition_id()
    ).distinct().count() == max(parallelism, 25)
    large_df = session.range(0, 1000, 1, 3 * parallelism)
    assert repartition_small_scan(large_df) is large_df


def test_period_totals_prune_state_columns(cluster, folders):
    body_df = snapshots.typed_body(
        read_dataset(cluster, folders["sample"], "staged_rows")
    )
    read_schemas = re.findall(
        "ReadSchema: .*",
        get_executed_plan(reports.total_by_period(body_df, ["source_id"])),
    )
    assert read_schemas and not any("acre" in schema for schema in read_schemas)


@pytest.mark.parametrize("job", ["top_sources_per_year", "audit_sample"])
def test_top_n_applies_partial_limit_before_shuffle(cluster, folders, job):
    plan = get_executed_plan(discover_jobs()[job](cluster, folders["sample"]))
    assert re.search("WindowGroupLimit .*Partial", plan)

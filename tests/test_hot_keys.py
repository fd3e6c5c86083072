"""Tests that skew-handling operators return exact results when splitting hot keys across tasks."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from clareira import AMAZON
from clareira.jobs import discover_jobs
from clareira.operators import mirrors
from clareira.operators.components import connected_components
from clareira.operators.keyed import skew_safe_join
from clareira.operators.mirrors import find_mirror_groups
from clareira.operators.ordered import (
    BLOCK_ROWS_SETTING,
    RunningAggregate,
    filter_changed_rows,
    assign_blocks,
    with_running_aggregates,
)
from clareira.session import temporary_settings
from clareira.streaming.runner import drain, each_batch
from tests.helpers import assert_same_rows, run_reference_sql, rows_of


@pytest.fixture(scope="module")
def groups():
    """Return sorted (place, value) pairs per key. Hot key 0 holds about a third of the rows."""
    rng = random.Random(1)
    rows_by_key = defaultdict(list)
    for position in sorted(rng.sample(range(-500, 500), 600)):
        key = rng.choice([0] * 6 + list(range(1, 13)))
        rows_by_key[key].append((position, rng.choice([1, 1, 2, None])))
    return rows_by_key


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [(key, *row) for key, group in groups.items() for row in group]
    return spark.createDataFrame(records, "key int, place int, value int")


@pytest.fixture(params=[1, 40, 10**6])
def block_rows(request, spark):
    with temporary_settings(spark, {BLOCK_ROWS_SETTING: str(request.param)}):
        yield


def test_running_aggregates_are_independent_of_block_size(rows, groups, block_rows):
    def aggregate(agg_func, window_rows):
        values = [value for _, value in window_rows if value is not None]
        return agg_func(values) if values else None

    actual_df = with_running_aggregates(
        rows,
        ["key"],
        ["place"],
        before=RunningAggregate(F.sum, "value"),
        after=RunningAggregate(F.min, "value", "after"),
        whole=RunningAggregate(F.max, "value", "all"),
    )
    expected = [
        (
            key,
            *row,
            aggregate(sum, group[:i]),
            aggregate(min, group[i + 1 :]),
            aggregate(max, group),
        )
        for key, group in groups.items()
        for i, row in enumerate(group)
    ]
    assert_same_rows(rows_of(actual_df), expected)


def test_change_detection_is_independent_of_block_size(rows, groups, block_rows):
    actual_df = filter_changed_rows(rows.fillna(0), ["key"], ["place"], "value")
    expected = []
    for key, group in groups.items():
        values = [value or 0 for _, value in group]
        for (position, _), value, previous in zip(group, values, [None, *values]):
            expected += [(key, position, value, previous)] if value != previous else []
    assert_same_rows(rows_of(actual_df), expected)


def test_source_with_identical_timestamps_is_split_into_many_blocks(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 100)
    df = session.range(10_000).withColumns(
        {"source": lit(1), "at": lit(date(2026, 9, 1))}
    )
    block_sizes = rows_of(
        assign_blocks(df, ["source"], ["at", "id"]).groupBy("_block").count()
    )
    assert len(block_sizes) > 50 and max(size for _, size in block_sizes) < 1000


@pytest.mark.parametrize("are_few", [True, False])
def test_block_boundaries_are_broadcast_only_within_limit(tight, monkeypatch, are_few):
    tight.conf.set(BLOCK_ROWS_SETTING, 100)
    if not are_few:
        monkeypatch.setattr("clareira.operators.ordered._MOST_BROADCAST_CUTS", 10)
    blocks_df = assign_blocks(make_skewed_df(tight), ["key"], ["value"])
    plan = blocks_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == are_few


@pytest.mark.parametrize(
    "job",
    [
        "period_report",
        "row_history",
        "late_messages",
        "retry_outcomes",
        "snapshot_revisions",
    ],
)
def test_jobs_match_reference_sql_when_groups_span_blocks(spark, folders, job):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 3)
    actual = rows_of(discover_jobs()[job](session, folders["awkward"]))
    assert_same_rows(actual, run_reference_sql(job, folders["awkward"]).rows)


@pytest.fixture
def tight(spark):
    """Return a session with a 16 KB skewed-partition threshold and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session


def make_skewed_df(session):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997)
    return session.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def assert_hot_key_is_split(df, how):
    summary_df = df.groupBy("key").agg(F.max("value").alias("highest"))
    joined_df = skew_safe_join(df, summary_df, ["key"], how)
    counts_df = joined_df.groupBy("key").agg(count("*"), *map(F.min, joined_df.columns))
    assert sum(row[1] for row in counts_df.collect()) == 60_000
    assert "skew=true" in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_is_split_when_joined_to_its_own_aggregate(tight, how):
    assert_hot_key_is_split(make_skewed_df(tight), how)


def test_hot_key_is_split_in_micro_batch(tight, tmp_path):
    df, processed_batches = make_skewed_df(tight), []
    df.write.parquet(str(tmp_path / "rows"))
    stream_df = tight.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))

    def process_batch(batch_df, batch_tag):
        assert_hot_key_is_split(batch_df, "inner")
        processed_batches.append(batch_tag)

    drain(tight, each_batch(stream_df, str(tmp_path / "checkpoint"), process_batch))
    assert len(processed_batches) == 1


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(399, leaf) for leaf in range(200, 400)],
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    labels = reference_components(range(500), edges)
    actual_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(
        rows_of(actual_df), [pair for pair in labels.items() if pair[0] != pair[1]]
    )


@pytest.mark.parametrize("rare_holders", [0, 16, 100])
def test_mirror_groups_are_exact_when_profiles_span_many_tiles(spark, rare_holders):
    rng, fingerprints = random.Random(3), {}
    for source in range(150):
        is_copy = source % 3 == 0
        years = range(2000, 2006) if is_copy else rng.sample(range(2000, 2012), 5)
        fingerprints[source] = {
            (year, 1 if is_copy else rng.choice([1, 2, 3])) for year in years
        }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if len(fingerprints[a] & fingerprints[b]) >= 3
    ]
    labels = reference_components(fingerprints, edges)
    sizes = Counter(labels.values())
    degrees = Counter(node for edge in edges for node in edge)

    rows = [
        (source, year, *[cell] * 9)
        for source, profile in fingerprints.items()
        for year, cell in profile
    ]
    years = spark.createDataFrame(rows, ["source_id", "year_no", *AMAZON.states])
    sources_df = years.select("source_id").distinct()
    actual_df = find_mirror_groups(
        sources_df, years, tile_size=2, rare_holders=rare_holders
    )
    expected = [
        (source, label, sizes[label], degrees[source])
        for source, label in labels.items()
    ]
    assert_same_rows(rows_of(actual_df), expected)


def test_additional_partial_mirrors_do_not_increase_tile_comparisons(
    spark, monkeypatch
):
    original_compare_tiles = mirrors._compare_tiles
    input_counts = []

    def compare_tiles_spy(tiled_df, min_shared):
        input_counts.append(tiled_df.count())
        return original_compare_tiles(tiled_df, min_shared)

    monkeypatch.setattr(mirrors, "_compare_tiles", compare_tiles_spy)
    for num_sources in (200, 400):
        # Each source copies a year range from the same table and shares a year with one other source.
        cells = [
            (source, 2000 + source % 5 + n, 1)
            for source in range(num_sources)
            for n in range(4)
        ]
        cells += [(source, 1990, 2 + source // 2) for source in range(num_sources)]
        rows = [(source, year, *[cell] * 9) for source, year, cell in cells]
        years_df = spark.createDataFrame(rows, ["source_id", "year_no", *AMAZON.states])
        groups_df = find_mirror_groups(
            years_df.select("source_id").distinct(), years_df
        )
        assert rows_of(groups_df.select("group_size").distinct()) == [(num_sources,)]
    assert input_counts == [5, 5]

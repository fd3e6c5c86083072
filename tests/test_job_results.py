"""Tests of every job's output on the sample, edge-case and empty datasets."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from clareira.duckdb_sql import get_job_queries
from clareira.jobs import discover_jobs
from tests import brute_force
from tests.brute_force import FIELDS, STATES, get_yearly_series
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    parametrize_datasets,
    read_records,
)

SQL_CHECKED_JOBS = list(get_job_queries())
BRUTE_FORCE_CHECKED_JOBS = [
    name for name in discover_jobs() if hasattr(brute_force, name)
]
PROPERTY_CHECKED_JOBS = [
    "publish_json_messages",
    "publish_replaced_csv",
    "approx_area_quantiles",
    "approx_distinct_payloads",
    "audit_sample",
    "forecast_next_total",
    "impute_missing_cells",
    "cluster_sources",
]


def parametrize_job(name):
    return lambda test: parametrize_datasets(
        pytest.mark.parametrize("job", [name])(test)
    )


@parametrize_datasets
@pytest.mark.parametrize("job", SQL_CHECKED_JOBS)
def test_result_matches_reference_sql(result, job, data, folder):
    expected = run_reference_sql(job, folder)
    assert result.columns == expected.columns
    assert_same_rows(result.rows, expected.rows)
    assert result.rows or data == "empty"


@parametrize_datasets
@pytest.mark.parametrize("job", BRUTE_FORCE_CHECKED_JOBS)
def test_result_matches_brute_force(result, job, data, folder):
    assert_same_rows(result.rows, getattr(brute_force, job)(folder))
    assert result.rows or data == "empty"


@parametrize_job("publish_json_messages")
def test_json_messages_round_trip_every_cell(result, folder):
    staged = {tuple(row.values()): row for row in read_records(folder, "staged_rows")}
    expected = []
    for key, row in staged.items():
        for state in STATES:
            values = [row["ano"], state, row[state], row["area_total"]]
            expected.append((*key[:3], "dados", state, list(zip(FIELDS, values))))
    decoded = [(*row[:-1], list(json.loads(row[-1]).items())) for row in result.rows]
    assert_same_rows(decoded, expected)


@parametrize_job("publish_replaced_csv")
def test_versions_are_published_exactly_once_in_order_with_consecutive_offsets(
    result, folder
):
    assert_same_rows(
        [row[:-1] for row in result.rows], brute_force.expected_version_messages(folder)
    )
    assert sorted(row[-1] for row in result.rows) == list(range(len(result.rows)))
    publish_order = defaultdict(list)
    for source, version, _, row_no, state, *_ in sorted(
        result.rows, key=lambda row: row[-1]
    ):
        publish_order[source, state].append((version, row_no))
    assert all(sequence == sorted(sequence) for sequence in publish_order.values())


@parametrize_job("approx_area_quantiles")
def test_quantile_rank_error_is_within_one_percent(result, folder):
    areas = defaultdict(list)
    for row in run_reference_sql("clean_and_type", folder).records:
        for state in STATES:
            if (
                len(row["ano"] or "") == 4
                and row["ano"].isdigit()
                and row[state] is not None
            ):
                areas[int(row["ano"]), state].append(row[state])
    assert_same_rows(
        [row[:3] for row in result.rows], [(*k, len(v)) for k, v in areas.items()]
    )
    for year, state, count, *quantiles in result.rows:
        sorted_areas = sorted(areas[year, state])
        assert quantiles == sorted(quantiles)
        for probability, value in zip([0.25, 0.5, 0.75, 0.99], quantiles):
            ranks = range(
                bisect_left(sorted_areas, value) + 1,
                bisect_right(sorted_areas, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


@parametrize_job("approx_distinct_payloads")
def test_approx_distinct_counts_are_within_five_percent(result, folder):
    messages_by_period = defaultdict(list)
    for message in read_records(folder, "topic_messages"):
        if message["topic"] == "dados" and message["msg_value"] is not None:
            day = message["sent_at"].date()
            for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
                messages_by_period[period].append(
                    (message["source_id"], message["msg_value"])
                )
    assert_same_rows(
        [row[:3] for row in result.rows],
        [(*k, len(v)) for k, v in messages_by_period.items()],
    )
    for grain, start, _, source_count, payload_count in result.rows:
        distinct_pairs = set(messages_by_period[grain, start])
        assert source_count == pytest.approx(
            len({source for source, _ in distinct_pairs}), rel=0.05
        )
        assert payload_count == pytest.approx(len(distinct_pairs), rel=0.05)


@parametrize_job("audit_sample")
def test_audit_sample_draws_five_rows_per_stratum_uniformly(result, data, folder):
    invalid_keys = {
        row[:2] for row in run_reference_sql("find_invalid_rows", folder).rows
    }
    strata = defaultdict(list)
    for row in (
        tuple(record.values()) for record in read_records(folder, "stored_rows")
    ):
        strata[row[0], row[:2] in invalid_keys].append(row)
    sample_counts = Counter((row[0], row[-3]) for row in set(result.rows))
    assert sample_counts == {
        stratum: min(5, len(rows)) for stratum, rows in strata.items()
    }
    assert len(result.rows) == sample_counts.total()
    in_lower_half = []
    for *row, is_invalid, size, weight in result.rows:
        stratum = strata[row[0], is_invalid]
        assert tuple(row) in stratum and (size, weight) == (
            len(stratum),
            size / min(5, size),
        )
        in_lower_half += [row[1] < sorted(other[1] for other in stratum)[size // 2]] * (
            size >= 10
        )
    assert data != "sample" or 0.4 < fmean(in_lower_half) < 0.6


def mean_absolute_log_error(records, prediction_col):
    return fmean(
        abs(math.log1p(row[prediction_col]) - math.log1p(row["actual"]))
        for row in records
    )


@parametrize_job("forecast_next_total")
def test_forecast_outperforms_naive_baseline_on_held_out_years(result, data, folder):
    expected = []
    for source, years in get_yearly_series(folder).items():
        totals = {year: row[-1] for year, row in years.items() if row[-1] is not None}
        valid_totals = sorted(
            (year, total) for year, total in totals.items() if total >= 0
        )
        expected += (
            [(source, *valid_totals[-1], valid_totals[-2][1])]
            if len(valid_totals) >= 10
            else []
        )
    assert_same_rows([row[:4] for row in result.rows], expected)
    assert all(0 <= row[4] < math.inf for row in result.rows)
    if data == "sample":
        assert mean_absolute_log_error(
            result.records, "forecast"
        ) < 0.95 * mean_absolute_log_error(result.records, "baseline")


@parametrize_job("impute_missing_cells")
def test_imputation_outperforms_median_baseline_on_held_out_cells(result, data, folder):
    expected = []
    for source, years in get_yearly_series(folder).items():
        for state_index, state in enumerate(STATES):
            cells = {year: row[state_index] for year, row in years.items()}
            valid_cells = {
                year: cell
                for year, cell in cells.items()
                if cell is not None and cell >= 0
            }
            train_cells = {
                year: cell
                for year, cell in valid_cells.items()
                if (year + state_index) % 10
            }
            for year in (
                cells.keys() - train_cells.keys() if len(train_cells) >= 5 else []
            ):
                kind = "hidden" if year in valid_cells else "missing"
                baseline = float(median(train_cells.values()))
                expected.append(
                    (source, year, state, kind, valid_cells.get(year), baseline)
                )
    assert_same_rows([row[:6] for row in result.rows], expected)
    assert all(0 <= row[6] < math.inf for row in result.rows)
    if data == "sample":
        held_out = [row for row in result.records if row["kind"] == "hidden"]
        assert mean_absolute_log_error(
            held_out, "estimate"
        ) < 0.75 * mean_absolute_log_error(held_out, "baseline")


def best_k_means_cost(points, num_clusters=5, num_runs=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(100):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@parametrize_job("cluster_sources")
def test_clustering_cost_is_close_to_best_of_ten_k_means_runs(result, folder):
    state_totals = {
        source: np.sum(
            [[max(cell or 0, 0) for cell in row[:9]] for row in years.values()], axis=0
        )
        for source, years in get_yearly_series(folder).items()
    }
    shares = {
        source: list(totals / totals.sum())
        for source, totals in state_totals.items()
        if totals.sum()
    }
    assert sorted(row[:2] for row in result.rows) == sorted(shares.items())
    if result.rows:
        _, points, labels, distances = map(np.array, zip(*result.rows))
        assert set(labels) <= set(range(5))
        centroids = np.array([points[labels == label].mean(axis=0) for label in labels])
        assert distances == pytest.approx(np.linalg.norm(points - centroids, axis=1))
        min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
        assert np.isclose(distances, min_distances).mean() >= 0.95
        assert (distances**2).sum() <= 1.5 * best_k_means_cost(points)

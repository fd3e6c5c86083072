import math

import numpy as np
import pyarrow as pa
import pytest

from clareira.llm.cell_search import IndexCell
from clareira.llm.kmeans_tree import KMeansTree
from clareira.llm.neighbours import (
    build_index,
    nearest_neighbours,
    estimate_scan_fraction,
    search,
)
from clareira.llm.queries import nearest_vectors
from tests.llm.helpers import records

SCHEMA = "vec_id bigint, embedding array<double>, leaf string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(vec_id, vector, "extra") for vec_id, vector in rows], SCHEMA
    )


def group_results_by_query(result_df):
    neighbours = {}
    for row in sorted(records(result_df), key=lambda row: row["rank"]):
        neighbours.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    return neighbours


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_against_brute_force(spark, monkeypatch, clusters):
    monkeypatch.setattr("clareira.llm.neighbours._QUERIES_PER_LANE", 70)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(clusters, 16)) * (clusters > 1)
    points = centroids[rng.integers(clusters, size=4000)] + 0.5 * rng.normal(
        size=(4000, 16)
    )
    points *= rng.uniform(0.5, 2, size=(4000, 1))
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    index = build_index(vectors_df, sample_rows=1500)
    assert index.leaf_sizes.sum() == len(points)
    neighbours = group_results_by_query(
        search(index, vectors_df.filter("vec_id % 20 = 0"), calibration_queries=60)
    )
    hits = 0
    for query_id in range(0, len(points), 20):
        scores = points @ points[query_id]
        scores[query_id] = -np.inf
        ids, actual_scores = zip(*neighbours[query_id])
        assert len(ids) == 20 and actual_scores == pytest.approx(
            sorted(scores[list(ids)], reverse=True)
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:20]))
    assert hits / (20 * len(neighbours)) >= 0.9


def test_best_bins_visits_all_leaves_in_priority_order():
    points = np.random.default_rng(2).normal(size=(3000, 8))
    tree = KMeansTree.fit(points)
    visit_order, priorities = zip(*tree.best_bins(points[0]))
    assert list(priorities) == sorted(priorities, reverse=True)
    assert sorted(visit_order) == list(range(tree.n_leaves))
    best_leaves = tree.leaves_of(points[np.argsort(-points @ points[0])[:20]])
    assert (
        np.median([visit_order.index(leaf) for leaf in best_leaves])
        < tree.n_leaves / 10
    )


def test_scan_fraction_decreases_as_table_grows_with_fixed_sample_size(spark):
    points = np.random.default_rng(4).normal(size=(32_000, 16))
    scan_fractions = []
    for n_vectors in (2000, 32_000):
        vectors_df = spark.createDataFrame(
            pa.table(
                {"vec_id": range(n_vectors), "embedding": list(points[:n_vectors])}
            )
        )
        index = build_index(vectors_df, sample_rows=1000)
        queries_df = vectors_df.filter("vec_id < 100")
        scan_fractions.append(estimate_scan_fraction(index, queries_df))
    assert 0 < scan_fractions[1] < scan_fractions[0] / 2
    neighbours = group_results_by_query(
        search(index, queries_df, calibration_queries=50)
    )
    scores = points[:100] @ points.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = np.argsort(-scores)[:, :20]
    assert (
        np.mean(
            [
                np.isin(ground_truth[query_id], list(dict(neighbours[query_id])))
                for query_id in range(100)
            ]
        )
        >= 0.9
    )


def test_cell_scan_is_exact_with_ties_and_duplicates():
    rng = np.random.default_rng(5)
    points = (rng.random((3000, 14)) < 0.2).astype(float)
    points[::3] = points[1]
    vectors = pa.table({"vec_id": range(3000), "embedding": list(points)})
    indexed_vectors = vectors.append_column(
        "leaf", pa.array(points[:, 0].astype(np.int32))
    )
    result = IndexCell(indexed_vectors.take(rng.permutation(3000)), 5, 4, 16).scan(
        vectors.slice(0, 200)
    )
    scores = points[:200] @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        result["vec_id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )


def test_search_handles_many_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    noise_vectors = (0.01 * np.random.default_rng(3).normal(size=(300, 3))).tolist()
    vectors_df = make_vectors_df(
        spark, list(enumerate([[0.1, 0.7, 0.3]] * 1500 + noise_vectors))
    )
    neighbours = group_results_by_query(
        search(build_index(vectors_df), vectors_df.filter("vec_id IN (2, 1400)"), k=5)
    )
    assert [
        [vec_id for vec_id, _ in neighbours[query_id]] for query_id in (2, 1400)
    ] == [
        [0, 1, 3, 4, 5],
        [0, 1, 2, 3, 4],
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0]), (2, [-1.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    assert group_results_by_query(nearest_neighbours(vectors_df, vectors_df)) == {
        0: [(1, 2.0), (2, -1.0)],
        1: [(2, 3.0), (0, 2.0)],
        2: [(1, 3.0), (0, -1.0)],
    }


def test_single_vector_has_no_neighbours(spark):
    vectors_df = make_vectors_df(spark, [(0, [1.0])])
    assert search(build_index(vectors_df), vectors_df).isEmpty()


def test_report_queries_every_twentieth_id_against_vectors_of_same_dimension(
    spark, tmp_path
):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [3.0, 1.0]),
        (20, [2.0]),
        (21, [-4.0]),
    ]
    make_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    neighbours = group_results_by_query(nearest_vectors(spark, str(tmp_path)))
    assert neighbours == {0: [(2, 3.0), (1, 2.0)], 20: [(21, -8.0)]}
    with pytest.raises(ValueError, match="one length"):
        build_index(make_vectors_df(spark, rows))

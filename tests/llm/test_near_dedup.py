from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clareira.execution import materialize
from clareira.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from clareira.llm.prefix_filter import partition_sets
from clareira.llm.setsketch import SetSketch
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    records,
    random_word,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def components_by_brute_force(rows, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        intersection_size = len(sets[left] & sets[right])
        union_size = len(sets[left] | sets[right])
        if (
            intersection_size
            and 100 * intersection_size >= 80 * union_size
            and roots[left] != roots[right]
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (len(sets[doc_id]), roots[doc_id]) for doc_id in sets}


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_word(rng)
    return " ".join(words)


def compute_sketches(*sets):
    elements = np.concatenate(sets).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D)
    set_indices = np.repeat(range(len(sets)), list(map(len, sets)))
    return SetSketch().sketch(elements, set_indices, len(sets))


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = compute_sketches(
        range(0, 700), range(500, 503), range(0, 700), []
    )
    assert (SetSketch.merge(left, right) == union).all() and not empty.any()
    singleton, remainder, combined = compute_sketches(
        [1], range(2, 5000), range(1, 5000)
    )
    assert (SetSketch.merge(singleton, remainder) == combined).all()


def test_jaccard_estimates_are_accurate_and_retain_pairs_at_threshold():
    shifts = np.array([0, 100, 300, 600, 900] * 40)
    starts = 10_000 * np.arange(len(shifts))
    errors, rejection_scores = [], []
    for start, shift in zip(starts, shifts):
        left, right = compute_sketches(
            range(start, start + 900), range(start + shift, start + shift + 900)
        )
        estimate, rejection_score = SetSketch().estimate(
            left, 900, right[None], np.array([900]), 0.8
        )
        errors.append(estimate[0] - (900 - shift) / (900 + shift))
        rejection_scores.append(rejection_score[0])
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04
    is_candidate = np.array(rejection_scores) <= SimilarityConfig().doubt
    assert is_candidate[shifts <= 100].all() and not is_candidate[shifts >= 600].any()


@pytest.mark.parametrize("width, block_rows", [(4, 256), (5, 8)])
def test_components_match_brute_force(spark, draw, width, block_rows):
    base_text = random_text(draw, 150)
    passage = random_text(draw, 100)
    long_text = random_text(draw, 40_000)
    edit_chain = [random_text(draw, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(draw, edit_chain[-1], 2))
    boundary_words = [f"w{n}" for n in range(40)]
    texts = [
        *(apply_random_edits(draw, base_text, draw.randint(0, 6)) for _ in range(120)),
        *(f"{passage} {random_text(draw, draw.randint(5, 40))}" for _ in range(60)),
        *edit_chain,
        *(" ".join(boundary_words[: size + width - 1]) for size in (16, 20, 26)),
        *(random_text(draw, 60) for _ in range(30)),
        *(
            long_text,
            apply_random_edits(draw, long_text, 100),
            long_text[: len(long_text) // 2],
        ),
        *(
            "Two Words",
            "two\twords ",
            "two words more",
            "É é",
            "é é",
            "",
            "",
            None,
            None,
        ),
    ]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    components_df = near_duplicate_components(
        documents(spark, rows), SimilarityConfig(width), block_rows
    )
    actual = {
        row["doc_id"]: (row["n_shingles"], row["component_id"])
        for row in records(components_df)
    }
    assert actual == components_by_brute_force(rows, width)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_similar_sets_are_assigned_to_same_partition(
    spark, draw, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("clareira.llm.prefix_filter._BROADCAST_ROWS", broadcast_rows)
    sets = [
        {
            *range(draw.randint(0, 3)),
            *draw.sample(range(start, start + 10), draw.randint(6, 10)),
        }
        for start in range(100, 3100, 10)
        for _ in range(3)
    ]
    rows = [(set_id, set_id, sorted(elements)) for set_id, elements in enumerate(sets)]
    sets_df = spark.createDataFrame(
        rows + rows[:50], "id long, label long, elements array<long>"
    )
    partition_by_id = dict(partition_sets(sets_df, 80, materialize).collect())
    threshold_margins = {
        (left, right): 100 * len(sets[left] & sets[right])
        - 80 * len(sets[left] | sets[right])
        for left, right in combinations(range(len(sets)), 2)
    }
    assert 0 in threshold_margins.values()
    assert all(
        partition_by_id[left] == partition_by_id[right]
        for (left, right), margin in threshold_margins.items()
        if margin >= 0
    )
    assert (
        len(partition_by_id) < len(sets)
        and max(Counter(partition_by_id.values()).values()) == 3
    )


def test_comparisons_scale_linearly_with_documents_sharing_a_passage(spark, draw):
    n_comparisons = spark.sparkContext.accumulator(0)

    def count_comparisons(compare):
        return lambda probe, candidates: n_comparisons.add(len(candidates)) or compare(
            probe, candidates
        )

    class CountingConfig(SimilarityConfig):
        def by_estimate(self, payloads):
            return count_comparisons(super().by_estimate(payloads))

        def by_full_sets(self, texts):
            return count_comparisons(super().by_full_sets(texts))

    passage = random_text(draw, 120)
    comparison_counts = []
    for n_docs in (400, 800):
        texts = [
            f"{passage} {random_text(draw, draw.randint(18, 70))}"
            for _ in range(n_docs)
        ]
        rows = list(
            enumerate(
                texts + [apply_random_edits(draw, text, 2) for text in texts[::20]]
            )
        )
        n_comparisons.value = 0
        components_df = near_duplicate_components(
            documents(spark, rows), CountingConfig(), block_rows=8
        )
        actual = {
            row["doc_id"]: (row["n_shingles"], row["component_id"])
            for row in records(components_df)
        }
        assert actual == components_by_brute_force(rows, 5)
        comparison_counts.append(n_comparisons.value)
    assert comparison_counts[1] < 2.5 * comparison_counts[0]


def test_hash_collisions_do_not_merge_components(spark, draw):
    class HashCollisionConfig(SimilarityConfig):
        def _hashed_sets(self, texts):
            return [
                np.arange(len(hashes), dtype=np.uint64)
                for hashes in super()._hashed_sets(texts)
            ]

    rows = list(enumerate([random_text(draw, 30) for _ in range(3)] * 2))
    components_df = near_duplicate_components(
        documents(spark, rows), HashCollisionConfig()
    )
    assert all(
        row["component_id"] == row["doc_id"] % 3 for row in records(components_df)
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark, draw):
    text = random_text(draw, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(draw, text, 1)),
        (4, text),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, "row", "component_id", "id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [2, None, None, *range(9001, 9006)]
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        expected
    )

"""Test SimHash grouping against a brute-force pairwise comparison, using synthetic texts."""

import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from clareira.execution import materialize
from clareira.llm import simhash
from clareira.llm.queries import simhash_groups
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    evaluate_column_function,
    random_text,
    records,
)


def signed(bits):
    return bits - 2**64 * (bits >= 2**63)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_groups(fingerprints, distance):
    """Map each fingerprint to its connected component, linking pairs within the Hamming distance."""
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= distance and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({fp for _, fp in doc_fingerprints}, 2)
    for doc_id, doc_fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, fp in doc_fingerprints
            if fp in groups[doc_fp] and other_id is not None
        ]
        yield doc_id, doc_fp, min(ids, default=None)


def generate_clustered_fingerprints(rng):
    """Generate chains that flip a few bits per step and a dense cluster varying in only two bytes."""
    fingerprints = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))}
    for _ in range(25):
        bits = rng.getrandbits(64)
        for _ in range(12):
            bits ^= sum(
                1 << position for position in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(bits)
    dense_cluster = {
        rng.getrandbits(8) << 56 | 0xABCD << 32 | rng.getrandbits(6) for _ in range(90)
    }
    return fingerprints | dense_cluster


def make_fingerprints_df(spark, fingerprints):
    column = pa.array(map(signed, fingerprints), pa.int64())
    return spark.createDataFrame(pa.table({"fingerprint": column}))


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, draw):
    texts = [
        None,
        "",
        " \n",
        "one",
        "One  TWO",
        "a b c",
        "a b c d",
        "É\xa0é \x0b\x1c x\x00 y z",
    ]
    texts += [
        "la " * 50,
        random_text(draw, 30_000),
        *(random_text(draw, count) for count in range(5, 40)),
    ]
    expected = [signed(reference_fingerprint(text)) for text in texts]
    assert evaluate_column_function(spark, simhash.simhash, texts) == expected
    assert evaluate_column_function(spark, simhash.simhash, [None, ""]) == [0, 0]


@pytest.mark.parametrize(
    "distance, shard_rows", [(2, 1024), (2, 4), (3, 16), (1, 200), (0, 999)]
)
def test_components_match_reference_for_any_shard_size(
    spark, draw, distance, shard_rows
):
    fingerprints = generate_clustered_fingerprints(draw)
    components_df = simhash.fingerprint_components(
        make_fingerprints_df(spark, fingerprints), distance, shard_rows
    )
    groups = reference_groups(fingerprints, distance)
    roots = {signed(fp): min(map(signed, group)) for fp, group in groups.items()}
    expected = {fp: root for fp, root in roots.items() if fp != root}
    assert {
        row["fingerprint"]: row["root"] for row in records(components_df)
    } == expected


def test_count_filter_returns_exactly_the_pairs_sharing_at_least_six_bytes(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(simhash, "_TALLIES_AT_ONCE", 100)
    fingerprints = generate_clustered_fingerprints(draw)
    shards_df = simhash.index_shards(
        make_fingerprints_df(spark, fingerprints), 2, 1024, materialize
    )
    batches = shards_df.orderBy("mask", "shard").toArrow().to_batches(37)
    candidate_pairs = set()
    for members in simhash._rebatch_by_shard(iter(batches)):
        values = members["fingerprint"].to_numpy()
        for left, right in simhash.count_filter(members, 2):
            candidate_pairs |= set(
                map(frozenset, zip(values[left].tolist(), values[right].tolist()))
            )
    assert candidate_pairs == {
        frozenset(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).to_bytes(8).count(0) >= 6
    }


def test_skewed_fingerprints_do_not_create_oversized_shards(spark, draw):
    skewed = [draw.getrandbits(40) << 24 | 0x070707 for _ in range(2_000)]
    fingerprints = [*skewed, *(draw.getrandbits(64) for _ in range(4_000))]
    shards_df = simhash.index_shards(
        make_fingerprints_df(spark, fingerprints), 2, 50, materialize
    )
    assert (
        shards_df.groupBy("mask", "shard").count().agg(F.max("count")).first()[0] <= 50
    )


def test_duplicates_near_duplicates_and_edge_cases_get_min_id_in_component(spark, draw):
    words = random_text(draw, 3_000).split()
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i:]]) for i in range(0, 3000, 200)
    ]
    texts = [
        *near_duplicates,
        *["Copy me"] * 30,
        "COPY\tme",
        *(random_text(draw, 40) for _ in range(40)),
    ]
    rows = [*enumerate(texts, -5), *EDGE_CASE_ROWS, (None, "copy me")]
    docs_df = documents(spark, rows, "fingerprint", "component_id", "salt", "root")
    actual = [
        tuple(row.values()) for row in records(simhash.simhash_components(docs_df))
    ]
    expected = [
        (doc_id, signed(bits), root)
        for doc_id, bits, root in reference_components(rows)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len({bits for _, bits, root in expected if root == -5}) > 1


def test_empty_input_returns_no_components(spark):
    components_df = simhash.simhash_components(documents(spark, []))
    assert (
        components_df.columns == ["doc_id", "fingerprint", "component_id"]
        and components_df.isEmpty()
    )


def test_simhash_groups_match_reference_on_sample_corpus(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = zip(table["doc_id"], table["text"])
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in reference_components(rows)
    ]
    actual = [tuple(row.values()) for row in records(simhash_groups(spark, sample_dir))]
    assert sorted(actual) == sorted(expected)

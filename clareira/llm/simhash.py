"""Near-duplicate clustering using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index
has one posting list per byte position and value. Pairs that co-occur in enough posting lists become
candidates, which are then verified by their exact Hamming distance.

There are only 2,048 posting lists, so a single index over a large corpus would count a fixed
fraction of all pairs. The index is therefore split into *shards* with no loss of recall: a matching
pair shares one of its first ``d + 1`` bytes, so each posting list at those positions becomes a shard
that indexes the later bytes. Oversized shards are split recursively on the following bytes.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Li, Lu and
Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    xxhash64,
)

from clareira.execution import (
    Materializer,
    materialize,
    scratch,
    default_partition_count,
)
from clareira.llm.blocks import Words, map_texts, concat_ranges, slice_by_weight
from clareira.llm.corpus import join_salted
from clareira.operators.components import connected_components

FINGERPRINT_BYTES = 8
SHARD_ROWS = 1_024

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SHARD_KEY = ("mask", "shard")
_TALLIES_AT_ONCE = 2**20


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    """Convert each 64-bit integer to a row of little-endian bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    words_left = words.counts[words.owner] - words.place
    starts = np.flatnonzero((words_left >= shingle_words) | (words.place == 0))
    columns = [
        words.words.take(pa.array(starts + offset, mask=words_left[starts] <= offset))
        for offset in range(shingle_words)
    ]
    joined = pc.binary_join_element_wise(*columns, " ", null_handling="skip")
    shingles = joined.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )

    text_indices, bit_counts = words.owner[starts], []
    for byte_values in _to_byte_matrix(hashes).T:
        histogram = np.bincount(
            text_indices * 256 + byte_values, minlength=256 * len(texts)
        )
        bit_counts.append(histogram.reshape(-1, 256) @ _BYTE_TO_BITS)
    is_set = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the full text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes.

    A bit is set only on a strict majority. Words are split on ASCII whitespace, A to Z are
    lower-cased, and repeated shingles count each time. A text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _split_shards(members: DataFrame, depth: int, distance: int) -> DataFrame:
    """Assign each member to a sub-shard for every byte that could be the next shared with a match."""
    position = explode(sequence(col("position") + 1, lit(distance + depth - 1)))
    byte_mask = call_function(
        "shiftleft", lit(0xFF).cast("bigint"), 8 * col("position")
    )
    return (
        members.select("fingerprint", "mask", position.alias("position"))
        .withColumn("mask", col("mask").bitwiseOR(byte_mask))
        .withColumn("shard", col("fingerprint").bitwiseAND(col("mask")))
    )


def index_shards(
    fingerprints: DataFrame, distance: int, shard_rows: int, keep: Materializer
) -> DataFrame:
    """Return one row per distinct ``fingerprint`` and shard that contains it.

    Members of a shard share the bytes selected by its ``mask``, the last of which is at
    ``position``. A shard has at most ``shard_rows`` members, unless they share all but ``distance``
    bytes, in which case its size is bounded by the possible values of those bytes.
    """
    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.withColumns({"mask": lit(0).cast("bigint"), "position": lit(-1)})
    completed = []
    max_depth = FINGERPRINT_BYTES - distance
    for depth in range(1, max_depth):
        sharded = keep(
            _split_shards(pending, depth, distance).withColumn(
                "key", xxhash64(*_SHARD_KEY)
            )
        )
        oversized = keep(
            sharded.groupBy("key").count().filter(col("count") > shard_rows)
        )
        if oversized.isEmpty():
            break
        with_counts = keep(
            join_salted(sharded, oversized, "key", "fingerprint", how="left")
        )
        completed.append(with_counts.filter(isnull("count")))
        pending = with_counts.filter(isnotnull("count"))
    else:
        sharded = _split_shards(pending, max_depth, distance)
    levels = (
        level.select(*_SHARD_KEY, "position", "fingerprint")
        for level in [*completed, sharded]
    )
    return reduce(DataFrame.union, levels)


def count_filter(
    members: pa.Table, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-shard row pairs that share enough bytes. ``members`` must be sorted by shard."""
    mask, shard, position, fingerprint = (
        column.to_numpy() for column in members.columns
    )
    is_shard_start = (mask != np.roll(mask, 1)) | (shard != np.roll(shard, 1))
    min_overlap = (
        FINGERPRINT_BYTES - distance - np.count_nonzero(_to_byte_matrix(mask), axis=1)
    )
    # If the shard key alone gives enough overlap, also index its last byte, whose posting list
    # contains every member.
    first_indexed = position + (min_overlap > 0)
    min_overlap = np.maximum(min_overlap, 1)

    row, byte_index = np.nonzero(np.arange(FINGERPRINT_BYTES) >= first_indexed[:, None])
    term = (
        np.cumsum(is_shard_start)[row] * FINGERPRINT_BYTES + byte_index
    ) * 256 + _to_byte_matrix(fingerprint)[row, byte_index]
    term_order = np.argsort(term, kind="stable")
    postings = row[term_order]
    posting_index = np.argsort(term_order)
    n_following = (
        np.searchsorted(term[term_order], term, side="right") - posting_index - 1
    )

    probe_costs = np.bincount(row, n_following, len(members)).astype(np.int64)
    for probes in slice_by_weight(
        np.arange(len(members)), probe_costs, _TALLIES_AT_ONCE
    ):
        probe_slice = slice(*np.searchsorted(row, [probes[0], probes[-1] + 1]))
        candidates = postings[
            concat_ranges(posting_index[probe_slice] + 1, n_following[probe_slice])
        ]
        pair_keys = (
            np.repeat(row[probe_slice], n_following[probe_slice]) * len(members)
            + candidates
        )
        pairs, overlap = np.unique(pair_keys, return_counts=True)
        yield np.divmod(
            pairs[overlap >= min_overlap[pairs // len(members)]], len(members)
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the ``left`` and ``right`` rows pairwise and return each row's lowest connected row."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by shard so that no shard is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        mask, shard = (rows[name].to_numpy() for name in _SHARD_KEY)
        last_shard_start = np.argmax((mask == mask[-1]) & (shard == shard[-1]))
        buffered = rows[last_shard_start:].to_batches()
        if last_shard_start:
            yield rows[:last_shard_start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _verified_links(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the verified edges, so a dense cluster emits one row per member."""
    for members in _rebatch_by_shard(batches):
        fingerprint = members["fingerprint"].to_numpy()
        roots = np.arange(len(members))
        bits = fingerprint.view(np.uint64)
        for left, right in count_filter(members, distance):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= distance
            roots = _union_components(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            [fingerprint[non_roots], fingerprint[roots[non_roots]]], names=["a", "b"]
        )


def fingerprint_components(
    fingerprints: DataFrame,
    distance: int = 2,
    shard_rows: int = SHARD_ROWS,
    keep: Materializer = materialize,
) -> DataFrame:
    """Map each connected ``fingerprint`` to its ``root``, the minimum fingerprint in its component.

    An edge connects two fingerprints that differ in at most ``distance`` bits. Roots are omitted.
    """
    if not 0 <= distance <= 3:
        raise ValueError("beyond three bits, shared bytes no longer narrow the search")
    shards = index_shards(fingerprints, distance, shard_rows, keep)
    edges = (
        shards.repartition(default_partition_count(shards.sparkSession), *_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY)
        .mapInArrow(partial(_verified_links, distance=distance), "a bigint, b bigint")
    )
    return connected_components(edges, keep).toDF("fingerprint", "root")


def simhash_components(
    docs: DataFrame,
    distance: int = 2,
    shingle_words: int = 3,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Matching is transitive; see :func:`simhash` and :func:`fingerprint_components`. Null and blank
    texts have fingerprint zero and are matched like any other. Each row is fingerprinted from its
    own full text, even if its id is duplicated or null; ``component_id`` is null if every id in the
    component is null. Other columns are ignored, and empty input gives an empty result.

    Fingerprints are deduplicated before the search, and results are joined back with salted joins.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    with scratch(docs.sparkSession) as keep:
        hashed_docs = keep(docs.select("doc_id", fingerprint))
        roots = fingerprint_components(hashed_docs, distance, shard_rows, keep)
        hashed_docs = join_salted(
            hashed_docs, roots, "fingerprint", "doc_id", how="left"
        )
        hashed_docs = keep(
            hashed_docs.withColumn("root", coalesce("root", "fingerprint"))
        )
        component_ids = hashed_docs.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        labelled = join_salted(hashed_docs, component_ids, "root", "doc_id")
        return materialize(labelled.select("doc_id", "fingerprint", "component_id"))

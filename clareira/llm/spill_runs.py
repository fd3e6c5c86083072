"""Document frequencies of id pairs, computed by merging sorted, Zstandard-compressed spill runs.

A corpus has about as many (pair, document) records as tokens, which is too many to shuffle as rows.
Instead, each block of documents spills one *run* per radix (the low bits of a pair's first id). A
run's ``head`` lists its pairs, sorted by first id and then second id, with their document counts.
Its ``body`` holds the postings: which documents contain each pair, and how many times.

Only the heads are merged, with bounded fan-in, so even a pair that occurs in every document adds
just one entry per run to a merge. The totals are then joined back to the bodies, which are
distributed across all tasks.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, pmod, sequence, xxhash64

from clareira.execution import Materializer, default_partition_count
from clareira.llm.blocks import counts_to_offsets

_ID_BITS = 32
_ENTRY_DTYPE = np.dtype([("pair", "<i8"), ("documents", "<i8")])
_TOTAL_DTYPE = np.dtype([*_ENTRY_DTYPE.descr, ("is_best", "?")])
_BODY_DTYPE = np.dtype("<u4")
_ENTRIES_PER_READ = 4_096
_COMPRESSION_LEVEL = 1


def pack_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Pack id pairs into 64-bit keys that sort by first id, then second id."""
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


def _pack_body(slots: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the slots, split all values into byte planes (mostly zeros) and compress them."""
    values = np.concatenate([np.diff(slots, prepend=0), counts]).astype(_BODY_DTYPE)
    planes = values.view(np.uint8).reshape(-1, _BODY_DTYPE.itemsize).T
    return zstandard.compress(planes.tobytes(), _COMPRESSION_LEVEL)


def _unpack_body(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(
        _BODY_DTYPE.itemsize, -1
    )
    deltas, counts = np.frombuffer(planes.T.tobytes(), _BODY_DTYPE).reshape(2, -1)
    return np.cumsum(deltas, dtype=_BODY_DTYPE).astype(np.int64), counts.astype(
        np.int64
    )


def build_spill_runs(
    pairs: np.ndarray, pair_indices: np.ndarray, slots: np.ndarray, radix_bits: int
) -> Iterator[dict]:
    """Yield a block's runs, where the document at ``slots[i]`` contains ``pairs[pair_indices[i]]``."""
    distinct_pairs, codes = np.unique(pairs, return_inverse=True)
    radix = (distinct_pairs >> _ID_BITS) % 2**radix_bits
    radix_order = np.argsort(radix, kind="stable")
    n_slots = slots.max(initial=0) + 1
    records = (np.argsort(radix_order) * n_slots)[codes][pair_indices]
    records += slots
    records, counts = np.unique(records, return_counts=True)
    radix_starts = counts_to_offsets(np.bincount(radix, minlength=2**radix_bits))
    bounds = np.searchsorted(records, radix_starts * n_slots)
    for radix_value in np.flatnonzero(np.diff(bounds)):
        run_slice = slice(bounds[radix_value], bounds[radix_value + 1])
        ranks, doc_counts = np.unique(records[run_slice] // n_slots, return_counts=True)
        entries = np.rec.fromarrays(
            [distinct_pairs[radix_order[ranks]], doc_counts], _ENTRY_DTYPE
        )
        yield {
            "radix": radix_value,
            "head": zstandard.compress(entries.tobytes(), _COMPRESSION_LEVEL),
            "body": _pack_body(records[run_slice] % n_slots, counts[run_slice]),
        }


def _read_entries(head: bytes) -> Iterator[tuple[int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(head) as reader:
        while chunk := reader.read(_ENTRIES_PER_READ * _ENTRY_DTYPE.itemsize):
            yield from np.frombuffer(chunk, _ENTRY_DTYPE).tolist()


def _heap_merge(heads: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Merge the heads, yielding each distinct pair in order with its summed document count."""
    merged = heapq.merge(*map(_read_entries, heads))
    for pair, entries in groupby(merged, itemgetter(0)):
        yield pair, sum(doc_count for _, doc_count in entries)


def _mark_best(entries: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Flag the pairs with the highest count per first id. Entries must be sorted by pair."""
    for _, group in groupby(entries, lambda entry: entry[0] >> _ID_BITS):
        group = list(group)
        max_count = max(doc_count for _, doc_count in group)
        yield from (
            (pair, doc_count, doc_count == max_count) for pair, doc_count in group
        )


def _merge_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("block"), n_buckets)


def _merge_pass(heads: DataFrame, n_buckets: int) -> DataFrame:
    """Merge each radix's heads into at most ``n_buckets`` heads. One bucket gives the totals."""

    def merge(runs: pa.Table) -> pa.Table:
        entries = _heap_merge(runs["head"].to_pylist())
        merged = np.fromiter(
            *(
                (entries, _ENTRY_DTYPE)
                if n_buckets > 1
                else (_mark_best(entries), _TOTAL_DTYPE)
            )
        )
        head = zstandard.compress(merged.tobytes(), _COMPRESSION_LEVEL)
        return (
            runs.select(["radix", "block"]).slice(0, 1).append_column("head", [[head]])
        )

    bucketed = heads.select("radix", _merge_bucket(n_buckets).alias("block"), "head")
    partitioned = bucketed.repartition(
        default_partition_count(heads.sparkSession), "radix", "block"
    )
    return partitioned.groupBy("radix", "block").applyInArrow(merge, bucketed.schema)


def count_pairs(runs: DataFrame, fan_in: int, keep: Materializer) -> DataFrame:
    """Merge runs (``block``, ``radix``, ``head``) into materialized totals, one row per radix.

    Each merge reads about ``fan_in`` runs, so the number of passes is logarithmic in the corpus
    size. A head has at most one entry per distinct pair in its radix, so its length is bounded by
    the vocabulary sizes.
    """
    if fan_in < 2:
        raise ValueError("a merge must take at least two runs")
    n_buckets = runs.select("block").distinct().count()
    while (n_buckets := math.ceil(n_buckets / fan_in)) > 1:
        runs = keep(_merge_pass(runs, n_buckets))
    return keep(_merge_pass(runs, 1))


def _decode_totals(head: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(head), _TOTAL_DTYPE)


def totals_to_pairs(totals: DataFrame) -> DataFrame:
    """Unpack the totals into rows of (``a_id``, ``b_id``, ``documents``, ``is_best``)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head in (head for batch in batches for head in batch["head"]):
            entries = _decode_totals(head.as_py())
            ids = (
                part.astype(np.int32)
                for part in np.divmod(entries["pair"], 2**_ID_BITS)
            )
            columns = [*ids, entries["documents"].copy(), entries["is_best"].copy()]
            yield pa.record_batch(
                columns, names=["a_id", "b_id", "documents", "is_best"]
            )

    return totals.mapInArrow(
        unpack, "a_id int, b_id int, documents bigint, is_best boolean"
    )


def _score_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each run's per-document sums. A radix's totals (null body) must precede its runs."""
    for batch in batches:
        for block, head, body in zip(batch["block"], batch["head"], batch["body"]):
            if not body.is_valid:
                totals = _decode_totals(head.as_py())
                sorted_pairs = totals["pair"].copy()
                continue
            entries = np.frombuffer(zstandard.decompress(head.as_py()), _ENTRY_DTYPE)
            matched_totals = totals[np.searchsorted(sorted_pairs, entries["pair"])]
            slots, counts = _unpack_body(body.as_py())
            n_best, count_sum = np.zeros((2, slots.max() + 1), np.int64)
            for sums, name in ((n_best, "is_best"), (count_sum, "documents")):
                np.add.at(
                    sums,
                    slots,
                    counts * np.repeat(matched_totals[name], entries["documents"]),
                )
            nonzero_slots = np.flatnonzero(count_sum)
            columns = [
                pa.repeat(block, len(nonzero_slots)),
                nonzero_slots,
                n_best[nonzero_slots],
                count_sum[nonzero_slots],
            ]
            yield pa.record_batch(
                columns, names=["block", "slot", "n_best", "count_sum"]
            )


def document_contributions(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate over all pair occurrences in each document (``block``, ``slot``).

    ``n_best`` counts occurrences of pairs with the highest total for their first id, and
    ``count_sum`` sums the totals. Each radix is salted across enough buckets to keep all tasks busy,
    and its totals are replicated to every bucket.
    """
    n_partitions = default_partition_count(runs.sparkSession)
    n_buckets = math.ceil(4 * n_partitions / max(totals.count(), 1))
    all_buckets = explode(sequence(lit(0).cast("bigint"), lit(n_buckets - 1)))
    runs_and_totals = runs.withColumn("lane", _merge_bucket(n_buckets)).unionByName(
        totals.withColumn("lane", all_buckets), allowMissingColumns=True
    )
    partial_sums = (
        runs_and_totals.repartition(n_partitions, "radix", "lane")
        .sortWithinPartitions("radix", isnotnull("body"))
        .mapInArrow(
            _score_runs, "block bigint, slot bigint, n_best bigint, count_sum bigint"
        )
    )
    sums = [F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    return partial_sums.groupBy("block", "slot").agg(*sums)

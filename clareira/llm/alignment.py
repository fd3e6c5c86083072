"""Align two tokenizers over a corpus, to map a model's outputs from one vocabulary to the other.

Both encode the same bytes. Their shared token boundaries split a text into *groups*, and two tokens
are *linked* if their byte ranges overlap. The count of a token id pair is the number of documents
in which it is linked; :mod:`clareira.llm.spill_runs` computes these counts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from clareira.execution import materialize, scratch
from clareira.llm.blocks import (
    dictionary_encode,
    concat_ranges,
    counts_to_offsets,
    split_text_blocks,
)
from clareira.llm.corpus import null_to_empty
from clareira.llm.spill_runs import (
    document_contributions,
    count_pairs,
    totals_to_pairs,
    pack_pairs,
    build_spill_runs,
)
from clareira.llm.vocabularies import Vocabulary, split_segments

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# A single pass over the texts emits two row types: documents, and spill runs (non-null radix).
_SPILL_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("block", "slot", "doc_id", *_COUNT_COLUMNS), pa.int64()),
        "groups": pa.string(),
        "radix": pa.int32(),
        "head": pa.binary(),
        "body": pa.binary(),
    }
)
_GROUPS_BLOCK_BYTES = 2**20


class Alignment(NamedTuple):
    """Per-document and per-token-pair results of :func:`align_tokenizers`."""

    documents: DataFrame
    pairs: DataFrame


class _SegmentAlignment(NamedTuple):
    """Per distinct segment: whether it round-trips through both tokenizers, its counts and groups.

    ``links`` holds the linked pairs of all segments, concatenated in segment order.
    """

    is_exact: np.ndarray
    counts: dict[str, np.ndarray]
    groups: pa.Array
    links: np.ndarray


def _join_strings(texts: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, ends), texts), separator
    )


def _align_segments(
    segments: pa.Array, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> _SegmentAlignment:
    vocabularies = (vocab_a, vocab_b)
    segment_bytes = segments.cast(pa.binary())
    encoded = [vocab.encode(segments) for vocab in vocabularies]
    is_exact = pc.and_(
        *(
            pc.equal(vocab.spell(ids), segment_bytes)
            for vocab, ids in zip(vocabularies, encoded)
        )
    )
    token_ids = [id_lists.filter(is_exact).flatten().to_numpy() for id_lists in encoded]
    is_exact = is_exact.to_numpy(zero_copy_only=False)

    # Offsets are cumulative across exact segments. Each span between adjacent token ends is a link.
    segment_offsets = counts_to_offsets(
        pc.binary_length(segment_bytes).to_numpy() * is_exact
    )
    token_ends = [
        np.cumsum(vocab.token_lengths[ids])
        for vocab, ids in zip(vocabularies, token_ids)
    ]
    boundary_counts = np.zeros(segment_offsets[-1] + 1, np.int8)
    for ends in token_ends:
        boundary_counts[ends] += 1
    link_ends = np.flatnonzero(boundary_counts)
    group_ends = np.flatnonzero(boundary_counts == 2)

    linked_ids = (
        ids[np.searchsorted(ends, link_ends)]
        for ids, ends in zip(token_ids, token_ends)
    )
    group_sides = (
        _join_strings(
            pa.array(ids).cast(pa.string()),
            np.searchsorted(ends, group_ends, "right"),
            ",",
        )
        for ids, ends in zip(token_ids, token_ends)
    )
    counts = {
        name: np.diff(np.searchsorted(ends, segment_offsets, "right"))
        for name, ends in zip(_COUNT_COLUMNS, [*token_ends, group_ends, link_ends])
    }
    groups = _join_strings(
        pc.binary_join_element_wise(*group_sides, "|"),
        np.cumsum(counts["n_groups"]),
        ";",
    )
    return _SegmentAlignment(is_exact, counts, groups, pack_pairs(*linked_ids))


def _build_spill_batch(block_id: int, columns: dict) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in _SPILL_SCHEMA}
    return pa.record_batch(
        {**null_columns, "block": np.full(n_rows, block_id), **columns}, _SPILL_SCHEMA
    )


def _spill_block(
    block_id: int,
    doc_ids: pa.Array,
    texts: pa.Array,
    vocabularies: tuple,
    radix_bits: int,
) -> Iterator[pa.RecordBatch]:
    segments = split_segments(texts)
    distinct_segments, codes = dictionary_encode(segments.values)
    aligned = _align_segments(distinct_segments, *vocabularies)
    slots = segments.value_parent_indices().to_numpy()
    has_tokens = ~np.isin(slots, slots[~aligned.is_exact[codes]])
    slots = slots[has_tokens]
    codes = codes[has_tokens]

    # Serialized groups are four times the size of their text, so emit them in smaller batches.
    start = 0
    for chunk in split_text_blocks(texts, _GROUPS_BLOCK_BYTES):
        chunk_slots = np.arange(start, start := start + len(chunk))
        offsets = np.searchsorted(slots, [*chunk_slots, start])
        chunk_codes, offsets = codes[offsets[0] : offsets[-1]], offsets - offsets[0]
        columns = {
            name: np.diff(counts_to_offsets(counts[chunk_codes])[offsets])
            for name, counts in aligned.counts.items()
        }
        columns["groups"] = _join_strings(
            aligned.groups.take(chunk_codes), offsets[1:], ";"
        )
        yield _build_spill_batch(
            block_id,
            {"slot": chunk_slots, "doc_id": doc_ids.take(chunk_slots), **columns},
        )

    n_links = aligned.counts["n_links"]
    link_indices = concat_ranges(counts_to_offsets(n_links)[codes], n_links[codes])
    link_slots = np.repeat(slots.astype(np.int32), n_links[codes])
    for run in build_spill_runs(aligned.links, link_indices, link_slots, radix_bits):
        yield _build_spill_batch(
            block_id, {name: [value] for name, value in run.items()}
        )


def _spill_partition(
    vocabularies: tuple,
    radix_bits: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        start = 0
        for texts in split_text_blocks(batch["text"], block_bytes):
            doc_ids = batch["doc_id"][start : (start := start + len(texts))]
            yield from _spill_block(
                next(block_ids), doc_ids, texts, vocabularies, radix_bits
            )
            pa.default_memory_pool().release_unused()


def align_tokenizers(
    docs: DataFrame,
    vocab_a: Vocabulary,
    vocab_b: Vocabulary,
    condense: Callable[[Column], Column] = lambda groups: groups,
    radix_bits: int = 4,
    fan_in: int = 32,
    block_bytes: int = 6 * 2**20,
) -> Alignment:
    """Tokenize each full ``text``, prefixed with a space, with both vocabularies and align them.

    ``documents`` has one row per input row: ``doc_id``, the token counts ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the highest count for its A id, ties
    included), ``count_sum`` (the sum of its links' pair counts) and ``groups``, the token ids
    serialized as ``a1,a2|b1;a3|b2,b3``. That column is several times the size of the corpus, so
    ``condense`` can transform it before it is materialized. ``pairs`` has one row per linked
    ``a_id`` and ``b_id``, with their ``documents`` count and ``is_best``.

    A text gets no tokens, zero counts and empty groups if it is null or empty, or if it does not
    round-trip through both tokenizers. Invalid UTF-8 is replaced with U+FFFD. Every row is a
    separate document, even if it is a duplicate or has a null id. Other columns are ignored, and
    empty input gives empty results.

    Texts are encoded once, in blocks of about ``block_bytes``, and are never shuffled. Spill runs
    go to the shared directory in ``2 ** radix_bits`` partitions and merge ``fan_in`` at a time.
    """
    text = make_valid_utf8(null_to_empty(col("text"))).alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text)
    encode = partial(_spill_partition, (vocab_a, vocab_b), radix_bits, block_bytes)
    spilled = texts.mapInArrow(encode, from_arrow_schema(_SPILL_SCHEMA))
    with scratch(docs.sparkSession) as materialize_temp:
        spilled = materialize_temp(
            spilled.withColumn("groups", condense(col("groups")))
        )
        runs = spilled.where(isnotnull("radix")).select(
            "block", "radix", "head", "body"
        )
        totals = count_pairs(runs, fan_in, materialize_temp)
        contributions = document_contributions(runs, totals)
        documents = spilled.where(isnull("radix")).join(
            contributions, ["block", "slot"], "left"
        )
        sums = [coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum")]
        documents = documents.select("doc_id", *_COUNT_COLUMNS, *sums, "groups")
        return Alignment(materialize(documents), totals_to_pairs(materialize(totals)))

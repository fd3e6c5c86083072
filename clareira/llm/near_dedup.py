"""Near-duplicate document detection using SetSketch.

Documents with identical shingle hashes share one sketch. Sketches are assigned to LSH buckets by
bands of their registers. Within each bucket, a likelihood estimate links sketches that may reach the
threshold into candidate clusters. Each cluster is then verified on the full shingle sets, including
documents that shared a sketch. A large bucket or cluster of unlinked documents, such as ones that
only share a long passage, is split by an exact prefix filter on set sizes and rarest shingles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from clareira.execution import Materializer, materialize, scratch
from clareira.llm.blocks import (
    Words,
    dictionary_encode,
    map_texts,
    splitmix64,
    counts_to_offsets,
)
from clareira.llm.corpus import (
    broadcast_if_small,
    hint_shuffle_hash,
    join_salted,
    null_to_empty,
)
from clareira.llm.linking import BLOCK_ROWS, similar_components
from clareira.llm.prefix_filter import partition_sets
from clareira.llm.setsketch import REGISTER_DTYPE, SetSketch

_SUMMARY_SCHEMA = "struct<size: bigint, digest: binary, registers: binary>"
_SKETCH_BLOCK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. At 80, with 32 ``bands`` of 5 ``rows``, a pair exactly at the
    threshold shares no band with a probability of about three in a million. The estimate rejects a
    pair only if its log-likelihood ratio against the threshold exceeds ``doubt``; a value of 11
    gives a similar false negative rate.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    doubt: float = 11.0

    @property
    def sketcher(self) -> SetSketch:
        return SetSketch(self.bands * self.rows)

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return the size, digest and sketch registers of each text's shingle set."""
        sets = self._hashed_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
        set_indices = np.repeat(np.arange(len(sets)), sizes)
        registers = self.sketcher.sketch(np.concatenate(sets), set_indices, len(sets))
        digests = [
            xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets
        ]
        columns = [sizes, digests, [row.tobytes() for row in registers]]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "registers"])

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        sets = [shingle_set.view(np.int64) for shingle_set in self._hashed_sets(texts)]
        return pa.array(sets, pa.list_(pa.int64()))

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        vocabulary, codes = dictionary_encode(words.words)
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()
        )
        hashes = np.fromiter(vocabulary_hashes, np.uint64, len(vocabulary))[codes]
        # Zero-pad each text so that shingles never span texts and a short text still gets one shingle.
        width = self.shingle_words
        padded = np.zeros(len(hashes) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(hashes)) + width * words.owner] = hashes
        shingles = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            shingles = splitmix64(shingles + padded[offset : offset + len(shingles)])
        starts = counts_to_offsets(words.counts + width)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        )
        return [
            np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]])
            for arr in sorted_shingles
        ]

    def by_estimate(
        self, payloads: list[dict]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([payload["size"] for payload in payloads])
        registers = np.stack(
            [
                np.frombuffer(payload["registers"], REGISTER_DTYPE)
                for payload in payloads
            ]
        )

        def may_be_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            estimate_args = (
                registers[index],
                sizes[index],
                registers[candidates],
                sizes[candidates],
            )
            return (
                self.sketcher.estimate(*estimate_args, self.percent / 100)[1]
                <= self.doubt
            )

        return may_be_similar

    def by_full_sets(
        self, texts: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact Jaccard comparator that uses the shingles themselves, not their hashes."""
        shingle_ids: dict[tuple, int] = {}

        @cache
        def encode_shingles(text: bytes) -> np.ndarray:
            words = text.lower().split()
            shingles = set(zip(*(words[n:] for n in range(self.shingle_words)))) or {
                tuple(words)
            }
            return np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )

        sets = list(map(encode_shingles, texts))
        sizes = np.array([len(shingle_set) for shingle_set in sets])

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            mask = np.zeros(len(shingle_ids), bool)
            mask[sets[index]] = True
            hits = mask[np.concatenate([sets[candidate] for candidate in candidates])]
            intersection = np.add.reduceat(
                hits, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return 100 * intersection >= self.percent * (
                sizes[index] + sizes[candidates] - intersection
            )

        return is_similar


def _build_lsh_buckets(
    distinct_sets: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Group sets that match in an LSH band, deduplicating buckets that have the same members."""
    band_bytes = similarity.rows * REGISTER_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    entries = distinct_sets.select(
        "id", "digest", explode(array(*band_hashes)).alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("digest")).alias("members")
    )
    distinct_buckets = (
        bucket_stats.filter(col("size") > 1)
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = entries.join(
        hint_shuffle_hash(keep(distinct_buckets.select("bucket"))),
        "bucket",
        "left_semi",
    )
    return keep(
        members.select(col("bucket").alias("group"), "id", lit(0).alias("bytes"))
    )


def _find_components(
    texts: DataFrame,
    summaries: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    keep: Materializer,
) -> DataFrame:
    linkable = summaries.filter((col("size") > 0) & col("id").isNotNull())
    sketch_aggs = [F.max(name).alias(name) for name in ("size", "registers")]
    distinct_sets = keep(
        linkable.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )
    representatives = distinct_sets.select("digest", col("id").alias("first"))
    digest_links = join_salted(
        linkable.select("digest", "id"), representatives, "digest", "id"
    )
    digest_links = keep(
        digest_links.select("id", "first").filter(col("id") != col("first"))
    )

    non_blank_texts = texts.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    shingle_hashes = map_texts(
        col("text"), similarity.shingles, "array<bigint>", _SKETCH_BLOCK_BYTES
    )

    def split_by_prefix_filter(members: DataFrame) -> DataFrame:
        member_texts = non_blank_texts.join(broadcast_if_small(keep(members)), "id")
        sets = member_texts.select("id", "label", shingle_hashes.alias("elements"))
        return partition_sets(sets, similarity.percent, keep)

    link_similar = partial(
        similar_components,
        split=split_by_prefix_filter,
        keep=keep,
        block_rows=block_rows,
    )
    sketches = distinct_sets.select("id", struct("size", "registers").alias("payload"))
    buckets = _build_lsh_buckets(distinct_sets, similarity, keep)
    candidate_components = link_similar(
        buckets, sketches, similarity.by_estimate, known_links=digest_links
    )

    clusters = candidate_components.select("root", explode(array("node", "root"))).toDF(
        "group", "id"
    )
    sized_members = clusters.distinct().join(linkable.select("id", "bytes"), "id")
    clusters = keep(
        sized_members.groupBy("group", "id").agg(F.sum("bytes").alias("bytes"))
    )
    text_payloads = non_blank_texts.select(
        "id", col("text").cast("binary").alias("payload")
    )
    return link_similar(clusters, text_payloads, similarity.by_full_sets)


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest linked id) for each row.

    Links are transitive. Text is tokenised on ASCII whitespace, and only A to Z are lower-cased. A
    text shorter than the shingle width has one shingle; a null or blank text has none and is never
    linked. A row with a null id is never linked either, and its component is null. Rows with the
    same id share their links. Other columns are ignored, and empty input gives an empty result.

    Texts are not truncated and bucket sizes are not capped: see :mod:`clareira.llm.linking` for how
    large buckets are handled.
    """
    text = make_valid_utf8(null_to_empty(col("text")))
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), text.alias("text"))
    summary = map_texts(
        col("text"), similarity.summarize, _SUMMARY_SCHEMA, _SKETCH_BLOCK_BYTES
    )
    with scratch(docs.sparkSession) as keep:
        summaries = texts.select(
            "id", octet_length("text").alias("bytes"), summary.alias("set")
        )
        summaries = keep(summaries.select("id", "bytes", "set.*"))
        components = _find_components(texts, summaries, similarity, block_rows, keep)
        labelled = summaries.join(components.toDF("id", "root"), "id", "left").select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            coalesce("root", "id").alias("component_id"),
        )
        return materialize(labelled)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each component, with all its columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are
    always kept.
    """
    components = near_duplicate_components(docs, similarity)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    canonical_rows = rows.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = canonical_rows.groupBy("doc_id").agg(
        max_by("row", null_to_empty(col("text"))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))

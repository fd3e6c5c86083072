"""A toxicity classifier that compares compressed sizes under per-class Zstandard dictionaries.

Most of a toxic document is ordinary prose, and Zstandard's built-in trainer, which selects by
frequency, would fill both dictionaries with it. Instead, each dictionary is trained on the
discriminative terms of its class, so any size reduction is a signal. Toxicity can come from a
single word or from a phrase of ordinary words, so each has its own pair of dictionaries. Text is
compressed in overlapping windows with the phrase dictionaries, and word by word with the word
dictionaries.

Documents are scored by how many of their windows pass each of several thresholds on the two
compressed sizes, with weights calibrated on out-of-fold documents.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from clareira.llm.blocks import (
    Words,
    from_byte_buffer,
    dictionary_encode,
    map_texts,
    concat_ranges,
    to_byte_buffer,
    sigmoid,
    counts_to_offsets,
    split_text_blocks,
)
from clareira.llm.labelled import sample_labelled_documents

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)
# Zstandard does not search for matches in the last bytes of its input, and stores tiny inputs raw.
_WINDOW_PADDING = b" " + bytes(16)
# Pairs of (minimum bytes saved, maximum compressed size). An exact match in the toxic dictionary
# compresses to about two bytes, and a partial match takes more.
_THRESHOLDS = tuple(product((1, 3, 5), (2, 3, 4, 6, np.inf)))
_BLOCK_BYTES = 8 * 2**20
# Sliding windows overlap enough that any five-word phrase is fully contained in one of them.
_WINDOW_WORDS, _WINDOW_STEP = 24, 20
_PHRASE_WORDS = 3
_PHRASE_THRESHOLDS = (4, 8, 16)
# Words above this frequency in non-toxic text go in both word dictionaries, so they favour neither.
_COMMON_FREQUENCY = 1e-4
# A word or phrase is discriminative if its log-likelihood ratio exceeds _EVIDENCE and its rate is
# more than _LIFT times that of the other class. All discriminative terms are kept.
_EVIDENCE, _LIFT = 8.0, 20.0
_NUM_FOLDS = 3
_L2_PENALTY = 0.05


def _tokenize_words(texts: pa.Array) -> Words:
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return Words.of(from_byte_buffer(_PUNCTUATION_TO_SPACE[data], offsets))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _count_distinct_contexts(codes: np.ndarray, vocab_size: int) -> np.ndarray:
    """Count each word's distinct contexts, so that duplicate texts do not inflate the counts."""
    left, right = np.divmod(
        _sorted_distinct(codes[:-1] * vocab_size + codes[1:]), vocab_size
    )
    return np.minimum(
        np.bincount(left, minlength=vocab_size),
        np.bincount(right, minlength=vocab_size),
    )


def _log_likelihood_ratios(
    target: np.ndarray, other: np.ndarray, totals: tuple | None = None
) -> np.ndarray:
    """Return the log-likelihood ratio of terms far more frequent in the target class, else zero."""
    target_total, other_total = totals or (target.sum(), other.sum())
    prior = (target_total + 1) / (target_total + other_total + 2)
    rate = np.clip(target / np.maximum(target + other, 1), 1e-9, 1 - 1e-9)
    ratio = target * np.log(rate / prior) + other * np.log((1 - rate) / (1 - prior))
    return np.where(target * (1 - prior) > _LIFT * other * prior, ratio, 0)


def _phrase_hashes(codes: np.ndarray) -> np.ndarray:
    """Return a 40-bit hash of the phrase starting at each word."""
    hashes = np.zeros(len(codes), np.uint64)
    for offset in range(_PHRASE_WORDS):
        hashes += np.roll(codes, -offset).view(np.uint32)
        hashes *= 0x9E3779B97F4A7C15
    hashes >>= 24
    return hashes.view(np.int64)


def _phrase_contexts(codes: np.ndarray) -> np.ndarray:
    """Return the sorted phrase hashes, each repeated once per distinct surrounding context."""
    context_keys = _phrase_hashes(codes)
    context_keys <<= 23
    context_keys |= (np.roll(codes, 6) * 4_099 + np.roll(codes, -8)) & (2**23 - 1)
    context_keys.sort()
    return context_keys[context_keys != np.roll(context_keys, 1)] >> 23


class Dictionaries(NamedTuple):
    """The raw compression dictionary of each class, trained from vocabulary indices."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def of_words(
        cls,
        vocabulary: pa.Array,
        ordinary: np.ndarray,
        toxic: np.ndarray,
        stem_letters: int,
    ) -> "Dictionaries":
        counts = [
            _count_distinct_contexts(codes.astype(np.int64), len(vocabulary))
            for codes in (ordinary, toxic)
        ]
        _, stem_ids = dictionary_encode(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_letters)
        )
        by_frequency = np.argsort(-counts[0], kind="stable")
        background = by_frequency[
            counts[0][by_frequency] > max(1, _COMMON_FREQUENCY * counts[0].sum())
        ]

        def build_dictionary(target: np.ndarray, other: np.ndarray) -> bytes:
            stem_scores = _log_likelihood_ratios(
                np.bincount(stem_ids, target), np.bincount(stem_ids, other)
            )[stem_ids]
            scores = np.maximum(
                _log_likelihood_ratios(target, other),
                stem_scores * ((target > 0) & (other == 0)),
            )
            ranked = np.argsort(-scores, kind="stable")
            selected = np.concatenate([background, ranked[scores[ranked] > _EVIDENCE]])
            # Matches near the end of a dictionary are the cheapest to encode.
            return " ".join(
                [" " * 8, *vocabulary.take(selected[::-1]).to_pylist(), ""]
            ).encode()

        return cls(build_dictionary(*counts), build_dictionary(*counts[::-1]))

    @classmethod
    def of_phrases(
        cls, vocabulary: pa.Array, ordinary: np.ndarray, toxic: np.ndarray
    ) -> "Dictionaries":
        def build_dictionary(
            codes: np.ndarray, target: np.ndarray, other: np.ndarray
        ) -> bytes:
            candidates = _sorted_distinct(target[2:][target[2:] == target[:-2]])
            bounds = (
                np.searchsorted(hashes, [candidates, candidates + 1])
                for hashes in (target, other)
            )
            counts = (ends - starts for starts, ends in bounds)
            is_discriminative = (
                _log_likelihood_ratios(*counts, (len(target), len(other))) > _EVIDENCE
            )
            starts = np.flatnonzero(
                pc.is_in(_phrase_hashes(codes), pa.array(candidates[is_discriminative]))
            )
            # Merge overlapping discriminative phrases into one longer phrase.
            runs = np.split(
                starts, np.flatnonzero(np.diff(starts) >= _PHRASE_WORDS) + 1
            )
            phrases = {
                tuple(codes[run[0] : run[-1] + _PHRASE_WORDS])
                for run in runs
                if len(run)
            }
            lines = sorted(
                " ".join(vocabulary.take(list(phrase)).to_pylist())
                for phrase in phrases
            )
            return " \n ".join([" " * 8, *lines, ""]).encode()

        contexts = _phrase_contexts(ordinary), _phrase_contexts(toxic)
        return cls(
            build_dictionary(ordinary, *contexts),
            build_dictionary(toxic, *contexts[::-1]),
        )

    def lengths(
        self, windows: pa.Array, level: int, **search_params: int
    ) -> list[np.ndarray]:
        """Return each window's compressed size per dictionary, minus that of an empty window."""
        padded = pc.binary_join_element_wise(
            b" ", windows.cast(pa.binary()), _WINDOW_PADDING, b""
        )
        inputs = [_WINDOW_PADDING, *padded.to_numpy(zero_copy_only=False)]
        lengths = []
        params = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=64, dict_size=max(map(len, self)), **search_params
        )
        for content in self:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            sizes = np.fromiter(map(len, map(compressor.compress, inputs)), np.int64)
            lengths.append(sizes[1:] - sizes[0])
        return lengths


def _word_features(words: Words, dictionaries: Dictionaries) -> Iterator[np.ndarray]:
    """Yield each text's log count of distinct hits and square-root hit rate, per threshold."""
    unique_words, codes = dictionary_encode(words.words)
    ordinary_sizes, toxic_sizes = dictionaries.lengths(
        unique_words, 5, min_match=5, search_log=6
    )
    is_shorter = (toxic_sizes < ordinary_sizes)[codes]
    n_texts = len(words.counts)
    text_ids = words.owner[is_shorter]
    codes = codes[is_shorter]
    for min_saving, max_size in _THRESHOLDS:
        is_hit = (ordinary_sizes[codes] - toxic_sizes[codes] >= min_saving) & (
            toxic_sizes[codes] <= max_size
        )
        hit_text_ids = (
            _sorted_distinct(codes[is_hit] * n_texts + text_ids[is_hit]) % n_texts
        )
        yield np.log1p(np.bincount(hit_text_ids, minlength=n_texts))
        yield np.sqrt(
            np.bincount(text_ids[is_hit], minlength=n_texts)
            / np.maximum(words.counts, 1)
        )


def _phrase_features(words: Words, dictionaries: Dictionaries) -> Iterator[np.ndarray]:
    """Yield each text's log count of sliding windows that save enough bytes, per threshold."""
    positions = words.place
    starts = np.flatnonzero(positions % _WINDOW_STEP == 0)
    text_ids = words.owner[starts]
    sizes = np.minimum(words.counts[text_ids] - positions[starts], _WINDOW_WORDS)
    windows = pa.ListArray.from_arrays(
        counts_to_offsets(sizes), words.words.take(concat_ranges(starts, sizes))
    )
    # A negative level leaves literals uncompressed, so only long matches make the sizes differ.
    ordinary_sizes, toxic_sizes = dictionaries.lengths(
        pc.binary_join(windows, " "), -1, min_match=7
    )
    for min_saving in _PHRASE_THRESHOLDS:
        yield np.log1p(
            np.bincount(
                text_ids[ordinary_sizes - toxic_sizes >= min_saving],
                minlength=len(words.counts),
            )
        )


def _build_feature_matrix(
    texts: pa.Array, word_dicts: Dictionaries, phrase_dicts: Dictionaries
) -> np.ndarray:
    words = _tokenize_words(texts)
    features = [
        *_word_features(words, word_dicts),
        *_phrase_features(words, phrase_dicts),
    ]
    return np.column_stack([np.ones(len(texts)), np.log1p(words.counts), *features])


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's vocabulary index, and each text's word count."""
    words, counts = [], [np.zeros(0, np.int64)]
    for block in map(_tokenize_words, split_text_blocks(texts)):
        words.append(block.words)
        counts.append(block.counts)
    encoded = pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(counts)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with a step-halving line search."""

    def loss(weights: np.ndarray) -> float:
        margins = (1 - 2 * labels) * (features @ weights)
        return np.logaddexp(0, margins).sum() + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _L2_PENALTY * weights
        hessian = (features.T * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights


@dataclass
class ToxicityModel:
    dictionaries: Dictionaries
    phrase_dictionaries: Dictionaries
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, stem_letters: int
    ) -> "ToxicityModel":
        vocabulary, codes, counts = _encode_words(texts)

        def train_dictionaries(
            train_mask: np.ndarray,
        ) -> tuple[Dictionaries, Dictionaries]:
            pa.default_memory_pool().release_unused()
            class_codes = [
                codes[np.repeat(train_mask & (labels == label), counts)]
                for label in (0, 1)
            ]
            word_dicts = Dictionaries.of_words(vocabulary, *class_codes, stem_letters)
            return word_dicts, Dictionaries.of_phrases(vocabulary, *class_codes)

        folds = np.arange(len(labels)) % _NUM_FOLDS
        features = np.zeros(
            (len(labels), 2 + 2 * len(_THRESHOLDS) + len(_PHRASE_THRESHOLDS))
        )
        for fold in np.unique(folds):
            holdout_mask, dictionaries = folds == fold, train_dictionaries(
                folds != fold
            )
            blocks = split_text_blocks(texts.filter(holdout_mask))
            features[holdout_mask] = np.vstack(
                [_build_feature_matrix(block, *dictionaries) for block in blocks]
            )
        return cls(
            *train_dictionaries(folds >= 0), _fit_logistic_regression(features, labels)
        )

    @property
    def has_learned(self) -> bool:
        return bool(self.weights.any())

    def score(self, texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(
            texts, self.dictionaries, self.phrase_dictionaries
        )
        return pa.array(sigmoid((features * self.weights).sum(axis=1)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 20 * 2**20,
    stem_letters: int = 5,
) -> ToxicityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The sample is limited to ``max_documents`` untruncated texts and ``max_bytes``; see
    :func:`sample_labelled_documents` for null, duplicate and conflicting labels. Features come
    from the text only. With no labelled text, the model scores every document 0.5.

    During training, a rare word found in only one class can take the pooled score of all words
    that share its first ``stem_letters`` letters, so inflections also enter the dictionary.
    Scoring uses whole words.
    """
    return ToxicityModel.fit(
        *sample_labelled_documents(docs, labels, max_documents, max_bytes), stem_letters
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that a text is toxic.

    Null or blank text is scored as having no windows. The score does not depend on other rows or
    columns, and requires no shuffle.
    """
    return map_texts(text, model.score, "double", _BLOCK_BYTES)

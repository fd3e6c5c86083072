"""A text quality classifier that learns passage-level attention from document-level labels.

Each passage is encoded, the encodings are pooled with gated attention, and the pooled vector is
scored. See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clareira.llm.blocks import (
    Words,
    dictionary_encode,
    map_texts,
    to_byte_buffer,
    splitmix64,
    sigmoid,
    counts_to_offsets,
    split_text_blocks,
)
from clareira.llm.labelled import sample_labelled_documents

# Byte histogram classes: one per lowercase letter and punctuation mark, with other bytes grouped.
_BYTE_CLASSES = (
    *(bytes([code]) for code in (string.ascii_lowercase + string.punctuation).encode()),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (index for index, members in enumerate(_BYTE_CLASSES) if code in members),
            len(_BYTE_CLASSES),
        )
        for code in range(256)
    ]
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_N_FEATURES = _N_BYTE_CLASSES + 5
_BLOCK_BYTES = 2 * 2**20
_BATCH_DOCUMENTS = 64

Weights = dict[str, np.ndarray]


class Bags(NamedTuple):
    """Passage features for a batch of documents, and the number of passages in each document."""

    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int) -> "Bags":
        """Split each text evenly into passages of at most ``passage_words`` and extract features.

        A blank text has one empty passage.
        """
        words = Words.of(texts)
        counts = np.maximum(1, -(-words.counts // passage_words))
        passage_in_doc = words.place * counts[words.owner] // words.counts[words.owner]
        passage_ids = counts_to_offsets(counts)[words.owner] + passage_in_doc
        n_passages = counts.sum()
        data, byte_offsets = to_byte_buffer(words.words)
        bins = (
            np.repeat(passage_ids * _N_BYTE_CLASSES, np.diff(byte_offsets))
            + _BYTE_CLASS_LOOKUP[data]
        )
        histogram = np.bincount(bins, minlength=n_passages * _N_BYTE_CLASSES).reshape(
            n_passages, _N_BYTE_CLASSES
        )
        n_bytes = histogram.sum(axis=1)
        n_words = np.bincount(passage_ids, minlength=n_passages)
        word_ids = dictionary_encode(words.words)[1].astype(np.uint64)

        def duplicate_ngram_fraction(n: int, group_ids: np.ndarray) -> np.ndarray:
            """Return each passage's fraction of word n-grams seen earlier in the same group."""
            hashes = group_ids[n - 1 :].astype(np.uint64)
            for offset in range(n):
                hashes = (
                    splitmix64(hashes + 1) + word_ids[offset : offset + len(hashes)]
                )
            is_complete = words.place[n - 1 :] >= n - 1
            is_duplicate = pd.Series(hashes[is_complete]).duplicated().to_numpy()
            return np.bincount(
                passage_ids[n - 1 :][is_complete], is_duplicate, n_passages
            ) / np.maximum(n_words, 1)

        features = np.column_stack(
            [
                np.sqrt(histogram / np.maximum(n_bytes, 1)[:, None]),
                np.log1p(n_words),
                np.log1p(n_bytes / np.maximum(n_words, 1)),
                duplicate_ngram_fraction(1, passage_ids),
                duplicate_ngram_fraction(2, passage_ids),
                duplicate_ngram_fraction(4, words.owner),
            ]
        )
        return cls(features.astype(np.float32), counts)

    def pick(self, doc_indices: np.ndarray) -> "Bags":
        counts = self.counts[doc_indices]
        starts = counts_to_offsets(self.counts)[doc_indices]
        rows = np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
            counts.sum()
        )
        return Bags(self.features[rows], counts)


class Pass(NamedTuple):
    """The intermediate activations and document scores of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, weights: Weights, bags: Bags) -> "Pass":
        starts = counts_to_offsets(bags.counts)[:-1]
        encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bags.counts)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), bags.counts
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return cls(encoded, content, gate, attention, pooled, scores)


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Return the gradients of the mean cross-entropy loss with respect to the weights."""
    encoded, content, gate, attention, pooled, scores = Pass.of(weights, bags)
    error = (scores - labels) / len(labels)
    passage_error = np.repeat(error, bags.counts) * attention
    d_logits = passage_error * (
        (encoded - np.repeat(pooled, bags.counts, axis=0)) @ weights["output"]
    )
    d_product = np.outer(d_logits, weights["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_input = (d_encoded + np.outer(passage_error, weights["output"])) * (
        1 - encoded**2
    )
    return {
        "encoder": bags.features.T @ d_input,
        "encoder_bias": d_input.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_logits,
        "output": pooled.T @ error,
        "output_bias": error.sum(keepdims=True),
    }


def init_weights(width: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so that every text scores 0.5."""
    return {
        "encoder": rng.normal(0, _N_FEATURES**-0.5, (_N_FEATURES, width)),
        "encoder_bias": np.zeros(width),
        "content": rng.normal(0, width**-0.5, (width, width)),
        "gate": rng.normal(0, width**-0.5, (width, width)),
        "attention": rng.normal(0, width**-0.5, width),
        "output": np.zeros(width),
        "output_bias": np.zeros(1),
    }


def _optimize_adam(
    weights: Weights,
    bags: Bags,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place using AdamW, with a learning rate decaying linearly to zero."""
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(param) for name, param in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_DOCUMENTS)
        lr = 0.01 * (1 - step / steps)
        for name, gradient in compute_gradients(
            weights, bags.pick(batch), labels[batch]
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8
            weights[name] -= lr * (
                exp_avg[name] / (1 - 0.9**step) / denom + 0.05 * weights[name]
            )


@dataclass
class QualityModel:
    weights: Weights
    passage_words: int

    def judge(self, texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, self.passage_words)
        result = Pass.of(self.weights, bags)
        attention = pa.ListArray.from_arrays(
            counts_to_offsets(bags.counts), result.attention.astype("f4")
        )
        return pa.StructArray.from_arrays(
            [result.scores, attention], ["score", "attention"]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 * 2**20,
    passage_words: int = 48,
    width: int = 32,
    steps: int = 1_500,
) -> QualityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The sample is limited to ``max_documents`` untruncated texts and ``max_bytes``; see
    :func:`sample_labelled_documents` for how null, duplicate and conflicting labels are handled.
    Features come from the text only. With no labelled documents, the model scores every text 0.5.
    """
    texts, targets = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    rng = np.random.default_rng(0)
    weights = init_weights(width, rng)
    if len(targets):
        block_bags = [
            Bags.of(block, passage_words)
            for block in split_text_blocks(texts, _BLOCK_BYTES)
        ]
        features, counts = (np.concatenate(arrays) for arrays in zip(*block_bags))
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.05
        _optimize_adam(
            weights, Bags((features - mean) / scale, counts), targets, steps, rng
        )
        # Fold feature standardization into the encoder, so that inference only needs the weights.
        weights["encoder"] /= scale[:, None]
        weights["encoder_bias"] -= mean @ weights["encoder"]
    return QualityModel(weights, passage_words)


def predict_quality(text: Column, model: QualityModel) -> Column:
    """Return a struct with the text's ``score`` from 0 to 1 and its per-passage ``attention``.

    A null or blank text is scored as a single empty passage. The result depends on no other row or
    column, and no shuffle is needed.
    """
    return_type = "struct<score: double, attention: array<float>>"
    return map_texts(text, model.judge, return_type, _BLOCK_BYTES)

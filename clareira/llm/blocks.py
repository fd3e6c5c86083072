"""Vectorised helpers for processing blocks of texts inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from clareira.llm.corpus import null_to_empty

BLOCK_BYTES = 4 * 2**20


def map_texts(
    text: Column,
    convert: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``convert`` to texts in blocks of about ``block_bytes``, to bound memory usage.

    A text is never split. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """

    def convert_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(convert, split_text_blocks(texts, block_bytes))
        # Release Arrow's pooled memory: this worker stays idle while later stages need it.
        pa.default_memory_pool().release_unused()

    return arrow_udf(convert_blocks, result_type)(make_valid_utf8(null_to_empty(text)))


def split_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    # Apply a minimum weight, since even an empty text needs memory for its result.
    weights = np.maximum(pc.binary_length(texts).to_numpy(), 256)
    return (
        block.cast(pa.string())
        for block in slice_by_weight(texts, weights, block_bytes)
    )


def slice_by_weight(
    values: pa.Array, weights: np.ndarray, target_weight: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices, each exceeding ``target_weight`` by less than its last weight."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // target_weight
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    return (values[start:end] for start, end in pairwise(offsets))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - counts_to_offsets(lengths)[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


class Words(NamedTuple):
    """The flattened words of a block of texts, in order, each with the index of its text."""

    words: pa.Array
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        text_indices = np.repeat(
            np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
        )[is_nonempty]
        return cls(
            words.filter(is_nonempty),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    @property
    def place(self) -> np.ndarray:
        """Each word's position in its text."""
        return np.arange(len(self.owner)) - counts_to_offsets(self.counts)[self.owner]


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

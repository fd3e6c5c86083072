"""A common interface to token ids and bytes for byte-level BPE and SentencePiece tokenizers.

Neither tokenizer lets a token span a non-whitespace character and a following space. Text is
therefore split into *segments* at those boundaries, and each distinct segment is encoded once,
producing the same ids as it would within any text.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clareira.llm.blocks import from_byte_buffer, to_byte_buffer, counts_to_offsets
from clareira.llm.corpus import read_tokenizer

_SEGMENTS_PER_CALL = 512
_SPACE = ord(" ")


def _is_segment_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each space at ``positions`` follows a character known not to be whitespace.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three bytes starting
    with E1 to E3.
    """
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    return (prev1 > _SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))


def split_segments(texts: pa.Array) -> pa.ListArray:
    """Prefix each text with a space and split it into segments.

    Each segment is a space followed by at least one byte. An empty text has no segments.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
    )
    data, offsets = to_byte_buffer(prefixed)
    spaces = np.flatnonzero(data == _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[
        spaces[_is_segment_boundary(data, spaces) & ~is_boundary[spaces + 1]]
    ] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_offsets, offsets),
        from_byte_buffer(data, segment_offsets),
    )


class Vocabulary(ABC):
    """A tokenizer that is loaded on the driver and serialised with the tasks that use it."""

    token_bytes: pa.BinaryArray

    @abstractmethod
    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return each segment's token ids. Special tokens are neither added nor recognised."""

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids into its concatenated bytes."""
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self.token_bytes.take(ids.values)
        )
        return pc.binary_join(tokens, b"")


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level BPE alphabet to the byte it represents.

    Printable non-space bytes keep their code point. The rest are numbered from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {
        chr(code): byte
        for code, byte in [*zip(printable, printable), *enumerate(remapped, 256)]
    }


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        self._content = read_tokenizer(path, "byte_bpe_50k.json")
        config = json.loads(self._content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_supported = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alphabet = _byte_alphabet()
        vocab = config["model"]["vocab"]
        if (
            config.get("normalizer")
            or not is_supported
            or not alphabet.keys() <= set(vocab)
        ):
            raise ValueError(
                "the tokenizer must split and cover all bytes, and change none"
            )
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = bytes(alphabet[char] for char in token)
        self.token_bytes = pa.array(token_bytes, pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so disable the tokenizer's own parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, segments: pa.Array) -> pa.ListArray:
        # Per-call overhead is as costly as encoding a segment, so concatenate segments where safe.
        data, offsets = to_byte_buffer(segments)
        is_chunk_start = ~_is_segment_boundary(data, offsets[:-1])
        is_chunk_start[::_SEGMENTS_PER_CALL] = True
        chunks = from_byte_buffer(
            data, offsets[np.append(is_chunk_start, True)]
        ).to_pylist()
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([chunk], add_special_tokens=False)[0].ids for chunk in chunks)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_starts = counts_to_offsets(self.token_lengths[ids])
        return pa.ListArray.from_arrays(np.searchsorted(token_starts, offsets), ids)


class PieceVocabulary(Vocabulary):
    """A SentencePiece model, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        self._content = read_tokenizer(path, "piece_bpe_32k.model")
        model = SentencePieceProcessor(model_proto=self._content)

        def decode_token(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

        token_bytes = [
            decode_token(token_id) for token_id in range(model.get_piece_size())
        ]
        adds_prefix_space = token_bytes[model.encode("a")[0]].startswith(b" ")
        if not adds_prefix_space or any(
            re.search(b"[^ ] ", piece) for piece in token_bytes
        ):
            raise ValueError(
                "the model must add a first space, and have no piece across two words"
            )
        self.token_bytes = pa.array(token_bytes, pa.binary())

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def encode(self, segments: pa.Array) -> pa.ListArray:
        # Strip the leading space, since the model adds it back.
        words = pc.utf8_slice_codeunits(segments, 1)
        list_type = pa.list_(pa.int32())
        starts = range(0, len(words), _SEGMENTS_PER_CALL)
        batches = (
            words.slice(start, _SEGMENTS_PER_CALL).to_pylist() for start in starts
        )
        encoded = [
            pa.array(self._model.encode(batch, num_threads=1), list_type)
            for batch in batches
        ]
        return pa.chunked_array(encoded, list_type).combine_chunks()

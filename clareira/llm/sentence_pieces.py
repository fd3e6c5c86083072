"""SentencePiece encoding (using shared-prefix Viterbi) and decoding.

No piece crosses the space marker that starts a word, so words are segmented independently and each
distinct word in a block is segmented only once. Processing words in sorted order is a depth-first
traversal of their trie: the forward states for the prefix shared with the previous word are still
on the stack, so only the remaining suffix is computed.

For a unigram model, a state is the best score of the prefix. For a BPE model, a segmentation equals
the BPE result if and only if each pair of adjacent pieces is reproduced by merging its characters,
so the same pass applies, with each transition either valid or invalid.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from clareira.llm.blocks import (
    from_byte_buffer,
    dictionary_encode,
    map_texts,
    to_byte_buffer,
    slice_by_weight,
    counts_to_offsets,
)
from clareira.llm.corpus import read_tokenizer

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_DECODING_BLOCK_IDS = 2**21
_TRIE_DEPTH = 24
_MAX_CACHED_PAIRS = 250_000
_REMEMBERED_BYTES = 32 * 2**20


def _parse_model(content: bytes):
    return sentencepiece_model_pb2.ModelProto.FromString(content)


def read_model(path: str | None = None) -> bytes:
    """Read and validate a serialized model. Defaults to the model in ``TOKENIZER_DIR``."""
    content = read_tokenizer(path, DEFAULT_MODEL)
    model = _parse_model(content)
    if model.trainer_spec.model_type not in (
        model.trainer_spec.UNIGRAM,
        model.trainer_spec.BPE,
    ):
        raise ValueError("only unigram and BPE models are supported")
    for piece in model.pieces:
        if piece.type in (
            piece.USER_DEFINED,
            piece.UNUSED,
        ) or SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER):
            raise ValueError(
                f"{piece.piece!r} is user-defined, unused or spans two words"
            )
    return content


def _common_prefix_lengths(sorted_words: list[str]) -> list[int]:
    """Return each word's common prefix length with the previous word, capped at a fixed depth."""
    code_points = np.array(["", *sorted_words], f"U{_TRIE_DEPTH}").view(np.uint32)
    code_points = code_points.reshape(-1, _TRIE_DEPTH)
    matches = (code_points[1:] == code_points[:-1]) & (code_points[1:] > 0)
    matches[:, -1] = False
    return matches.argmin(axis=1).tolist()


class WordSegmenter:
    """Segments space-marked words into the pieces of a SentencePiece model.

    The stack has one entry per character of the current word: the last piece of the best
    segmentation up to that position, its score, and the earliest start of a piece that may still
    be extended.
    """

    def __init__(self, content: bytes):
        model = _parse_model(content)
        self.ids = {
            piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        self.scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece.NORMAL
        }
        self.prefixes = {
            piece[:end] for piece in self.scores for end in range(1, len(piece) + 1)
        }
        self.unknown_id = [piece.type == piece.UNKNOWN for piece in model.pieces].index(
            True
        )
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.byte_fallback = model.trainer_spec.byte_fallback
        self.is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.may_follow = lru_cache(_MAX_CACHED_PAIRS)(self._merges_into)

    def segment(self, sorted_words: list[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word."""
        stack = [("", 0.0, 0)]
        descend = self._descend_bpe if self.is_bpe else self._descend_unigram
        for word, prefix_length in zip(
            sorted_words, _common_prefix_lengths(sorted_words)
        ):
            del stack[prefix_length + 1 :]
            descend(word, stack)
            yield self._trace_back(stack)

    def _descend_unigram(self, word: str, stack: list) -> None:
        min_start = stack[-1][2]
        for end in range(len(stack), len(word) + 1):
            while min_start < end - 1 and word[min_start:end] not in self.prefixes:
                min_start += 1
            best_piece, best_score = "", -inf
            for start in range(min_start, end):
                piece = word[start:end]
                score = self.scores.get(
                    piece, self.unknown_score if start == end - 1 else -inf
                )
                if stack[start][1] + score > best_score:
                    best_piece = piece
                    best_score = stack[start][1] + score
            stack.append((best_piece, best_score, min_start))

    def _descend_bpe(self, word: str, stack: list) -> None:
        prefixes = self.prefixes
        scores = self.scores
        may_follow = self.may_follow
        min_start = stack[-1][2]
        for end in range(len(stack), len(word) + 1):
            while (
                piece := word[min_start:end]
            ) not in prefixes and min_start < end - 1:
                min_start += 1
            start = min_start
            # Exactly one transition is valid, so the last candidate does not need to be checked.
            while start < end - 1 and not (
                piece in scores and may_follow(stack[start][0], piece)
            ):
                start += 1
                piece = piece[1:]
            stack.append((piece, 0.0, min_start))

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score, then leftmost) reproduce the two pieces."""
        symbols = list(left + right)
        get_score = self.scores.get
        merge_scores = [get_score(a + b, -inf) for a, b in pairwise(symbols)]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -inf
                )
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, stack: list) -> list[int]:
        ids, end = [], len(stack) - 1
        while end:
            piece = stack[end][0]
            end -= len(piece)
            if piece in self.scores:
                ids.append(self.ids[piece])
            elif self.byte_fallback:
                ids += [
                    self.ids[f"<0x{byte:02X}>"] for byte in reversed(piece.encode())
                ]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]


def _split_marked_words(marked_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of space markers. Return the words and each text's word offset."""
    data, text_offsets = to_byte_buffer(marked_texts)
    first_byte, second_byte, third_byte = SPACE_MARKER.encode()
    markers = np.flatnonzero(data[:-2] == first_byte)
    markers = markers[
        (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = is_boundary[
        text_offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, text_offsets)


class _Encoder:
    """Encoder that is serialized as the model's bytes and builds its lookup tables in the task.

    The piece ids of words from earlier blocks are kept in a size-bounded cache.
    """

    def __init__(self, model: bytes):
        self.model = model
        self.segmenter = None
        self.normalizer = None
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.segmenter is None:
            self.segmenter = WordSegmenter(self.model)
            self.normalizer = SentencePieceProcessor(model_proto=self.model)
        normalized = pa.array(
            map(self.normalizer.normalize, texts.to_pylist()), pa.string()
        )
        words, word_offsets = _split_marked_words(normalized)
        distinct_words, codes = dictionary_encode(words)
        ids_by_word = self._ids_of(distinct_words).take(codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        uncached_words = words.filter(pc.invert(pc.is_in(words, self.words))).sort()
        segmented = self.segmenter.segment(uncached_words.to_pylist())
        id_chunks = (
            pa.array(chunk, self.ids.type) for chunk in batched(segmented, 500)
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.ids = pa.concat_arrays([self.ids, *id_chunks])
        return self.ids.take(pc.index_in(words, self.words))

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def encode(text: Column, model_path: str | None = None) -> Column:
    """Encode the full text as piece ids, matching the SentencePiece library without BOS/EOS tokens.

    Returns null for null input and an empty array for empty text. Runs in linear time, even on a
    single very long word. The result depends on no other row or column, and needs no shuffle.
    """
    ids = map_texts(text, _Encoder(read_model(model_path)), "array<int>")
    return when(text.isNotNull(), ids)


class _Decoder:
    def __init__(self, content: bytes):
        model = _parse_model(content)
        unk_surface = model.trainer_spec.unk_surface
        self.surfaces = pa.array(
            self._surface(piece, unk_surface) for piece in model.pieces
        )
        self.adds_space = model.normalizer_spec.add_dummy_prefix

    @staticmethod
    def _surface(piece, unk_surface: str) -> bytes:
        if piece.type == piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        text = {piece.CONTROL: "", piece.UNKNOWN: unk_surface}.get(
            piece.type, piece.piece
        )
        return text.replace(SPACE_MARKER, " ").encode()

    def __call__(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        pieces = self.surfaces.take(pc.if_else(in_range, flat_ids, None))
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
        )
        return pc.replace_substring_regex(texts, "^ ", "") if self.adds_space else texts


def decode(ids: Column, model_path: str | None = None) -> Column:
    """Decode piece ids to text. Returns null if the array is null or has a null or out-of-range id.

    This is the inverse of :func:`encode` up to the model's normalisation, in which a literal U+2581
    becomes a space. Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    decoder = _Decoder(read_model(model_path))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = pc.list_value_length(batch).fill_null(0).to_numpy()
            yield from map(decoder, slice_by_weight(batch, counts, _DECODING_BLOCK_IDS))

    return make_valid_utf8(arrow_udf(decode_batches, "binary")(ids).cast("string"))


def encode_verified(text: Column, model_path: str | None = None) -> Column:
    """Return a struct of ``token_ids`` and ``round_trip`` (whether they decode to the input text).

    Uses one Python worker, whereas chaining :func:`encode` and :func:`decode` would use two. Null
    text is treated as empty.
    """
    model = read_model(model_path)
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        round_trip = pc.equal(decoder(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["token_ids", "round_trip"]
        )

    return map_texts(
        text, encode_and_verify, "struct<token_ids: array<int>, round_trip: boolean>"
    )

"""Test token alignment against the reference tokenizer libraries, using synthetic texts."""

import hashlib
import os
import subprocess
import sys
from base64 import b64decode
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clareira.llm import alignment, spill_runs
from clareira.llm.alignment import align_tokenizers
from clareira.llm.queries import token_alignment
from clareira.llm.vocabularies import (
    ByteLevelVocabulary,
    PieceVocabulary,
    split_segments,
)
from tests.llm.helpers import EDGE_CASE_ROWS, documents, random_text, records

EDGE_CASE_TEXTS = [
    *(
        " ",
        "  ",
        "a ",
        "a  ",
        " a",
        "a \n b\n\nc  \t d",
        "it's 'll 12345 ,.!",
        "\x00 \x01",
    ),
    *(
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "日本語のテキスト 🌳🌳 é",
        "a\xa0 b　  c\x85 d",
    ),
    *("a \N{LOWER ONE EIGHTH BLOCK} b", "x" * 3_000, " " * 100),
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabularies():
    return ByteLevelVocabulary(), PieceVocabulary()


@pytest.fixture(scope="module")
def tokenize(folder):
    """Return a function that encodes a full text as (id, bytes) tokens with each tokenizer."""
    byte_tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    byte_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split, (folder / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    bytes_by_id = {int(token_id): b64decode(token) for token, token_id in ranks}
    piece_tokenizer = SentencePieceProcessor(
        model_file=str(folder / "piece_bpe_32k.model")
    )

    def get_piece_bytes(token_id):
        text = piece_tokenizer.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes.fromhex(text[3:5])
            if piece_tokenizer.is_byte(token_id)
            else text.encode()
        )

    def tokenize_with_both(text):
        ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        return [(i, bytes_by_id[i]) for i in ids], [
            (i, get_piece_bytes(i)) for i in piece_tokenizer.encode(text)
        ]

    return tokenize_with_both


def reference_alignment(tokenize, text):
    """Return both token counts, the serialized alignment groups and the linked token ID pairs."""
    encodings = tokenize(text) if text else ([], [])
    if any(
        b"".join(token for _, token in tokens) != f" {text}".encode()
        for tokens in encodings
    ):
        encodings = [], []
    byte_to_token = (
        [n for n, (_, token) in enumerate(tokens) for _ in token]
        for tokens in encodings
    )
    links = [
        (encodings[0][a][0], encodings[1][b][0]) for a, b in set(zip(*byte_to_token))
    ]
    boundaries = [
        [0, *accumulate(len(token) for _, token in tokens)] for tokens in encodings
    ]
    offset_maps = [
        {end: index for index, end in enumerate(offsets)} for offsets in boundaries
    ]
    groups = [
        "|".join(
            ",".join(
                str(token_id)
                for token_id, _ in tokens[offset_map[start] : offset_map[end]]
            )
            for tokens, offset_map in zip(encodings, offset_maps)
        )
        for start, end in pairwise(sorted(set(boundaries[0]) & set(boundaries[1])))
    ]
    return len(encodings[0]), len(encodings[1]), groups, links


def reference_result(tokenize, rows):
    aligned = [(doc_id, *reference_alignment(tokenize, text)) for doc_id, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (token_a, _), count in counts.items():
        max_counts[token_a] = max(max_counts[token_a], count)
    pairs = [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]
    docs = []
    for doc_id, n_a, n_b, groups, links in aligned:
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        metrics = len(groups), len(links), n_best, sum(counts[link] for link in links)
        docs.append((doc_id, n_a, n_b, *metrics, ";".join(groups)))
    return sorted(docs, key=repr), sorted(pairs, key=repr)


def to_sorted_tuples(df):
    return sorted((tuple(row.values()) for row in records(df)), key=repr)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text(" \n\t\xa0  　\x1c'sa.1é日") | st.text(), min_size=1))
def test_segment_encoding_matches_full_text_encoding(tokenize, vocabularies, texts):
    segments = split_segments(pa.array(texts, pa.string()))
    for index, vocabulary in enumerate(vocabularies):
        encoded = pa.ListArray.from_arrays(
            segments.offsets, vocabulary.encode(segments.values)
        )
        expected = [
            [token_id for token_id, _ in tokenize(text)[index]] if text else []
            for text in texts
        ]
        assert [
            sum(ids_per_segment, []) for ids_per_segment in encoded.to_pylist()
        ] == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"radix_bits": 1, "fan_in": 3, "block_bytes": 2_000}]
)
def test_single_and_multi_pass_merges_match_reference(spark, draw, tokenize, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(draw, 40) for _ in range(60)),
        *["the same text"] * 30,
    ]
    rows = [
        *enumerate([*texts, random_text(draw, 60_000 if not sizes else 500)]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, "block", "slot", "groups", "n_a")
    actual = align_tokenizers(
        docs_df, ByteLevelVocabulary(), PieceVocabulary(), **sizes
    )
    assert (
        to_sorted_tuples(actual.documents),
        to_sorted_tuples(actual.pairs),
    ) == reference_result(tokenize, rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "\N{LOWER ONE EIGHTH BLOCK}")]]
)
def test_corpus_without_tokens_has_zero_counts_and_no_pairs(spark, rows):
    actual = align_tokenizers(
        documents(spark, rows), ByteLevelVocabulary(), PieceVocabulary()
    )
    assert to_sorted_tuples(actual.documents) == [
        (doc_id, *[0] * 6, "") for doc_id, _ in rows
    ]
    assert to_sorted_tuples(actual.pairs) == []


def test_skewed_pair_is_preaggregated_into_one_spill_run_entry():
    pairs = spill_runs.pack_pairs(np.array([5, 4, 21]), np.array([9, 1, 2]))
    pair_indices = np.array([*[0] * 10_000, 1, 2, 2])
    slots = np.array([*range(10_000), 7, 3, 3])
    runs = {
        run["radix"]: run
        for run in spill_runs.build_spill_runs(pairs, pair_indices, slots, 4)
    }
    assert runs.keys() == {4, 5} and len(runs[5]["head"]) + len(runs[5]["body"]) < 200
    merged = spill_runs._heap_merge([runs[5]["head"]] * 3)
    assert list(merged) == [(pairs[0], 30_000), (pairs[2], 3)]


def test_task_unpickles_without_package_installed():
    task = cloudpickle.dumps(
        (alignment._spill_partition, ByteLevelVocabulary(), PieceVocabulary())
    )
    script = "import pickle, sys; sys.modules['clareira'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=task, check=True)


def test_rejects_lossy_tokenizer_and_missing_tokenizer_dir(folder, monkeypatch):
    with pytest.raises(ValueError, match="change none"):
        ByteLevelVocabulary(str(folder / "word_bpe_49k.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        PieceVocabulary()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, tokenize):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    docs, _ = reference_result(tokenize, zip(table["doc_id"], table["text"]))
    expected = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in docs
    ]
    assert to_sorted_tuples(token_alignment(spark, sample_dir)) == expected

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import from_json
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clareira.llm.sentence_pieces import (
    WordSegmenter,
    decode,
    encode,
    encode_verified,
    read_model,
)
from tests.llm.helpers import evaluate_column_function, random_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a" + " " * 70 + "b  ",
    "tabs\tand\r\nlines\n\n",
    "😀 東京 ﷽ \x00\x7f é e\N{COMBINING ACUTE ACCENT}",
    "<s> </s> <unk> <0x41>",
    "=" * 333,
    "internationalization" * 5_000,
]


def test_bpe_encoding_matches_sentencepiece_and_round_trips(spark, draw, sample_dir):
    samples = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:300]
    random_texts = ["".join(draw.choices("ab the.\n é0_", k=60)) for _ in range(500)]
    texts = [*EDGE_CASE_TEXTS, *samples, *random_texts, *EDGE_CASE_TEXTS]
    reference_tokenizer = SentencePieceProcessor(model_proto=read_model())
    assert evaluate_column_function(spark, encode, [None, *texts]) == [
        None,
        *reference_tokenizer.encode(texts),
    ]
    assert evaluate_column_function(
        spark, lambda text: decode(encode(text)), [None, *texts]
    ) == [None, *texts]


def test_round_trip_is_reported_per_text_despite_word_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr("clareira.llm.sentence_pieces._REMEMBERED_BYTES", 0)
    texts = [None, "a mark: ▁", *EDGE_CASE_TEXTS, "word " * 10**6, "word again"]
    results = evaluate_column_function(spark, encode_verified, texts)
    reference_tokenizer = SentencePieceProcessor(model_proto=read_model())
    assert [result["token_ids"] for result in results] == reference_tokenizer.encode(
        ["", *texts[1:]]
    )
    assert [result["round_trip"] for result in results] == [
        True,
        False,
        *[True] * (len(texts) - 2),
    ]


def write_unigram_model(path, scores):
    """Write a unigram model with the given piece scores and no byte fallback; return its path."""
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = True
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_unigram_encoding_matches_sentencepiece(spark, draw, tmp_path):
    words = random_text(draw, 300).split()
    pieces = {
        "▁",
        *"abdefgiklmn",
        *(f"▁{word[:4]}" for word in words),
        *(word[1:5] for word in words),
    }
    scores = {piece: -draw.randrange(1, 4096) / 256 for piece in sorted(pieces)}
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    texts = [random_text(draw, 12) for _ in range(200)]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert (
        evaluate_column_function(spark, lambda text: encode(text, path), texts)
        == expected
    )


def test_shared_prefix_is_computed_once(monkeypatch):
    segmenter = WordSegmenter(read_model())
    reused_prefixes = []
    original_descend = segmenter._descend_bpe

    def descend_spy(word, stack):
        reused_prefixes.append(word[: len(stack) - 1])
        original_descend(word, stack)

    monkeypatch.setattr(segmenter, "_descend_bpe", descend_spy)
    list(segmenter.segment(["▁inter", "▁internal", "▁internet", "▁other"]))
    assert reused_prefixes == ["", "▁inter", "▁intern", "▁"]


def test_decode_handles_edge_case_token_ids(spark):
    token_ids_json = [
        "[]",
        "[1, 264, 2]",
        "[264, 32000]",
        "[-1]",
        "[264, null]",
        "[258]",
        None,
    ]
    decoded = evaluate_column_function(
        spark, lambda text: decode(from_json(text, "array<int>")), token_ids_json
    )
    assert decoded == ["", "a", None, None, None, "\N{REPLACEMENT CHARACTER}", None]


def test_read_model_rejects_pieces_spanning_word_boundaries(tmp_path):
    with pytest.raises(ValueError, match="spans two words"):
        read_model(write_unigram_model(tmp_path / "phrases.model", {"of▁the": -1.0}))

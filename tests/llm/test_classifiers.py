"""Test the toxicity and quality classifiers. All insults and spam texts here are synthetic."""

import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clareira.llm import quality, queries, toxicity
from clareira.llm.labelled import sample_labelled_documents
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    evaluate_column_function,
    random_text,
    records,
)

INSULTS = ["grobnik", "snarfwit", "plonkhead", "wretchling", "drivelbag"]
EDGE_CASE_TEXTS = [None, "", " \n", "?!", "x" * 100_000]


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, label int")


def random_text_with_inserts(rng, inserts):
    words = random_text(rng, rng.randint(100, 400)).split()
    for insert in inserts:
        words.insert(rng.randrange(len(words)), insert)
    return " ".join(words)


def train(spark, trainer, texts, targets):
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS], "label", "draw")
    return trainer(docs_df, labels(spark, enumerate(targets)))


def test_toxicity_model_generalises_and_scores_full_text(spark, draw):
    targets = [int(n % 5 == 0) for n in range(700)]
    texts = [
        random_text_with_inserts(draw, draw.choices(INSULTS, k=4 * target))
        for target in targets
    ]
    model = train(spark, toxicity.train_toxicity_model, texts[:500], targets[:500])
    assert [b"snarfwit" in content for content in model.dictionaries] == [False, True]
    toxic_suffix_text = f"{random_text(draw, 3000)} {' '.join(INSULTS * 8).upper()}!"
    inputs = [toxic_suffix_text, *EDGE_CASE_TEXTS, *texts[500:]]
    scores = np.array(
        evaluate_column_function(
            spark, lambda text: toxicity.toxicity_score(text, model), inputs
        )
    )
    assert scores[0] > 0.5 and scores[1] == scores[2]
    assert all(0 <= score < 0.5 for score in scores[1:6])
    assert np.mean((scores[6:] >= 0.5) == targets[500:]) >= 0.98


def test_detects_toxic_phrase_of_benign_words(spark, draw):
    phrase = "nobody wants your kind here"
    targets = [int(n % 5 == 0) for n in range(700)]
    texts = [
        random_text_with_inserts(draw, [phrase] if target else phrase.split())
        for target in targets
    ]
    model = train(spark, toxicity.train_toxicity_model, texts[:500], targets[:500])
    assert [phrase.encode() in content for content in model.phrase_dictionaries] == [
        False,
        True,
    ]
    scores = evaluate_column_function(
        spark, lambda text: toxicity.toxicity_score(text, model), texts[500:]
    )
    assert np.mean((np.array(scores) >= 0.5) == targets[500:]) >= 0.98


def test_toxicity_scores_match_per_window_compression(spark, draw):
    texts = [
        random_text_with_inserts(draw, [" ".join(INSULTS)] * (n % 4 == 0))
        for n in range(150)
    ]
    model = toxicity.ToxicityModel.fit(
        pa.array(texts), (np.arange(150) % 4 == 0) * 1, 5
    )

    def get_compressed_sizes(dictionaries, window, level, **kwargs):
        return [
            lengths[0]
            for lengths in dictionaries.lengths(pa.array([window]), level, **kwargs)
        ]

    def reference_score(text):
        words = re.sub(
            f"[{re.escape(string.punctuation)}]", " ", (text or "").lower()
        ).split()
        sizes = {
            w: get_compressed_sizes(model.dictionaries, w, 5, min_match=5, search_log=6)
            for w in words
        }
        features = [1, np.log1p(len(words))]
        for min_saving, max_size in toxicity._THRESHOLDS:
            hits = [
                w for w in words if sizes[w][0] - min_saving >= sizes[w][1] <= max_size
            ]
            features += [
                np.log1p(len(set(hits))),
                np.sqrt(len(hits) / max(len(words), 1)),
            ]
        windows = (
            " ".join(words[start : start + 24]) for start in range(0, len(words), 20)
        )
        window_sizes = [
            get_compressed_sizes(model.phrase_dictionaries, window, -1, min_match=7)
            for window in windows
        ]
        features += [
            np.log1p(sum(a - b >= n for a, b in window_sizes))
            for n in toxicity._PHRASE_THRESHOLDS
        ]
        return 1 / (1 + np.exp(-model.weights @ features))

    inputs = [*EDGE_CASE_TEXTS, *texts[:4], "GROBNIK, snarfwit!"]
    scores = evaluate_column_function(
        spark, lambda text: toxicity.toxicity_score(text, model), inputs
    )
    assert scores == pytest.approx(list(map(reference_score, inputs)))


def test_attention_identifies_low_quality_passage(spark, draw):
    spam = "BUY!!! NOW$$$ " * 24
    targets = [int(n % 3 > 0) for n in range(700)]
    texts = [
        random_text_with_inserts(draw, [] if target else [spam]) for target in targets
    ]
    model = train(spark, quality.train_quality_model, texts[:500], targets[:500])
    inputs = [f"{random_text(draw, 48 * 20)} {spam}", *EDGE_CASE_TEXTS, *texts[500:]]
    predictions = evaluate_column_function(
        spark, lambda text: quality.predict_quality(text, model), inputs
    )
    scores = np.array([pred["score"] for pred in predictions])
    assert scores[0] < 0.5 and np.argmax(predictions[0]["attention"]) == 20
    assert all(
        sum(pred["attention"]) == pytest.approx(1, abs=1e-4) for pred in predictions
    )
    assert (
        scores[1] == pytest.approx(scores[2]) and ((scores >= 0) & (scores <= 1)).all()
    )
    assert np.mean((scores[6:] >= 0.5) == targets[500:]) >= 0.98


def test_batched_quality_scores_match_per_document_attention(draw):
    texts = [random_text(draw, size) for size in (0, 1, 47, 48, 49, 500)]
    rng = np.random.default_rng(0)
    initial_weights = quality.init_weights(4, rng)
    weights = {
        name: rng.normal(0, 0.3, weight.shape)
        for name, weight in initial_weights.items()
    }

    def reference_score(text):
        passages = quality.Bags.of(pa.array([text]), 48).features
        encoded = [
            np.tanh(x @ weights["encoder"] + weights["encoder_bias"]) for x in passages
        ]
        gated = np.tanh(encoded @ weights["content"]) / (
            1 + np.exp(encoded @ -weights["gate"])
        )
        pooled = np.average(
            encoded, axis=0, weights=np.exp(gated @ weights["attention"])
        )
        return (
            1 / (1 + np.exp(-pooled @ weights["output"] - weights["output_bias"]))
        ).item()

    scores = quality.Pass.of(weights, quality.Bags.of(pa.array(texts), 48)).scores
    assert scores.tolist() == pytest.approx(list(map(reference_score, texts)))


def test_gradients_match_finite_differences(draw):
    rng = np.random.default_rng(0)
    bags = quality.Bags.of(
        pa.array([random_text(draw, size) for size in (0, 5, 30, 70)]), 10
    )
    targets = np.array([0, 1, 1, 0])
    initial_weights = quality.init_weights(4, rng)
    weights = {
        name: rng.normal(0, 0.3, weight.shape)
        for name, weight in initial_weights.items()
    }

    def compute_loss(name, delta):
        scores = quality.Pass.of(weights | {name: weights[name] + delta}, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in quality.compute_gradients(weights, bags, targets).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-4)


def test_scores_default_to_one_half_without_labels(spark):
    quality_model = train(spark, quality.train_quality_model, ["a text"], [None])
    toxicity_model = train(spark, toxicity.train_toxicity_model, ["a text"], [])
    for score_fn in (
        lambda text: quality.predict_quality(text, quality_model)["score"],
        lambda text: toxicity.toxicity_score(text, toxicity_model),
    ):
        assert evaluate_column_function(spark, score_fn, ["", "a"]) == [0.5, 0.5]


@pytest.mark.parametrize("texts", [[""], [None, " "], ["one", "two words"]])
def test_training_handles_minimal_input(spark, texts):
    for trainer in (quality.train_quality_model, toxicity.train_toxicity_model):
        train(spark, trainer, texts, [1] * len(texts))


def test_sampling_respects_limits_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = documents(
        spark, [(n, "x" * 100) for n in range(50)] + [(50, "y" * 5000), *EDGE_CASE_ROWS]
    )
    labels_df = labels(spark, [(n, 0) for n in range(51)])
    assert len(sample_labelled_documents(docs_df, labels_df, 20, 10**6).labels) == 20
    assert (
        sample_labelled_documents(docs_df, labels_df, 100, 1050).texts.to_pylist()
        == ["x" * 100] * 10
    )
    edge_case_labels_df = labels(
        spark, [(9004, 0), (9004, 1), (9002, None), (9003, 7), (None, 1)]
    )
    texts, targets = sample_labelled_documents(docs_df, edge_case_labels_df, 10, 1000)
    assert (texts.to_pylist(), targets.tolist()) == (["a repeated row"], [1])


@pytest.mark.parametrize(
    "report, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, report, label):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = records(
        report(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    for value in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == value for row in held_out if row[label] == value]
            )
            >= 0.8
        )


@pytest.mark.parametrize("report", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_and_edge_case_rows_are_scored(
    spark, draw, tmp_path, report
):
    rows = [
        *((n, random_text_with_inserts(draw, INSULTS * (n % 2))) for n in range(60)),
        *EDGE_CASE_ROWS,
    ]
    held_out = {n: n is not None and zlib.crc32(b"%d" % n) % 5 == 0 for n, _ in rows}
    results = []
    for flip in (0, 1):
        label_rows = [(n, *[(n + flip * held_out[n]) % 2] * 2) for n in range(60)]
        labels_df = spark.createDataFrame(
            label_rows, "doc_id bigint, quality int, toxic int"
        )
        labels_df.write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        documents(spark, rows, "score").write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        results.append(sorted(records(report(spark, f"{tmp_path}/{flip}")), key=repr))
    assert results[0] == results[1] and len(results[0]) == len(rows)
    assert all(row["held_out"] is held_out[row["doc_id"]] for row in results[0])

"""Corpus pipeline: toxicity filter, line and near-duplicate dedup, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the data folder that contains the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Null and
empty texts pass through every stage, as do extra columns; see the operators' docstrings for null
and duplicate ids. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from clareira.execution import materialize, scratch
from clareira.llm.corpus import read_corpus, read_table
from clareira.llm.decontamination import drop_contaminated
from clareira.llm.labelled import get_training_labels
from clareira.llm.line_dedup import remove_repeated_chunks
from clareira.llm.near_dedup import drop_near_duplicates
from clareira.llm.queries import TOXICITY_THRESHOLD, encode_and_check
from clareira.llm.sentence_pieces import read_model
from clareira.llm.toxicity import toxicity_score, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no labels, all documents are kept."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    model = train_toxicity_model(docs, labels)
    if not model.has_learned:
        return docs
    return docs.filter(toxicity_score(col("text"), model) < TOXICITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, drop documents emptied as a result, and recompute ``n_chars``."""
    passthrough_cols = struct("*").dropFields("text").alias("row")
    deduplicated = remove_repeated_chunks(
        docs.select("doc_id", "text", passthrough_cols)
    )
    was_edited = col("n_lines_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(was_edited, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    remaining_docs = deduplicated.filter(~was_edited | (col("text") != "")).select(
        row.alias("row")
    )
    return remaining_docs.select(
        *[col("row")[name].alias(name) for name in docs.columns]
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Texts are compared as received. A duplicate that line deduplication reduced to its few changed
    lines is no longer similar to its original, so it is kept with just those lines.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens``, and whether the ids round-trip to the text."""
    return encode_and_check(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared folder.

    Only the final result is retained. A missing tokenizer fails the run before any stage starts.
    """
    read_model()
    docs = read_corpus(spark, sf_dir)
    *filter_stages, encode_stage = (stage for _, stage in STAGES)
    with scratch(spark) as materialize_temp:
        for stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(encode_stage(spark, docs, sf_dir))

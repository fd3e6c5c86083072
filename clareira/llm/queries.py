"""Report queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    col,
    concat_ws,
    flatten,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from clareira.execution import new_checkpoint_path
from clareira.llm import neighbours, pii, sentence_pieces, warc
from clareira.llm.alignment import align_tokenizers
from clareira.llm.corpus import read_corpus, read_table
from clareira.llm.decontamination import (
    count_covered_words,
    filter_exact_matches,
    find_benchmark_passages,
)
from clareira.llm.filter_audit import audit_filters
from clareira.llm.labelled import is_held_out, get_training_labels
from clareira.llm.licenses import scan_licenses
from clareira.llm.line_dedup import remove_repeated_chunks
from clareira.llm.near_dedup import SimilarityConfig, near_duplicate_components
from clareira.llm.positional_index import tokenize_words
from clareira.llm.quality import predict_quality, train_quality_model
from clareira.llm.simhash import simhash_components
from clareira.llm.toxicity import toxicity_score, train_toxicity_model
from clareira.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def _array_length(values: Column) -> Column:
    return size(values).cast("bigint")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of unobfuscated spans, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_by_kind(kind: str) -> Column:
        return _array_length(
            F.filter(plain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    all_spans = col("found")
    plain_spans = F.filter("found", lambda span: ~span["disguised"])
    docs = read_corpus(spark, data_dir)
    return docs.select(
        "doc_id", pii.identifier_spans(col("text")).alias("found")
    ).select(
        "doc_id",
        *map(count_by_kind, pii.PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (_array_length(all_spans) - _array_length(plain_spans)).alias("n_disguised"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus(spark, data_dir).select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the items they match."""

    def distinct_items(matches: Column) -> Column:
        tags = flatten(matches["tags"]).cast("array<string>")
        return array_sort(array_distinct(array_compact(tags)))

    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    matched_docs = find_benchmark_passages(
        docs, read_table(spark, data_dir, "benchmark")
    )
    exact = col("exact")
    return matched_docs.withColumn(
        "exact", filter_exact_matches(col("matches"))
    ).select(
        "doc_id",
        _array_length(tokenize_words(col("text"))).alias("n_words"),
        count_covered_words(exact).alias("n_hit"),
        _array_length(distinct_items(exact)).alias("n_items"),
        sha2(array_join(distinct_items(exact), ","), 256).alias("items_sha256"),
        (size(exact) > 0).alias("contaminated"),
        _array_length(
            array_except(distinct_items(col("matches")), distinct_items(exact))
        ).alias("n_near_items"),
        "matches",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_check(read_corpus(spark, data_dir))


def encode_and_check(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``round_trip`` and ``n_tokens``. Null text has no tokens."""
    encoded = docs.select(
        "doc_id", sentence_pieces.encode_verified(col("text")).alias("encoded")
    )
    return encoded.select("doc_id", "encoded.*").withColumn(
        "n_tokens", _array_length(col("token_ids"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = new_checkpoint_path(spark, "archive")
    index = warc.write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).select(
        warc.extract_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id(col("refers_to")).alias("refers_to"),
        "record_id",
        "target_uri",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.nearest_neighbours(vectors, queries, k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by four-word shingles and flag the documents to keep."""
    components = near_duplicate_components(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Score and classify each row by its own text, including duplicates and rows with a null id."""
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    model = train_quality_model(read_table(spark, data_dir, "documents"), labels)
    score = predict_quality(col("text"), model)["score"]
    return _build_predictions(read_corpus(spark, data_dir), score, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    score = toxicity_score(col("text"), model)
    return _build_predictions(read_corpus(spark, data_dir), score, TOXICITY_THRESHOLD)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares, with the matching sentences."""
    scan = scan_licenses(col("text")).alias("scan")
    return (
        read_corpus(spark, data_dir).select("doc_id", scan).select("doc_id", "scan.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id, at Hamming distance <= 2."""
    components = simhash_components(read_corpus(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    docs = read_corpus(spark, data_dir)
    vocabularies = (ByteLevelVocabulary(), PieceVocabulary())

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    aligned = align_tokenizers(docs, *vocabularies, condense=hash_groups).documents
    return aligned.withColumnRenamed("groups", "groups_sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what five filters remove at each step of all 120 filter orderings."""
    return audit_filters(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "labels")
    )

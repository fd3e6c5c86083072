"""Detect evaluation benchmark contamination in a training corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from clareira.execution import scratch
from clareira.llm.corpus import bind_once
from clareira.llm.positional_index import (
    build_postings,
    find_phrases,
    fold_case,
    tokenize_words,
)


def build_benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Split each item into sliding ``window``-word phrases; a shorter item yields one phrase."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    phrases = explode(
        bind_once(tokenize_words(fold_case(col("text"))), sliding_windows)
    )
    windows = benchmark.select(col("item_id").alias("tag"), phrases.alias("words"))
    return windows.filter(size("words") > 0)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Add a ``matches`` column of matching benchmark windows, as described in :func:`find_phrases`.

    The corpus is indexed on each call; to search for several benchmarks, materialize the result of
    :func:`build_postings` instead. A match's ``tags`` are ``item_id``s, which may be null.

    All rows and columns are preserved, except that an existing ``matches`` column is replaced. Null
    and empty texts produce no windows or matches, and an empty benchmark matches nothing. Texts are
    searched in full. Duplicate items count once, and each document row is matched on its own text,
    even if its id is null or duplicated.
    """
    with scratch(docs.sparkSession) as materialize_temp:
        windows = materialize_temp(build_benchmark_windows(benchmark, window))
        return find_phrases(docs, materialize_temp(build_postings(docs)), windows, slop)


def filter_exact_matches(matches: Column) -> Column:
    """Keep only the spans without gaps, dropping matches that have no spans left."""

    def keep_exact_spans(match: Column) -> Column:
        return match.withField(
            "spans", F.filter(match["spans"], lambda span: span["gaps"] == 0)
        )

    return F.filter(
        transform(matches, keep_exact_spans), lambda match: size(match["spans"]) > 0
    )


def count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one span in ``matches``."""

    def make_state(count: Column, end: Column) -> Column:
        return struct(count.cast("bigint").alias("count"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return make_state(acc["count"] + end - greatest(acc["end"], span["start"]), end)

    spans = sort_array(flatten(matches["spans"]))
    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["count"]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents that contain any benchmark window, preserving all columns."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    with_matches = find_benchmark_passages(wrapped, benchmark, window, slop=0)
    return with_matches.filter(size("matches") == 0).select("row.*")

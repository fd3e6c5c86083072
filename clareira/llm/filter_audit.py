"""Audit the overlap between corpus filters: what each removes under every possible ordering.

Each filter is evaluated once and sets one bit of a failure bitmask. Documents are counted per
bitmask, and every ordering is derived from that small aggregate. Uses built-in expressions only.
"""

import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    instr,
    isnotnull,
    length,
    lit,
    nvl2,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clareira.execution import Materializer, materialize, scratch
from clareira.llm.corpus import hint_shuffle_hash, null_to_empty, with_salt

_MAX_FILTERS = 8
_DOCUMENT_KEY = ("doc_id", "hash", "part")
_LABELS = {"good": "quality", "toxic": "toxic"}


def standard_filters(text: Column) -> dict[str, Column]:
    """Return the failure conditions: short (A), repetitive (B), too many capitals (C), markup (D).

    Words are split on ASCII whitespace and are case-sensitive.
    """
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    n_words, n_distinct = (
        size(array).cast("bigint") for array in (words, array_distinct(words))
    )
    n_capitals = regexp_count(text, lit("[A-Z]")).cast("bigint")
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_capitals > 2 * length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


def _hash_of(text: Column) -> Column:
    return xxhash64(text)


def _aggregate_and_replicate_by_salt(
    df: DataFrame, key: list[str], agg_expr: Column
) -> DataFrame:
    """Aggregate by ``key`` and replicate each result for every salt present in its group."""
    groups = df.groupBy(*key).agg(agg_expr, collect_set("salt").alias("salt"))
    return groups.withColumn("salt", explode("salt"))


def _find_exact_duplicates(
    texts: DataFrame, hashes: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the rows whose hash and text match a row with a smaller id.

    Only texts with a duplicated hash are compared. Checking against each text's minimum id is
    enough, so a large duplicate group is salted across all tasks and joins to one row per salt.
    """
    hash_counts = _aggregate_and_replicate_by_salt(
        with_salt(hashes, "doc_id"), ["hash"], count("*").alias("rows")
    )
    duplicate_hashes = hint_shuffle_hash(hash_counts.filter(col("rows") > 1))
    candidates = keep(
        with_salt(texts, "doc_id").join(duplicate_hashes, ["hash", "salt"], "left_semi")
    )
    min_ids = _aggregate_and_replicate_by_salt(
        candidates, ["hash", "text"], F.min("doc_id").alias("doc_id")
    )
    join_conditions = [
        col(f"own.{name}") == col(f"other.{name}") for name in ("hash", "text", "salt")
    ]
    join_conditions.append(col("other.doc_id") < col("own.doc_id"))
    other = min_ids.hint("merge").alias("other")
    return (
        candidates.alias("own")
        .join(other, join_conditions, "left_semi")
        .select(*_DOCUMENT_KEY)
    )


def count_failure_combinations(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part: Column
) -> DataFrame:
    """Count ``documents``, ``good`` and ``toxic`` per ``part`` and ``failed`` bitmask.

    Filter ``i`` sets bit ``i``, and the next bit flags duplicates of a document with a smaller id.
    """
    text = null_to_empty(col("text"))
    key_cols = [
        "doc_id",
        _hash_of(text).alias("hash"),
        null_to_empty(part.cast("string")).alias("part"),
    ]
    bits = (
        when(fails, 1 << position).otherwise(0)
        for position, fails in enumerate(filters.values())
    )
    label_aggs = [
        bool_or(col(label) == 1).alias(name) for name, label in _LABELS.items()
    ]
    with scratch(docs.sparkSession) as keep:
        evaluated = keep(docs.select(*key_cols, sum(bits, lit(0)).alias("failed")))
        texts = docs.select(*key_cols, text.alias("text")).filter(isnotnull("doc_id"))
        duplicates = _find_exact_duplicates(texts, evaluated, keep).withColumn(
            "failed", lit(1 << len(filters))
        )
        combined = (
            evaluated.withColumn("rows", lit(1))
            .unionByName(duplicates, allowMissingColumns=True)
            .groupBy(*_DOCUMENT_KEY)
            .agg(bit_or("failed").alias("failed"), count("rows").alias("rows"))
        )
        # Null ids never match a label; salt them by text hash so they don't all land in one task.
        salted = combined.withColumn(
            "route", nvl2("doc_id", xxhash64("doc_id"), "hash")
        )
        doc_labels = labels.groupBy(
            col("doc_id").cast(evaluated.schema["doc_id"].dataType)
        ).agg(*label_aggs)
        doc_labels = doc_labels.withColumn("route", xxhash64("doc_id"))
        conditions = {"documents": lit(True), **{name: col(name) for name in _LABELS}}
        sums = [
            F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
        labelled = salted.join(doc_labels, ["doc_id", "route"], "left")
        return materialize(labelled.groupBy("part", "failed").agg(*sums))


def audit_filter_orders(combinations: DataFrame, letters: str) -> DataFrame:
    """Expand :func:`count_failure_combinations` into metrics per part, filter order and step."""

    def letter_to_bit(letter: Column) -> Column:
        return call_function("shiftleft", lit(1), instr(lit(letters), letter) - 1)

    def weighted_sum(name: str, weight: Callable[[Column], Column]) -> Column:
        terms = transform(
            "counts", lambda entry: entry[name] * weight(entry["failed"]).cast("bigint")
        )
        return aggregate(terms, lit(0).cast("bigint"), lambda acc, x: acc + x)

    def fails_any(failed: Column, mask_col: str) -> Column:
        return failed.bitwiseAND(col(mask_col)) != 0

    def is_kept(failed: Column) -> Column:
        return ~fails_any(failed, "own") & ~fails_any(failed, "earlier")

    def is_removed(failed: Column) -> Column:
        return fails_any(failed, "own") & ~fails_any(failed, "earlier")

    def shapley_weight(failed: Column) -> Column:
        # Each filter that a document fails is the first to remove it in equally many orderings.
        share = try_divide(lit(math.factorial(len(letters))), bit_count(failed))
        return when(fails_any(failed, "own"), share).otherwise(0)

    orders = split(lit(" ".join(map("".join, permutations(letters)))), " ")
    counts = collect_list(struct("failed", "documents", *_LABELS)).alias("counts")
    steps = (
        combinations.groupBy("part")
        .agg(counts)
        .withColumn("filter_order", explode(orders))
        .withColumn("bits", transform(split("filter_order", ""), letter_to_bit))
        .select("*", posexplode("bits").alias("done", "own"))
    )
    earlier_mask = aggregate(F.slice("bits", 1, "done"), lit(0), lambda acc, x: acc + x)
    return steps.withColumn("earlier", earlier_mask).select(
        "part",
        "filter_order",
        (col("done") + 1).alias("step"),
        weighted_sum("documents", is_kept).alias("kept"),
        weighted_sum("documents", is_removed).alias("removed"),
        weighted_sum(
            "documents", lambda failed: fails_any(failed, "own") & ~is_removed(failed)
        ).alias("redundant"),
        weighted_sum("documents", lambda failed: failed == col("own")).alias(
            "unique_fails"
        ),
        weighted_sum("good", is_removed).alias("good_lost"),
        weighted_sum("toxic", is_removed).alias("toxic_lost"),
        weighted_sum("documents", shapley_weight).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    dedup_letter: str = "E",
    part: Column | None = None,
) -> DataFrame:
    """Report each filter's effect per ``part``, ``filter_order`` and 1-based ``step``.

    ``filters`` maps a letter to a failure condition and defaults to :func:`standard_filters`. An
    extra deduplication filter, ``dedup_letter``, fails a row if a smaller ``doc_id`` in any part
    has the same text, whether or not that row is removed. ``part`` defaults to ``source``.

    The counts, zeros included, are ``kept`` (rows left after the step), ``removed`` (by the step),
    ``redundant`` (failing it, but already removed), ``unique_fails`` (failing only this filter),
    ``good_lost`` and ``toxic_lost`` (removed by it, with ``quality`` or ``toxic`` equal to 1 in
    ``labels``) and ``shapley`` (rows the filter removes, summed over all orderings).

    Texts are evaluated in full. A null text or part is treated as empty, and a null condition
    passes. Every row is counted, but rows with the same id, text and part are evaluated together
    and are not duplicates of each other. Rows with a null id are excluded from deduplication and
    have no label. If labels conflict, 1 takes precedence. Other columns are ignored, and empty
    input gives an empty result.
    """
    filters = (
        standard_filters(null_to_empty(col("text"))) if filters is None else filters
    )
    names = [*filters, dedup_letter]
    letters = "".join(names)
    if not (
        letters.isalpha()
        and len(letters) == len(set(letters)) == len(names) <= _MAX_FILTERS
    ):
        raise ValueError(
            f"name at most {_MAX_FILTERS} filters, each by a letter of its own"
        )
    part = col("source") if part is None else part
    return audit_filter_orders(
        count_failure_combinations(docs, labels, filters, part), letters
    )

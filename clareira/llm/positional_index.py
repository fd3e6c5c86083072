"""A positional inverted index of a corpus, with exact phrase and proximity search.

Only built-in Spark expressions are used. Each input split becomes a segment of postings sorted by
term, so indexing needs no shuffle and frequent words do not cause skew.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from clareira.execution import Materializer, materialize, scratch
from clareira.llm.corpus import (
    hint_shuffle_hash,
    join_salted,
    bind_once,
    null_to_empty,
    document_key,
)

# A word is a run of ASCII alphanumerics and non-ASCII characters. Delimiters are listed one by one
# because Java matches such a class with a lookup table, in under half the time that ranges take.
_WORD = "[^{}]+".format(
    "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# Positions are bucketed into cells of 2**5 words for the range join, which avoids a quadratic
# blow-up when a word repeats throughout a document.
_CELL_BITS = 5
_MOST_BROADCAST_ROWS = 1_000_000


def tokenize_words(text: Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(_WORD), 0)


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_for_index(text: Column) -> Column:
    """Lowercase text for indexing, so that a word maps to the same term in any context.

    This is much faster than :func:`fold_case` but folds more characters, so a few distinct words
    share a posting list. The final verification against the text removes the false positives.
    """
    return replace(lower(text), lit("ς"), lit("σ"))


def build_postings(docs: DataFrame) -> DataFrame:
    """Return one posting (``term``, ``doc``, ``position``) per token, sorted for storage."""
    # Select the key first: in the same projection as the explode, it would be recomputed per word.
    keyed_docs = docs.select(document_key(docs).alias("doc"), "text")
    words = posexplode(tokenize_words(_normalize_for_index(col("text")))).alias(
        "position", "word"
    )
    tokens = keyed_docs.select("doc", words).withColumn("term", xxhash64("word"))
    return tokens.select("term", "doc", "position").sortWithinPartitions("term")


def _join_by_term(
    postings: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``term``, broadcasting ``lookup`` if it is small and salting the join otherwise.

    ``lookup`` should be materialized and have fixed-width rows, as it is sized by its row count.
    """
    if lookup.count() <= _MOST_BROADCAST_ROWS:
        return postings.join(broadcast(lookup), "term", how)
    return join_salted(postings, lookup, "term", "doc", how=how)


def _filter_postings_by_terms(
    postings: DataFrame, terms: DataFrame, keep: Materializer
) -> DataFrame:
    return _join_by_term(postings, keep(terms.distinct()), "left_semi")


def _plan_probes(
    postings: DataFrame, phrases: DataFrame, n_lists: int, keep: Materializer
) -> DataFrame:
    """Anchor each phrase at its rarest word, and record the next rarest terms and their offsets.

    Overlapping phrases often have the same terms and relative offsets, and then share a ``probe``.
    """
    terms = phrases.select("tags", "words", posexplode("words").alias("offset", "word"))
    terms = terms.withColumn("term", xxhash64(_normalize_for_index(col("word"))))
    term_counts = (
        _filter_postings_by_terms(postings, terms.select("term"), keep)
        .groupBy("term")
        .count()
    )
    by_rarity = sort_array(collect_list(struct("count", "term", "offset")))
    ranked = (
        terms.join(term_counts, "term")
        .groupBy("tags", "words")
        .agg(by_rarity.alias("ranked"))
    )
    matchable = ranked.filter(size("ranked") == size("words"))
    anchor_term = col("ranked")[0]["term"]
    anchor_offset = col("ranked")[0]["offset"]
    last_rank = size("ranked") - 1
    next_rarest = [
        get("ranked", least(lit(rank), last_rank)) for rank in range(1, n_lists)
    ]
    plan = matchable.select(
        struct(
            "tags",
            "words",
            reverse(F.slice("words", 1, anchor_offset)).alias("before"),
            get("words", anchor_offset).alias("anchor"),
            F.slice("words", anchor_offset + 2, size("words")).alias("after"),
        ).alias("phrase"),
        anchor_term.alias("term"),
        array(*[entry["term"] for entry in next_rarest])
        .cast("array<bigint>")
        .alias("terms"),
        array(*[entry["offset"] - anchor_offset for entry in next_rarest])
        .cast("array<int>")
        .alias("distances"),
    )
    return keep(plan.withColumn("probe", xxhash64("term", "terms", "distances")))


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, rank: int, slop: int
) -> DataFrame:
    """Keep the candidates whose term at ``rank`` occurs within ``slop`` of its expected offset."""
    distance = col("distances")[rank]
    low = col("position") + distance - when(distance < 0, slop).otherwise(0)
    high = col("position") + distance + when(distance > 0, slop).otherwise(0)
    cells = sequence(shiftright(low, _CELL_BITS), shiftright(high, _CELL_BITS))
    occurrences = postings.toDF("found_term", "found_doc", "found_position")
    join_conditions = [
        col("doc") == col("found_doc"),
        col("terms")[rank] == col("found_term"),
        col("cell") == shiftright("found_position", _CELL_BITS),
        col("found_position").between(low, high),
    ]
    bucketed = candidates.withColumn("cell", explode(cells))
    return bucketed.join(occurrences, join_conditions, "left_semi").drop("cell")


def _find_candidates(
    postings: DataFrame, phrases: DataFrame, n_lists: int, slop: int
) -> DataFrame:
    """Return each ``doc``'s distinct candidate phrases, with their anchor positions."""
    with scratch(postings.sparkSession) as keep:
        plan = _plan_probes(postings, phrases, n_lists, keep)
        probes = keep(plan.drop("phrase").distinct())
        terms = probes.select(explode(array_append("terms", col("term"))).alias("term"))
        probe_postings = keep(_filter_postings_by_terms(postings, terms, keep))
        hits = _join_by_term(probe_postings, probes).drop("term")
        for rank in range(n_lists - 1):
            hits = _intersect_postings(hits, probe_postings, rank, slop)
        positions = collect_set("position").alias("positions")
        probe_hits = keep(hits.groupBy("doc", "probe").agg(positions))
        phrase_hits = probe_hits.join(plan.select("probe", "phrase"), "probe")
        candidate = struct("positions", "phrase.*")
        return materialize(
            phrase_hits.groupBy("doc").agg(collect_list(candidate).alias("candidates"))
        )


def _match_length(words: Column, subsequence: Column) -> Column:
    """Return the length of the shortest prefix of ``words`` containing ``subsequence``, or null."""

    def make_state(n_matched: Column, n_consumed: Column) -> Column:
        return struct(n_matched.alias("met"), n_consumed.alias("used"))

    def step(acc: Column, word: Column) -> Column:
        hit = (word == get(subsequence, acc["met"])).cast("int")
        return when(hit.isNull(), acc).otherwise(
            make_state(acc["met"] + hit, acc["used"] + 1)
        )

    def finish(acc: Column) -> Column:
        return when(acc["met"] == size(subsequence), acc["used"])

    return aggregate(words, make_state(lit(0), lit(0)), step, finish)


def _verify_candidate(words: Column, candidate: Column, slop: int) -> Column:
    """Return a phrase's ``tags`` and the ``spans`` where it occurs in the case-folded ``words``."""
    before = candidate["before"]
    after = candidate["after"]

    def pack_span(position: Column, left: Column, right: Column) -> Column:
        return shiftleft((position - left).cast("bigint"), 32) + position + right + 1

    def find_shortest_span(position: Column) -> Column:
        lookback = least(position, size(before) + slop)
        left = _match_length(
            reverse(F.slice(words, position - lookback + 1, lookback)), before
        )
        right = _match_length(F.slice(words, position + 2, size(after) + slop), after)
        window = F.slice(words, position - size(before) + 1, size(candidate["words"]))
        return (
            when(position < size(before), None)
            .when(
                window == candidate["words"],
                pack_span(position, size(before), size(after)),
            )
            .when(
                get(words, position) == candidate["anchor"],
                pack_span(position, left, right),
            )
        )

    def unpack_span(packed: Column) -> Column:
        start = shiftright(packed, 32).cast("int")
        end = (packed % 2**32).cast("int")
        gaps = end - start - size(candidate["words"])
        return struct(start.alias("start"), end.alias("end"), gaps.alias("gaps"))

    packed_spans = array_compact(transform(candidate["positions"], find_shortest_span))
    spans = transform(
        bind_once(sort_array(packed_spans), _deduplicate_sorted), unpack_span
    )
    valid_spans = F.filter(spans, lambda span: span["gaps"] <= slop)
    return struct(candidate["tags"].alias("tags"), valid_spans.alias("spans"))


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(
        ordered, lambda value, index: ~value.eqNullSafe(get(ordered, index - 1))
    )


def find_phrases(
    docs: DataFrame,
    postings: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    n_lists: int = 2,
) -> DataFrame:
    """Search the stored ``postings`` for ``phrases`` and add a ``matches`` column to ``docs``.

    A phrase is a ``tag`` and an array of case-folded ``words``. The posting lists of its
    ``n_lists`` rarest words are intersected, each shifted by the word's offset. The few remaining
    candidates are verified against the text, which avoids reading the long lists of common words.

    Each match is a distinct phrase found in the text, with the ``tags`` that share it and its
    sorted ``spans``. A span has word offsets ``start`` and ``end`` (exclusive), and ``gaps``: the
    number of intervening words, 0 for an exact match and at most ``slop``. Every exact occurrence
    is found, as is the shortest proximity match around each occurrence of the phrase's rarest word.
    The postings are scanned twice; time and memory per text are linear in its occurrence count.
    """
    tags = sort_array(collect_list(struct("tag")))["tag"].alias("tags")
    distinct_phrases = (
        phrases.select("tag", "words").distinct().groupBy("words").agg(tags)
    )
    doc_candidates = _find_candidates(postings, distinct_phrases, n_lists, slop)
    base_docs = docs.drop("matches")
    candidates = doc_candidates["candidates"]

    def verify_candidates(words: Column) -> Column:
        results = transform(
            candidates, lambda candidate: _verify_candidate(words, candidate, slop)
        )
        return sort_array(F.filter(results, lambda match: size(match["spans"]) > 0))

    verified = bind_once(
        tokenize_words(fold_case(base_docs["text"])), verify_candidates
    )
    matches = when(candidates.isNull(), array()).otherwise(verified)
    joined = base_docs.join(
        hint_shuffle_hash(doc_candidates),
        document_key(base_docs) == doc_candidates["doc"],
        "left",
    )
    return joined.select(base_docs["*"], matches.alias("matches"))

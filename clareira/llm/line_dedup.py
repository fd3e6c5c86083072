"""Corpus-wide deduplication of runs of lines, using content-defined chunking.

A chunk starts at a local minimum of a rolling hash over the line hashes. Boundaries depend only on
neighbouring lines, so a passage is split the same way wherever it appears, and its duplicate chunks
are removed first. The ends of a passage, and short passages as a whole, share chunks with unrelated
lines. A second pass therefore searches the remainder with sliding windows: the shortest removable
runs that start or end at each line.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    nvl,
    octet_length,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clareira.execution import Materializer, materialize, scratch
from clareira.llm.corpus import (
    hint_shuffle_hash,
    join_salting_hot_keys,
    bind_once,
    document_key,
)
from clareira.operators.keyed import null_safe_key_match, null_safe_anti_join

_DOCUMENT_KEY = ("doc_id", "key")


def _rolling_hashes(lines: Column, window: int) -> Column:
    """Return, for each line, the cyclic polynomial hash of the ``window`` lines ending at it."""

    def rotate_left(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def hash_windows(hashes: Column) -> Column:
        def hash_window(value: Column, index: Column) -> Column:
            preceding = (
                rotate_left(get(hashes, index - lag), lag) for lag in range(1, window)
            )
            return reduce(
                Column.bitwiseXOR, (nvl(term, lit(0)) for term in preceding), value
            )

        return transform(hashes, hash_window)

    return bind_once(transform(lines, lambda line: xxhash64(line)), hash_windows)


def chunk_bounds(lines: Column, window: int = 2) -> Column:
    """Return the zero-based start index of each chunk, followed by the total line count.

    Chunks average three lines, and have at least two unless the text is a single line.
    """

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            previous, current, following = (
                get(hashes, index + offset) for offset in (-1, 0, 1)
            )
            is_local_min = (
                index.between(2, F.size(hashes) - 2)
                & (current < previous)
                & (current <= following)
            )
            return (index == 0) | (index == F.size(hashes)) | is_local_min

        return F.filter(sequence(lit(0), F.size(hashes)), is_boundary)

    return bind_once(_rolling_hashes(lines, window), find_boundaries)


def split_line_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return one row per chunk: ``doc_id``, document ``key``, ``start`` and ``end`` lines, and text."""

    def build_chunks(lines: Column, bounds: Column) -> Column:
        def build_chunk(start: Column, end: Column) -> Column:
            text = array_join(F.slice(lines, start + 1, end - start), "\n")
            return struct(start.alias("start"), end.alias("end"), text.alias("chunk"))

        count = F.size(bounds) - 1
        return zip_with(
            F.slice(bounds, 1, count), F.slice(bounds, 2, count), build_chunk
        )

    chunks = bind_once(
        split("text", "\n"),
        lambda lines: bind_once(
            chunk_bounds(lines, window), lambda bounds: build_chunks(lines, bounds)
        ),
    )
    texts = docs.filter(col("text").isNotNull())
    # Compute the key before the explode; in the same select it would be recomputed for every chunk.
    keyed = texts.select("doc_id", document_key(texts).alias("key"), "text")
    return keyed.select("doc_id", "key", inline(chunks))


def _line_range(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _window_lengths(sizes: Column, min_bytes: int) -> Column:
    """Return the line count of the shortest window of at least ``min_bytes`` starting at each line.

    A window has at least two lines, and ``sizes`` include each line's newline. The length is null
    if the text ends before the window is complete.
    """

    def make_accumulator(count: Column, total: Column) -> Column:
        return struct(count.alias("count"), total.alias("total"))

    def extend_window(acc: Column, size: Column) -> Column:
        extended = make_accumulator(acc["count"] + 1, acc["total"] + size)
        return when(acc["total"] > min_bytes, acc).otherwise(extended)

    def window_length(size: Column, index: Column) -> Column:
        pair_bytes = size + get(sizes, index + 1)
        line_count = aggregate(
            F.slice(sizes, index + 3, max(min_bytes, 0)),
            make_accumulator(lit(2), pair_bytes),
            extend_window,
            lambda acc: when(acc["total"] > min_bytes, acc["count"]),
        )
        return when(pair_bytes > min_bytes, 2).otherwise(line_count)

    return transform(sizes, window_length)


def _candidate_runs(
    lines: Column, window: int, min_bytes: int, max_words: int
) -> Column:
    """Return a text's distinct candidate runs: multi-line chunks, windows and long single lines.

    ``is_chunk`` flags runs that are exactly one chunk. ``home`` is the start of the chunk that fully
    contains the run, or null if there is none.
    """

    def to_chunk_ranges(bounds: Column) -> Column:
        count = F.size(bounds) - 1
        return zip_with(
            F.slice(bounds, 1, count), F.slice(bounds, 2, count), _line_range
        )

    def repeat_per_line(chunk: Column) -> Column:
        return array_repeat(chunk, chunk["end"] - chunk["start"])

    def compute_lengths(ordered_lines: Column) -> Column:
        sizes = transform(ordered_lines, lambda line: octet_length(line) + 1)
        return bind_once(
            sizes, lambda bound_sizes: _window_lengths(bound_sizes, min_bytes)
        )

    def long_line_range(line: Column, index: Column) -> Column:
        return _line_range(
            index, when(line.rlike(rf"^\s*+(?:\S++\s++){{{max_words}}}\S"), index + 1)
        )

    def build_runs(chunk_by_line: Column) -> Column:
        def unpack_run(packed: Column) -> Column:
            start = shiftright(packed, 32).cast("int")
            run = _line_range(start, start + (packed % 2**32).cast("int"))
            chunk = chunk_by_line[start]
            chunk_start = when(run["end"] <= chunk["end"], chunk["start"])
            return run.withField("home", chunk_start).withField(
                "is_chunk", run == chunk
            )

        def pack_run(run: Column) -> Column:
            return shiftleft(run["start"].cast("long"), 32) + run["end"] - run["start"]

        forward = compute_lengths(lines)
        backward = reverse(compute_lengths(reverse(lines)))
        all_runs = concat(
            F.filter(chunk_by_line, lambda chunk: chunk["end"] - chunk["start"] > 1),
            transform(forward, lambda count, index: _line_range(index, index + count)),
            transform(
                backward, lambda count, index: _line_range(index + 1 - count, index + 1)
            ),
            transform(lines, long_line_range),
        )
        # Pack runs into longs: array_distinct is hash-based and linear for numbers, but not for structs.
        distinct = array_distinct(array_compact(transform(all_runs, pack_run)))
        return transform(distinct, unpack_run)

    all_chunks = bind_once(chunk_bounds(lines, window), to_chunk_ranges)
    return bind_once(flatten(transform(all_chunks, repeat_per_line)), build_runs)


def _fingerprint(line_hashes: Column) -> Column:
    return xxhash64(line_hashes)


def _with_run_field(
    values: Column, runs: Column, name: str, func: Callable[[Column], Column]
) -> Column:
    """Add field ``name`` to each run by applying ``func`` to its slice of the per-line ``values``."""

    def add_field(bound_values: Column, run: Column) -> Column:
        return run.withField(
            name,
            func(F.slice(bound_values, run["start"] + 1, run["end"] - run["start"])),
        )

    return bind_once(
        values,
        lambda bound_values: transform(runs, lambda run: add_field(bound_values, run)),
    )


def _document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    return (document_key(docs) == results["key"]) & docs["doc_id"].eqNullSafe(
        results["doc_id"]
    )


def _find_duplicate_runs(
    runs: DataFrame, texts: DataFrame, min_bytes: int, keep: Materializer
) -> DataFrame:
    """Return the ``runs`` that are byte-for-byte duplicates of an earlier run in ``runs``."""
    run = struct("start", "end")
    position = struct("doc_id", "key", "start")
    runs_by_doc = (
        runs.groupBy(*_DOCUMENT_KEY).agg(collect_set(run).alias("runs")).alias("listed")
    )
    lines = split("text", "\n")
    runs_with_text = _with_run_field(
        lines, col("runs"), "bytes", lambda run_lines: array_join(run_lines, "\n")
    )
    candidates = keep(
        texts.alias("texts")
        .join(
            hint_shuffle_hash(runs_by_doc),
            null_safe_key_match("texts", "listed", _DOCUMENT_KEY),
        )
        .select("texts.doc_id", "texts.key", inline(runs_with_text))
        .filter(octet_length("bytes") >= min_bytes)
    )
    first_seen = candidates.groupBy("bytes").agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    duplicates = join_salting_hot_keys(
        candidates, keep(first_seen.filter("count > 1")), "bytes", "key", "start"
    )
    return keep(
        duplicates.filter(position != col("first")).select(
            *_DOCUMENT_KEY, "start", "end"
        )
    )


def find_repeated_runs(
    docs: DataFrame, window: int = 2, min_bytes: int = 32, max_words: int = 50
) -> DataFrame:
    """Return the runs that :func:`remove_repeated_chunks` removes. Runs may overlap.

    Each row has ``doc_id``, the document ``key``, the line range ``start`` to ``end``, and
    ``is_chunk``: true for a content-defined chunk, false for a window found in the second pass.
    """

    def hash_runs(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        return _with_run_field(
            hashes,
            _candidate_runs(lines, window, min_bytes, max_words),
            "hash",
            _fingerprint,
        )

    texts = docs.select("doc_id", "text").filter(col("text").isNotNull())
    keyed = texts.select("doc_id", document_key(texts).alias("key"), "text")
    with scratch(docs.sparkSession) as keep:
        # Runs overlap, so shuffle them without their text until a hash match makes them candidates.
        runs = keep(
            keyed.select(
                *_DOCUMENT_KEY, inline(bind_once(split("text", "\n"), hash_runs))
            )
        )
        repeated_hashes = keep(runs.groupBy("hash").count().filter("count > 1"))
        runs = keep(
            join_salting_hot_keys(
                runs,
                hint_shuffle_hash(repeated_hashes),
                "hash",
                "key",
                "start",
                how="left_semi",
            )
        )
        texts = keep(
            keyed.join(
                hint_shuffle_hash(runs.select("key").distinct()), "key", "left_semi"
            )
        )
        chunks = _find_duplicate_runs(runs.filter("is_chunk"), texts, min_bytes, keep)
        # Exclude runs inside a removed chunk: they are already deleted and cannot be a first occurrence.
        removed = chunks.withColumnRenamed("start", "home")
        windows = _find_duplicate_runs(
            null_safe_anti_join(runs, removed, [*_DOCUMENT_KEY, "home"]),
            texts,
            min_bytes,
            keep,
        )
        duplicates = chunks.withColumn("is_chunk", lit(True)).union(
            windows.select("*", lit(False))
        )
        return materialize(duplicates)


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(
        sequence(lit(0), F.size(lines) - 1), removed_indices
    )
    return array_join(
        transform(remaining_indices, lambda index: get(lines, index)), "\n"
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_bytes: int = 32, max_words: int = 50
) -> DataFrame:
    """Remove from ``text`` each run of whole lines that occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` (nulls first), or starting at an earlier
    line of the same document. Hashes only select candidates; a run is removed, in full, if its bytes
    match exactly. Runs under ``min_bytes`` bytes and single lines of up to ``max_words`` words are
    kept unless they are part of a longer duplicate run. A line's first occurrence is always kept.

    Every row is returned with its other columns and ``n_lines_removed``, which replaces any existing
    column of that name. Null and empty texts are unchanged, and a text with all its lines removed
    becomes empty. Rows with the same id and text are one document and get the same result; different
    texts with the same id are separate documents. Skew from frequent runs is handled with partial
    aggregation and salted joins.
    """
    line_index = explode(sequence("start", col("end") - 1)).alias("line")
    duplicate_lines = find_repeated_runs(docs, window, min_bytes, max_words).select(
        *_DOCUMENT_KEY, line_index
    )
    removals = duplicate_lines.groupBy(*_DOCUMENT_KEY).agg(
        collect_set("line").alias("lines")
    )
    rows = docs.drop("n_lines_removed")
    removed_indices = removals["lines"]
    deduplicated = bind_once(
        split(rows["text"], "\n"), lambda lines: _remove_lines(lines, removed_indices)
    )
    text = (
        when(removed_indices.isNull(), rows["text"])
        .otherwise(deduplicated)
        .alias("text")
    )
    return rows.join(
        hint_shuffle_hash(removals), _document_join_condition(rows, removals), "left"
    ).select(
        *[
            text if name == "text" else rows[f"`{name.replace('`', '``')}`"]
            for name in rows.columns
        ],
        coalesce(array_size(removed_indices), lit(0)).alias("n_lines_removed"),
    )

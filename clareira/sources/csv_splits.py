"""Read CSV files of any size in parallel splits, with a separate header per file.

Spark's CSV reader uses one header per scan, and reads a file in a single task if its fields may
contain line breaks. This module scans the files as lines instead. A task cannot know whether its
split starts inside quotes, so it counts records for both initial quote states. A second pass over
one row per split then resolves each split's actual quote state and record offset, and joins the
file's header to it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from clareira.execution import materialize
from clareira.functions.csv_text import ends_in_quotes
from clareira.session import temporary_settings

_QUOTE_STATES = ("outside", "inside")
_BYTE_ORDER_MARK_BYTES = 3


def scan_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the files at ``path`` as lines, keeping trailing CRs, for :func:`split_records`."""
    return spark.read.text(path, lineSep="\n", **options)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``begins``: whether each segment starts in quotes, for both initial states of the window.

    A segment is a line or a split, and ``ends`` holds its final quote state for both start states.
    Each segment therefore preserves, toggles or resets the state, and only the toggles since the
    last reset matter.
    """
    from_outside, from_inside = (col("ends")[state] for state in _QUOTE_STATES)
    toggles_df = segments_df.withColumn(
        "_flips", count_if(from_outside & ~from_inside).over(_preceding_rows(window))
    )
    reset_parity = when(
        from_outside == from_inside, from_outside.cast("int") + col("_flips")
    )
    resets_df = toggles_df.withColumn(
        "_set", last(reset_parity, True).over(_preceding_rows(window))
    )
    begins = [
        ((coalesce("_set", lit(initial_parity)) + col("_flips")) % 2 == 1).alias(state)
        for initial_parity, state in enumerate(_QUOTE_STATES)
    ]
    return resets_df.select(*segments_df.columns, struct(*begins).alias("begins"))


def _struct_by_quote_state(build_column: Callable[[str], Column]) -> Column:
    return struct(*[build_column(state).alias(state) for state in _QUOTE_STATES])


def _select_by_quote_state(struct_name: str, is_inside: Column) -> Column:
    return when(is_inside, col(struct_name)["inside"]).otherwise(
        col(struct_name)["outside"]
    )


def _count_within_splits(scan_df: DataFrame, file: Sequence[Column]) -> DataFrame:
    """Compute each line's ``begins``, ``ends`` and records ``started`` for both initial quote states.

    The windows run with one task per scan partition, so the data sorted per task does not grow with
    file size. Hash partitioning by split would put several splits in one task and leave others idle.
    """
    raw_lines_df = scan_df.select(
        spark_partition_id().alias("task"),
        struct(*file).alias("file"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
        _struct_by_quote_state(
            lambda state: ends_in_quotes("value", state == "inside")
        ).alias("ends"),
    )
    lines_df = raw_lines_df.repartitionById(
        max(scan_df.rdd.getNumPartitions(), 1), "task"
    )
    split_window = Window.partitionBy("task", "file", "split").orderBy("line_no")
    begins = col("begins")
    is_empty = col("line").isin("", "\r")
    started = _struct_by_quote_state(
        lambda state: count_if(~begins[state] & ~is_empty).over(split_window)
    )
    ends = _struct_by_quote_state(
        lambda state: _select_by_quote_state("ends", begins[state])
    )
    counted_df = _propagate_quote_state(lines_df, split_window).withColumns(
        {"started": started, "ends": ends}
    )
    return counted_df.drop("task")


def _resolve_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Resolve each split's quote state (``is_inside``), offset (``before``) and file record count."""
    splits_df = lines_df.groupBy("file", "file_size", "split").agg(
        _struct_by_quote_state(
            lambda state: max_by(col("ends")[state], "line_no")
        ).alias("ends"),
        _struct_by_quote_state(lambda state: F.max(col("started")[state])).alias(
            "started"
        ),
        F.sum(octet_length("line") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("split")
    is_inside = col("begins.outside")
    record_count = F.sum(_select_by_quote_state("started", is_inside))
    unread_bytes = col("file_size") - F.sum("bytes").over(file_window)
    return _propagate_quote_state(splits_df, ordered_window).select(
        "file",
        "split",
        is_inside.alias("is_inside"),
        coalesce(record_count.over(_preceding_rows(ordered_window)), lit(0)).alias(
            "before"
        ),
        (record_count.over(file_window) - 1).alias("last_row_no"),
        unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES).alias("ends_with_line_end"),
    )


def _assemble_records(
    lines_df: DataFrame, splits_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build each ``record`` and its ``row_no``. Only multiline records are shuffled for grouping."""
    begins, ends, started = (
        _select_by_quote_state(name, col("is_inside"))
        for name in ("begins", "ends", "started")
    )
    line_text = when(ends, col("line")).otherwise(regexp_replace("line", r"\r\z", ""))
    numbered_df = lines_df.join(splits_df, ["file", "split"]).withColumns(
        {"row_no": col("before") + started - 1, "record": line_text}
    )
    record_keys = ["file", "row_no", "last_row_no", *extra_columns]
    single_line_df = numbered_df.filter(~begins & ~ends & (col("record") != "")).select(
        *record_keys, "record"
    )
    sorted_lines = sort_array(collect_list(struct("split", "line_no", "record")))[
        "record"
    ]
    # An unterminated quoted field also includes the file's trailing newline.
    suffix = when(bool_and(ends & col("ends_with_line_end")), "")
    multi_line_df = (
        numbered_df.filter(begins | ends)
        .groupBy(*record_keys)
        .agg(concat_ws("\n", sorted_lines, suffix))
    )
    return single_line_df.union(multi_line_df)


def split_records(
    scan_df: DataFrame,
    file: Sequence[Column],
    parse_header: Callable[[Column], Column] | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return each raw ``record`` after the header, with ``row_no`` and ``last_row_no``.

    ``scan_df`` comes from :func:`scan_lines`, and the ``file`` columns, derived from its
    ``_metadata``, identify each file. If ``parse_header`` is given, it is applied once to each
    file's first record to produce a ``header`` column. The records match those from reading the file
    whole, except that a leading byte order mark and a lone trailing CR are dropped. The lines are
    scanned eagerly, in splits of ``split_bytes`` unless the session already sets a split size.
    """
    split_settings = (
        {}
        if split_bytes is None
        else {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )
    with temporary_settings(scan_df.sparkSession, split_settings):
        lines_df = materialize(_count_within_splits(scan_df, file))
    splits_df = materialize(_resolve_split_offsets(lines_df))
    extra_columns = []
    if parse_header:
        first_lines_df = lines_df.filter(
            (col("started.outside") <= 1) | (col("started.inside") <= 1)
        )
        raw_headers_df = _assemble_records(first_lines_df, splits_df).filter(
            col("row_no") == 0
        )
        headers_df = raw_headers_df.select(
            "file", parse_header(col("record")).alias("header")
        )
        splits_df = materialize(splits_df.join(headers_df, "file"))
        extra_columns = ["header"]
    records_df = _assemble_records(lines_df, splits_df, *extra_columns).filter(
        col("row_no") > 0
    )
    return records_df.select("file.*", *records_df.columns[1:])

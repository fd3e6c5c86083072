"""Parse landed CSV files into records. Each input row is one file, with content in ``csv_text``."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_max,
    coalesce,
    col,
    get,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from clareira.functions.cells import join_matching_names
from clareira.functions.csv_text import (
    first_record,
    last_header_index,
    split_fields,
    split_records,
)
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.ordered import (
    RunningAggregate,
    filter_changed_rows,
    with_running_aggregates,
)
from clareira.operators.reshape import name_cells

ARRIVAL_ORDER = ("landed_at", "file_id")


def _header() -> Column:
    return split_fields(first_record("csv_text"))


def records(files: DataFrame) -> DataFrame:
    """Explode files into data records: file metadata, ``row_no``, ``is_footer`` and ``fields``."""
    metadata_cols = [name for name in files.columns if name != "csv_text"]
    lines = files.select(*metadata_cols, split_records("csv_text").alias("_lines"))
    # Compute the size before the explode, or every record would carry a copy of the whole file.
    with_last_index = lines.withColumn("_last", size("_lines") - 1)
    data_lines = F.slice("_lines", 2, size("_lines"))
    exploded = with_last_index.select(
        *metadata_cols, "_last", posexplode(data_lines).alias("_place", "_record")
    )
    return exploded.select(
        *metadata_cols,
        (col("_place") + 1).alias("row_no"),
        (col("_place") + 1 == col("_last")).alias("is_footer"),
        split_fields("_record").alias("fields"),
    )


def read_by_position(files: DataFrame, schema: StructType = AMAZON.schema) -> DataFrame:
    """Map records to an all-string ``schema`` by position, ignoring the header.

    Empty fields become null, short records are padded with nulls and long records are truncated.
    """
    return name_cells(records(files), schema.names, "fields")


def column_places(header: Column, layout: Layout = AMAZON) -> Column:
    """Return each table column's index in a header record, using the last of duplicate names."""

    def find_indices(names: Column) -> Column:
        return array(*[last_header_index(names, lit(name)) for name in layout.columns])

    return transform(array(split_fields(header)), find_indices)[0]


def bind_by_header(df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Map the ``fields`` from :func:`records` to named columns.

    The ``header`` column must hold the indices from :func:`column_places`.
    """
    ordered_fields = transform("header", lambda index: get("fields", index))
    reordered = df.withColumn("fields", ordered_fields).drop("header", "is_footer")
    return name_cells(reordered, layout.columns, "fields")


def read_by_header(files: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Map records to the table's columns using each file's own header."""
    indices = column_places(first_record("csv_text"), layout)
    return bind_by_header(records(files.withColumn("header", indices)), layout)


class HeaderNames(NamedTuple):
    """Accepted names for the period and total columns. Any other name is treated as a state."""

    periods: Sequence[str]
    totals: Sequence[str]

    @classmethod
    def of(
        cls, layout: Layout, periods: Sequence[str] = (), totals: Sequence[str] = ()
    ) -> Self:
        """Build from the given names, defaulting to the layout's column names."""
        return cls(periods or [layout.period], totals or [layout.total])


def _count_in_header(names: Sequence[str]) -> Column:
    return coalesce(size(F.filter(_header(), lambda name: name.isin(*names))), lit(0))


def can_publish(names: HeaderNames) -> Column:
    """Return true for files whose header has both a period and a total column."""
    return (_count_in_header(names.periods) > 0) & (_count_in_header(names.totals) > 0)


def report_skip_reason(names: HeaderNames) -> Column:
    """Return why reports skip a file, or null if it has records, one period and one total."""
    return (
        when(_header().isNull(), "empty")
        .when(_count_in_header(names.periods) == 0, "no_period")
        .when(_count_in_header(names.periods) > 1, "several_periods")
        .when(_count_in_header(names.totals) == 0, "no_total")
        .when(_count_in_header(names.totals) > 1, "several_totals")
        .when(size(split_records("csv_text")) < 2, "no_records")
    )


def records_with_header_positions(files: DataFrame, names: HeaderNames) -> DataFrame:
    """Return :func:`records` with the header positions ``_period``, ``_total`` and ``_states``.

    Each position is a struct of the column ``name`` and its index, ``place``. For duplicate names,
    the last occurrence is used.
    """

    def locate(name: Column) -> Column:
        return struct(
            last_header_index("_header", name).alias("place"), name.alias("name")
        )

    def locate_last(candidates: Sequence[str]) -> Column:
        return array_max(
            transform(array_intersect("_header", lit(list(candidates))), locate)
        )

    state_names = array_except("_header", lit([*names.periods, *names.totals]))
    with_positions = files.withColumn("_header", _header()).select(
        *files.columns,
        locate_last(names.periods).alias("_period"),
        locate_last(names.totals).alias("_total"),
        transform(state_names, locate).alias("_states"),
    )
    return records(with_positions)


def long_records(
    files: DataFrame, names: HeaderNames, layout: Layout = AMAZON
) -> DataFrame:
    """Unpivot files that pass :func:`can_publish` to one raw row per CSV record and state.

    Column names come from ``layout``. Empty fields stay '', and fields missing from a short record
    are null.
    """
    metadata_cols = [name for name in files.columns if name != "csv_text"]

    def extract_state_value(state: Column) -> Column:
        value = get("fields", state["place"])
        return struct(
            state["name"].alias(layout.state_field), value.alias(layout.value_field)
        )

    period, total = (get("fields", f"{name}.place") for name in ("_period", "_total"))
    wide_df = records_with_header_positions(files, names).withColumns(
        {layout.period: period, layout.total: total}
    )
    long_df = wide_df.select(
        *metadata_cols,
        "row_no",
        layout.period,
        layout.total,
        inline(transform("_states", extract_state_value)),
    )
    return long_df.select(*metadata_cols, "row_no", *layout.record_fields)


def header_status(layout: Layout = AMAZON) -> Column:
    """Classify the header in ``csv_text`` as ``ok``, ``reordered``, ``different`` or ``empty``."""
    header = _header()
    expected = lit(list(layout.columns))
    return (
        when(header == expected, "ok")
        .when(header.isNull(), "empty")
        .when(sort_array(header) == sort_array(expected), "reordered")
        .otherwise("different")
    )


def check_layout(files: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Report each file's schema drift from the layout, and its short and long record counts."""
    lines = split_records("csv_text")
    parsed = files.select(
        "file_id",
        SOURCE_KEY,
        header_status(layout).alias("header_status"),
        coalesce(_header(), array()).alias("header"),
        transform(lines, lambda line: size(split_fields(line))).alias("widths"),
    )
    header_width = size("header")
    is_missing = {name: ~array_contains("header", name) for name in layout.columns}
    unknown_cols = F.filter("header", lambda name: ~name.isin(*layout.columns))
    return parsed.select(
        "file_id",
        SOURCE_KEY,
        "header_status",
        join_matching_names(is_missing).alias("missing_columns"),
        size(unknown_cols).alias("unknown_columns"),
        greatest(size("widths") - 1, lit(0)).cast("bigint").alias("records"),
        size(F.filter("widths", lambda width: width < header_width))
        .cast("bigint")
        .alias("short_records"),
        size(F.filter("widths", lambda width: width > header_width))
        .cast("bigint")
        .alias("long_records"),
    )


def content_digests(files: DataFrame) -> DataFrame:
    """Hash each file's fields to a SHA-256 ``digest``, ignoring line endings and optional quotes."""
    content = to_json(transform(split_records("csv_text"), split_fields))
    return files.select(
        SOURCE_KEY, *ARRIVAL_ORDER, unhex(sha2(content, 256)).alias("digest")
    )


def mark_unchanged(digests: DataFrame) -> DataFrame:
    """Label each file ``first``, ``changed`` or ``unchanged`` against its source's previous file.

    ``since_file_id`` is the first file in the run of consecutive identical digests.
    """
    previous = RunningAggregate(F.max, struct(*ARRIVAL_ORDER, "digest"))
    with_previous = with_running_aggregates(
        digests, [SOURCE_KEY], ARRIVAL_ORDER, previous=previous
    )
    status = (
        when(col("previous").isNull(), "first")
        .when(col("previous.digest") == col("digest"), "unchanged")
        .otherwise("changed")
    )
    with_status = with_previous.select(
        SOURCE_KEY, *ARRIVAL_ORDER, status.alias("status")
    )
    is_run_start = col("status") != "unchanged"
    run_start = RunningAggregate(F.max, when(is_run_start, struct(*ARRIVAL_ORDER)))
    runs = with_running_aggregates(
        with_status, [SOURCE_KEY], ARRIVAL_ORDER, digests, run_start=run_start
    )
    since_file_id = when(is_run_start, col("file_id")).otherwise(
        col("run_start.file_id")
    )
    return runs.select(
        "file_id", SOURCE_KEY, "status", since_file_id.alias("since_file_id")
    )


def assign_new_versions(overwrites: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``overwrites`` that change their source's ``digest``, with a new ``version_no``.

    ``current`` holds each source's latest overwrite so far and its version number.
    """
    combined = overwrites.unionByName(current, allowMissingColumns=True)
    changed = filter_changed_rows(combined, [SOURCE_KEY], ARRIVAL_ORDER, "digest")
    prior_versions = RunningAggregate(F.sum, coalesce("version_no", lit(1)))
    with_counts = with_running_aggregates(
        changed, [SOURCE_KEY], ARRIVAL_ORDER, combined, earlier=prior_versions
    )
    version_no = (coalesce("earlier", lit(0)) + 1).cast("int").alias("version_no")
    return with_counts.filter(isnull("version_no")).select(
        *overwrites.columns, version_no
    )

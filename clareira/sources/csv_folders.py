"""Read CSV folders: a landing folder of published tables, or the part files of one large table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    convert_timezone,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_substr,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from clareira.layout import SOURCE_KEY
from clareira.sources.csv_splits import scan_lines, split_records

SOURCE_SETTING = "spark.clareira.landing.source"

_CSV_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
_NUM_FILE_BUCKETS = 2**16


def _file_source_id(spark: SparkSession) -> Column:
    """Return the configured source ID, or parse it from ``<source>.csv`` or ``<source>_<any>.csv``."""
    file_name = col("_metadata.file_name")
    parsed_id = regexp_substr(file_name, lit(r"(?i)\A-?[0-9]+(?=_|\.csv\z)")).try_cast(
        "bigint"
    )
    configured_id = lit(spark.conf.get(SOURCE_SETTING, None)).cast("bigint")
    return when(lower(file_name).endswith(".csv"), coalesce(configured_id, parsed_id))


def _file_identity_columns(spark: SparkSession) -> list[Column]:
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return [
        xxhash64(path, modified_at).alias("file_id"),
        _file_source_id(spark).alias(SOURCE_KEY),
        convert_timezone(None, lit("UTC"), modified_at).alias("landed_at"),
    ]


def _as_csv_files(files_df: DataFrame, *extra_columns: Column) -> DataFrame:
    spark = files_df.sparkSession
    csv_text = col("value").alias("csv_text")
    return files_df.filter(_file_source_id(spark).isNotNull()).select(
        *_file_identity_columns(spark), csv_text, *extra_columns
    )


def read_landing_folder(
    spark: SparkSession, path: str, *extra_columns: Column, max_bytes: int | None = None
) -> DataFrame:
    """Read the CSV files under ``path``, one row per file, with the ``csv_files`` dataset's schema.

    If ``spark.clareira.landing.source`` is set, all files belong to that source. Otherwise the
    source ID is parsed from the file name, as in ``7.csv`` or ``7_monday.csv``, and other files are
    skipped; :func:`find_unidentified_files` lists them. ``extra_columns`` may reference Spark's
    ``_metadata``. Files larger than ``max_bytes`` are left to :func:`read_large_file_records`.
    """
    files_df = spark.read.text(path, wholetext=True, **_CSV_FILE_OPTIONS)
    if max_bytes is not None:
        files_df = files_df.filter(col("_metadata.file_size") <= max_bytes)
    return _as_csv_files(files_df, *extra_columns)


def read_large_file_records(
    spark: SparkSession,
    path: str,
    split_bytes: int,
    parse_header: Callable[[Column], Column] | None,
) -> DataFrame | None:
    """Apply :func:`split_records` to landed files over ``split_bytes``; return None if none exist."""
    is_large = (col("_metadata.file_size") > split_bytes) & _file_source_id(
        spark
    ).isNotNull()
    scan_df = scan_lines(spark, path, **_CSV_FILE_OPTIONS).filter(is_large)
    if scan_df.isEmpty():
        return None
    return split_records(
        scan_df, _file_identity_columns(spark), parse_header, split_bytes
    )


def stream_landing_folder(
    spark: SparkSession, path: str, *extra_columns: Column, **options: str
) -> DataFrame:
    """Streaming version of :func:`read_landing_folder` that processes each new file name once."""
    reader = spark.readStream.options(**options)
    return _as_csv_files(
        reader.text(path, wholetext=True, **_CSV_FILE_OPTIONS), *extra_columns
    )


def list_landing_folder(
    spark: SparkSession, path: str, *extra_columns: Column
) -> DataFrame:
    """Return the rows of :func:`read_landing_folder` without ``csv_text``. No file is opened."""
    files_df = spark.read.format("binaryFile").load(path, **_CSV_FILE_OPTIONS)
    return files_df.filter(_file_source_id(spark).isNotNull()).select(
        *_file_identity_columns(spark), *extra_columns
    )


def filter_listed_files(files_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Filter a landing folder's ``files_df`` to the files in ``listed_df``, pruning most others.

    Files are assigned to a fixed number of buckets by ID. The buckets of the listed files are
    inlined as a literal predicate, which lets Spark skip files without opening them.
    """
    bucket_expr = f"pmod(file_id, {_NUM_FILE_BUCKETS})"
    bucket_ids = listed_df.agg(collect_set(expr(bucket_expr))).first()[0]
    candidates_df = files_df.filter(
        f"{bucket_expr} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
    )
    return candidates_df.join(listed_df, "file_id", "left_semi")


def find_unidentified_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of each file in a landing folder that is not a CSV or has no source ID."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.filter(_file_source_id(spark).isNull()).select("path")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Scan CSV files too large to load as a single value, adding ``file_path`` and ``place``.

    Fields are mapped to ``schema`` by position; without a schema, they are strings named by the
    header. ``place`` is a sort key that preserves record order within each file. Disable
    ``multi_line`` when no field contains a line break, so that files are read in parallel splits.
    """
    records_df = spark.read.csv(
        path, schema, header=True, escape='"', multiLine=multi_line
    )
    position = struct(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("record"),
    )
    return records_df.withColumns(
        {"file_path": col("_metadata.file_path"), "place": position}
    )

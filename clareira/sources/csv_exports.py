"""Write a table of any size as a folder of CSV part files, optionally in global sort order.

The CSV dialect matches the scraper's: UTF-8, CRLF line endings, minimal quoting, and empty fields
for nulls. Spark's CSV writer would rewrite line breaks inside fields, so records are rendered with
column expressions and written as text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, rpad, split_part, when
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from clareira.execution import partition_count_for_rows
from clareira.functions.csv_text import LINE_END, render_header, render_record
from clareira.operators.keyed import skew_safe_join
from clareira.operators.ordered import row_index_in_partition
from clareira.sources import folders
from clareira.sources.csv_splits import scan_lines, split_records

_SUCCESS_MARKER = "_SUCCESS"


def _cast_to_string(field: StructField) -> Column:
    """Cast a column to string, padding timestamps to six decimals so they sort lexicographically."""
    text = col("`" + field.name.replace("`", "``") + "`").cast("string")
    if not isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return text
    whole_seconds, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
    return concat(whole_seconds, lit("."), rpad(fraction, 6, "0"))


def write_csv(
    df: DataFrame, path: str, order_by: Sequence[str] = (), parts: int | None = None
) -> None:
    """Write ``df`` to the new folder ``path`` as CSV part files, each with a header.

    With ``order_by``, reading the files in name order yields the rows in ascending order of those
    columns. Rows are range-partitioned on sampled boundaries into about ``parts`` files, so a
    skewed value in the first column can span several. Each partition is sorted by one task; by
    default the number of partitions scales with the row count. An empty table produces a single
    header-only file.
    """
    spark = df.sparkSession
    sort_keys = [f"key_{index}" for index in range(len(order_by))]
    if folders.exists(spark, path):
        raise FileExistsError(path)
    record = render_record([_cast_to_string(field) for field in df.schema])
    if len(df.columns) == 1:
        # Quote empty values, because a blank line would not be read as a record.
        record = when(record == "", '""').otherwise(record)
    records_df = df.select(*order_by, record).toDF(*sort_keys, "record")
    # Prepend an all-null placeholder row, never written, so the first file always gets a header.
    records_df = (
        spark.range(1, numPartitions=1).drop("id").unionByName(records_df, True)
    )
    if order_by:
        records_df = records_df.repartitionByRange(
            parts or partition_count_for_rows(spark, df.count()), *sort_keys
        )
        records_df = records_df.sortWithinPartitions(*sort_keys)
    header = when(
        row_index_in_partition() == 0, render_header(df.columns).removesuffix(LINE_END)
    )
    lines_df = records_df.select(concat_ws(LINE_END, header, "record").alias("text"))
    with folders.temporary_folder(spark, path) as staging_dir:
        writer = (
            lines_df.filter("text != ''")
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
        )
        writer.text(staging_dir, compression="none", lineSep=LINE_END)
        # Spark's file names end in ".txt" and no longer sort numerically beyond 100,000 files.
        file_names = [
            segments[-1]
            for segments in folders.glob_paths(spark, staging_dir, "part-*")
        ]
        for part_no, name in enumerate(
            sorted(file_names, key=lambda name: int(name.split("-")[1]))
        ):
            folders.rename(
                spark, f"{staging_dir}/{name}", f"{path}/part-{part_no:08d}.csv"
            )
    folders.create_marker_file(spark, f"{path}/{_SUCCESS_MARKER}")


def export_csv(
    df: DataFrame, folder: str, order_by: Sequence[str] = (), parts: int | None = None
) -> str:
    """Write a new version of the export in ``folder`` and return its path.

    Each version goes to its own ``export-<number>`` subfolder and becomes current only once it is
    complete. It therefore never contains stale part files, and a failed run leaves the previous
    export intact.
    """
    existing_exports = folders.glob_paths(df.sparkSession, folder, "export-[0-9]*")
    version = (
        max(
            (int(segments[-1].partition("-")[2]) for segments in existing_exports),
            default=0,
        )
        + 1
    )
    write_csv(df, path := f"{folder}/export-{version:08d}", order_by, parts)
    return path


def latest_export_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete export in ``folder``, or None if there is none."""
    success_markers = folders.glob_paths(
        spark, folder, f"export-[0-9]*/{_SUCCESS_MARKER}"
    )
    return max(("/".join(segments[:-1]) for segments in success_markers), default=None)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record_text`` from the part files in ``path``, with a global ``record_no``."""
    scan_df = scan_lines(spark, folders.as_glob(path))
    records_df = split_records(scan_df, [col("_metadata.file_name").alias("part")])
    part_sizes_df = records_df.groupBy("part").agg(F.max("last_row_no").alias("size"))
    # This unpartitioned window processes only one row per part file.
    part_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    joined_df = skew_safe_join(
        records_df, part_sizes_df.select("part", part_offset.alias("before")), ["part"]
    )
    record_no = col("before") + col("row_no")
    return joined_df.select(
        record_no.alias("record_no"), col("record").alias("record_text")
    )

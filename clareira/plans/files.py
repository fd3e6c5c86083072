"""Jobs that read, validate and write CSV files, and copy the staging table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clareira.execution import (
    materialize,
    repartition_small_scan,
    default_partition_count,
    partition_count_for_rows,
)
from clareira.functions.csv_text import first_record, split_fields
from clareira.layout import AMAZON, SNAPSHOT_KEY, SOURCE_KEY, STAGED_ROW_KEY
from clareira.operators import csv_files
from clareira.operators.reshape import name_cells
from clareira.operators.snapshots import (
    deduplicate_rows,
    latest_snapshots,
    latest_scrape_times,
)
from clareira.sources.csv_exports import export_csv, read_parts
from clareira.sources.csv_folders import read_large_file_records
from clareira.sources.datasets import (
    LANDING_FOLDER,
    has_landing_folder,
    read_dataset,
    read_landed,
)
from clareira.sources.source_files import read_source_files, write_source_files
from clareira.sources.staging import StagingSource, StagingFiles
from clareira.workspace import OutputTarget, Workspace

SPLIT_BYTES = 32 * 2**20


def read_landed_records(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    of_header: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return the ``fields``, file and row number of each record landed in a data ``folder``.

    Files larger than ``split_bytes`` are split across tasks, which does not affect the result. If
    given, ``of_header`` is applied to each file's first record to produce a ``header`` column.
    """
    files = repartition_small_scan(read_landed(spark, folder, split_bytes))
    if of_header:
        files = files.withColumn("header", of_header(first_record("csv_text")))
    small_df = csv_files.records(files)
    if not has_landing_folder(spark, folder):
        return small_df
    large_df = read_large_file_records(
        spark, f"{folder}/{LANDING_FOLDER}", split_bytes, of_header
    )
    parsed_columns = {
        "row_no": col("row_no").cast("int"),
        "is_footer": col("row_no") == col("last_row_no"),
        "fields": split_fields("record"),
    }
    return (
        small_df
        if large_df is None
        else small_df.union(
            large_df.withColumns(parsed_columns).select(*small_df.columns)
        )
    )


def read_csv_fixed(
    spark: SparkSession, data_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all landed files, mapping fields to the fixed all-string schema by position."""
    records = read_landed_records(spark, data_dir, split_bytes).drop("landed_at")
    return name_cells(records, AMAZON.columns, "fields")


def read_csv_by_header(
    spark: SparkSession, data_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all landed files, mapping fields to the table's columns using each file's header."""
    records = read_landed_records(spark, data_dir, split_bytes, csv_files.column_places)
    return csv_files.bind_by_header(records.drop("landed_at"))


def check_csv_files(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Validate files against the layout and quarantine those a positional load would misread."""
    workspace = Workspace.of(spark, out)
    files = workspace.landed_files(data_dir)
    checked_files = files.withColumn("header_status", csv_files.header_status())
    workspace.save(
        checked_files.filter(col("header_status") != "ok"), "files_set_aside"
    )
    return csv_files.check_layout(repartition_small_scan(files))


def skip_unchanged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each landed file differs from its source's previous file and needs loading."""
    digests = materialize(
        csv_files.content_digests(repartition_small_scan(read_landed(spark, data_dir)))
    )
    return csv_files.mark_unchanged(digests)


def export_snapshot_csv(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Write each source's latest staged snapshot as one sorted CSV file and read the files back."""
    staged = read_dataset(spark, data_dir, "staged_rows")
    folder = Workspace.of(spark, out).path("exported_csv")
    rows = deduplicate_rows(latest_snapshots(staged))
    written_files = write_source_files(rows, folder, AMAZON.columns, "row_no")
    snapshot_files = (
        latest_scrape_times(staged)
        .join(written_files, SOURCE_KEY)
        .repartition(default_partition_count(spark))
    )
    return read_source_files(snapshot_files.select(*SNAPSHOT_KEY, "records"), folder)


def read_distinct_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the deduplicated staged rows and the number of partitions needed to sort them."""
    staged = read_dataset(spark, data_dir, "staged_rows")
    num_partitions = partition_count_for_rows(spark, staged.count())
    return (
        staged.repartition(num_partitions, *STAGED_ROW_KEY).distinct(),
        num_partitions,
    )


def export_ordered_csv(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    order: Sequence[str] = STAGED_ROW_KEY,
) -> DataFrame:
    """Export the whole staging table as globally sorted CSV part files and read them back.

    Rows are deduplicated. Records are returned exactly as written, numbered across all part files.
    """
    rows, num_partitions = read_distinct_staged(spark, data_dir)
    folder = Workspace.of(spark, out).path("staged_csv")
    return read_parts(spark, export_csv(rows, folder, order, num_partitions))


def copy_staging(staging: StagingSource, workspace: Workspace) -> DataFrame:
    """Copy the staging table into the workspace, raising an error if the row counts differ."""
    copied_df = workspace.save(staging.read(workspace.spark), "staging_copy")
    expected_count = staging.count(workspace.spark)
    copied_count = copied_df.count()
    if copied_count != expected_count:
        raise RuntimeError(
            f"the staging table has {expected_count} rows, but {copied_count} were copied"
        )
    return copied_df


def read_staging_table(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    staging: StagingSource | None = None,
) -> DataFrame:
    """Copy the staging table to cluster storage, using ``staged_rows`` if no database is given."""
    staging = staging or StagingFiles(f"{data_dir}/staged_rows.parquet")
    return copy_staging(staging, Workspace.of(spark, out))

"""Detect new and overwritten files in the landing folders.

Spark's file source tracks files by path only and never rereads them. Each run therefore scans the
folders first and copies every new file version into a journal, which the stream then reads. This
way a version is published even if its file is overwritten again while the job is stopped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    sha2,
    size,
    split,
    split_part,
    struct,
    when,
    xxhash64,
)

from clareira.execution import cached
from clareira.sources.csv_folders import (
    list_landing_folder,
    filter_listed_files,
    read_landing_folder,
    stream_landing_folder,
)
from clareira.sources.datasets import (
    ARRIVALS_FOLDER,
    LANDING_FOLDER,
    SCHEMAS,
    has_dataset,
    stream_dataset,
    stream_options,
)
from clareira.sources.folders import absolute_path, as_glob, glob_paths, is_folder
from clareira.sources.tables import AppendTable
from clareira.streaming.runner import drain, each_batch
from clareira.workspace import Workspace

JOURNAL_TABLE = "landed_versions"
TRUST_TIMES_SETTING = "spark.clareira.landing.trustFileTimes"

# ``name`` is the path relative to the landing folder. ``modified_at`` is null for scraped tables,
# and ``csv_text`` is null for a file that was rewritten with identical content.
_JOURNAL_SCHEMA = f"{SCHEMAS[LANDING_FOLDER]}, name string, digest string, modified_at timestamp_ntz, look_no int"


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    depth = sum(map(bool, absolute_path(spark, folder).split("/")))
    parts = array_remove(split("_metadata.file_path", "/"), "")
    return array_join(F.slice(parts, depth + 1, size(parts)), "/")


def _to_journal_entries(
    files_df: DataFrame, journal: AppendTable, modified_at: Column
) -> DataFrame:
    scan_cols = {"digest": sha2("csv_text", 256), "look_no": lit(journal.version + 1)}
    return files_df.withColumns({**scan_cols, "modified_at": modified_at})


def _record_scraped_tables(
    folder: str, journal: AppendTable, workspace: Workspace
) -> None:
    """Journal each scraped table as a version of its source's file, reading it only once."""
    spark = workspace.spark
    name_col = regexp_replace(
        _relative_file_path(spark, folder), r"_-?[0-9]+(?=\.csv\z)", ""
    ).alias("name")
    files_df = stream_landing_folder(spark, folder, name_col, **stream_options(spark))

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        journal.append(_to_journal_entries(batch_df, journal, lit(None)), batch_tag)

    drain(spark, each_batch(files_df, workspace.checkpoint("arrivals"), process_batch))


def _record_modified_files(folder: str, journal: AppendTable) -> None:
    """Journal files written since the last scan. Only changed content counts as a new version.

    Every file is read, because content can change without changing the size or modification time.
    If every write updates the modification time, set ``spark.clareira.landing.trustFileTimes``:
    files whose time is unchanged since the last scan are then listed but not read.
    """
    spark = journal.spark
    name_col = _relative_file_path(spark, folder).alias("name")
    files_df = read_landing_folder(spark, folder, name_col)
    file_scan_number = when(isnotnull("modified_at"), col("look_no"))
    previous_df = (
        journal.read()
        .groupBy("name")
        .agg(
            F.max(struct("look_no", "landed_at", "file_id", "digest")).alias("last"),
            max_by(struct("digest", "modified_at"), file_scan_number).alias("seen"),
        )
    )
    if spark.conf.get(TRUST_TIMES_SETTING, "false").lower() == "true":
        mtimes_df = previous_df.select(
            "name", col("seen.modified_at").alias("landed_at")
        )
        changed_mtime_df = list_landing_folder(spark, folder, name_col).join(
            mtimes_df, mtimes_df.columns, "left_anti"
        )
        files_df = filter_listed_files(files_df, changed_mtime_df)
    joined_df = _to_journal_entries(files_df, journal, col("landed_at")).join(
        previous_df, "name", "left"
    )
    # A new version must sort after the previous one, even if its modification time is earlier.
    landed_at = greatest(
        "landed_at", col("last.landed_at") + expr("INTERVAL 1 MICROSECOND")
    )
    version_cols = {
        "file_id": xxhash64("name", "digest", landed_at),
        "landed_at": landed_at,
        "csv_text": when(
            ~col("digest").eqNullSafe(col("last.digest")), col("csv_text")
        ),
    }
    modified_df = joined_df.filter(
        ~struct("digest", "modified_at").eqNullSafe(col("seen"))
    )
    with cached(modified_df.withColumns(version_cols), fill=False) as entries_df:
        if entries_df.count():
            journal.append(entries_df)


def _read_journal_stream(workspace: Workspace, in_one_batch: bool) -> DataFrame:
    """Stream the file versions in the journal.

    Uncommitted writes are skipped, because a later write contains their rows again.
    """
    spark = workspace.spark
    folder = workspace.table_folder(JOURNAL_TABLE)
    uncommitted_dirs = {path[-1] for path in glob_paths(spark, folder, "[0-9]*")}
    uncommitted_dirs -= {
        path[-2] for path in glob_paths(spark, folder, "[0-9]*/_SUCCESS")
    }
    write_dir = split_part("_metadata.file_path", lit("/"), lit(-2))
    reader = spark.readStream.options(**stream_options(spark, in_one_batch))
    entries_df = reader.schema(SCHEMAS[LANDING_FOLDER]).parquet(
        f"{as_glob(folder)}/[0-9]*"
    )
    return entries_df.filter(isnotnull("csv_text") & ~write_dir.isin(uncommitted_dirs))


def read_landing_stream(
    workspace: Workspace, data_dir: str, in_one_batch: bool = False
) -> DataFrame:
    """Stream each version of each landed file once, in the schema of the ``csv_files`` dataset.

    The stream includes that dataset's rows, the scraped tables, and any files added or overwritten
    in the ``csv_files`` folder. Zero-byte files are assumed to be still being written.
    """
    spark, (arrivals_dir, landing_dir) = workspace.spark, (
        f"{data_dir}/{n}" for n in (ARRIVALS_FOLDER, LANDING_FOLDER)
    )
    existing_dirs = [
        folder for folder in (arrivals_dir, landing_dir) if is_folder(spark, folder)
    ]
    if existing_dirs:
        workspace.list_unidentified_files(data_dir)
        journal = workspace.append_table(JOURNAL_TABLE, _JOURNAL_SCHEMA)
        if arrivals_dir in existing_dirs:
            _record_scraped_tables(arrivals_dir, journal, workspace)
        if landing_dir in existing_dirs:
            _record_modified_files(landing_dir, journal)
    elif not has_dataset(spark, data_dir, LANDING_FOLDER):
        raise FileNotFoundError(
            f"{data_dir} has neither {LANDING_FOLDER} nor {LANDING_FOLDER}.parquet"
        )
    versions_df = _read_journal_stream(workspace, in_one_batch)
    return stream_dataset(spark, data_dir, LANDING_FOLDER, in_one_batch).union(
        versions_df
    )

"""Read the input datasets stored as ``<name>.parquet`` in a job's data folder.

Landed files can also be raw CSV files in a ``csv_files`` folder; if the folder and the dataset both
exist, both are read. A ``topics`` folder that jobs have published to can serve as the message log.
"""

from pyspark.sql import DataFrame, SparkSession

from clareira.layout import AMAZON
from clareira.sources.csv_folders import read_landing_folder
from clareira.sources.folders import exists, glob_paths, is_folder

LANDING_FOLDER = "csv_files"
# The scraper also saves each new table here, so that none is overwritten before it is published.
ARRIVALS_FOLDER = "csv_arrivals"
TOPICS_FOLDER = "topics"

# By default, a file stream permanently ignores files over a week older than the newest it has seen.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}
_BATCH_BYTES_PER_CORE = 2**30

SCHEMAS = {
    "sites": "source_id bigint, url string, publisher string, theme string, title string",
    "page_fetches": (
        "fetch_id bigint, source_id bigint, url string, fetched_at timestamp_ntz, status int, "
        "redirect_url string, page_bytes binary, error_text string"
    ),
    "csv_files": "file_id bigint, source_id bigint, landed_at timestamp_ntz, csv_text string",
    "staged_rows": f"source_id bigint, scraped_at timestamp_ntz, row_no int, {AMAZON.ddl}",
    "stored_rows": f"source_id bigint, {AMAZON.ddl}",
    "topic_messages": (
        "msg_offset bigint, topic string, source_id bigint, sent_at timestamp_ntz, "
        "msg_key binary, msg_value binary"
    ),
    "purge_answers": "source_id bigint, answer string",
    "delete_requests": (
        "request_id bigint, source_id bigint, ano string, answer string, requested_at timestamp_ntz"
    ),
}


def has_landing_folder(spark: SparkSession, data_dir: str) -> bool:
    return is_folder(spark, f"{data_dir}/{LANDING_FOLDER}")


def _is_published(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check if the message log is in ``topics``. Raise on two logs, as their offsets would collide."""
    if name != "topic_messages" or not is_folder(spark, f"{data_dir}/{TOPICS_FOLDER}"):
        return False
    if (
        not has_dataset(spark, data_dir, name)
        or _read_parquet(spark, data_dir, name).isEmpty()
    ):
        return True
    if glob_paths(spark, f"{data_dir}/{TOPICS_FOLDER}", "*/*/first_offset=*"):
        raise ValueError(
            f"{data_dir} has two message logs, {name}.parquet and {TOPICS_FOLDER}"
        )
    return False


def has_dataset(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, f"{data_dir}/{name}.parquet")


def _read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_landed(
    spark: SparkSession, data_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the landed files in the Parquet dataset, plus landing folder files up to ``max_bytes``."""
    if not has_landing_folder(spark, data_dir):
        return _read_parquet(spark, data_dir, LANDING_FOLDER)
    files_df = read_landing_folder(
        spark, f"{data_dir}/{LANDING_FOLDER}", max_bytes=max_bytes
    )
    has_parquet = has_dataset(spark, data_dir, LANDING_FOLDER)
    return (
        files_df.union(_read_parquet(spark, data_dir, LANDING_FOLDER))
        if has_parquet
        else files_df
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == LANDING_FOLDER:
        return read_landed(spark, data_dir)
    if _is_published(spark, data_dir, name):
        reader = spark.read.schema(SCHEMAS[name])
        return reader.parquet(f"{data_dir}/{TOPICS_FOLDER}", recursiveFileLookup=True)
    return _read_parquet(spark, data_dir, name)


def stream_options(spark: SparkSession, single_batch: bool = False) -> dict[str, str]:
    """Return stream options that size micro-batches to the cluster, so a failure replays only one."""
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        ANY_FILE_AGE_OPTIONS
        if single_batch
        else {**ANY_FILE_AGE_OPTIONS, "maxBytesPerTrigger": str(max_batch_bytes)}
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, single_batch: bool = False
) -> DataFrame:
    """Stream a dataset's Parquet files, regardless of their age on arrival."""
    options = stream_options(spark, single_batch)
    reader = spark.readStream.schema(SCHEMAS[name])
    path = f"{data_dir}/{name}.parquet"
    if _is_published(spark, data_dir, name):
        return reader.options(**options).parquet(
            f"{data_dir}/{TOPICS_FOLDER}", recursiveFileLookup=True
        )
    if not is_folder(spark, path):
        # A file stream requires a folder or a glob; the braces turn a single file name into a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.options(**options).parquet(path)

"""Helpers for checkpointing, caching and partition sizing."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clareira.session import temporary_settings
from clareira.sources.folders import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.clareira.task.rows"

# A page or CSV file holds a whole table, so it counts as this many rows when sizing partitions.
TABLE_ROWS = 250

_DEFAULT_ROWS_PER_TASK = 500_000

# Lets AQE coalesce the small partitions of a cached result, each of which would become a file.
_CACHE_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Shuffle files can be deleted once a result is written, since nothing reads them again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Initial number of shuffle partitions, before AQE coalesces the small ones.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

Materializer = Callable[[DataFrame], DataFrame]


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. In local mode, create a temporary one if unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clareira-"))
    return spark.sparkContext.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clareira/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing ``rows`` to the checkpoint directory and reading them back.

    The result survives executor loss, and its size is known when joins are planned.
    """
    return _checkpoint_to_parquet(
        rows, new_checkpoint_path(rows.sparkSession, "scratch")
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a version of :func:`materialize` whose checkpoints are deleted on exit.

    Shuffle cleanup is enabled inside the block, so a multi-step job keeps only one step's shuffle
    files on disk at a time and leaves no intermediate data behind.
    """
    with (
        temporary_folder(
            spark, f"{get_checkpoint_dir(spark)}/clareira/steps"
        ) as temp_dir,
        temporary_settings(spark, _SHUFFLE_CLEANUP_CONF),
    ):
        yield lambda df: _checkpoint_to_parquet(df, f"{temp_dir}/{uuid.uuid4().hex}")


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist them on exit.

    The cache is populated eagerly so that Spark picks join strategies from the measured size; pass
    ``fill=False`` if the first action reads all rows anyway. Lineage is preserved, so lost
    partitions are recomputed.
    """
    with temporary_settings(rows.sparkSession, _CACHE_COALESCE_CONF):
        rows = rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(
    rows: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan of pages or files across all cores before expensive parsing.

    Spark divides a small input into about one split per core, but each Parquet row group is read
    by a single task. Such a scan may still decompress to gigabytes, so the partition count scales
    with the row count, which also keeps Python worker batches small. Larger inputs are returned
    unchanged to avoid a shuffle. If ``rows`` is streaming or expensive to count, also pass a plain
    batch scan of the same files as ``scan_df``.
    """
    spark = rows.sparkSession
    scan_df = rows if scan_df is None else scan_df
    num_cores = spark.sparkContext.defaultParallelism
    if scan_df.rdd.getNumPartitions() > 2 * num_cores:
        return rows
    return rows.repartition(
        max(num_cores, _required_partitions(spark, scan_df.count() * TABLE_ROWS))
    )


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a small but expensive stage that must not be coalesced."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the partition count for a stage that holds all its ``rows`` in memory, such as a sort.

    The count scales so that each task gets at most about ``spark.clareira.task.rows`` rows.
    """
    return max(default_partition_count(spark), _required_partitions(spark, rows))


@contextmanager
def shuffled_over(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Use ``tasks`` shuffle partitions for joins and aggregations, if the session has fewer.

    Repartitioning their inputs would not work: Spark pushes semi and anti joins below a
    repartition.
    """
    exceeds_default = tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    with temporary_settings(
        spark, {_INITIAL_PARTITIONS_KEY: str(tasks)} if exceeds_default else {}
    ):
        yield


def _required_partitions(spark: SparkSession, rows: int) -> int:
    return math.ceil(
        rows / int(spark.conf.get(ROWS_PER_TASK_KEY, None) or _DEFAULT_ROWS_PER_TASK)
    )

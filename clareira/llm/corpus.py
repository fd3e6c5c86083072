"""Corpus table readers, plus column expressions and join helpers shared across operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from clareira.execution import default_partition_count
from clareira.sources.folders import is_folder, size_in_bytes

_SMALL_FILE_BYTES = 64 * 2**20
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for compute-heavy work, repartitioning a single small file across all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = read_table(spark, data_dir, name)
    if is_folder(spark, path) or size_in_bytes(spark, path) > _SMALL_FILE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer's path, or set TOKENIZER_DIR to find {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Otherwise the optimizer may inline a column's expression into a lambda, where it would be
    re-evaluated for each array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(docs: DataFrame) -> Column:
    """Return a non-null hash key that distinguishes documents with the same id but different text."""
    return xxhash64(docs["doc_id"], docs["text"])


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffled hash join between narrow per-corpus results and the corpus texts.

    Such results grow with the corpus, so they are never broadcast. A hash join also avoids sorting.
    """
    return df.hint("shuffle_hash")


def with_salt(df: DataFrame, *salt_cols: str) -> DataFrame:
    """Add a ``salt`` column, hashed from ``salt_cols``, to spread a key's rows across all tasks."""
    return df.withColumn(
        "salt", pmod(xxhash64(*salt_cols), default_partition_count(df.sparkSession))
    )


def join_salted(
    df: DataFrame, groups: DataFrame, key: str, *salt_cols: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to ``groups`` (one row per ``key``), salting to handle skew.

    A group is replicated only for the salts present in its rows, so rare keys add no overhead.
    """
    salted = with_salt(df, *salt_cols)
    replicated = salted.select(key, "salt").distinct().join(groups, key)
    return salted.join(hint_shuffle_hash(replicated), [key, "salt"], how).drop("salt")


def join_salting_hot_keys(
    df: DataFrame, groups: DataFrame, key: str, *salt_cols: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`join_salted`, for materialized ``groups`` with a per-key row ``count`` column.

    Only keys exceeding an eighth of a task's rows are salted, and ``df`` is scanned just once.
    The hashes of these hot keys, at most eight per task, are collected to the driver.
    """
    n_salts = _SALTS_PER_TASK * default_partition_count(df.sparkSession)
    total_rows = groups.agg(F.sum("count")).first()[0] or 0
    hot_groups = groups.filter(col("count") > max(total_rows // n_salts, n_salts))
    is_hot = xxhash64(key).isin(hot_groups.agg(collect_set(xxhash64(key))).first()[0])
    salts_per_key = when(is_hot, n_salts).otherwise(1)
    salted = df.withColumn(
        "salt", pmod(xxhash64(*salt_cols), salts_per_key).cast("int")
    )
    replicated = groups.drop("count").withColumn(
        "salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast a materialized, fixed-width ``df`` of up to ``max_rows``; larger ones shuffle."""
    return broadcast(df) if df.count() <= max_rows else df

"""File and folder utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so writers and the catalog resolve the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str, *subfolders: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    for name in subfolders:
        fs.mkdirs(hadoop_path.suffix(f"/{name}"))


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, spark._jvm.org.apache.hadoop.fs.Path(new_path)):
        raise OSError(f"could not rename {path} to {new_path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder hidden from Spark's readers, and rename it to ``path`` on success."""
    with temporary_folder(spark, f"{path.rpartition('/')[0]}/_drafts") as staging_dir:
        yield staging_dir
        if exists(spark, path):
            raise FileExistsError(f"another writer has made {path} in the meantime")
        rename(spark, staging_dir, path)


def as_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the paths under ``folder`` that match a glob ``pattern``, each split into segments."""
    fs, glob_path = _get_fs_and_path(spark, f"{as_glob(folder)}/{pattern}")
    return [
        status.getPath().toString().split("/")
        for status in fs.globStatus(glob_path) or []
    ]

"""SparkSession creation and temporary configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the call site of each column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs and micro-batches reuse generated code. By default Spark caches only 100
    # classes and does not share them across isolated sessions, and each stream has its own session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Each sort and aggregation in each task starts by zeroing a memory page of up to 64 MB by default,
# which is larger than the entire input of most local jobs.
LOCAL_DEFAULTS = {"spark.buffer.pageSize": "2m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs; ``master`` defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("clareira")
    if master:
        builder = builder.master(master)
    local_defaults = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    return builder.config(
        map={**DEFAULTS, **local_defaults, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, skipping keys already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)

"""Job registry: discovers the available jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clareira.plans import (
    audits,
    daily,
    files,
    loading,
    messaging,
    scraping,
    series,
    snapshots,
    steps,
)
from clareira.streaming import monitoring, partitions, reports, store, topic, versions

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(scraping, files, messaging, loading, daily, audits, snapshots, series),
    *(topic, versions, partitions, store, reports, monitoring),
    steps,
)


def discover_jobs() -> dict[str, Job]:
    """Find all jobs: public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and _is_job(name, function)
    }


def _is_job(name: str, function) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and not name.startswith("_")
        and signature.return_annotation is DataFrame
    )

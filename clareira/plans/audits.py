"""Read-only audits of the keyed table."""

from pyspark.sql import DataFrame, SparkSession

from clareira.layout import AMAZON
from clareira.operators import store
from clareira.workspace import read_store


def find_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of stored rows with missing cells, and the affected columns."""
    invalid_df = store.invalid_rows(read_store(spark, data_dir))
    return invalid_df.select(*AMAZON.key, "missing_count", "missing_columns")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored column's missing, unparseable and distinct value counts and its range."""
    return store.column_profile(read_store(spark, data_dir))


def purge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how purging the invalid rows would change each state's all-time total."""
    return store.purge_impact(read_store(spark, data_dir))


def find_old_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of stale footer rows left by earlier loads, which can be deleted."""
    return store.find_stale_footers(read_store(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample up to five valid and five invalid rows per source for manual review."""
    return store.stratified_sample(read_store(spark, data_dir))

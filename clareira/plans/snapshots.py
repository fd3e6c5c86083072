"""Reports and data quality checks for the staged snapshots."""

from pyspark.sql import DataFrame, SparkSession

from clareira.execution import partition_count_for_rows
from clareira.layout import AMAZON, SNAPSHOT_KEY, STAGED_ROW_KEY
from clareira.operators import (
    history,
    quality,
    reports,
    reshape,
    rollups,
    snapshots,
    store,
)
from clareira.sources.datasets import read_dataset
from clareira.workspace import OutputTarget, Workspace


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_rows")


def period_report(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Report the published total per snapshot and period, flagging the minimum and maximum."""
    staged = _staged(spark, data_dir)
    totals = reports.total_by_period(snapshots.typed_body(staged), SNAPSHOT_KEY)
    report = reports.period_report(
        totals, SNAPSHOT_KEY, like=snapshots.to_typed_rows(staged)
    )
    return Workspace.of(spark, out).save(report, "period_report")


def variation_report(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Report the per-state and overall percentage changes published in each snapshot's footer."""
    report = reports.variation_report(
        snapshots.footer_rows(_staged(spark, data_dir)), SNAPSHOT_KEY
    )
    return Workspace.of(spark, out).save(report, "variation_report")


def state_report(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Report each state's all-time area per snapshot, labeled and in alphabetical order."""
    rows = snapshots.mark_footer_rows(snapshots.to_typed_rows(_staged(spark, data_dir)))
    return Workspace.of(spark, out).save(
        reports.state_report(rows, SNAPSHOT_KEY), "state_report"
    )


def clean_and_type(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Save the staged body rows with periods cleaned and measures cast to integers."""
    rows = snapshots.typed_body(_staged(spark, data_dir))
    return Workspace.of(spark, out).save(rows, "typed_rows")


def unpivot_states(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Save the staged rows in long format, partitioned by state to allow partition pruning."""
    staged = _staged(spark, data_dir)
    # Each task sorts its unpivoted rows by state on write, so size partitions by that row count.
    num_partitions = partition_count_for_rows(
        spark, staged.count() * len(AMAZON.states)
    )
    long_rows = reshape.unpivot_states(
        snapshots.mark_footer_rows(staged.repartition(num_partitions, *STAGED_ROW_KEY))
    )
    long_rows = long_rows.select(*STAGED_ROW_KEY, *AMAZON.record_fields, "is_footer")
    return Workspace.of(spark, out).save(
        long_rows, "long_rows", partition_by=[AMAZON.state_field]
    )


def drop_invalid_rows(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Keep the staged rows that are complete after cleaning and quarantine the rest."""
    workspace = Workspace.of(spark, out)
    complete_rows, incomplete_rows = store.split_incomplete(_staged(spark, data_dir))
    workspace.save(incomplete_rows.distinct(), "quarantined_rows")
    return workspace.save(complete_rows.distinct(), "valid_rows")


def check_snapshot_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's rows and check for a missing footer and empty or duplicate keys."""
    return quality.profile_snapshots(_staged(spark, data_dir))


def period_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose keys collide after cleaning. Reports sum them; the store keeps the last."""
    return quality.find_key_collisions(_staged(spark, data_dir))


def check_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published totals that differ from the sum of their state values."""
    return quality.find_total_mismatches(_staged(spark, data_dir))


def check_published_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each footer's percentages match the change between the last two periods."""
    return quality.check_variation(_staged(spark, data_dir))


def lossy_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, the cell values that digits-only cleaning preserves, loses or alters."""
    return quality.audit_cleaning(_staged(spark, data_dir))


def misread_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that digits-only cleaning parses incorrectly, with their intended values."""
    return quality.find_misread_cells(_staged(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values each source added, removed or revised between consecutive scrapes."""
    return history.find_revisions(_staged(spark, data_dir))


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much yearly values are revised at each age, to show when they stabilize."""
    return history.revisions_by_age(snapshot_revisions(spark, data_dir))


def row_history(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Save every version of each period's values with its validity interval (SCD Type 2)."""
    return Workspace.of(spark, out).save(
        history.build_version_history(_staged(spark, data_dir)), "row_history"
    )


def state_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state totals as of each month end, using the snapshots available at that time."""
    return history.state_totals_by_month(_staged(spark, data_dir))


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and the 99th percentile of the area per year and state."""
    return rollups.state_quantiles(snapshots.typed_body(_staged(spark, data_dir)))

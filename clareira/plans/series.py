"""Jobs that analyze the time series in the keyed table."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clareira.execution import materialize
from clareira.layout import AMAZON, SOURCE_KEY
from clareira.operators import mirrors, models, rollups, series
from clareira.sources.datasets import read_dataset
from clareira.workspace import OutputTarget, Workspace, read_store


def _read_yearly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.yearly_rows(read_store(spark, data_dir))


def state_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum and maximum of each series and the years in which they occurred."""
    return series.find_extremes(_read_yearly_rows(spark, data_dir))


def missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each source's yearly series."""
    return series.find_year_gaps(_read_yearly_rows(spark, data_dir))


def carried_forward_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive years with identical values, which may be copied rather than measured."""
    return series.find_carried_forward_runs(_read_yearly_rows(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year percentage change for each state and for the total."""
    return series.year_over_year(_read_yearly_rows(spark, data_dir))


def state_share_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of the yearly area and its rank among the states."""
    return series.share_and_rank(_read_yearly_rows(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative area and five-year moving average of each series."""
    return series.running_totals(_read_yearly_rows(spark, data_dir))


def longest_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest run of consecutive yearly decreases in each series."""
    return series.find_longest_declines(_read_yearly_rows(spark, data_dir))


def flag_outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each series, such as 10x errors or digits concatenated during cleaning."""
    return series.find_outliers(_read_yearly_rows(spark, data_dir))


def area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series to show where deforestation is rising or falling."""
    return series.fit_trends(_read_yearly_rows(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the year of a level shift in each series, for example after a policy change."""
    return series.level_shifts(_read_yearly_rows(spark, data_dir))


def theme_rollup(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Sum the area across sources by theme, year and state, with subtotals and a grand total."""
    summary = rollups.theme_rollup(
        _read_yearly_rows(spark, data_dir), read_dataset(spark, data_dir, "sites")
    )
    return Workspace.of(spark, out).save(summary, "theme_rollup")


def top_sources_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by published total for each theme and year."""
    return rollups.top_sources(
        _read_yearly_rows(spark, data_dir), read_dataset(spark, data_dir, "sites")
    )


def subannual_to_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly and daily tables by year for comparison with the yearly tables."""
    return rollups.subannual_to_yearly(read_store(spark, data_dir))


def _read_years_and_mirrors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = read_store(spark, data_dir).select(SOURCE_KEY).distinct()
    # These rows are read several times, so materialize them to parse the numeric strings only once.
    yearly_rows = materialize(_read_yearly_rows(spark, data_dir).drop(AMAZON.total))
    return yearly_rows, mirrors.find_mirror_groups(sources, yearly_rows)


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources that mirror each other, directly or transitively, to avoid double counting."""
    _, groups = _read_years_and_mirrors(spark, data_dir)
    return groups


def mirror_free_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly state totals across sources, before and after deduplicating mirrored rows."""
    return rollups.deduplicated_totals(*_read_years_and_mirrors(spark, data_dir))


def repair_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a row's single missing state value from its total, as an alternative to purging."""
    return series.impute_from_totals(_read_yearly_rows(spark, data_dir))


def forecast_next_total(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Train and save one model to forecast yearly totals; test it on each source's latest year."""
    examples = materialize(
        models.build_forecast_examples(_read_yearly_rows(spark, data_dir))
    )
    model_path = Workspace.of(spark, out).path("forecaster")
    models.train_forecaster(examples).write().overwrite().save(model_path)
    return models.forecast(PipelineModel.load(model_path), examples)


def impute_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing state values as an alternative to purging, and evaluate on held-out values."""
    return models.impute_cells(_read_yearly_rows(spark, data_dir))


def cluster_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources into five clusters by how their area is distributed across states."""
    return models.cluster_shares(
        materialize(models.state_shares(_read_yearly_rows(spark, data_dir)))
    )

"""Statistics of the yearly time series in the keyed table.

A year is a key of exactly four digits, so a source has at most 10,000 years regardless of its row
count. This bound makes it safe to partition windows by source. The windows run on wide rows, which
are shuffled once for all ten measures and unpivoted afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expm1,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    log1p,
    regr_r2,
    regr_slope,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
)

from clareira.functions.cells import (
    is_year,
    label_sign,
    join_matching_names,
    number,
    percent_change,
    safe_divide,
)
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.reshape import to_long

YEAR_KEY = (SOURCE_KEY, "year_no")


def yearly_rows(stored_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return the stored rows whose period is a year, with ``year_no`` and numeric measures."""
    return stored_df.filter(is_year(layout.period)).select(
        SOURCE_KEY,
        col(layout.period).try_cast("int").alias("year_no"),
        *[number(name).alias(name) for name in layout.measures],
    )


def year_window():
    return Window.partitionBy(SOURCE_KEY).orderBy("year_no")


def year_before(value: Column | str) -> Column:
    """Return ``value`` for the previous calendar year, or null if the source lacks that year."""
    is_consecutive = lag("year_no").over(year_window()) == col("year_no") - 1
    return when(is_consecutive, lag(value).over(year_window()))


def _unpivot_measures(
    yearly_df: DataFrame, layout: Layout, **window_funcs
) -> DataFrame:
    """Unpivot to one row per year and measure, with ``amount`` and a column per window function."""
    wide_df = yearly_df.withColumns(
        {
            f"{field}_{m}": func(m)
            for field, func in window_funcs.items()
            for m in layout.measures
        }
    )
    fields_by_measure = {
        m: {"amount": col(m), **{field: col(f"{field}_{m}") for field in window_funcs}}
        for m in layout.measures
    }
    return to_long(wide_df, YEAR_KEY, "measure", fields_by_measure)


def _non_null_amounts(yearly_df: DataFrame, layout: Layout) -> DataFrame:
    return _unpivot_measures(yearly_df, layout).filter(isnotnull("amount"))


def find_extremes(yearly_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return each series' minimum and maximum, with the earliest year and tie count of each."""
    source_window = Window.partitionBy(SOURCE_KEY)
    long_df = _unpivot_measures(
        yearly_df,
        layout,
        low=lambda m: F.min(m).over(source_window),
        high=lambda m: F.max(m).over(source_window),
    )
    is_min = col("amount") == col("low")
    is_max = col("amount") == col("high")
    return (
        long_df.filter(isnotnull("amount"))
        .groupBy(SOURCE_KEY, "measure")
        .agg(
            count("*").alias("years"),
            F.min("amount").alias("min_value"),
            F.max("amount").alias("max_value"),
            F.min(when(is_min, col("year_no"))).alias("min_year"),
            F.min(when(is_max, col("year_no"))).alias("max_year"),
            count_if(is_min).alias("min_ties"),
            count_if(is_max).alias("max_ties"),
        )
    )


def find_year_gaps(yearly_df: DataFrame) -> DataFrame:
    """Return each range of missing years between a source's first and last year."""
    ranges_df = yearly_df.select(
        SOURCE_KEY,
        (lag("year_no").over(year_window()) + 1).alias("first_missing"),
        (col("year_no") - 1).alias("last_missing"),
    )
    gap_length = col("last_missing") - col("first_missing") + 1
    return ranges_df.withColumn("gap_years", gap_length).filter(col("gap_years") > 0)


def find_carried_forward_runs(
    yearly_df: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Return each run of consecutive years with identical measures, ignoring all-null rows."""
    measures = struct(*layout.measures)
    is_repeat = (
        year_before(measures).eqNullSafe(measures)
        & coalesce(*layout.measures).isNotNull()
    )
    run_start_year = F.max(when(~col("repeats"), col("year_no"))).over(year_window())
    runs_df = yearly_df.withColumn("repeats", is_repeat).withColumn(
        "first_year", run_start_year
    )
    return (
        runs_df.filter("repeats")
        .groupBy(SOURCE_KEY, "first_year")
        .agg(
            F.max("year_no").alias("last_year"),
            (count("*") + 1).cast("int").alias("years"),
            F.max(layout.total).alias("total"),
        )
    )


def year_over_year(yearly_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Compute each value's percentage change from the previous calendar year."""
    long_df = _unpivot_measures(yearly_df, layout, previous_amount=year_before)
    changes_df = long_df.withColumn("pct", percent_change("amount", "previous_amount"))
    return changes_df.withColumn("direction", label_sign("pct"))


def share_and_rank(yearly_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Compute each state's share and rank among the states in its row, without a shuffle."""
    fields_by_state = {state: {"amount": col(state)} for state in layout.states}
    long_df = to_long(
        yearly_df, [*YEAR_KEY, *layout.states], layout.state_field, fields_by_state
    )
    row_sum = sum(coalesce(state, lit(0)).cast("bigint") for state in layout.states)
    greater_count = sum(
        when(col(s) > col("amount"), 1).otherwise(0) for s in layout.states
    )
    return long_df.filter(isnotnull("amount")).select(
        *YEAR_KEY,
        layout.state_field,
        "amount",
        safe_divide("amount", row_sum).alias("share"),
        (greater_count + 1).alias("state_rank"),
    )


def running_totals(
    yearly_df: DataFrame, window_years: int = 5, layout: Layout = AMAZON
) -> DataFrame:
    """Compute each series' cumulative sum and trailing mean over ``window_years`` calendar years."""
    cumulative_window = year_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_window = year_window().rangeBetween(1 - window_years, Window.currentRow)
    return _unpivot_measures(
        yearly_df,
        layout,
        cumulative=lambda m: F.sum(m).over(cumulative_window),
        moving_avg=lambda m: avg(m).over(trailing_window),
        years_in_window=lambda m: count(m).over(trailing_window).cast("int"),
    )


def find_longest_declines(yearly_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Return each series' longest run of yearly decreases; ties go to the most recent run."""
    decrease_flags = {f"fell_{m}": col(m) < year_before(m) for m in layout.measures}

    def get_run_start(measure: str) -> Column:
        start = struct(col("year_no").alias("year"), col(measure).alias("amount"))
        is_decrease = col(f"fell_{measure}")
        return last(when(is_decrease, None).otherwise(start), ignorenulls=True).over(
            year_window()
        )

    long_df = _unpivot_measures(
        yearly_df.withColumns(decrease_flags), layout, start=get_run_start
    )
    run = struct(
        (col("year_no") - col("start.year")).alias("decreases"),
        col("start.year").alias("from_year"),
        col("year_no").alias("to_year"),
        col("start.amount").alias("from_amount"),
        col("amount").alias("to_amount"),
    )
    declines_df = long_df.filter(col("year_no") > col("start.year"))
    longest_df = declines_df.groupBy(SOURCE_KEY, "measure").agg(F.max(run).alias("run"))
    return longest_df.select(SOURCE_KEY, "measure", "run.*")


def sorted_array_median(values: Column | str) -> Column:
    """Return the exact median of a sorted numeric array, or null if it is empty."""
    size = F.size(values)
    low, high = (get(values, ((size - offset) / 2).cast("int")) for offset in (1, 0))
    return (low.cast("double") + high) / 2


def find_outliers(
    yearly_df: DataFrame,
    min_years: int = 8,
    threshold: float = 10.0,
    layout: Layout = AMAZON,
) -> DataFrame:
    """Return values more than ``threshold`` median absolute deviations from their series' median."""

    def collect_points(measure: str) -> Column:
        point = struct(col(measure).alias("amount"), "year_no")
        return collect_list(when(isnotnull(measure), point)).alias(measure)

    def abs_deviation(amount: Column) -> Column:
        return F.abs(amount - col("median"))

    wide_df = (
        yearly_df.repartition(SOURCE_KEY)
        .groupBy(SOURCE_KEY)
        .agg(*map(collect_points, layout.measures))
    )
    series_df = (
        wide_df.unpivot(SOURCE_KEY, list(layout.measures), "measure", "points")
        .filter(F.size("points") >= min_years)
        .withColumn("sorted", sort_array("points.amount"))
        .withColumn("median", sorted_array_median("sorted"))
        .withColumn("gaps", sort_array(transform("sorted", abs_deviation)))
        .withColumn("mad", sorted_array_median("gaps"))
    )
    scale = greatest("mad", lit(1.0))
    outlier_points = F.filter(
        "points", lambda point: abs_deviation(point["amount"]) > threshold * scale
    )
    outliers_df = series_df.select(
        SOURCE_KEY, "measure", "median", "mad", inline(outlier_points)
    )
    score = (col("amount") - col("median")) / scale
    return outliers_df.select(
        *YEAR_KEY, "measure", "amount", "median", "mad", score.alias("score")
    )


def fit_trends(
    yearly_df: DataFrame, min_years: int = 3, layout: Layout = AMAZON
) -> DataFrame:
    """Fit a least-squares linear trend to each series over calendar years."""
    has_variance = F.min("amount") < F.max("amount")
    slope = when(has_variance, regr_slope("amount", "year_no")).otherwise(0.0)
    fitted_last = avg("amount") + slope * (F.max("year_no") - avg("year_no"))
    trends_df = (
        _non_null_amounts(yearly_df, layout)
        .groupBy(SOURCE_KEY, "measure")
        .agg(
            count("*").alias("years"),
            F.max("year_no").alias("last_year"),
            slope.alias("slope"),
            fitted_last.alias("fitted_last"),
            when(has_variance, regr_r2("amount", "year_no")).alias("r2"),
        )
    )
    return trends_df.filter(col("years") >= min_years)


def level_shifts(
    yearly_df: DataFrame, min_years: int = 3, layout: Layout = AMAZON
) -> DataFrame:
    """Find each non-constant series' best change point, with at least ``min_years`` on each side.

    Levels are averaged on a log scale because values vary multiplicatively. ``explained`` is the
    fraction of variance explained by the shift; ties go to the latest year.
    """
    amounts_df = _non_null_amounts(yearly_df.repartition(SOURCE_KEY), layout).filter(
        col("amount") >= 0
    )
    series_window = Window.partitionBy(SOURCE_KEY, "measure")
    log_amount = log1p("amount")
    preceding_window = series_window.orderBy("year_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits_df = amounts_df.withColumns(
        {
            "years_before": count("amount").over(preceding_window),
            "years_after": count("amount").over(series_window)
            - count("amount").over(preceding_window),
            "sum_before": F.sum(log_amount).over(preceding_window),
            "sum_after": F.sum(log_amount).over(series_window)
            - F.sum(log_amount).over(preceding_window),
            "variance": var_pop(log_amount).over(series_window),
        }
    )
    mean_before, mean_after = (
        col(f"sum_{side}") / col(f"years_{side}") for side in ("before", "after")
    )
    share_before = col("years_before") / (col("years_before") + col("years_after"))
    explained = (
        share_before
        * (1 - share_before)
        * (mean_after - mean_before) ** 2
        / col("variance")
    )
    level_shift = struct(
        F.round(explained, 9).alias("explained"),
        col("year_no").alias("shift_year"),
        expm1(mean_before).alias("level_before"),
        expm1(mean_after).alias("level_after"),
    )
    is_candidate = (least("years_before", "years_after") >= min_years) & (
        col("variance") > 0
    )
    best_df = (
        splits_df.filter(is_candidate)
        .groupBy(SOURCE_KEY, "measure")
        .agg(F.max(level_shift).alias("step"))
    )
    return best_df.select(SOURCE_KEY, "measure", "step.*")


def impute_from_totals(yearly_df: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """For rows missing exactly one state, impute it as the published total minus the other states.

    ``reliability`` is the fraction of the source's complete rows that sum exactly to their total.
    """
    null_flags = {state: isnull(state) for state in layout.states}
    known_sum = sum(coalesce(state, lit(0)).cast("bigint") for state in layout.states)
    residuals_df = yearly_df.select(
        *YEAR_KEY,
        join_matching_names(null_flags).alias(layout.state_field),
        (col(layout.total) - known_sum).alias("repaired"),
    )
    matches_total = when(col(layout.state_field) == "", col("repaired") == 0).cast(
        "int"
    )
    scored_df = residuals_df.withColumn(
        "reliability", avg(matches_total).over(Window.partitionBy(SOURCE_KEY))
    )
    return scored_df.filter(
        col(layout.state_field).isin(*layout.states) & (col("repaired") >= 0)
    )

"""Aggregations across sources and periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofyear,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    make_date,
    percentile_approx,
    row_number,
    struct,
    when,
)

from clareira.functions.cells import is_year, number
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.reports import count_rows
from clareira.operators.reshape import to_long
from clareira.operators.series import YEAR_KEY

_MONTH_OR_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\z"


def with_theme(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each source's ``url`` and ``theme``; a null or unmatched theme becomes ``unknown``."""
    joined = df.join(sites.select(SOURCE_KEY, "url", "theme"), SOURCE_KEY, "left")
    return joined.fillna({"theme": "unknown"})


def theme_rollup(
    yearly: DataFrame, sites: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Roll up state values by theme, year and state, with subtotals at each coarser level.

    A source has one theme and one row per year, so it appears at most once in any group. The
    distinct source count is therefore a plain count, which supports map-side partial aggregation.
    """
    state_sum = sum(coalesce(state, lit(0)).cast("bigint") for state in layout.states)
    state_count = sum(isnotnull(state).cast("bigint") for state in layout.states)
    enriched = with_theme(yearly, sites).withColumns(
        {"total": state_sum, "figures": state_count}
    )

    def make_entry(state, total, value_count):
        return struct(
            lit(state).cast("string").alias(layout.state_field),
            total.cast("bigint").alias("total"),
            value_count.cast("bigint").alias("figures"),
        )

    state_entries = [
        make_entry(state, col(state), isnotnull(state)) for state in layout.states
    ]
    subtotal_entry = make_entry(None, col("total"), col("figures"))
    by_year = enriched.select(
        "theme", "year_no", inline(array(*state_entries, subtotal_entry))
    )

    sum_exprs = [F.sum("total").alias("total"), F.sum("figures").alias("figures")]
    by_source = enriched.groupBy(SOURCE_KEY, "theme").agg(*sum_exprs)
    theme_levels = explode(array("theme", lit(None))).alias("theme")
    all_years = by_source.select(theme_levels, "total", "figures")

    group_cols = ["theme", "year_no", layout.state_field]
    partials = by_year.unionByName(all_years, allowMissingColumns=True).filter(
        col("figures") > 0
    )
    summary = partials.groupBy(*group_cols).agg(*sum_exprs, count("*").alias("sources"))
    depth = sum(isnotnull(name).cast("int") for name in group_cols)
    return summary.select(depth.alias("depth"), "*")


def deduplicated_totals(
    yearly: DataFrame, source_groups: DataFrame, layout: Layout = AMAZON
) -> DataFrame:
    """Sum state values per year across sources, with and without deduplicating within each group.

    ``source_groups`` maps every source to a ``group_id``.
    """
    joined = yearly.join(source_groups.select(SOURCE_KEY, "group_id"), SOURCE_KEY)
    row_counts = count_rows(joined, ["group_id", "year_no", *layout.states], "copies")
    wide = row_counts.groupBy("year_no").agg(
        *[
            F.sum(col(state) * col("copies")).alias(f"all_{state}")
            for state in layout.states
        ],
        *[F.sum(state).alias(state) for state in layout.states],
    )
    entries = {
        state: {"total": col(f"all_{state}"), "total_once": col(state)}
        for state in layout.states
    }
    return to_long(wide, ["year_no"], layout.state_field, entries).filter(
        isnotnull("total")
    )


def top_sources(
    yearly: DataFrame, sites: DataFrame, top_n: int = 10, layout: Layout = AMAZON
) -> DataFrame:
    """Return the ``top_n`` sources with the largest published total for each theme and year.

    Spark keeps only ``top_n`` rows per group in each task before the shuffle.
    """
    totals = yearly.select(*YEAR_KEY, col(layout.total).alias("total")).filter(
        isnotnull("total")
    )
    rank_window = Window.partitionBy("theme", "year_no").orderBy(
        desc("total"), SOURCE_KEY
    )
    ranked = with_theme(totals, sites).withColumn(
        "place", row_number().over(rank_window)
    )
    top = ranked.filter(col("place") <= top_n)
    return top.select("theme", "year_no", "place", SOURCE_KEY, "url", "total")


def subannual_to_yearly(stored: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Sum monthly and daily rows by source, grain and year, and flag complete years."""
    period = col(layout.period)
    period_date = when(period.rlike(_MONTH_OR_DAY_PATTERN), period.try_cast("date"))
    grain = when(length(period) == len("YYYY-MM"), "month").otherwise("day")
    yearly_totals = (
        stored.filter(period_date.isNotNull())
        .groupBy(SOURCE_KEY, grain.alias("grain"), F.year(period_date).alias("year_no"))
        .agg(
            count("*").alias("periods"),
            *[F.sum(number(m)).alias(m) for m in layout.measures],
        )
    )
    days_in_year = dayofyear(make_date("year_no", lit(12), lit(31)))
    is_complete = col("periods") == when(col("grain") == "month", 12).otherwise(
        days_in_year
    )
    return yearly_totals.select(
        SOURCE_KEY,
        "grain",
        "year_no",
        "periods",
        is_complete.alias("is_complete"),
        *layout.measures,
    )


def state_quantiles(
    body: DataFrame, accuracy: int = 1000, layout: Layout = AMAZON
) -> DataFrame:
    """Compute approximate quartiles and the 99th percentile of typed body rows by year and state.

    The relative rank error of each quantile is at most 1 / ``accuracy``.
    """
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    summary_exprs = [
        struct(
            count(state).alias("figures"),
            percentile_approx(state, list(percentiles.values()), accuracy).alias(
                "quantiles"
            ),
        ).alias(state)
        for state in layout.states
    ]
    year = col(layout.period).try_cast("int").alias("year_no")
    wide = body.filter(is_year(layout.period)).groupBy(year).agg(*summary_exprs)
    unpivoted = wide.unpivot(
        "year_no", list(layout.states), layout.state_field, "summary"
    )
    quantiles = [
        get("summary.quantiles", i).alias(name) for i, name in enumerate(percentiles)
    ]
    return unpivoted.filter(col("summary.figures") > 0).select(
        "year_no", layout.state_field, "summary.figures", *quantiles
    )

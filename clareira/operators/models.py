"""Models of the yearly series: forecasting, missing value imputation and source clustering.

Values vary multiplicatively and include order-of-magnitude errors, so forecasting and imputation
work in log space and use medians for robustness.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    log1p,
    median,
    sort_array,
    sqrt,
    when,
)

from clareira.execution import cached, default_partition_count
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.reshape import to_long
from clareira.operators.series import YEAR_KEY, year_window, sorted_array_median

_NUM_LAGS = 9
_LEVEL_LAGS = 5
_MAX_LOG_DEVIATION = 0.75
_FEATURE_COLUMNS = [f"swing_{lag}" for lag in range(1, _NUM_LAGS + 1)]


def _clipped_deviation(log_value: Column) -> Column:
    """Return a log value's deviation from the series level, clipped so no outlier can dominate."""
    return greatest(
        least(log_value - col("level"), lit(_MAX_LOG_DEVIATION)),
        lit(-_MAX_LOG_DEVIATION),
    )


def build_forecast_examples(years: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Build an example for each total with nine earlier totals, using only those as features.

    ``held_out`` marks each source's latest example.
    """
    totals = years.select(*YEAR_KEY, col(layout.total).alias("actual")).filter(
        col("actual") >= 0
    )
    lags = [F.lag("actual", lag).over(year_window()) for lag in range(1, _NUM_LAGS + 1)]
    lagged = totals.withColumns(
        {
            "earlier": array(*lags),
            "held_out": lead("year_no").over(year_window()).isNull(),
        }
    )
    lag_values = col("earlier")
    level = log1p(sorted_array_median(sort_array(F.slice(lag_values, 1, _LEVEL_LAGS))))
    return (
        lagged.filter(lag_values[_NUM_LAGS - 1].isNotNull())
        .withColumn("level", level)
        .select(
            *YEAR_KEY,
            "actual",
            lag_values[0].alias("baseline"),
            "held_out",
            "level",
            *[
                _clipped_deviation(log1p(lag_values[lag])).alias(name)
                for lag, name in enumerate(_FEATURE_COLUMNS)
            ],
        )
    )


def train_forecaster(examples: DataFrame) -> PipelineModel:
    """Fit one ridge autoregression over all sources in a single pass, excluding held-out rows."""
    training = examples.filter(~col("held_out")).select(
        *_FEATURE_COLUMNS, _clipped_deviation(log1p("actual")).alias("label")
    )
    # A weak prior, that half of the last deviation persists, keeps the fit defined on little data.
    lag = col("id")
    prior = examples.sparkSession.range(_NUM_LAGS + 1).select(
        *[
            when(lag == i, 0.1).otherwise(0.0).alias(name)
            for i, name in enumerate(_FEATURE_COLUMNS)
        ],
        when(lag == 0, 0.05).otherwise(0.0).alias("label"),
    )
    regression = LinearRegression(solver="normal", regParam=1e-3, fitIntercept=False)
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(training.unionByName(prior))


def forecast(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score the held-out examples. Rounding removes floating-point noise from summation order."""
    scored = model.transform(examples.filter("held_out"))
    predicted_total = greatest(expm1(col("level") + F.round("prediction", 6)), lit(0.0))
    return scored.select(
        *YEAR_KEY, "actual", "baseline", predicted_total.alias("forecast")
    )


def impute_cells(
    years: DataFrame, min_known: int = 5, layout: Layout = AMAZON
) -> DataFrame:
    """Impute ``missing`` state values, plus a tenth of the known ones, ``hidden`` for validation.

    Each value is modelled as a state level times a year effect within its source. Both effects
    are estimated by median polish of the known cells, using a single shuffle by source.
    """
    source_window = Window.partitionBy(SOURCE_KEY)
    states = list(layout.states)

    def classify_cell(index: int, state: str) -> Column:
        is_hidden = (col("year_no") + index) % 10 == 0
        return when(coalesce(col(state) < 0, lit(True)), "missing").when(
            is_hidden, "hidden"
        )

    def estimate_year_effect(state_level) -> Column:
        residuals = array(*[log1p(f"known_{s}") - state_level(s) for s in states])
        return coalesce(
            sorted_array_median(sort_array(array_compact(residuals))), lit(0.0)
        )

    wide = (
        years.withColumns(
            {f"kind_{s}": classify_cell(index, s) for index, s in enumerate(states)}
        )
        .withColumns({f"known_{s}": when(isnull(f"kind_{s}"), col(s)) for s in states})
        .withColumns(
            {f"count_{s}": count(f"known_{s}").over(source_window) for s in states}
            | {f"median_{s}": median(f"known_{s}").over(source_window) for s in states}
        )
        .withColumn("heaviness", estimate_year_effect(lambda s: log1p(f"median_{s}")))
        .withColumns(
            {
                f"level_{s}": median(log1p(f"known_{s}") - col("heaviness")).over(
                    source_window
                )
                for s in states
            }
        )
    )
    columns_by_state = {
        s: {"amount": col(s)}
        | {field: col(f"{field}_{s}") for field in ("kind", "count", "median", "level")}
        for s in states
    }
    cells = to_long(
        wide, [*YEAR_KEY, "heaviness"], layout.state_field, columns_by_state
    )
    estimate = greatest(expm1(col("level") + col("heaviness")), lit(0.0))
    return cells.filter(isnotnull("kind") & (col("count") >= min_known)).select(
        *YEAR_KEY,
        layout.state_field,
        "kind",
        when(col("kind") == "hidden", col("amount")).alias("actual"),
        col("median").alias("baseline"),
        estimate.alias("estimate"),
    )


def state_shares(years: DataFrame, layout: Layout = AMAZON) -> DataFrame:
    """Compute each state's share of a source's positive values, as the array ``shares``."""
    positive_sums = [
        F.sum(greatest(state, lit(0))).alias(state) for state in layout.states
    ]
    state_totals = years.groupBy(SOURCE_KEY).agg(*positive_sums)
    total = sum(col(state) for state in layout.states)
    shares = array(*[col(state) / total for state in layout.states])
    return state_totals.filter(total > 0).select(SOURCE_KEY, shares.alias("shares"))


def cluster_shares(
    shares: DataFrame, num_clusters: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each source's cluster and distance to its centroid, from the best k-means restart."""
    points = shares.withColumn("features", array_to_vector("shares"))
    # Initialization depends on partitioning and row order, so make both deterministic by source ID.
    num_partitions = default_partition_count(shares.sparkSession)
    with cached(
        points.repartition(num_partitions, SOURCE_KEY).sortWithinPartitions(SOURCE_KEY)
    ) as training:
        if training.isEmpty():
            return shares.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
        models = [
            KMeans(
                k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_id"
            ).fit(training)
            for seed in range(num_restarts)
        ]
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
    assigned = best_model.transform(points).drop("features")
    num_features = len(best_model.clusterCenters()[0])
    centroid = array(*[avg(col("shares")[i]) for i in range(num_features)])
    centroids = assigned.groupBy("cluster_id").agg(centroid.alias("mean"))
    distance = sqrt(
        sum((col("shares")[i] - col("mean")[i]) ** 2 for i in range(num_features))
    )
    # Safe to broadcast: there is only one centroid per cluster.
    with_centroids = assigned.join(broadcast(centroids), "cluster_id")
    return with_centroids.select(
        SOURCE_KEY, "shares", "cluster_id", distance.alias("distance")
    )

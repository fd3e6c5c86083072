"""Source health metrics derived from the HTTP fetch log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    row_number,
    struct,
    when,
)

from clareira.execution import materialize
from clareira.functions.cells import is_year, safe_divide
from clareira.functions.times import DAY, MINUTE, truncate_to_day, interval_seconds
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.keyed import skew_safe_join, latest_by_key
from clareira.operators.ordered import RunningAggregate, with_running_aggregates
from clareira.operators.pages import FETCH_ORDER
from clareira.sources.web import MAX_REDIRECTS, REDIRECT_STATUSES

ALERT_FAILURE_THRESHOLD = 4


def is_redirect() -> Column:
    return coalesce(col("status").isin(*REDIRECT_STATUSES), lit(False))


def is_success() -> Column:
    return col("status").eqNullSafe(200)


def daily_health(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate fetch outcomes and volume per publisher and day.

    Sources missing from ``sites`` have a null publisher.
    """
    metrics = {
        "fetches": count("*"),
        "ok": count_if(is_success()),
        "redirects": count_if(is_redirect()),
        "no_response": count_if(isnull("status")),
        "http_errors": count_if(isnotnull("status") & ~is_success() & ~is_redirect()),
        "body_bytes": F.sum(coalesce(octet_length("page_bytes"), lit(0))),
    }
    # Pre-aggregate to one row per source and day, so a plain count gives the distinct sources.
    per_source = fetches.groupBy(
        SOURCE_KEY, truncate_to_day("fetched_at").alias("fetch_day")
    ).agg(*[metric.alias(name) for name, metric in metrics.items()])
    fetches_sum, *other_sums = [F.sum(name).alias(name) for name in metrics]
    return (
        per_source.join(sites.select(SOURCE_KEY, "publisher"), SOURCE_KEY, "left")
        .groupBy("publisher", "fetch_day")
        .agg(fetches_sum, count("*").alias("sources"), *other_sums)
        .withColumn("ok_share", safe_divide("ok", col("fetches") - col("redirects")))
    )


def freshness(
    sites: DataFrame,
    fetches: DataFrame,
    files: DataFrame,
    messages: DataFrame,
    stored: DataFrame,
    layout: Layout = AMAZON,
) -> DataFrame:
    """Report the latest successful fetch, file, message and stored year of each listed source."""
    yearly_rows = stored.filter(is_year(layout.period))
    indicators = {
        "last_ok_fetch": (fetches.filter(is_success()), col("fetched_at")),
        "last_file": (files, col("landed_at")),
        "last_message": (messages, col("sent_at")),
        "last_stored_year": (yearly_rows, col(layout.period).cast("int")),
    }
    report = sites.select(SOURCE_KEY)
    for name, (df, value) in indicators.items():
        report = report.join(
            df.groupBy(SOURCE_KEY).agg(F.max(value).alias(name)), SOURCE_KEY, "left"
        )
    stale_cutoff = fetches.agg(F.max("fetched_at") - interval_seconds(DAY)).scalar()
    is_published = coalesce(col("last_message") >= col("last_file"), lit(False))
    return report.withColumns(
        {
            "is_stale": coalesce(col("last_ok_fetch") < stale_cutoff, lit(True)),
            "publish_pending": isnotnull("last_file") & ~is_published,
        }
    )


def outages(fetches: DataFrame) -> DataFrame:
    """Find the failure streaks in which a fetch and its three retries all failed.

    ``fetches`` must not contain redirects.
    """
    sort_key = struct(*FETCH_ORDER)
    next_success = RunningAggregate(F.min, when(is_success(), sort_key), "after")
    with_recovery = with_running_aggregates(
        fetches, [SOURCE_KEY], FETCH_ORDER, recovery=next_success
    )
    # A streak is identified by the success that ends it, which is null for an ongoing streak.
    failures = with_recovery.filter(~is_success())
    streaks = failures.groupBy(SOURCE_KEY, "recovery").agg(
        F.min(sort_key).alias("first"),
        count("*").alias("failures"),
        max_by("status", sort_key).alias("last_status"),
    )
    # Spark limits each task to the first few rows per streak before this window's shuffle.
    failure_no = row_number().over(
        Window.partitionBy(SOURCE_KEY, "recovery").orderBy(*FETCH_ORDER)
    )
    alerts = failures.withColumn("nth", failure_no).filter(
        col("nth") == ALERT_FAILURE_THRESHOLD
    )
    run = streaks.alias("run")
    alert = alerts.alias("alert")
    join_condition = expr(
        f"run.{SOURCE_KEY} = alert.{SOURCE_KEY} AND run.recovery <=> alert.recovery"
    )
    return run.join(alert, join_condition).select(
        f"run.{SOURCE_KEY}",
        col("first.fetch_id").alias("first_fetch_id"),
        col("first.fetched_at").alias("started_at"),
        col("alert.fetched_at").alias("alert_at"),
        "failures",
        "last_status",
        col("run.recovery.fetched_at").alias("recovered_at"),
    )


def retry_outcomes(
    fetches: DataFrame, max_delay_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count, per failure status, the timely retries of the same URL and how many succeeded."""
    attempts = fetches.filter(~is_redirect()).select(
        SOURCE_KEY, "url", *FETCH_ORDER, "status"
    )
    next_attempt = RunningAggregate(F.min, struct(*FETCH_ORDER, "status"), "after")
    with_retry = with_running_aggregates(
        attempts, [SOURCE_KEY, "url"], FETCH_ORDER, retry=next_attempt
    )
    is_timely = col("retry.fetched_at") <= col("fetched_at") + interval_seconds(
        max_delay_seconds
    )
    counts = (
        with_retry.filter(~is_success())
        .groupBy("status")
        .agg(
            count("*").alias("failures"),
            count_if(is_timely).alias("retried"),
            count_if(is_timely & (col("retry.status") == 200)).alias("rescued"),
        )
    )
    return counts.withColumn("rescue_share", safe_divide("rescued", "retried"))


def resolve_redirects(
    sites: DataFrame, fetches: DataFrame, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Resolve each site's redirect chain using the latest recorded response for every URL.

    Uses pointer jumping: each iteration self-joins the redirect edges, doubling the hops they
    span. Five iterations cover thirty hops, and cycles need no special handling.
    """
    columns = ["url", *FETCH_ORDER, "status", "redirect_url"]
    responses = materialize(
        latest_by_key(fetches.select(*columns), ["url"], FETCH_ORDER)
    )
    redirects = responses.filter(is_redirect() & isnotnull("redirect_url"))
    edges = redirects.select(
        "url", col("redirect_url").alias("target"), lit(1).alias("hops")
    )
    for _ in range(max_hops.bit_length()):
        edges = materialize(_follow_redirects(edges, edges))
    start_urls = sites.select(
        SOURCE_KEY, col("url").alias("target"), lit(0).alias("hops")
    )
    statuses = responses.select(
        col("url").alias("target"), "status", lit(True).alias("fetched")
    )
    final_urls = skew_safe_join(
        _follow_redirects(start_urls, edges), statuses, ["target"], "left"
    )
    within_limit = col("hops") <= max_hops
    outcome = (
        when(~within_limit, "too_many")
        .when(col("fetched"), "resolved")
        .otherwise("unfetched")
    )
    return final_urls.select(
        SOURCE_KEY,
        outcome.alias("outcome"),
        when(within_limit, col("target")).alias("final_url"),
        when(within_limit, col("hops")).alias("hops"),
        when(within_limit, col("status")).alias("final_status"),
    )


def _follow_redirects(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each path's ``target`` along its outgoing redirect edge, if it has one."""
    next_edges = edges.select(
        col("url").alias("target"),
        col("target").alias("next"),
        col("hops").alias("more"),
    )
    total_hops = col("hops") + coalesce("more", lit(0))
    advanced = skew_safe_join(paths, next_edges, ["target"], "left").withColumns(
        {"target": coalesce("next", "target"), "hops": total_hops}
    )
    return advanced.select(*paths.columns)

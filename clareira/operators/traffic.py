"""Topic traffic metrics: message volume and latency by source and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from clareira.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    truncate_to_day,
    floor_time,
    micros_between,
    truncate_to_month,
    interval_seconds,
)
from clareira.layout import SOURCE_KEY
from clareira.operators.ordered import RunningAggregate, with_running_aggregates

_SKETCH_LG_NOM_ENTRIES = 14


def message_lateness(messages: DataFrame) -> DataFrame:
    """Summarize per source how far messages lag the latest event time at any lower offset."""
    deduplicated_df = messages.select(
        "topic", "msg_offset", SOURCE_KEY, "sent_at"
    ).distinct()
    running_max_df = with_running_aggregates(
        deduplicated_df,
        ["topic"],
        ["msg_offset"],
        newest=RunningAggregate(F.max, "sent_at"),
    )
    delay_us = greatest(micros_between("sent_at", "newest"), lit(0))
    return running_max_df.groupBy(SOURCE_KEY).agg(
        count("*").alias("messages"),
        count_if(delay_us > HOUR * MICROS_PER_SECOND).alias("late_over_hour"),
        count_if(delay_us > DAY * MICROS_PER_SECOND).alias("late_over_day"),
        F.max(delay_us).alias("max_delay_us"),
    )


def estimate_distinct_counts(messages: DataFrame) -> DataFrame:
    """Estimate the number of distinct sources and payloads per day, per month and overall.

    The log is scanned once into daily Theta sketches, which are merged for the coarser grains.
    Counts below 2**14 are exact, larger ones have a standard error of 0.8%, and neither is
    affected by row order or duplicates.
    """
    daily_df = (
        messages.filter(isnotnull("msg_value"))
        .groupBy(truncate_to_day("sent_at").alias("day"))
        .agg(
            count("*").alias("log_rows"),
            theta_sketch_agg(SOURCE_KEY, _SKETCH_LG_NOM_ENTRIES).alias("sources"),
            theta_sketch_agg(
                xxhash64(SOURCE_KEY, "msg_value"), _SKETCH_LG_NOM_ENTRIES
            ).alias("payloads"),
        )
    )
    rollup_df = (
        daily_df.withColumn("month", truncate_to_month("day"))
        .rollup("month", "day")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            *[
                theta_sketch_estimate(
                    theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES)
                ).alias(name)
                for name in ("sources", "payloads")
            ],
        )
    )
    grain = (
        when(isnotnull("day"), "day").when(isnotnull("month"), "month").otherwise("all")
    )
    period_start = coalesce("day", "month")
    return rollup_df.select(
        grain.alias("grain"),
        period_start.alias("period_start"),
        "log_rows",
        "sources",
        "payloads",
    )


def find_heavy_hitters(messages: DataFrame, share_threshold: float = 0.01) -> DataFrame:
    """Return the sources whose share of all rows exceeds ``share_threshold``.

    Counts are exact. Tasks pre-aggregate, so a hot key shuffles only one row per task.
    """
    counts_df = messages.groupBy(SOURCE_KEY).agg(count("*").alias("messages"))
    with_total_df = counts_df.withColumn(
        "topic_rows", messages.agg(count("*")).scalar()
    )
    return with_total_df.filter(col("messages") > share_threshold * col("topic_rows"))


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Sum ``messages``, ``payload_bytes`` and ``corrupt`` by hour, topic and key."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("messages", "payload_bytes", "corrupt")
    ]
    return messages.groupBy("hour_start", "topic", "key_text").agg(*sum_exprs)


def minute_bursts(messages: DataFrame) -> DataFrame:
    """Aggregate distinct messages by source and clock minute; such a burst never spans two runs."""
    return (
        messages.groupBy(SOURCE_KEY, floor_time("sent_at", MINUTE).alias("minute"))
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .drop("minute")
    )


def merge_bursts(bursts_df: DataFrame) -> DataFrame:
    """Sessionize each source by merging bursts or runs that overlap or are at most a minute apart.

    A source has at most one burst and one run per clock minute, which bounds the window partition.
    """
    source_window = Window.partitionBy(SOURCE_KEY).orderBy("started_at", "first_offset")
    max_prior_end = F.max("ended_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_run = coalesce(
        col("started_at") > max_prior_end + interval_seconds(MINUTE), lit(True)
    )
    numbered_df = bursts_df.withColumn("starts_run", starts_run).withColumn(
        "run_no", count_if("starts_run").over(source_window)
    )
    return (
        numbered_df.groupBy(SOURCE_KEY, "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .drop("run_no")
    )


def publish_lag(
    files_df: DataFrame, messages: DataFrame, horizon_seconds: int = DAY
) -> DataFrame:
    """Return each file's message count and the lag until its first message.

    A file's messages are its source's distinct messages within ``horizon_seconds`` after it lands.
    A range join would be quadratic for a busy source, so both inputs are unioned into one timeline.
    A file's count is the running count at its deadline minus the running count at its landing time.
    """
    deadline = col("landed_at") + interval_seconds(horizon_seconds)
    boundaries = array(
        struct(col("landed_at").alias("at"), lit(-1).alias("sign")),
        struct(deadline.alias("at"), lit(1).alias("sign")),
    )
    boundaries_df = files_df.select(
        SOURCE_KEY, "file_id", inline(boundaries), lit(False).alias("is_message")
    )
    sent_counts_df = messages.groupBy(SOURCE_KEY, col("sent_at").alias("at")).agg(
        count("*").alias("sent")
    )
    timeline_df = boundaries_df.unionByName(
        sent_counts_df.withColumn("is_message", lit(True)), True
    )
    running_counts_df = with_running_aggregates(
        timeline_df,
        [SOURCE_KEY],
        ["at", "is_message"],
        sent_before=RunningAggregate(F.sum, "sent"),
        next_sent_at=RunningAggregate(
            F.min, when(col("is_message"), col("at")), "after"
        ),
    )
    per_file_df = (
        running_counts_df.filter(~col("is_message"))
        .groupBy("file_id", SOURCE_KEY)
        .agg(
            F.min("at").alias("landed_at"),
            F.sum(col("sign") * coalesce("sent_before", lit(0))).alias("messages"),
            F.min("next_sent_at").alias("next_sent_at"),
        )
    )
    first_sent_at = when(col("messages") > 0, col("next_sent_at"))
    return per_file_df.withColumns(
        {
            "first_sent_at": first_sent_at,
            "lag_us": micros_between("landed_at", first_sent_at),
        }
    ).drop("next_sent_at")

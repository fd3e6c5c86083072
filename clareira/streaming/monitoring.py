"""Streaming jobs that monitor the topic and the scraper.

These jobs compute counts, so each message must be counted exactly once. Every batch is first
deduplicated against a narrow log and appended to it, and the results are updated from the log.
Non-idempotent writes are tagged with their batch so that a replay skips them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    nvl,
    octet_length,
    struct,
    when,
)

from clareira.execution import cached
from clareira.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    truncate_to_day,
    floor_time,
    interval_seconds,
)
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import fetch_log, messages, traffic
from clareira.operators.keyed import skew_safe_join, key_range_predicate
from clareira.operators.pages import FETCH_ORDER
from clareira.sources.datasets import stream_dataset
from clareira.streaming.landing import read_landing_stream
from clareira.streaming.runner import (
    drain,
    each_batch,
    read_log_stream,
    read_message_stream,
)
from clareira.workspace import OutputTarget, Workspace


def _get_time_bounds(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return the ``earliest`` and ``latest`` timestamp for each source."""
    return df.groupBy(SOURCE_KEY).agg(
        F.min(start).alias("earliest"), F.max(end).alias("latest")
    )


def _near(
    df: DataFrame, start: str, end: str, spans: DataFrame, before: int, after: int
) -> DataFrame:
    """Return rows that overlap their source's time span, padded by ``before`` and ``after`` seconds."""
    overlaps = (col(end) >= col("earliest") - interval_seconds(before)) & (
        col(start) <= col("latest") + interval_seconds(after)
    )
    return skew_safe_join(df, spans, [SOURCE_KEY]).filter(overlaps).select(*df.columns)


def track_traffic(
    stream_df: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Maintain a table of message, byte and corrupt payload counts per hour, topic and key."""
    metrics_df = stream_df.select(
        "msg_offset",
        "topic",
        floor_time("sent_at", HOUR).alias("hour_start"),
        messages.key_text().alias("key_text"),
        coalesce(octet_length("msg_value"), lit(0)).alias("payload_bytes"),
        messages.is_corrupt(layout).cast("int").alias("corrupt"),
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return traffic.hourly_counts(df.withColumn("messages", lit(1)))

    message_log = workspace.offset_log("traffic_log", metrics_df.schema)
    key_cols = ["hour_start", "topic", "key_text"]
    hourly_table = workspace.keyed_table(
        "hourly_traffic", aggregate_hourly(metrics_df).schema, key_cols
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_df = message_log.append_new(batch_df, ["msg_offset", "topic"], batch_tag)
        existing_df = hourly_table.matching(new_df.select("hour_start", "topic"))
        hourly_table.upsert(
            traffic.hourly_counts(aggregate_hourly(new_df).unionByName(existing_df)),
            batch_tag,
        )

    drain(
        workspace.spark,
        each_batch(metrics_df, workspace.checkpoint("traffic"), process_batch),
    )
    return hourly_table.read().select(
        "topic", *[name for name in hourly_table.columns if name != "topic"]
    )


def stream_topic_traffic(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Count the log's messages, bytes and malformed payloads per hour, topic and key."""
    workspace = Workspace.of(spark, out)
    return track_traffic(read_log_stream(workspace, data_dir), workspace)


def track_runs(stream_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Sessionize each source's messages into a table of runs. A late message may merge two runs."""
    messages_df = stream_df.select("msg_offset", SOURCE_KEY, "sent_at")
    message_log = workspace.offset_log("runs_log", messages_df.schema)
    key_cols = [SOURCE_KEY, "started_at"]
    runs_table = workspace.keyed_table(
        "publish_runs", traffic.minute_bursts(messages_df).schema, key_cols
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_df = message_log.append_new(batch_df, ["msg_offset"], batch_tag)
        bounds_df = _get_time_bounds(new_df, "sent_at", "sent_at")
        existing_df = runs_table.matching(bounds_df.select(SOURCE_KEY))
        nearby_df = _near(
            existing_df, "started_at", "ended_at", bounds_df, MINUTE, MINUTE
        )
        merged_df = traffic.merge_bursts(
            traffic.minute_bursts(new_df).unionByName(nearby_df)
        )
        runs_table.merge(merged_df, nearby_df, batch_tag)

    drain(
        workspace.spark,
        each_batch(messages_df, workspace.checkpoint("publish_runs"), process_batch),
    )
    return runs_table.read()


def stream_publish_runs(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Reconstruct each source's publish runs from the topic to reveal retries and duplicate sends."""
    workspace = Workspace.of(spark, out)
    return track_runs(read_message_stream(workspace, data_dir), workspace)


def track_publish_lag(
    files_df: DataFrame, stream_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Maintain a table of the publish lag and message count for each landed file.

    Each batch from either stream recomputes only the files within a day of its rows. Both logs have
    a date column so that reads can skip data from other days.
    """
    files_df = files_df.select(
        "file_id", SOURCE_KEY, "landed_at", truncate_to_day("landed_at").alias("day")
    )
    messages_df = stream_df.select(
        "msg_offset", SOURCE_KEY, "sent_at", truncate_to_day("sent_at").alias("day")
    )
    file_log = workspace.append_table("lag_files", files_df.schema)
    message_log = workspace.offset_log("lag_messages", messages_df.schema)
    schema = traffic.publish_lag(file_log.read(last=0), message_log.read(last=0)).schema
    lag_table = workspace.keyed_table("publish_lag", schema, ["file_id"])

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_files_df = file_log.append_new(
            batch_df.select(*files_df.columns).dropna(), ["file_id"], batch_tag
        )
        new_messages_df = message_log.append_new(
            batch_df.select(*messages_df.columns).dropna(), ["msg_offset"], batch_tag
        )
        event_times_df = new_files_df.select(
            SOURCE_KEY, col("landed_at").alias("at")
        ).union(new_messages_df.select(SOURCE_KEY, "sent_at"))
        with cached(_get_time_bounds(event_times_df, "at", "at")) as bounds_df:
            day_bounds = array(
                date_sub(truncate_to_day("earliest"), 1),
                date_add(truncate_to_day("latest"), 1),
            )
            day_filter = key_range_predicate(
                bounds_df.select(explode(day_bounds).alias("day")), "day"
            )
            affected_df = _near(
                file_log.read().filter(day_filter),
                "landed_at",
                "landed_at",
                bounds_df,
                DAY,
                0,
            )
            candidates_df = _near(
                message_log.read().filter(day_filter),
                "sent_at",
                "sent_at",
                bounds_df,
                DAY,
                DAY,
            )
            lag_table.upsert(traffic.publish_lag(affected_df, candidates_df))

    events_df = files_df.unionByName(messages_df, allowMissingColumns=True)
    drain(
        workspace.spark,
        each_batch(events_df, workspace.checkpoint("publish_lag"), process_batch),
    )
    return lag_table.read()


def stream_publish_lag(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Measure how long each source took to publish after a file landed, or whether it never did."""
    workspace = Workspace.of(spark, out)
    files_df = read_landing_stream(workspace, data_dir)
    return track_publish_lag(
        files_df, read_message_stream(workspace, data_dir), workspace
    )


def track_outages(fetches: DataFrame, workspace: Workspace) -> DataFrame:
    """Maintain a table of outages (four or more consecutive failed fetches) and when each ended.

    Each batch recomputes its sources' outages since their last successful fetch and skips earlier
    days of the log. A late fetch from before that success can extend, split or cancel a past
    outage, so it triggers a recomputation of its source's full history.
    """
    attempts_df = fetches.filter(~fetch_log.is_redirect()).select(
        SOURCE_KEY, *FETCH_ORDER, "status", truncate_to_day("fetched_at").alias("day")
    )

    def summarize_progress(df: DataFrame) -> DataFrame:
        success_position = when(fetch_log.is_success(), struct(*FETCH_ORDER))
        return df.groupBy(SOURCE_KEY).agg(
            F.min("fetched_at").alias("earliest"),
            F.max(success_position).alias("success"),
        )

    attempt_log = workspace.append_table("fetch_attempts", attempts_df.schema)
    key_cols = [SOURCE_KEY, "first_fetch_id"]
    schema = fetch_log.outages(attempt_log.read(last=0)).schema
    alerts_table = workspace.keyed_table("outage_alerts", schema, key_cols)
    progress_table = workspace.keyed_table(
        "fetch_progress", summarize_progress(attempts_df).schema, [SOURCE_KEY]
    )

    def filter_after_cutoff(
        df: DataFrame, time_col: str, fetch_id_col: str, sources_df: DataFrame
    ) -> DataFrame:
        position = struct(
            col(time_col).alias("fetched_at"), col(fetch_id_col).alias("fetch_id")
        )
        is_after_cutoff = coalesce(position > col("since"), lit(True))
        return (
            skew_safe_join(df, sources_df, [SOURCE_KEY])
            .filter(is_after_cutoff)
            .select(*df.columns)
        )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        new_progress_df = summarize_progress(
            attempt_log.append_new(batch_df, ["fetch_id"], batch_tag)
        )
        old_progress_df = progress_table.matching(
            new_progress_df.select(SOURCE_KEY)
        ).toDF(SOURCE_KEY, "began", "settled")
        cutoff = when(col("settled.fetched_at") < col("earliest"), col("settled"))
        merged_progress_df = new_progress_df.join(
            old_progress_df, SOURCE_KEY, "left"
        ).select(
            SOURCE_KEY,
            cutoff.alias("since"),
            least("earliest", "began").alias("earliest"),
            greatest("success", "settled").alias("success"),
        )
        with cached(merged_progress_df, fill=False) as sources_df:
            first_day = sources_df.agg(
                F.min(truncate_to_day(nvl("since.fetched_at", "earliest")))
            ).first()[0]
            recent_df = attempt_log.read().filter(
                col("day") >= lit(first_day).cast("date")
            )
            outages_df = fetch_log.outages(
                filter_after_cutoff(recent_df, *FETCH_ORDER, sources_df)
            )
            existing_df = alerts_table.matching(sources_df.select(SOURCE_KEY))
            alerts_table.merge(
                outages_df,
                filter_after_cutoff(
                    existing_df, "started_at", "first_fetch_id", sources_df
                ),
                batch_tag,
            )
            progress_table.upsert(sources_df, batch_tag)

    drain(
        workspace.spark,
        each_batch(attempts_df, workspace.checkpoint("outages"), process_batch),
    )
    return alerts_table.read()


def stream_fetch_outages(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Raise an alert when a fetch and its three retries all fail, and record the recovery."""
    return track_outages(
        stream_dataset(spark, data_dir, "page_fetches"), Workspace.of(spark, out)
    )

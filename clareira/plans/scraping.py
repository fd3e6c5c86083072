"""Jobs that scrape web pages to CSV files and the topic, and report on scraping health."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    size,
    when,
)

from clareira.execution import cached, repartition_small_scan, default_partition_count
from clareira.functions.times import truncate_to_day
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import fetch_log, messages, pages, tracing
from clareira.operators.csv_files import ARRIVAL_ORDER, read_by_position
from clareira.operators.keyed import skew_safe_join, latest_by_key, key_range_predicate
from clareira.operators.reshape import unpivot_states
from clareira.sources import web
from clareira.sources.datasets import ARRIVALS_FOLDER, LANDING_FOLDER, read_dataset
from clareira.sources.outbox import Outbox
from clareira.sources.source_files import read_source_files, write_csv_tables
from clareira.sources.tables import AppendTable
from clareira.workspace import OutputTarget, Workspace, read_store

_PAGE_LOG_SCHEMA = f"fetch_id bigint, {SOURCE_KEY} bigint, fetched_at timestamp_ntz, status int, outcome string"
_RUN_SCHEMA = f"run_day date, {SOURCE_KEY} bigint, used_fetch_id bigint"

# Message headers used to order tables sent on the same day.
ATTEMPT_ORDER = ("fetched_at", "used_fetch_id")


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_dataset(spark, data_dir, "page_fetches"))


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    transport: web.Transport | None = None,
    policy: web.FetchPolicy = web.FetchPolicy(),
) -> DataFrame:
    """Download every listed source's page and return one row per request, including failures.

    ``policy`` controls per-host throttling and retries. The rows are appended to the workspace's
    ``page_fetches`` dataset for downstream jobs.
    """
    fetches = web.fetch_pages(read_dataset(spark, data_dir, "sites"), transport, policy)
    fetches.write.mode("append").parquet(
        Workspace.of(spark, out).path("page_fetches.parquet")
    )
    return fetches


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch by outcome: table found, HTTP error or table missing."""
    parsed_pages = pages.parse_pages(_read_fetches(spark, data_dir))
    data_row_count = when(col("outcome") == "ok", greatest(size("rows") - 1, lit(0)))
    return parsed_pages.select(
        "fetch_id", SOURCE_KEY, "outcome", data_row_count.alias("data_rows")
    )


def extract_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML table from each successful fetch as numbered rows of cell text."""
    parsed_pages = pages.parse_pages(
        _read_fetches(spark, data_dir).filter(fetch_log.is_success())
    )
    return pages.explode_html_rows(parsed_pages).select(
        "fetch_id", SOURCE_KEY, "row_no", "cells"
    )


def page_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to each source's table header, which can break positional column mapping."""
    fetches = _read_fetches(spark, data_dir).filter(fetch_log.is_success())
    return pages.find_header_changes(fetches)


def _process_new_pages(
    fetches: DataFrame,
    log: AppendTable,
    handler: Callable[[DataFrame], None],
    workspace: Workspace,
    layout: Layout,
) -> None:
    """Parse any fetches not yet in ``log``, pass them to ``handler``, then append them to the log.

    Failed fetches are written to a new partition of ``failed_fetches``, which a retry overwrites.
    """
    if log.version:
        new_fetches = log.lacking(fetches.select(*pages.FETCH_ORDER), ["fetch_id"])
        if new_fetches.isEmpty():
            return
        recent_fetches = fetches.filter(key_range_predicate(new_fetches, "fetched_at"))
        fetches = recent_fetches.join(
            new_fetches.select("fetch_id"), "fetch_id", "left_semi"
        )
    with cached(pages.parse_pages(fetches, layout), fill=False) as parsed_pages:
        handler(parsed_pages)
        workspace.save(
            pages.failed_fetches(parsed_pages),
            f"failed_fetches/scrape_no={log.version + 1}",
        )
        log.append(parsed_pages)


def run_scrape_to_csv(
    fetches: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Maintain one up-to-date CSV file per source and return records for sources in ``fetches``.

    Only new fetches are parsed, and only sources with a newer table are written. Failed fetches
    are recorded. The files go to a landing folder, so the workspace can serve as the data folder
    for jobs that load, publish or watch them.
    """
    log = workspace.append_table("scraped_pages", _PAGE_LOG_SCHEMA)
    is_first_run = not log.version
    # Write to the arrivals folder before replacing the source's file, so that a watcher can
    # recognize that file's content.
    folders = {
        workspace.path(ARRIVALS_FOLDER): "fetch_id",
        workspace.path(LANDING_FOLDER): None,
    }

    def write_tables(parsed_pages: DataFrame) -> None:
        tables = pages.get_newer_tables(parsed_pages, log.read())
        write_csv_tables(tables, pages.non_empty_rows(), layout.columns, folders)

    _process_new_pages(fetches, log, write_tables, workspace, layout)
    valid_pages = log.read().filter(col("outcome") == "ok")
    requested_pages = (
        valid_pages
        if is_first_run
        else valid_pages.join(fetches.select("fetch_id"), "fetch_id", "left_semi")
    )
    sources = (
        requested_pages.select(SOURCE_KEY)
        .repartition(default_partition_count(workspace.spark), SOURCE_KEY)
        .distinct()
    )
    files = read_source_files(sources, workspace.path(LANDING_FOLDER))
    return read_by_position(files, layout.schema).drop("is_footer")


def scrape_to_csv(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Save each source's latest valid page as a CSV file with fixed column names."""
    return run_scrape_to_csv(_read_fetches(spark, data_dir), Workspace.of(spark, out))


def daily_outbox(workspace: Workspace) -> Outbox:
    headers_schema = f"{_RUN_SCHEMA}, fetched_at timestamp_ntz, row_no int"
    return workspace.outbox("scrape_and_publish", headers_schema, _RUN_SCHEMA)


def run_scrape_and_publish(
    fetches: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Parse ``fetches``, publish one table per source and day, and return a summary of each run.

    Each day's table is written to a CSV file and published from there, so later calls parse only
    new fetches, send only new runs and can fall back to earlier tables. If a newer table arrives
    for a day that was already published, only the changed periods are resent, each in full.
    """
    log = workspace.append_table("parsed_pages", _PAGE_LOG_SCHEMA)
    folder = workspace.path("daily_tables")
    run_key = ["run_day", SOURCE_KEY]
    runs_schema = f"{_RUN_SCHEMA}, fetched_at timestamp_ntz, is_stale boolean"
    runs = workspace.keyed_table("daily_runs", runs_schema, run_key)

    def write_tables_and_runs(parsed_pages: DataFrame) -> None:
        daily_tables = pages.get_latest_tables(
            parsed_pages.withColumn("day", truncate_to_day("fetched_at")),
            [SOURCE_KEY, "day"],
        )
        write_csv_tables(
            daily_tables, pages.non_empty_rows(), layout.columns, {folder: "fetch_id"}
        )
        newer_tables = pages.get_newer_tables(parsed_pages, log.read())
        write_csv_tables(
            newer_tables,
            pages.non_empty_rows(),
            layout.columns,
            {workspace.path(LANDING_FOLDER): None},
        )
        previous_pages = skew_safe_join(
            log.read(),
            parsed_pages.select(SOURCE_KEY).distinct(),
            [SOURCE_KEY],
            "left_semi",
        )
        runs.upsert(pages.daily_runs(previous_pages.unionByName(parsed_pages, True)))

    _process_new_pages(fetches, log, write_tables_and_runs, workspace, layout)
    counts_schema = (
        f"run_day date, {SOURCE_KEY} bigint, messages bigint, empty_values bigint"
    )
    outbox = daily_outbox(workspace)
    sent_counts = workspace.keyed_table("sent_counts", counts_schema, run_key)

    def load_files(unsent_runs: DataFrame) -> DataFrame:
        return read_source_files(unsent_runs, folder, "used_fetch_id")

    def build_messages(files: DataFrame) -> DataFrame:
        rows = read_by_position(files, layout.schema)
        # Send missing cells as empty strings, matching their CSV representation.
        records = unpivot_states(rows.fillna("", layout.columns), layout)
        return messages.to_messages(records, layout=layout)

    def update_sent_counts(sent_runs: DataFrame) -> None:
        sent_messages = outbox.topic.read().filter(
            key_range_predicate(sent_runs, "run_day")
        )
        empty_count = count_if(col(layout.value_field) == "").alias("empty_values")
        records = messages.from_messages(sent_messages, layout=layout)
        sent_counts.upsert(
            records.groupBy(*run_key).agg(count("*").alias("messages"), empty_count)
        )

    def filter_revised(new_messages: DataFrame, sent_messages: DataFrame) -> DataFrame:
        return messages.filter_revised_periods(
            new_messages, sent_messages, run_key, ATTEMPT_ORDER, layout
        )

    publishable_runs = runs.read().filter(isnotnull("used_fetch_id")).drop("is_stale")
    outbox.send(
        publishable_runs,
        build_messages,
        run_key,
        run_key,
        update_sent_counts,
        filter_revised,
        load_files,
    )
    report = (
        runs.read()
        .join(sent_counts.read(), run_key, "left")
        .fillna(0, ["messages", "empty_values"])
    )
    return report.select(
        SOURCE_KEY, "run_day", "used_fetch_id", "is_stale", "messages", "empty_values"
    )


def scrape_and_publish(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Run the daily page-to-topic pipeline, republishing the previous table if a scrape fails."""
    return run_scrape_and_publish(
        _read_fetches(spark, data_dir), Workspace.of(spark, out)
    )


def trace_page_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each latest page's values through file, topic and table to find where they diverge."""
    files, log = (
        read_dataset(spark, data_dir, name) for name in ("csv_files", "topic_messages")
    )
    page_rows = pages.data_rows(
        pages.get_latest_tables(pages.parse_pages(_read_fetches(spark, data_dir)))
    )
    file_rows = read_by_position(latest_by_key(files, [SOURCE_KEY], ARRIVAL_ORDER))
    return tracing.trace_lineage(
        page_rows, file_rows, messages.filter_by_topic(log), read_store(spark, data_dir)
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fetch successes, failures and volume per publisher."""
    fetches, sites = (
        read_dataset(spark, data_dir, name) for name in ("page_fetches", "sites")
    )
    return fetch_log.daily_health(fetches, sites)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a quick retry succeeds per failure type, to decide which to retry."""
    return fetch_log.retry_outcomes(read_dataset(spark, data_dir, "page_fetches"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed source's page, file and message freshness, and its latest stored year."""
    dataset_names = ("sites", "page_fetches", "csv_files", "topic_messages")
    sites, fetches, files, log = (
        read_dataset(spark, data_dir, name) for name in dataset_names
    )
    stored_rows = read_store(spark, data_dir)
    return fetch_log.freshness(
        sites, fetches, files, messages.filter_by_topic(log), stored_rows
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed source's redirects to a final URL, to keep the source list up to date."""
    sites, fetches = (
        read_dataset(spark, data_dir, name) for name in ("sites", "page_fetches")
    )
    return fetch_log.resolve_redirects(sites, fetches)

"""Streaming jobs that upsert into the keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clareira.execution import cached, repartition_small_scan
from clareira.functions.cells import clean, count_true, empty_to_null
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import messages, pages, store
from clareira.operators.reshape import clean_for_store
from clareira.plans import scraping
from clareira.plans.loading import open_store
from clareira.plans.messaging import STAGED_HEADERS_SCHEMA, publish_staged
from clareira.sources import web
from clareira.sources.datasets import stream_dataset
from clareira.sources.keyed_tables import KeyedTable
from clareira.sources.staging import StagingSource, StagingFiles
from clareira.streaming.cell_offsets import get_updated_cells
from clareira.streaming.runner import drain, each_batch, read_message_stream
from clareira.workspace import OutputTarget, Workspace


def latest_cell_aggregates(
    order: Sequence[str], layout: Layout, by_place: bool = False
) -> list[Column]:
    """Return aggregates that pivot long records into a wide row of latest (``order``, ``text``) structs.

    A measure that was never sent is null, unlike one that was sent empty. With ``by_place``, the
    records identify their state by its 1-based layout index, which is cheaper to sort than a name.
    """

    def with_version(text_col: str) -> Column:
        return struct(*order, col(text_col).alias("text"))

    state_col = col(layout.state_field)
    value = with_version(layout.value_field)
    state_aggs = [
        F.max(when(state_col == (index if by_place else state), value)).alias(state)
        for index, state in enumerate(layout.states, start=1)
    ]
    return [*state_aggs, F.max(with_version(layout.total)).alias(layout.total)]


def _get_cell_versions(cells: DataFrame, layout: Layout) -> DataFrame:
    """Drop ``text`` from :func:`latest_cell_aggregates` rows, keeping versions and ``messages``."""
    return cells.withColumns(
        {name: col(name).dropFields("text") for name in layout.measures}
    )


def _upsert_cells(
    cells: DataFrame, table: KeyedTable, tag: str, layout: Layout
) -> None:
    """Clean and upsert the non-null raw ``cells``.

    All other cells keep their stored value, regardless of which job wrote it. Complete rows need
    no stored values, so they skip the lookup.
    """
    has_null_measure = array_contains(array(*map(isnull, layout.measures)), True)
    stored_rows = table.matching(cells.filter(has_null_measure).select(*table.key))
    old_values = stored_rows.select(*table.key, struct(*layout.measures).alias("old"))
    merged_cols = {
        name: when(isnull(name), col("old")[name]).otherwise(clean(empty_to_null(name)))
        for name in layout.measures
    }
    table.upsert(
        cells.join(old_values, table.key, "left").withColumns(merged_cols), tag
    )


def _upsert_newer_cells(
    cells: DataFrame,
    version_table: KeyedTable,
    table: KeyedTable,
    tag: str,
    layout: Layout,
) -> None:
    """Upsert the batch's ``cells`` that are newer than their versions in ``version_table``."""
    key = list(layout.key)
    stored_version = col("known")
    version_rows = version_table.matching(cells.select(*key))
    joined = cells.join(
        version_rows.select(*key, struct("*").alias("known")), key, "left"
    )
    batch_version = {name: col(name).dropFields("text") for name in layout.measures}
    is_newer = {
        name: isnotnull(name)
        & coalesce(batch_version[name] > stored_version[name], lit(True))
        for name in layout.measures
    }
    updated_cols = [
        when(condition, coalesce(f"{name}.text", lit(""))).alias(name)
        for name, condition in is_newer.items()
    ]
    _upsert_cells(
        joined.filter(count_true(is_newer) > 0).select(*key, *updated_cols),
        table,
        tag,
        layout,
    )
    latest_versions = {
        name: greatest(batch_version[name], stored_version[name])
        for name in layout.measures
    }
    message_count = col("messages") + coalesce(stored_version["messages"], lit(0))
    version_table.upsert(
        joined.withColumns({**latest_versions, "messages": message_count}), tag
    )


def merge_cells(
    stream: DataFrame, table: KeyedTable, workspace: Workspace, layout: Layout = AMAZON
) -> None:
    """Merge a topic into ``table``, keeping the value with the highest offset for each cell.

    The streaming state tracks each cell's offset, so late and duplicate messages have no effect,
    and resending an unchanged value causes no write to the table. A second stream writes messages
    that cannot be stored to a quarantine table.
    """
    records = messages.parse_usable_messages(
        stream, layout, messages.KEYED_PERIOD_PATTERN, known_state=True
    )
    is_storable = messages.is_usable(
        layout, messages.KEYED_PERIOD_PATTERN, known_state=True
    )
    skipped = stream.filter(~is_storable).withColumn(
        "is_corrupt", messages.is_corrupt(layout)
    )
    quarantine = workspace.offset_log("skipped_messages", skipped.schema)

    def merge_batch(batch: DataFrame, tag: str) -> None:
        # Consume the full batch even if the table already has it, since that commits the state.
        with cached(batch) as cells:
            _upsert_cells(cells, table, tag, layout)

    def quarantine_batch(batch: DataFrame, tag: str) -> None:
        quarantine.append_new(batch, ["msg_offset"], tag)

    checkpoint_path = workspace.checkpoint(workspace.beside_store("offsets"))
    drain(
        workspace.spark,
        each_batch(get_updated_cells(records, layout), checkpoint_path, merge_batch),
        each_batch(skipped, workspace.checkpoint("skipped_messages"), quarantine_batch),
    )


def stream_upsert(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Upsert the topic into the keyed table, merging each period's messages cell by cell."""
    workspace, table = open_store(spark, data_dir, out)
    merge_cells(read_message_stream(workspace, data_dir), table, workspace)
    return table.read()


def merge_runs(
    stream: DataFrame, table: KeyedTable, workspace: Workspace, layout: Layout = AMAZON
) -> KeyedTable:
    """Merge daily run messages into ``table``, keeping the latest run's last row for each key.

    Tables sent on the same day are ordered by fetch time. Returns a table holding each cell's run
    and each key's message count. Records without a key go to a table of rejected records.
    """
    records = messages.from_messages(stream.filter(isnotnull("run_day")), layout=layout)

    def aggregate_records(batch: DataFrame) -> DataFrame:
        state_index = array_position(lit(list(layout.states)), col(layout.state_field))
        # Each keyless record forms its own group, so the batch is read and decoded only once.
        prepared = batch.withColumns(
            {
                "keyless_record": when(
                    ~store.has_key(layout), struct(*records.columns)
                ),
                layout.period: clean(layout.period),
                layout.state_field: state_index,
            }
        )
        cell_aggs = latest_cell_aggregates(
            ["run_day", *scraping.ATTEMPT_ORDER, "row_no"], layout, by_place=True
        )
        grouped = prepared.groupBy(*layout.key, "keyless_record")
        return grouped.agg(*cell_aggs, count("*").alias("messages"))

    def filter_keyed_rows(aggregated: DataFrame) -> DataFrame:
        return aggregated.filter(isnull("keyless_record")).drop("keyless_record")

    schema = _get_cell_versions(
        filter_keyed_rows(aggregate_records(records)), layout
    ).schema
    runs_table = workspace.keyed_table(
        workspace.beside_store("runs"), schema, layout.key
    )
    rejected_table = workspace.append_table("rejected_run_records", records.schema)

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(aggregate_records(batch), fill=False) as aggregated:
            copies = array_repeat("keyless_record", col("messages").cast("int"))
            rejected_table.append(
                store.rows_without_key(aggregated, layout).select(inline(copies)), tag
            )
            _upsert_newer_cells(
                filter_keyed_rows(aggregated), runs_table, table, tag, layout
            )

    drain(
        workspace.spark,
        each_batch(records, workspace.checkpoint("merge_runs"), process_batch),
    )
    return runs_table


def daily_chain_to_store(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    transport: web.Transport | None = None,
) -> DataFrame:
    """Run the daily pipeline: scrape pages, land and publish their tables, and upsert the topic.

    Uses recorded fetches unless a ``transport`` is given to request the listed sites. Each
    returned row includes the day it was last sent and its message count.
    """
    workspace, table = open_store(spark, data_dir, out)
    if transport:
        scraping.fetch_pages(spark, data_dir, workspace, transport)
    scraping.scrape_and_publish(
        spark, workspace.folder if transport else data_dir, workspace
    )
    runs_table = merge_runs(
        scraping.daily_outbox(workspace).topic.read_stream(), table, workspace
    )
    sent_day = col(AMAZON.total)["run_day"].alias("sent_day")
    send_stats = runs_table.read().select(*table.key, sent_day, "messages")
    return table.read().join(send_stats, table.key, "left").fillna(0, ["messages"])


def merge_rows(
    records: DataFrame, table: KeyedTable, workspace: Workspace, layout: Layout = AMAZON
) -> None:
    """Reassemble staged rows from a stream of long records and upsert the latest for each key.

    A row is stored only once all of its cells have arrived, so the table never mixes two versions.
    Rows without a key are reassembled individually and written to a table of rejected rows.
    """
    period_key = empty_to_null("_cleaned")
    aggregated = (
        records.withColumn("_cleaned", clean(layout.period))
        .groupBy(
            SOURCE_KEY,
            coalesce(period_key, layout.period).alias(layout.period),
            when(isnull(period_key), struct(*store.STAGED_ORDER)).alias("keyless_row"),
        )
        .agg(*latest_cell_aggregates(store.STAGED_ORDER, layout))
    )
    version = col(layout.total).dropFields("text")
    is_complete = forall(
        array(*layout.states), lambda cell: cell.dropFields("text").eqNullSafe(version)
    )
    rows = (
        aggregated.withColumn("is_whole", is_complete)
        .filter("is_whole")
        .select(
            SOURCE_KEY,
            *[version[name].alias(name) for name in store.STAGED_ORDER],
            layout.period,
            *[col(name)["text"].alias(name) for name in layout.measures],
        )
    )
    rejected_table = workspace.append_table("rejected_staged_rows", rows.schema)

    def merge_batch(batch: DataFrame, tag: str) -> None:
        # The upsert is untagged, so it fully consumes even a replayed batch, which commits the state.
        with cached(
            batch.withColumn("has_key", store.has_key(layout)), fill=False
        ) as complete_rows:
            table.upsert(
                clean_for_store(complete_rows.filter("has_key"), layout.measures)
            )
            rejected_table.append_new(
                complete_rows.filter("NOT has_key"),
                ["scraped_at", SOURCE_KEY, "row_no"],
                tag,
            )

    drain(
        workspace.spark,
        each_batch(rows, workspace.checkpoint("merge_rows"), merge_batch, "update"),
    )


def staging_to_store(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    staging: StagingSource | None = None,
) -> DataFrame:
    """Load the staging table into the keyed table via the topic, without data loss."""
    workspace = Workspace.of(spark, out)
    staging = staging or StagingFiles(f"{data_dir}/staged_rows.parquet")
    topic = workspace.topic("staging_to_store", STAGED_HEADERS_SCHEMA)
    table = workspace.store()
    publish_staged(staging.read(spark), topic, "json", count=staging.count(spark))
    merge_rows(messages.from_messages(topic.read_stream(), "json"), table, workspace)
    return table.read()


def store_scraped(
    fetches: DataFrame, workspace: Workspace, layout: Layout = AMAZON
) -> KeyedTable:
    """Upsert rows from a stream of fetched pages; a late fetch never overwrites a newer one.

    The returned table records each row's fetch and row number. Newer rows are also upserted into
    the workspace's keyed table. Failed pages and rows without a key go to separate tables.
    """
    order_cols = [*pages.FETCH_ORDER, "row_no"]
    parsed_stream = pages.parse_pages(fetches, layout)

    def select_data_rows(parsed: DataFrame) -> DataFrame:
        return pages.data_rows(parsed, layout).select(
            SOURCE_KEY, *layout.columns, *order_cols
        )

    table_name = workspace.beside_store("scraped")
    store_table = workspace.store(layout=layout)
    scraped_table = workspace.keyed_table(
        table_name, select_data_rows(parsed_stream).schema, layout.key
    )
    rejected_table = workspace.append_table(
        "rejected_page_rows", select_data_rows(parsed_stream).schema
    )
    failed_table = workspace.append_table(
        "failed_pages", pages.failed_fetches(parsed_stream).schema
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(pages.parse_pages(repartition_small_scan(batch), layout)) as parsed:
            failed_table.append(pages.failed_fetches(parsed), tag)
            rejected_table.append(
                store.rows_without_key(select_data_rows(parsed), layout), tag
            )
            latest_rows = store.get_latest_rows(
                select_data_rows(parsed), order_cols, layout
            )
            scraped_table.upsert_newer(latest_rows, order_cols)
            store_table.upsert(
                scraped_table.matching(latest_rows.select(*layout.key, *order_cols)),
                tag,
            )

    drain(
        workspace.spark,
        each_batch(fetches, workspace.checkpoint("store_scraped"), process_batch),
    )
    return scraped_table


def stream_scrape_to_store(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Upsert into a keyed table directly from the stream of page fetches."""
    table = store_scraped(
        stream_dataset(spark, data_dir, "page_fetches"), Workspace.of(spark, out)
    )
    return table.read().drop("fetched_at", "row_no")

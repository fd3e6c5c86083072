"""Jobs that modify the keyed table: loads, purges, deletes and rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clareira.execution import cached
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators import csv_files, reports, store
from clareira.operators.keyed import skew_safe_join, latest_by_key, null_safe_anti_join
from clareira.operators.reshape import name_cells
from clareira.operators.snapshots import latest_snapshots, to_typed_rows
from clareira.plans.files import read_landed_records
from clareira.sources.datasets import has_dataset, read_dataset
from clareira.sources.keyed_tables import KeyedTable
from clareira.sources.tables import BucketedTable
from clareira.workspace import OutputTarget, Workspace

_RECORD_ORDER = (*csv_files.ARRIVAL_ORDER, "row_no")

# Purge confirmation: a DataFrame with an ``answer`` per source, or one answer for all sources.
Answers = DataFrame | str


def open_store(
    spark: SparkSession, data_dir: str, out: OutputTarget
) -> tuple[Workspace, KeyedTable]:
    """Return the workspace and its keyed table, initialized from ``stored_rows`` if present."""
    workspace = Workspace.of(spark, out)
    if not has_dataset(spark, data_dir, "stored_rows"):
        return workspace, workspace.store()
    return workspace, workspace.store(read_dataset(spark, data_dir, "stored_rows"))


def load_records(
    records: DataFrame,
    table: KeyedTable,
    workspace: Workspace,
    layout: Layout = AMAZON,
    answers: Answers | None = None,
) -> None:
    """Clean and upsert raw CSV records, quarantining those without a key.

    If ``answers`` is given, audit the table's post-upsert state and apply the confirmed purge in
    the same merge. This avoids writing rows that would be purged immediately.
    """
    with cached(
        store.get_latest_and_keyless_rows(records, _RECORD_ORDER, layout)
    ) as rows:
        workspace.save(store.rows_without_key(rows, layout), "rejected_records")
        upserts, deletes = (
            store.clean_keyed_rows(rows, layout).select(*table.columns),
            None,
        )
        if answers is not None:
            unaffected_rows = null_safe_anti_join(table.read(), upserts, table.key)
            _, deletes = _audit_invalid_rows(
                unaffected_rows.union(upserts), answers, workspace, layout
            )
            upserts = null_safe_anti_join(upserts, deletes, table.key)
        table.merge(upserts, deletes)


def load_csv_to_store(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Upsert all landed files into the keyed table, keeping the latest record for each key."""
    workspace, table = open_store(spark, data_dir, out)
    workspace.list_unidentified_files(data_dir)
    records = name_cells(read_landed_records(spark, data_dir), AMAZON.columns, "fields")
    load_records(records, table, workspace)
    return table.read()


def _audit_invalid_rows(
    rows: DataFrame, answers: Answers, workspace: Workspace, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Save the invalid ``rows`` and return them along with the subset confirmed for deletion."""
    invalid_rows = workspace.save(store.invalid_rows(rows, layout), "invalid_rows")
    if isinstance(answers, str):
        return invalid_rows, invalid_rows.filter(lit(answers in store.CONFIRM_ANSWERS))
    return invalid_rows, skew_safe_join(
        invalid_rows, answers.filter(store.is_confirmed()), [SOURCE_KEY], "left_semi"
    )


def purge_invalid_rows(
    table: KeyedTable, answers: Answers, workspace: Workspace, layout: Layout = AMAZON
) -> DataFrame:
    """Save the table's invalid rows, delete them for confirmed sources, and return both counts."""
    invalid_rows, deletes = _audit_invalid_rows(
        table.read(), answers, workspace, layout
    )
    table.delete(deletes)
    return store.purge_outcomes(invalid_rows, deletes, table.read())


def _resolve_answers(spark: SparkSession, data_dir: str, answer: str | None) -> Answers:
    if answer is None and has_dataset(spark, data_dir, "purge_answers"):
        return read_dataset(spark, data_dir, "purge_answers")
    return answer or ""


def audit_and_purge(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    answer: str | None = None,
) -> DataFrame:
    """Delete rows with missing values if the operator confirms, and report outcomes per source."""
    workspace, table = open_store(spark, data_dir, out)
    return purge_invalid_rows(
        table, _resolve_answers(spark, data_dir, answer), workspace
    )


def run_load_and_report(
    files: DataFrame,
    answers: Answers,
    table: KeyedTable,
    workspace: Workspace,
    layout: Layout = AMAZON,
) -> DataFrame:
    """Load each source's latest file, audit and purge the table, and write the three reports.

    The reports are computed from the files, so previously stored rows and the purge do not affect
    them.
    """
    latest_files = latest_by_key(files, [SOURCE_KEY], csv_files.ARRIVAL_ORDER)
    with cached(csv_files.read_by_position(latest_files, layout.schema)) as records:
        load_records(records, table, workspace, layout, answers)
        report = reports.combined_report(
            to_typed_rows(records, layout), [SOURCE_KEY], layout
        )
        return workspace.save(report, "reports", partition_by=["report"])


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    answer: str | None = None,
) -> DataFrame:
    """Run the full batch pipeline: load, clean, upsert, audit, purge if confirmed, and report."""
    workspace, table = open_store(spark, data_dir, out)
    files = workspace.landed_files(data_dir)
    return run_load_and_report(
        files, _resolve_answers(spark, data_dir, answer), table, workspace
    )


def delete_by_keys(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Apply confirmed delete requests and return the outcome for every requested key."""
    workspace, table = open_store(spark, data_dir, out)
    requests = read_dataset(spark, data_dir, "delete_requests")
    matched_rows = table.matching(requests.select(*table.key))
    outcomes = workspace.save(
        store.delete_outcomes(requests, matched_rows), "delete_outcomes"
    )
    deleted_count = table.delete(outcomes.filter(col("outcome") == "deleted")).deleted
    workspace.save(
        spark.range(deleted_count, deleted_count + 1, 1, 1).toDF("rows_removed"),
        "rows_removed",
    )
    return outcomes


def upsert_change_feed(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Upsert the staged rows and record whether each key was inserted, updated or unchanged."""
    workspace, table = open_store(spark, data_dir, out)
    staged = read_dataset(spark, data_dir, "staged_rows")
    workspace.save(store.rows_without_key(staged).distinct(), "rejected_rows")
    rows = store.get_latest_rows(staged, store.STAGED_ORDER).drop(*store.STAGED_ORDER)
    feed = workspace.append_table(
        "change_feed", store.classify_upserts(rows, table.read()).schema
    )

    def apply_feed() -> DataFrame:
        # Write the feed first, once per table version, so an interrupted run loses no entries.
        entries = feed.append(
            store.classify_upserts(rows, table.read()), f"from_{table.version}"
        )
        table.upsert(entries.filter(col("action") != "unchanged"))
        return entries.withColumn("pass_no", lit(table.version))

    was_interrupted = feed.find(f"from_{table.version}")
    entries = apply_feed()
    if was_interrupted:
        # The first pass replayed the interrupted run. Run again in case more rows were staged.
        all_entries = entries.union(apply_feed()).withColumn(
            "is_change", col("action") != "unchanged"
        )
        entries = latest_by_key(all_entries, table.key, ["is_change", "pass_no"])
    new_total = col(AMAZON.total).alias("new_total")
    return entries.select(
        *AMAZON.key, "action", "changed_cells", "old_total", new_total
    )


def sync_store_to_latest(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Sync each source's stored rows with its latest snapshot, deleting withdrawn periods."""
    workspace, table = open_store(spark, data_dir, out)
    snapshots = latest_snapshots(read_dataset(spark, data_dir, "staged_rows"))
    with cached(store.get_latest_rows(snapshots, ["row_no"])) as current_rows:
        withdrawn_keys = workspace.save(
            store.find_withdrawn_keys(table.read(), current_rows), "deleted_keys"
        )
        table.merge(current_rows, withdrawn_keys)
    return table.read()


def replay_upserts_and_deletes(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Rebuild the keyed table by replaying loads and confirmed deletes over its initial rows."""
    dataset_names = ("stored_rows", "staged_rows", "delete_requests")
    rebuilt_rows = store.replay_events(
        *[read_dataset(spark, data_dir, name) for name in dataset_names]
    )
    return Workspace.of(spark, out).save(rebuilt_rows, "rebuilt_store")


def catch_up_totals(
    totals: BucketedTable, table: KeyedTable, layout: Layout = AMAZON
) -> None:
    """Incrementally update per-state ``totals`` from the buckets rewritten since the last update.

    Each update is tagged with the table version it reflects, so it is applied exactly once.
    Falls back to a full recompute if the table cannot report what was rewritten.
    """
    applied_version = int(totals.commits[-1].tag) if totals.commits else 0
    if applied_version == table.version:
        return
    old_rows, new_rows = table.rewritten_since(applied_version)
    deltas = store.state_total_deltas(new_rows, old_rows or new_rows.limit(0), layout)
    if old_rows is None:
        retractions = totals.read().select(*totals.key, -col("total"))
        deltas = (
            deltas.union(retractions)
            .groupBy(*totals.key)
            .agg(F.sum("delta").alias("delta"))
        )
    new_total = coalesce("total", lit(0)) + col("delta")
    updated_totals = deltas.join(totals.read(), totals.key, "left").withColumn(
        "total", new_total
    )
    totals.upsert(updated_totals, tag=str(table.version))


def refresh_state_totals(
    spark: SparkSession, data_dir: str, out: OutputTarget = None
) -> DataFrame:
    """Upsert the staged rows and update the stored state totals, subtracting replaced values."""
    workspace, table = open_store(spark, data_dir, out)
    key = [SOURCE_KEY, AMAZON.state_field]
    schema = f"{SOURCE_KEY} bigint, {AMAZON.state_field} string, total bigint"
    totals = workspace.keyed_table("stored_state_totals", schema, key)
    catch_up_totals(totals, table)
    old_totals = totals.read().withColumnRenamed("total", "old_total")
    staged = read_dataset(spark, data_dir, "staged_rows")
    table.upsert(store.get_latest_rows(staged, store.STAGED_ORDER))
    catch_up_totals(totals, table)
    joined_totals = totals.read().join(old_totals, key, "left").fillna({"old_total": 0})
    delta = col("total") - col("old_total")
    return joined_totals.select(
        *key, "old_total", delta.alias("delta"), col("total").alias("new_total")
    )

"""Incremental job that applies each day's loads and confirmed deletes to the keyed table."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clareira.execution import cached
from clareira.functions.times import truncate_to_day
from clareira.layout import AMAZON, SOURCE_KEY, STAGED_ROW_KEY, Layout
from clareira.operators import daily_changes, store
from clareira.operators.daily_changes import DAY_COLUMN
from clareira.operators.keyed import latest_by_key
from clareira.plans.loading import open_store
from clareira.sources.datasets import read_dataset
from clareira.sources.keyed_tables import KeyedTable
from clareira.workspace import OutputTarget, Workspace

log = logging.getLogger(__name__)


def _in_date_range(timestamp_col: str, first: date, last: date) -> Column:
    """Build a plain timestamp range predicate so that pushdown can skip other days' files."""
    start, end = (
        lit(str(day)).cast("timestamp_ntz") for day in (first, last + timedelta(1))
    )
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


class DailyLedger:
    """Applies daily changes to a keyed table and maintains the audit tables alongside it.

    Each run first writes the changed rows to a write-ahead change log and then merges them. The
    change log records which days are applied, so an interrupted run is completed by the next one.
    """

    def __init__(
        self,
        staged_df: DataFrame,
        requests_df: DataFrame,
        table: KeyedTable,
        workspace: Workspace,
        layout: Layout = AMAZON,
    ):
        self._staged = staged_df
        self._requests = requests_df
        self._table = table
        self._layout = layout
        events_df = daily_changes.get_last_daily_events(staged_df, requests_df, layout)
        table_name = workspace.beside_store
        change_log_df = daily_changes.build_change_log(
            events_df, table.read(), None, layout
        )
        counts_df = daily_changes.daily_counts(change_log_df, table.read()).withColumn(
            "start_no", lit(0)
        )
        self._days = workspace.append_table(
            table_name("days"), f"{DAY_COLUMN} date, applied long, late long"
        )
        self._accounts = workspace.append_table(
            table_name("daily_changes"), change_log_df.schema
        )
        self._counts = workspace.append_table(
            table_name("daily_counts"), counts_df.schema
        )
        self._rejected = workspace.append_table(
            table_name("rejected_rows"), staged_df.schema
        )

    def apply_until(self, last_day: date = date.max) -> None:
        """Apply all pending days up to and including ``last_day``.

        The last applied day is reprocessed if it has new rows, since it may have been incomplete.
        New rows for any earlier day are counted as ``late`` and are not applied.
        """
        self._carry_out()
        event_times_df = self._staged.select("scraped_at").union(
            self._requests.select("requested_at")
        )
        input_counts = dict(
            event_times_df.groupBy(truncate_to_day("scraped_at")).count().collect()
        )
        applied_counts = self._applied_rows()
        watermark = max(
            (day for day, count in applied_counts.items() if count), default=date.min
        )
        changed_days = sorted(
            day
            for day, count in input_counts.items()
            if count > applied_counts.get(day, 0)
        )
        late_counts = {
            day: input_counts[day] - applied_counts.get(day, 0)
            for day in changed_days
            if day < watermark
        }
        if late_counts:
            log.warning(
                "%d rows came too late for days that are applied",
                sum(late_counts.values()),
            )
        if pending_days := [
            day for day in changed_days if watermark <= day <= last_day
        ]:
            applied_counts |= {day: input_counts[day] for day in pending_days}
            rows = [
                (day, applied_counts.get(day, 0), late_counts.get(day, 0))
                for day in applied_counts | late_counts
            ]
            self._days.append(
                self._days.spark.createDataFrame(rows, self._days.schema).coalesce(1)
            )
            self._write_account(
                pending_days[0], pending_days[-1], str(self._days.version)
            )
            self._carry_out()

    def counts(self) -> DataFrame:
        """Return the latest counts for each source and applied day with events."""
        return latest_by_key(
            self._counts.read(), [SOURCE_KEY, DAY_COLUMN], ["start_no"]
        ).drop("start_no")

    def _applied_rows(self) -> dict[date, int]:
        """Return the number of input rows per day covered by the change log.

        The latest change log commit's tag is the version of the days table with these counts.
        """
        if not self._accounts.commits:
            return {}
        days_version = int(self._accounts.commits[-1].tag)
        return dict(
            self._days.read(days_version, days_version)
            .select(DAY_COLUMN, "applied")
            .collect()
        )

    def _write_account(self, first: date, last: date, tag: str) -> None:
        staged_df = self._staged.filter(_in_date_range("scraped_at", first, last))
        requests_df = self._requests.filter(_in_date_range("requested_at", first, last))
        self._rejected.append_new(
            store.rows_without_key(staged_df, self._layout), STAGED_ROW_KEY
        )
        prior_log_df = self._accounts.read().filter(
            col(DAY_COLUMN) == lit(str(first)).cast("date")
        )
        events_df = daily_changes.get_last_daily_events(
            staged_df, requests_df, self._layout
        )
        with cached(events_df, fill=False) as events_df:
            stored_df = self._table.matching(events_df.select(*self._table.key))
            self._accounts.append(
                daily_changes.build_change_log(
                    events_df, stored_df, prior_log_df, self._layout
                ),
                tag,
            )

    def _carry_out(self) -> None:
        version = self._accounts.version
        if version and not self._counts.find(tag := f"account_{version}"):
            change_log_df = self._accounts.read(version)
            self._table.merge(
                *daily_changes.net_changes(change_log_df, self._layout), tag
            )
            counts_df = daily_changes.daily_counts(change_log_df, self._table.read())
            self._counts.append(counts_df.withColumn("start_no", lit(version)), tag)


def apply_daily_changes(
    spark: SparkSession,
    data_dir: str,
    out: OutputTarget = None,
    last_day: date = date.max,
) -> DataFrame:
    """Apply each new day's loads and confirmed deletes, and return the daily change counts.

    Only the last event per key and day is applied. For each source and day, the result has the
    number of keys inserted, updated, unchanged, deleted and not found, and the final row count.
    """
    workspace, table = open_store(spark, data_dir, out)
    input_dfs = (
        read_dataset(spark, data_dir, name)
        for name in ("staged_rows", "delete_requests")
    )
    ledger = DailyLedger(*input_dfs, table, workspace)
    ledger.apply_until(last_day)
    return ledger.counts()

"""Idempotent publishing of work units, such as files or daily runs, across job restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clareira.execution import (
    TABLE_ROWS,
    cached,
    shuffled_over,
    partition_count_for_rows,
)
from clareira.operators.keyed import key_range_predicate
from clareira.sources.tables import AppendTable
from clareira.sources.topics import MessageRenderer, Topic, unchanged


def _repartition_and_sort(df: DataFrame, order: Sequence[str], tasks: int) -> DataFrame:
    """Range-partition ``df`` into ``tasks`` sorted partitions.

    The explicit count prevents coalescing, since a few units can expand into many messages.
    """
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


class Outbox:
    """A topic with two tables that track the keys of its ``begun`` and ``finished`` work units.

    Finished units are skipped before their messages are rendered. The topic itself is read only
    when an earlier attempt may have published some of the messages.
    """

    def __init__(self, topic: Topic, begun: AppendTable, finished: AppendTable):
        self.topic = topic
        self.begun = begun
        self.finished = finished

    def send(
        self,
        units_df: DataFrame,
        render: MessageRenderer,
        order: Sequence[str],
        scope: Sequence[str],
        on_sent: Callable[[DataFrame], None] | None = None,
        select_revised: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda messages_df, _: messages_df,
        load: Callable[[DataFrame], DataFrame] = unchanged,
        size: Column | int = TABLE_ROWS,
    ) -> None:
        """Render and publish the messages of the unfinished units, sorted by ``order``.

        Messages keep their unit's ``order`` columns and have a ``row_no``. Units with equal
        ``scope`` values are attempts at the same work: a later attempt sends only the messages
        that ``select_revised`` returns, given those already sent. ``on_sent`` receives the unit
        keys before they are marked as finished. If no units are pending, nothing is written.

        ``render`` runs twice, to count the messages and to write them, so any external data it
        needs is best added by ``load``, which runs once beforehand. ``size`` is the estimated
        number of messages per unit. The task count scales with its sum over the pending units,
        including on retries, so a large backlog does not increase the size of each task.
        """
        key = self.finished.schema.names
        started_df = self.begun.read()
        is_first_run = not self.begun.version
        pending_df = self.finished.lacking(units_df.select(*key), key)
        if not is_first_run and pending_df.isEmpty():
            return
        pending_df = self.begun.append(pending_df)
        spark = units_df.sparkSession
        sizes_df = units_df.select(*key, lit(size).alias("_size"))
        total_size = (
            (sizes_df if is_first_run else sizes_df.join(pending_df, key))
            .agg(F.sum("_size"))
            .first()[0]
        )
        tasks = partition_count_for_rows(spark, total_size or 0)
        with shuffled_over(spark, tasks):
            pending_units_df = (
                units_df
                if is_first_run
                else units_df.join(pending_df, key, "left_semi")
            )
            loaded_df = load(_repartition_and_sort(pending_units_df, order, tasks))
            if (
                is_first_run
                or pending_df.join(started_df, list(scope), "left_semi").isEmpty()
            ):
                self.topic.publish(loaded_df, render)
            else:
                sent_df = self.topic.read().filter(
                    key_range_predicate(pending_df, scope[0])
                )
                with cached(
                    select_revised(render(loaded_df), sent_df), fill=False
                ) as messages_df:
                    unsent_df = self.topic.unsent(messages_df)
                    self.topic.publish(
                        _repartition_and_sort(unsent_df, [*order, "row_no"], tasks)
                    )
        if on_sent:
            on_sent(pending_df)
        self.finished.append(pending_df)

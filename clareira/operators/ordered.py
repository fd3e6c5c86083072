"""Running aggregates over ordered groups that may be too large for one task.

A window function sends a whole group to one task. Here about one row in a million is sampled by a
hash of its key and order columns and used as a boundary that splits its group into blocks,
regardless of how the timestamps or offsets are distributed. One window runs within each block, and
a second runs over one or two rows per block of the split groups. The partition count grows with the
number of boundaries, so each task processes only a few blocks, or one group's list of blocks. If no
group is split, a single window is used.

Sampling the boundaries takes a separate pass over the key and order columns, which must not be
null. Any DataFrame with those columns works, so pass one that is cheaper to compute as ``like``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clareira.execution import cached, partition_count_for_rows
from clareira.functions.cells import ColumnOrName, to_column
from clareira.operators.keyed import skew_safe_join

BLOCK_ROWS_SETTING = "spark.clareira.ordered.blockRows"

_DEFAULT_BLOCK_ROWS = 1_000_000
# Broadcasting this many block boundaries takes a few megabytes.
_MOST_BROADCAST_CUTS = 100_000


class RunningAggregate(NamedTuple):
    """An aggregate ``fold`` (``F.sum``, ``F.min`` or ``F.max``) of ``value`` over a window frame.

    The ``before`` and ``after`` frames exclude the current row and produce null when empty.
    """

    fold: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    over: Literal["before", "after", "all"] = "before"


def assign_blocks(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame | None:
    """Add ``_block`` (ascending by ``order``) and ``_is_cut``; return None if no group is split."""
    return _split_into_blocks(rows, key, order, like)[0]


def _split_into_blocks(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None,
    block_rows: int = _DEFAULT_BLOCK_ROWS,
    weight: float = 1,
) -> tuple[DataFrame | None, int]:
    """Return the :func:`assign_blocks` result and a partition count based on the boundary count."""
    block_rows = int(rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, None) or block_rows)
    sampled = (like or rows).filter(pmod(xxhash64(*key, *order), block_rows) == 0)
    if sampled.isEmpty():
        return None, 0
    sort_key = struct(*order)
    boundaries = sampled.groupBy(*key).agg(
        sort_array(collect_set(sort_key)).alias("_cuts")
    )
    max_count, total_count = boundaries.agg(
        F.max(size("_cuts")), F.sum(size("_cuts"))
    ).first()
    if total_count <= _MOST_BROADCAST_CUTS:
        # Without the hint, Spark would only choose a broadcast after shuffling all rows by key.
        boundaries = broadcast(boundaries)
    block = col("_block")
    assigned = skew_safe_join(rows, boundaries, key, "left").withColumn(
        "_block", lit(0)
    )
    # Binary search for the number of boundaries at or before the row, unrolled to allow codegen.
    # Never filter on the result: the optimizer would inline each step three times.
    for step in (2**bit for bit in reversed(range(max_count.bit_length()))):
        is_past = get("_cuts", block + step - 1) <= sort_key
        assigned = assigned.withColumn(
            "_block", when(is_past, block + step).otherwise(block)
        )
    blocks = assigned.select(
        *rows.columns, "_block", isnotnull("_cuts").alias("_is_cut")
    )
    return blocks, partition_count_for_rows(
        rows.sparkSession, round(total_count * block_rows * weight)
    )


def filter_changed_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: ColumnOrName,
    like: DataFrame | None = None,
) -> DataFrame:
    """Keep each group's first row and the rows whose ``value`` differs from the ``previous`` one.

    Only the first and last rows of each block are compared across blocks, in a second window.
    ``value`` must not be null.
    """
    has_changed = ~col("previous").eqNullSafe(to_column(value))
    blocks, num_partitions = _split_into_blocks(rows, key, order, like)
    if blocks is None:
        group_window = Window.partitionBy(*key).orderBy(*order)
        return rows.withColumn("previous", lag(value).over(group_window)).filter(
            has_changed
        )
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    lagged = blocks.repartition(num_partitions, *key, "_block").withColumns(
        {
            "previous": lag(value).over(block_window),
            "_is_last": lead(value).over(block_window).isNull(),
        }
    )
    is_edge = isnull("previous") | col("_is_last")
    edge_window = Window.partitionBy(*key, when(~is_edge, col("_block"))).orderBy(
        *order
    )
    candidates = lagged.filter(is_edge | has_changed).withColumn(
        "previous", coalesce("previous", lag(value).over(edge_window))
    )
    return candidates.filter(has_changed).select(*rows.columns, "previous")


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    block_rows: int = _DEFAULT_BLOCK_ROWS,
    weight: float = 1,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` within each ``key`` group, sorted ascending by ``order``.

    A second window runs over the block subtotals, and its result is joined and merged into each
    row. The largest block holds several times ``block_rows``, so use a lower value for wide rows.
    Each row counts as ``weight`` ordinary rows when choosing the partition count.
    """
    values = {name: to_column(agg.value) for name, agg in aggregates.items()}
    blocks, num_partitions = _split_into_blocks(
        rows, key, order, like, block_rows, weight
    )
    if blocks is None:
        return _apply_window_aggregates(
            rows.withColumns(values), key, order, aggregates
        )
    prepared = blocks.withColumns(values)
    block_key = [*key, "_block"]
    subtotals = (
        prepared.filter("_is_cut")
        .groupBy(*block_key)
        .agg(*[agg.fold(name).alias(name) for name, agg in aggregates.items()])
    )
    within_block = _apply_window_aggregates(
        prepared.repartition(num_partitions, *block_key), block_key, order, aggregates
    )
    across_blocks = _apply_window_aggregates(
        subtotals, key, ["_block"], aggregates
    ).withColumnsRenamed({name: f"_outside_{name}" for name in aggregates})
    merged_cols = [
        _merge_aggregates(agg, col(name), col(f"_outside_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return within_block.join(across_blocks, block_key, "left").select(
        *rows.columns, *merged_cols
    )


def _apply_window_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    preceding = (Window.unboundedPreceding, -1)
    # Spark evaluates a growing frame in one pass but a shrinking one in quadratic time.
    frames = {
        "all": window,
        "before": window.orderBy(*order).rowsBetween(*preceding),
        "after": window.orderBy(*map(desc, order)).rowsBetween(*preceding),
    }
    return rows.withColumns(
        {
            name: agg.fold(name).over(frames[agg.over])
            for name, agg in aggregates.items()
        }
    )


def _merge_aggregates(
    agg: RunningAggregate, within_block: Column, across_blocks: Column
) -> Column:
    if agg.over == "all":
        return coalesce(across_blocks, within_block)
    if agg.fold is F.sum:
        return coalesce(within_block + across_blocks, within_block, across_blocks)
    return (least if agg.fold is F.min else greatest)(within_block, across_blocks)


def row_index_in_partition() -> Column:
    """Return the 0-based row index in the partition, which Spark keeps in the ID's low 33 bits."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


@contextmanager
def numbered(
    rows: DataFrame,
    name: str,
    first: int = 0,
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows numbered consecutively in partition and row order, along with the row count.

    The rows are not shuffled: each partition's offset is the total size of the preceding ones. The
    input stays cached while the context is open, so that counting and numbering see the same rows.

    If ``expand`` is given, its output is numbered instead. That output is never cached, and
    counting it evaluates few of its columns. ``expand`` must be deterministic and must not shuffle.
    """
    with cached(rows, fill=False) as cached_df:
        expanded = expand(cached_df)
        sizes = dict(expanded.groupBy(spark_partition_id()).count().collect())
        ordered_sizes = (sizes.get(pid, 0) for pid in range(max(sizes, default=0) + 1))
        offsets = from_json(
            lit(str(list(accumulate(ordered_sizes, initial=first)))), "array<bigint>"
        )
        start, end = (get(offsets, spark_partition_id() + step) for step in (0, 1))
        count_mismatch_error = raise_error("the rows changed after they were counted")
        checked_index = when(col(name) < end, col(name)).otherwise(count_mismatch_error)
        indexed = expanded.withColumn(name, start + row_index_in_partition())
        yield indexed.withColumn(name, checked_index), sum(sizes.values())

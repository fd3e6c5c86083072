"""Connected components of a similarity graph within groups, without materialising all pairs.

Tasks compare the members of bounded-size *tiles* and return only a spanning forest. A large group
is first split into blocks that share a few anchor members, which links a large cluster of near
duplicates in linear time. Only members outside the group's largest component are then compared with
the rest, block by block, so no link is missed. This second pass is quadratic in the number of
unlinked members, so a group with many of them is first partitioned so that no link can cross parts.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clareira.execution import Materializer, default_partition_count
from clareira.llm.corpus import hint_shuffle_hash, join_salted
from clareira.operators.components import connected_components
from clareira.operators.keyed import skew_safe_join

# Takes a tile's payloads and returns a comparator: (member index, candidate indices) -> similarity mask.
ComparatorFactory = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]

# Maps members (id, label) to rows (id, part) so that similar members with different labels share a part.
Splitter = Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 256
_BLOCK_BYTES = 4 * 2**20
_NUM_ANCHORS = 8
_MAX_UNLINKED_BLOCKS = 4
_TILE_KEY = ("group", "low", "high")


def _spanning_forest(
    members: list[dict], compare: ComparatorFactory
) -> Iterator[tuple[int, int]]:
    """Return spanning forest edges between member labels, skipping pairs that are already connected."""
    initial_labels = np.array([member["label"] for member in members])
    labels = initial_labels.copy()
    is_similar = compare([member["payload"] for member in members])
    for i in range(len(members) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        if len(candidates) and len(
            matched_labels := labels[candidates[is_similar(i, candidates)]]
        ):
            labels[np.isin(labels, [labels[i], *matched_labels])] = min(
                labels[i], matched_labels.min()
            )
    return (
        (old, new)
        for old, new in set(zip(initial_labels.tolist(), labels.tolist()))
        if old != new
    )


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, compare: ComparatorFactory
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
            for row in batch.slice(start, BLOCK_ROWS).to_pylist()
        )
        tiles = (list(members) for _, members in groupby(rows, itemgetter(*_TILE_KEY)))
        for links in batched(
            (link for tile in tiles for link in _spanning_forest(tile, compare)), 10_000
        ):
            yield pa.record_batch(
                [pa.array(endpoints) for endpoints in zip(*links)], names=["a", "b"]
            )

    return (
        assignments.join(payloads, "id")
        .select(*_TILE_KEY, "label", "payload")
        .repartition(default_partition_count(assignments.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(link_partition, "a bigint, b bigint")
    )


def _hash_bucket(num_buckets: Column, seed: int) -> Column:
    return pmod(xxhash64("id", "group", lit(seed)), num_buckets)


def _block_count(weight: Column) -> Column:
    return ceil(weight / _BLOCK_BYTES)


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)


def _assign_anchored_blocks(members: DataFrame) -> DataFrame:
    is_anchor = _hash_bucket(col("size"), 0) < _NUM_ANCHORS
    num_blocks = col("blocks")
    block_ids = when(is_anchor, _index_sequence(num_blocks)).otherwise(
        array(_hash_bucket(num_blocks, 1))
    )
    assignments = members.select("group", "id", explode(block_ids).alias("low"))
    return assignments.withColumns({"high": col("low"), "label": col("id")})


def _plan_group_blocks(large_groups: DataFrame) -> DataFrame:
    """Return each group's largest component by weight, and the block counts inside and outside it."""
    component_weights = large_groups.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    return component_weights.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("main"),
        _block_count(F.max("weight")).alias("main_blocks"),
        _block_count(F.sum("weight") - F.max("weight")).alias("loose_blocks"),
    )


def _split_unlinked_groups(
    large_groups: DataFrame, split: Splitter, keep: Materializer
) -> DataFrame:
    """Replace each group that has many unlinked members with the subgroups produced by ``split``."""
    needs_split = (col("loose_blocks") > _MAX_UNLINKED_BLOCKS).alias("is_crowd")
    split_flags = keep(_plan_group_blocks(large_groups).select("group", needs_split))
    if split_flags.filter("is_crowd").isEmpty():
        return large_groups
    flagged = join_salted(large_groups, split_flags, "group", "id")
    to_split = flagged.filter("is_crowd")
    unchanged = flagged.filter(~col("is_crowd"))
    subgroups = to_split.join(
        hint_shuffle_hash(split(to_split.select("id", "label").distinct())), "id"
    )
    subgroups = subgroups.withColumn("group", xxhash64("group", "part"))
    return keep(
        unchanged.select(*large_groups.columns).union(
            subgroups.select(*large_groups.columns)
        )
    )


def _build_remaining_tiles(large_groups: DataFrame, keep: Materializer) -> DataFrame:
    """Build tiles covering every pair in a group, except pairs within its largest component."""
    unlinked_blocks = col("loose_blocks")
    main_blocks = col("main_blocks")
    is_main = col("label") == col("main")
    assignments = skew_safe_join(
        large_groups,
        _plan_group_blocks(large_groups).filter(unlinked_blocks > 0),
        ["group"],
    ).select(
        "group",
        "id",
        "label",
        when(is_main, unlinked_blocks + _hash_bucket(main_blocks, 2))
        .otherwise(_hash_bucket(unlinked_blocks, 2))
        .alias("own"),
        explode(
            _index_sequence(
                when(is_main, unlinked_blocks).otherwise(unlinked_blocks + main_blocks)
            )
        ).alias("other"),
    )
    # Diagonal tiles are unnecessary: pairs within a block are compared in every tile that contains it.
    block_pair = least("own", "other").alias("low"), greatest("own", "other").alias(
        "high"
    )
    return keep(
        assignments.filter(col("own") != col("other")).select(
            "group", "id", "label", *block_pair
        )
    )


def similar_components(
    groups: DataFrame,
    payloads: DataFrame,
    compare: ComparatorFactory,
    split: Splitter,
    keep: Materializer,
    known_links: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each linked ``node`` with its component's ``root`` (lowest id). Roots have no row.

    ``groups`` has columns (``group``, ``id``, ``bytes``) and ``payloads`` has (``id``, ``payload``).
    Two ids are linked if they share a group and ``compare`` finds their payloads similar, or if they
    form an edge (``a``, ``b``) in ``known_links``. A block holds about ``block_rows`` members, or
    fewer if their payload ``bytes`` are large. Members separated by ``split`` are not compared again.
    """
    weight = greatest("bytes", lit(_BLOCK_BYTES // block_rows))
    groups = groups.select("group", "id", weight.alias("weight"))
    group_sizes = groups.groupBy("group").agg(
        F.count("*").alias("size"), _block_count(F.sum("weight")).alias("blocks")
    )
    members = keep(skew_safe_join(groups, group_sizes, ["group"]))
    payloads = keep(
        payloads.join(
            hint_shuffle_hash(members.select("id").distinct()), "id", "left_semi"
        )
    )
    links = _link_tiles(_assign_anchored_blocks(members), payloads, compare)
    components = connected_components(
        links.union(known_links) if known_links else links, keep
    )
    large_groups = members.filter(col("blocks") > 1).join(
        components.toDF("id", "root"), "id", "left"
    )
    large_groups = keep(
        large_groups.select(
            "group", "id", "weight", coalesce("root", "id").alias("label")
        )
    )
    if large_groups.isEmpty():
        return components
    tiles = _build_remaining_tiles(
        _split_unlinked_groups(large_groups, split, keep), keep
    )
    if tiles.isEmpty():
        return components
    remaining_links = _link_tiles(tiles, payloads, compare)
    return connected_components(remaining_links.union(components), keep)

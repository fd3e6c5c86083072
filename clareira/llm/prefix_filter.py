"""Partition sets for an exact similarity join, using size and prefix filtering.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Under a
global element ordering, the overlap of two sets is bounded by the number of elements each has left
from their first common element onwards. Rare elements are ordered first, so a passage shared by all
sets comes last, where too few elements remain for it to make two sets a candidate pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from clareira.execution import Materializer
from clareira.llm.corpus import join_salted
from clareira.operators.components import connected_components

_BROADCAST_ROWS = 250_000


def _join_by_element(entries: DataFrame, element_stats: DataFrame) -> DataFrame:
    """Join narrow, materialized per-element statistics, using a broadcast or salted join.

    The join key can be heavily skewed, since every set may contain the same element.
    """
    if element_stats.count() <= _BROADCAST_ROWS:
        return entries.join(broadcast(element_stats), "element")
    return join_salted(entries, element_stats, "element", "id")


def _build_prefixes(
    sets: DataFrame, threshold_pct: int, keep: Materializer
) -> DataFrame:
    """Return each set's prefix elements, with the maximum size of a set first matched at each."""
    set_key = ["id", "content", "size"]
    sized_sets = sets.withColumns(
        {"content": xxhash64("elements"), "size": F.size("elements")}
    )
    entries = keep(sized_sets).select(
        *set_key, "label", explode("elements").alias("element")
    )
    # Elements seen under only one label are ordered first; no cross-label pair can share them.
    counts = entries.groupBy("element").agg(
        count("*").alias("holders"),
        (F.min("label") < F.max("label")).alias("is_shared"),
    )
    shared = _join_by_element(
        entries, keep(counts.filter("is_shared").drop("is_shared"))
    )
    rarest_last = sort_array(collect_list(struct("holders", "element")), asc=False)
    ordered = shared.groupBy(*set_key).agg(
        array_distinct(rarest_last["element"]).alias("order")
    )
    exploded = ordered.select(
        "id", "size", posexplode("order").alias("after", "element")
    )
    size = col("size").cast("bigint")
    max_overlap = col("after").cast("bigint") + 1
    max_match_size = (
        floor(max_overlap * (100 + threshold_pct) / threshold_pct) - size
    ).alias("largest_partner")
    prefixes = exploded.filter(100 * max_overlap >= threshold_pct * size)
    return keep(prefixes.select("id", "size", "element", max_match_size))


def partition_sets(
    sets: DataFrame, threshold_pct: int, keep: Materializer
) -> DataFrame:
    """Assign each ``id`` in ``sets`` (``id``, ``label``, ``elements``) to a single ``part``.

    Two sets with different labels and a Jaccard similarity of at least ``threshold_pct`` percent
    are in the same part. A set with no possible match may be omitted. Pairs are never enumerated,
    so the work is linear in the number of elements. An id may have several sets, which then share
    its part.
    """
    prefixes = _build_prefixes(sets, threshold_pct, keep)
    element_stats = prefixes.groupBy("element").agg(
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("most_size"),
        F.min("id").alias("first"),
    )
    candidates = _join_by_element(prefixes, keep(element_stats)).filter(
        (col("largest_partner") >= col("least_size"))
        & (col("size") <= col("most_size"))
    )
    components = connected_components(
        candidates.select("id", "first").toDF("a", "b"), keep
    )
    return (
        components.select(explode(array("node", "root")), "root")
        .toDF("id", "part")
        .distinct()
    )

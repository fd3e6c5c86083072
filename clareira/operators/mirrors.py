"""Finding the sources that republish one another's figures.

A *print* is one year's complete state figures, and two sources are linked if they hold
``min_shared`` equal prints. Listing the pairs that share a print would be quadratic in a
much-copied table, so sources are paired only on prints that a handful hold. For the others:

1. Sources with exactly the same much-copied prints are folded into one weighted *profile*,
   whatever rare prints they have besides.
2. Profiles are packed into *tiles* of bounded size, likely partners together.
3. Two tiles that may hold a link are compared by one matrix product, which gives each profile's
   number of partners and just enough edges to keep the linked profiles connected.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clareira.execution import materialize, scratch, default_partition_count
from clareira.layout import AMAZON, SOURCE_KEY, Layout
from clareira.operators.components import connected_components
from clareira.operators.keyed import skew_safe_join
from clareira.operators.reports import count_rows

# Executors receive the tile comparison with the task, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FINGERPRINTS_PER_MATMUL = 4096


def find_mirror_groups(
    sources: DataFrame,
    years: DataFrame,
    min_shared: int = 3,
    tile_size: int = 512,
    rare_holders: int = 16,
    layout: Layout = AMAZON,
) -> DataFrame:
    """For each of ``sources``: its group's lowest source and size, and its own direct ``links``."""
    with scratch(years.sparkSession) as keep:
        members = keep(_shared_fingerprints(years, min_shared, rare_holders, layout))
        tiled = keep(
            _assign_tiles(_build_profiles(members, min_shared), min_shared, tile_size)
        )
        found = keep(_compare_tiles(tiled, min_shared))
        folded = keep(
            skew_safe_join(members, tiled, ["prints"]).select(SOURCE_KEY, "profile")
        )
        paired = keep(_find_rare_links(members, min_shared))

        # Every profile is linked to itself, which counts its copies and the source in question.
        by_profile = found.groupBy("profile").agg(
            (F.sum("partners") - 1).alias("links")
        )
        counted = skew_safe_join(folded, by_profile, ["profile"]).select(
            SOURCE_KEY, "links"
        )
        counted = counted.union(paired.select(SOURCE_KEY, lit(1)))
        links = counted.groupBy(SOURCE_KEY).agg(F.sum("links").alias("links"))
        edges = (
            folded.union(paired)
            .union(found.select("profile", "neighbour"))
            .toDF("a", "b")
        )
        roots = connected_components(edges, keep).withColumnRenamed("node", SOURCE_KEY)
        grouped = sources.join(roots, SOURCE_KEY, "left").join(
            links, SOURCE_KEY, "left"
        )
        grouped = grouped.withColumn("group_id", coalesce("root", SOURCE_KEY)).fillna(
            0, ["links"]
        )
        others = roots.groupBy(col("root").alias("group_id")).count()
        size = (coalesce("count", lit(0)) + 1).alias("group_size")
        sized = skew_safe_join(grouped, others, ["group_id"], "left")
        return materialize(sized.select(SOURCE_KEY, "group_id", size, "links"))


def _build_profiles(members: DataFrame, min_shared: int) -> DataFrame:
    """The distinct lists of much-copied ``prints`` that are long enough for a link on their own."""
    enough = members.filter(F.size("prints") >= min_shared).groupBy("prints")
    return enough.agg(F.min(SOURCE_KEY).alias("profile"), count("*").alias("weight"))


def _find_rare_links(members: DataFrame, min_shared: int) -> DataFrame:
    """Both ways round, the pairs of sources that need their rare prints to be linked."""
    held = members.select(SOURCE_KEY, explode("rare_prints").alias("print"))
    pairs = held.join(held.toDF("partner", "print"), "print").filter(
        f"{SOURCE_KEY} != partner"
    )
    copied = members.select(SOURCE_KEY, "prints")
    both = (
        pairs.groupBy(SOURCE_KEY, "partner")
        .count()
        .join(copied, SOURCE_KEY)
        .join(copied.toDF("partner", "partner_prints"), "partner")
    )
    lacking = min_shared - F.size(array_intersect("prints", "partner_prints"))
    return both.filter(lacking.between(1, col("count"))).select(SOURCE_KEY, "partner")


def _shared_fingerprints(
    years: DataFrame, min_shared: int, rare_holders: int, layout: Layout
) -> DataFrame:
    """Each source's much-copied ``prints``, rarest first, and its shared ``rare_prints``."""
    figures = ["year_no", *layout.states]
    any_cleared = sum(F.abs(col(state).cast("bigint")) for state in layout.states) > 0
    complete = years.filter(any_cleared).select(SOURCE_KEY, *figures)
    holders = complete.groupBy(*figures).agg(
        count("*").alias("holders"), F.min(SOURCE_KEY).alias("first_holder")
    )
    shared = skew_safe_join(complete, holders.filter(col("holders") > 1), figures)
    # A source has one row per year, so a holder and a year name a print exactly, and a source's
    # list has at most 10,000 entries.
    name = concat_ws("/", "first_holder", "year_no").alias("name")
    is_rare = col("holders") <= rare_holders
    prints = sort_array(collect_list(when(~is_rare, struct("holders", name))))["name"]
    rare = collect_list(when(is_rare, name))
    listed = shared.groupBy(SOURCE_KEY).agg(
        prints.alias("prints"), rare.alias("rare_prints")
    )
    return listed.filter(F.size("prints") + F.size("rare_prints") >= min_shared)


def _assign_tiles(profiles: DataFrame, min_shared: int, tile_size: int) -> DataFrame:
    """Add a ``tile``, and the ``telling`` prints: all but the ``min_shared`` - 1 most common.

    Linked profiles always have a telling print in common, so a figure that half the world repeats
    brings no tiles together.
    """
    telling = F.slice("prints", 1, F.size("prints") - (min_shared - 1))
    homed = profiles.withColumn("telling", telling).withColumn(
        "home", element_at("telling", -1)
    )
    parts = ceil(col("residents") / tile_size)
    tile = concat_ws("#", "home", pmod(xxhash64("profile"), parts))
    counted = skew_safe_join(homed, count_rows(homed, ["home"], "residents"), ["home"])
    return counted.select(*profiles.columns, "telling", tile.alias("tile"))


def _compare_tiles(tiled: DataFrame, min_shared: int) -> DataFrame:
    """Per profile and tile compared: the ``partners`` there, and a connected ``neighbour``."""
    holdings = tiled.select("tile", explode("telling").alias("print")).distinct()
    meetings = (
        holdings.toDF("low", "print")
        .join(holdings.toDF("high", "print"), "print")
        .filter(col("low") <= col("high"))
        .select("low", "high")
        .distinct()
    )
    seats = meetings.withColumn("tile", explode(array_distinct(array("low", "high"))))
    is_low = (col("tile") == col("low")).alias("is_low")
    # Under a key of its own the repartition below is kept, not merged away with the one above.
    meeting = concat_ws("|", "low", "high").alias("meeting")
    seated = seats.join(tiled, "tile").select(
        meeting, is_low, "profile", "weight", "prints"
    )

    def compare(profiles: pa.Table) -> pa.Table:
        return compare_profiles(profiles, min_shared)

    apart = seated.repartition(
        default_partition_count(tiled.sparkSession), "meeting"
    ).groupBy("meeting")
    return apart.applyInArrow(
        compare, "profile bigint, partners bigint, neighbour bigint"
    )


def compare_profiles(meeting: pa.Table, min_shared: int) -> pa.Table:
    """Compare the profiles of one tile with those of another, or with themselves."""
    profiles = meeting["profile"].to_numpy()
    weights = meeting["weight"].to_numpy()
    is_low = meeting["is_low"].to_numpy(zero_copy_only=False)
    low = np.flatnonzero(is_low)
    high = low if is_low.all() else np.flatnonzero(~is_low)

    prints = meeting["prints"].combine_chunks()
    holder = np.repeat(np.arange(len(prints)), prints.value_lengths().to_numpy())
    code = prints.flatten().dictionary_encode().indices.to_numpy()
    shared = np.zeros((len(low), len(high)), np.float32)
    for start in range(0, code.max() + 1, _FINGERPRINTS_PER_MATMUL):
        chosen = (code >= start) & (code < start + _FINGERPRINTS_PER_MATMUL)
        holds = np.zeros((len(profiles), code[chosen].max() - start + 1), np.float32)
        holds[holder[chosen], code[chosen] - start] = 1
        shared += holds[low] @ holds[high].T
    linked = shared >= min_shared

    partners = np.zeros(len(profiles), np.int64)
    partners[low], partners[high] = linked @ weights[high], weights[low] @ linked

    nobody = np.iinfo(np.int64).max
    lowest, settled = profiles.copy(), None
    while not np.array_equal(lowest, settled):
        settled = lowest.copy()
        lowest[low] = np.minimum(
            lowest[low], np.where(linked, lowest[high], nobody).min(axis=1)
        )
        lowest[high] = np.minimum(
            lowest[high], np.where(linked.T, lowest[low], nobody).min(axis=1)
        )
    found = pa.table({"profile": profiles, "partners": partners, "neighbour": lowest})
    return found.filter(pa.array(partners > 0))

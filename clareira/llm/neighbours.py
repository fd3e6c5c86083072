"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted on a bounded sample and every row is assigned to a leaf. Adjacent leaves are
packed into cells of bounded size, and an oversized leaf is split across several cells. A query is
routed once to each cell containing leaves it visits, and is compared only with those leaves' rows.
Large leaves are subdivided within their cell, so the fraction of rows scored falls as tables grow.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from clareira.execution import materialize, default_partition_count
from clareira.llm.cell_search import (
    SEARCH_RESULT_SCHEMA,
    IndexCell,
    to_embedding_matrix,
)
from clareira.llm.kmeans_tree import KMeansTree

_INDEX_ROW_SCHEMA = "vec_id bigint, embedding array<double>, leaf int"
_SPARK_RESULT_SCHEMA = from_arrow_schema(SEARCH_RESULT_SCHEMA)
_CELL_VISIT_SCHEMA = pa.schema(
    {
        "cell": "int64",
        "leaves": pa.list_(pa.int32()),
        "n_whole": "int32",
        "floor": "double",
    }
)
_CELL_ROWS_RANGE = (256, 32_768)
_QUERIES_PER_LANE = 32_768
_VISIT_GROWTH_FACTOR = 1.1


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one finite, non-zero vector per id, cast to doubles."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: nvl(F.abs(x) < math.inf, lit(False)))
    rows = vectors.select(col("vec_id").cast("bigint"), vector.cast("array<double>"))
    rows = rows.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return rows.groupBy("vec_id").agg(F.min(vector).alias("embedding"))


def _distinct_dimensions(vectors: DataFrame) -> list[int]:
    return vectors.agg(collect_set(F.size("embedding"))).first()[0]


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(max_rows).toArrow()


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` highest-scoring candidates for each query.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per query.
    """
    by_score = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(by_score)).where(
        col("rank") <= k
    )


def _hash_bucket(n_buckets: Column, seed: int) -> Column:
    return pmod(xxhash64("vec_id", lit(seed)), n_buckets)


def _plan_cells(
    leaf_sizes: np.ndarray, rows_per_cell: int
) -> tuple[np.ndarray, np.ndarray]:
    spans = np.maximum(1, -(-leaf_sizes // rows_per_cell))
    first_cells = np.zeros(len(leaf_sizes), np.int64)
    cell = 0
    cell_size = 0
    for leaf, size in enumerate(leaf_sizes):
        if cell_size and cell_size + size > rows_per_cell:
            cell, cell_size = cell + 1, 0
        first_cells[leaf] = cell
        cell = cell + spans[leaf] - 1
        cell_size = cell_size + size
    return first_cells, spans


@dataclass
class VectorIndex:
    """Materialized ``rows`` (``vec_id``, ``embedding``, ``leaf``), their tree and leaf sizes."""

    rows: DataFrame
    tree: KMeansTree | None
    leaf_sizes: np.ndarray
    branching: int
    leaf_rows: int

    @property
    def dimension(self) -> int:
        return self.tree.root.centres.shape[1] if self.tree else 0

    @cached_property
    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """The first cell of each leaf, and the number of cells the leaf spans."""
        partition_rows = self.leaf_sizes.sum() // default_partition_count(
            self.rows.sparkSession
        )
        return _plan_cells(
            self.leaf_sizes, int(np.clip(partition_rows, *_CELL_ROWS_RANGE))
        )

    def rows_with_cells(self) -> DataFrame:
        """Return the index rows with their assigned ``cell``.

        The cell plan is safe to broadcast: with one row per leaf, it is bounded by the sample size.
        """
        leaf_ids = np.arange(self.tree.n_leaves, dtype=np.int32)
        plan = pa.table([leaf_ids, *self.cells], names=["leaf", "first", "span"])
        joined = self.rows.join(
            broadcast(self.rows.sparkSession.createDataFrame(plan)), "leaf"
        )
        cell = col("first") + _hash_bucket(col("span"), 0)
        return joined.select(*self.rows.columns, cell.alias("cell"))

    def cell_opener(self, k: int) -> Callable[[pa.Table], IndexCell]:
        return partial(
            IndexCell, k=k, branching=self.branching, leaf_rows=self.leaf_rows
        )


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    branching: int = 16,
    leaf_rows: int = 32,
) -> VectorIndex:
    """Index ``vectors`` (``vec_id``, ``embedding``) with a tree fitted on ``sample_rows`` of them.

    A leaf holds up to ``leaf_rows`` sampled rows. Rows are dropped if their id or vector is null,
    or if the vector is zero or has a null or non-finite component. For duplicate ids, the smallest
    vector is kept. Other columns are ignored. Mixed dimensions raise ``ValueError``; use
    :func:`nearest_neighbours` for such tables.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    if len(dimensions := _distinct_dimensions(valid_vectors)) > 1:
        raise ValueError(
            f"an index holds vectors of one length, not of {sorted(dimensions)}"
        )
    sample = _sample_vectors(valid_vectors, sample_rows)
    if not len(sample):
        rows = valid_vectors.withColumn("leaf", lit(0))
        return VectorIndex(rows, None, np.zeros(0, np.int64), branching, leaf_rows)
    tree = KMeansTree.fit(to_embedding_matrix(sample), branching, leaf_rows)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.leaves_of(to_embedding_matrix(batch)))
            )

    rows = materialize(valid_vectors.mapInArrow(assign_leaves, _INDEX_ROW_SCHEMA))
    counts = rows.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(rows, tree, leaf_sizes, branching, leaf_rows)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.repartition(default_partition_count(df.sparkSession), *keys).groupBy(
        *keys
    )


def calibrate(
    index: VectorIndex, query_sample: pa.Table, k: int, target_recall: float
) -> tuple[int, float]:
    """Increase the number of leaf visits until recall on the sample reaches ``target_recall``.

    Returns the visit count and the recall achieved. The ground truth comes from a brute-force scan
    of the index.
    """
    open_cell = index.cell_opener(k)

    def scan_cell(rows: pa.Table) -> pa.Table:
        return open_cell(rows).scan(query_sample)

    scanned = _repartition_and_group(index.rows_with_cells(), "cell").applyInArrow(
        scan_cell, _SPARK_RESULT_SCHEMA
    )
    ground_truth = (
        _top_k_per_query(scanned, k).select("query_id", "leaf", "promise").toArrow()
    )
    query_ids, leaves, priorities = (
        column.to_numpy() for column in ground_truth.columns
    )

    def count_required_visits(query_id: int, vector: np.ndarray) -> np.ndarray:
        """Count the visits needed to find each true neighbour.

        Its leaf must be visited, and the priority threshold must be low enough to include its bin.
        """
        leaf_order, thresholds = map(np.array, zip(*index.tree.best_bins(vector)))
        ranks = np.argsort(leaf_order)[leaves[query_ids == query_id]]
        return np.maximum(
            ranks + 1, np.searchsorted(-thresholds, -priorities[query_ids == query_id])
        )

    required = np.concatenate(
        list(
            map(
                count_required_visits,
                query_sample["vec_id"].to_pylist(),
                to_embedding_matrix(query_sample),
            )
        )
    )
    n_visits = 1
    while (
        recall := float((required <= n_visits).mean()) if len(required) else 1.0
    ) < min(target_recall, 1):
        n_visits = math.ceil(n_visits * _VISIT_GROWTH_FACTOR)
    return n_visits, recall


def _route_queries(
    index: VectorIndex, queries: DataFrame, n_visits: int, k: int
) -> DataFrame:
    """Return one row per query and visited cell, in the format :meth:`IndexCell.search` expects.

    A query's ``floor`` is its pruning threshold: the priority of the first leaf it does not visit.
    Its top leaves are scanned in full until they cover more than ``k`` rows, which guarantees
    enough candidates.
    """
    tree = index.tree
    leaf_sizes = index.leaf_sizes.tolist()
    cells_by_leaf = [range(first, first + span) for first, span in zip(*index.cells)]

    def plan_cell_visits(vector: np.ndarray) -> Iterator[dict]:
        leaves_by_cell = defaultdict(list)
        full_scans = Counter()
        n_rows = 0
        threshold = -math.inf
        for rank, (leaf, priority) in enumerate(tree.best_bins(vector)):
            if n_rows <= k:
                n_rows += leaf_sizes[leaf]
                full_scans.update(cells_by_leaf[leaf])
            elif rank >= n_visits:
                threshold = priority
                break
            for cell in cells_by_leaf[leaf]:
                leaves_by_cell[cell].append(leaf)
        for cell, leaves in leaves_by_cell.items():
            yield {
                "cell": cell,
                "leaves": leaves,
                "n_whole": full_scans[cell],
                "floor": threshold,
            }

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names + _CELL_VISIT_SCHEMA.names
            for row_index, vector in enumerate(to_embedding_matrix(batch)):
                cell_visits = pa.RecordBatch.from_pylist(
                    list(plan_cell_visits(vector)), _CELL_VISIT_SCHEMA
                )
                query_copies = batch.take(np.full(len(cell_visits), row_index))
                yield pa.record_batch(
                    query_copies.columns + cell_visits.columns, names=names
                )

    repartitioned = queries.repartition(
        default_partition_count(queries.sparkSession), "vec_id"
    )
    return repartitioned.mapInArrow(
        route_batches,
        StructType([*queries.schema, *from_arrow_schema(_CELL_VISIT_SCHEMA)]),
    )


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return materialize(
        _filter_valid_vectors(queries).where(F.size("embedding") == index.dimension)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    calibration_queries: int = 256,
) -> DataFrame:
    """Find the approximate top ``k`` by inner product for each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, a double-precision ``score``, and the
    ``calibrated_recall`` measured against brute force on a sample of ``calibration_queries``
    queries. Ties are broken by the smaller id, and a query never matches the row with its own id.
    If there are fewer than ``k`` other rows, all are returned. Queries are validated like the rows
    in :func:`build_index`, and those whose dimension differs from the index have no candidates.
    The result is empty if there are no queries or the index is empty.
    """
    valid_queries = _prepare_queries(index, queries)
    query_sample = _sample_vectors(valid_queries, calibration_queries)
    candidates = queries.sparkSession.createDataFrame([], _SPARK_RESULT_SCHEMA)
    recall = 1.0
    if len(query_sample):
        n_visits, recall = calibrate(index, query_sample, k, target_recall)
        candidates = _search_cells(index, valid_queries, n_visits, k)
    columns = (
        "query_id",
        "rank",
        "vec_id",
        "score",
        lit(recall).alias("calibrated_recall"),
    )
    return _top_k_per_query(candidates, k).select(*columns)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Run :func:`search` on a table of mixed-dimension vectors, building one index per dimension.

    The inner product is undefined across dimensions, so a query only matches rows of its dimension.
    """
    results = (
        search(build_index(vectors.where(F.size("embedding") == dimension)), queries, k)
        for dimension in _distinct_dimensions(queries) or [0]
    )
    return reduce(DataFrame.union, results)


def estimate_scan_fraction(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    calibration_queries: int = 256,
) -> float:
    """Estimate the fraction of rows that :func:`search` scores per query at ``target_recall``.

    Returns the mean over the calibration queries, or zero if there are none.
    """
    query_sample = _sample_vectors(
        _prepare_queries(index, queries), calibration_queries
    )
    if not len(query_sample):
        return 0.0
    n_visits, _ = calibrate(index, query_sample, k, target_recall)
    candidates = _search_cells(
        index, queries.sparkSession.createDataFrame(query_sample), n_visits, k
    )
    n_scored = candidates.agg(F.sum("scored")).first()[0] or 0
    return n_scored / (len(query_sample) * int(index.leaf_sizes.sum()))


def _search_cells(
    index: VectorIndex, queries: DataFrame, n_visits: int, k: int
) -> DataFrame:
    """Cogroup each cell's rows with the queries routed to it, and search the cell.

    Queries are salted into hash buckets (the ``lane`` column) to bound the size of each group.
    """
    open_cell = index.cell_opener(k)
    n_lanes = -(-queries.count() // _QUERIES_PER_LANE)
    lane_ids = explode(sequence(lit(0), lit(n_lanes - 1)).cast("array<bigint>"))
    replicated_rows = index.rows_with_cells().withColumn("lane", lane_ids)
    routed_queries = _route_queries(index, queries, n_visits, k).withColumn(
        "lane", _hash_bucket(lit(n_lanes), 1)
    )

    def search_cell(cell_queries: pa.Table, rows: pa.Table) -> pa.Table:
        has_both_sides = len(cell_queries) and len(rows)
        return (
            open_cell(rows).search(cell_queries)
            if has_both_sides
            else SEARCH_RESULT_SCHEMA.empty_table()
        )

    left, right = (
        _repartition_and_group(df, "cell", "lane")
        for df in (routed_queries, replicated_rows)
    )
    return left.cogroup(right).applyInArrow(search_cell, _SPARK_RESULT_SCHEMA)

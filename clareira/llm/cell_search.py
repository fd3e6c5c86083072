"""Nearest-neighbour search within one cell (a bounded partition) of a vector index.

Leaves of the sampled tree grow with the table. The task holding a leaf's rows splits it further,
so the tree's depth scales with the table while the shared top levels stay small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clareira.llm.kmeans_tree import KMeansTree

# ``promise`` is the search priority of the row's bin within its ``leaf``. On a query's first row,
# ``scored`` is the number of the cell's rows that the query was compared with.
SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": "int64",
        "vec_id": "int64",
        "score": "double",
        "leaf": "int32",
        "promise": "double",
        "scored": "int64",
    }
)

_QUERY_BATCH_SIZE = 4096
_ROW_BATCH_SIZE = 256


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _rank_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, group_starts[1:]))


def _first_duplicate_indices(points: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each distinct vector."""
    group_ids = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_rank_within_group(group_ids[order]) < max_copies])


class _TopKBuffer:
    """Tracks the top ``size`` rows per query, using a small multiple of that much memory."""

    def __init__(self, query_vectors: np.ndarray, points: np.ndarray, size: int):
        self.asked = query_vectors
        self.points = points
        self.size = size
        # Matrix multiplication can round identical rows differently, so keep and rescore near ties.
        self.errors = (
            1e-12
            * np.linalg.norm(points, axis=1).max()
            * np.linalg.norm(query_vectors, axis=1)
        )
        self.bars = np.full(len(query_vectors), -np.inf)
        self.scored = np.zeros(len(query_vectors), np.int64)
        self.parts = [tuple(np.zeros(0, dtype) for dtype in (int, int, float, float))]
        self.added = 0

    def offer(
        self, queries: np.ndarray, rows: np.ndarray, priorities: np.ndarray
    ) -> None:
        approx_scores = self.asked[queries] @ self.points[rows].T
        query, row = np.nonzero(approx_scores >= self.bars[queries, None])
        self.parts.append(
            (queries[query], rows[row], approx_scores[query, row], priorities[query])
        )
        self.scored[queries] += len(rows)
        self.added += len(row)
        if self.added > 2 * self.size * len(self.asked):
            self._raise_bars()
            if len(self.parts[0][0]) > 2 * self.size * len(self.asked):
                self.parts = [self.best()]

    def _raise_bars(self) -> None:
        query, _, approx_scores, _ = columns = list(
            map(np.concatenate, zip(*self.parts))
        )
        order = np.argsort(-approx_scores)
        order = order[np.argsort(query[order].astype(np.int16), kind="stable")]
        kth_best = order[_rank_within_group(query[order]) == self.size - 1]
        self.bars[query[kth_best]] = np.fmax(
            approx_scores[kth_best] - self.errors[query[kth_best]], -np.inf
        )
        meets_threshold = approx_scores >= self.bars[query]
        self.parts, self.added = [
            tuple(column[meets_threshold] for column in columns)
        ], 0

    def best(self) -> tuple[np.ndarray, ...]:
        """Return (query, row, exact score, priority), sorted by query, descending score and row."""
        self._raise_bars()
        query, row, _, priority = self.parts[0]
        score = sum(
            left[query] * right[row] for left, right in zip(self.asked.T, self.points.T)
        )
        order = np.lexsort((row, -score, query))
        order = order[_rank_within_group(query[order]) < self.size]
        return query[order], row[order], score[order], priority[order]


class IndexCell:
    """Indexes (``vec_id``, ``embedding``, ``leaf``) rows, with a subtree for each oversized leaf.

    The subtrees do not depend on row order, so a calibration stays valid for the search and across
    task retries. Among duplicate vectors, only the ``k + 1`` smallest ids can be in any query's top
    ``k``, so further duplicates are dropped and add no search cost.
    """

    def __init__(self, rows: pa.Table, k: int, branching: int, leaf_rows: int):
        rows = rows.sort_by("vec_id")
        rows = rows.take(_first_duplicate_indices(to_embedding_matrix(rows), k + 1))
        self.k, self.points = k, to_embedding_matrix(rows)
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.members = dict(_group_indices_by_value(self.leaves))
        self.subtrees: dict[int, tuple[KMeansTree, np.ndarray]] = {}
        for leaf, members in self.members.items():
            if len(members) > leaf_rows:
                tree = KMeansTree.fit(self.points[members], branching, leaf_rows)
                self.subtrees[leaf] = tree, tree.leaves_of(self.points[members])

    def search(self, probes: pa.Table) -> pa.Table:
        """Return each query's top ``k`` rows in its ``leaves``, excluding the row with its own id.

        The first ``n_whole`` leaves are scanned in full. In the rest, only bins whose priority is
        at least the query's ``floor`` are scanned.
        """
        batches = probes.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        return pa.Table.from_batches(map(self._search, batches), SEARCH_RESULT_SCHEMA)

    def scan(self, queries: pa.Table) -> pa.Table:
        """Return each query's top ``k`` rows by exhaustive search."""
        probe_columns = {"leaves": list(self.members), "n_whole": 0, "floor": -np.inf}
        for name, value in probe_columns.items():
            queries = queries.append_column(name, pa.repeat(value, len(queries)))
        return self.search(queries)

    def _search(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        query_vectors = to_embedding_matrix(probes)
        query_ids = probes["vec_id"].to_numpy()
        query_indices = np.repeat(
            np.arange(len(query_vectors)), probes["leaves"].value_lengths().to_numpy()
        )
        is_full_scan = (
            _rank_within_group(query_indices)
            < probes["n_whole"].to_numpy()[query_indices]
        )
        thresholds = np.where(
            is_full_scan, -np.inf, probes["floor"].to_numpy()[query_indices]
        )
        top_k = _TopKBuffer(query_vectors, self.points, self.k + 1)
        for leaf, indices in _group_indices_by_value(
            probes["leaves"].flatten().to_numpy()
        ):
            for queries, rows, priorities in self._bins(
                leaf, query_vectors, query_indices[indices], thresholds[indices]
            ):
                for start in range(0, len(rows), _ROW_BATCH_SIZE):
                    top_k.offer(
                        queries, rows[start : start + _ROW_BATCH_SIZE], priorities
                    )

        query, row, *_ = candidates = top_k.best()
        neighbours = np.flatnonzero(self.ids[row] != query_ids[query])
        neighbours = neighbours[_rank_within_group(query[neighbours]) < self.k]
        query, row, score, priority = (column[neighbours] for column in candidates)
        n_scored = top_k.scored[query] * (_rank_within_group(query) == 0)
        columns = [
            query_ids[query],
            self.ids[row],
            score,
            self.leaves[row],
            priority,
            n_scored,
        ]
        return pa.record_batch(columns, schema=SEARCH_RESULT_SCHEMA)

    def _bins(
        self,
        leaf: int,
        query_vectors: np.ndarray,
        query_indices: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query indices, row indices, per-query priorities) for each probed bin of a leaf."""
        if leaf in self.subtrees:
            tree, bins = self.subtrees[leaf]
            for bin_id, active, priorities in tree.bins_above(
                query_vectors[query_indices], thresholds
            ):
                yield query_indices[active], self.members[leaf][
                    bins == bin_id
                ], priorities
        elif leaf in self.members:
            yield query_indices, self.members[leaf], np.full(len(query_indices), np.inf)

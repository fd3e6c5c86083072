"""A hierarchical k-means tree with best-bin-first traversal, for maximum inner product search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 8
# A tree fitted on all its rows has less uncertainty than one fitted on a sample, so its score
# margins are scaled by this factor when priorities from the two are compared.
_KNOWN_ROWS_MARGIN_FACTOR = 0.85


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``n_clusters`` centres with Lloyd's algorithm, dropping empty clusters."""
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centre(points, centres)
        centres = np.stack(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centres[np.unique(_nearest_centre(points, centres))]


def _estimate_score_margin(points: np.ndarray, centre: np.ndarray) -> float:
    """Estimate how much the best point outscores the centre for an arbitrary unit query."""
    return float(np.sqrt(((points - centre) ** 2).mean() * 2 * np.log(len(points) + 1)))


@dataclass
class Node:
    """The centre and score margin (``reaches``) of each child, which is a node or a leaf id."""

    centres: np.ndarray
    reaches: np.ndarray
    children: list["Node | int"]


@dataclass
class KMeansTree:
    """A k-means tree with leaf ids in depth-first order, so nearby ids are spatially close."""

    root: Node
    n_leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int = 16, leaf_rows: int = 32
    ) -> "KMeansTree":
        rng, n_leaves = np.random.default_rng(0), 0

        def build_node(points: np.ndarray) -> Node:
            nonlocal n_leaves
            half_full_leaves = math.ceil(2 * len(points) / leaf_rows)
            centres = _kmeans(
                points, min(branching, half_full_leaves, len(points)), rng
            )
            assignments, margins, children = _nearest_centre(points, centres), [], []
            for cluster, centre in enumerate(centres):
                members = points[assignments == cluster]
                margins.append(
                    _estimate_score_margin(members, centre) if len(members) else 0.0
                )
                if leaf_rows < len(members) < len(points):
                    children.append(build_node(members))
                else:
                    children.append(n_leaves)
                    n_leaves += 1
            return Node(centres, np.array(margins), children)

        return cls(build_node(sample), n_leaves)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest centre at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaves[rows] = node
            elif len(rows):
                assignments = _nearest_centre(points[rows], node.centres)
                stack += [
                    (child, rows[assignments == i])
                    for i, child in enumerate(node.children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Lazily yield all leaves in best-bin-first order, prioritised by estimated inner product.

        Each leaf is paired with the minimum priority of the branches expanded so far.
        """
        norm = np.linalg.norm(query)
        sequence = 1
        min_priority = math.inf
        queue: list[tuple[float, int, Node | int]] = [(-math.inf, 0, self.root)]
        while queue:
            neg_priority, _, node = heapq.heappop(queue)
            min_priority = min(min_priority, -neg_priority)
            if isinstance(node, int):
                yield node, min_priority
                continue
            priorities = (node.centres @ query + norm * node.reaches).tolist()
            for sequence, (priority, child) in enumerate(
                zip(priorities, node.children), sequence + 1
            ):
                heapq.heappush(queue, (-priority, sequence, child))

    def bins_above(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Continue a batch of searches in a leaf's subtree, pruning branches below ``thresholds``.

        Each threshold is the priority at which that query's top-level search stopped. Yields every
        leaf reached, with the indices of the queries that reach it and the minimum priority along
        their paths. This tree must have been fitted on all rows of the parent leaf.
        """
        scaled_norms = _KNOWN_ROWS_MARGIN_FACTOR * np.linalg.norm(queries, axis=1)
        stack = [(self.root, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while stack:
            node, active, min_priorities = stack.pop()
            if isinstance(node, int):
                yield node, active, min_priorities
                continue
            priorities = node.centres @ queries[active].T + np.outer(
                node.reaches, scaled_norms[active]
            )
            priorities = np.fmin(priorities, min_priorities)
            for child, priority, mask in zip(
                node.children, priorities, priorities >= thresholds[active]
            ):
                if mask.any():
                    stack.append((child, active[mask], priority[mask]))

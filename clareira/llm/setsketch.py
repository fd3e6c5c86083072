"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element draws an exponentially distributed value per register. A register stores the minimum,
quantized on a negative log scale with base ``base``. The sketch of a union is therefore the
element-wise maximum, and the fraction of equal registers approximates the Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from clareira.llm.blocks import splitmix64

REGISTER_DTYPE = np.dtype("<u2")

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_GRID = np.linspace(0, 1, 51)


@dataclass(frozen=True)
class SetSketch:
    """Defaults follow the paper for 16-bit registers, which cover any practical cardinality."""

    registers: int = 160
    base: float = 1.001
    rate: float = 20.0

    def sketch(
        self, hashes: np.ndarray, set_ids: np.ndarray, n_sets: int
    ) -> np.ndarray:
        """Compute one row of registers per set from 64-bit element hashes and their set ids.

        Each element's values are drawn in ascending order from a Poisson process and assigned to
        random registers. An element is dropped once it cannot lower any register's minimum, which
        happens immediately for a large set.
        """
        minima = np.full((n_sets, self.registers), np.inf)
        points = np.zeros(len(hashes))
        active_sets = np.arange(n_sets)
        upper_bounds = np.full(n_sets, np.inf)
        while len(hashes):
            hashes = hashes + _GOLDEN_GAMMA
            random_bits = splitmix64(hashes)
            points -= np.log(((random_bits >> 16) + 0.5) / 2**48) / (
                self.rate * self.registers
            )
            register = ((random_bits & 0xFFFF) * self.registers >> 16).astype(np.int64)
            np.minimum.at(
                minima.reshape(-1), set_ids * self.registers + register, points
            )
            upper_bounds[active_sets] = minima[active_sets].max(axis=1)
            is_active = points < upper_bounds[set_ids]
            hashes = hashes[is_active]
            set_ids = set_ids[is_active]
            points = points[is_active]
            active_sets = set_ids[np.diff(set_ids, prepend=-1) != 0]
        levels = np.floor(1 - np.log(minima) / np.log(self.base))
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def log_likelihood(
        self,
        n_higher: np.ndarray,
        n_lower: np.ndarray,
        size_fraction: np.ndarray,
        jaccard: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity given two sketches' register counts.

        ``n_higher`` and ``n_lower`` count the registers where the first sketch is above or below
        the second. ``size_fraction`` is the first set's size divided by the sum of both sizes.
        """

        def probability(diff_fraction: np.ndarray) -> np.ndarray:
            unclipped = -np.log1p(
                -diff_fraction * (self.base - 1) / self.base
            ) / np.log(self.base)
            return np.maximum(unclipped, 1e-12)

        p_higher = probability(size_fraction - (1 - size_fraction) * jaccard)
        p_lower = probability(1 - size_fraction - size_fraction * jaccard)
        n_equal = self.registers - n_higher - n_lower
        return (
            n_higher * np.log(p_higher)
            + n_lower * np.log(p_lower)
            + n_equal * np.log(1 - p_higher - p_lower)
        )

    def estimate(
        self,
        query: np.ndarray,
        size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the joint maximum-likelihood Jaccard estimate for the query and each candidate.

        Also returns the log-likelihood ratio of that estimate to the most likely similarity at or
        above ``threshold``: zero if the estimate meets the threshold, and infinite if the set sizes
        alone rule it out.
        """
        n_higher = (query > candidates).sum(axis=1)[:, None]
        n_lower = (query < candidates).sum(axis=1)[:, None]
        size_fraction = size / (size + sizes)
        max_jaccard = np.minimum(size, sizes) / np.maximum(size, sizes)
        grid = np.column_stack(
            [np.outer(max_jaccard, _GRID), np.minimum(max_jaccard, threshold)]
        )
        likelihoods = self.log_likelihood(
            n_higher, n_lower, size_fraction[:, None], grid
        )
        estimates = np.take_along_axis(
            grid, likelihoods.argmax(axis=1)[:, None], axis=1
        )[:, 0]
        constrained_max = np.where(grid >= threshold - 1e-9, likelihoods, -np.inf).max(
            axis=1
        )
        return estimates, likelihoods.max(axis=1) - constrained_max

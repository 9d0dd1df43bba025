"""Find similar pairs in a block of vectors by counting collisions across random projections.

This is the query-aware scheme of Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015).
The vectors are projected onto many random lines and sorted along each. Two vectors collide on a
projection if one falls in the window centred on the other. Similar pairs collide on most
projections and unrelated pairs on few, so cosine similarity is only computed for pairs with enough
collisions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Window half-width, as a multiple of the maximum distance between matching unit vectors.
_WINDOW_RADII = 1.5


@dataclass(frozen=True)
class CollisionTest:
    """An LSH candidate filter, defined by its projections, window and minimum collision count."""

    threshold: float
    n_lines: int
    half_window: float
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, n_lines: int, seed: int
    ) -> CollisionTest:
        """Build the strictest test that achieves ``recall`` for pairs exactly at the threshold.

        A pair's projected difference is normally distributed with standard deviation equal to the
        distance between the vectors, so its collision count is binomial.
        """
        p_collision = math.erf(_WINDOW_RADII / math.sqrt(2))
        pmf = [
            math.comb(n_lines, count)
            * p_collision**count
            * (1 - p_collision) ** (n_lines - count)
            for count in range(n_lines)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), 1 - recall, "right"))
        max_distance = math.sqrt(2 - 2 * threshold) + 1e-7
        return cls(
            threshold, n_lines, _WINDOW_RADII * max_distance, min_collisions, seed
        )

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections on which each target falls within each query's window."""
        directions = random_lines(queries.shape[1], self.n_lines, self.seed)
        rank_type = np.min_scalar_type(len(targets))
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.n_lines)
        )
        for centres, values in zip(directions @ queries.T, directions @ targets.T):
            order = np.argsort(values)
            ranks = np.argsort(order).astype(rank_type)
            start = values.searchsorted(
                centres - self.half_window, "left", order
            ).astype(rank_type)
            end = values.searchsorted(
                centres + self.half_window, "right", order
            ).astype(rank_type)
            # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts

    def links(
        self, queries: np.ndarray, targets: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return the mask of pairs in ``pair_mask`` that pass the collision and cosine checks."""
        matches = pair_mask & (self.collisions(queries, targets) >= self.min_collisions)
        rows = np.flatnonzero(matches.any(axis=1))
        columns = np.flatnonzero(matches.any(axis=0))
        matches[np.ix_(rows, columns)] &= (
            queries[rows] @ targets[columns].T >= self.threshold
        )
        return matches


@lru_cache(maxsize=8)
def random_lines(dimensions: int, n_lines: int, seed: int) -> np.ndarray:
    """Return Gaussian projection directions, one per row, seeded to be identical across tasks."""
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (n_lines, dimensions)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), for an exact similarity self-join.

Each node splits fingerprints by Hamming distance to its vantage point. By the triangle inequality,
that distance differs by at most ``radius`` for two fingerprints within ``radius`` of each other.
Fingerprints beyond the node's boundary go to the outer branch and the rest to the inner branch.
Outer fingerprints within ``radius`` of the boundary are also replicated to the inner branch, so
every matching pair shares at least one leaf and all other cross-boundary pairs are pruned.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from streamtally.llm.arrays import find_roots

BITS = 64
VANTAGE_TRIALS = 8
# Below this many fingerprints, brute-force comparison is faster than splitting.
LEAF_SIZE = 384
# Maximum number of pairwise distances held in memory at once.
MAX_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class VantageSplit:
    """A vantage point and the distance threshold between its inner and outer branches."""

    vantage: np.uint64
    boundary: int
    radius: int

    @classmethod
    def best(
        cls, points: np.ndarray, radius: int, rng: np.random.Generator
    ) -> VantageSplit:
        """Try random vantage points and return the split that minimizes the larger branch."""
        candidates = np.concatenate(
            [
                rng.choice(points, VANTAGE_TRIALS // 2),
                rng.integers(0, 1 << BITS, VANTAGE_TRIALS // 2, np.uint64),
            ]
        )
        histograms = [
            np.bincount(np.bitwise_count(points ^ vantage), minlength=BITS + 1 + radius)
            for vantage in candidates
        ]
        cum_counts = np.cumsum(histograms, axis=1)
        max_branch_sizes = np.maximum(
            cum_counts[:, radius:], len(points) - cum_counts[:, : BITS + 1]
        )
        trial, boundary = np.unravel_index(
            max_branch_sizes.argmin(), max_branch_sizes.shape
        )
        return cls(candidates[trial], int(boundary), radius)

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split points into the inner and outer branches, which may overlap."""
        distances = np.bitwise_count(points ^ self.vantage)
        return (
            points[distances <= self.boundary + self.radius],
            points[distances > self.boundary],
        )


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree. Each leaf (a node with no ``split``) is a shard."""

    shard: int = 0
    split: VantageSplit | None = None
    children: tuple[ShardTree, ...] = ()

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, per_shard: int) -> ShardTree:
        """Split recursively, targeting at most ``per_shard`` sampled fingerprints per shard."""
        rng = np.random.default_rng(0)
        shard_ids = itertools.count()

        def build_subtree(points: np.ndarray) -> ShardTree:
            if len(points) > per_shard:
                split = VantageSplit.best(points, radius, rng)
                branches = split.branches(points)
                if max(map(len, branches)) <= 0.8 * len(points):
                    return cls(
                        split=split, children=tuple(map(build_subtree, branches))
                    )
            return cls(next(shard_ids))

        return build_subtree(np.sort(sample))

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard id with its points, including those replicated across a boundary."""
        if self.split is None:
            yield self.shard, points
        elif len(points):
            for child, branch in zip(
                self.children, self.split.branches(points), strict=True
            ):
                yield from child.route(branch)


def find_pairs_within_radius(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield all pairs of distinct ``points`` within ``radius`` in 2 x n blocks. Pairs may repeat."""
    rng, stack = np.random.default_rng(0), [points]
    while stack:
        node = stack.pop()
        if len(node) > LEAF_SIZE:
            inner, outer = VantageSplit.best(node, radius, rng).branches(node)
            if len(inner) ** 2 + len(outer) ** 2 < len(node) ** 2:
                stack += [inner, outer]
                continue
        block_rows = max(1, MAX_BLOCK_CELLS // max(1, len(node)))
        for start in range(0, len(node), block_rows):
            remaining = node[start:]
            matches = np.flatnonzero(
                np.bitwise_count(remaining[:block_rows, None] ^ remaining) <= radius
            )
            left, right = np.divmod(matches, len(remaining))
            yield remaining[np.stack([left, right])[:, left < right]]


def find_component_roots(points: np.ndarray, radius: int) -> np.ndarray:
    """Map each of the sorted, unique ``points`` to the minimum of its connected component."""
    parents = np.arange(len(points))
    pending = []
    n_pending = 0
    for pairs in find_pairs_within_radius(points, radius):
        if n_pending >= MAX_BLOCK_CELLS:
            parents = _union_components(parents, pending)
            pending = []
            n_pending = 0
        pending.append(np.searchsorted(points, pairs))
        n_pending += pairs.shape[1]
    return points[_union_components(parents, pending)] if pending else points


def _union_components(parents: np.ndarray, pair_blocks: list[np.ndarray]) -> np.ndarray:
    pairs = parents[np.concatenate(pair_blocks, axis=1)]
    while (roots_differ := pairs[0] != pairs[1]).any():
        pairs = pairs[:, roots_differ]
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        parents = find_roots(parents)
        pairs = parents[pairs]
    return parents

"""A vantage-point tree over 64-bit fingerprints under the Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class VantageTree:
    """A tree node whose leaf ids start at `first`. A node without children is the leaf with id `first`.

    Points within `limit` bits of the `vantage` point belong to the `inner` child, and all others to `outer`.
    """

    first: int
    vantage: int = 0
    limit: int = 0
    inner: "VantageTree | None" = None
    outer: "VantageTree | None" = None

    def reach(
        self, points: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaf ids with the indices of the points that may have a neighbour within `radius` in that leaf.

        By the triangle inequality, two neighbours' distances from a vantage point differ by at most `radius`.
        With radius 0, each point is routed only to the leaf that contains it.
        """
        stack = [(self, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if node.inner is None:
                yield node.first, indices
                continue
            distances = np.bitwise_count(points[indices] ^ node.vantage).astype(
                np.int16
            )
            stack.append((node.outer, indices[distances + radius > node.limit]))
            stack.append((node.inner, indices[distances - radius <= node.limit]))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that contains each point."""
        leaf_ids = np.zeros(len(points), np.int32)
        for leaf_id, indices in self.reach(points, 0):
            leaf_ids[indices] = leaf_id
        return leaf_ids


def build_vantage_tree(
    points: np.ndarray, max_leaves: int, first_leaf: int = 0
) -> VantageTree:
    """Build a tree that partitions distinct unsigned `points` roughly evenly across at most `max_leaves` leaves."""
    if max_leaves == 1 or len(points) < 2:
        return VantageTree(first_leaf)
    vantage = int(points[len(points) // 2])
    distances = np.bitwise_count(points ^ vantage)
    cumulative_counts = np.bincount(distances).cumsum()[:-1]
    limit = int(
        np.abs(
            cumulative_counts - len(points) * (max_leaves // 2) / max_leaves
        ).argmin()
    )
    inner_leaves = int(
        np.clip(
            round(max_leaves * cumulative_counts[limit] / len(points)),
            1,
            max_leaves - 1,
        )
    )
    inner = build_vantage_tree(points[distances <= limit], inner_leaves, first_leaf)
    outer = build_vantage_tree(
        points[distances > limit], max_leaves - inner_leaves, first_leaf + inner_leaves
    )
    return VantageTree(first_leaf, vantage, limit, inner, outer)

"""A k-d tree over NumPy arrays, used to partition space into cells for Spark tasks and a task's points into leaves."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np


class _Split(NamedTuple):
    axis: int
    at: float
    below: int
    above: int


@dataclass(frozen=True)
class SpaceTree:
    """A k-d tree with nodes numbered from the root, 0. Nodes with no entry in ``cuts`` are leaves.

    ``low`` and ``high`` are the corners of each node's bounding box.
    """

    cuts: dict[int, _Split]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int, least: int) -> Self:
        """Build a tree by splitting on the widest axis down to ``leaf_size``, with ``least`` or more points per leaf."""
        splits, boxes = {}, {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            plane = (
                _find_balanced_split(node_points, least)
                if len(node_points) > leaf_size
                else None
            )
            if plane is None:
                boxes[node] = (node_points.min(axis=0), node_points.max(axis=0))
                continue
            split = splits[node] = _Split(
                *plane, 2 * len(splits) + 1, 2 * len(splits) + 2
            )
            is_below = node_points[:, split.axis] < split.at
            stack += [
                (split.below, node_points[is_below]),
                (split.above, node_points[~is_below]),
            ]
        corners = np.empty((2 * len(splits) + 1, points.shape[1]))
        return cls(splits, corners, corners).around(boxes)

    def around(self, leaf_boxes: dict[int, tuple[np.ndarray, np.ndarray]]) -> Self:
        """Return a copy with bounding boxes recomputed from each leaf's given (min, max) corners."""
        low = np.full_like(self.low, np.inf)
        high = np.full_like(self.high, -np.inf)
        for leaf, corners in leaf_boxes.items():
            low[leaf], high[leaf] = corners
        for node, split in sorted(self.cuts.items(), reverse=True):
            low[node] = np.minimum(low[split.below], low[split.above])
            high[node] = np.maximum(high[split.below], high[split.above])
        return replace(self, low=low, high=high)

    def filling_space(self) -> Self:
        """Return a copy with boxes bounded only by the split planes, so they remain valid for unseen points."""
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        for node, split in sorted(self.cuts.items()):
            low[[split.below, split.above]], high[[split.below, split.above]] = (
                low[node],
                high[node],
            )
            high[split.below, split.axis] = low[split.above, split.axis] = split.at
        return replace(self, low=low, high=high)

    def members(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that contains any of ``points``, with the indices of those points."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if (split := self.cuts.get(node)) is None:
                yield node, indices
            else:
                is_below = points[indices, split.axis] < split.at
                stack += [
                    (split.below, indices[is_below]),
                    (split.above, indices[~is_below]),
                ]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        leaves = np.empty(len(points), np.int32)
        for leaf, indices in self.members(points):
            leaves[indices] = leaf
        return leaves

    def in_reach(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the ``queries`` whose search radius overlaps its bounding box.

        The squared radii in ``sq_radii`` are re-read at every node, so the caller may reduce them while iterating.
        """
        stack = [(0, np.arange(len(queries)), np.ascontiguousarray(queries.T))]
        while stack:
            node, indices, coords = stack.pop()
            deltas = coords.clip(self.low[node, :, None], self.high[node, :, None])
            deltas -= coords
            matched_idx = np.flatnonzero(
                np.einsum("ij,ij->j", deltas, deltas) <= sq_radii[indices]
            )
            if len(matched_idx) < len(indices):
                indices = indices[matched_idx]
                coords = coords.take(matched_idx, axis=1) if node in self.cuts else None
            if not len(indices):
                continue
            if (split := self.cuts.get(node)) is None:
                yield node, indices
            else:
                stack += [
                    (split.below, indices, coords),
                    (split.above, indices, coords),
                ]


def _find_balanced_split(points: np.ndarray, least: int) -> tuple[int, float] | None:
    """Find the most balanced split between two distinct values, on the widest axis that has a valid split.

    Width is the mean absolute deviation. On standardised data this favours indicator features, where the gap
    between the two values keeps a query's search radius from crossing the split.
    """
    size = len(points)
    for axis in np.argsort(-np.abs(points - points.mean(axis=0)).sum(axis=0)):
        values = np.sort(points[:, axis])
        split_idx = 1 + np.flatnonzero(values[1:] > values[:-1])
        split_idx = split_idx[(split_idx >= least) & (split_idx <= size - least)]
        if len(split_idx):
            return int(axis), float(
                values[split_idx[np.abs(split_idx - size / 2).argmin()]]
            )
    return None

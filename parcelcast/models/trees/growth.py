"""Split finding: grow a boosted tree level by level from its node histograms."""

import heapq
from dataclasses import dataclass
from typing import Literal

import numpy as np

from parcelcast.models.trees.bins import MAX_BINS
from parcelcast.models.trees.ensemble import NO_SPLIT, Trees
from parcelcast.models.trees.gradients import FIXED_POINT_SCALE, HistogramRequest
from parcelcast.schema import SEED

_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of a boosted ensemble.

    ``l2`` and ``l1`` regularise leaf values. Each tree trains on a random ``row_share`` of the rows and
    ``feature_share`` of the features. A leaf needs at least ``min_leaf_rows`` rows and a hessian sum of at
    least ``min_leaf_weight``, except in symmetric trees. ``max_leaves`` applies only to leafwise trees.
    """

    growth: Literal["depthwise", "leafwise", "symmetric"]
    trees: int
    max_depth: int
    l2: float
    l1: float = 0.0
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 0
    min_leaf_weight: float = 1.0
    max_leaves: int = 31
    max_bins: int = MAX_BINS
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.growth not in ("depthwise", "leafwise", "symmetric"):
            raise ValueError(f"unknown growth {self.growth!r}")
        if self.max_depth < 1:
            raise ValueError("max_depth must be at least 1")

    def features_of_tree(self, tree_no: int, num_features: int) -> np.ndarray:
        """Return the sorted indices of the features sampled for a tree."""
        shuffled = np.random.default_rng([self.seed, tree_no]).permutation(num_features)
        return np.sort(shuffled[: max(1, round(self.feature_share * num_features))])


class TreeBuilder:
    """Builds one ``tree`` and records its split ``gains``. The tree is complete when ``question`` is None.

    Histograms are requested only for the smaller child of each split; its sibling's are derived by subtraction
    from the parent's. Leaf statistics come from the parent splits, so leaves need no extra pass over the data.
    """

    def __init__(
        self, settings: BoostingSettings, bin_counts: np.ndarray, tree_no: int
    ) -> None:
        self.tree = Trees.unsplit(1, 1, settings.max_depth)
        self.gains = np.zeros(2**settings.max_depth)
        features = settings.features_of_tree(tree_no, len(bin_counts))
        offsets = np.append(0, bin_counts[features].cumsum())
        self.question: HistogramRequest | None = HistogramRequest(
            self.tree,
            0,
            np.zeros(1, int),
            features,
            offsets,
            settings.row_share,
            settings.seed,
            tree_no,
        )
        self._settings = settings
        self._feature_of_cell = np.repeat(
            np.arange(len(features)), bin_counts[features]
        )
        self._node_sums = np.zeros((3, 2 ** (settings.max_depth + 1)), np.int64)
        self._parents_below: np.ndarray | None = None

    def learn(self, histograms: np.ndarray) -> None:
        """Split the current level, then request the next level's histograms or set the leaf values."""
        request = self.question
        cuts = self.tree.cuts[0, 0]
        nodes, left_sums = self._whole_level(
            2**request.depth + request.wanted, histograms
        )
        candidate_gains = self._split_gains(left_sums)
        best_cells = candidate_gains.argmax(axis=1)
        positions = self._feature_of_cell[best_cells]
        self.tree.tested[0, 0, nodes], cuts[nodes] = (
            request.features[positions],
            best_cells - request.offsets[positions] + 1,
        )
        self.gains[nodes] = candidate_gains.max(axis=1)
        self._node_sums[:, 2 * nodes] = left_sums[:, np.arange(len(nodes)), best_cells]
        self._node_sums[:, 2 * nodes + 1] = (
            left_sums[..., -1] - self._node_sums[:, 2 * nodes]
        )

        is_split = self.gains > _MIN_SPLIT_GAIN
        if (
            self._settings.growth == "leafwise"
            and is_split.sum() >= self._settings.max_leaves
        ):
            is_split = _select_splits_best_first(
                self.gains.tolist(), self._settings.max_leaves - 1
            )
        cuts[~is_split], self.gains[~is_split] = NO_SPLIT, 0.0

        parents = nodes[is_split[nodes]]
        depth = request.depth + 1
        row_counts = self._node_sums[2]
        if depth == self._settings.max_depth or not len(parents):
            self._set_leaves()
            self.question = self._parents_below = None
        else:
            smaller = 2 * parents + (
                row_counts[2 * parents + 1] < row_counts[2 * parents]
            )
            self.question = request._replace(
                depth=depth, wanted=smaller - 2**depth, row_counts=row_counts[smaller]
            )
            self._parents_below = left_sums[:, is_split[nodes]]

    def _whole_level(
        self, nodes: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes and their siblings, along with their per-feature cumulative histograms."""
        left_sums = histograms.astype(np.int64)
        feature_ends = self.question.offsets[1:]
        totals = left_sums[..., : feature_ends[0]].sum(axis=2, keepdims=True)
        left_sums[..., feature_ends[:-1]] -= totals
        left_sums.cumsum(axis=2, out=left_sums)
        if self._parents_below is None:
            self._node_sums[:, nodes] = totals[..., 0]
            return nodes, left_sums
        return np.append(nodes, nodes ^ 1), np.concatenate(
            [left_sums, self._parents_below - left_sums], axis=1
        )

    def _split_gains(self, left_sums: np.ndarray) -> np.ndarray:
        """Compute the split gain per node and cell. Symmetric trees use the mean gain across nodes."""
        settings = self._settings
        left = left_sums[:2] * (1 / FIXED_POINT_SCALE)
        parent = left[..., -1:]
        right = parent - left
        gains = self._merit(left) + self._merit(right) - self._merit(parent)
        if settings.growth == "symmetric":
            return np.broadcast_to(gains.mean(axis=0), gains.shape)
        is_valid = np.minimum(left[1], right[1]) >= settings.min_leaf_weight
        if settings.min_leaf_rows:
            left_counts = left_sums[2]
            is_valid &= (
                np.minimum(left_counts, left_counts[:, -1:] - left_counts)
                >= settings.min_leaf_rows
            )
        return gains * is_valid

    def _set_leaves(self) -> None:
        sums, cuts = self._node_sums, self.tree.cuts[0, 0]
        for depth in range(self._settings.max_depth):
            unsplit = 2**depth + np.flatnonzero(
                cuts[2**depth : 2 ** (depth + 1)] == NO_SPLIT
            )
            sums[:, 2 * unsplit], sums[:, 2 * unsplit + 1] = sums[:, unsplit], 0
        gradient, hessian = sums[:2, len(cuts) :] / FIXED_POINT_SCALE
        self.tree.leaves[0, 0] = (
            -self._settings.learning_rate
            * self._after_l1(gradient)
            / self._with_l2(hessian)
        )

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return self._after_l1(sums[0]) ** 2 / self._with_l2(sums[1])

    def _after_l1(self, gradient: np.ndarray) -> np.ndarray:
        l1 = self._settings.l1
        return gradient - gradient.clip(-l1, l1) if l1 else gradient

    def _with_l2(self, hessian: np.ndarray) -> np.ndarray:
        return hessian + max(self._settings.l2, 1 / FIXED_POINT_SCALE)


def _select_splits_best_first(gains: list[float], num_splits: int) -> np.ndarray:
    """Return a mask of ``num_splits`` nodes, chosen by repeatedly splitting the leaf with the highest gain.

    Expects more than ``num_splits`` candidates. Deeper levels can only displace nodes, so pruning is final.
    """
    selected = np.zeros(len(gains), bool)
    leaf_heap = [(-gains[1], 1)]
    for _ in range(num_splits):
        _, node = heapq.heappop(leaf_heap)
        selected[node] = True
        for child in range(2 * node, min(2 * node + 2, len(gains))):
            heapq.heappush(leaf_heap, (-gains[child], child))
    return selected

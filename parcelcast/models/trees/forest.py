"""Decision tree and random forest classifiers using Gini impurity.

All trees of all fits are built together, one level per pass. Tasks count labels by node, feature and bin. The
non-empty histogram cells are shuffled by tree and the reduce task picks that tree's splits, so only the splits
are collected to the driver. Ten folds of a 200-tree forest of depth 10 therefore take ten passes over one copy
of the data. Spark ML's trees would preprocess and scan the data again for every fold, and they have no
parameter for the minimum number of rows required to split a node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from math import exp, factorial, sqrt
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

from parcelcast.models.base import Learner, TrainingSet
from parcelcast.models.blocks import SharedBlock, downcast_integers
from parcelcast.models.trees.bins import MAX_BINS, BinnedBlock, Binning, hash_row_draws
from parcelcast.models.trees.ensemble import TreeEnsemble, Trees, gather, gather_bins
from parcelcast.schema import SEED
from parcelcast.sources.fitted import storable

_MIN_SPLIT_GAIN = 1e-9
_MAX_BOOTSTRAP_DRAWS = 12

# A task's row count and weight are packed into one 64-bit integer, so a single addition updates both.
_ROW_BITS = 30

TreeKey = tuple[int, int]


@storable
@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest that averages ``trees`` trees, with each leaf predicting its fraction of positive labels.

    If ``randomised``, each tree is trained on a bootstrap sample (a Poisson weight per row) and each node
    considers about sqrt(number of features) candidate features. Impurity and leaf values are weighted, but
    ``min_split_rows`` and ``min_leaf_rows`` count distinct rows. Single-class data produces root-only trees.
    """

    trees: int
    max_depth: int
    min_split_rows: int
    min_leaf_rows: int
    randomised: bool = True
    max_bins: int = MAX_BINS
    seed: int = SEED

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        binning = Binning.learn(training, self.max_bins)
        raw_blocks = training.shared_blocks()
        binning_bc = raw_blocks.share(binning)
        builder = _ForestBuilder(self, training.label_counts(), binning.bin_counts())
        blocks = raw_blocks.map(lambda block: binning_bc.value.ranked(block))
        try:
            while (level := builder.next_level()) is not None:
                level_bc = blocks.share(level)
                count_fn = partial(_count_labels, binning_bc, level_bc)
                builder.apply(
                    level,
                    blocks.conclude(
                        count_fn, _Histogram.sum, partial(_find_best_splits, level_bc)
                    ),
                )
                level_bc.unpersist()
        finally:
            blocks.release()
        return TreeEnsemble(
            training.features,
            binning.model_edges(training),
            builder.trees,
            builder.gains,
        )


@storable
@dataclass(frozen=True)
class DecisionTree(Learner):
    """Single decision tree trained without bootstrapping or feature subsampling."""

    max_depth: int
    min_split_rows: int
    min_leaf_rows: int
    max_bins: int = MAX_BINS

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        limits = (self.max_depth, self.min_split_rows, self.min_leaf_rows)
        return RandomForest(1, *limits, randomised=False, max_bins=self.max_bins).fit(
            training
        )


class _LevelState(NamedTuple):
    """State broadcast for one pass: the partial trees and the positions of their open nodes at ``depth``."""

    settings: RandomForest
    bin_counts: np.ndarray
    depth: int
    trees: Trees
    open_nodes: dict[TreeKey, np.ndarray]

    def candidates(self, tree: TreeKey) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's candidate features and their histogram offsets, indexed by open node and candidate."""
        num_nodes = len(self.open_nodes[tree])
        bin_counts = self.bin_counts[tree[0]]
        if self.settings.randomised:
            sort_keys = np.random.default_rng(
                [self.settings.seed, tree[1], self.depth]
            ).random((num_nodes, len(bin_counts)))
            features = sort_keys.argsort(axis=1)[:, : round(sqrt(len(bin_counts)))]
        else:
            features = np.tile(np.arange(len(bin_counts)), (num_nodes, 1))
        sizes = bin_counts[features]
        return features, sizes.cumsum().reshape(sizes.shape) - sizes


class _Histogram(NamedTuple):
    """Sparse histogram: sorted non-empty ``cells`` and their ``counts`` (distinct rows, weight, positive weight)."""

    cells: np.ndarray
    counts: np.ndarray

    @staticmethod
    def sum(*histograms: "_Histogram") -> "_Histogram":
        if len(histograms) == 1:
            return histograms[0]
        cells, counts = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*histograms, strict=True)
        )
        totals = [np.bincount(cells, statistic) for statistic in counts]
        nonempty = np.flatnonzero(totals[0] > 0)
        return _Histogram(
            downcast_integers(nonempty),
            downcast_integers(
                np.array([total[nonempty] for total in totals], np.int64)
            ),
        )


class _Splits(NamedTuple):
    """Splits chosen for one level of a tree. ``counts`` holds the histogram statistics by node and child."""

    positions: np.ndarray
    tested: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    counts: np.ndarray


class _ForestBuilder:
    """Builds the trees of all fits level by level."""

    def __init__(
        self, settings: RandomForest, label_counts: np.ndarray, bin_counts: np.ndarray
    ) -> None:
        self.trees = Trees.unsplit(
            len(label_counts), settings.trees, settings.max_depth
        )
        self.trees.leaves[:] = (
            label_counts[:, 1] / np.maximum(label_counts.sum(axis=1), 1)
        )[:, None, None]
        self.gains = np.zeros(bin_counts.shape)
        self._settings = settings
        self._bin_counts = bin_counts
        self._depth = 0
        two_class_fits = np.flatnonzero(label_counts.all(axis=1)).tolist()
        self._open = {
            (fit, tree_no): np.zeros(1, int)
            for fit in two_class_fits
            for tree_no in range(settings.trees)
        }

    def next_level(self) -> _LevelState | None:
        if self._depth == self._settings.max_depth or not self._open:
            return None
        return _LevelState(
            self._settings,
            self._bin_counts,
            self._depth,
            self.trees.splits_above(self._depth),
            self._open,
        )

    def apply(self, level: _LevelState, splits_by_tree: dict[TreeKey, _Splits]) -> None:
        min_rows = max(self._settings.min_split_rows, 2 * self._settings.min_leaf_rows)
        self._depth, self._open = level.depth + 1, {}
        for (fit, tree_no), splits in sorted(splits_by_tree.items()):
            nodes = (fit, tree_no, 2**level.depth + splits.positions)
            leaves = self.trees.leaves[fit, tree_no]
            self.trees.tested[nodes], self.trees.cuts[nodes] = (
                splits.tested,
                splits.cuts,
            )
            np.add.at(self.gains[fit], splits.tested, splits.gains)
            children, (row_counts, weight, positive_weight) = (
                2 * splits.positions[:, None] + [0, 1],
                splits.counts,
            )
            # Propagate each child's positive rate to all leaves below it; deeper splits overwrite it later.
            leaves.reshape(2**self._depth, -1)[children] = (positive_weight / weight)[
                ..., None
            ]
            is_splittable = (
                (row_counts >= min_rows)
                & (positive_weight > 0)
                & (positive_weight < weight)
            )
            if is_splittable.any():
                self._open[fit, tree_no] = children[is_splittable]


def bootstrap_weights(keys: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return the number of times each row, identified by its key, appears in a tree's bootstrap sample."""
    return gather(_poisson_quantiles(), hash_row_draws(keys, seed, tree_no))


@cache
def _poisson_quantiles() -> np.ndarray:
    cdf = np.cumsum([exp(-1) / factorial(k) for k in range(_MAX_BOOTSTRAP_DRAWS)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _count_labels(
    binning: Broadcast, shared: Broadcast, held: list[SharedBlock]
) -> Iterator[tuple[TreeKey, _Histogram]]:
    level = shared.value
    for fit in sorted({fit for block in held for fit in block.fits()}):
        blocks = [binning.value.of_fit(block, fit) for block in held]
        for tree in (tree for tree in level.open_nodes if tree[0] == fit):
            histogram = _build_label_histogram(level, tree, blocks)
            if len(histogram.cells):
                yield tree, histogram


def _build_label_histogram(
    level: _LevelState, tree: TreeKey, blocks: list[BinnedBlock]
) -> _Histogram:
    """Build one tree's histogram over a task's blocks. Rows in closed nodes go to trailing padding cells."""
    features, cell_offsets = level.candidates(tree)
    num_cells = cell_offsets[-1, -1] + level.bin_counts[tree[0], features[-1, -1]]
    counts_by_label = np.zeros((2, num_cells + MAX_BINS), np.int64)
    # Indexed by candidate, position and label: the feature to read and its first bin's offset in ``counts_by_label``.
    candidates, offsets = (
        np.full((features.shape[1], 2**level.depth, 2), fill_value)
        for fill_value in (0, num_cells)
    )
    candidates[:, level.open_nodes[tree]] = features.T[..., None]
    offsets[:, level.open_nodes[tree]] = cell_offsets.T[..., None]
    offsets[..., 1] += counts_by_label.shape[1]

    for block in blocks:
        weights = np.ones(len(block.keys), np.uint8)
        if level.settings.randomised:
            weights = bootstrap_weights(block.keys, level.settings.seed, tree[1])
        rows = np.flatnonzero(weights > 0)
        slots = 2 * level.trees.positions(
            *tree, block.bins, level.depth, rows
        ) + gather(block.labels, rows)
        packed_increments = (gather(weights, rows).astype(np.int64) << _ROW_BITS) + 1
        for feature, offset in zip(candidates, offsets, strict=True):
            cell_indices = gather(offset.ravel(), slots)
            cell_indices += gather_bins(block.bins, feature.ravel(), slots, rows)
            np.add.at(counts_by_label.ravel(), cell_indices, packed_increments)

    totals = counts_by_label[0, :num_cells] + counts_by_label[1, :num_cells]
    nonempty = np.flatnonzero(totals > 0)
    totals = gather(totals, nonempty)
    positives = gather(counts_by_label[1], nonempty)
    counts = np.array(
        [totals & (2**_ROW_BITS - 1), totals >> _ROW_BITS, positives >> _ROW_BITS]
    )
    return _Histogram(downcast_integers(nonempty), downcast_integers(counts))


def _find_best_splits(
    shared: Broadcast, tree: TreeKey, histogram: _Histogram
) -> _Splits:
    level = shared.value
    features, cell_offsets = level.candidates(tree)
    # The arrays below have one entry per split point: after each non-empty bin of each node's candidate features.
    candidate = np.searchsorted(cell_offsets.ravel(), histogram.cells, "right") - 1
    starts = np.flatnonzero(np.diff(candidate, prepend=-1))
    sizes = np.diff(starts, append=len(candidate))
    cumulative = histogram.counts.cumsum(axis=1, dtype=float)
    left = cumulative - (cumulative[:, starts] - histogram.counts[:, starts]).repeat(
        sizes, axis=1
    )
    right = cumulative[:, starts + sizes - 1].repeat(sizes, axis=1) - cumulative
    row_counts, weight, positive_weight = left + right

    # The weighted Gini decrease follows from the left child's observed minus expected positive weight.
    residual = left[2] - left[1] * (positive_weight / weight)
    gains = 2 * weight * residual**2 / np.maximum(left[1] * right[1], 1)
    gains *= np.minimum(left[0], right[0]) >= max(level.settings.min_leaf_rows, 1)
    gains *= row_counts >= level.settings.min_split_rows

    node = candidate // features.shape[1]
    max_gains = np.full(len(features), _MIN_SPLIT_GAIN)
    np.maximum.at(max_gains, node, gains)
    best = np.flatnonzero(gains == max_gains[node])
    best = best[np.diff(node[best], prepend=-1) > 0]
    midpoints = (histogram.cells[best].astype(int) + histogram.cells[best + 1] + 1) // 2
    return _Splits(
        positions=level.open_nodes[tree][node[best]],
        tested=features.ravel()[candidate[best]],
        cuts=midpoints - cell_offsets.ravel()[candidate[best]],
        gains=gains[best],
        counts=np.stack([left[:, best], right[:, best]], axis=2),
    )

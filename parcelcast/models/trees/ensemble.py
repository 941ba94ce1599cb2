"""Storage and traversal of fitted trees.

A tree of depth ``d`` is stored as arrays of ``2**d`` entries. Node 1 is the root, and the children of node
``n`` are ``2n`` and ``2n + 1``. A row goes to the right child if its bin is at least the node's threshold (cut).
Unsplit nodes use a sentinel threshold above every bin, so traversal always ends at depth ``d``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelcast.functions.numbers import sigmoid
from parcelcast.functions.vectors import as_vector
from parcelcast.models.base import Model, with_prediction
from parcelcast.models.trees.bins import MAX_BINS, to_bins
from parcelcast.operators.fits import with_computed_column
from parcelcast.sources.fitted import storable

NO_SPLIT = MAX_BINS

_LEVELS_PER_TEST_BATCH = 5
_LEVELS_PER_BYTE = 8
_MAX_TESTS_PER_LEVEL = 4
_MIN_TREES_FOR_BITMAPS = 16
_BITMAP_LEVELS = 6
_BITMAP_ROWS = 2**14
_BITMAP_WORDS_PER_BATCH = 2**16

# (node position, feature, threshold). The position is None when a whole level shares the test.
_SplitTest = tuple[int | None, int, int]


@storable
@dataclass(frozen=True)
class Trees:
    """Split features (``tested``), thresholds (``cuts``) and leaf values, as arrays indexed by fit and tree."""

    tested: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls, fits: int, trees: int, depth: int) -> Self:
        """Create root-only trees."""
        shape = (fits, trees, 2**depth)
        return cls(
            np.zeros(shape, np.int16),
            np.full(shape, NO_SPLIT, np.uint8),
            np.zeros(shape),
        )

    @classmethod
    def joined(cls, by_fit: Sequence[Sequence["Trees"]]) -> Self:
        """Stack individual trees, grouped by fit, into one instance."""
        arrays = (
            [[getattr(tree, field.name)[0, 0] for tree in trees] for trees in by_fit]
            for field in fields(cls)
        )
        return cls(*map(np.array, arrays))

    @property
    def count(self) -> int:
        """The number of trees per fit."""
        return self.cuts.shape[1]

    @property
    def depth(self) -> int:
        """The number of levels that can hold splits."""
        return self.cuts.shape[2].bit_length() - 1

    def splits_above(self, depth: int) -> "Trees":
        """Return only the splits needed to route rows to ``depth``, without leaf values."""
        return Trees(
            self.tested[..., : 2**depth],
            self.cuts[..., : 2**depth],
            self.leaves[..., :0],
        )

    def positions(
        self,
        fit: int,
        tree: int,
        bins: np.ndarray,
        depth: int,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the zero-based node position at ``depth`` for each of ``rows`` (default: all rows)."""
        tested = self.tested[fit, tree]
        cuts = self.cuts[fit, tree]
        top_levels = min(depth, _LEVELS_PER_TEST_BATCH)
        if (
            depth <= _LEVELS_PER_BYTE
            and (tests := _get_split_tests_if_few(tested, cuts, depth)) is not None
        ):
            positions = _traverse_by_tests(tests, bins)
            top_levels = depth
        else:
            bins = np.asarray(bins)
            positions = _descend_at_once(tested, cuts, bins, top_levels)
        positions = positions if rows is None else gather(positions, rows)
        return _traverse_by_rows(
            tested, cuts, bins, range(top_levels, depth), positions, rows
        )

    def marked(
        self, fit: int, tree: int, bins: np.ndarray, lookup: np.ndarray
    ) -> np.ndarray:
        """Map each row to its node's value in ``lookup``, which has one entry per position in a level.

        Splits between equal values are skipped, except in symmetric trees, where one test covers a whole level.
        """
        tested = self.tested[fit, tree]
        cuts = self.cuts[fit, tree]
        depth = len(lookup).bit_length() - 1
        distinct_tests = len(
            set(
                zip(
                    tested[1 : len(lookup)].tolist(),
                    cuts[1 : len(lookup)].tolist(),
                    strict=True,
                )
            )
        )
        if lookup.dtype != np.uint8 or distinct_tests <= depth < np.count_nonzero(
            lookup
        ):
            return gather(lookup, self.positions(fit, tree, bins, depth))
        result = _evaluate_subtree(
            1, tested.tolist(), cuts.tolist(), bins, lookup.tolist()
        )
        return (
            np.full(bins.shape[1], result, np.uint8)
            if isinstance(result, int)
            else result
        )

    def add_leaves(
        self, fit: int, bins: np.ndarray, scores: np.ndarray, count: int
    ) -> np.ndarray:
        """Return ``scores`` plus each row's leaf values from the first ``count`` trees."""
        scores = scores.copy()
        if count < _MIN_TREES_FOR_BITMAPS:
            for tree in range(count):
                scores += gather(
                    self.leaves[fit, tree], self.positions(fit, tree, bins, self.depth)
                )
            return scores
        tested = self.tested[fit, :count]
        cuts = self.cuts[fit, :count]
        top_levels = min(self.depth, _BITMAP_LEVELS)
        for start in range(0, len(scores), _BITMAP_ROWS):
            batch = np.ascontiguousarray(bins[:, start : start + _BITMAP_ROWS])
            batch_scores = scores[start : start + _BITMAP_ROWS]
            for tree, top_positions in enumerate(
                _traverse_by_bitmaps(tested, cuts, batch, top_levels)
            ):
                positions = _traverse_by_rows(
                    tested[tree],
                    cuts[tree],
                    batch,
                    range(top_levels, self.depth),
                    top_positions,
                )
                batch_scores += gather(self.leaves[fit, tree], positions)
        return scores


@storable
@dataclass(frozen=True)
class TreeEnsemble(Model):
    """Fitted model holding each fit's ``trees``, bin ``edges`` and total split ``gains`` per feature.

    For boosted trees, leaf values are added to the fit's ``prior_log_odds``. Without a prior, they are averaged.
    """

    features: tuple[str, ...]
    edges: np.ndarray
    trees: Trees
    gains: np.ndarray
    prior_log_odds: np.ndarray | None = None

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        scored_df = with_computed_column(
            rows, "total", as_vector(self.features), self.totals
        )
        total = col("total")
        probability = (
            total / self.trees.count if self.prior_log_odds is None else sigmoid(total)
        )
        return with_prediction(scored_df, keep, probability)

    def totals(self, fit: int, rows: np.ndarray) -> np.ndarray:
        """Return the raw score for each row of a feature matrix: the sum of its leaf values plus any prior."""
        base_scores = np.full(
            len(rows), 0.0 if self.prior_log_odds is None else self.prior_log_odds[fit]
        )
        return self.trees.add_leaves(
            fit, to_bins(self.edges[fit], rows), base_scores, self.trees.count
        )

    def importances(self) -> dict[str, float]:
        normalised_gains = self.gains[0] / (self.gains[0].sum() or 1.0)
        return dict(zip(self.features, normalised_gains.tolist(), strict=True))


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using NumPy's faster code path. Indices must be in bounds."""
    return values.take(indices, mode="wrap")


def gather_bins(
    bins: np.ndarray, features: np.ndarray, positions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """For each of ``rows``, return its bin for the feature that ``features`` lists at the row's position."""
    flat_indices = gather(
        np.multiply(features, bins.shape[1], dtype=np.intp), positions
    )
    flat_indices += rows
    return gather(bins.ravel(), flat_indices)


def _traverse_by_rows(
    tested: np.ndarray,
    cuts: np.ndarray,
    bins: np.ndarray,
    levels: range,
    positions: np.ndarray,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Route ``rows`` (default: all rows) from their current ``positions`` down through ``levels``."""
    positions = positions.astype(np.intp)
    if rows is None and levels:
        rows = np.arange(bins.shape[1])
    for level in levels:
        nodes = slice(2**level, 2 ** (level + 1))
        goes_right = gather_bins(bins, tested[nodes], positions, rows) >= gather(
            cuts[nodes], positions
        )
        positions += positions
        positions += goes_right
    return positions


def _traverse_by_bitmaps(
    tested: np.ndarray, cuts: np.ndarray, bins: np.ndarray, levels: int
) -> Iterator[np.ndarray]:
    """Yield the rows' node positions for each tree. Bitmaps let one operation route 64 rows through a node."""
    test_ids = (
        tested[:, : 2**levels].astype(np.intp) * (NO_SPLIT + 1) + cuts[:, : 2**levels]
    )
    is_used = np.bincount(test_ids.ravel(), minlength=len(bins) * (NO_SPLIT + 1)) > 0
    test_indices = gather(is_used.cumsum() - 1, test_ids).T
    padded = np.pad(bins, ((0, 0), (0, -bins.shape[1] % 64)))
    used_cuts = (
        np.flatnonzero(mask).astype(np.uint8)[:, None]
        for mask in is_used.reshape(len(bins), -1)
    )
    bitmaps = [
        np.packbits(column >= thresholds, axis=1)
        for column, thresholds in zip(padded, used_cuts, strict=True)
    ]
    outcomes = np.concatenate(bitmaps).view(np.uint64)

    trees_per_batch = max(_BITMAP_WORDS_PER_BATCH // (2**levels * outcomes.shape[1]), 1)
    for start in range(0, len(cuts), trees_per_batch):
        batch_tests = test_indices[:, start : start + trees_per_batch]
        positions = np.zeros((batch_tests.shape[1], padded.shape[1]), np.uint8)
        node_masks = ~np.zeros((1, batch_tests.shape[1], outcomes.shape[1]), np.uint64)
        for level in range(levels):
            goes_right = outcomes.take(batch_tests[2**level : 2 ** (level + 1)], axis=0)
            goes_right &= node_masks
            positions += positions
            positions += np.unpackbits(
                np.bitwise_or.reduce(goes_right).view(np.uint8), axis=1
            )
            if level < levels - 1:
                parent_masks = node_masks
                node_masks = goes_right.repeat(2, axis=0)
                node_masks[0::2] ^= parent_masks
        yield from positions[:, : bins.shape[1]]


def _get_split_tests_if_few(
    tested: np.ndarray, cuts: np.ndarray, levels: int
) -> list[list[_SplitTest]] | None:
    """Return the split tests by level if there are few (as in symmetric or small trees), otherwise ``None``."""
    splits = list(
        zip(tested[: 2**levels].tolist(), cuts[: 2**levels].tolist(), strict=True)
    )
    tests = []
    for level in range(levels):
        nodes = splits[2**level : 2 ** (level + 1)]
        indexed_splits = (
            [(None, nodes[0])]
            if nodes.count(nodes[0]) == len(nodes)
            else enumerate(nodes)
        )
        tests.append(
            [
                (position, feature, cut)
                for position, (feature, cut) in indexed_splits
                if cut != NO_SPLIT
            ]
        )
        if sum(map(len, tests)) > _MAX_TESTS_PER_LEVEL * levels:
            return None
    return tests


def _traverse_by_tests(tests: list[list[_SplitTest]], bins: np.ndarray) -> np.ndarray:
    """Compute node positions level by level, evaluating each split test once over all rows."""
    positions = np.zeros(bins.shape[1], np.uint8)
    for level_tests in tests:
        children = positions + positions
        for position, feature, cut in level_tests:
            goes_right = bins[feature] >= cut
            if position is not None:
                goes_right &= positions == position
            children += goes_right.view(np.uint8)
        positions = children
    return positions


def _descend_at_once(
    tested: np.ndarray, cuts: np.ndarray, bins: np.ndarray, levels: int
) -> np.ndarray:
    """Evaluate all splits on all rows and combine them bottom-up. Faster than per-row traversal near the root."""
    if levels == 0:
        return np.zeros(bins.shape[1], np.uint8)
    goes_right = (bins[tested[: 2**levels]] >= cuts[: 2**levels, None]).view(np.uint8)
    positions = goes_right[2 ** (levels - 1) :]
    for level in reversed(range(levels - 1)):
        left_positions = positions[0::2]
        right_positions = positions[1::2] + 2 ** (levels - 1 - level)
        positions = left_positions + goes_right[2**level : 2 ** (level + 1)] * (
            right_positions - left_positions
        )
    return positions[0]


def _evaluate_subtree(
    node: int,
    tested: list[int],
    cuts: list[int],
    bins: np.ndarray,
    lookup: Sequence[int],
) -> np.ndarray | int:
    """Return the ``lookup`` value each row reaches from ``node``, or a scalar if the subtree is constant.

    uint8 arithmetic wraps around, so a negative ``delta`` does not need a signed type.
    """
    if node >= len(lookup):
        return lookup[node - len(lookup)]
    left_values = _evaluate_subtree(2 * node, tested, cuts, bins, lookup)
    if cuts[node] == NO_SPLIT:
        return left_values
    delta = _evaluate_subtree(2 * node + 1, tested, cuts, bins, lookup) - left_values
    if isinstance(delta, int) and delta == 0:
        return left_values
    result = (bins[tested[node]] >= cuts[node]).view(np.uint8)
    if not isinstance(delta, int):
        result *= delta
    elif delta != 1:
        result *= delta % 256
    result += left_values
    return result

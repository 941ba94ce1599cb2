"""Executor-side boosting: aggregate logistic loss gradients and hessians over each partition.

Gradients and hessians are quantised to fixed-point integers before summing. Integer sums are exact in any
order, so the model is deterministic regardless of partitioning or task retries.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import batched, groupby, pairwise
from math import prod
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

from parcelcast.models.blocks import BLOCK_ROWS, SharedBlock, downcast_integers
from parcelcast.models.trees.bins import (
    BinnedBlock,
    PackedBins,
    BinLocation,
    is_sampled,
)
from parcelcast.models.trees.ensemble import Trees, gather

FIXED_POINT_SCALE = 2**22

# As long as the row count fits in these bits, the hessian sum fits in the rest of a double's 53-bit significand.
_COUNT_BITS = 16
_BLOCKS_PER_BATCH = (2**_COUNT_BITS - 1) // BLOCK_ROWS
_JOINT_BINS = 256
_ROWS_IN_CACHE = 2**14


class EnsembleKey(NamedTuple):
    """Identifies one of the jointly trained ensembles by fit index and settings index."""

    fit: int
    settings_no: int


class ScoredBlock(NamedTuple):
    """Rank-encoded ``rows`` with each ensemble's current log odds for the rows in its fit."""

    rows: SharedBlock
    log_odds: dict[EnsembleKey, np.ndarray]
    rank_counts: tuple[int, ...] = ()

    def __reduce__(self) -> tuple:
        # Every pass reads the pickled block from the cache, so pack the bins once and keep them packed.
        packed = PackedBins.of(self.rows.features, self.rank_counts)
        return ScoredBlock, (self.rows._replace(features=packed), *self[1:])


class HistogramRequest(NamedTuple):
    """A request for histograms of the nodes at the ``wanted`` positions in level ``depth`` of ``tree``.

    Each histogram concatenates the bins of the tree's ``features``, with each feature starting at its offset.
    ``row_counts`` holds the row count of each requested node, or infinity if not yet known.
    """

    tree: Trees
    depth: int
    wanted: np.ndarray
    features: np.ndarray
    offsets: np.ndarray
    row_share: float
    seed: int
    tree_no: int
    row_counts: np.ndarray | float = np.inf

    def most_cells(self, num_tasks: int) -> float:
        """Return an upper bound on the total number of non-empty cells produced by ``num_tasks`` tasks."""
        return np.minimum(
            self.row_counts * len(self.features), num_tasks * self.offsets[-1]
        ).sum()


class Answer(NamedTuple):
    """Sparse histograms for transfer: the dense ``shape``, the non-empty ``cells`` and their three ``sums``."""

    shape: tuple[int, ...]
    cells: np.ndarray
    sums: list[np.ndarray]

    @classmethod
    def of(cls, histograms: np.ndarray) -> "Answer":
        """Convert dense histograms to sparse form by dropping empty cells."""
        cells = np.flatnonzero(histograms[2] > 0)
        return cls(
            histograms.shape,
            downcast_integers(cells),
            [downcast_integers(gather(stat.ravel(), cells)) for stat in histograms],
        )


def unpack_histograms(histograms: Answer | np.ndarray) -> np.ndarray:
    """Return dense gradient, hessian and row count histograms, indexed by requested node and cell."""
    return (
        add_answers(np.zeros(histograms.shape, np.int64), histograms)
        if isinstance(histograms, Answer)
        else histograms
    )


def add_answers(first: Answer | np.ndarray, second: Answer | np.ndarray) -> np.ndarray:
    """Return the dense sum of two sets of histograms. A dense ``first`` may be updated in place."""
    total = unpack_histograms(first)
    if not isinstance(second, Answer):
        return total + second
    cells = second.cells.astype(np.intp)
    for stat, sums in zip(total, second.sums, strict=True):
        np.add.at(stat.ravel(), cells, sums.astype(np.int64))
    return total


def start_block(
    binning: Broadcast,
    priors: Mapping[EnsembleKey, float],
    sampled: bool,
    block: SharedBlock,
) -> ScoredBlock:
    """Bin a block and initialise its rows with the prior log odds.

    Every pass reads the whole block, so row keys are dropped unless the rows will be ``sampled``.
    """
    if not sampled:
        block = block._replace(keys=np.empty((len(block.keys), 0), np.uint64))
    log_odds = {
        key: np.full(len(block.rows_of(key.fit)), prior)
        for key, prior in priors.items()
    }
    ranked = binning.value.ranked(block)
    rank_counts = [len(borders) for borders in binning.value.borders]
    return ScoredBlock(ranked, log_odds, tuple(rank_counts))


def add_trees(
    binning: Broadcast, finished: Mapping[EnsembleKey, Trees], block: ScoredBlock
) -> ScoredBlock:
    """Update a block's log odds with each ensemble's latest tree. Ensembles without one are complete and dropped."""
    log_odds = {
        key: finished[key].add_leaves(0, binned.bins, block.log_odds[key], 1)
        for key, binned in _iter_ensemble_blocks(binning, finished, block)
    }
    return block._replace(log_odds=log_odds)


def answer_questions(
    binning: Broadcast,
    questions: Mapping[EnsembleKey, HistogramRequest],
    blocks: Iterable[ScoredBlock],
) -> Iterator[tuple[EnsembleKey, Answer]]:
    """Yield the gradient, hessian and row count histograms for each request, aggregated over ``blocks``."""
    accumulators = {
        key: _HistogramAccumulator(request) for key, request in questions.items()
    }
    for block in map(_concatenate_blocks, batched(blocks, _BLOCKS_PER_BATCH)):
        for key, binned in _iter_ensemble_blocks(binning, questions, block):
            accumulators[key].add(binned, block.log_odds[key])
    for key in questions:
        yield key, Answer.of(accumulators.pop(key).settle())


def _concatenate_blocks(blocks: Sequence[ScoredBlock]) -> ScoredBlock:
    """Concatenate blocks, since a request covers only a fraction of the rows and NumPy is slow on short arrays."""
    if len(blocks) == 1:
        return blocks[0]
    masks, keys, ranks, labels = zip(*(block.rows for block in blocks), strict=True)
    rows = SharedBlock(
        np.concatenate(masks),
        np.concatenate(keys),
        PackedBins.joined(ranks),
        np.concatenate(labels),
    )
    log_odds = {
        key: np.concatenate([block.log_odds[key] for block in blocks])
        for key in blocks[0].log_odds
    }
    return ScoredBlock(rows, log_odds)


def _iter_ensemble_blocks(
    binning: Broadcast, ensemble_keys: Iterable[EnsembleKey], block: ScoredBlock
) -> Iterator[tuple[EnsembleKey, BinnedBlock]]:
    ranked = binning.value.readable(block.rows)
    for fit, fit_keys in groupby(sorted(ensemble_keys), lambda key: key.fit):
        binned = binning.value.of_fit(ranked, fit)
        yield from ((key, binned) for key in fit_keys)


class _FeatureBundle(NamedTuple):
    """Features whose joint bin index fits in one byte, so one addition per row updates all of them.

    ``places`` holds their positions in the tree's feature list and ``sizes`` their bin counts. ``spread`` is an
    indicator matrix that maps each joint bin (row) to its histogram ``cells``, or None for a single feature.
    """

    places: list[int]
    sizes: list[int]
    cells: np.ndarray | slice
    spread: np.ndarray | None

    def joint_bins(self, bins: np.ndarray, features: list[int]) -> np.ndarray:
        joint = bins[features[self.places[0]]]
        for position, size in zip(self.places[1:], self.sizes[1:], strict=True):
            joint = joint * size + bins[features[position]]
        return joint

    def fill(self, sums: np.ndarray, joint_sums: np.ndarray) -> None:
        used_sums = joint_sums[:, : prod(self.sizes)]
        sums[:, self.cells] = (
            used_sums if self.spread is None else used_sums @ self.spread
        )


@lru_cache(maxsize=64)
def _bundles(offsets: tuple[int, ...]) -> list[_FeatureBundle]:
    bin_counts = np.diff(offsets).tolist()
    groups = [[]]
    for position in np.argsort(bin_counts).tolist():
        if prod(bin_counts[i] for i in [*groups[-1], position]) > _JOINT_BINS:
            groups.append([])
        groups[-1].append(position)

    def build_bundle(positions: list[int]) -> _FeatureBundle:
        sizes = [bin_counts[position] for position in positions]
        if len(positions) == 1:
            return _FeatureBundle(
                positions,
                sizes,
                slice(offsets[positions[0]], offsets[positions[0] + 1]),
                None,
            )
        cells = np.concatenate(
            [
                np.arange(offsets[position], offsets[position + 1])
                for position in positions
            ]
        )
        strides = prod(sizes) // np.cumprod(sizes)
        target_cells = np.arange(prod(sizes))[:, None] // strides % sizes + np.take(
            offsets, positions
        )
        return _FeatureBundle(
            positions,
            sizes,
            cells,
            (target_cells[..., None] == cells).any(axis=1).astype(complex),
        )

    return list(map(build_bundle, groups))


class _PackedLane(NamedTuple):
    """A lane of packed bins that acts as a :class:`_FeatureBundle` with precomputed joint bins.

    ``held`` lists the start cell, end cell, bit offset and mask of each of the tree's features in this lane.
    """

    number: int
    held: list[tuple[int, int, int, int]]

    def joint_bins(self, bins: PackedBins, features: list[int]) -> np.ndarray:
        return bins.lanes[self.number]

    def fill(self, sums: np.ndarray, joint_sums: np.ndarray) -> None:
        for start, end, bit_offset, mask in self.held:
            by_bin = joint_sums.reshape(len(joint_sums), -1, mask + 1, 2**bit_offset)[
                :, :, : end - start
            ]
            sums[:, start : start + by_bin.shape[2]] = np.einsum("nhbl->nb", by_bin)


def _build_lanes(
    offsets: Sequence[int], locations: Sequence[BinLocation]
) -> list[_PackedLane]:
    features_by_lane = defaultdict(list)
    for cell_range, (lane, *bit_field) in zip(
        pairwise(offsets), locations, strict=True
    ):
        features_by_lane[lane].append((*cell_range, *bit_field))
    return [_PackedLane(*entry) for entry in features_by_lane.items()]


def _pack_gradient_statistics(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's gradient, hessian and count into a complex number, so one addition sums all three."""
    packed_stats = np.empty(len(labels), complex)
    scaled_prob = np.negative(log_odds)
    with np.errstate(over="ignore"):
        np.exp(scaled_prob, out=scaled_prob)
    scaled_prob += 1
    np.divide(FIXED_POINT_SCALE, scaled_prob, out=scaled_prob)
    buffer = labels.astype(float)
    buffer *= -FIXED_POINT_SCALE
    buffer += scaled_prob
    packed_stats.real = np.rint(buffer, out=buffer)
    np.multiply(scaled_prob, -1 / FIXED_POINT_SCALE, out=buffer)
    buffer += 1
    buffer *= scaled_prob
    np.rint(buffer, out=buffer)
    buffer *= 2**_COUNT_BITS
    np.add(buffer, 1, out=packed_stats.imag)
    return packed_stats


class _HistogramAccumulator:
    """Accumulates the histograms for one request across a task's blocks."""

    def __init__(self, request: HistogramRequest) -> None:
        num_nodes = len(request.wanted)
        self._question = request
        self._features = request.features.tolist()
        self._node_numbers = np.zeros(2**request.depth, np.min_scalar_type(num_nodes))
        self._node_numbers[request.wanted] = np.arange(1, num_nodes + 1)
        self._places = ()
        self._bundles = []
        self._joint = np.zeros(0, complex)
        self._rows = 0
        self._settled = 0

    def add(self, block: BinnedBlock, log_odds: np.ndarray) -> None:
        self._lay_out(block.bins.places if isinstance(block.bins, PackedBins) else None)
        request, row_mask = self._question, None
        if request.depth:
            node_numbers = request.tree.marked(0, 0, block.bins, self._node_numbers)
            row_mask = node_numbers > 0
        if request.row_share < 1:
            sampled = is_sampled(
                block.keys, request.seed, request.tree_no, request.row_share
            )
            row_mask = sampled if row_mask is None else row_mask & sampled
        row_indices = None if row_mask is None else row_mask.nonzero()[0]
        num_rows = len(log_odds if row_indices is None else row_indices)
        if self._rows + num_rows >= 2**_COUNT_BITS:
            self.settle()
        self._rows += num_rows

        def select_rows(values: np.ndarray, chunk: slice) -> np.ndarray:
            return (
                values[chunk]
                if row_indices is None
                else gather(values, row_indices[chunk])
            )

        columns = [
            bundle.joint_bins(block.bins, self._features) for bundle in self._bundles
        ]
        for chunk in (
            slice(start, start + _ROWS_IN_CACHE)
            for start in range(0, num_rows, _ROWS_IN_CACHE)
        ):
            packed_stats = _pack_gradient_statistics(
                select_rows(log_odds, chunk), select_rows(block.labels, chunk)
            )
            cells = joint_bins = np.empty(len(packed_stats), "<i8")
            if len(request.wanted) > 1:
                cells[:] = select_rows(node_numbers, chunk) - 1
                cells <<= 8
                # The low byte of a cell index holds the joint bin; the remaining bytes hold the node index.
                joint_bins = cells.view(np.uint8)[:: cells.itemsize]
            for column, joint_sums in zip(columns, self._joint, strict=True):
                joint_bins[:] = select_rows(column, chunk)
                np.add.at(joint_sums.ravel(), cells, packed_stats)

    def _lay_out(self, locations: tuple[BinLocation, ...] | None) -> None:
        """Set up buffers for bins packed at ``locations`` (None if unpacked). The layout may vary between blocks."""
        if locations == self._places:
            return
        if self._rows:
            self.settle()
        offsets = tuple(self._question.offsets.tolist())
        bundles = (
            _build_lanes(offsets, [locations[i] for i in self._features])
            if locations
            else _bundles(offsets)
        )
        self._places, self._bundles = locations, bundles
        self._joint = np.zeros(
            (len(bundles), len(self._question.wanted), _JOINT_BINS), complex
        )

    def settle(self) -> np.ndarray:
        """Flush the packed sums into int64 histograms to avoid overflow, and return the running totals."""
        sums = np.zeros(
            (len(self._question.wanted), self._question.offsets[-1]), complex
        )
        for bundle, joint_sums in zip(self._bundles, self._joint, strict=True):
            bundle.fill(sums, joint_sums)
        histograms = np.empty((3, *sums.shape), np.int64)
        histograms[0], histograms[1] = sums.real, sums.imag
        np.bitwise_and(histograms[1], 2**_COUNT_BITS - 1, out=histograms[2])
        histograms[1] >>= _COUNT_BITS
        histograms += self._settled
        self._joint[:], self._rows, self._settled = 0, 0, histograms
        return histograms

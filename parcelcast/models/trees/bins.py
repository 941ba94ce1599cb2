"""Discretise each feature into at most 255 ordered bins, so a node's rows aggregate into a small histogram.

Bin edges are actual values from the training data, computed without a global sort or sampling: each pass counts
all rows by value range, and the next pass subdivides the ranges that are still too coarse.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple, Self

import numpy as np
from pyspark import Broadcast

from parcelcast.models.base import TrainingSet
from parcelcast.models.blocks import SharedBlock

MAX_BINS = 255

_RANGES_PER_PASS = 2048
_RANGES_PER_BIN = 4

FitFeature = tuple[int, int]
BinLocation = tuple[int, int, int]


class BinnedBlock(NamedTuple):
    """A block of rows for one fit, with ``bins`` stored in feature-major order."""

    fit: int
    keys: np.ndarray
    bins: np.ndarray
    labels: np.ndarray


class PackedBins:
    """Bit-packed bins or ranks. ``places`` holds each feature's lane, bit offset and bit mask.

    Behaves like a feature-major array, but unpacks each feature lazily on first access.
    """

    def __init__(self, lanes: np.ndarray, places: tuple[BinLocation, ...]) -> None:
        self.lanes = lanes
        self.places = places
        self._columns = {}
        self.shape = (len(places), lanes.shape[1])
        self.size = len(places) * lanes.shape[1]

    @classmethod
    def of(
        cls, bins: "np.ndarray | PackedBins", bin_counts: Sequence[int] = ()
    ) -> "PackedBins":
        """Pack features into lanes using first-fit decreasing on their bit widths.

        Blocks packed with the same ``bin_counts`` share a layout, regardless of which bins they contain.
        """
        if isinstance(bins, cls):
            return bins
        max_values = [count - 1 for count in bin_counts] or bins.max(
            axis=1, initial=0
        ).tolist()
        bit_widths = [max(value.bit_length(), 1) for value in max_values]
        lanes = np.zeros_like(bins)
        used_bits = [0] * len(bins)
        locations = [None] * len(bins)
        for feature, width in sorted(
            enumerate(bit_widths), key=lambda entry: -entry[1]
        ):
            lane = next(
                lane
                for lane, bits in enumerate(used_bits)
                if bits + width <= 8 * bins.itemsize
            )
            lanes[lane] |= bins[feature] * 2 ** used_bits[lane]
            locations[feature] = lane, used_bits[lane], 2**width - 1
            used_bits[lane] += width
        return cls(lanes[: np.count_nonzero(used_bits)], tuple(locations))

    @classmethod
    def joined(
        cls, parts: Sequence["np.ndarray | PackedBins"]
    ) -> "np.ndarray | PackedBins":
        """Concatenate the rows of ``parts``. The result stays packed if all parts share a packed layout."""
        if all(
            isinstance(part, cls) and part.places == parts[0].places for part in parts
        ):
            return cls(np.hstack([part.lanes for part in parts]), parts[0].places)
        return np.hstack([np.asarray(part) for part in parts])

    def __getitem__(self, feature: int) -> np.ndarray:
        if feature not in self._columns:
            lane, bit_offset, mask = self.places[feature]
            fills_lane = mask.bit_length() == 8 * self.lanes.itemsize
            self._columns[feature] = (
                self.lanes[lane]
                if fills_lane
                else self.lanes[lane] >> bit_offset & mask
            )
        return self._columns[feature]

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return np.array([self[feature] for feature in range(len(self.places))], dtype)

    def __reduce__(self) -> tuple:
        return PackedBins, (self.lanes, self.places)


@dataclass(frozen=True)
class Binning:
    """Bin boundaries. ``edges`` holds lower bounds indexed by fit, feature and bin, with infinity for unused bins.

    Each fit has its own edges. To cache each row only once, its values are stored as ranks within ``borders``,
    the union of all fits' edges. The ``bin_of_rank`` lookup tables map a rank to each fit's bin.
    """

    edges: np.ndarray
    borders: list[np.ndarray]
    bin_of_rank: list[np.ndarray]

    @classmethod
    def learn(cls, training: TrainingSet, max_bins: int) -> Self:
        """Compute roughly equal-frequency bins, or one bin per value for up to ``max_bins`` distinct values."""
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must lie from 2 to {MAX_BINS}")
        edges = np.full((training.fits, len(training.features), MAX_BINS + 1), np.inf)
        edges[..., 0] = -np.inf
        for (fit, feature), ranges in training.summary(
            _compute_fine_ranges, max_bins
        ).items():
            inner_edges = _bin_lower_edges(ranges, max_bins)[1:]
            edges[fit, feature, 1 : len(inner_edges) + 1] = inner_edges
        edges_by_feature = edges.swapaxes(0, 1)
        borders = [np.unique(bounds[bounds < np.inf]) for bounds in edges_by_feature]
        pairs = zip(edges_by_feature, borders, strict=True)
        return cls(
            edges,
            borders,
            [
                to_bins(bounds, np.tile(values, (len(bounds), 1)).T)
                for bounds, values in pairs
            ],
        )

    def bin_counts(self) -> np.ndarray:
        """Return the number of bins for each fit and feature."""
        return (self.edges < np.inf).sum(axis=2)

    def model_edges(self, training: TrainingSet) -> np.ndarray:
        """Scale the edges to the model's input units. Scaling is monotonic, so bin assignments are unchanged."""
        is_finite = np.isfinite(self.edges)
        scaled_edges = [
            training.scaled(fit, edges.T).T
            for fit, edges in enumerate(np.where(is_finite, self.edges, 0))
        ]
        return np.where(is_finite, scaled_edges, self.edges)

    def ranked(self, block: SharedBlock) -> SharedBlock:
        """Replace the block's feature values with ranks in feature-major order, sorting rows by fit mask."""
        if len(self.edges) == 1:
            return block._replace(features=to_bins(self.borders, block.features))
        sort_order = np.argsort(block.fit_masks, kind="stable")
        masks, keys, values, labels = (
            array.take(sort_order, axis=0) for array in block
        )
        return SharedBlock(
            masks, keys, to_bins(self.borders, values, np.uint16), labels
        )

    def readable(self, ranked: SharedBlock) -> SharedBlock:
        """Unpack a cached block for :meth:`of_fit`. With a single fit, ranks equal bins and can stay packed."""
        return (
            ranked
            if len(self.edges) == 1
            else ranked._replace(features=np.asarray(ranked.features))
        )

    def of_fit(self, ranked: SharedBlock, fit: int) -> BinnedBlock:
        """Select one fit's rows from a ranked block and map their ranks to bins."""
        if len(self.edges) == 1:
            return BinnedBlock(fit, ranked.keys, ranked.features, ranked.labels)
        row_slices = ranked.runs_of(fit)
        ranks = ranked.features

        def select_fit_rows(values: np.ndarray) -> np.ndarray:
            return np.concatenate([values[rows] for rows in row_slices])

        bins = np.concatenate(
            [ranks[:, rows] for rows in row_slices],
            axis=1,
            dtype=np.uint8,
            casting="unsafe",
        )
        for feature, lookup in enumerate(self.bin_of_rank):
            # Ranks already equal bins when the fit uses every border as an edge, as with low-cardinality features.
            if lookup[fit, -1] != lookup.shape[1] - 1:
                lookup[fit].take(
                    select_fit_rows(ranks[feature]), out=bins[feature], mode="wrap"
                )
        return BinnedBlock(
            fit, select_fit_rows(ranked.keys), bins, select_fit_rows(ranked.labels)
        )


def to_bins(
    edges: np.ndarray | list[np.ndarray],
    feature_matrix: np.ndarray,
    dtype: type = np.uint8,
) -> np.ndarray:
    """Convert a feature matrix to bin indices in feature-major order, using each feature's edges."""
    columns = zip(edges, feature_matrix.T, strict=True)
    return np.array(
        [
            np.searchsorted(lower_edges, values, "right") - 1
            for lower_edges, values in columns
        ],
        dtype,
    )


def hash_row_draws(keys: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return a pseudorandom 16-bit hash per row, determined only by the row ID, seed and tree index."""
    return (keys * _odd_multiplier(seed, tree_no) >> 48).view(np.int64)


def is_sampled(
    keys: np.ndarray, seed: int, tree_no: int, fraction: float
) -> np.ndarray:
    """Return whether each row hashes into the lowest ``fraction`` of the hash range. Requires ``fraction < 1``."""
    return keys * _odd_multiplier(seed, tree_no) < np.uint64(
        int(fraction * 2**16) << 48
    )


@lru_cache(maxsize=1024)
def _odd_multiplier(seed: int, tree_no: int) -> np.uint64:
    return np.random.SeedSequence([seed, tree_no]).generate_state(1, np.uint64)[0] | 1


class _Ranges(NamedTuple):
    """Row counts, minimums and maximums for consecutive value ranges."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def merge(self, other: "_Ranges") -> "_Ranges":
        lows = np.minimum(self.lows, other.lows)
        highs = np.maximum(self.highs, other.highs)
        return _Ranges(self.counts + other.counts, lows, highs)

    def finer_starts(self, max_bins: int) -> np.ndarray | None:
        """Return the next pass's range starts, or ``None`` if each range has one value or a small fraction of a bin."""
        max_rows = (
            0
            if len(self.counts) <= max_bins
            else _rows_per_bin(self.counts, max_bins) / _RANGES_PER_BIN
        )
        coarse = (self.lows < self.highs) & (self.counts > max_rows)
        if not coarse.any():
            return None
        # Arcsinh spacing handles values of any magnitude; linear spacing handles tightly clustered values.
        lows = self.lows[coarse]
        highs = self.highs[coarse]
        steps = max(_RANGES_PER_PASS // coarse.sum() // 2, 4)
        arcsinh_grid = np.sinh(
            np.linspace(np.arcsinh(lows), np.arcsinh(highs), steps)
        ).clip(lows, highs)
        return np.union1d(self.lows, [arcsinh_grid, np.linspace(lows, highs, steps)])


def _compute_fine_ranges(
    training: TrainingSet, max_bins: int
) -> dict[FitFeature, _Ranges]:
    blocks, fine_ranges = training.shared_blocks(), {}
    starts = dict.fromkeys(
        np.ndindex(training.fits, len(training.features)), np.array([-np.inf])
    )
    while starts:
        stats = blocks.total(
            partial(_count_in_ranges, blocks.share(starts)), _Ranges.merge
        )
        fine_ranges |= {
            key: _Ranges(*(array[ranges.counts > 0] for array in ranges))
            for key, ranges in stats.items()
        }
        starts = {
            key: refined
            for key in stats
            if (refined := fine_ranges[key].finer_starts(max_bins)) is not None
        }
    return fine_ranges


def _count_in_ranges(
    shared: Broadcast, block: SharedBlock
) -> Iterator[tuple[FitFeature, _Ranges]]:
    starts: Mapping[FitFeature, np.ndarray] = shared.value
    for fit in block.fits():
        for feature, column in enumerate(block.features[block.rows_of(fit)].T):
            if (fit, feature) in starts:
                values = np.sort(column)
                offsets = np.searchsorted(values, starts[fit, feature])
                counts = np.diff(offsets, append=len(values))
                lows = np.where(counts > 0, values.take(offsets, mode="clip"), np.inf)
                yield (fit, feature), _Ranges(
                    counts,
                    lows,
                    np.where(counts > 0, values[offsets + counts - 1], -np.inf),
                )


def _rows_per_bin(counts: np.ndarray, max_bins: int) -> float:
    """Return the target row count per bin after giving each oversized range its own bin."""
    top_counts = np.sort(counts)[::-1][:max_bins]
    return (
        (counts.sum() - top_counts.cumsum() + top_counts)
        / (max_bins - np.arange(max_bins))
    ).min()


def _bin_lower_edges(ranges: _Ranges, max_bins: int) -> np.ndarray:
    if len(ranges.counts) <= max_bins:
        return ranges.lows
    bin_fractions = np.minimum(
        ranges.counts / _rows_per_bin(ranges.counts, max_bins), 1
    )
    bin_indices = np.minimum(
        np.floor(bin_fractions.cumsum() - bin_fractions + 1e-9), max_bins - 1
    )
    return ranges.lows[np.diff(bin_indices, prepend=-1) > 0]

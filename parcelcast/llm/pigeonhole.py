"""Hamming distance search using the general pigeonhole principle (Qin et al., 2018).

The bits are divided into m partitions. If a query assigns them thresholds of at least -1 that sum to
``radius - m + 1``, every fingerprint within the radius is within the threshold in at least one partition.
Each query picks the thresholds with the lowest estimated cost, which avoids the partitions in which
its value is common. The estimates affect only performance, never the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from parcelcast.llm.hamming import (
    FINGERPRINT_BITS,
    ENTRIES_PER_PAGE,
    PagedIndex,
    bit_mask,
    count_flip_masks,
    generate_flip_masks,
)
from parcelcast.llm.training import sum_over_partitions

# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 16

_HISTOGRAM_BITS = 11
_QUERY_BATCH_SIZE = 2048


def partition_bits_by_correlation(
    correlation: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Greedily group correlated bits into near-equal partitions, seeding each with the most correlated unused bit."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        members = []
        while len(members) < size:
            affinity = abs_correlation[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(affinity.argmax()))
        partitions.append(np.array(members))
    return partitions


def find_optimal_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and query, by dynamic programming over the partitions.

    ``costs`` is indexed by partition, threshold + 1 and query, with thresholds from -1 to the radius.
    """
    n_partitions, n_thresholds, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        splits = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_thresholds)
        ]
        backpointers.append(np.array([split.argmin(axis=0) for split in splits]))
        min_costs = np.array([split.min(axis=0) for split in splits])
    budget = np.zeros((n_partitions, n_queries), int)
    budget[0] = n_thresholds - 1
    for partition in range(n_partitions - 1, 0, -1):
        budget[partition] = backpointers[partition - 1][budget[0], np.arange(n_queries)]
        budget[0] -= budget[partition]
    return budget - 1


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, split into ``segments`` that are each short enough for a histogram.

    ``rings[segment, d, v]`` is the fraction of all fingerprints whose segment is at Hamming distance ``d`` from ``v``.
    """

    segments: list[np.ndarray]
    rings: np.ndarray

    @property
    def bits(self) -> np.ndarray:
        """All bit positions in the partition."""
        return np.concatenate(self.segments)

    def flips(self, threshold: int) -> np.ndarray:
        """Return every mask that flips at most ``threshold`` of the partition's bits."""
        return np.array(generate_flip_masks(self.bits, threshold), np.int64)

    def shares_within(self, bits: np.ndarray) -> np.ndarray:
        """Estimate selectivity for each threshold (from 0) and query, assuming the segments are independent."""
        pmf, *other_pmfs = (
            hist[:, _value(bits, seg)]
            for hist, seg in zip(self.rings, self.segments, strict=True)
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in range(len(pmf))]
            )
        return pmf.cumsum(axis=0)


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions fitted to ``count`` distinct fingerprints, for searches within Hamming distance ``radius``."""

    partitions: list[BitPartition]
    count: int
    radius: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, radius: int) -> Self:
        """Fit the index from bit correlations and histograms computed over all fingerprints."""
        moments = _sum_over_bits(
            fingerprints,
            _augmented_gram_matrix,
            (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
        )
        count = int(moments[-1, -1])
        means = moments / max(count, 1)
        covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
        stddev = np.sqrt(covariance.diagonal()) + 1e-9
        # A partition needs about log2(count) bits for its values to distinguish the fingerprints.
        n_partitions = min(
            radius + 1, max(2, round(FINGERPRINT_BITS / math.log2(count + 2)))
        )
        groups = partition_bits_by_correlation(
            covariance / np.outer(stddev, stddev), n_partitions
        )
        segmented = [
            np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS)) for bits in groups
        ]
        segments = [segment for group in segmented for segment in group]

        def build_histograms(bits: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(_value(bits, seg), minlength=2**_HISTOGRAM_BITS)
                    for seg in segments
                ]
            )

        freqs = _sum_over_bits(
            fingerprints, build_histograms, (len(segments), 2**_HISTOGRAM_BITS)
        ) / max(count, 1)
        hists = np.split(
            _build_distance_histograms(freqs, radius),
            np.cumsum([len(group) for group in segmented])[:-1],
        )
        return cls(list(map(BitPartition, segmented, hists)), count, radius)

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Return the per-partition thresholds that minimise each query's estimated cost."""
        bits = _unpack_bits(queries)
        costs = np.zeros((len(self.partitions), self.radius + 2, len(queries)))
        for cost, partition in zip(costs, self.partitions, strict=True):
            n_probes = np.array(
                [
                    count_flip_masks(len(partition.bits), threshold)
                    for threshold in range(self.radius + 1)
                ]
            )
            cost[1:] = PROBE_COST * n_probes[
                :, None
            ] + self.count * partition.shares_within(bits)
        return find_optimal_thresholds(costs)

    def neighbours(
        self, fingerprints: DataFrame, page_entries: int = ENTRIES_PER_PAGE
    ) -> DataFrame:
        """Return each ``fingerprint`` with all others within the radius, in ``neighbours`` arrays that may overlap."""
        keys = array(
            *(
                col("fingerprint").bitwiseAND(bit_mask(partition.bits))
                for partition in self.partitions
            )
        )
        index = fingerprints.select(
            posexplode(keys).alias("table", "key"), "fingerprint"
        )
        probes = fingerprints.select("fingerprint").mapInArrow(
            self._probes, "table int, key long, fingerprint long"
        )
        return (
            PagedIndex.of(index, page_entries).probe(probes, self.radius).drop("table")
        )

    def _probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries in _iter_fingerprint_batches(batches):
            for table, thresholds in enumerate(self.thresholds(queries)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    partition = self.partitions[table]
                    active_queries = queries[thresholds == threshold]
                    keys = (
                        active_queries[:, None] ^ partition.flips(threshold)
                    ) & bit_mask(partition.bits)
                    columns = [
                        np.full(keys.size, table, np.int32),
                        keys.ravel(),
                        active_queries.repeat(keys.shape[1]),
                    ]
                    yield pa.record_batch(columns, ["table", "key", "fingerprint"])


def _sum_over_bits(
    fingerprints: DataFrame, stat_fn: Callable[[np.ndarray], np.ndarray], shape: tuple
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (
                stat_fn(_unpack_bits(values))
                for values in _iter_fingerprint_batches(batches)
            ),
            np.zeros(shape),
        )

    return sum_over_partitions(
        fingerprints.select("fingerprint"), sum_partition, np.zeros(shape)
    )


def _iter_fingerprint_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield batch["fingerprint"].slice(start, _QUERY_BATCH_SIZE).to_numpy()


def _augmented_gram_matrix(bits: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([bits, np.ones(len(bits))])
    return augmented.T @ augmented


def _build_distance_histograms(freqs: np.ndarray, radius: int) -> np.ndarray:
    values = np.arange(freqs.shape[1])
    hists = np.zeros((len(freqs), radius + 1, len(values)))
    for flip_mask in values[np.bitwise_count(values) <= radius]:
        hists[:, flip_mask.bit_count()] += freqs[:, values ^ flip_mask]
    return hists


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _value(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))

"""Training rows cached on the executors as NumPy blocks, for iterative learners.

This is the only module that uses RDDs. Boosting makes thousands of passes that differ only in their
parameters, and query planning would take longer than each pass itself. Cached blocks keep their lineage
back to a reliable checkpoint, so they are recomputed if an executor is lost.
"""

import gc
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import chain
from math import ceil
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, pmod, xxhash64

from parcelcast.functions.vectors import to_matrix
from parcelcast.operators.fits import FIT_MASK_COLUMN, decode_fit_mask
from parcelcast.runtime import get_shared_dir, ship_library

BLOCK_ROWS = 2**14
MIN_TASK_ROWS = 14_000
MAX_TASK_ROWS = 2_000_000

_MERGE_FAN_IN = 32

PartialSums = Iterable[tuple[Hashable, Any]]
MergeFunction = Callable[[Any, Any], Any]
BlockView = Callable[[Any], Iterable[Any]]


class SharedBlock(NamedTuple):
    """A batch of rows with their fit bitmasks. ``keys`` are hashed row ids, which seed all random sampling."""

    fit_masks: np.ndarray
    keys: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    def fits(self) -> list[int]:
        """Return the fits that use at least one row in this block."""
        return decode_fit_mask(int(np.bitwise_or.reduce(self.fit_masks)))

    def rows_of(self, fit: int) -> np.ndarray:
        """Return the indices of the rows used by ``fit``."""
        return np.flatnonzero(self.fit_masks & np.uint64(1 << fit))

    def runs_of(self, fit: int) -> list[slice]:
        """Return the rows used by ``fit`` as one or more contiguous slices. Sorting by mask keeps their number low."""
        in_fit = np.concatenate([[False], (self.fit_masks >> fit & 1) > 0, [False]])
        boundaries = np.flatnonzero(in_fit[1:] != in_fit[:-1]).tolist() or [0, 0]
        return list(map(slice, boundaries[0::2], boundaries[1::2]))


class RowBlock(NamedTuple):
    """The rows of a :class:`SharedBlock` that belong to one fit, with that fit's scaling applied."""

    fit: int
    keys: np.ndarray
    features: np.ndarray
    labels: np.ndarray


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that holds them, to reduce network traffic."""
    max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values.astype(np.min_scalar_type(-max_abs - 1), copy=False)


def add_arrays(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two arrays, upcasting integers to int64 to avoid overflow after :func:`downcast_integers`."""
    return (
        first + second
        if first.dtype.kind == "f"
        else np.add(first, second, dtype=np.int64)
    )


class HeldBlocks(NamedTuple):
    """The blocks of a single task, with local versions of the :class:`Blocks` operations."""

    blocks: Iterable[Any]
    collected_summaries = 1

    def map(
        self, map_fn: Callable[[Any], Any], checkpoint: bool = False
    ) -> "HeldBlocks":
        """Apply ``map_fn`` to each block. ``checkpoint`` is ignored: a task reruns in full, so there is no lineage."""
        return HeldBlocks([map_fn(block) for block in self.blocks])

    def total(
        self, agg_fn: Callable[[Any], PartialSums], merge_fn: MergeFunction = add_arrays
    ) -> dict[Hashable, Any]:
        """Apply ``agg_fn`` to each block and merge the results by key."""
        _freeze_gc()
        return _merge_by_key((dict(agg_fn(block)) for block in self.blocks), merge_fn)

    def total_of_tasks(
        self, agg_fn: Callable[[Iterable[Any]], PartialSums], merge_fn: MergeFunction
    ) -> dict[Hashable, Any]:
        """Apply ``agg_fn`` to all blocks at once. ``merge_fn`` is unused because there is only one task."""
        _freeze_gc()
        return dict(agg_fn(self.blocks))

    def release(self) -> None:
        """Do nothing, since no data is cached outside the task."""


class Blocks:
    """A cached, distributed collection of blocks. Each is stored separately, so a pass loads one at a time."""

    def __init__(
        self, cached_rdd: RDD, view: BlockView = lambda block: [block]
    ) -> None:
        self._rdd, self._view = cached_rdd, view

    @classmethod
    def pack(cls, rows: DataFrame, row_count: int) -> "Blocks":
        """Hash-partition rows with ``fit_mask``, ``id``, ``vector`` and ``label`` into :class:`SharedBlock` values."""
        spark = rows.sparkSession
        get_shared_dir(spark)
        ship_library(spark)
        num_partitions = _choose_task_count(
            row_count, spark.sparkContext.defaultParallelism
        )
        partitioned_df = rows.repartitionById(
            num_partitions, pmod(F.hash("id"), lit(num_partitions))
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            asc_nulls_last("id"), FIT_MASK_COLUMN
        )
        packed_rdd = (
            sorted_df.withColumn("key", xxhash64("id"))
            .mapInArrow(_pack_batches, "block binary")
            .rdd
        )
        blocks = cls(
            _persist_rdd(packed_rdd.map(lambda row: [pickle.loads(row.block)]))
        )
        # Materialise the cache now, so concurrent learners don't each recompute the blocks.
        blocks._rdd.count()
        return blocks

    @property
    def collected_summaries(self) -> int:
        """The number of partial aggregates the driver collects per key; 1 if executors merge them first."""
        num_partitions = self._rdd.getNumPartitions()
        return num_partitions if num_partitions <= _MERGE_FAN_IN else 1

    def viewed(self, view: BlockView) -> "Blocks":
        """Return the same cached blocks with ``view`` applied on every pass. Its output is not cached."""
        return Blocks(self._rdd, view)

    def map(self, map_fn: Callable[[Any], Any], checkpoint: bool = False) -> "Blocks":
        """Apply ``map_fn`` to each block and cache lazily; ``checkpoint`` also saves them and truncates lineage."""
        mapped_rdd = _persist_rdd(
            self._held().flatMap(
                lambda held: ([map_fn(block)] for block in held.blocks)
            )
        )
        if checkpoint:
            mapped_rdd.checkpoint()
        return Blocks(mapped_rdd)

    def total(
        self, agg_fn: Callable[[Any], PartialSums], merge_fn: MergeFunction = add_arrays
    ) -> dict[Hashable, Any]:
        """Apply ``agg_fn`` to each block and merge the results, which should be small, by key."""
        return self.total_of_tasks(
            lambda blocks: HeldBlocks(blocks).total(agg_fn, merge_fn).items(), merge_fn
        )

    def total_of_tasks(
        self, agg_fn: Callable[[Iterable[Any]], PartialSums], merge_fn: MergeFunction
    ) -> dict[Hashable, Any]:
        """Run ``agg_fn`` in a single pass over each partition and merge the results, which should be small, by key."""
        partials_rdd = self._held().map(
            lambda held: held.total_of_tasks(agg_fn, merge_fn)
        )
        if self._rdd.getNumPartitions() <= _MERGE_FAN_IN:
            return _merge_by_key(partials_rdd.collect(), merge_fn)
        return _tree_reduce_by_key(
            partials_rdd.flatMap(dict.items), merge_fn
        ).collectAsMap()

    def conclude(
        self,
        agg_fn: Callable[[list[Any]], PartialSums],
        merge_fn: MergeFunction,
        finalise_fn: Callable[[Hashable, Any], Any],
    ) -> dict[Hashable, Any]:
        """Apply ``agg_fn`` to each partition, then shuffle and merge by key. Intended for large aggregates.

        ``finalise_fn`` runs on each merged aggregate on the executors, and only its results are collected.
        """
        totals_rdd = _tree_reduce_by_key(
            self._held().flatMap(lambda held: agg_fn(list(held.blocks))), merge_fn
        )
        return totals_rdd.map(
            lambda entry: (entry[0], finalise_fn(*entry))
        ).collectAsMap()

    def solve(
        self,
        solver: Callable[["Blocks | HeldBlocks", Sequence[Hashable]], dict],
        problems: Sequence[Hashable],
    ) -> dict[Hashable, Any]:
        """Run an iterative ``solver`` over the blocks and return the solution to each problem.

        Each pass is one Spark job shared by all problems. With a single partition there is nothing to merge
        across tasks, so each problem instead runs all of its passes locally in its own task.
        """
        if self._rdd.getNumPartitions() != 1:
            return solver(self, problems)
        solution_rdds = [
            self._held().map(partial(_solve_in_task, solver, problem))
            for problem in problems
        ]
        return dict(self._rdd.context.union(solution_rdds).collect())

    def share(self, parameters: Any) -> Broadcast:
        """Broadcast model parameters to the executors."""
        return self._rdd.context.broadcast(parameters)

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._rdd.unpersist()

    def _held(self) -> RDD:
        view = self._view
        return self._rdd.mapPartitions(
            lambda partition: [
                HeldBlocks(
                    view_block
                    for block in chain.from_iterable(partition)
                    for view_block in view(block)
                )
            ]
        )


def _choose_task_count(rows: int, cores: int) -> int:
    """Choose a task count with the fewest waves and no partial trailing wave; each adds start-up time to every pass."""
    min_tasks = ceil(rows / MAX_TASK_ROWS)
    return (
        cores * ceil(min_tasks / cores)
        if min_tasks > cores
        else max(1, min_tasks, min(cores, rows // MIN_TASK_ROWS))
    )


def _persist_rdd(rdd: RDD) -> RDD:
    # The blocks are already pickled. A serialised storage level would compress them, so every pass would decompress.
    return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _solve_in_task(
    solver: Callable, problem: Hashable, held: HeldBlocks
) -> tuple[Hashable, Any]:
    return problem, solver(HeldBlocks(list(held.blocks)), [problem])[problem]


def _merge_by_key(
    partials: Iterable[dict[Hashable, Any]], merge_fn: MergeFunction
) -> dict[Hashable, Any]:
    totals = {}
    for part in partials:
        totals |= {
            key: merge_fn(totals[key], value) if key in totals else value
            for key, value in part.items()
        }
    return totals


def _tree_reduce_by_key(partials_rdd: RDD, merge_fn: MergeFunction) -> RDD:
    """Reduce by key in stages, so no task receives more than ``_MERGE_FAN_IN`` partial aggregates per key."""

    def add_partition_id(partition_id: int, entries: PartialSums) -> PartialSums:
        return (((key, partition_id), value) for key, value in entries)

    def rekey_for_next_stage(entry: tuple[tuple, Any]) -> tuple[tuple, Any]:
        (key, group_id), value = entry
        return (key, group_id // fan_in), value

    stage_rdd = partials_rdd.mapPartitionsWithIndex(add_partition_id)
    fan_in = _MERGE_FAN_IN
    num_groups = partials_rdd.getNumPartitions()
    cores = partials_rdd.context.defaultParallelism
    while True:
        num_groups = ceil(num_groups / fan_in)
        stage_rdd = stage_rdd.map(rekey_for_next_stage).reduceByKey(
            merge_fn, max(cores, num_groups)
        )
        if num_groups <= 1:
            return stage_rdd.map(lambda entry: (entry[0][0], entry[1]))


@cache
def _freeze_gc() -> None:
    # Python workers run GC after every task, and scanning the imported modules takes longer than a short pass.
    gc.freeze()


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_to_block_size(batches):
        masks = table[FIT_MASK_COLUMN].to_numpy()
        keys = table["key"].to_numpy().view(np.uint64)
        labels = table["label"].to_numpy().astype(np.int8)
        block = SharedBlock(
            masks.astype(np.min_scalar_type(masks.max())),
            keys,
            to_matrix(table["vector"]),
            labels,
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _rebatch_to_block_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, remaining_capacity = [], BLOCK_ROWS
    for batch in batches:
        while len(batch) >= remaining_capacity:
            yield pa.Table.from_batches([*buffer, batch[:remaining_capacity]])
            batch = batch[remaining_capacity:]
            buffer = []
            remaining_capacity = BLOCK_ROWS
        buffer.append(batch)
        remaining_capacity -= len(batch)
    if remaining_capacity < BLOCK_ROWS:
        yield pa.Table.from_batches(buffer)

"""Split oversized cells into shards on the executors, so a query searches only nearby shards.

The driver's tree has a bounded number of cells, so cell size grows with the data. A cell too large for one
task gets its own tree, whose leaves are its shards. These trees are stored in a DataFrame and cogrouped with
batches of rows. Every other cell has a single shard, numbered 0.
"""

import pickle
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    first,
    lit,
    pmod,
    xxhash64,
)

from parcelcast.functions.vectors import to_matrix
from parcelcast.operators.fits import FIT_COLUMN
from parcelcast.operators.neighbours.local_search import find_cells_within_radius
from parcelcast.operators.neighbours.space_tree import SpaceTree
from parcelcast.runtime import materialize, create_small_df

CELL = [FIT_COLUMN, "cell"]

# Returns parallel arrays of row indices and shard ids, with one entry per (row, shard) pair.
_Router = Callable[
    [SpaceTree, pa.Table], tuple[np.ndarray | pa.Array, np.ndarray | pa.Array]
]


class Shards:
    """Splits cells larger than ``task_rows`` into shards, sampling about ``samples_per_shard`` points for each."""

    def __init__(
        self,
        points: DataFrame,
        cell_sizes: Mapping[tuple[int, int], int],
        k: int,
        task_rows: int,
        samples_per_shard: int,
    ) -> None:
        self._task_rows, self._trees = task_rows, None
        if oversized_cells := [
            cell for cell, size in cell_sizes.items() if size > task_rows
        ]:
            self._crowded = broadcast(
                create_small_df(
                    points.sparkSession, oversized_cells, f"{FIT_COLUMN} int, cell int"
                )
            )

            def build_tree(sample: pa.Table) -> pa.Table:
                tree = SpaceTree.grow(
                    to_matrix(sample["vector"]), samples_per_shard * 3 // 2, k
                ).filling_space()
                return sample.select(CELL)[:1].append_column(
                    "tree", pa.array([pickle.dumps(tree)])
                )

            oversized_df = points.join(self._crowded, CELL, "left_semi").select(
                *CELL, "vector"
            )
            first_per_cell = oversized_df.groupBy(*CELL).agg(
                first("vector").alias("vector")
            )
            sample = oversized_df.sample(
                min(1.0, 2 * samples_per_shard / task_rows), seed=0
            ).union(first_per_cell)
            self._trees = materialize(
                sample.groupBy(*CELL).applyInArrow(
                    build_tree, f"{FIT_COLUMN} int, cell int, tree binary"
                )
            )

    def with_own_shard(self, df: DataFrame, key_column: str) -> DataFrame:
        """Add the ``shard`` of each row's cell that contains its vector. ``key_column`` uniquely identifies a row."""

        def find_home_shards(
            tree: SpaceTree, batch: pa.Table
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.arange(len(batch)), tree.leaf_of(to_matrix(batch["vector"]))

        return self._routed(df, key_column, find_home_shards)

    def with_shards_in_reach(
        self, df: DataFrame, key_column: str, stretch: float
    ) -> DataFrame:
        """Explode each row into one row per ``shard`` of its cell within the squared radius ``reach``."""

        def find_shards_within_radius(
            tree: SpaceTree, batch: pa.Table
        ) -> tuple[pa.Array, pa.Array]:
            shards = find_cells_within_radius(
                tree,
                to_matrix(batch["vector"]),
                batch["reach"].to_numpy(),
                stretch,
                None,
            )
            return pc.list_parent_indices(shards), shards.flatten()

        return self._routed(df, key_column, find_shards_within_radius)

    def _routed(self, df: DataFrame, key_column: str, router: _Router) -> DataFrame:
        unsharded_df = df.withColumn("shard", lit(0))
        if self._trees is None:
            return unsharded_df

        def route_batch(batch: pa.Table, trees: pa.Table) -> pa.Table:
            row_idx = shards = np.empty(0, np.int32)
            if batch.num_rows:
                row_idx, shards = router(pickle.loads(trees["tree"][0].as_py()), batch)
            return (
                batch.drop_columns(["batches", "batch"])
                .take(row_idx)
                .append_column("shard", pa.array(shards))
            )

        oversized_df = df.join(self._crowded, CELL, "left_semi")
        num_batches = ceil(count("*") / self._task_rows).alias("batches")
        batch_counts = broadcast(
            materialize(oversized_df.groupBy(*CELL).agg(num_batches))
        )
        salted_df = oversized_df.join(batch_counts, CELL).withColumn(
            "batch", pmod(xxhash64(key_column), "batches")
        )
        trees = self._trees.join(batch_counts, CELL).withColumn(
            "batch", expr("explode(sequence(0, batches - 1))")
        )
        left, right = (
            side.toDF(*side.columns).groupBy(*CELL, "batch")
            for side in (salted_df, trees)
        )
        routed_df = left.cogroup(right).applyInArrow(route_batch, unsharded_df.schema)
        return unsharded_df.join(self._crowded, CELL, "left_anti").unionByName(
            routed_df
        )

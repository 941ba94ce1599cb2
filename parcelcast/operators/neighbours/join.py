"""Exact k-nearest-neighbour join that avoids a cross join of queries and points.

1. Limit duplicate vectors to the ``k`` smallest ids, since no others can be returned.
2. Partition the space into similarly sized cells with a k-d tree. Splits come from a sample and do not affect the result.
3. Split oversized cells into shards on the executors.
4. Search each query's home shard (the one containing it) for an upper bound on the distance to its k-th neighbour.
5. Search any other shards within that bound and merge the results.

Memory per search is bounded regardless of ``k`` and the vector dimension: queries for a hot shard are split
into batches, and each task runs its searches sequentially.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelcast.functions.vectors import to_matrix
from parcelcast.operators.fits import FIT_COLUMN, with_computed_column, with_default_fit
from parcelcast.operators.lookup import lookup_join
from parcelcast.operators.neighbours.local_search import (
    RESULT_SCHEMA,
    find_cells_within_radius,
    search_shard,
)
from parcelcast.operators.neighbours.shards import CELL, Shards
from parcelcast.operators.neighbours.space_tree import SpaceTree
from parcelcast.runtime import materialize

TASK_ROWS = 200_000
SEARCH_BYTES = 16 * 2**20
MAX_CELLS = 2**14

_SHARD = [*CELL, "shard"]
_RESULT_COLUMNS = ("nearness", "neighbour_ids", "distances", "labels")
_MIN_TASK_ROWS = 2_000
_MAX_TASKS = 100_000
_SAMPLE_PER_CELL = 64
_AXIS_BYTES, _NEIGHBOUR_BYTES = 8, 25

_Search = Callable[[pa.Table, pa.Table], pa.Table]


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    key_columns: Sequence[str],
    stretch: float = 1.0,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return each query's ``key_columns`` and the ``k`` nearest points in the same fit.

    Both inputs need a finite ``vector``; points also need an ``id`` and a ``label``. ``key_columns`` must
    uniquely identify a query. The ``neighbour_ids``, ``distances`` and ``labels`` arrays are sorted nearest
    first. Squared distances equal to six decimals are tied, and ties are broken by ascending id. Queries
    whose fit has no points are dropped.

    A ``stretch`` above 1 makes the search approximate by pruning cells that offer little improvement: the
    distance to the last neighbour is then at most ``stretch`` times the true k-th nearest distance.
    """
    index = _CellIndex(with_default_fit(points), k, stretch, task_rows)
    home_df = materialize(
        index.search_home_cells(
            with_default_fit(queries).withColumn("query", struct(*key_columns))
        )
    )

    is_resolved = F.size("further_cells") == 0
    unresolved_df = home_df.where(~is_resolved)
    candidates = unresolved_df.select("query", *_RESULT_COLUMNS).union(
        index.search_further_cells(unresolved_df)
    )
    top_k = F.slice(
        sort_array(flatten(collect_list(arrays_zip(*_RESULT_COLUMNS)))), 1, k
    )
    merged_df = (
        candidates.groupBy("query")
        .agg(top_k.alias("best"))
        .select("query", *(f"best.{name}" for name in _RESULT_COLUMNS))
    )
    return (
        home_df.where(is_resolved)
        .select("query", *_RESULT_COLUMNS)
        .union(merged_df)
        .select("query.*", *_RESULT_COLUMNS[1:])
    )


def nearest_others(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    key_columns: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Return ``neighbour_ids`` and ``distances`` of the ``k`` nearest points, excluding the query point itself."""
    neighbours_df = nearest_neighbours(queries, points, k + 1, key_columns)
    pairs = arrays_zip("neighbour_ids", "distances")
    others = F.slice(
        F.filter(pairs, lambda pair: pair["neighbour_ids"] != col(id_column)), 1, k
    )
    return neighbours_df.withColumn("others", others).select(
        *key_columns, "others.neighbour_ids", "others.distances"
    )


class _CellIndex:
    """Spatial index that partitions each fit's points into cells, up to roughly ``MAX_CELLS`` in total."""

    def __init__(
        self, points: DataFrame, k: int, stretch: float, task_rows: int
    ) -> None:
        self._spark = points.sparkSession
        self._k = k
        self._stretch = stretch
        self._task_rows = task_rows
        self._per_cell = max(_SAMPLE_PER_CELL, 2 * k)
        fits = points.groupBy(FIT_COLUMN).agg(count("*"), first("vector")).collect()
        axes = range(max((len(first_vector) for *_, first_vector in fits), default=1))
        row_bytes = len(axes) * _AXIS_BYTES + k * _NEIGHBOUR_BYTES
        self._search_rows = min(
            task_rows, max(SEARCH_BYTES // row_bytes, 2 * _MIN_TASK_ROWS)
        )
        trees = self._cut_into_cells(points, fits)
        indexed_df = materialize(_with_cell(_limit_duplicate_points(points, k), trees))

        bounds = (
            expr(f"array({', '.join(f'{agg}(vector[{axis}])' for axis in axes)})")
            for agg in ("min", "max")
        )
        self._sizes = {}
        boxes = {fit: {} for fit in trees}
        for fit, cell, size, *box in (
            indexed_df.groupBy(*CELL).agg(count("*"), *bounds).collect()
        ):
            self._sizes[fit, cell], boxes[fit][cell] = size, box
        self._trees = self._spark.sparkContext.broadcast(
            {fit: trees[fit].around(boxes[fit]) for fit in trees}
        )
        self._shards = Shards(
            indexed_df, self._sizes, k, self._search_rows, self._per_cell
        )
        self._points = self._shards.with_own_shard(indexed_df, "id")

    def search_home_cells(self, queries: DataFrame) -> DataFrame:
        """Search each query's home shard and list the cells still to be searched in ``further_cells``."""
        indexed_df = materialize(
            _with_cell(queries.select(FIT_COLUMN, "query", "vector"), self._trees.value)
        )
        probes = self._shards.with_own_shard(indexed_df, "query")
        k = self._k
        stretch = self._stretch
        trees = self._trees

        def search(query_batch: pa.Table, shard_points: pa.Table) -> pa.Table:
            fit, cell, shard = (query_batch[name][0].as_py() for name in _SHARD)
            vectors = to_matrix(query_batch["vector"])
            neighbours, sq_radii = search_shard(
                vectors, np.full(len(vectors), np.inf), shard_points, k, stretch
            )
            further_cells = find_cells_within_radius(
                trees.value[fit],
                vectors,
                sq_radii,
                stretch,
                cell if shard == 0 else None,
            )
            result = {
                name: query_batch[name]
                for name in (FIT_COLUMN, "query", "cell", "shard", "vector")
            } | neighbours
            # Most queries are already resolved, so null out the values needed only by the second search and merge.
            is_unresolved = pc.greater(further_cells.value_lengths(), 0)
            result |= {
                name: pc.if_else(is_unresolved, result[name], None)
                for name in ("vector", "nearness")
            }
            return pa.table(
                {**result, "reach": sq_radii, "further_cells": further_cells}
            )

        extra_ddl = f"cell int, shard int, vector array<double>, {RESULT_SCHEMA}, reach double, further_cells array<int>"
        schema = StructType(
            [
                probes.schema[FIT_COLUMN],
                probes.schema["query"],
                *StructType.fromDDL(extra_ddl),
            ]
        )
        return self._meet(probes, search, schema)

    def search_further_cells(self, home_df: DataFrame) -> DataFrame:
        """Search the unvisited shards of each query's ``further_cells`` for points within its search radius."""
        shard_key = struct("cell", "shard")
        cell = explode("further_cells").alias("cell")
        cells = home_df.select(
            FIT_COLUMN, "query", "vector", "reach", shard_key.alias("home"), cell
        )
        shards = self._shards.with_shards_in_reach(cells, "query", self._stretch)
        probes = shards.where(shard_key != col("home")).drop("home")
        k, stretch = self._k, self._stretch

        def search(query_batch: pa.Table, shard_points: pa.Table) -> pa.Table:
            neighbours, _ = search_shard(
                to_matrix(query_batch["vector"]),
                query_batch["reach"].to_numpy(),
                shard_points,
                k,
                stretch,
            )
            return pa.table({"query": query_batch["query"], **neighbours})

        schema = StructType(
            [probes.schema["query"], *StructType.fromDDL(RESULT_SCHEMA)]
        )
        return self._meet(probes, search, schema)

    def _meet(
        self, probes: DataFrame, search: _Search, schema: StructType
    ) -> DataFrame:
        """Cogroup ``probes`` (query-shard pairs) with their shard's points and apply ``search`` to each batch."""
        batch_counts, num_tasks = self._plan_tasks(probes)
        hashed_batch = pmod(xxhash64("query"), "batches")
        all_batches = expr("explode(sequence(0, batches - 1))")
        salted_queries = lookup_join(probes, batch_counts, _SHARD).withColumn(
            "batch", hashed_batch
        )
        replicated_points = lookup_join(self._points, batch_counts, _SHARD).withColumn(
            "batch", all_batches
        )

        def group_by_batch(df: DataFrame) -> GroupedData:
            # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
            aliased_df = df.toDF(*df.columns).drop("batches")
            return aliased_df.repartition(
                min(2 * num_tasks + 1, _MAX_TASKS), *_SHARD, "batch"
            ).groupBy(*_SHARD, "batch")

        empty_result = to_arrow_schema(schema).empty_table()
        return (
            group_by_batch(salted_queries)
            .cogroup(group_by_batch(replicated_points))
            .applyInArrow(
                lambda queries, points: (
                    search(queries, points) if queries.num_rows else empty_result
                ),
                schema,
            )
        )

    def _plan_tasks(self, probes: DataFrame) -> tuple[DataFrame, int]:
        """Return the number of ``batches`` per probed shard and the total number of tasks."""
        probe_counts = materialize(probes.groupBy(*_SHARD).count())
        num_shards, num_probes = probe_counts.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        batch_rows = 2 * self._rows_per_search(num_probes)
        num_batches = F.ceil(col("count") / batch_rows).alias("batches")
        num_searches = max(num_shards, ceil(num_probes / batch_rows))
        num_cores = self._spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_searches, 2 * num_cores),
            ceil(num_searches * self._search_rows / self._task_rows),
        )
        return probe_counts.select(*_SHARD, num_batches), num_tasks

    def _rows_per_search(self, rows: int) -> float:
        """Return a target row count that keeps all cores busy and is at most half the per-search limit."""
        rows_per_task = rows / (2 * self._spark.sparkContext.defaultParallelism)
        return min(max(rows_per_task, _MIN_TASK_ROWS), self._search_rows / 2)

    def _cut_into_cells(
        self, points: DataFrame, fits: Sequence[Row]
    ) -> dict[int, SpaceTree]:
        """Build one tree per fit from a sample whose size depends only on the bounded number of cells."""
        total = sum(size for _, size, _ in fits)
        fraction = min(
            1.0, self._per_cell / max(self._rows_per_search(total), total / MAX_CELLS)
        )
        sample = points.select(FIT_COLUMN, "vector").sample(fraction, seed=0).toArrow()
        trees = {}
        for fit, _, first_vector in fits:
            vectors = sample["vector"].filter(sample[FIT_COLUMN].to_numpy() == fit)
            sample_matrix = (
                to_matrix(vectors) if len(vectors) else np.array([first_vector])
            )
            trees[fit] = SpaceTree.grow(
                sample_matrix, leaf_size=self._per_cell * 3 // 2, least=self._k
            )
        return trees


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    # Spark also applies this rank limit before the shuffle, so a very common vector cannot overload a task.
    # Putting the hash first lets the sorts skip most full-vector comparisons.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64("vector"), FIT_COLUMN, "vector").orderBy("id")
    )
    typed_df = points.select(
        FIT_COLUMN, col("id").cast("long"), col("label").cast("tinyint"), "vector"
    )
    return (
        typed_df.withColumn("copy_no", row_number)
        .where(col("copy_no") <= k)
        .drop("copy_no")
    )


def _with_cell(rows: DataFrame, trees: dict[int, SpaceTree]) -> DataFrame:
    searchable_df = rows.where(col(FIT_COLUMN).isin(list(trees)))
    indexed_df = with_computed_column(
        searchable_df, "cell", col("vector"), partial(_find_cells, trees)
    )
    return indexed_df.withColumn("cell", col("cell").cast("int"))


def _find_cells(
    trees: dict[int, SpaceTree], fit: int, vectors: np.ndarray
) -> np.ndarray:
    return trees[fit].leaf_of(vectors)

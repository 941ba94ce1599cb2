"""Tests that the nearest-neighbour join matches a brute-force search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.operators.neighbours import join, local_search, nearest_neighbours
from parcelcast.operators.neighbours.local_search import search_shard
from parcelcast.operators.neighbours.space_tree import SpaceTree
from parcelcast.runtime import create_small_df
from tests.support import physical_plan

SHAPES = {
    "one cloud": lambda rng, size: rng.normal(size=(size, 6)),
    "lattice of ties": lambda rng, size: rng.integers(0, 4, (size, 6)).astype(float),
    "one huge axis": lambda rng, size: rng.integers(0, 9, (size, 6))
    * [1e9, 1, 1, 1, 0.01, 1e-4],
    "a third alike": lambda rng, size: rng.normal(size=(size, 6))
    * (rng.random((size, 1)) > 1 / 3),
}


def brute_force_knn(queries, points, ids, k):
    squared_distances = sum(
        (queries[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
    )
    nearest_idx = np.lexsort(
        (np.broadcast_to(ids, squared_distances.shape), squared_distances.round(6))
    )[:, :k]
    return ids[nearest_idx], np.sqrt(
        np.take_along_axis(squared_distances, nearest_idx, axis=1)
    )


def make_vectors_df(spark, vectors, ids, fit=0):
    rows = [
        (fit, id, id % 2, vector)
        for id, vector in zip(ids, vectors.tolist(), strict=True)
    ]
    return create_small_df(
        spark, rows, "fit int, id bigint, label int, vector array<double>"
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_single_shard_search_matches_brute_force(shape):
    rng = np.random.default_rng(3)
    queries = SHAPES[shape](rng, 700)
    points = SHAPES[shape](rng, 2500)
    ids = rng.permutation(2500)
    shard = pa.table({"id": ids, "label": ids % 2, "vector": points.tolist()})
    result, _ = search_shard(queries, np.full(700, np.inf), shard, k=7, stretch=1.0)
    expected_ids, expected_distances = brute_force_knn(queries, points, ids, 7)
    assert result["neighbour_ids"].to_pylist() == expected_ids.tolist()
    assert result["distances"].to_pylist() == expected_distances.tolist()


def test_search_peak_memory_is_close_to_result_size():
    rng = np.random.default_rng(7)
    queries = rng.random((150_000, 3))
    points = rng.random((4000, 3))
    ids = np.arange(4000)
    shard = pa.table(
        {"id": ids, "label": (ids % 2).astype(np.int8), "vector": points.tolist()}
    )
    tracemalloc.start()
    result, _ = search_shard(
        queries, np.full(len(queries), np.inf), shard, k=15, stretch=1.0
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1.5 * sum(column.nbytes for column in result.values())
    assert (
        result["neighbour_ids"][::500].to_pylist()
        == brute_force_knn(queries[::500], points, ids, 15)[0].tolist()
    )


def test_candidates_are_pruned_by_distance_bound_after_first_leaf(monkeypatch):
    ranked = []
    tighten = local_search._CandidateSet._tighten
    monkeypatch.setattr(
        local_search._CandidateSet,
        "_tighten",
        lambda *args: ranked.append(args[2]) or tighten(*args),
    )
    rng = np.random.default_rng(8)
    queries = rng.normal(size=(500, 8))
    points = rng.normal(size=(4000, 8))
    ids = np.arange(4000)
    shard = pa.table({"id": ids, "label": ids % 2, "vector": points.tolist()})
    result, _ = search_shard(queries, np.full(500, np.inf), shard, k=9, stretch=1.0)
    assert (
        result["neighbour_ids"].to_pylist()
        == brute_force_knn(queries, points, ids, 9)[0].tolist()
    )
    assert (
        sum(batch.size for batch in ranked)
        < 1.5 * len(queries) * local_search._LEAF_POINTS
    )


def test_cell_radius_search_does_not_copy_all_queries():
    queries = np.random.default_rng(9).random((200_000, 19))
    tree = SpaceTree.grow(queries[:1000], 100, 5).filling_space()
    tracemalloc.start()
    result = local_search.find_cells_within_radius(
        tree, queries, np.zeros(len(queries)), 1.0, None
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < queries.nbytes
    assert all(
        query_cell in cells
        for query_cell, cells in zip(
            tree.leaf_of(queries), result.to_pylist(), strict=True
        )
    )


@pytest.mark.parametrize(
    "max_cells", [100, 5], ids=["small cells", "crowded cells in shards"]
)
def test_join_is_exact_per_fit_across_cells_and_batches(spark, monkeypatch, max_cells):
    monkeypatch.setattr(join, "MAX_CELLS", max_cells)
    rng = np.random.default_rng(4)
    ids = rng.permutation(1200)
    cases = [(generate(rng, 900), generate(rng, 1200)) for generate in SHAPES.values()]
    queries_df = make_vectors_df(spark, np.ones((1, 6)), [0], fit=99)
    points_df = make_vectors_df(spark, np.empty((0, 6)), [])
    for fit, (queries, points) in enumerate(cases):
        queries_df = queries_df.union(make_vectors_df(spark, queries, range(900), fit))
        points_df = points_df.union(make_vectors_df(spark, points, ids, fit))

    joined_df = nearest_neighbours(
        queries_df, points_df, 5, ["fit", "id"], task_rows=400
    )
    assert "Cartesian" not in physical_plan(
        joined_df
    ) and "NestedLoop" not in physical_plan(joined_df)
    result = joined_df.orderBy("fit", "id").collect()
    expected = np.vstack(
        [brute_force_knn(queries, points, ids, 5)[0] for queries, points in cases]
    )
    assert [row.neighbour_ids for row in result] == expected.tolist()
    assert [row.labels for row in result] == (expected % 2).tolist()


def test_query_fanout_stays_bounded_as_skewed_cell_grows(spark, monkeypatch):
    visit_counts = []
    original_meet = join._CellIndex._meet
    monkeypatch.setattr(join, "MAX_CELLS", 1)
    monkeypatch.setattr(
        join._CellIndex,
        "_meet",
        lambda *args: visit_counts.append(args[1].count()) or original_meet(*args),
    )
    rng = np.random.default_rng(6)
    queries = rng.random((300, 2))
    for size in (1000, 10_000):
        points = rng.random((size, 2))
        ids = np.arange(size)
        queries_df = make_vectors_df(spark, queries, range(300))
        points_df = make_vectors_df(spark, points, ids)
        result = (
            nearest_neighbours(queries_df, points_df, 3, ["id"], task_rows=500)
            .orderBy("id")
            .collect()
        )
        assert [row.neighbour_ids for row in result] == brute_force_knn(
            queries, points, ids, 3
        )[0].tolist()
        assert sum(visit_counts[-2:]) < 1.5 * len(queries)


def test_search_inputs_stay_within_memory_budget(spark, monkeypatch):
    original_meet = join._CellIndex._meet
    max_bytes = 2**18

    def meet_with_size_check(index, visits_df, search, schema):
        def search_with_size_check(query_batch, shard):
            assert max(query_batch["vector"].nbytes, shard["vector"].nbytes) < max_bytes
            return search(query_batch, shard)

        return original_meet(index, visits_df, search_with_size_check, schema)

    monkeypatch.setattr(join, "SEARCH_BYTES", max_bytes, raising=False)
    monkeypatch.setattr(join, "_MIN_TASK_ROWS", 100)
    monkeypatch.setattr(join._CellIndex, "_meet", meet_with_size_check)
    points = np.random.default_rng(10).random((16_000, 30)) * 0.5 ** np.arange(30)
    ids = np.arange(16_000)
    points_df = make_vectors_df(spark, points, ids)
    result = (
        nearest_neighbours(points_df, points_df, 4, ["id"])
        .orderBy("id")
        .toArrow()["neighbour_ids"]
        .to_pylist()
    )
    assert (
        len(result) == len(ids)
        and result[::100] == brute_force_knn(points[::100], points, ids, 4)[0].tolist()
    )


def test_approximate_search_stays_within_approximation_factor(spark):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(400, 8))
    points = rng.normal(size=(4000, 8))
    ids = np.arange(4000)
    joined_df = nearest_neighbours(
        make_vectors_df(spark, queries, range(400)),
        make_vectors_df(spark, points, ids),
        9,
        ["id"],
        stretch=1.1,
    )
    result = joined_df.orderBy("id").collect()
    distances = np.array([row.distances for row in result])
    neighbour_vectors = points[[row.neighbour_ids for row in result]]
    np.testing.assert_allclose(
        distances, np.linalg.norm(neighbour_vectors - queries[:, None], axis=2)
    )
    assert (
        distances[:, -1] <= 1.1 * brute_force_knn(queries, points, ids, 9)[1][:, -1]
    ).all()


def test_returns_all_points_when_fewer_than_k(spark):
    points_df = make_vectors_df(spark, np.array([[3.0], [1.0]]), [1, 2])
    joined_df = nearest_neighbours(
        make_vectors_df(spark, np.zeros((1, 1)), [7]), points_df, 5, ["id"]
    )
    assert joined_df.collect() == [(7, [2, 1], [1.0, 3.0], [0, 1])]

"""Task-local step of the neighbour join: search one shard of points for a batch of queries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelcast.functions.vectors import to_list_array, to_matrix
from parcelcast.operators.neighbours.space_tree import SpaceTree

# ``nearness`` is the squared distance rounded to this many decimals. Neighbours are sorted by it, then by id.
TIE_DECIMALS = 6
RESULT_SCHEMA = "nearness array<double>, neighbour_ids array<bigint>, distances array<double>, labels array<tinyint>"

_LEAF_POINTS = 192
_QUERIES_PER_CANDIDATE_SET = 2**14
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2048


def search_shard(
    queries: np.ndarray, reach: np.ndarray, shard: pa.Table, k: int, stretch: float
) -> tuple[dict[str, pa.ListArray], np.ndarray]:
    """Return each query's ``k`` nearest points within the squared radius ``reach``, and its updated squared radius."""
    ids = shard["id"].to_numpy()
    sq_radii = reach.copy()
    neighbour_idx = np.full((len(queries), k), -1, np.int32)
    sq_distances = np.empty((len(queries), k))
    if shard.num_rows:
        points = to_matrix(shard["vector"])
        tree = SpaceTree.grow(points, _LEAF_POINTS, k)
        leaves = dict(tree.members(points))
        home_leaves = tree.leaf_of(queries)
        # Candidate sets are several times larger than the result, so process the queries in batches.
        # Sort by leaf because nearby queries search the same leaves.
        query_order = np.argsort(home_leaves, kind="stable")
        for start in range(0, len(queries), _QUERIES_PER_CANDIDATE_SET):
            batch_idx = query_order[start : start + _QUERIES_PER_CANDIDATE_SET]
            candidates = _CandidateSet(
                queries[batch_idx], points, reach[batch_idx], k, stretch
            )
            query_idx, ranks, point_idx, batch_sq_distances = _select_k_nearest(
                *candidates.search(tree, leaves, home_leaves[batch_idx]), ids, k
            )
            (
                neighbour_idx[batch_idx[query_idx], ranks],
                sq_distances[batch_idx[query_idx], ranks],
            ) = (point_idx, batch_sq_distances)

    is_found = neighbour_idx >= 0
    sq_radii[is_found[:, -1]] = sq_distances[is_found[:, -1], -1].round(TIE_DECIMALS)
    neighbour_idx = neighbour_idx[is_found]
    sq_distances = sq_distances[is_found]
    columns = {
        "nearness": sq_distances.round(TIE_DECIMALS),
        "neighbour_ids": ids[neighbour_idx],
        "distances": np.sqrt(sq_distances, out=sq_distances),
        "labels": shard["label"].to_numpy()[neighbour_idx],
    }
    offsets = np.append(0, is_found.sum(axis=1).cumsum()).astype(np.int32)
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }, sq_radii


def find_cells_within_radius(
    tree: SpaceTree,
    queries: np.ndarray,
    reach: np.ndarray,
    stretch: float,
    excluded_cell: int | None,
) -> pa.ListArray:
    """Return, for each query, the cells that may contain a point within the squared radius ``reach``."""
    query_idx = [np.empty(0, int)]
    cell_ids = [np.empty(0, np.int32)]
    for start in range(0, len(queries), _QUERIES_PER_CANDIDATE_SET):
        batch = slice(start, start + _QUERIES_PER_CANDIDATE_SET)
        for cell, indices in tree.in_reach(
            queries[batch], _add_tie_tolerance(reach[batch]) / stretch**2
        ):
            if cell != excluded_cell:
                query_idx.append(start + indices)
                cell_ids.append(np.full(len(indices), cell, np.int32))
    query_idx = np.concatenate(query_idx)
    cell_ids = np.concatenate(cell_ids)
    order = np.argsort(query_idx)
    return to_list_array(cell_ids[order], query_idx[order], len(queries))


def _select_k_nearest(
    query_idx: np.ndarray,
    point_idx: np.ndarray,
    sq_distances: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the query index, zero-based rank, point index and squared distance of each query's top ``k`` pairs."""
    keys = pa.table(
        {
            "owner": query_idx,
            "nearness": sq_distances.round(TIE_DECIMALS),
            "id": ids[point_idx],
        }
    )
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    query_idx = query_idx[order]
    ranks = _places(query_idx)
    is_top_k = ranks < k
    return (
        query_idx[is_top_k],
        ranks[is_top_k],
        point_idx[order[is_top_k]],
        sq_distances[order[is_top_k]],
    )


def _places(query_idx: np.ndarray) -> np.ndarray:
    """Number each query's entries from 0. ``query_idx`` must be sorted in ascending order."""
    counts = np.bincount(query_idx)
    return np.arange(len(query_idx)) - (counts.cumsum() - counts)[query_idx]


def _add_tie_tolerance(sq_distances: np.ndarray) -> np.ndarray:
    """Pad squared distances to include every value that ties with them after rounding."""
    return sq_distances * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS


class _CandidateSet:
    """Candidates for each query's ``k`` nearest neighbours, collected one leaf at a time.

    Distances to a leaf's points use a matrix product, which is fast but inexact. Every comparison allows for
    the floating-point error, so the result depends only on the candidates' exact distances.
    """

    def __init__(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        reach: np.ndarray,
        k: int,
        stretch: float,
    ) -> None:
        self._queries = queries
        self._points = points
        self._k = k
        self._stretch = stretch
        self._best = np.repeat(reach[:, None], k, axis=1)
        self._limit = _add_tie_tolerance(reach)
        self._visit_limit = self._limit / stretch**2
        self._pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def search(
        self, tree: SpaceTree, leaves: dict[int, np.ndarray], home_leaves: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, point index and exact squared distance of each candidate pair.

        ``leaves`` maps each leaf of ``tree`` to its point indices; ``home_leaves`` gives each query's leaf.
        """
        first_leaf = np.where(np.isinf(self._limit), home_leaves, -1)
        for leaf in np.unique(first_leaf[first_leaf >= 0]):
            self._compare(np.flatnonzero(first_leaf == leaf), leaves[leaf])
        for leaf, leaf_query_idx in tree.in_reach(self._queries, self._visit_limit):
            self._compare(
                leaf_query_idx[first_leaf[leaf_query_idx] != leaf], leaves[leaf]
            )

        query_idx, point_idx, lower_bounds = map(
            np.concatenate, zip(*self._pairs, strict=True)
        )
        in_radius = lower_bounds <= self._limit[query_idx]
        return (
            query_idx[in_radius],
            point_idx[in_radius],
            self._exact(query_idx[in_radius], point_idx[in_radius]),
        )

    def _compare(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        origin = self._points[point_idx[0]]
        point_matrix = self._points.take(point_idx, axis=0) - origin
        point_sq_norms = np.einsum("ij,ij->i", point_matrix, point_matrix)
        # Two extra dimensions hold both sides' squared norms, so one product gives the full squared distance.
        point_matrix = np.column_stack(
            [-2 * point_matrix, point_sq_norms, np.ones(len(point_idx))]
        )
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
            query_matrix = np.ones((point_matrix.shape[1], len(batch_idx)))
            centred = np.subtract(
                self._queries.take(batch_idx, axis=0).T,
                origin[:, None],
                out=query_matrix[:-2],
            )
            query_sq_norms = np.einsum("ij,ij->j", centred, centred)
            error = 1e-13 * (query_sq_norms + point_sq_norms.max())
            query_matrix[-1] = query_sq_norms - error
            lower_bounds = point_matrix @ query_matrix
            if len(
                matched_idx := np.flatnonzero(
                    lower_bounds.min(axis=0) <= self._limit[batch_idx]
                )
            ):
                self._admit(
                    batch_idx[matched_idx],
                    point_idx,
                    lower_bounds.T[matched_idx],
                    error[matched_idx],
                )

    def _admit(
        self,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        lower_bounds: np.ndarray,
        error: np.ndarray,
    ) -> None:
        if np.isinf(self._limit[query_idx]).any():
            self._tighten(query_idx, lower_bounds + 2 * error[:, None])
            rows, cols = np.divmod(
                np.flatnonzero(lower_bounds <= self._limit[query_idx, None]),
                len(point_idx),
            )
        else:
            # Once a query has a finite radius, only the few points inside it can reduce it.
            rows, cols = np.divmod(
                np.flatnonzero(lower_bounds <= self._limit[query_idx, None]),
                len(point_idx),
            )
            positions = _places(rows)
            upper_bounds = np.full((len(query_idx), positions.max() + 1), np.inf)
            upper_bounds[rows, positions] = lower_bounds[rows, cols] + 2 * error[rows]
            self._tighten(query_idx, upper_bounds)
        self._pairs.append((query_idx[rows], point_idx[cols], lower_bounds[rows, cols]))

    def _tighten(self, query_idx: np.ndarray, upper_bounds: np.ndarray) -> None:
        upper_bounds = np.hstack([self._best.take(query_idx, axis=0), upper_bounds])
        upper_bounds.partition(self._k - 1, axis=1)
        self._best[query_idx] = upper_bounds[:, : self._k]
        self._limit[query_idx] = _add_tie_tolerance(upper_bounds[:, self._k - 1])
        self._visit_limit[query_idx] = self._limit[query_idx] / self._stretch**2

    def _exact(self, query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        sq_distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            deltas = self._queries.take(query_idx[batch], axis=0) - self._points.take(
                point_idx[batch], axis=0
            )
            # Sum the axes in a fixed order so the result is bitwise identical wherever a pair is computed.
            sq_distances[batch] = sum(np.square(deltas).T)
        return sq_distances

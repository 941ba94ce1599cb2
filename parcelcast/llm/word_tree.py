"""A hierarchy of word classes with one leaf per distinct token in a corpus.

The first level holds classes and the second holds cells. The most frequent tokens get dedicated cells, which
keeps their paths short. Every other cell covers a lexicographic range between those tokens and holds a Huffman
tree of the tokens in that range, as deep as needed. The tree takes about 16 bytes per distinct token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelcast.llm import text_batches as batches
from parcelcast.llm.unigrams import UnigramCounts

_MAX_PROBES = 4


@dataclass(frozen=True)
class Cells:
    """The tree's second level. The i-th sorted ``own`` token maps to cell 2i + 1; even cells cover ranges between."""

    own: pa.Array

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the cell ID of each token."""
        token_indices = pc.index_in(tokens, self.own).fill_null(-1).to_numpy()
        range_ids = np.searchsorted(
            batches.prefix_sort_keys(self.own),
            batches.prefix_sort_keys(tokens),
            side="right",
        )
        return np.where(
            token_indices >= 0, 2 * token_indices + 1, 2 * range_ids
        ).astype(np.int32)

    def is_shared(self, cell: int) -> bool:
        """Return whether the cell is shared rather than dedicated to a single token."""
        return cell % 2 == 0 or cell > 2 * len(self.own)


def token_keys(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit key per token. Adding the length distinguishes tokens differing only in trailing zero bytes."""
    return batches.hash_texts(tokens) + pc.binary_length(tokens).to_numpy().astype(
        np.uint64
    )


class KeyIndex:
    """Indexes sorted hashes by their leading bits, since binary search over a large vocabulary is memory-bound."""

    def __init__(self, keys: np.ndarray) -> None:
        prefix_bits = max(len(keys).bit_length() - 1, 1)
        self._keys, self._shift = keys, 64 - prefix_bits
        starts = np.searchsorted(
            keys, np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        )
        self._starts = starts.astype(np.min_scalar_type(len(keys)))

    def places(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the left insertion point of each query key. The index must contain at least one key."""
        positions = self._starts.take(
            (query_keys >> self._shift).view(np.int64)
        ).astype(np.intp)
        pending = np.flatnonzero(self._keys.take(positions, mode="clip") < query_keys)
        for _ in range(_MAX_PROBES):
            positions[pending] = next_positions = positions.take(pending) + 1
            pending = pending.compress(
                self._keys.take(next_positions, mode="clip") < query_keys.take(pending)
            )
        positions[pending] = np.searchsorted(self._keys, query_keys.take(pending))
        return positions


@dataclass(frozen=True)
class WordTree:
    """An array-backed tree in which child ``i`` of node ``n`` occupies slot ``n * width + i``.

    Class nodes come first, so a cell's ID is also its slot. ``leaves`` holds the slot for each of the sorted
    ``keys``, ``unseen`` the slot for each shared cell's out-of-vocabulary words, and ``above`` the slot for each
    node (-1 for the root). ``priors`` holds each child's log probability given its parent, estimated from
    add-one smoothed counts that sum to ``mass``.
    """

    cells: Cells
    keys: np.ndarray
    leaves: np.ndarray
    unseen: np.ndarray
    above: np.ndarray
    priors: np.ndarray
    mass: int

    @classmethod
    def of(cls, unigrams: UnigramCounts, width: int) -> Self:
        """Build the tree over all tokens in ``unigrams``, with ``width`` children per node."""
        n_cells = width**2
        cells = Cells(
            unigrams.commonest((n_cells - 1) // 2)["token"].combine_chunks().sort()
        )
        keys, cell_ids, counts = _build_vocabulary(unigrams, cells)
        by_cell = np.split(
            np.argsort(cell_ids, kind="stable"),
            np.cumsum(np.bincount(cell_ids, minlength=n_cells))[:-1],
        )
        leaves = np.empty(len(keys), np.int32)
        unseen = np.empty(n_cells, np.int32)
        totals = np.empty(n_cells, np.int64)
        node_slots = [n_cells + np.arange(width), [-1]]
        priors = []
        n_nodes = width + 1
        for cell, members in enumerate(by_cell):
            weights = (
                np.append(counts[members], 1)
                if cells.is_shared(cell)
                else counts[members]
            )
            slots, child_weights = _build_huffman_tree(weights, width)
            slots = np.where(slots < 0, cell, slots + n_nodes * width)
            leaves[members], unseen[cell], totals[cell] = (
                slots[: len(members)],
                slots[len(weights) - 1],
                weights.sum(),
            )
            node_slots.append(slots[len(weights) :].copy())
            priors.append(_to_log_probabilities(child_weights))
            n_nodes += len(child_weights)
        by_class = totals.reshape(width, width)
        top_priors = _to_log_probabilities(np.vstack([by_class, by_class.sum(axis=1)]))
        return cls(
            cells,
            keys,
            leaves,
            unseen,
            np.concatenate(node_slots),
            np.vstack([top_priors, *priors]),
            int(totals.sum()),
        )

    def locate(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's key, cell ID and leaf slot."""
        keys = token_keys(tokens)
        cell_ids = self.cells.of(tokens)
        leaf_slots = self.unseen[cell_ids]
        if len(self.keys):
            positions = self._key_index.places(keys)
            known_indices = np.flatnonzero(
                self.keys.take(positions, mode="clip") == keys
            )
            leaf_slots[known_indices] = self.leaves.take(positions.take(known_indices))
        return keys, cell_ids, leaf_slots

    def paths(
        self, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk from ``slots`` to the root, yielding active input indices, parent nodes and child indices per step."""
        active = np.arange(len(slots))
        while len(active):
            nodes = slots // self.priors.shape[1]
            yield active, nodes, slots - nodes * self.priors.shape[1]
            slots = self.above.take(nodes)
            non_root = np.flatnonzero(slots >= 0)
            active = active.take(non_root)
            slots = slots.take(non_root)

    @cached_property
    def _key_index(self) -> KeyIndex:
        return KeyIndex(self.keys)


def _build_vocabulary(
    unigrams: UnigramCounts, cells: Cells
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sorted keys of all tokens, with their cell IDs and add-one smoothed counts."""

    def encode_tokens(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            keys = token_keys(batch["token"]).view(np.int64)
            smoothed_counts = batch["count"].to_numpy() + 1
            yield pa.record_batch(
                {"key": keys, "cell": cells.of(batch["token"]), "mass": smoothed_counts}
            )

    table = unigrams.counts.mapInArrow(
        encode_tokens, "key long, cell int, mass long"
    ).toArrow()
    order = np.argsort(table["key"].to_numpy().view(np.uint64))
    keys, cell_ids, smoothed_counts = (
        column.to_numpy()[order] for column in table.columns
    )
    return keys.view(np.uint64), cell_ids, smoothed_counts


def _build_huffman_tree(
    leaf_weights: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a Huffman tree's slots (leaves, then internal nodes; -1 for the root) and each node's child weights."""
    padding = (1 - len(leaf_weights)) % (width - 1)
    weights = np.concatenate([np.zeros(padding, np.int64), leaf_weights])
    n_leaves, n_nodes = len(weights), 0
    children = np.empty(((n_leaves - 1) // (width - 1), width), np.int64)
    slots = np.full(n_leaves + len(children), -1)
    queue = np.arange(n_leaves)
    while len(queue) > 1:
        order = np.argsort(weights, kind="stable")
        weights, queue = weights[order], queue[order]
        # Entries weighing no more than the first new node are merged before it, so they can be merged in one batch.
        n_groups = (
            np.searchsorted(weights, weights[:width].sum(), side="right") // width
        )
        new_nodes = n_nodes + np.arange(n_groups)
        end = n_groups * width
        slots[queue[:end]], children[new_nodes] = n_nodes * width + np.arange(
            end
        ), weights[:end].reshape(-1, width)
        weights = np.append(weights[end:], children[new_nodes].sum(axis=1))
        queue = np.append(queue[end:], n_leaves + new_nodes)
        n_nodes = n_nodes + n_groups
    return slots[padding:], children


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

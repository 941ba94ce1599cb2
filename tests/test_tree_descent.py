"""Tests that leaf assignments match a reference root-to-leaf traversal for any tree shape."""

import numpy as np
import pytest

from parcelcast.models.trees import ensemble
from parcelcast.models.trees.ensemble import Trees

BINS = np.random.default_rng(0).integers(0, 255, (5, 400), np.uint8)


def reference_leaf_indices(tree, depth):
    nodes = np.ones(BINS.shape[1], int)
    rows = np.arange(BINS.shape[1])
    for _ in range(depth):
        nodes = 2 * nodes + (
            BINS[tree.tested[0, 0, nodes], rows] >= tree.cuts[0, 0, nodes]
        )
    return nodes - 2**depth


@pytest.mark.parametrize(
    "splits",
    [
        [slice(2**level, 2 ** (level + 1)) for level in range(8)],
        [1, 2, 3, 5, 7, 10, 15, 31, 63, 127, 255],
    ],
    ids=["symmetric", "few leaves"],
)
def test_traversal_evaluates_only_splits_present_in_tree(monkeypatch, splits):
    tree = Trees.unsplit(1, 1, 8)
    rng = np.random.default_rng(1)
    subset = np.arange(0, 400, 3)
    for nodes in splits:
        tree.tested[0, 0, nodes], tree.cuts[0, 0, nodes] = rng.integers(
            5
        ), rng.integers(1, 128)
    monkeypatch.setattr(ensemble, "_descend_at_once", None)
    for depth in range(9):
        np.testing.assert_array_equal(
            tree.positions(0, 0, BINS, depth), reference_leaf_indices(tree, depth)
        )
        np.testing.assert_array_equal(
            tree.positions(0, 0, BINS, depth, subset),
            reference_leaf_indices(tree, depth)[subset],
        )


def random_trees(num_trees, depth):
    rng = np.random.default_rng(depth)
    shape = (1, num_trees, 2**depth)
    thresholds = np.where(
        rng.random(shape) < 0.1, ensemble.NO_SPLIT, rng.integers(1, 255, shape)
    ).astype(np.uint8)
    return Trees(
        rng.integers(0, len(BINS) - 1, shape, np.int16),
        thresholds,
        rng.normal(size=shape),
    )


@pytest.mark.parametrize("depth", [0, 1, 6, 10])
def test_large_ensemble_is_scored_without_per_tree_traversal(monkeypatch, depth):
    trees = random_trees(40, depth)
    base_scores = np.full(BINS.shape[1], 0.25)
    expected = base_scores.copy()
    for tree_idx, leaves in enumerate(trees.leaves[0]):
        expected += leaves[
            reference_leaf_indices(
                Trees(trees.tested[:, [tree_idx]], trees.cuts[:, [tree_idx]], leaves),
                depth,
            )
        ]
    monkeypatch.setattr(Trees, "positions", None)
    np.testing.assert_array_equal(trees.add_leaves(0, BINS, base_scores, 40), expected)
    np.testing.assert_array_equal(
        trees.add_leaves(0, np.tile(BINS, 50), np.tile(base_scores, 50), 40),
        np.tile(expected, 50),
    )
    assert trees.add_leaves(0, BINS[:, :0], base_scores[:0], 40).shape == (0,)


@pytest.mark.parametrize("depth", [1, 3, 6, 10])
def test_rows_are_assigned_the_tag_of_their_node(depth):
    tree = random_trees(1, depth)
    node_tags = np.random.default_rng(2).integers(0, 2**depth, 2**depth)
    node_tags = node_tags.astype(np.min_scalar_type(node_tags.max()))
    np.testing.assert_array_equal(
        tree.marked(0, 0, BINS, node_tags),
        node_tags[reference_leaf_indices(tree, depth)],
    )


def test_traversal_skips_subtrees_without_tagged_nodes():
    tree = random_trees(1, 5)
    node_tags = (np.arange(32) == 0).astype(np.uint8)
    expected = node_tags[reference_leaf_indices(tree, 5)]
    tree.tested[0, 0, np.setdiff1d(np.arange(32), [1, 2, 4, 8, 16])] = len(BINS)
    np.testing.assert_array_equal(tree.marked(0, 0, BINS, node_tags), expected)

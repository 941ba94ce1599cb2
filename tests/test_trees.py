"""Tests that distributed tree training matches a single-node reference implementation."""

import threading
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from parcelcast.models import blocks
from parcelcast.models.base import TrainingSet
from parcelcast.models.trees import boosting
from parcelcast.models.trees.bins import Binning, hash_row_draws, to_bins
from parcelcast.models.trees.boosting import Boosting
from parcelcast.models.trees.forest import DecisionTree, RandomForest, bootstrap_weights
from parcelcast.operators.fits import assign_cv_fit_masks
from tests.toy_data import FEATURES, fit_model, toy_rows

ROWS = toy_rows(1500)
VALUES = ROWS[FEATURES].to_numpy(float)
LABELS = ROWS.label.to_numpy()
ALL_ROWS_MASK = np.ones(len(ROWS), bool)
SMALL_LEARNERS = [
    DecisionTree(max_depth=3, min_split_rows=10, min_leaf_rows=5),
    RandomForest(trees=30, max_depth=3, min_split_rows=10, min_leaf_rows=5),
    Boosting("depthwise", trees=10, max_depth=2, l2=1.0, min_leaf_weight=0.01),
]


def candidate_splits(features):
    return [
        column < value
        for column in VALUES.T[features]
        for value in np.unique(column)[1:]
    ]


def grow_best_first(splits, merit, is_allowed, max_depth, max_leaves=np.inf):
    """Grow a tree by applying the highest-gain split first and return its leaves as row masks."""

    def find_best_split(leaf, depth):
        children = [
            (leaf & split_mask, leaf & ~split_mask)
            for split_mask in splits
            if depth < max_depth
        ]
        candidates = [
            (merit(a) + merit(b) - merit(leaf), a, b)
            for a, b in children
            if is_allowed(a, b)
        ]
        return (
            *max(
                candidates, key=lambda candidate: candidate[0], default=(0, None, None)
            ),
            leaf,
            depth,
        )

    leaves = [find_best_split(ALL_ROWS_MASK, 0)]
    while len(leaves) < max_leaves and leaves[-1][0] > 1e-6:
        _, left, right, _, depth = leaves.pop()
        leaves = sorted(
            [
                *leaves,
                find_best_split(left, depth + 1),
                find_best_split(right, depth + 1),
            ],
            key=lambda x: x[0],
        )
    return [leaf for *_, leaf, _ in leaves]


def grow_symmetric(splits, merit, depth):
    leaves = [ALL_ROWS_MASK]
    for _ in range(depth):
        candidates = (
            [side & leaf for leaf in leaves for side in (split_mask, ~split_mask)]
            for split_mask in splits
        )
        leaves = max(candidates, key=lambda candidate: sum(map(merit, candidate)))
    return leaves


def reference_boosting_step(settings, log_odds, sample_mask, splits):
    probability = 1 / (1 + np.exp(-log_odds))
    gradient = (probability - LABELS) * sample_mask
    hessian = probability * (1 - probability) * sample_mask

    def compute_leaf_value(leaf):
        gradient_sum = gradient[leaf].sum()
        return (
            -np.sign(gradient_sum)
            * max(abs(gradient_sum) - settings.l1, 0)
            / (hessian[leaf].sum() + settings.l2)
        )

    def score_leaf(leaf):
        return compute_leaf_value(leaf) ** 2 * (hessian[leaf].sum() + settings.l2)

    def is_allowed(*children):
        min_rows, min_weight = (
            min(stat[child].sum() for child in children)
            for stat in (sample_mask, hessian)
        )
        return (
            min_rows >= settings.min_leaf_rows
            and min_weight >= settings.min_leaf_weight
        )

    if settings.growth == "symmetric":
        leaves = grow_symmetric(splits, score_leaf, settings.max_depth)
    else:
        max_leaves = settings.max_leaves if settings.growth == "leafwise" else np.inf
        leaves = grow_best_first(
            splits, score_leaf, is_allowed, settings.max_depth, max_leaves
        )
    return log_odds + settings.learning_rate * sum(
        compute_leaf_value(leaf) * leaf for leaf in leaves
    )


@pytest.fixture(scope="module")
def keys(spark):
    return (
        spark.range(len(ROWS))
        .select(xxhash64("id"))
        .toArrow()[0]
        .to_numpy()
        .view(np.uint64)
    )


@pytest.fixture
def many_tasks(monkeypatch):
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 100)


def test_decision_tree_matches_greedy_gini_reference(spark, many_tasks):
    leaves = grow_best_first(
        candidate_splits(slice(None)),
        merit=lambda leaf: -2 * leaf.sum() * LABELS[leaf].var(),
        is_allowed=lambda a, b: min(a.sum(), b.sum()) >= 25
        and a.sum() + b.sum() >= 120,
        max_depth=7,
    )
    model = fit_model(
        spark, DecisionTree(max_depth=7, min_split_rows=120, min_leaf_rows=25), ROWS
    )
    np.testing.assert_allclose(
        model.totals(0, VALUES), sum(LABELS[leaf].mean() * leaf for leaf in leaves)
    )


@pytest.mark.parametrize(
    "settings",
    [
        Boosting("depthwise", trees=7, max_depth=3, l2=0.5, min_leaf_weight=8),
        Boosting(
            "leafwise",
            trees=7,
            max_depth=5,
            l2=2,
            l1=0.5,
            max_leaves=7,
            min_leaf_rows=60,
        ),
        Boosting("symmetric", trees=7, max_depth=3, l2=5),
    ],
    ids=lambda settings: settings.growth,
)
@pytest.mark.parametrize("share", [1.0, 0.8])
def test_boosting_matches_reference(spark, keys, many_tasks, settings, share):
    settings = replace(
        settings, learning_rate=0.5, row_share=share, feature_share=share
    )
    log_odds = np.full(len(ROWS), np.log(LABELS.mean() / (1 - LABELS.mean())))
    for tree_no in range(settings.trees):
        sample_mask = hash_row_draws(keys, settings.seed, tree_no) < int(share * 2**16)
        features = settings.features_of_tree(tree_no, len(FEATURES))
        assert sample_mask.mean() == pytest.approx(share, abs=0.04) and len(
            features
        ) == share * len(FEATURES)
        log_odds = reference_boosting_step(
            settings, log_odds, sample_mask, candidate_splits(features)
        )
    np.testing.assert_allclose(
        fit_model(spark, settings, ROWS).totals(0, VALUES), log_odds, atol=1e-5
    )


def test_forest_min_leaf_rows_counts_distinct_bootstrap_rows(spark, keys, many_tasks):
    settings = RandomForest(trees=20, max_depth=10, min_split_rows=10, min_leaf_rows=5)
    model = fit_model(spark, settings, ROWS)
    bins = to_bins(model.edges[0], VALUES)
    min_leaf_sizes = []
    for tree_no, leaf_values in enumerate(model.trees.leaves[0]):
        leaf_ids = model.trees.positions(0, tree_no, bins, settings.max_depth)
        weights, reached = bootstrap_weights(keys, settings.seed, tree_no), np.unique(
            leaf_ids
        )
        sizes, totals, positives = (
            np.bincount(leaf_ids, w)[reached]
            for w in (weights > 0, weights, weights * LABELS)
        )
        min_leaf_sizes.append(sizes.min())
        assert len(reached) == 1 or np.allclose(
            leaf_values[reached], positives / totals
        )
    assert min(min_leaf_sizes) == settings.min_leaf_rows


def test_binning_uses_observed_values_as_edges_and_fills_max_bins(spark, many_tasks):
    num_rows, rng = 5100, np.random.default_rng(2)
    columns = {
        "x": 10**9 + np.arange(num_rows) % 255,
        "y": np.where(np.arange(num_rows) % 3, rng.normal(size=num_rows), 0.25),
        "noise": np.where(
            np.arange(num_rows) % 50, 1 + 1e-12 * rng.permutation(num_rows), 1e300
        ),
        "large": rng.permutation(num_rows),
    }
    pdf = toy_rows(num_rows).assign(**columns)
    with TrainingSet(spark.createDataFrame(pdf), features=FEATURES) as training:
        binning = Binning.learn(training, 255)
    assert binning.bin_counts().tolist() == [[255, 255, 255, 255, 1]]
    assert all(
        set(edges[np.isfinite(edges)]) <= set(pdf[name])
        for name, edges in zip(FEATURES, binning.edges[0])
    )
    bin_sizes = [
        np.sort(np.bincount(bins))
        for bins in to_bins(binning.edges[0], pdf[FEATURES].to_numpy())
    ]
    assert set(bin_sizes[0]) == {20} and all(sizes[-2] <= 25 for sizes in bin_sizes[:4])


@pytest.mark.parametrize("learner", SMALL_LEARNERS, ids=["tree", "forest", "boosting"])
@pytest.mark.parametrize(
    "values", [[5001, 5002], range(100)], ids=["adjacent values", "a tail of 1%"]
)
def test_learns_split_at_max_feature_value(spark, learner, values):
    x = np.resize(values, 2000)
    pdf = toy_rows(2000).assign(
        x=x, y=0, noise=0, large=0, label=(x == x.max()).astype(np.int32)
    )
    scores = fit_model(spark, learner, pdf).totals(0, pdf[FEATURES].to_numpy(float))
    assert scores[x == x.max()].min() > scores[x < x.max()].max()


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(
            "depthwise", trees=8, max_depth=2, l2=1.0, row_share=0.7, feature_share=0.6
        ),
        RandomForest(trees=5, max_depth=7, min_split_rows=10, min_leaf_rows=5),
    ],
    ids=["boosting", "forest"],
)
def test_model_is_invariant_to_partitioning_and_cache_eviction(
    spark, monkeypatch, learner
):
    baseline = fit_model(spark, learner, ROWS)
    assert len({tree.tobytes() for tree in baseline.trees.cuts[0]}) > 2

    original_init = blocks.Blocks.__init__
    monkeypatch.setattr(
        blocks.Blocks,
        "__init__",
        lambda self, rdd: original_init(self, rdd) or self.release(),
    )
    monkeypatch.setattr(blocks, "MAX_TASK_ROWS", 200)
    monkeypatch.setattr(blocks, "_MERGE_FAN_IN", 3)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 3)
    recomputed = fit_model(spark, learner, ROWS[::-1])
    np.testing.assert_equal(asdict(recomputed), asdict(baseline))


@pytest.mark.parametrize("learner", SMALL_LEARNERS, ids=["tree", "forest", "boosting"])
def test_empty_input_produces_trees_without_splits(spark, learner):
    with TrainingSet(
        spark.createDataFrame(ROWS).filter("id < 0"), features=FEATURES
    ) as training:
        assert not learner.fit(training).totals(0, VALUES).any()


def test_training_unpersists_cached_rdds(spark, many_tasks):
    fit_model(spark, Boosting("symmetric", trees=10, max_depth=2, l2=1.0), ROWS)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_boosting_trains_two_fold_groups_concurrently(spark, monkeypatch):
    def fit_folds():
        cv_df = assign_cv_fit_masks(
            spark.createDataFrame(ROWS.assign(fold=ROWS.id % 4)), 4
        )
        with TrainingSet(cv_df, 4, FEATURES) as training:
            return asdict(
                Boosting("depthwise", trees=2, max_depth=2, l2=1.0, row_share=0.8).fit(
                    training
                )
            )

    baseline = fit_folds()
    barrier = threading.Barrier(2, timeout=60)
    original_total = blocks.Blocks.total_of_tasks

    def aggregate_with_barrier(self, summarise, merge):
        if merge is boosting.add_answers:
            barrier.wait()
        return original_total(self, summarise, merge)

    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(blocks.Blocks, "total_of_tasks", aggregate_with_barrier)
    np.testing.assert_equal(fit_folds(), baseline)


def test_unpersists_after_checkpoint_to_clear_executor_locality(
    spark, monkeypatch, many_tasks
):
    round_rdds = []
    uncached_rounds = []
    original_grow = boosting._grow

    def grow_spy(cached_blocks, *args):
        if round_rdds and not round_rdds[-1].getStorageLevel().useMemory:
            uncached_rounds.append((len(round_rdds), round_rdds[-1].isCheckpointed()))
        round_rdds.append(cached_blocks._rdd)
        original_grow(cached_blocks, *args)

    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    fit_model(spark, Boosting("symmetric", trees=6, max_depth=1, l2=1.0), ROWS)
    assert uncached_rounds == [(3, True), (5, True)]

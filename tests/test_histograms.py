"""Tests that a task aggregates any number of blocks into one exact histogram per tree."""

import pickle
import threading
from types import SimpleNamespace

import numpy as np
import pytest

from parcelcast.models.blocks import BLOCK_ROWS, HeldBlocks, SharedBlock
from parcelcast.models.trees import boosting, forest, gradients
from parcelcast.models.trees.bins import Binning, PackedBins
from parcelcast.models.trees.boosting import Boosting
from parcelcast.models.trees.gradients import (
    FIXED_POINT_SCALE,
    EnsembleKey,
    ScoredBlock,
    answer_questions,
)
from parcelcast.models.trees.growth import TreeBuilder

BIN_COUNTS = np.array([2, 255, 1, 2, 16, 4, 30, 7])
BINNING = SimpleNamespace(value=Binning(np.zeros((1, 0, 0)), [], []))
MEMBER = EnsembleKey(0, 0)


def ranked_blocks(num_blocks, rows=BLOCK_ROWS):
    rng = np.random.default_rng(0)
    return [
        SharedBlock(
            np.ones(rows, np.uint8),
            rng.integers(0, 2**64, rows, np.uint64),
            rng.integers(0, BIN_COUNTS[:, None], (len(BIN_COUNTS), rows)).astype(
                np.uint8
            ),
            rng.integers(0, 2, rows, np.int8),
        )
        for _ in range(num_blocks)
    ]


def compute_root_result(blocks):
    request = TreeBuilder(
        Boosting("depthwise", trees=1, max_depth=2, l2=1.0), BIN_COUNTS, 0
    ).question
    scored_blocks = (
        ScoredBlock(block, {MEMBER: np.zeros(len(block.labels))}) for block in blocks
    )
    ((_, result),) = answer_questions(BINNING, {MEMBER: request}, scored_blocks)
    return result


@pytest.mark.parametrize("count", [1, 4, 9])
def test_gradient_statistics_sum_exactly_across_blocks(count):
    blocks = ranked_blocks(count)
    bins = np.hstack([block.features for block in blocks])
    labels = np.hstack([block.labels for block in blocks])
    stats = (
        (0.5 - labels) * FIXED_POINT_SCALE,
        np.full(len(labels), FIXED_POINT_SCALE / 4),
        np.ones(len(labels)),
    )
    expected = [
        np.hstack([np.bincount(column, stat) for column in bins]) for stat in stats
    ]
    np.testing.assert_array_equal(
        gradients.unpack_histograms(compute_root_result(blocks))[:, 0], expected
    )


def test_low_cardinality_features_are_bundled():
    bundles = gradients._bundles((0, *BIN_COUNTS.cumsum().tolist()))
    assert [bundle.sizes for bundle in bundles] == [[1, 2, 2, 4, 7], [16], [30], [255]]


def test_partial_histograms_are_sparse_and_mergeable():
    blocks = ranked_blocks(3, rows=5)
    first, second, third = (compute_root_result([block]) for block in blocks)
    assert len(pickle.dumps(first)) < 4 * BIN_COUNTS.sum()
    merged = gradients.add_answers(first, gradients.add_answers(second, third))
    np.testing.assert_array_equal(
        merged, gradients.unpack_histograms(compute_root_result(blocks))
    )


def test_request_batching_bounds_result_size_for_many_ensembles():
    root_request = TreeBuilder(
        Boosting("symmetric", trees=1, max_depth=6, l2=1.0), np.full(19, 255), 0
    ).question
    deep_request = root_request._replace(
        depth=5, wanted=np.arange(16), row_counts=np.full(16, 10**6)
    )
    requests = {
        EnsembleKey(fit, ensemble_idx): deep_request
        for fit in range(10)
        for ensemble_idx in range(3)
    }
    batches = list(boosting._batch_histogram_requests(requests, tasks=12))
    assert [key for batch in batches for key in batch] == list(requests)
    assert max(map(len, batches)) * 12 * 16 * 19 * 255 <= boosting._CELLS_PER_PASS
    assert (
        len(
            list(
                boosting._batch_histogram_requests(
                    dict.fromkeys(requests, root_request), tasks=12
                )
            )
        )
        == 1
    )


def test_label_histogram_aggregates_all_blocks():
    blocks = [BINNING.value.of_fit(block, 0) for block in ranked_blocks(5)]
    keys, bins, labels = (np.hstack(parts) for parts in list(zip(*blocks))[1:])
    settings = forest.RandomForest(
        trees=1, max_depth=3, min_split_rows=2, min_leaf_rows=1
    )
    level = forest._ForestBuilder(
        settings, np.bincount(labels)[None], BIN_COUNTS[None]
    ).next_level()
    weights = forest.bootstrap_weights(keys, settings.seed, 0)
    candidate_features = level.candidates((0, 0))[0][0]
    stats = weights > 0, weights, weights * labels
    expected = [
        np.hstack([np.bincount(column, stat) for column in bins[candidate_features]])
        for stat in stats
    ]
    np.testing.assert_array_equal(
        forest._build_label_histogram(level, (0, 0), blocks).counts, expected
    )


def test_tree_stays_unsplit_when_no_task_returns_a_histogram():
    results = iter([{}])
    builder = TreeBuilder(
        Boosting("depthwise", trees=1, max_depth=2, l2=1.0), BIN_COUNTS, 0
    )
    no_partitions = SimpleNamespace(
        collected_summaries=0, total_of_tasks=lambda *_: next(results)
    )
    boosting._grow(no_partitions, BINNING, {MEMBER: builder})
    assert builder.question is None and not builder.tree.leaves.any()


@pytest.mark.parametrize(("row_share", "key_bytes"), [(1.0, 0), (0.8, 800)])
def test_row_keys_are_retained_only_when_subsampling(monkeypatch, row_share, key_bytes):
    seen_blocks, grow, (block,) = [], boosting._grow, ranked_blocks(1, rows=100)
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda *args: seen_blocks.extend(args[0].blocks) or grow(*args),
    )
    edges = np.where(np.arange(256) < BIN_COUNTS[:, None], np.arange(256.0), np.inf)
    binning = SimpleNamespace(value=Binning(edges[None], list(edges), []))
    settings = Boosting("leafwise", trees=2, max_depth=2, l2=1.0, row_share=row_share)
    boosting._run_boosting_rounds(
        [settings],
        binning,
        np.zeros(1),
        HeldBlocks([block._replace(features=block.features.T)]),
        [MEMBER],
    )
    assert [scored_block.rows.keys.nbytes for scored_block in seen_blocks] == [
        key_bytes
    ] * 2


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16])
@pytest.mark.parametrize("rows", [0, BLOCK_ROWS])
def test_cached_bins_are_bit_packed(dtype, rows):
    (block,) = ranked_blocks(1, rows)
    block = block._replace(features=block.features.astype(dtype))
    serialized = pickle.dumps(ScoredBlock(block, {}))
    np.testing.assert_array_equal(
        pickle.loads(serialized).rows.features, block.features, strict=True
    )
    assert (
        len(serialized)
        < len(pickle.dumps(block._replace(features=None))) + 4 * rows + 1000
    )


def test_histogram_batches_within_a_level_run_concurrently(spark, monkeypatch):
    keys = [EnsembleKey(0, ensemble_idx) for ensemble_idx in range(4)]
    barrier = threading.Barrier(2, timeout=20)
    blocks = [
        ScoredBlock(block, dict.fromkeys(keys, np.zeros(500)))
        for block in ranked_blocks(1, rows=500)
    ]
    baseline, *builders = (
        TreeBuilder(Boosting("symmetric", trees=1, max_depth=2, l2=1.0), BIN_COUNTS, 0)
        for _ in range(5)
    )

    def aggregate_after_barrier(summarise, _):
        barrier.wait()
        return dict(summarise(blocks))

    monkeypatch.setattr(boosting, "_CELLS_PER_PASS", 1)
    boosting._grow(HeldBlocks(blocks), BINNING, {MEMBER: baseline})
    distributed_blocks = SimpleNamespace(
        collected_summaries=2, total_of_tasks=aggregate_after_barrier
    )
    boosting._grow(distributed_blocks, BINNING, dict(zip(keys, builders, strict=True)))
    assert all(
        np.array_equal(builder.tree.leaves, baseline.tree.leaves)
        for builder in builders
    )


@pytest.mark.filterwarnings("error")
def test_gradients_and_hessians_match_logistic_loss_including_extreme_log_odds():
    log_odds = np.append(
        np.random.default_rng(0).normal(0, 4, 5000), [-1e4, -1e4, 1e4, 1e4, 0, 0]
    )
    labels = np.resize(np.int8([0, 1]), len(log_odds))
    probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
    stats = gradients._pack_gradient_statistics(log_odds, labels)
    np.testing.assert_array_equal(
        stats.real, np.rint((probs - labels) * FIXED_POINT_SCALE)
    )
    np.testing.assert_array_equal(
        stats.imag, np.rint(probs * (1 - probs) * FIXED_POINT_SCALE) * 2**16 + 1
    )


def test_blocks_are_accumulated_in_bounded_batches(monkeypatch):
    sizes = []
    add = gradients._HistogramAccumulator.add
    monkeypatch.setattr(
        gradients._HistogramAccumulator,
        "add",
        lambda *args: sizes.append(len(args[2])) or add(*args),
    )
    compute_root_result(ranked_blocks(7))
    assert sizes == [3 * BLOCK_ROWS, 3 * BLOCK_ROWS, BLOCK_ROWS]


def test_rank_to_bin_lookup_is_skipped_for_identity_mappings():
    lookups = []

    class SpyLookupTable(np.ndarray):
        def take(self, *args, **kwargs):
            lookups.append(self.tolist())
            return np.asarray(self).take(*args, **kwargs)

    tables = [
        np.uint8(table).view(SpyLookupTable)
        for table in ([[0, 1, 2], [0, 1, 2]], [[0, 1, 2], [0, 0, 1]])
    ]
    binning = Binning(np.zeros((2, 0, 0)), [], tables)
    ranks = np.uint16([[2, 1, 0, 1], [1, 0, 2, 1]])
    block = SharedBlock(
        np.uint8([3, 1, 3, 2]),
        np.arange(4, dtype=np.uint64),
        ranks,
        np.int8([0, 1, 1, 0]),
    )
    assert binning.of_fit(block, 0).bins.tolist() == [[2, 1, 0], [1, 0, 2]]
    assert binning.of_fit(block, 1).bins.tolist() == [[2, 0, 1], [0, 1, 0]]
    assert lookups == [[0, 0, 1]]


def test_training_rows_of_each_fold_span_at_most_two_contiguous_ranges():
    ids = np.arange(1000)
    edges = np.array([[[-np.inf, 300 + fit]] for fit in range(11)])
    tables = np.array([np.arange(12) > fit for fit in range(11)], np.uint8)
    binning = Binning(edges, [np.unique(edges)], [tables])
    masks = (2**10 - 1 - 2 ** (ids % 10)).astype(np.uint16)
    ranked = binning.ranked(
        SharedBlock(
            masks, ids.astype(np.uint64), ids[:, None] * 1.0, np.int8(ids % 3 == 0)
        )
    )
    for fit in range(11):
        _, keys, bins, labels = binning.of_fit(ranked, fit)
        assert len(ranked.runs_of(fit)) <= 2
        assert sorted(keys) == ids[(ids % 10 != fit) & (fit < 10)].tolist()
        np.testing.assert_array_equal(
            [bins[0], labels], [keys >= 300 + fit, keys % 3 == 0]
        )


@pytest.mark.parametrize("growth", ["depthwise", "symmetric"])
def test_histograms_are_built_directly_from_packed_bins(monkeypatch, growth):
    first, *rest = ranked_blocks(7)
    coarsened = first._replace(features=first.features // 4)
    blocks = [
        ScoredBlock(block, {MEMBER: np.zeros(BLOCK_ROWS)}, BIN_COUNTS.tolist())
        for block in (coarsened, *rest)
    ]
    settings = Boosting(
        growth, trees=1, max_depth=3, l2=1.0, row_share=0.8, feature_share=0.8
    )
    unpacked_builder, packed_builder = (
        TreeBuilder(settings, BIN_COUNTS, 0) for _ in range(2)
    )
    boosting._grow(HeldBlocks(blocks), BINNING, {MEMBER: unpacked_builder})
    monkeypatch.setattr(gradients._FeatureBundle, "joint_bins", None)
    cached_blocks = pickle.loads(pickle.dumps(blocks))
    boosting._grow(HeldBlocks(cached_blocks), BINNING, {MEMBER: packed_builder})
    assert all(isinstance(block.rows.features, PackedBins) for block in cached_blocks)
    np.testing.assert_equal(vars(packed_builder.tree), vars(unpacked_builder.tree))
    np.testing.assert_array_equal(packed_builder.gains, unpacked_builder.gains)

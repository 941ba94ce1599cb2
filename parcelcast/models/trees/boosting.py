"""Second-order gradient boosting on the logistic loss, with three tree growth policies.

Depthwise trees split every node of a level (Chen and Guestrin, 2016). Leafwise trees take the best splits
first, up to a maximum number of leaves (Ke et al., 2017). Symmetric trees use one split for a whole level
(Prokhorenkova et al., 2018). Spark ML's GBT supports neither the last two policies nor leaf regularisation.

Trees are built sequentially, with one full pass over the data per level. Each pass is shared by a group of
fits and all hyperparameter settings trained together, subject to a limit on the total histogram size.
"""

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from parcelcast.models.base import Learner, TrainingSet
from parcelcast.models.blocks import Blocks, HeldBlocks
from parcelcast.models.trees.bins import Binning
from parcelcast.models.trees.ensemble import TreeEnsemble, Trees
from parcelcast.models.trees.gradients import (
    EnsembleKey,
    HistogramRequest,
    add_answers,
    add_trees,
    answer_questions,
    unpack_histograms,
    start_block,
)
from parcelcast.models.trees.growth import BoostingSettings, TreeBuilder
from parcelcast.runtime import run_concurrently
from parcelcast.sources.fitted import storable

_ROUNDS_PER_CHECKPOINT = 10
_CELLS_PER_PASS = 2**22
_MAX_CONCURRENT_PASSES = 2
_MIN_FITS_FOR_PIPELINING = 4

FinishedTree = tuple[Trees, np.ndarray]


@storable
@dataclass(frozen=True)
class Boosting(BoostingSettings, Learner):
    """Gradient-boosted tree learner configured by :class:`BoostingSettings`."""

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        return fit_boosted_ensembles([self], training)[0]


def fit_boosted_ensembles(
    all_settings: Sequence[Boosting], training: TrainingSet
) -> list[TreeEnsemble]:
    """Fit one ensemble per configuration. Configurations with the same ``max_bins`` share passes over the data."""
    ensembles = {}
    log_odds = training.prior_log_odds()
    for max_bins in {settings.max_bins for settings in all_settings}:
        binning = Binning.learn(training, max_bins)
        blocks = training.shared_blocks()
        settings_indices = [
            index
            for index, settings in enumerate(all_settings)
            if settings.max_bins == max_bins
        ]
        ensemble_keys = [
            EnsembleKey(fit, index)
            for index in settings_indices
            for fit in range(training.fits)
        ]
        train = partial(
            blocks.solve,
            partial(
                _run_boosting_rounds, all_settings, blocks.share(binning), log_odds
            ),
        )
        fitted = ChainMap(
            *run_concurrently(
                training.spark,
                *(
                    partial(train, group)
                    for group in _split_into_pipeline_groups(ensemble_keys)
                ),
            )
        )
        for index in settings_indices:
            trees, gains = _assemble_trees(
                [fitted[fit, index] for fit in range(training.fits)],
                len(training.features),
            )
            ensembles[index] = TreeEnsemble(
                training.features, binning.model_edges(training), trees, gains, log_odds
            )
    return [ensembles[index] for index in range(len(all_settings))]


def _split_into_pipeline_groups(
    members: Sequence[EnsembleKey],
) -> list[Sequence[EnsembleKey]]:
    """Given enough fits, form two groups so executors can process one while the driver picks splits for the other."""
    if len({key.fit for key in members}) < _MIN_FITS_FOR_PIPELINING:
        return [members]
    return [[key for key in members if key.fit % 2 == group] for group in range(2)]


def _run_boosting_rounds(
    all_settings: Sequence[Boosting],
    binning: Broadcast,
    prior_log_odds: np.ndarray,
    blocks: Blocks | HeldBlocks,
    members: Sequence[EnsembleKey],
) -> dict[EnsembleKey, list[FinishedTree]]:
    """Build one tree per ensemble in each round, caching the rows' updated log odds after every round."""
    bin_counts = binning.value.bin_counts()
    fitted_trees = {key: [] for key in members}
    settings = {key: all_settings[key.settings_no] for key in members}
    priors = {key: prior_log_odds[key.fit] for key in members}
    uses_subsampling = any(config.row_share < 1 for config in settings.values())
    caches = [blocks.map(partial(start_block, binning, priors, uses_subsampling))]
    try:
        for tree_no in range(max(config.trees for config in settings.values())):
            active_keys = (key for key in members if tree_no < settings[key].trees)
            builders = {
                key: TreeBuilder(settings[key], bin_counts[key.fit], tree_no)
                for key in active_keys
            }
            _grow(caches[-1], binning, builders)
            for key, builder in builders.items():
                fitted_trees[key].append((builder.tree, builder.gains))
            # A new cache is materialised from the old one on its first pass, so the old one can't be released earlier.
            if len(caches) > 1:
                caches.pop(0).release()
            update_log_odds = partial(
                add_trees,
                binning,
                {key: builder.tree for key, builder in builders.items()},
            )
            caches.append(
                caches[-1].map(
                    update_log_odds,
                    checkpoint=(tree_no + 1) % _ROUNDS_PER_CHECKPOINT == 0,
                )
            )
            # Data locality ties tasks to the executors caching their blocks. If other jobs have skewed the blocks onto
            # a few executors, each pass takes several task waves. Reading the checkpoint lets Spark rebalance them.
            if tree_no and tree_no % _ROUNDS_PER_CHECKPOINT == 0:
                caches.pop(0).release()
    finally:
        for cache in caches:
            cache.release()
    return fitted_trees


def _grow(
    blocks: Blocks | HeldBlocks,
    binning: Broadcast,
    growing: Mapping[EnsembleKey, TreeBuilder],
) -> None:
    def process_batches(
        batches: Sequence[Mapping[EnsembleKey, HistogramRequest]],
    ) -> None:
        for batch in batches:
            compute_histograms = partial(answer_questions, binning, batch)
            # An empty dataset may have no partitions, in which case no task returns a result.
            results = blocks.total_of_tasks(compute_histograms, add_answers) or dict(
                compute_histograms([])
            )
            for key, packed_histograms in results.items():
                growing[key].learn(unpack_histograms(packed_histograms))

    while requests := {
        key: builder.question for key, builder in growing.items() if builder.question
    }:
        batches = list(_batch_histogram_requests(requests, blocks.collected_summaries))
        if len(batches) > 1 and blocks.collected_summaries > 1:
            # Executors process one batch while the driver merges the histograms of another.
            jobs = (
                partial(process_batches, batches[offset::_MAX_CONCURRENT_PASSES])
                for offset in range(_MAX_CONCURRENT_PASSES)
            )
            run_concurrently(SparkSession.active(), *jobs)
        else:
            process_batches(batches)


def _batch_histogram_requests(
    requests: Mapping[EnsembleKey, HistogramRequest], tasks: int
) -> Iterator[dict[EnsembleKey, HistogramRequest]]:
    """Yield batches of requests whose results fit in driver memory, regardless of the number of ensembles."""
    batch, batch_cells = {}, 0
    for key in sorted(requests):
        request_cells = requests[key].most_cells(tasks)
        if batch and batch_cells + request_cells > _CELLS_PER_PASS:
            yield batch
            batch, batch_cells = {}, 0
        batch[key] = requests[key]
        batch_cells += request_cells
    yield batch


def _assemble_trees(
    trees_by_fit: Sequence[Sequence[FinishedTree]], features: int
) -> tuple[Trees, np.ndarray]:
    """Stack the trees of all fits into one set of arrays and compute each fit's total gain per feature."""
    trees = Trees.joined(
        [[tree for tree, _ in fitted_trees] for fitted_trees in trees_by_fit]
    )
    gains = (
        np.concatenate([gains for _, gains in fitted_trees])
        for fitted_trees in trees_by_fit
    )
    pairs = zip(trees.tested, gains, strict=True)
    return trees, np.array(
        [
            np.bincount(tested.ravel(), split_gains, features)
            for tested, split_gains in pairs
        ]
    )

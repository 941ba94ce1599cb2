"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The model predicts a token's path down a :class:`WordTree`, with one softmax at each node, so every word in the
corpus is a separate outcome. All softmaxes sum rows of one weight table, selected by hashing the node with
n-gram and skip-gram features of the preceding tokens. Single-token features are also computed on the token's
cell, as a backoff for contexts that are too rare to have been learnt.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each phase every task takes
gradient steps on its partition of the texts, and the results are averaged. Each training token is used once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from parcelcast.llm import text_batches as batches
from parcelcast.llm.training import scatter_add_rows, sum_over_partitions
from parcelcast.llm.unigrams import MAX_COMMON_TOKENS, TokenBatch, UnigramCounts
from parcelcast.llm.word_tree import WordTree

# Token lags for each feature: a bigram, a trigram and a bigram that skips one token.
FEATURES = ((1,), (1, 2), (2,))

_TOKENS_PER_STEP = 4096
_ALIGNMENT = 128
_LOWEST_SCORE = np.float32(-40)
_HIGHEST_SCORE = np.float32(40)


class Events(NamedTuple):
    """Each token's target leaf and context hashes. ``contexts`` has one row per feature and one column per token."""

    leaves: np.ndarray
    contexts: np.ndarray

    def take(self, selection: slice) -> "Events":
        """Return a slice of the events."""
        return Events(
            self.leaves[selection], np.ascontiguousarray(self.contexts[:, selection])
        )

    def alike_together(self) -> np.ndarray:
        """Return indices that sort by first feature, full context and leaf, so adjacent events share weight rows."""
        first_hash = self.contexts[:1].sum(axis=0)
        full_hash = self.contexts.sum(axis=0)
        return np.argsort(
            first_hash >> 40 << 40
            | full_hash >> 44 << 20
            | self.leaves.astype(np.uint64) % 2**20
        )


@dataclass(frozen=True)
class FactoredSoftmax:
    """The model structure (word tree and context features), without its weights."""

    tree: WordTree
    features: tuple[tuple[int, ...], ...]

    def events(self, tokens: TokenBatch) -> Events:
        """Build one event per token, padding contexts at the beginning of a text with a start marker."""
        keys, cells, leaves = self.tree.locate(tokens.distinct)
        lagged_codes = [tokens.codes.astype(np.intp)]
        starts = batches.start_offsets(tokens.counts)
        for _ in range(
            max((lag for feature in self.features for lag in feature), default=0)
        ):
            lagged_codes.append(np.roll(lagged_codes[-1], 1))
            lagged_codes[-1][starts] = len(keys)
        keys, cells = (
            np.append(values, np.uint64(0))
            for values in (keys, batches.splitmix64(cells))
        )
        feature_inputs = [(keys, feature) for feature in self.features]
        feature_inputs += [
            (cells, feature) for feature in self.features if len(feature) == 1
        ]
        contexts = np.empty((len(feature_inputs), len(tokens.codes)), np.uint64)
        for feature_idx, (values, feature) in enumerate(feature_inputs):
            context = np.uint64(feature_idx)
            # A feature's first token only needs to be hashed once per distinct token.
            for lag in feature[:1]:
                context = batches.splitmix64(context + values).take(lagged_codes[lag])
            for lag in feature[1:]:
                context = batches.splitmix64(context + values.take(lagged_codes[lag]))
            contexts[feature_idx] = context
        return Events(leaves.take(lagged_codes[0]), contexts)

    def gains(self, weights: np.ndarray, events: Events) -> np.ndarray:
        """Return the log10 ratio of each token's model probability to its add-one smoothed relative frequency."""
        order = events.alike_together()
        width = weights.shape[1]
        log_ratios = np.zeros(len(order))
        weights = _concatenate_aligned(weights)
        for start in range(0, len(log_ratios), _TOKENS_PER_STEP):
            batch_idx = order[start : start + _TOKENS_PER_STEP]
            contexts = events.contexts.take(batch_idx, axis=1)
            path_sums = np.zeros(len(batch_idx))
            context_ids = (
                np.append(0, (contexts[:, 1:] != contexts[:, :-1]).any(axis=0).cumsum())
                << 32
            )
            for active_idx, nodes, outcome in self.tree.paths(
                events.leaves.take(batch_idx)
            ):
                # Compute the softmax once for adjacent events with the same node and context.
                softmax_ids = context_ids.take(active_idx) | nodes
                is_new = np.ones(len(nodes), bool)
                np.not_equal(softmax_ids[1:], softmax_ids[:-1], out=is_new[1:])
                unique = is_new.nonzero()[0]
                inverse = is_new.cumsum() - 1
                _, odds, total = self._odds(
                    weights,
                    contexts.take(active_idx.take(unique), axis=1),
                    nodes.take(unique),
                )
                probs = odds.take(inverse * width + outcome) / total.take(inverse)
                path_sums[active_idx] += np.log(probs) - self.tree.priors.take(
                    nodes * width + outcome
                )
            log_ratios[batch_idx] = path_sums
        return log_ratios / np.log(10)

    def step(
        self,
        weights: np.ndarray,
        grad_sq_sums: np.ndarray,
        events: Events,
        learning_rate: float,
    ) -> None:
        """Take an in-place AdaGrad step on the events' log-likelihood. ``grad_sq_sums`` has one sum per weight row."""
        row_view = weights.view(np.dtype((np.void, weights.strides[0])))
        for active_idx, nodes, outcome in self.tree.paths(events.leaves):
            contexts = (
                events.contexts
                if len(nodes) == len(events.leaves)
                else events.contexts.take(active_idx, axis=1)
            )
            feature_rows, errors, total = self._odds(weights, contexts, nodes)
            errors /= total[:, None]
            errors.ravel()[np.arange(0, errors.size, errors.shape[1]) + outcome] -= 1
            sq_norms = np.einsum("ij,ij->i", errors, errors)
            for rows in feature_rows:
                unique_rows, gradient, grad_sq = _sum_errors_by_row(
                    errors, sq_norms, rows, len(weights)
                )
                grad_sq += grad_sq_sums.take(unique_rows)
                grad_sq_sums[unique_rows] = grad_sq
                gradient *= (-learning_rate / np.sqrt(grad_sq))[:, None]
                gradient += weights.take(unique_rows, axis=0)
                row_view.put(unique_rows, gradient.view(row_view.dtype))
                # Free the buffer now so the next feature can reuse it while it is still in the CPU cache.
                del gradient

    def _odds(
        self, weights: np.ndarray, contexts: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weight row indices, unnormalised child probabilities and their sum per (context, node) pair."""
        hashes = contexts * self._node_hashes.take(nodes)
        hashes >>= 32
        hashes *= len(weights)
        hashes >>= 32
        feature_rows = hashes.view(np.int64)
        logits = self.tree.priors.take(nodes, axis=0)
        for rows in feature_rows:
            logits += weights.take(rows, axis=0)
        odds = np.exp(
            logits.clip(_LOWEST_SCORE, _HIGHEST_SCORE, out=logits), out=logits
        )
        return feature_rows, odds, odds @ np.ones(odds.shape[1], np.float32)

    @cached_property
    def _node_hashes(self) -> np.ndarray:
        return batches.splitmix64(np.arange(len(self.tree.priors))) | 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model and its underlying unigram counts."""

    unigrams: UnigramCounts
    softmax: FactoredSoftmax
    weights: np.ndarray

    def score(
        self, docs: DataFrame, common_tokens: int = MAX_COMMON_TOKENS
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of its full text.

        ``score`` comes from this model and ``base_score`` from add-one smoothed unigrams. An empty or null text is
        scored as just the end token. Duplicate rows and null ids are preserved, and other columns are ignored.
        ``common_tokens`` limits how many counts are broadcast and does not affect the result.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.softmax, self.weights)
        )

        def compute_gains(tokens: TokenBatch) -> np.ndarray:
            softmax, weights = model_bc.value
            return softmax.gains(weights, softmax.events(tokens))

        scored = self.unigrams.score(docs, compute_gains, common_tokens)
        # The unigram model reserves one count for unseen words, while this model reserves one per shared cell.
        log_mass_ratio = np.log10(
            self.softmax.tree.mass / (self.unigrams.total + self.unigrams.distinct + 1)
        )
        score = (
            col("base_score") + col("gain") - col("n_tokens") * float(log_mass_ratio)
        )
        return scored.withColumn("score", score).drop("gain")


@dataclass(frozen=True)
class LanguageModelTrainer:
    """Trains a language model on all input rows, using a tree with ``classes`` children per node.

    The weight table has ``2**hash_bits`` rows plus one per node, so it grows by one weight per distinct token.
    The weights are averaged ``phases`` times. ``damping`` is the initial value of each row's squared-gradient
    accumulator, which keeps rare contexts close to the unigram distribution.
    """

    classes: int = 32
    hash_bits: int = 15
    features: tuple[tuple[int, ...], ...] = FEATURES
    phases: int = 3
    rate: float = 2.0
    damping: float = 200.0

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Count all tokens, then train on all of them. Empty input gives a uniform distribution over cells."""
        unigrams = UnigramCounts.of(docs)
        softmax = FactoredSoftmax(WordTree.of(unigrams, self.classes), self.features)
        state = _TrainingState.initial(
            2**self.hash_bits + len(softmax.tree.priors), self.classes, self.damping
        )
        softmax_bc = docs.sparkSession.sparkContext.broadcast(softmax)
        # Every task returns a full weight table, so give each about one input partition's worth of the phase's texts.
        cores = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = cores * max(
            1, -(-docs.rdd.getNumPartitions() // (self.phases * cores))
        )
        for phase in range(self.phases):
            phase_docs = docs.filter(pmod(xxhash64("text"), lit(self.phases)) == phase)
            state = state.after_phase(
                phase_docs.select("text").coalesce(n_tasks), softmax_bc, self.rate
            )
        softmax_bc.destroy()
        return LanguageModel(unigrams, softmax, state.weights)


@dataclass(frozen=True)
class _TrainingState:
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def initial(cls, n_rows: int, width: int, damping: float) -> Self:
        return cls(
            np.zeros((n_rows, width), np.float32), np.full(n_rows, damping, np.float32)
        )

    def after_phase(
        self, texts: DataFrame, softmax_bc: Broadcast, learning_rate: float
    ) -> "_TrainingState":
        """Train each partition from this state and return the mean of the results, weighted by token count."""
        state_bc = texts.sparkSession.sparkContext.broadcast(self)
        size = self.weights.size
        shape = self.weights.shape

        def train_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            state = _concatenate_aligned(
                state_bc.value.weights.ravel(),
                state_bc.value.squares,
                np.ones(1, np.float32),
            )
            weights = state[:size].reshape(shape)
            grad_sq_sums = state[size:-1]
            n_tokens = 0
            for chunk in (
                chunk
                for batch in record_batches
                for chunk in batches.iter_text_slices(batch["text"])
            ):
                events = softmax_bc.value.events(TokenBatch.of(chunk))
                n_steps = -(-len(events.leaves) // _TOKENS_PER_STEP)
                for step in range(n_steps):
                    softmax_bc.value.step(
                        weights,
                        grad_sq_sums,
                        events.take(slice(step, None, n_steps)),
                        learning_rate,
                    )
                n_tokens += len(events.leaves)
            return np.multiply(state, n_tokens, out=state)

        sums = sum_over_partitions(
            texts,
            train_partition,
            np.zeros(self.weights.size + self.squares.size + 1, np.float32),
        )
        state_bc.destroy()
        if sums[-1] == 0:
            return self
        weights, grad_sq_sums = np.split(sums[:-1] / sums[-1], [size])
        return _TrainingState(weights.reshape(shape), grad_sq_sums)


def _concatenate_aligned(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate arrays into a cache-line-aligned buffer, so reading a row touches as few cache lines as possible."""
    buffer = np.empty(sum(array.nbytes for array in arrays) + _ALIGNMENT, np.uint8)
    shape = sum(map(len, arrays)), *arrays[0].shape[1:]
    return np.concatenate(
        arrays,
        out=np.ndarray(
            shape, arrays[0].dtype, buffer, -buffer.ctypes.data % _ALIGNMENT
        ),
    )


def _sum_errors_by_row(
    errors: np.ndarray, sq_norms: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct weight row indices, the summed errors for each and the squared norms of those sums.

    Most rows occur only once, so they need no aggregation and reuse their ``sq_norms``. These rows are returned last.
    """
    event_by_row = np.empty(n_rows, np.min_scalar_type(len(rows)))
    event_by_row[rows] = positions = np.arange(len(rows), dtype=event_by_row.dtype)
    canonical_idx = event_by_row.take(rows)
    is_unique = canonical_idx == positions
    has_duplicates = np.zeros(len(rows), bool)
    dup_idx = (~is_unique).nonzero()[0]
    canonical_idx = canonical_idx.take(dup_idx).astype(np.intp)
    is_unique[canonical_idx], has_duplicates[canonical_idx] = False, True
    group_idx = has_duplicates.nonzero()[0]
    distinct_idx = np.concatenate([group_idx, is_unique.nonzero()[0]])
    sums = errors.take(distinct_idx, axis=0)
    result_sq_norms = sq_norms.take(distinct_idx)
    if len(group_idx):
        positions[group_idx] = np.arange(len(group_idx), dtype=event_by_row.dtype)
        merged = scatter_add_rows(
            sums[: len(group_idx)],
            errors.take(dup_idx, axis=0),
            positions.take(canonical_idx),
        )
        np.einsum("ij,ij->i", merged, merged, out=result_sq_norms[: len(group_idx)])
    return rows.take(distinct_idx), sums, result_sq_norms

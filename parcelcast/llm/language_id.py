"""Language identification with a byte-level bidirectional RNN.

Each text is split into windows that are processed in parallel, so longer texts add windows rather than time
steps. The network predicts language probabilities for every byte, which are then averaged per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned

from parcelcast.llm import recurrent
from parcelcast.llm import text_batches as batches
from parcelcast.llm.training import (
    Parameters,
    optimise_with_adam,
    collect_sample,
    sum_rows_by_group,
    compute_text_digests,
)
from parcelcast.operators.lookup import lookup_join
from parcelcast.runtime import materialize
from parcelcast.sources.fitted import storable

UNDETERMINED = "und"
WINDOW_BYTES = 64

_TRAINING_WINDOWS, _SCORING_WINDOWS = 96, 384


def build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ASCII-lowercased texts into padded byte windows. Return the windows and each window's text index."""
    data, offsets = batches.to_utf8_buffers(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    remaining_bytes = lengths[
        text_indices
    ] - WINDOW_BYTES * batches.positions_within_runs(window_counts)
    windows = np.full((len(text_indices), WINDOW_BYTES), recurrent.PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows, text_indices


@storable
@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted language identification model, holding the sorted language labels and network parameters."""

    languages: tuple[str, ...]
    parameters: Parameters

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability as ``score``.

        Ties resolve to the first language. Texts that are null or contain no letters get ``und`` with score 0,
        as do all texts if the model had no training data. All rows are preserved, including duplicates, and
        other columns are unchanged.
        """
        prediction = batches.apply_text_udf(
            docs.sparkSession,
            self.predictions,
            "struct<lang_pred string, score double>",
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def predictions(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = self.probabilities(texts.filter(has_letter))
            label_indices[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over byte positions. Texts must be non-empty."""
        windows, text_indices = build_byte_windows(texts)
        window_sums = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), _SCORING_WINDOWS):
            batch = slice(start, start + _SCORING_WINDOWS)
            window_sums[batch] = (
                recurrent.position_probabilities(self.parameters, windows[batch])
                .sum(axis=1)
                .T
            )
        totals = sum_rows_by_group(window_sums, text_indices, len(texts))
        return totals / totals.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageTrainer:
    """Trains on a hash-based sample of distinct labelled texts, capped at ``max_examples`` and ``max_bytes`` in total.

    The sample is stratified by language and filled round-robin, with about ``per_language`` texts each. Training
    batches are class-balanced so that rare languages are learnt as well as common ones.
    """

    per_language: int = 1000
    max_examples: int = 20_000
    max_bytes: int = 16 * 2**20
    hidden: int = 16
    steps: int = 300
    rate: float = 0.03
    seed: int = 0

    def fit(self, docs: DataFrame) -> LanguageIdentifier:
        """Fit on rows with a non-null ``lang`` and at least one letter in ``text``."""
        valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        digests = materialize(
            compute_text_digests(valid_docs, "lang")
            .withColumnRenamed("lang", "label")
            .distinct()
        )
        # Estimate each text's rank within its language from its hash to avoid a per-language sort.
        approx_rank = shiftrightunsigned("text_hash", 11) / 2**53 * col("count")
        candidates = lookup_join(
            digests, digests.groupBy("label").count(), ["label"]
        ).filter(approx_rank < self.per_language)
        sampled_digests = candidates.orderBy(approx_rank, "label").limit(
            self.max_examples
        )
        return self.fit_texts(
            *collect_sample(valid_docs, sampled_digests, self.max_bytes)
        )

    def fit_texts(self, texts: pa.Array, labels: list[str]) -> LanguageIdentifier:
        """Fit on an already collected sample of non-empty texts."""
        languages, text_labels = np.unique(
            np.array(labels, object), return_inverse=True
        )
        rng = np.random.default_rng(self.seed)
        parameters = recurrent.initialise_parameters(self.hidden, len(languages), rng)
        if len(languages) > 1:
            windows, text_indices = build_byte_windows(texts)
            window_labels = text_labels[text_indices]
            cum_weights = np.cumsum(
                1
                / (
                    np.bincount(text_indices)[text_indices]
                    * np.bincount(text_labels)[window_labels]
                )
            )

            def compute_gradients() -> Parameters:
                batch_indices = np.searchsorted(
                    cum_weights, rng.uniform(0, cum_weights[-1], _TRAINING_WINDOWS)
                )
                return recurrent.loss_gradients(
                    parameters, windows[batch_indices], window_labels[batch_indices]
                )

            optimise_with_adam(parameters, compute_gradients, self.steps, self.rate)
        return LanguageIdentifier(tuple(languages), parameters)

"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the document level. A dense layer encodes each passage, gated
attention pools a document's passages into a weighted mean, and a logistic layer scores the result.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcast.llm import text_batches as batches
from parcelcast.llm.passages import NUM_FEATURES, Passages, encode_passages
from parcelcast.llm.training import (
    Parameters,
    optimise_with_adam,
    collect_sample,
    sigmoid,
    compute_text_digests,
)
from parcelcast.sources.fitted import storable

_BATCH_DOCUMENTS = 64


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage and the last two are per document."""

    encoded: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def forward(parameters: Parameters, passages: Passages) -> Activations:
    """Run the forward pass over the passages of a batch of documents."""
    starts = batches.start_offsets(passages.counts)
    counts = passages.counts
    encoded = np.tanh(
        passages.features @ parameters["encoder"] + parameters["encoder_bias"]
    )
    relevance = np.tanh(encoded @ parameters["relevance"])
    gate = sigmoid(encoded @ parameters["gate"])
    logits = (relevance * gate) @ parameters["attention"]
    attention = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), counts))
    attention /= np.repeat(np.add.reduceat(attention, starts), counts)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    probability = sigmoid(
        (pooled @ parameters["output"] + parameters["output_bias"]).astype(np.float64)
    )
    return Activations(encoded, relevance, gate, attention, pooled, probability)


def loss_gradients(
    parameters: Parameters, passages: Passages, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean logistic loss over a batch of documents."""
    encoded, relevance, gate, attention, pooled, probability = forward(
        parameters, passages
    )
    errors = ((probability - labels) / len(labels)).astype(encoded.dtype)
    weighted_errors = attention * np.repeat(errors, passages.counts)
    d_logits = weighted_errors * (
        (encoded - np.repeat(pooled, passages.counts, axis=0)) @ parameters["output"]
    )
    d_product = np.outer(d_logits, parameters["attention"])
    d_relevance = d_product * gate * (1 - relevance**2)
    d_gate = d_product * relevance * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_errors, parameters["output"])
        + d_relevance @ parameters["relevance"].T
        + d_gate @ parameters["gate"].T
    ) * (1 - encoded**2)
    return {
        "encoder": passages.features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "relevance": encoded.T @ d_relevance,
        "gate": encoded.T @ d_gate,
        "attention": d_logits @ (relevance * gate),
        "output": errors @ pooled,
        "output_bias": errors.sum(keepdims=True),
    }


@storable
@dataclass(frozen=True)
class QualityModel:
    """A fitted attention-based quality classifier."""

    parameters: Parameters

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of good quality, preserving all rows and other columns.

        A null or empty text is treated as one blank passage, and long texts are split without truncation.
        Duplicate rows get the same score. Empty input returns an empty DataFrame.
        """
        return docs.withColumn(
            "score",
            batches.apply_text_udf(docs.sparkSession, self.probabilities, "double"),
        )

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at or above ``threshold``, leaving their columns unchanged."""
        return docs.filter(
            batches.apply_text_udf(docs.sparkSession, self.probabilities, "double")
            >= threshold
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the quality score of each text."""
        return pa.array(forward(self.parameters, encode_passages(texts)).probability)


@dataclass(frozen=True)
class QualityTrainer:
    """Trains on a hash sample of distinct labelled texts, capped at ``max_examples`` and ``max_bytes`` in total."""

    max_examples: int = 6000
    max_bytes: int = 16 * 2**20
    encoder_width: int = 32
    attention_width: int = 16
    steps: int = 600
    rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit a model on ``labels`` (one ``label`` per ``doc_id``). With no labels, every text scores 0.5."""
        labelled = (
            compute_text_digests(docs, "doc_id")
            .join(labels.select("doc_id", "label"), "doc_id")
            .drop("doc_id")
        )
        candidates = (
            labelled.distinct().orderBy("text_hash", "label").limit(self.max_examples)
        )
        return self.fit_texts(*collect_sample(docs, candidates, self.max_bytes))

    def fit_texts(self, texts: pa.Array, labels: list[int]) -> QualityModel:
        """Fit a model on a sample that has already been collected."""
        rng = np.random.default_rng(self.seed)
        parameters = self._initial_parameters(rng)
        if not labels:
            return QualityModel(parameters)
        encoded = map(encode_passages, batches.iter_text_slices(texts))
        parts = [(features.astype(np.float16), counts) for features, counts in encoded]
        passages = Passages(*map(np.concatenate, zip(*parts, strict=True)))
        targets = np.array(labels)

        def compute_minibatch_gradients() -> Parameters:
            indices = rng.choice(
                len(targets), min(_BATCH_DOCUMENTS, len(targets)), replace=False
            )
            features, counts = passages.take(indices)
            gradients = loss_gradients(
                parameters,
                Passages(features.astype(np.float32), counts),
                targets[indices],
            )
            return {
                name: gradient + self.weight_decay * parameters[name]
                for name, gradient in gradients.items()
            }

        optimise_with_adam(
            parameters, compute_minibatch_gradients, self.steps, self.rate
        )
        return QualityModel(parameters)

    def _initial_parameters(self, rng: np.random.Generator) -> Parameters:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return {
            "encoder": init_weights(NUM_FEATURES, self.encoder_width),
            "encoder_bias": np.zeros(self.encoder_width, np.float32),
            "relevance": init_weights(self.encoder_width, self.attention_width),
            "gate": init_weights(self.encoder_width, self.attention_width),
            "attention": init_weights(self.attention_width),
            "output": np.zeros(self.encoder_width, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelcast.functions.numbers import sigmoid
from parcelcast.models.base import (
    Learner,
    Model,
    TrainingSet,
    require_both_labels,
    with_prediction,
)
from parcelcast.operators.fits import with_parameters
from parcelcast.sources.fitted import storable


@storable
@dataclass(frozen=True)
class NaiveBayesModel(Model):
    """A fitted model with ``priors`` by fit and label, and ``means`` and ``variances`` by fit, label and feature."""

    features: tuple[str, ...]
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        require_both_labels(self.priors)
        # Variances are 0 only if all features are constant; any shared value then makes the posterior equal the prior.
        variances = np.where(self.variances > 0, self.variances, 1.0)
        log_weights = np.log(self.priors) - np.log(variances).sum(axis=2) / 2
        with_params_df = with_parameters(
            rows,
            log_weight=log_weights,
            delayed_mean=self.means[:, 0],
            on_time_mean=self.means[:, 1],
            delayed_factor=0.5 / variances[:, 0],
            on_time_factor=0.5 / variances[:, 1],
        )

        def build_quadratic_term(label: str, index: int, feature: str) -> str:
            deviation = f"(`{feature}` - {label}_mean_{index})"
            return f"{deviation} * {deviation} * {label}_factor_{index}"

        terms = [
            f"({build_quadratic_term('delayed', *entry)} - {build_quadratic_term('on_time', *entry)})"
            for entry in enumerate(self.features)
        ]
        return with_prediction(
            with_params_df,
            keep,
            sigmoid(expr(" + ".join(["log_weight_1 - log_weight_0", *terms]))),
        )


@storable
@dataclass(frozen=True)
class GaussianNaiveBayes(Learner):
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest overall feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, training: TrainingSet) -> NaiveBayesModel:
        feature_counts, means, variances = training.label_moments()
        label_counts = feature_counts[..., 0]
        priors = label_counts / np.maximum(label_counts.sum(axis=1, keepdims=True), 1)
        overall_means = np.einsum("fl,flx->fx", priors, means)
        overall_variances = np.einsum(
            "fl,flx->fx", priors, variances + (means - overall_means[:, None]) ** 2
        )
        epsilon = self.smoothing * overall_variances.max(axis=1)
        return NaiveBayesModel(
            training.features, priors, means, variances + epsilon[:, None, None]
        )

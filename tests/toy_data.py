"""A small synthetic classification dataset and helpers for testing learners on it."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from parcelcast.models.base import Learner, Model, TrainingSet
from parcelcast.models.catalogue import Catalogue

FEATURES = ["x", "y", "noise", "large", "constant"]


def toy_rows(num_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate low-cardinality features and a label that depends on ``x`` and, non-monotonically, on ``y``."""
    rng = np.random.default_rng(seed)
    x, y, noise, large = rng.integers(0, 20, (4, num_rows))
    probability = 1 / (1 + np.exp(1.0 + 0.06 * (y - 9) ** 2 - 0.35 * x))
    label = (rng.random(num_rows) < probability).astype(np.int32)
    columns = {
        "x": x,
        "y": y,
        "noise": noise - 10,
        "large": large * 1e5,
        "constant": 3,
        "label": label,
    }
    return pd.DataFrame({"id": np.arange(num_rows), **columns})


def fit_model(spark: SparkSession, learner: Learner, pdf: pd.DataFrame) -> Model:
    with TrainingSet(spark.createDataFrame(pdf), features=FEATURES) as training:
        return learner.fit(training)


def score_rows(spark: SparkSession, model: Model, pdf: pd.DataFrame) -> pd.DataFrame:
    return (
        model.score(spark.createDataFrame(pdf), ["id"])
        .toPandas()
        .sort_values("id", ignore_index=True)
    )


def exact_kernel_svm(
    kernel: np.ndarray, signed_labels: np.ndarray, c: float
) -> np.ndarray:
    """Return each row's dual coefficient in the exact kernel SVM, using sequential minimal optimisation (SMO)."""
    duals = np.zeros(len(signed_labels))
    gradient = signed_labels.astype(float)
    lower_bounds = np.minimum(signed_labels * c, 0)
    upper_bounds = np.maximum(signed_labels * c, 0)
    for _ in range(20 * len(signed_labels)):
        i = np.where(duals < upper_bounds, gradient, -np.inf).argmax()
        j = np.where(duals > lower_bounds, gradient, np.inf).argmin()
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * kernel[i, j], 1e-9)
        step = min(
            unclipped_step, upper_bounds[i] - duals[i], duals[j] - lower_bounds[j]
        )
        duals[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])
    return duals


def with_few_trees(catalogue: Catalogue) -> dict[str, Learner]:
    return {
        name: replace(learner, trees=12) if hasattr(learner, "trees") else learner
        for name, learner in catalogue.items()
    }

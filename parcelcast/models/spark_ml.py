"""Adapter for adding any probabilistic Spark ML classifier to a catalogue and ranking it against built-in models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelcast.functions.vectors import as_vector
from parcelcast.models.base import Learner, Model, TrainingSet, with_prediction
from parcelcast.operators.fits import FIT_COLUMN, with_default_fit


@dataclass(frozen=True)
class SparkMlModel(Model):
    """Wraps one ``fitted`` Spark ML model per fit. Models are saved with Spark ML's writers, not in a bundle."""

    features: tuple[str, ...]
    fitted: Sequence[Transformer]

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        scored_dfs = (
            model.transform(_assemble_features(rows, self.features, fit))
            for fit, model in enumerate(self.fitted)
        )
        return with_prediction(
            reduce(DataFrame.union, scored_dfs),
            keep,
            vector_to_array(col("probability"))[1],
        )


@dataclass(frozen=True)
class SparkMlClassifier(Learner):
    """Trains ``estimator`` once per fit. The estimator must use Spark ML's default column names."""

    estimator: Estimator

    def fit(self, training: TrainingSet) -> SparkMlModel:
        train_dfs = (
            _assemble_features(training.rows, training.features, fit)
            for fit in range(training.fits)
        )
        return SparkMlModel(
            training.features, [self.estimator.fit(df) for df in train_dfs]
        )


def _assemble_features(rows: DataFrame, features: Sequence[str], fit: int) -> DataFrame:
    return (
        with_default_fit(rows)
        .filter(col(FIT_COLUMN) == fit)
        .withColumn("features", array_to_vector(as_vector(features)))
    )

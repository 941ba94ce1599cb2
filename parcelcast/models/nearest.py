"""A k-nearest-neighbours classifier. The model holds the training data as a distributed DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    element_at,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from parcelcast.functions.vectors import as_vector
from parcelcast.models.base import Learner, Model, TrainingSet
from parcelcast.operators.fits import FIT_COLUMN
from parcelcast.operators.neighbours import nearest_neighbours
from parcelcast.sources.fitted import storable

# Slightly above 0.5, so floating-point error in the sums cannot break a tie in a weighted vote.
_MAJORITY_THRESHOLD = 0.5 + 5e-10


@storable
@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Classifies by majority vote of the ``k`` nearest training rows.

    With ``by_distance``, neighbours are weighted by inverse distance, and exact matches take all the weight.
    A ``stretch`` above 1 gives a faster approximate search, where the k-th neighbour may be further by that factor.
    """

    k: int
    by_distance: bool = False
    stretch: float = 1.0

    def fit(self, training: TrainingSet) -> "NeighbourModel":
        points_df = training.rows.select(
            FIT_COLUMN, "id", "label", as_vector(training.features).alias("vector")
        )
        return NeighbourModel(training.features, self, points_df)


@storable
@dataclass(frozen=True)
class NeighbourModel(Model):
    """A fitted k-NN model, holding its hyperparameters in ``settings`` and its training data in ``points``."""

    features: tuple[str, ...]
    settings: NearestNeighbours
    points: DataFrame

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score the rows and add ``neighbour_ids``, ``radius`` (largest distance) and an ``exact_matches`` count."""
        queries_df = rows.withColumn("vector", as_vector(self.features))
        neighbours_df = nearest_neighbours(
            queries_df, self.points, self.settings.k, keep, self.settings.stretch
        )
        on_time_weight = _array_sum(
            zip_with("weights", "labels", lambda weight, label: weight * label)
        )
        return (
            neighbours_df.withColumn(
                "exact_matches",
                size("distances") - size(array_remove("distances", 0.0)),
            )
            .withColumn("weights", transform("distances", self._weight))
            .withColumn("probability", on_time_weight / _array_sum(col("weights")))
            .select(
                *keep,
                "neighbour_ids",
                element_at("distances", -1).alias("radius"),
                "exact_matches",
                "probability",
                (col("probability") >= _MAJORITY_THRESHOLD)
                .cast("int")
                .alias("prediction"),
            )
        )

    def _weight(self, distance: Column) -> Column:
        if not self.settings.by_distance:
            return lit(1.0)
        return when(col("exact_matches") > 0, (distance == 0).cast("double")).otherwise(
            1 / distance
        )


def _array_sum(array_col: Column) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)

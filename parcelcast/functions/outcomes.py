"""Label validation and rules that map a probability to a prediction, a decision and a confidence band."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def has_valid_label() -> Column:
    """Check that ``label`` is 0 (delayed) or 1 (on time)."""
    return col("label").isin(0, 1)


def has_valid_probability() -> Column:
    """Check that ``probability`` is in [0, 1]. NaN is invalid."""
    return col("probability").between(0.0, 1.0)


def predict_class(probability: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


@dataclass(frozen=True)
class DecisionRule:
    """Thresholds for the decision and confidence band returned to a sender.

    A shipment is reported as on time only if its probability is at least ``on_time_from``, which is stricter
    than picking the more likely class. The band is based on the on-time probability, even for a predicted delay.
    """

    on_time_from: float = 0.7
    medium_above: float = 0.6
    high_above: float = 0.8

    def columns(self) -> dict[str, Column]:
        """Derive ``decision`` and ``band`` from ``probability``. Both are null if the probability is null."""
        probability = col("probability")
        band = (
            when(probability > self.high_above, "high")
            .when(probability > self.medium_above, "medium")
            .when(probability.isNotNull(), "low")
        )
        return {
            "decision": (probability >= self.on_time_from).cast("int"),
            "band": band,
        }


FORM_DECISION_RULE = DecisionRule()

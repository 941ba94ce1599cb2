"""One-hot indicators and features derived from the numeric columns.

Numeric inputs are cast to double so that sums and products of large values cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from parcelcast.schema import INDICATORS


def build_indicator_features() -> dict[str, Column]:
    """One-hot encode warehouse block and transport mode. Null and unknown values encode as all zeros."""
    return {
        name: expr(f"int({category} <=> '{value}')")
        for name, (category, value) in INDICATORS.items()
    }


def build_ratio_features(smoothing: int = 0) -> dict[str, Column]:
    """Build the four ratio and product features. Each is null if an operand is null or its denominator is zero.

    ``smoothing`` is added to weight and cost when they are used as denominators.
    """
    return {
        "cost_to_weight": expr(f"try_divide(cost, double(weight_g) + {smoothing})"),
        "cost_x_weight": expr("double(cost) * weight_g"),
        "discount_ratio": expr(f"try_divide(discount, double(cost) + {smoothing})"),
        "calls_to_purchases": expr(
            "try_divide(care_calls, double(prior_purchases) + 1)"
        ),
    }


def cost_weight_discount_interaction() -> Column:
    """Return the interaction term between ``cost_to_weight`` and ``discount``."""
    return expr("cost_to_weight * (double(discount) + 1)")

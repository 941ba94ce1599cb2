"""Transform shipment attributes into numeric model features.

Training rows and prediction requests use the same fitted :class:`Preparation`, so identical attributes always
produce identical features.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import NumericType

from parcelcast.functions.features import (
    cost_weight_discount_interaction,
    build_indicator_features,
    build_ratio_features,
)
from parcelcast.functions.numbers import is_finite
from parcelcast.operators.columns import columns_of_type
from parcelcast.operators.encoding import CategoryCodes
from parcelcast.operators.quantiles import column_medians
from parcelcast.runtime import run_concurrently
from parcelcast.schema import CODED_CATEGORIES, MEASURES
from parcelcast.sources.fitted import storable

_MEDIAN_IMPUTED_COLUMNS = ("cost_to_weight", "calls_to_purchases")


@storable
@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: category ``codes`` and the ``medians`` used to impute undefined ratios."""

    codes: CategoryCodes
    medians: dict[str, float]

    @classmethod
    def fit(cls, shipments: DataFrame) -> Self:
        """Fit on deduplicated shipments. The input is read several times, so materialize it first."""
        codes, medians = run_concurrently(
            shipments.sparkSession,
            lambda: CategoryCodes.fit(shipments, CODED_CATEGORIES),
            lambda: column_medians(
                _with_raw_ratios(shipments), _MEDIAN_IMPUTED_COLUMNS
            ),
        )
        return cls(
            codes, {name: medians.get(name, 0.0) for name in _MEDIAN_IMPUTED_COLUMNS}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add feature columns derived from the shipment attributes. Unseen categories are encoded as null."""
        fill_values = {"discount_ratio": 0.0, **self.medians}
        return (
            _with_raw_ratios(self.codes.transform(df))
            .withColumns(
                {
                    name: coalesce(name, lit(value))
                    for name, value in fill_values.items()
                }
            )
            .withColumns(
                {
                    "cost_weight_discount": cost_weight_discount_interaction(),
                    **build_indicator_features(),
                }
            )
        )


def require_finite_numbers(df: DataFrame) -> None:
    """Raise ``ValueError`` if any column is non-numeric or contains null, NaN or infinite values."""
    numeric_columns = columns_of_type(df, NumericType)
    count_exprs = [
        count("*") - count_if(is_finite(col(name).cast("double")))
        for name in numeric_columns
    ]
    invalid_counts = dict(
        zip(numeric_columns, df.agg(*count_exprs).first(), strict=True)
    )
    if invalid_columns := [
        name for name in df.columns if invalid_counts.get(name) != 0
    ]:
        raise ValueError(
            f"text, null or infinite values remain in {', '.join(invalid_columns)}"
        )


def _with_raw_ratios(df: DataFrame) -> DataFrame:
    """Fill null measures with 0 and add the ratio features. Only ``cost_to_weight`` is computed before the fill."""
    ratios = build_ratio_features()
    zero_filled = {name: coalesce(name, lit(0)) for name in MEASURES}
    return df.withColumns(
        {"cost_to_weight": ratios.pop("cost_to_weight"), **zero_filled}
    ).withColumns(ratios)

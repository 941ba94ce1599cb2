"""Z-score scaling using the population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from parcelcast.operators.fits import with_parameters
from parcelcast.operators.moments import column_moments
from parcelcast.sources.fitted import storable


@storable
@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler that stores column ``means`` and standard ``deviations`` as arrays with one row per fit."""

    columns: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], fits: int = 1) -> Self:
        """Compute the mean and standard deviation of ``columns`` for each fit, ignoring nulls."""
        moments = column_moments(df, columns, fits)
        return cls(tuple(columns), moments.means, np.sqrt(moments.variances))

    @property
    def factors(self) -> np.ndarray:
        """Scale factors for centred values: the inverse standard deviation, or 0 for a constant column."""
        return np.divide(
            1,
            self.deviations,
            out=np.zeros_like(self.deviations),
            where=self.deviations > 0,
        )

    def z_scores(self, fit: int, values: np.ndarray) -> np.ndarray:
        """Apply the same scaling as :meth:`transform` to an array whose last axis indexes the columns."""
        return (values - self.means[fit]) * self.factors[fit]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with z-scores. Nulls are preserved, and columns that were constant at fit time become 0."""
        z_score_exprs = {
            name: f"(`{name}` - mean_{i}) * factor_{i}"
            for i, name in enumerate(self.columns)
        }
        return with_parameters(df, mean=self.means, factor=self.factors).selectExpr(
            *(
                f"{z_score_exprs.get(name, f'`{name}`')} AS `{name}`"
                for name in df.columns
            )
        )

"""Counts, means and variances of many columns in a single long-format aggregation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, posexplode, var_pop

from parcelcast.functions.vectors import as_vector
from parcelcast.operators.fits import FIT_MASK_COLUMN, decode_fit_mask, with_fit_mask


class Moments(NamedTuple):
    """Statistics indexed by fit, then each grouping column, then value column. Entries with no data are 0."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def column_moments(
    df: DataFrame, columns: Sequence[str], num_fits: int = 1, **by: int
) -> Moments:
    """Compute the moments of the non-null values. ``by`` maps each zero-based grouping column to its cardinality.

    Rows shared by several fits are aggregated once, then each fit merges the partial aggregates it uses.
    """
    long_df = with_fit_mask(df).select(
        FIT_MASK_COLUMN, *by, posexplode(as_vector(columns)).alias("place", "value")
    )
    agg_exprs = (
        agg_func("value") for agg_func in (F.count, avg, var_pop, F.min, F.max)
    )
    partial_stats = (
        long_df.dropna(subset="value")
        .groupBy(FIT_MASK_COLUMN, *by, "place")
        .agg(*agg_exprs)
    )

    counts, means, squared_deviations = np.zeros(
        (3, num_fits, *by.values(), len(columns))
    )
    mins = np.full(counts.shape, np.inf)
    maxs = np.full(counts.shape, -np.inf)
    for mask, *group, count, mean, variance, min_value, max_value in sorted(
        partial_stats.collect()
    ):
        index = (decode_fit_mask(mask), *group)
        delta = mean - means[index]
        weight = count / (counts[index] + count)
        squared_deviations[index] += (
            count * variance + counts[index] * weight * delta**2
        )
        means[index] += weight * delta
        counts[index] += count
        mins[index], maxs[index] = np.minimum(mins[index], min_value), np.maximum(
            maxs[index], max_value
        )
    # Force the variance of constant columns to 0, since merging partial moments can introduce rounding error.
    return Moments(
        counts,
        means,
        np.where(mins < maxs, squared_deviations / np.maximum(counts, 1), 0),
    )

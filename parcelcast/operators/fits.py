"""Helpers for running multiple fits of the same estimator in a single pass.

Cross-validation fits every scaler and model once per fold. To avoid looping over folds, each row carries a
zero-based ``fit`` index identifying the fit that trains on it or scores it, and fitted parameters hold one
entry per fit. A training row shared by several fits is not duplicated: it carries a ``fit_mask`` instead,
with one bit set for each of those fits.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    broadcast,
    explode,
    expr,
    lit,
    sequence,
)

from parcelcast.functions.numbers import to_sql_double_literal
from parcelcast.functions.vectors import to_matrix
from parcelcast.runtime import ship_library, create_small_df

FIT_COLUMN = "fit"
FIT_MASK_COLUMN = "fit_mask"
MAX_FITS = 63


def with_default_fit(df: DataFrame) -> DataFrame:
    """Assign all rows to fit 0 if the ``fit`` column is missing."""
    return df if FIT_COLUMN in df.columns else df.withColumn(FIT_COLUMN, lit(0))


def with_fit_mask(df: DataFrame) -> DataFrame:
    """Convert the fit index to a single-bit ``fit_mask``, unless that column already exists."""
    if FIT_MASK_COLUMN in df.columns:
        return df
    return (
        with_default_fit(df)
        .withColumn(FIT_MASK_COLUMN, expr(f"shiftleft(1L, {FIT_COLUMN})"))
        .drop(FIT_COLUMN)
    )


def assign_cv_fit_masks(df: DataFrame, num_fits: int) -> DataFrame:
    """Assign each row to every fit except the one that holds out its ``fold``."""
    return df.withColumn(
        FIT_MASK_COLUMN,
        expr(f"(shiftleft(-1L, {num_fits}) | shiftleft(1L, fold)) ^ -1L"),
    )


def explode_fit_mask(df: DataFrame, num_fits: int) -> DataFrame:
    """Explode each row into one row per fit in its mask."""
    if num_fits == 1:
        return df.withColumn(FIT_COLUMN, lit(0)).drop(FIT_MASK_COLUMN)
    exploded_df = df.withColumn(
        FIT_COLUMN, explode(sequence(lit(0), lit(num_fits - 1)))
    )
    return exploded_df.filter(bit_get(FIT_MASK_COLUMN, FIT_COLUMN) == 1).drop(
        FIT_MASK_COLUMN
    )


def decode_fit_mask(mask: int) -> list[int]:
    """Return the fit indices whose bits are set in ``mask``."""
    return [fit for fit in range(mask.bit_length()) if mask >> fit & 1]


def with_parameters(df: DataFrame, **matrices: np.ndarray) -> DataFrame:
    """Add columns ``NAME_0``, ``NAME_1``, etc. from each parameter matrix, indexed by the row's fit.

    A single fit's parameters are inlined as literals. Multiple fits use a broadcast join with one row per fit.
    """
    names = [
        f"{name}_{i}"
        for name, matrix in matrices.items()
        for i in range(matrix.shape[1])
    ]
    values = np.hstack(list(matrices.values())).tolist()
    if len(values) == 1:
        literals = (
            f"{to_sql_double_literal(value)} AS {name}"
            for name, value in zip(names, values[0], strict=True)
        )
        return df.selectExpr("*", *literals)
    schema = ", ".join([f"{FIT_COLUMN} int", *(f"{name} double" for name in names)])
    params_df = create_small_df(
        df.sparkSession, [(fit, *row) for fit, row in enumerate(values)], schema
    )
    return df.join(broadcast(params_df), FIT_COLUMN)


def with_computed_column(
    df: DataFrame,
    name: str,
    vector: Column,
    compute: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a double column by calling ``compute(fit, matrix)`` on each fit's vectors in every Arrow batch."""
    ship_library(df.sparkSession)
    broadcast_compute = df.sparkSession.sparkContext.broadcast(compute)

    @arrow_udf("double")
    def compute_by_fit(fits: pa.Array, vectors: pa.Array) -> pa.Array:
        fit_indices = fits.to_numpy()
        matrix = to_matrix(vectors)
        results = np.empty(len(fits))
        for fit in np.unique(fit_indices):
            results[fit_indices == fit] = broadcast_compute.value(
                int(fit), matrix[fit_indices == fit]
            )
        return pa.array(results)

    return df.withColumn(
        name, compute_by_fit(FIT_COLUMN if FIT_COLUMN in df.columns else lit(0), vector)
    )

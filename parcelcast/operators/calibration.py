"""Probability calibration: reliability metrics and Platt scaling of classifier margins (Platt, 1999)."""

from itertools import batched
from math import log

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
)

from parcelcast.functions.numbers import is_finite, sigmoid, softplus
from parcelcast.functions.outcomes import has_valid_label
from parcelcast.operators.newton import Objective, Points, minimise
from parcelcast.runtime import materialize, create_small_df

GROUPS_PER_PASS = 10_000


def compute_reliability_bins(
    scores_df: DataFrame, group_col: str, num_bins: int
) -> DataFrame:
    """Compute the row count, mean probability, positive rate and Brier score per group and ``probability`` bin.

    Bins are equal-width and include their lower bound; the last bin also includes 1. Empty bins are omitted.
    """
    probability = col("probability")
    bin_no = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    return scores_df.groupBy(group_col, bin_no.alias("bin_no")).agg(
        count("*").alias("row_count"),
        avg(probability).alias("mean_probability"),
        avg("label").alias("on_time_share"),
        avg((probability - col("label")) ** 2).alias("brier_score"),
    )


def fit_sigmoids(scores_df: DataFrame, group_col: str) -> DataFrame:
    """Fit a Platt scaling ``slope`` and ``intercept`` per group, mapping ``margin`` to the log odds of ``label`` 1.

    Rows with an invalid label or non-finite margin are ignored, as are groups with fewer than two distinct
    margins. Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    margins_df = materialize(
        scores_df.filter(has_valid_label() & is_finite(col("margin"))).select(
            group_col, "label", "margin"
        )
    )
    stats_df = margins_df.groupBy(col(group_col).alias("key")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
        avg("margin").alias("centre"),
        (F.max("margin") / 2 - F.min("margin") / 2).alias("spread"),
    )
    fitted_rows = []
    for batch in batched(
        stats_df.filter("spread > 0").toLocalIterator(), GROUPS_PER_PASS
    ):
        fitted_rows += _fit_groups(
            margins_df, group_col, {stats.key: stats for stats in batch}
        )
    schema = f"{_key_field_ddl(margins_df, group_col)}, positives bigint, negatives bigint, slope double, intercept double"
    return create_small_df(scores_df.sparkSession, fitted_rows, schema)


def _fit_groups(
    margins_df: DataFrame, group_col: str, group_stats: dict[object, Row]
) -> list[tuple]:
    initial_params = {
        key: np.array([0.0, log((stats.positives + 1) / (stats.negatives + 1))])
        for key, stats in group_stats.items()
    }
    fitted_rows = []
    for key, (scaled_slope, centred_intercept) in minimise(
        lambda params: _log_loss(margins_df, group_col, group_stats, params),
        initial_params,
    ).items():
        stats = group_stats[key]
        slope = scaled_slope / stats.spread
        fitted_rows.append(
            (
                key,
                stats.positives,
                stats.negatives,
                slope,
                centred_intercept - slope * stats.centre,
            )
        )
    return fitted_rows


def _log_loss(
    margins_df: DataFrame,
    group_col: str,
    group_stats: dict[object, Row],
    group_params: Points,
) -> dict[object, Objective]:
    """Compute the log loss, gradient and Hessian at each group's parameters, using centred and scaled margins."""
    params_df = create_small_df(
        margins_df.sparkSession,
        [(*group_stats[key], *params) for key, params in group_params.items()],
        f"{_key_field_ddl(margins_df, group_col)}, positives bigint, negatives bigint, centre double, spread double, "
        "steepness double, level double",
    )
    x = expr("(margin - centre) / spread")
    target = expr(
        "if(label = 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))"
    )
    log_odds = col("steepness") * x + col("level")
    residual = sigmoid(log_odds) - target
    weight = sigmoid(log_odds) * sigmoid(-log_odds)
    terms = [
        softplus(log_odds) - target * log_odds,
        residual * x,
        residual,
        weight * x * x,
        weight * x,
        weight,
    ]
    sums_df = (
        margins_df.join(broadcast(params_df), group_col)
        .groupBy(group_col)
        .agg(*map(F.sum, terms))
    )
    return {
        key: Objective(
            loss,
            np.array([grad_slope, grad_intercept]),
            np.array([[h00, h01], [h01, h11]]),
        )
        for key, loss, grad_slope, grad_intercept, h00, h01, h11 in sums_df.collect()
    }


def _key_field_ddl(rows: DataFrame, col_name: str) -> str:
    return f"`{col_name}` {rows.schema[col_name].dataType.simpleString()}"

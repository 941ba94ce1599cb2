"""Drift detection for numeric features between training data and scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, try_divide, when

from parcelcast.operators.columns import unpivot_columns
from parcelcast.operators.ordered import OrderedGroups


def compare_distributions(
    history: DataFrame, requests: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both inputs' non-null counts, ``ks_distance`` and ``beyond_history`` for each column with data.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two empirical
    CDFs. It is null unless both inputs have values. ``beyond_history`` counts the request values outside the
    historical range, where a model has to extrapolate.
    """
    tagged_dfs = [
        unpivot_columns(df, columns, "value").withColumn("asked", lit(is_request))
        for df, is_request in ((history, False), (requests, True))
    ]
    is_request = col("asked")
    by_value = DataFrame.union(*tagged_dfs).groupBy("column_name", "value")
    counts = by_value.agg(
        count_if(~is_request).alias("past"), count_if(is_request).alias("new")
    )
    ordered_counts = OrderedGroups.of(counts, ["column_name"], [col("value")])
    cumulative_counts = ordered_counts.running_totals(
        past_so_far=col("past"), new_so_far=col("new")
    )

    cdf_diff = F.abs(
        try_divide("past_so_far", "all_past_so_far")
        - try_divide("new_so_far", "all_new_so_far")
    )
    is_out_of_range = expr("past = 0 AND past_so_far IN (0, all_past_so_far)")
    return cumulative_counts.groupBy("column_name").agg(
        F.sum("past").alias("history_count"),
        F.sum("new").alias("request_count"),
        F.max(cdf_diff).alias("ks_distance"),
        F.sum(when(is_out_of_range, col("new")).otherwise(0)).alias("beyond_history"),
    )

"""Exact order statistics without sorting.

Spark's exact ``percentile`` collects every distinct value of a group in one task. Here each pass only builds
a histogram with a bounded number of buckets, and the next pass refines the buckets that contain a requested
rank. Small integers need one pass, most columns two, and a trillion distinct values four.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
)

from parcelcast.operators.columns import unpivot_columns

QUARTILES = (0.25, 0.5, 0.75)

_BUCKETS_PER_E_FOLD = 256
_BUCKETS_PER_SPAN = 16384

Number = int | float
RankSelector = Callable[[dict[Hashable, int]], Mapping[Hashable, Iterable[int]]]


@dataclass(frozen=True)
class OrderStatistics:
    """A group's value ``count`` and its values ``at`` selected zero-based ranks."""

    count: int
    at: dict[int, Number]

    def quantile(self, probability: float) -> Fraction:
        """Return the quantile, linearly interpolated between the two nearest ranks."""
        position = _quantile_position(probability, self.count)
        low = Fraction(self.at[floor(position)])
        high = Fraction(self.at[ceil(position)])
        return low + (high - low) * (position - floor(position))


class _Span(NamedTuple):
    """A group's values from ``low`` to ``high``, covering ``count`` ranks starting at ``first_rank``."""

    group: Hashable
    low: Number
    high: Number
    first_rank: int
    count: int

    def value_at(self, rank: int) -> Number | None:
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.count - 1 else None


def values_at_ranks(
    value_counts: DataFrame, group_column: str, select_ranks: RankSelector
) -> dict[Hashable, OrderStatistics]:
    """Find each group's values at the ranks returned by ``select_ranks``, which receives all group sizes.

    ``value_counts`` must have ``group_column``, a finite ``value`` and its frequency in ``row_count``.
    It is read once per pass. The grouping key must have low cardinality, such as column names or labels.
    """
    value = col("value")
    log_bucket = F.floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_E_FOLD
    )
    coarse_buckets = _count_buckets(value_counts, col(group_column), log_bucket)
    spans = {
        name: _as_spans(name, 0, buckets) for name, buckets in coarse_buckets.items()
    }
    counts = {
        name: sum(span.count for span in group_spans)
        for name, group_spans in spans.items()
    }
    stats = {name: OrderStatistics(count, {}) for name, count in counts.items()}

    searches = [
        (rank, spans[name])
        for name, ranks in select_ranks(counts).items()
        for rank in set(ranks)
    ]
    while searches:
        unresolved = defaultdict(list)
        for rank, group_spans in searches:
            span = group_spans[
                bisect_right(group_spans, rank, key=lambda s: s.first_rank) - 1
            ]
            if (rank_value := span.value_at(rank)) is None:
                unresolved[span].append(rank)
            else:
                stats[span.group].at[rank] = rank_value
        subspans = (
            _subdivide(value_counts, group_column, list(unresolved))
            if unresolved
            else {}
        )
        searches = [
            (rank, subspans[span])
            for span, ranks in unresolved.items()
            for rank in ranks
        ]
    return stats


def exact_quantiles(
    value_counts: DataFrame, probabilities: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Return the order statistics needed for the requested quantiles of each ``column_name`` in ``value_counts``."""

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn(_quantile_position(p, count))
            for p in probabilities
            for round_fn in (floor, ceil)
        ]

    return values_at_ranks(
        value_counts,
        "column_name",
        lambda sizes: {
            name: get_bounding_ranks(count) for name, count in sizes.items()
        },
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Compute :func:`exact_quantiles` for ``columns``, ignoring nulls and omitting all-null columns."""
    return exact_quantiles(
        unpivot_columns(df, columns, "value").withColumn("row_count", lit(1)),
        probabilities,
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each of ``columns``, omitting all-null columns."""
    stats_by_column = column_quantiles(df, columns, [0.5])
    return {name: float(stats.quantile(0.5)) for name, stats in stats_by_column.items()}


def estimated_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles in one pass: one row per column and ``pct``, with relative error at most ``rank_error``."""
    summary_df = (
        unpivot_columns(df, columns, "value")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("row_count"),
            percentile_approx("value", QUARTILES, ceil(1 / rank_error)).alias(
                "estimates"
            ),
        )
    )
    quartiles = [
        struct(
            lit(round(100 * probability)).alias("pct"),
            col("estimates")[i].alias("estimate"),
        )
        for i, probability in enumerate(QUARTILES)
    ]
    estimates = summary_df.select("column_name", "row_count", inline(array(*quartiles)))
    return estimates.select("column_name", "pct", "row_count", "estimate")


def _quantile_position(probability: float, count: int) -> Fraction:
    return Fraction(probability) * (count - 1)


def _subdivide(
    value_counts: DataFrame, group_column: str, spans: list[_Span]
) -> dict[_Span, list[_Span]]:
    value = col("value")
    span_positions = [
        when(
            (col(group_column) == span.group) & value.between(span.low, span.high),
            struct(
                lit(i).alias("span"),
                ((value - span.low) / (span.high - span.low)).alias("way"),
            ),
        )
        for i, span in enumerate(spans)
    ]
    matched_df = value_counts.withColumn("place", coalesce(*span_positions)).filter(
        col("place").isNotNull()
    )
    buckets = _count_buckets(
        matched_df, col("place.span"), F.floor(col("place.way") * _BUCKETS_PER_SPAN)
    )
    return {
        span: _as_spans(span.group, span.first_rank, buckets[i])
        for i, span in enumerate(spans)
    }


def _count_buckets(
    value_counts: DataFrame, group_key: Column, bucket: Column
) -> dict[Hashable, list[tuple]]:
    summary_df = value_counts.groupBy(
        group_key.alias("owner"), bucket.alias("bucket")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("row_count").alias("count"),
    )
    buckets = defaultdict(list)
    for row in summary_df.toArrow().to_pylist():
        buckets[row["owner"]].append((row["low"], row["high"], row["count"]))
    return buckets


def _as_spans(group: Hashable, first_rank: int, buckets: list[tuple]) -> list[_Span]:
    spans = []
    for low, high, count in sorted(buckets):
        spans.append(_Span(group, low, high, first_rank, count))
        first_rank += count
    return spans

"""Running totals, row numbers and lag/lead values within groups of any size.

A window partitioned by group processes the whole group in one task. To avoid that, rows are first
range-partitioned into partitions of similar size. Windows run within each partition, and one summary row per
partition and group supplies the offsets and boundary values that the other partitions need.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from parcelcast.runtime import materialize

_RANGE = "range_no"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ascending ``order`` within each ``group``. Group columns must not be null."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[Column]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
    ) -> Self:
        """Range-partition ``df``. ``order_by`` must uniquely identify each row within its group."""
        partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
            _RANGE, spark_partition_id()
        )
        # Spark resamples the range boundaries on every evaluation, so materialize to keep them stable.
        return cls(materialize(partitioned_df), group_by, order_by)

    def with_adjacent(self, name: str, value: Column) -> Self:
        """Add the lag and lead of ``value`` as ``previous_NAME`` and ``next_NAME``. ``value`` must not be null."""
        lag_name = f"previous_{name}"
        lead_name = f"next_{name}"
        sort_key = struct(*self.order)
        endpoints = self._by_range(
            max_by(value, sort_key).alias(lag_name),
            min_by(value, sort_key).alias(lead_name),
        )
        summary_window = self._across_ranges()
        row_window = self._within_range()
        boundary_values = endpoints.withColumns(
            {
                lag_name: lag(lag_name).over(summary_window),
                lead_name: lead(lead_name).over(summary_window),
            }
        )
        adjacent = {
            lag_name: coalesce(lag(value).over(row_window), lag_name),
            lead_name: coalesce(lead(value).over(row_window), lead_name),
        }
        return replace(
            self, rows=self._with_summary(boundary_values).withColumns(adjacent)
        )

    def running_totals(self, **amounts: Column) -> DataFrame:
        """Add each amount's inclusive running total as ``NAME`` and its group total as ``all_NAME``."""
        sums = self._by_range(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        cumulative_window = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        group_window = self._across_ranges().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets = sums.select(
            _RANGE,
            *self.group,
            *(
                (F.sum(name).over(cumulative_window) - col(name)).alias(name)
                for name in amounts
            ),
            *(F.sum(name).over(group_window).alias(f"all_{name}") for name in amounts),
        )
        row_window = self._within_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: col(name) + F.sum(amount).over(row_window)
            for name, amount in amounts.items()
        }
        return self._with_summary(offsets).withColumns(totals).drop(_RANGE)

    def positions(self, name: str) -> DataFrame:
        """Add a zero-based row number within each group."""
        numbered_df = self.running_totals(**{name: lit(1)})
        return numbered_df.withColumn(name, col(name) - 1).drop(f"all_{name}")

    def _by_range(self, *aggregates: Column) -> DataFrame:
        return self.rows.groupBy(_RANGE, *self.group).agg(*aggregates)

    def _with_summary(self, summary_df: DataFrame) -> DataFrame:
        # A shuffle hash join uses the partitioning the window needs anyway, and scales to any number of groups.
        return self.rows.join(summary_df.hint("shuffle_hash"), [_RANGE, *self.group])

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(_RANGE, *self.group).orderBy(*self.order)

    def _across_ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_RANGE)

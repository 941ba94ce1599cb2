"""Ordinal and one-hot encoding of categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from parcelcast.operators.lookup import lookup_join
from parcelcast.operators.ordered import OrderedGroups
from parcelcast.runtime import materialize, create_small_df
from parcelcast.sources.fitted import storable

# Dictionaries up to this size are inlined as CASE WHEN expressions. Larger ones stay distributed and are joined.
MAX_INLINE_VALUES = 200


@storable
@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder whose ``dictionary`` table maps each ``column_name`` and ``category`` to a ``code``."""

    columns: tuple[str, ...]
    dictionary: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Assign zero-based codes to each column's distinct values, in code-point order with null last."""
        categories_df = df.unpivot(
            [], list(columns), "column_name", "category"
        ).distinct()
        local_rows = _collect_if_small(categories_df)
        if local_rows is None:
            sort_keys = [isnull("category"), col("category")]
            codes_df = OrderedGroups.of(
                categories_df, ["column_name"], sort_keys
            ).positions("code")
            return cls(
                tuple(columns),
                materialize(codes_df.withColumn("code", col("code").cast("int"))),
            )
        local_rows.sort(key=lambda row: (row.category is None, row.category or ""))
        entries = [
            (name, category, code)
            for name in columns
            for code, category in enumerate(
                row.category for row in local_rows if row.column_name == name
            )
        ]
        schema = "column_name string, category string, code int"
        return cls(tuple(columns), create_small_df(df.sparkSession, entries, schema))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``NAME_code`` for each column. Unseen categories are encoded as null."""
        if self._entries is not None:
            return df.withColumns(
                {f"{name}_code": self._inline_code(name) for name in self.columns}
            )
        for name in self.columns:
            # Wrapping the join key in a struct makes the join null-safe, so null gets its code too.
            codes_df = self.dictionary.filter(col("column_name") == name).select(
                struct("category").alias("code_key"), col("code").alias(f"{name}_code")
            )
            keyed_df = df.withColumn("code_key", struct(col(name).alias("category")))
            df = lookup_join(keyed_df, codes_df, ["code_key"], "left").drop("code_key")
        return df

    def value_totals(self) -> dict[str, int]:
        """Return the number of known non-null categories for each column."""
        if self._entries is not None:
            column_names = [
                entry.column_name
                for entry in self._entries
                if entry.category is not None
            ]
            return {name: column_names.count(name) for name in self.columns}
        count_exprs = [
            count(when(col("column_name") == name, col("category")))
            for name in self.columns
        ]
        return dict(
            zip(self.columns, self.dictionary.agg(*count_exprs).first(), strict=True)
        )

    @cached_property
    def _entries(self) -> list[Row] | None:
        return _collect_if_small(self.dictionary)

    def _inline_code(self, name: str) -> Column:
        code = when(lit(False), 0)
        for entry in self._entries:
            if entry.column_name == name:
                code = code.when(col(name).eqNullSafe(entry.category), entry.code)
        return code


def one_hot_slots(df: DataFrame, codes: CategoryCodes, key: str) -> DataFrame:
    """Return a sparse one-hot encoding: the index (``slot``) of the active indicator per ``key`` and column.

    Each column's first category is dropped to avoid collinearity. That category, nulls and unseen
    categories have no active indicator.
    """

    def encode_column(name: str, cardinality: int) -> Column:
        code = col(f"{name}_code")
        has_indicator = col(name).isNotNull() & (code > 0)
        return struct(
            lit(name).alias("column_name"),
            lit(max(cardinality - 1, 0)).alias("indicators"),
            when(has_indicator, code - 1).alias("slot"),
            when(has_indicator, col(name)).alias("category"),
        )

    columns = [
        encode_column(name, cardinality)
        for name, cardinality in codes.value_totals().items()
    ]
    return codes.transform(df).select(key, inline(array(*columns)))


def _collect_if_small(df: DataFrame) -> list[Row] | None:
    rows = df.take(MAX_INLINE_VALUES + 1)
    return rows if len(rows) <= MAX_INLINE_VALUES else None

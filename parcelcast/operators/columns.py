"""Helpers for selecting and unpivoting columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import DataType


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns whose type is ``data_type`` or a subclass of it, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def columns_containing(df: DataFrame, *substrings: str) -> list[str]:
    """Return the column names that contain any of the substrings, in schema order."""
    return [
        name
        for name in df.columns
        if any(substring in name for substring in substrings)
    ]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_name: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_name`` and the value, dropping null values.

    The long format lets a single scan and aggregation cover any number of columns.
    """
    long_df = df.unpivot(list(id_columns), list(columns), "column_name", value_name)
    return long_df.filter(col(value_name).isNotNull())


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of each non-null ``value`` per ``column_name`` and ``by`` group."""
    long_df = unpivot_columns(df, columns, "value", by)
    return long_df.groupBy("column_name", *by, "value").agg(
        count("*").alias("row_count")
    )

"""Missing value imputation for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from parcelcast.operators.columns import value_counts
from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.runtime import materialize


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and fill nulls with each column's exact median. All-null columns stay null."""
    quantiles_by_column = exact_quantiles(materialize(value_counts(df, columns)), [0.5])
    medians = {
        name: float(quantiles.quantile(0.5))
        for name, quantiles in quantiles_by_column.items()
    }
    return df.withColumns(
        {
            name: coalesce(col(name).cast("double"), lit(medians.get(name)))
            for name in columns
        }
    )


def fill_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` with 0 and record the number of imputed values per row in ``filled``."""
    null_count = sum(isnull(name).cast("int") for name in columns)
    return df.withColumns(
        {"filled": null_count, **{name: coalesce(name, lit(0)) for name in columns}}
    )

"""Read the input tables with their declared schemas. Each table is a Parquet file or directory ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from parcelcast.functions.outcomes import has_valid_label
from parcelcast.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table, including duplicates."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def distinct_shipments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated shipments with ``id`` and the given columns, or all columns if none are given."""
    return _select_distinct(read_table(spark, data_dir, "shipments"), "id", columns)


def labelled_shipments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated shipments that have a valid label, with ``id``, the given columns and ``label``."""
    return distinct_shipments(spark, data_dir, *columns, "label").filter(
        has_valid_label()
    )


def distinct_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated requests with ``request_id`` and the given columns, or all columns if none are given."""
    return _select_distinct(
        read_table(spark, data_dir, "scoring_requests"), "request_id", columns
    )


def _select_distinct(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    # Rows with the same key are exact duplicates, so unused columns can be pruned from the scan and the shuffle.
    return (df.select(key, *columns) if columns else df).distinct()

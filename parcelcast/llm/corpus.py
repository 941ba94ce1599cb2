"""Corpus table schemas, plus column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from parcelcast.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, keeping only the columns in its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if it has too few partitions to use all cores; otherwise return it unchanged."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism, document_key())
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"\s"), "")


def word_count(text: Column) -> Column:
    """Count the words in a text, as defined by ``split_words``."""
    return size(split_words(text)).cast("long")


def document_key(*extra_columns: str) -> Column:
    """Build a non-null key from ``doc_id`` and a hash of the text and any ``extra_columns``."""
    return struct(
        col("doc_id"), xxhash64(text_or_empty(), *extra_columns).alias("content")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values and dropping ids with conflicting labels."""
    valid_df = (
        labels.select("doc_id", col(column).cast("int").alias("label"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    consensus_label = when(F.min("label") == F.max("label"), F.min("label"))
    return valid_df.groupBy("doc_id").agg(consensus_label.alias("label")).dropna()


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate

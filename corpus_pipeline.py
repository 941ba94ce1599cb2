"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory containing the labels.
Every stage except the last returns the ``documents`` schema and drops any extra columns. Null text is
treated as empty, other nulls are passed through, and text is never truncated. Duplicate rows get the same
result in both filters and are then deduplicated. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelcast.llm import jobs
from parcelcast.llm.corpus import read_corpus, spread
from parcelcast.llm.mixing import Mixer, cyclic_weights
from parcelcast.llm.near_duplicates import NearDuplicateDetector
from parcelcast.llm.text_measures import with_measures
from parcelcast.runtime import materialize, resolve_output_dir
from parcelcast.sources.publish import publish_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_classified_as_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none are labelled."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return jobs.fit_quality_model(docs, sf_dir).accepted(
        spread(docs), jobs.QUALITY_THRESHOLD
    )


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a calibrated cutoff. Null and empty texts fail a base rule."""
    measures_df = materialize(with_measures(docs.select(DOCUMENT_COLUMNS)))
    return (
        jobs.apply_quality_rules(measures_df, sf_dir)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return NearDuplicateDetector().deduplicated(spread(docs.select(DOCUMENT_COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle. Null counts as a source."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return (
        Mixer(cyclic_weights(*jobs.SOURCE_WEIGHTS), exact=False)
        .plan(docs)
        .apply(docs)
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, including each copy of an upsampled document, and return the packed pieces."""
    return jobs.pack_with_checksums(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_classified_as_good),
    ("quality_rules", keep_passing_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet under the stage name and reading it back."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_root = resolve_output_dir(spark, output_dir)
    for name, stage in PIPELINE_STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs

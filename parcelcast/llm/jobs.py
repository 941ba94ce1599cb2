"""Corpus jobs. Each applies one operator with production settings to a full table in the data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, size, when

from parcelcast.llm.corpus import get_binary_labels, in_fold, read_corpus, spread
from parcelcast.llm.fingerprints import find_neighbours_within_radius, weighted_simhash
from parcelcast.llm.hamming import as_hex
from parcelcast.llm.language_id import LanguageTrainer
from parcelcast.llm.language_model import LanguageModelTrainer
from parcelcast.llm.mixing import Mixer, cyclic_weights
from parcelcast.llm.near_duplicates import NearDuplicateDetector
from parcelcast.llm.packing import SequencePacker
from parcelcast.llm.quality_classifier import QualityModel, QualityTrainer
from parcelcast.llm.quality_rules import RiskControl
from parcelcast.llm.text_measures import MEASURES, with_measures
from parcelcast.llm.tokenizing import TextEncoder
from parcelcast.llm.toxicity import ToxicityTrainer
from parcelcast.llm.url_filter import UrlFilter
from parcelcast.llm.url_rules import build_site_rule, build_default_pattern_rules
from parcelcast.operators.lookup import lookup_join
from parcelcast.runtime import materialize

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
HAMMING_RADIUS = 3
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"
SITE_VERDICTS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold(2, 4)
    labels = get_binary_labels(
        read_corpus(spark, data_dir, "labels").filter(~is_holdout), "toxic"
    )
    return _select_predictions(
        ToxicityTrainer().fit(docs, labels).score(docs), is_holdout, TOXICITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold(2, 7)
    model = LanguageModelTrainer().fit(docs.filter(~is_holdout))
    train_tokens = lit(model.unigrams.total).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distinct document's SimHash fingerprint and count its neighbours within the Hamming radius."""
    fingerprints = with_neighbour_counts(
        materialize(
            weighted_simhash(read_corpus(spark, data_dir, "documents"), "doc_id")
        )
    )
    return fingerprints.select(
        "doc_id", as_hex(col("fingerprint")).alias("fingerprint"), "n_near_fingerprints"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics for each document and apply rules calibrated per language on the quality labels."""
    measures_df = materialize(
        with_measures(read_corpus(spark, data_dir, "documents")).select(
            "doc_id", "lang", *MEASURES
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(measures_df, data_dir).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return (
        NearDuplicateDetector()
        .groups(_read_documents(spark, data_dir))
        .withColumn("fingerprint", as_hex(col("fingerprint")))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus(spark, data_dir, "documents")
    is_holdout = in_fold(2, 4)
    predictions = LanguageTrainer().fit(docs.filter(~is_holdout)).identify(spread(docs))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, and report the site ``rule`` or ``pattern`` that determined the verdict."""
    pages = read_corpus(spark, data_dir, "pages")
    rules = [
        *(build_site_rule(verdict, site) for site, verdict in SITE_VERDICTS.items()),
        *build_default_pattern_rules(),
    ]
    matched_rule = col("rule")
    is_site_rule = col("rule").isin(*SITE_VERDICTS)
    rule = when(is_site_rule, matched_rule).alias("rule")
    pattern = when(~is_site_rule, matched_rule).alias("pattern")
    return (
        UrlFilter.indexed_for(pages, rules)
        .judge(pages)
        .select("page_id", "host", "path", rule, "verdict", pattern)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out one of three folds from training."""
    docs = read_corpus(spark, data_dir, "documents")
    return _select_predictions(
        fit_quality_model(docs, data_dir).score(spread(docs)),
        _is_quality_holdout(),
        QUALITY_THRESHOLD,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to their weights and report the number of words used from each document."""
    return (
        Mixer(cyclic_weights(*SOURCE_WEIGHTS))
        .plan(read_corpus(spark, data_dir, "documents"))
        .usage()
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token id checksum."""
    return pack_with_checksums(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def with_neighbour_counts(fingerprints: DataFrame) -> DataFrame:
    """Add ``n_near_fingerprints``, the number of other distinct fingerprints within ``HAMMING_RADIUS`` bits."""
    grouped_neighbours = find_neighbours_within_radius(
        fingerprints, HAMMING_RADIUS
    ).groupBy("fingerprint")
    counts = grouped_neighbours.agg(
        F.sum(size("neighbours")).alias("n_near_fingerprints")
    )
    return lookup_join(fingerprints, counts, ["fingerprint"], "left").fillna(
        0, "n_near_fingerprints"
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the ``docs`` labelled in ``data_dir``, holding out one of three folds."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels").filter(
        ~_is_quality_holdout()
    )
    return QualityTrainer().fit(docs, get_binary_labels(labels, "quality"))


def apply_quality_rules(measures_df: DataFrame, data_dir: str) -> DataFrame:
    """Calibrate cutoffs on the documents labelled in ``data_dir``, then apply them to all of ``measures_df``."""
    labels = get_binary_labels(
        read_corpus(measures_df.sparkSession, data_dir, "labels"), "quality"
    )
    return RiskControl().calibrate(measures_df, labels).judge(measures_df)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and add an ``ids_crc32`` checksum per piece. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    encoder = TextEncoder.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    checksum = crc32("ids").alias("ids_crc32")
    columns = (
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return SequencePacker(encoder).pieces(docs).select(*columns)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus(spark, data_dir, "documents"))


def _is_quality_holdout() -> Column:
    return in_fold(1, 3)


def _select_predictions(
    scored_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )

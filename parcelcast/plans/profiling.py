"""Data profiling jobs: summaries, frequencies, correlations and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from parcelcast.functions.features import build_ratio_features
from parcelcast.operators import distributions, profile
from parcelcast.operators.columns import columns_containing, columns_of_type
from parcelcast.operators.correlation import correlation_matrix
from parcelcast.operators.drift import compare_distributions
from parcelcast.operators.quantiles import estimated_quartiles
from parcelcast.operators.scaling import Standardizer
from parcelcast.plans.history import History
from parcelcast.runtime import materialize
from parcelcast.schema import CATEGORIES, MEASURES, SEGMENTS
from parcelcast.sources.tables import (
    distinct_requests,
    distinct_shipments,
    labelled_shipments,
    read_table,
)

PREVIEW_ROWS = 5
PAIRED_MEASURES = ("care_calls", "rating", "cost", "discount", "weight_g")
SUMMARISED_RATIOS = ("cost_to_weight", "calls_to_purchases", "cost_weight_discount")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five shipment rows with the smallest ids."""
    return read_table(spark, data_dir, "shipments").orderBy("id").limit(PREVIEW_ROWS)


def preview_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five training rows with the smallest ids, to spot-check the encoding and derived features."""
    return History.load(spark, data_dir).features.orderBy("id").limit(PREVIEW_ROWS)


def select_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shipment id and the string columns, which need encoding."""
    shipments_df = read_table(spark, data_dir, "shipments")
    return shipments_df.select("id", *columns_of_type(shipments_df, StringType))


def shipment_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw history: type, nulls, distinct values and summary statistics."""
    return profile.profile_columns(read_table(spark, data_dir, "shipments"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the request log, without shuffling its rows."""
    return profile.estimate_distinct_counts(
        read_table(spark, data_dir, "scoring_requests")
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipment rows that are exact duplicates of another row."""
    return profile.count_duplicates(read_table(spark, data_dir, "shipments"))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, proportions and frequency ranks for the categorical columns and the label."""
    columns = [*CATEGORIES, "label"]
    return profile.category_shares(
        distinct_shipments(spark, data_dir, *columns), columns
    )


def outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time shipments by shipment mode, product importance and warehouse block."""
    return profile.outcomes_by_category(
        labelled_shipments(spark, data_dir, *SEGMENTS), SEGMENTS
    )


def request_mix_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between requests and the history, to detect values unseen in training."""
    history_df = labelled_shipments(spark, data_dir, *CATEGORIES)
    return profile.compare_category_mix(
        history_df, distinct_requests(spark, data_dir, *CATEGORIES), CATEGORIES
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift from the labelled history to requests, to show when to retrain."""
    history_df = labelled_shipments(spark, data_dir, *MEASURES)
    return compare_distributions(
        history_df, distinct_requests(spark, data_dir, *MEASURES), MEASURES
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the measures and the label, using pairwise-complete rows."""
    columns = [*MEASURES, "label"]
    return correlation_matrix(distinct_shipments(spark, data_dir, *columns), columns)


def encoded_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix after encoding, to detect redundant features and label leakage via the id."""
    features_df = History.load(spark, data_dir).features
    encoded_cols = columns_containing(features_df, "_code", "block_", "mode_")
    return correlation_matrix(
        features_df, ["id", *MEASURES, *encoded_cols, "label"]
    ).drop("row_count")


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure, with the number of bins chosen from the data."""
    return distributions.automatic_histograms(
        distinct_shipments(spark, data_dir, *MEASURES), MEASURES
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure: quartiles, whiskers and outlier count."""
    return distributions.box_statistics(
        distinct_shipments(spark, data_dir, *MEASURES), MEASURES
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every measure value that lies more than 1.5 interquartile ranges outside the quartiles."""
    shipments_df = materialize(distinct_shipments(spark, data_dir, *MEASURES))
    return distributions.values_beyond_fences(shipments_df, "id", MEASURES)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by label on a 30 by 30 grid for each pair of five measures, in place of a scatter plot."""
    labelled_df = materialize(
        labelled_shipments(spark, data_dir, *PAIRED_MEASURES).drop("id")
    )
    return distributions.pair_grid_counts(labelled_df, PAIRED_MEASURES)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves of five measures, separately for delayed and on-time shipments."""
    labelled_df = labelled_shipments(spark, data_dir, *PAIRED_MEASURES)
    return distributions.class_density_curves(labelled_df, PAIRED_MEASURES)


def scaled_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the measures as z-scores, to verify the scaling and compare their spreads and tails."""
    shipments_df = materialize(distinct_shipments(spark, data_dir, *MEASURES))
    return profile.describe_numbers(
        Standardizer.fit(shipments_df, MEASURES).transform(shipments_df), MEASURES
    )


def derived_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise three derived features after imputation."""
    return profile.describe_numbers(
        History.load(spark, data_dir).features, SUMMARISED_RATIOS
    )


def ratio_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of three derived features."""
    return distributions.fixed_histograms(
        History.load(spark, data_dir).features, SUMMARISED_RATIOS
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the ratio features in one pass, ignoring undefined values."""
    ratio_exprs = build_ratio_features()
    input_cols = [name for name in MEASURES if name != "rating"]
    return estimated_quartiles(
        distinct_shipments(spark, data_dir, *input_cols).withColumns(ratio_exprs),
        list(ratio_exprs),
    )

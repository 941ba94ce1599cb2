"""Preprocessing jobs that clean, encode and scale raw rows into model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelcast.functions.numbers import finite_or_null, finite_or_zero
from parcelcast.operators.encoding import CategoryCodes, one_hot_slots
from parcelcast.operators.imputation import fill_with_medians, fill_with_zero
from parcelcast.operators.preparation import require_finite_numbers
from parcelcast.operators.scaling import Standardizer
from parcelcast.plans.history import History
from parcelcast.runtime import materialize, resolve_output_dir
from parcelcast.schema import CODED_CATEGORIES, MEASURES
from parcelcast.sources.fitted import save_fitted
from parcelcast.sources.tables import distinct_requests, distinct_shipments, read_table

ONE_HOT_CATEGORIES = ("warehouse_block", "shipment_mode")


def drop_duplicate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the shipment rows."""
    return distinct_shipments(spark, data_dir)


def replace_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN or infinite logged scores with null (as in training) and with 0 (as in scoring)."""
    score_cols = ("probability", "margin")
    return read_table(spark, data_dir, "model_scores").select(
        "shipment_id",
        "model",
        *(finite_or_null(col(name)).alias(f"{name}_or_null") for name in score_cols),
        *(finite_or_zero(col(name)).alias(f"{name}_or_zero") for name in score_cols),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing shipment measures with each column's exact median."""
    return fill_with_medians(
        materialize(distinct_shipments(spark, data_dir, *MEASURES)), MEASURES
    )


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request measures with 0 and count the imputed values per request."""
    return fill_with_zero(distinct_requests(spark, data_dir, *MEASURES), MEASURES)


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit label encoders for importance and gender, save them as ``encoders`` and apply them."""
    encoder = CategoryCodes.fit(
        read_table(spark, data_dir, "shipments"), CODED_CATEGORIES
    )
    save_fitted(spark, encoder, f"{resolve_output_dir(spark, output_dir)}/encoders")
    encoded_df = encoder.transform(
        distinct_shipments(spark, data_dir, *CODED_CATEGORIES)
    )
    return encoded_df.select(
        "id", "importance", "importance_code", "gender", "gender_code"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode warehouse block and shipment mode, returning each shipment's active indicator names."""
    encoder = CategoryCodes.fit(
        read_table(spark, data_dir, "shipments"), ONE_HOT_CATEGORIES
    )
    return one_hot_slots(
        distinct_shipments(spark, data_dir, *ONE_HOT_CATEGORIES), encoder, "id"
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the measures to z-scores and save their means and standard deviations as ``scaler``."""
    shipments_df = materialize(distinct_shipments(spark, data_dir, *MEASURES))
    scaler = Standardizer.fit(shipments_df, MEASURES)
    save_fitted(spark, scaler, f"{resolve_output_dir(spark, output_dir)}/scaler")
    return scaler.transform(shipments_df)


def prepare_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the numeric training table from the raw history and save its encodings and medians as ``preparation``.

    Drops duplicate and unlabelled rows, encodes categorical columns, derives five features and imputes
    missing values. The job fails if any string, null or infinite value remains.
    """
    history = History.load(spark, data_dir)
    require_finite_numbers(history.features)
    save_fitted(
        spark,
        history.preparation,
        f"{resolve_output_dir(spark, output_dir)}/preparation",
    )
    return history.features


def fitted_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each valid request using the same fitted preprocessing as the training rows."""
    return History.load(spark, data_dir).request_features(data_dir)

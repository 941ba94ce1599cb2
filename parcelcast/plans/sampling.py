"""Sampling jobs for labelled shipments: splits, cross-validation folds and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators import splitting
from parcelcast.operators.fits import FIT_COLUMN
from parcelcast.operators.oversampling import Imbalance, class_counts
from parcelcast.plans.history import History
from parcelcast.runtime import materialize, resolve_output_dir
from parcelcast.schema import FEATURES
from parcelcast.sources.publish import publish_table
from parcelcast.sources.split_export import read_split_export, write_split_export
from parcelcast.sources.tables import labelled_shipments


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled shipments 80/20, with exact stratification by label."""
    return splitting.with_train_test_split(_load_labels(spark, data_dir))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled shipments 64/16/20 into stratified train, validation and test sets."""
    return splitting.with_validation_split(_load_labels(spark, data_dir))


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled shipments to ten stratified folds."""
    return splitting.with_shuffled_folds(
        _load_labels(spark, data_dir), splitting.SHUFFLED_FOLDS
    )


def ordered_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled shipments to five stratified folds in id order."""
    return splitting.with_ordered_folds(
        _load_labels(spark, data_dir), splitting.ORDERED_FOLDS
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and class distribution of each split, and of the training set after oversampling."""
    return splitting.class_balance(labelled_shipments(spark, data_dir))


def export_train_test_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess and split the history, write both sets as CSV under ``export`` and read them back."""
    export_dir = f"{resolve_output_dir(spark, output_dir)}/export"
    split_df = splitting.with_train_test_split(History.load(spark, data_dir).features)
    write_split_export(split_df, export_dir)
    return read_split_export(spark, export_dir, split_df.schema)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class row."""
    return (
        Imbalance.of(History.load(spark, data_dir).features, FEATURES)
        .minority_neighbours()
        .drop(FIT_COLUMN)
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return synthetic rows that balance the classes, interpolated between minority-class neighbours (SMOTE).

    The original and synthetic rows are written together as ``balanced``, and their counts per label as
    ``class_counts``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    imbalance = Imbalance.of(History.load(spark, data_dir).features, FEATURES)
    synthetic_df = imbalance.synthetic_rows()
    balanced_df = publish_table(
        imbalance.balanced_with(synthetic_df).drop(FIT_COLUMN), f"{base_dir}/balanced"
    )
    publish_table(class_counts(balanced_df), f"{base_dir}/class_counts")
    return balanced_df.filter("synthetic").select(synthetic_df.drop(FIT_COLUMN).columns)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(labelled_shipments(spark, data_dir))

"""Evaluation jobs for the models whose scores are logged in ``model_scores``.

Unless stated otherwise, jobs use rows with a label and a probability in [0, 1], do not deduplicate,
and predict an on-time arrival when the probability exceeds 0.5.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelcast.functions.outcomes import FORM_DECISION_RULE, has_valid_probability
from parcelcast.operators import metrics, roc
from parcelcast.operators.calibration import fit_sigmoids, compute_reliability_bins
from parcelcast.operators.columns import unpivot_columns
from parcelcast.operators.lookup import lookup_join
from parcelcast.runtime import materialize, resolve_output_dir
from parcelcast.schema import SEGMENTS
from parcelcast.sources.publish import write_leaderboard_csv
from parcelcast.sources.tables import distinct_shipments, read_table

AUC_TOLERANCE = 0.002
THRESHOLD_PERCENTAGES = (50, 60, 70, 80)
KEPT_PROMISE_PERCENTAGES = (80, 90, 95, 99)
RELIABILITY_BINS = 10

_MODEL = ["model"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.confusion_cells(_load_confusion_counts(spark, data_dir), _MODEL)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, and its precision, recall and F1 for the on-time class."""
    return metrics.with_metrics(_load_confusion_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, with their averages."""
    return metrics.class_report(_load_confusion_counts(spark, data_dir), _MODEL)


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's metrics at the default threshold and at the decision rule's thresholds."""
    counts_df = metrics.counts_by_threshold(
        _load_predictions(spark, data_dir), _MODEL, THRESHOLD_PERCENTAGES
    )
    return metrics.with_metrics(counts_df)


def promise_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest thresholds that reach 80, 90, 95 and 99% precision for the on-time class."""
    return roc.lowest_cutoffs(
        _load_predictions(spark, data_dir), _MODEL, KEPT_PROMISE_PERCENTAGES
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant points."""
    return roc.roc_points(_load_predictions(spark, data_dir), _MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return roc.area_under_roc(_load_predictions(spark, data_dir), _MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without sorting the scores."""
    estimates_df = roc.estimated_area_under_roc(
        _load_predictions(spark, data_dir), _MODEL, AUC_TOLERANCE
    )
    return estimates_df.withColumnRenamed("roc_auc", "auc_estimate")


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model separately by shipment mode, product importance and warehouse block."""
    scores_df = _load_predictions(spark, data_dir).select(
        "shipment_id", "model", "label", "probability", "prediction"
    )
    shipments_df = distinct_shipments(spark, data_dir, *SEGMENTS).withColumnRenamed(
        "id", "shipment_id"
    )
    segmented_df = unpivot_columns(
        lookup_join(scores_df, shipments_df, ["shipment_id"]),
        SEGMENTS,
        "category",
        scores_df.columns,
    )
    group_cols = ["model", "column_name", "category"]
    metrics_df = roc.metrics_with_area(segmented_df, group_cols)
    return metrics_df.selectExpr(
        *group_cols, "tp + fp + fn + tn AS row_count", "accuracy", "roc_auc"
    )


def fold_accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by their mean out-of-fold accuracy."""
    out_of_fold_df = _load_predictions(spark, data_dir).dropna(subset="fold")
    return metrics.with_rank(
        metrics.fold_accuracy_summary(out_of_fold_df), "mean_accuracy"
    )


def best_logged_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models on five metrics, write ``logged_models.csv`` and mark the one with the highest AUC."""
    ranking_df = roc.ranking_by_auc(_load_predictions(spark, data_dir)).drop(
        *metrics.CELLS
    )
    leaderboard_df = materialize(ranking_df.selectExpr("*", "place = 1 AS best"))
    write_leaderboard_csv(
        leaderboard_df, f"{resolve_output_dir(spark, output_dir)}/logged_models.csv"
    )
    return leaderboard_df


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's calibration by comparing probabilities with observed outcomes in ten equal-width bins."""
    return compute_reliability_bins(
        _load_predictions(spark, data_dir), "model", RELIABILITY_BINS
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that maps margins to probabilities (Platt scaling) for each model that logs margins."""
    return fit_sigmoids(read_table(spark, data_dir, "model_scores"), "model")


def decision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid logged probability to a decision and a confidence band, including unlabelled rows."""
    scores_df = read_table(spark, data_dir, "model_scores").filter(
        has_valid_probability()
    )
    return scores_df.select("shipment_id", "model", "probability").withColumns(
        FORM_DECISION_RULE.columns()
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_predictions(read_table(spark, data_dir, "model_scores"))


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_load_predictions(spark, data_dir), _MODEL)

"""Classification metrics derived from the confusion matrix, for any number of models in one aggregation.

Predictions are rows with a ``label`` and a ``prediction``, both 0 or 1. Label 1 is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
)

from parcelcast.functions.numbers import divide_or_zero
from parcelcast.functions.outcomes import (
    has_valid_label,
    has_valid_probability,
    predict_class,
)

# Maps each confusion matrix cell to its (label, prediction) pair.
CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRICS = ("accuracy", "precision", "recall", "f1")
RANKING_DECIMALS = 4


def get_valid_predictions(scores: DataFrame) -> DataFrame:
    """Filter logged scores to rows with a valid label and probability, and add the ``prediction`` column."""
    valid_df = scores.filter(has_valid_label() & has_valid_probability())
    return valid_df.withColumn("prediction", predict_class(col("probability")))


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Supports batch and streaming DataFrames."""
    return predictions.groupBy(*by).agg(*_count_cells(col("prediction")))


def counts_by_threshold(
    scores: DataFrame, by: Sequence[str], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute confusion counts per group and ``threshold_pct``, predicting 1 at or above the threshold."""
    threshold_counts = [
        struct(
            lit(pct).alias("threshold_pct"),
            *_count_cells((col("probability") >= pct / 100).cast("int"))
        )
        for pct in threshold_pcts
    ]
    return (
        scores.groupBy(*by)
        .agg(array(*threshold_counts).alias("outcomes"))
        .select(*by, inline("outcomes"))
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1 to confusion counts. Division by zero yields 0."""
    tp, fp, fn, tn = map(col, CELLS)
    return counts.withColumns(
        {
            "accuracy": divide_or_zero(tp + tn, tp + fp + fn + tn),
            **_class_metrics(tp, fp, fn),
        }
    )


def confusion_cells(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, one for each (label, prediction) pair."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(predicted).alias("prediction"),
            col(name).alias("row_count"),
        )
        for name, (label, predicted) in CELLS.items()
    ]
    return counts.select(*by, inline(array(*cells)))


def class_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a five-row classification report per group: both classes, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn = map(col, CELLS)
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + fn + tn
    delayed = _class_metrics(tn, fn, fp)
    on_time = _class_metrics(tp, fp, fn)
    macro = {name: (delayed[name] + on_time[name]) / 2 for name in on_time}
    weighted = {
        name: (delayed[name] * negatives + on_time[name] * positives) / total
        for name in on_time
    }

    def build_entry(title: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_columns = (value.alias(name) for name, value in metrics.items())
        return struct(
            lit(title).alias("entry"), *metric_columns, support.alias("support")
        )

    entries = array(
        build_entry("0", delayed, negatives),
        build_entry("1", on_time, positives),
        build_entry("accuracy", dict.fromkeys(on_time, (tp + tn) / total), total),
        build_entry("macro_avg", macro, total),
        build_entry("weighted_avg", weighted, total),
    )
    return counts.select(*by, inline(entries))


def fold_accuracy_summary(predictions: DataFrame) -> DataFrame:
    """Return the fold count and the mean and population standard deviation of fold accuracy per ``model``."""
    fold_metrics = with_metrics(confusion_counts(predictions, ["model", "fold"]))
    return fold_metrics.groupBy("model").agg(
        count("*").alias("folds"),
        avg("accuracy").alias("mean_accuracy"),
        stddev_pop("accuracy").alias("std_accuracy"),
    )


def with_rank(model_metrics: DataFrame, metric: str) -> DataFrame:
    """Add a one-based rank (``place``) by rounded ``metric`` descending, then model name. Expects one row per model."""
    window = Window.orderBy(F.round(metric, RANKING_DECIMALS).desc(), "model")
    return model_metrics.withColumn("place", row_number().over(window))


def _count_cells(prediction: Column) -> list[Column]:
    return [
        count_if((col("label") == label) & (prediction == predicted)).alias(name)
        for name, (label, predicted) in CELLS.items()
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }

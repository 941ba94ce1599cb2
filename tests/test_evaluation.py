"""Tests for ROC AUC, calibration and the model comparison report."""

import numpy as np
import pandas as pd
import pytest

from parcelcast.functions.outcomes import FORM_DECISION_RULE
from parcelcast.operators import calibration
from parcelcast.plans import evaluation
from parcelcast.runtime import create_small_df
from tests.support import physical_plan, read_stored_rows

THRESHOLD_BOUNDARY_SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.7),
    (1, 0.65),
    (0, 0.6),
    (0, 0.1),
]


def make_scores_df(spark, pairs):
    return create_small_df(
        spark,
        [("m", *pair) for pair in pairs],
        "model string, label int, probability double",
    )


def test_decisions_and_bands_at_threshold_boundaries(spark):
    results = (
        make_scores_df(spark, [*THRESHOLD_BOUNDARY_SCORES, (1, None)])
        .withColumns(FORM_DECISION_RULE.columns())
        .collect()
    )
    assert [row.decision for row in results] == [1, 1, 1, 1, 0, 0, 0, None]
    assert [row.band for row in results] == [
        "high",
        *["medium"] * 4,
        "low",
        "low",
        None,
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_roc_auc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    approx_df = evaluation.approx_roc_auc(spark, data_dir)
    exact_df = evaluation.roc_auc(spark, data_dir)
    for approx_row, exact_row in zip(
        sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert tuple(approx_row) == pytest.approx(
            tuple(exact_row), abs=evaluation.AUC_TOLERANCE
        )


def test_platt_calibration_converges_for_each_model(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(calibration, "GROUPS_PER_PASS", 3)
    scores = pd.DataFrame(read_stored_rows(awkward_dir, "model_scores"))
    valid_scores = scores[scores.label.isin([0, 1]) & np.isfinite(scores.margin)]
    fits = evaluation.platt_calibration(spark, awkward_dir).collect()
    assert {fit.model for fit in fits} == set(scores.model) - {"constant"}
    for model, positives, negatives, slope, intercept in fits:
        rows = valid_scores[valid_scores.model == model]
        assert (positives, negatives) == (
            (rows.label == 1).sum(),
            (rows.label == 0).sum(),
        )
        targets = np.where(
            rows.label == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        residuals = 1 / (1 + np.exp(-slope * rows.margin - intercept)) - targets
        assert [residuals.sum(), residuals @ rows.margin] == pytest.approx(
            [0, 0], abs=1e-7
        )


def test_separable_margins_give_finite_coefficients(spark):
    margins = create_small_df(
        spark,
        [("m", 0, 1e6 - 1), ("m", 1, 1e6 + 1)] * 8,
        "model string, label int, margin double",
    )
    fit = calibration.fit_sigmoids(margins, "model").first()
    assert (fit.slope, fit.intercept) == pytest.approx((np.log(9), -1e6 * np.log(9)))


def test_model_comparison_writes_rounded_csv_and_overwrites_on_rerun(
    spark, small_dir, awkward_dir, tmp_path
):
    evaluation.best_logged_model(spark, small_dir, str(tmp_path))
    comparison = (
        evaluation.best_logged_model(spark, awkward_dir, str(tmp_path))
        .orderBy("place")
        .toPandas()
    )
    pd.testing.assert_frame_equal(
        pd.read_csv(tmp_path / "logged_models.csv"),
        comparison.round(4),
        check_dtype=False,
    )


def test_metrics_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(evaluation.binary_metrics(spark, small_dir))
    assert "ReadSchema: struct<model:string,label:int,probability:double>" in plan
    assert "In(label, [0,1])" in plan and plan.count("Exchange") == 1

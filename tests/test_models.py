"""Tests for convergence, isolation between fits and persistence of each model family."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from parcelcast.models.catalogue import BASE_LEARNERS
from parcelcast.models.kernel_svm import KernelSvm, rbf_kernel
from parcelcast.models.linear import LinearSvm, LogisticRegression
from tests.toy_data import FEATURES, exact_kernel_svm, fit_model, score_rows, toy_rows

ROWS = toy_rows(1500)
UNSEEN = toy_rows(3000, seed=1)


def objective_and_gradient(
    features, labels, weights, c, squared_hinge, penalise_intercept
):
    signed_features = (2 * labels - 1)[:, None] * np.column_stack(
        [features, np.ones(len(features))]
    )
    margins = signed_features @ weights
    penalised_weights = weights * [*[1] * features.shape[1], penalise_intercept]
    if squared_hinge:
        losses = np.maximum(1 - margins, 0) ** 2
        derivatives = -2 * np.maximum(1 - margins, 0)
    else:
        losses = np.log1p(np.exp(-margins))
        derivatives = -1 / (1 + np.exp(margins))
    return (
        penalised_weights @ penalised_weights / 2 + c * losses.sum(),
        penalised_weights + c * derivatives @ signed_features,
    )


@pytest.fixture(scope="module")
def unseen(spark):
    return spark.createDataFrame(UNSEEN).withColumn("fit", expr("int(id % 2)"))


@pytest.mark.parametrize(
    ("learner", "squared_hinge"),
    [(LogisticRegression(0.1, penalise_intercept=True), False), (LinearSvm(0.5), True)],
)
def test_linear_models_converge_on_unscaled_features(spark, learner, squared_hinge):
    features = ROWS[FEATURES].to_numpy()
    weights = fit_model(spark, learner, ROWS).weights[0]
    _, gradient = objective_and_gradient(
        features, ROWS.label.to_numpy(), weights, learner.c, squared_hinge, True
    )
    np.testing.assert_allclose(
        gradient / [*np.abs(features).max(axis=0), 1], 0, atol=1e-6
    )


def test_kernel_svm_objective_is_close_to_exact_optimum(spark):
    train_pdf = ROWS[:200].assign(large=0.0)
    features = train_pdf[FEATURES].to_numpy(float)
    signs = 2.0 * train_pdf.label.to_numpy() - 1
    c = 0.5
    model = fit_model(spark, KernelSvm(c), train_pdf)
    gamma = 1 / (len(FEATURES) * features.var())
    weights = model.weights[0, :-1]
    squared_norm = (
        weights @ rbf_kernel(model.landmarks[0], model.landmarks[0], gamma) @ weights
    )
    primal_objective = (
        squared_norm / 2
        + c
        * np.maximum(1 - signs * score_rows(spark, model, train_pdf).margin, 0).sum()
    )

    # Any feasible point of the dual problem bounds the optimum from below.
    kernel = np.exp(-gamma * ((features[:, None] - features) ** 2).sum(axis=2))
    dual_coefs = exact_kernel_svm(kernel, signs, c)
    dual_objective = signs @ dual_coefs - dual_coefs @ kernel @ dual_coefs / 2
    assert dual_objective <= primal_objective <= 1.001 * dual_objective

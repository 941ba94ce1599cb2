"""Linear classifiers with an L2 penalty: logistic regression and the squared-hinge support vector machine.

Both minimise ``0.5 * |w|^2 + c * sum(loss)``. Spark ML supports neither squared hinge loss nor a penalty on the
intercept, and it would run one solver per fold; here a few Newton iterations train all fits at once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.numbers import sigmoid
from parcelcast.models.base import (
    Learner,
    Model,
    TrainingSet,
    require_both_labels,
    with_prediction,
)
from parcelcast.models.blocks import Blocks, RowBlock
from parcelcast.operators.fits import with_parameters
from parcelcast.operators.newton import Objective, Points, minimise
from parcelcast.sources.fitted import storable

# Maps signed margins (``agreement``: score times a label of -1 or 1) to losses and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def logistic_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``ln(1 + exp(-agreement))`` and its first and second derivatives."""
    loss = np.logaddexp(0, -agreement)
    true_class_prob = np.exp(-loss)
    return loss, true_class_prob - 1, true_class_prob * (1 - true_class_prob)


def squared_hinge_loss(
    agreement: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``max(0, 1 - agreement)^2`` and its first and second derivatives."""
    slack = np.maximum(1 - agreement, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def compute_loss_sums(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    loss_fn: Loss,
    row_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Sum the loss, gradient and Hessian of the rows in ``row_mask`` into one flat array. The intercept comes last."""
    signs = 2.0 * labels - 1
    losses, slopes, curvatures = (
        row_mask * term
        for term in loss_fn(signs * (features @ weights[:-1] + weights[-1]))
    )
    score_gradients = signs * slopes
    active_indices = np.flatnonzero(curvatures)
    sqrt_curvatures = np.sqrt(curvatures[active_indices])[:, None]
    weighted = np.hstack([features[active_indices] * sqrt_curvatures, sqrt_curvatures])
    return np.concatenate(
        [
            [losses.sum()],
            score_gradients @ features,
            [score_gradients.sum()],
            (weighted.T @ weighted).ravel(),
        ]
    )


def unpack_loss_sums(sums: np.ndarray, num_weights: int) -> Objective:
    """Unpack the flat array from :func:`compute_loss_sums` into the loss, gradient and Hessian."""
    return Objective(
        sums[0],
        sums[1 : num_weights + 1],
        sums[num_weights + 1 :].reshape(num_weights, num_weights),
    )


def add_l2_penalty(
    loss: Objective, weights: np.ndarray, c: float, intercept_too: bool
) -> Objective:
    """Return the regularised objective ``0.5 * |w|^2 + c * loss``."""
    mask = np.append(np.ones(len(weights) - 1), float(intercept_too))
    return Objective(
        0.5 * mask @ weights**2 + c * loss.value,
        mask * weights + c * loss.gradient,
        np.diag(mask) + c * loss.hessian,
    )


@storable
@dataclass(frozen=True)
class LinearModel(Model):
    """A fitted linear classifier with per-fit feature ``weights`` (intercept last) and final objective values.

    ``probability`` is the sigmoid of the score, and is calibrated only for logistic regression.
    """

    features: tuple[str, ...]
    weights: np.ndarray
    objectives: np.ndarray

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        input_exprs = [*(f"`{name}`" for name in self.features), "1"]
        score = F.expr(
            " + ".join(
                f"weight_{index} * {expr}" for index, expr in enumerate(input_exprs)
            )
        )
        return with_prediction(
            with_parameters(rows, weight=self.weights), keep, sigmoid(score)
        )

    def importances(self) -> dict[str, float]:
        return dict(zip(self.features, self.weights[0, :-1].tolist(), strict=True))


@storable
@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Logistic regression; a smaller ``c`` regularises more strongly."""

    c: float
    penalise_intercept: bool = False

    def fit(self, training: TrainingSet) -> LinearModel:
        return _fit_linear(training, logistic_loss, self.c, self.penalise_intercept)


@storable
@dataclass(frozen=True)
class LinearSvm(Learner):
    """A linear support vector machine with squared hinge loss, whose penalty includes the intercept."""

    c: float

    def fit(self, training: TrainingSet) -> LinearModel:
        return _fit_linear(training, squared_hinge_loss, self.c, intercept_too=True)


def _fit_linear(
    training: TrainingSet, loss_fn: Loss, c: float, intercept_too: bool
) -> LinearModel:
    def evaluate(trial_points: Points) -> dict[int, Objective]:
        losses = _total_loss(training.blocks(), loss_fn, trial_points)
        return {
            fit: add_l2_penalty(losses[fit], weights, c, intercept_too)
            for fit, weights in trial_points.items()
        }

    require_both_labels(training.label_counts())
    solutions = minimise(
        evaluate,
        {fit: np.zeros(len(training.features) + 1) for fit in range(training.fits)},
    )
    objectives = [objective.value for objective in evaluate(solutions).values()]
    return LinearModel(
        training.features, np.array(list(solutions.values())), np.array(objectives)
    )


def _total_loss(
    blocks: Blocks, loss_fn: Loss, trial_points: Points
) -> dict[int, Objective]:
    def aggregate_block(block: RowBlock) -> Iterator[tuple[int, np.ndarray]]:
        if block.fit in trial_points:
            yield block.fit, compute_loss_sums(
                block.features, block.labels, trial_points[block.fit], loss_fn
            )

    return {
        fit: unpack_loss_sums(sums, len(trial_points[fit]))
        for fit, sums in blocks.total(aggregate_block).items()
    }

"""An RBF-kernel support vector machine whose training cost is linear in the number of rows.

An exact SVM evaluates the kernel for all pairs of rows. Here the decision function is restricted to a few
hundred landmark rows (the Nyström method; Williams and Seeger, 2001) and fitted on all rows as a linear
problem. The hinge loss is smoothed over a band around its kink, so Newton's method can be used
(Chapelle, 2007). The band shrinks until the duality gap shows that the true hinge objective has converged.

When a few features dominate the distances, the landmark kernel matrix has low rank. The projected rows are then
cached, so the kernel is evaluated once instead of in each of dozens of passes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from parcelcast.functions.numbers import sigmoid
from parcelcast.functions.vectors import as_vector
from parcelcast.models.base import Learner, Model, TrainingSet, require_both_labels
from parcelcast.models.blocks import Blocks, RowBlock
from parcelcast.models.linear import (
    Loss,
    compute_loss_sums,
    add_l2_penalty,
    unpack_loss_sums,
)
from parcelcast.operators.calibration import fit_sigmoids
from parcelcast.operators.fits import FIT_COLUMN, with_computed_column, with_parameters
from parcelcast.operators.newton import Objective, Points, minimise
from parcelcast.schema import SEED
from parcelcast.sources.fitted import storable

# Half-width of the smoothing band per stage. The last bounds the duality gap even if all rows lie within it.
_SMOOTHING_BANDS = tuple(2 / 3**stage for stage in range(9))
_WARM_START_BANDS = _SMOOTHING_BANDS[3:]
_GAP_TOLERANCE = 2e-4
_ROW_BATCH_SIZE = 1024
_CACHED_COORDINATES = 64
_LANDMARK_OVERSAMPLING = 8
_MIN_EIGENVALUE = 1e-6
_MIN_CALIBRATION_SLOPE = 1e-6


def rbf_kernel(
    rows: np.ndarray, landmarks: np.ndarray, gamma: float, row_by_row: bool = False
) -> np.ndarray:
    """Compute ``exp(-gamma * squared distance)`` between each row and each landmark.

    ``row_by_row`` avoids the blocked matrix product, whose rounding depends on a row's position in the batch.
    """
    rows = rows - landmarks[0]
    landmarks = landmarks - landmarks[0]
    scaled_landmarks = 2 * gamma * landmarks
    exponent = (
        np.einsum("ix,jx->ij", rows, scaled_landmarks)
        if row_by_row
        else rows @ scaled_landmarks.T
    )
    exponent -= gamma * (rows**2).sum(axis=1, keepdims=True)
    exponent -= gamma * (landmarks**2).sum(axis=1)
    return np.exp(exponent, out=exponent)


def rounded_hinge_loss(
    band: float, agreement: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``max(0, 1 - agreement)``, quadratically smoothed within ``band`` of its kink, and two derivatives."""
    slack = 1 - agreement
    band_fraction = np.clip((slack + band) / (2 * band), 0, 1)
    return (
        band * band_fraction**2 + np.maximum(slack - band, 0),
        -band_fraction,
        (np.abs(slack) < band) / (2 * band),
    )


@storable
@dataclass(frozen=True)
class KernelModel(Model):
    """A fitted kernel SVM with per-fit kernel parameters, landmark weights (intercept last) and calibration line."""

    features: tuple[str, ...]
    gammas: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    lines: np.ndarray

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score the rows and add a ``margin`` column, whose sign determines the prediction."""
        scored_df = with_computed_column(
            rows, "margin", as_vector(self.features), self.margins
        )
        return with_parameters(scored_df, line=self.lines).select(
            *keep,
            "margin",
            sigmoid(expr("line_0 * margin + line_1")).alias("probability"),
            expr("int(margin > 0) AS prediction"),
        )

    def margins(self, fit: int, rows: np.ndarray) -> np.ndarray:
        """Evaluate the decision function for each row of a feature matrix."""
        margins = np.full(len(rows), self.weights[fit, -1])
        for batch in _iter_row_slices(len(rows)):
            kernel = rbf_kernel(
                rows[batch], self.landmarks[fit], self.gammas[fit], row_by_row=True
            )
            margins[batch] += np.einsum("ij,j->i", kernel, self.weights[fit, :-1])
        return margins


@storable
@dataclass(frozen=True)
class KernelSvm(Learner):
    """An RBF-kernel SVM with ``gamma = 1 / (number of features * variance of all training values)``.

    With ``calibration_folds``, probabilities use Platt scaling: an increasing sigmoid fitted to out-of-fold margins.
    Otherwise they are the plain sigmoid of the margin, which gives the same ranking but is not calibrated.
    """

    c: float
    calibration_folds: int = 0
    landmarks: int = 256
    seed: int = SEED

    def fit(self, training: TrainingSet) -> KernelModel:
        require_both_labels(training.label_counts())
        problem = _KernelProblem(self, training)
        solutions = problem.solve()
        model = problem.model(
            {key: point for key, point in solutions.items() if key.left_out < 0}
        )
        if not self.calibration_folds:
            return model
        fold_model = problem.model(
            {key: point for key, point in solutions.items() if key.left_out >= 0}
        )
        return replace(model, lines=self._calibration_lines(training, fold_model))

    def _calibration_lines(
        self, training: TrainingSet, fold_model: KernelModel
    ) -> np.ndarray:
        """Return each fit's slope and intercept. Uninformative margins give a nearly flat line at the prior."""
        fold = pmod(xxhash64("id"), lit(self.calibration_folds)).cast("int")
        held_out_df = training.rows.withColumns(
            {
                "owner": col(FIT_COLUMN),
                FIT_COLUMN: col(FIT_COLUMN) * self.calibration_folds + fold,
            }
        )
        sigmoids_df = fit_sigmoids(
            fold_model.score(held_out_df, ["owner", "id", "label"]), "owner"
        )
        lines = np.column_stack(
            [np.full(training.fits, _MIN_CALIBRATION_SLOPE), training.prior_log_odds()]
        )
        for row in sigmoids_df.filter(col("slope") > _MIN_CALIBRATION_SLOPE).collect():
            lines[row.owner] = row.slope, row.intercept
        return lines


class _SvmKey(NamedTuple):
    """Identifies one SVM, trained either on all rows of a fit or with one calibration fold held out."""

    fit: int
    left_out: int = -1


class _Kernel(NamedTuple):
    """A fit's kernel parameters and the ``basis`` that projects landmark kernel values to whitened coordinates."""

    landmarks: np.ndarray
    gamma: float
    basis: np.ndarray


# Computes each SVM's total loss at its trial point in a single pass over the data.
_LossEvaluator = Callable[[Loss, Points], dict[_SvmKey, Objective]]


class _KernelProblem:
    """The training problem in whitened coordinates, where the RKHS norm equals the L2 norm of the weights."""

    def __init__(self, settings: KernelSvm, training: TrainingSet) -> None:
        self._settings = settings
        self._features = training.features
        self._training = training
        self._gammas = _gammas(training)
        self._landmarks = _sample_landmarks(training, settings)
        self._bases = list(
            map(_compute_whitening_matrix, self._landmarks, self._gammas)
        )

    def solve(self) -> Points:
        """Return the optimum of every SVM, sorted by key."""
        dims_by_fit, solutions = {
            fit: basis.shape[1] - 1 for fit, basis in enumerate(self._bases)
        }, {}
        for fits in _group_fits_for_caching(dims_by_fit):
            whiten = partial(
                _with_whitened_coordinates, {fit: self._kernel_of(fit) for fit in fits}
            )
            whitened_blocks = self._training.blocks(fits).map(whiten)
            try:
                solutions |= self._solve_fits(
                    fits, partial(self._losses_by_coordinates, whitened_blocks)
                )
            finally:
                whitened_blocks.release()
        solutions |= self._solve_fits(
            [fit for fit in dims_by_fit if _SvmKey(fit) not in solutions],
            self._losses_by_kernels,
        )
        return dict(sorted(solutions.items()))

    def model(self, points: Points) -> KernelModel:
        """Build an uncalibrated model with one fit per SVM, in the order of ``points``."""
        fits = [key.fit for key in points]
        weights = np.array(list(self._weights(points).values()))
        identity_lines = np.tile([1.0, 0.0], (len(fits), 1))
        return KernelModel(
            self._features,
            self._gammas[fits],
            self._landmarks[fits],
            weights,
            identity_lines,
        )

    def _kernel_of(self, fit: int) -> _Kernel:
        return _Kernel(
            self._landmarks[fit], self._gammas[fit], self._bases[fit][:-1, :-1]
        )

    def _solve_fits(
        self, fits: Sequence[int], loss_evaluator: _LossEvaluator
    ) -> Points:
        solutions = self._narrow(
            loss_evaluator,
            {_SvmKey(fit): np.zeros(self._bases[fit].shape[1]) for fit in fits},
            _SMOOTHING_BANDS,
        )
        folds = range(self._settings.calibration_folds)
        warm_starts = {
            key._replace(left_out=fold): point
            for key, point in solutions.items()
            for fold in folds
        }
        return solutions | self._narrow(loss_evaluator, warm_starts, _WARM_START_BANDS)

    def _narrow(
        self,
        loss_evaluator: _LossEvaluator,
        initial_points: Points,
        bands: Iterable[float],
    ) -> Points:
        points, unconverged, latest_objectives = (
            dict(initial_points),
            list(initial_points),
            {},
        )

        def evaluate(band: float, trial_points: Points) -> dict[_SvmKey, Objective]:
            objectives = {
                key: add_l2_penalty(
                    loss, trial_points[key], self._settings.c, intercept_too=False
                )
                for key, loss in loss_evaluator(
                    partial(rounded_hinge_loss, band), trial_points
                ).items()
            }
            latest_objectives.update(objectives)
            return objectives

        for band in bands:
            tolerance = min(max(0.02 * band**2, _GAP_TOLERANCE / 20), 0.01)
            points |= minimise(
                partial(evaluate, band),
                {key: points[key] for key in unconverged},
                tolerance,
            )
            unconverged = [
                key
                for key in unconverged
                if tolerance + _smoothing_gap_bound(latest_objectives[key], band)
                > _GAP_TOLERANCE
            ]
        return points

    def _weights(self, points: Points) -> dict[_SvmKey, np.ndarray]:
        return {key: self._bases[key.fit] @ point for key, point in points.items()}

    def _losses_by_coordinates(
        self, whitened_blocks: Blocks, loss_fn: Loss, trial_points: Points
    ) -> dict[_SvmKey, Objective]:
        num_folds = max(self._settings.calibration_folds, 1)

        def aggregate_block(block: RowBlock) -> Iterator[tuple[_SvmKey, np.ndarray]]:
            fold_ids = block.keys.view(np.int64) % num_folds
            for key, point in trial_points.items():
                if key.fit == block.fit:
                    yield key, compute_loss_sums(
                        block.features,
                        block.labels,
                        point,
                        loss_fn,
                        fold_ids != key.left_out,
                    )

        totals = whitened_blocks.total(aggregate_block)
        return {
            key: unpack_loss_sums(sums, len(trial_points[key]))
            for key, sums in totals.items()
        }

    def _losses_by_kernels(
        self, loss_fn: Loss, trial_points: Points
    ) -> dict[_SvmKey, Objective]:
        weights = self._weights(trial_points)
        gammas = self._gammas
        landmarks = self._landmarks
        num_folds = max(self._settings.calibration_folds, 1)

        def aggregate_block(block: RowBlock) -> Iterable[tuple[_SvmKey, np.ndarray]]:
            sums = {key: 0 for key in weights if key.fit == block.fit}
            for batch in _iter_row_slices(len(block.labels) if sums else 0):
                kernel = rbf_kernel(
                    block.features[batch], landmarks[block.fit], gammas[block.fit]
                )
                fold_ids = block.keys[batch].view(np.int64) % num_folds
                for key in sums:
                    train_mask = fold_ids != key.left_out
                    sums[key] += compute_loss_sums(
                        kernel, block.labels[batch], weights[key], loss_fn, train_mask
                    )
            return sums.items()

        losses = {}
        for key, sums in self._training.blocks().total(aggregate_block).items():
            basis = self._bases[key.fit]
            value, gradient, hessian = unpack_loss_sums(sums, len(basis))
            losses[key] = Objective(
                value, basis.T @ gradient, basis.T @ hessian @ basis
            )
        return losses


def _group_fits_for_caching(dims_by_fit: Mapping[int, int]) -> list[list[int]]:
    """Group fits up to ``_CACHED_COORDINATES`` total dimensions, skipping any fit that exceeds the limit alone."""
    groups, remaining_capacity = [], 0
    for fit, num_dims in dims_by_fit.items():
        if num_dims <= _CACHED_COORDINATES:
            if not groups or num_dims > remaining_capacity:
                groups = [*groups, []]
                remaining_capacity = _CACHED_COORDINATES
            groups[-1].append(fit)
            remaining_capacity -= num_dims
    return groups


def _with_whitened_coordinates(
    kernels: Mapping[int, _Kernel], block: RowBlock
) -> RowBlock:
    """Return the block with its features replaced by whitened kernel coordinates."""
    landmarks, gamma, basis = kernels[block.fit]
    projections = [
        rbf_kernel(block.features[batch], landmarks, gamma) @ basis
        for batch in _iter_row_slices(len(block.labels))
    ]
    return block._replace(features=np.concatenate(projections))


def _smoothing_gap_bound(objective: Objective, band: float) -> float:
    """Return an upper bound on the relative gap between the smoothed and true hinge optima.

    Each row within the band adds at most ``c * band / 8``, and ``c / (2 * band)`` to the intercept's curvature.
    """
    return objective.hessian[-1, -1] * band**2 / 4 / objective.value


def _gammas(training: TrainingSet) -> np.ndarray:
    def compute_moments(block: RowBlock) -> Iterator[tuple[int, np.ndarray]]:
        yield block.fit, np.array(
            [block.features.size, block.features.sum(), (block.features**2).sum()]
        )

    totals = training.blocks().total(compute_moments)
    counts, sums, sums_of_squares = np.array(
        [totals[fit] for fit in range(training.fits)]
    ).T
    variances = sums_of_squares / counts - (sums / counts) ** 2
    return 1 / np.where(variances > 0, len(training.features) * variances, 1.0)


def _sample_landmarks(training: TrainingSet, settings: KernelSvm) -> np.ndarray:
    """Sample each fit's rows with the lowest id hashes. Small fits repeat rows, which leaves the span unchanged."""
    sample_key = shiftrightunsigned(xxhash64(lit(settings.seed), "id"), 11) / 2**53
    # Pre-filter to a small multiple of the sample size to avoid ranking every row.
    sample_fraction = (
        _LANDMARK_OVERSAMPLING
        * settings.landmarks
        / int(training.label_counts().sum(axis=1).min())
    )
    candidates_df = training.rows.select(
        FIT_COLUMN, sample_key.alias("lot"), as_vector(training.features)
    ).filter(col("lot") < sample_fraction)
    ranked_df = candidates_df.withColumn(
        "place", row_number().over(Window.partitionBy(FIT_COLUMN).orderBy("lot"))
    )
    samples_by_fit = [[] for _ in range(training.fits)]
    for fit, _, vector, _ in sorted(
        ranked_df.filter(col("place") <= settings.landmarks).collect()
    ):
        samples_by_fit[fit].append(vector)
    return np.array(
        [
            np.resize(vectors, (settings.landmarks, len(training.features)))
            for vectors in samples_by_fit
        ]
    )


def _compute_whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix that maps whitened weights and intercept to landmark weights and intercept."""
    eigenvalues, eigenvectors = np.linalg.eigh(rbf_kernel(landmarks, landmarks, gamma))
    component_mask = eigenvalues > _MIN_EIGENVALUE
    basis = np.pad(
        eigenvectors[:, component_mask] / np.sqrt(eigenvalues[component_mask]), (0, 1)
    )
    basis[-1, -1] = 1
    return basis


def _iter_row_slices(rows: int) -> Iterator[slice]:
    """Yield row slices small enough for their kernel values to fit in the CPU cache."""
    return (
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, rows, _ROW_BATCH_SIZE)
    )

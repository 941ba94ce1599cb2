"""Training set and base interfaces shared by all classifiers."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelcast.functions.outcomes import predict_class
from parcelcast.functions.vectors import as_vector
from parcelcast.models.blocks import Blocks, RowBlock, SharedBlock
from parcelcast.operators.fits import (
    FIT_MASK_COLUMN,
    MAX_FITS,
    explode_fit_mask,
    decode_fit_mask,
    with_fit_mask,
)
from parcelcast.operators.moments import Moments, column_moments
from parcelcast.operators.scaling import Standardizer
from parcelcast.schema import FEATURES

# Lower bound on label counts, so the log odds stay finite when a fit is missing a label.
_MIN_ROW_COUNT = 1e-9


class TrainingSet:
    """Training data for one or more fits, with ``id``, finite ``features`` and a ``label`` of 0 or 1.

    Each row has a ``fit`` or ``fit_mask`` column and is cached once, regardless of how many fits use it. With a
    ``scaler``, features are standardised per fit. Learners trained on the same set share its cache. Use it
    as a context manager to release the cache.
    """

    def __init__(
        self,
        rows: DataFrame,
        fits: int = 1,
        features: Sequence[str] = FEATURES,
        scaler: Standardizer | None = None,
    ) -> None:
        if not 1 <= fits <= MAX_FITS:
            raise ValueError(f"a training set serves from 1 to {MAX_FITS} fits")
        self.shared_rows = with_fit_mask(rows).select(
            FIT_MASK_COLUMN, "id", *features, "label"
        )
        self.fits = fits
        self.features = tuple(features)
        self.scaler = scaler
        self._lock = threading.RLock()
        self._tallies: list[tuple[int, int, int]] | None = None
        self._blocks: Blocks | None = None
        self._summary_lock = threading.RLock()
        self._summaries: dict[tuple, Any] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._blocks is not None:
            self._blocks.release()

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.shared_rows.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The rows exploded to one copy per ``fit``, for learners that cannot use shared rows."""
        exploded_df = explode_fit_mask(self.shared_rows, self.fits)
        return self.scaler.transform(exploded_df) if self.scaler else exploded_df

    def standardized(self) -> "TrainingSet":
        """Return a copy of this set with a ``scaler`` fitted separately on each fit's rows."""
        df = self.rows if self.scaler else self.shared_rows
        return TrainingSet(
            df, self.fits, self.features, Standardizer.fit(df, self.features, self.fits)
        )

    def scaled(self, fit: int, values: np.ndarray) -> np.ndarray:
        """Apply the given fit's scaling, if any, to stored feature values."""
        return self.scaler.z_scores(fit, values) if self.scaler else values

    def label_counts(self) -> np.ndarray:
        """Return row counts by fit and label."""
        counts = np.zeros((self.fits, 2), np.int64)
        for mask, label, count in self._tally():
            counts[decode_fit_mask(mask), label] += count
        return counts

    def label_moments(self) -> Moments:
        """Return counts, means and variances by fit, label and feature."""
        counts, means, variances = column_moments(
            self.shared_rows, self.features, self.fits, label=2
        )
        if self.scaler:
            variances = variances * self.scaler.factors[:, None] ** 2
        return Moments(
            counts,
            np.array(
                [self.scaled(*fit_and_means) for fit_and_means in enumerate(means)]
            ),
            variances,
        )

    def prior_log_odds(self) -> np.ndarray:
        """Return the log odds of label 1 for each fit."""
        delayed, on_time = np.maximum(self.label_counts(), _MIN_ROW_COUNT).T
        return np.log(on_time / delayed)

    def shared_blocks(self) -> Blocks:
        """Return the rows as unscaled :class:`SharedBlock` values, caching them on first use."""
        with self._lock:
            if self._blocks is None:
                vectors_df = self.shared_rows.select(
                    FIT_MASK_COLUMN,
                    "id",
                    as_vector(self.features).alias("vector"),
                    "label",
                )
                self._blocks = Blocks.pack(
                    vectors_df, sum(count for *_, count in self._tally())
                )
            return self._blocks

    def blocks(self, fits: Sequence[int] = range(MAX_FITS)) -> Blocks:
        """Return :class:`RowBlock` values for each of ``fits``, derived from the shared cache on every pass."""
        return self.shared_blocks().viewed(
            partial(_iter_blocks_by_fit, self.scaler, fits)
        )

    def summary(self, compute_fn: Callable[..., Any], *args: Hashable) -> Any:
        """Return ``compute_fn(self, *args)``, memoised across all learners that use this set."""
        with self._summary_lock:
            if (compute_fn, args) not in self._summaries:
                self._summaries[compute_fn, args] = compute_fn(self, *args)
            return self._summaries[compute_fn, args]

    def _tally(self) -> list[tuple[int, int, int]]:
        with self._lock:
            if self._tallies is None:
                self._tallies = (
                    self.shared_rows.groupBy(FIT_MASK_COLUMN, "label").count().collect()
                )
            return self._tallies


class Model(ABC):
    """A fitted classifier, with parameters for each fit of its training set."""

    features: tuple[str, ...]

    @abstractmethod
    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``probability``, ``prediction`` and the ``keep`` columns, which must uniquely identify a row.

        A model with multiple fits scores each row with the parameters selected by its ``fit`` column.
        """

    def importances(self) -> dict[str, float] | None:
        """Return the first fit's feature importances (signed coefficients or normalised split gain), if supported."""
        return None


class Learner(ABC):
    """A classification algorithm and its hyperparameters."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model:
        """Train all fits in the training set, sharing passes over the data between them."""


def require_both_labels(label_counts: np.ndarray) -> None:
    """Raise ``ValueError`` if any count is 0."""
    if not label_counts.all():
        raise ValueError("training needs both delayed and on-time rows")


def with_prediction(
    rows: DataFrame, keep: Sequence[str], probability: Column
) -> DataFrame:
    """Return the ``keep`` columns, the ``probability`` of label 1 and the most likely class as ``prediction``."""
    scored_df = rows.select(*keep, probability.alias("probability"))
    return scored_df.withColumn("prediction", predict_class(col("probability")))


def _iter_blocks_by_fit(
    scaler: Standardizer | None, fits: Sequence[int], block: SharedBlock
) -> Iterator[RowBlock]:
    for fit in (fit for fit in block.fits() if fit in fits):
        indices = block.rows_of(fit)
        values = block.features.take(indices, axis=0)
        yield RowBlock(
            fit,
            block.keys[indices],
            scaler.z_scores(fit, values) if scaler else values,
            block.labels[indices],
        )

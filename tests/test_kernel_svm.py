"""Tests that a low-rank kernel is evaluated once per row and yields the same SVM as the full kernel."""

import numpy as np

from parcelcast.models import kernel_svm
from parcelcast.models.base import TrainingSet
from parcelcast.models.kernel_svm import KernelSvm
from parcelcast.operators.fits import assign_cv_fit_masks
from tests.toy_data import FEATURES, toy_rows

ROWS = toy_rows(600).assign(fold=lambda pdf: (pdf.id % 2).astype(np.int32))


def test_cached_coordinates_yield_same_model_as_full_kernel(spark, monkeypatch):
    learner = KernelSvm(c=0.5, calibration_folds=2)
    features = ROWS[FEATURES].to_numpy(float)
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    with TrainingSet(
        assign_cv_fit_masks(spark.createDataFrame(ROWS), 2), 2, FEATURES
    ) as training:
        with monkeypatch.context() as patch:
            patch.setattr(kernel_svm._KernelProblem, "_losses_by_kernels", None)
            cached_model = learner.fit(training)
        monkeypatch.setattr(kernel_svm, "_CACHED_COORDINATES", 0)
        full_model = learner.fit(training)
    for fit in range(2):
        np.testing.assert_allclose(
            cached_model.margins(fit, features),
            full_model.margins(fit, features),
            atol=1e-7,
        )
    np.testing.assert_allclose(cached_model.lines, full_model.lines, rtol=1e-6)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count


def test_fits_are_grouped_to_bound_coordinate_cache_size():
    dims_by_fit = dict.fromkeys(range(10), 15) | {3: 256}
    assert kernel_svm._group_fits_for_caching(dims_by_fit) == [
        [0, 1, 2, 4],
        [5, 6, 7, 8],
        [9],
    ]

"""Tests for saving and reloading fitted text classifiers."""

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.llm.language_id import LanguageTrainer
from parcelcast.llm.quality_classifier import QualityTrainer
from parcelcast.llm.toxicity import ToxicityModel, hashed_terms
from parcelcast.sources.fitted import load_fitted, save_fitted
from tests.llm.corpora import junk, prose

TEXTS = pa.array([prose(1), junk(1, lang="bb")])


def toxicity_model():
    parameters = {"bias": np.zeros(1), "weights": np.ones(3), "vectors": np.eye(3, 2)}
    return ToxicityModel(hashed_terms(TEXTS).flatten().to_numpy()[:3], parameters)


@pytest.mark.parametrize(
    "fit",
    [
        toxicity_model,
        lambda: QualityTrainer(steps=3).fit_texts(TEXTS, [1, 0]),
        lambda: LanguageTrainer(steps=3).fit_texts(TEXTS, ["aa", "bb"]),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_reloaded_model_returns_same_probabilities(spark, tmp_path, fit):
    model = fit()
    save_fitted(spark, model, str(tmp_path))
    reloaded = load_fitted(spark, type(model), str(tmp_path))
    np.testing.assert_array_equal(
        reloaded.probabilities(TEXTS), model.probabilities(TEXTS)
    )

"""Tests for leaderboards and the resumable study. Ensembles use few trees because only orchestration is under test."""

import numpy as np
import pandas as pd
import pytest

from parcelcast import cli
from parcelcast.models import catalogue
from parcelcast.models.base import Learner
from parcelcast.operators.splitting import with_ordered_folds, with_train_test_split
from parcelcast.sources.publish import published_versions, read_published


class SpyLearner(Learner):
    """Naive Bayes learner that records its training rows."""

    def fit(self, training):
        self.rows = training.rows.toPandas()
        return catalogue.BASE_LEARNERS["naive_bayes"].fit(training)


def test_cli_runs_job_and_publishes_result(spark, small_dir, tmp_path, capsys):
    cli.main(["duplicate_row_count", small_dir, "--output-dir", str(tmp_path)])
    assert "duplicate_rows" in capsys.readouterr().out
    assert read_published(spark, f"{tmp_path}/duplicate_row_count").count() == 1


@pytest.mark.parametrize(
    "arguments",
    [["roc_auc", "in", "--every", "1 minute"], ["score_with_trained_model", "in"]],
)
def test_cli_rejects_invalid_options_for_job(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)

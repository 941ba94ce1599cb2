"""Tests for drift, reliability and threshold selection against hand-computed results."""

import pytest

from parcelcast.plans.evaluation import promise_thresholds, reliability_table
from parcelcast.plans.profiling import measure_drift
from tests.support import add_rows, make_request, make_shipment


def make_score_rows(model, *outcomes):
    return [
        {"shipment_id": 0, "model": model, "label": label, "probability": prob}
        for label, prob in outcomes
    ]


def test_drift_is_ks_statistic_between_deduplicated_requests_and_labelled_history(
    spark, tmp_path
):
    history = [
        make_shipment(n, cost=cost, rating=None)
        for n, cost in enumerate([100, 110, 120, 130])
    ]
    requests = [
        make_request(n, cost=cost)
        for n, cost in enumerate([90, 125, 130, 140, 150, None])
    ]
    unlabelled = make_shipment(9, None, cost=999)
    data_dir = add_rows(
        tmp_path,
        shipments=[*history, history[0], unlabelled],
        scoring_requests=requests * 2,
    )
    drift_by_column = {
        name: metrics for name, *metrics in measure_drift(spark, data_dir).collect()
    }
    assert drift_by_column["cost"] == [4, 5, pytest.approx(3 / 4 - 1 / 5), 3]
    assert drift_by_column["discount"] == [4, 6, 0, 0]
    assert drift_by_column["rating"] == [0, 6, None, 6]


def test_lowest_threshold_is_found_when_precision_is_non_monotonic(spark, tmp_path):
    scores = make_score_rows(
        "dipping",
        (1, 0.9),
        (0, 0.8),
        (1, 0.7),
        (1, 0.6),
        (1, 0.6),
        (0, 0.4),
        (1, 0.4),
        (None, 0.5),
    )
    data_dir = add_rows(
        tmp_path, model_scores=scores + make_score_rows("guessing", (1, 0.5), (0, 0.5))
    )
    assert sorted(promise_thresholds(spark, data_dir).collect()) == [
        ("dipping", 80, 0.6, 4, 1, 0.8, 0.8),
        *(("dipping", percentage, 0.9, 1, 0, 1.0, 0.2) for percentage in (90, 95, 99)),
    ]


def test_reliability_bins_are_left_closed_and_last_bin_includes_one(spark, tmp_path):
    scores = make_score_rows(
        "m", (0, 0.0), (1, 0.5), (0, 0.5), (0, 0.9), (1, 1.0), (1, 1.5), (None, 0.3)
    )
    actual = sorted(
        reliability_table(spark, add_rows(tmp_path, model_scores=scores)).collect()
    )
    expected = [
        ("m", 0, 1, 0, 0, 0),
        ("m", 5, 2, 0.5, 0.5, 0.25),
        ("m", 9, 2, 0.95, 0.5, 0.405),
    ]
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("job", [measure_drift, promise_thresholds, reliability_table])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert (
        job(
            spark,
            add_rows(tmp_path, shipments=[], scoring_requests=[], model_scores=[]),
        ).collect()
        == []
    )

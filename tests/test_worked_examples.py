"""Tests that check job output on small tables against hand-calculated results."""

import pytest

from parcelcast.plans import evaluation, profiling
from parcelcast.schema import MEASURES
from tests.awkward import saved_artifacts
from tests.support import HEADER, add_rows, make_request, make_shipment

# Expected (tp, fp, accuracy, precision, recall, F1) on 1,050 on-time and 710 delayed shipments.
KNOWN_METRICS = {
    "boosting_depthwise": (1000, 8, 0.967, 0.9921, 0.9524, 0.9718),
    "boosting_leafwise": (878, 25, 0.8881, 0.9723, 0.8362, 0.8991),
    "boosting_symmetric": (849, 17, 0.8761, 0.9804, 0.8086, 0.8862),
    "random_forest": (614, 1, 0.7517, 0.9984, 0.5848, 0.7375),
    "knn": (775, 182, 0.7403, 0.8098, 0.7381, 0.7723),
    "decision_tree": (603, 81, 0.7, 0.8816, 0.5743, 0.6955),
    "logistic_regression": (699, 251, 0.658, 0.7358, 0.6657, 0.699),
    "naive_bayes": (582, 115, 0.6687, 0.835, 0.5543, 0.6663),
    "svm": (831, 480, 0.6028, 0.6339, 0.7914, 0.7039),
}


def score(label, probability, shipment_id=0, fold=0, model="m"):
    return {
        "shipment_id": shipment_id,
        "model": model,
        "fold": fold,
        "label": label,
        "probability": probability,
    }


def make_node(
    node_no, feature="leaf", split_at=0.0, yes_node=-1, no_node=-1, value=0.0, gain=0.0
):
    structure = {
        "node_key": f"0-{node_no}",
        "tree_no": 0,
        "node_no": node_no,
        "yes_node": yes_node,
        "no_node": no_node,
    }
    return {
        **structure,
        "feature": feature,
        "split_at": split_at,
        "leaf_value": value,
        "gain": gain,
    }


def make_export_lines(file_name, *records):
    return [
        {"file_name": file_name, "line_no": i, "line_text": text}
        for i, text in enumerate([HEADER, *records], 1)
    ]


def assert_rows(df, expected):
    assert [tuple(row) for row in sorted(df.collect())] == [
        pytest.approx(row) for row in expected
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    record = "{},A,Flight,4,3,{},3,low,M,10,3000,{}".format
    # The tree predicts log odds of -1 if discount < 20, else 0 if weight_g < 4000, else 2.
    tree = [
        make_node(0, "discount", 20, 1, 2, gain=6),
        make_node(1, value=-1),
        make_node(2, "weight_g", 4000, 3, 4, gain=2),
    ]
    features = ["discount", "weight_g", "cost"]
    return add_rows(
        tmp_path_factory.mktemp("by_hand"),
        shipments=[
            make_shipment(1, 1, cost=100),
            *[make_shipment(2, 0, cost=110)] * 2,
            make_shipment(3, 1, cost=120, shipment_mode="Road"),
            make_shipment(4, None, cost=130, shipment_mode=None),
            make_shipment(5, 1, cost=161),
        ],
        model_scores=[
            *(score(1, 0.9, 1), score(1, 0.7, 1), score(0, 0.7, 2), score(0, 0.2, 2)),
            *(
                score(1, 0.5, 3, fold=1),
                score(1, 0.6, 99, fold=None),
                score(None, 0.9),
                score(1, 1.5),
            ),
        ],
        # The last four records are intentionally malformed.
        shipment_file_lines=[
            *make_export_lines(
                "a.csv", record(1, 100, 1), record(2, 110, 0), record(6, 1, 1), ""
            ),
            *make_export_lines(
                "b.csv",
                record(2, 111, ""),
                "1,2",
                record("x", 1, 1),
                record("", 1, 1),
                record(3, 1, 2),
            ),
        ],
        scoring_requests=[
            *[make_request(1, shipment_id=1)] * 2,
            *(
                make_request(2, shipment_id=2),
                make_request(3, shipment_id=2, discount=20),
                make_request(4, discount=None),
            ),
            *(
                make_request(req_id, shipment_id=ship_id, discount=30, weight_g=4000)
                for req_id, ship_id in [(5, 3), (6, 4)]
            ),
        ],
        saved_encoders=saved_artifacts()["saved_encoders"],
        saved_scaler=[
            {"column_name": name, "center": 0.0, "spread": 1.0} for name in MEASURES
        ],
        saved_model_inputs=[
            {"feature": name, "input_no": i} for i, name in enumerate(features)
        ],
        saved_model_nodes=[*tree, make_node(3, value=0), make_node(4, value=2)],
    )


def test_binary_metrics_match_known_values(spark, tmp_path):
    scores = []
    for model, (tp, fp, *_) in KNOWN_METRICS.items():
        confusion_matrix = {
            (1, 0.9): tp,
            (0, 0.9): fp,
            (1, 0.5): 1050 - tp,
            (0, 0.1): 710 - fp,
        }
        scores += [
            score(*cell, model=model)
            for cell, count in confusion_matrix.items()
            for _ in range(count)
        ]
    actual = (
        evaluation.binary_metrics(spark, add_rows(tmp_path, model_scores=scores))
        .drop("fn", "tn")
        .collect()
    )
    expected = {
        model: pytest.approx(metrics, abs=5.1e-5)
        for model, metrics in KNOWN_METRICS.items()
    }
    assert {row[0]: row[1:] for row in actual} == expected


def test_classification_report(spark, data_dir):
    assert_rows(
        evaluation.classification_report(spark, data_dir).drop("model"),
        [
            ("0", 1 / 2, 1 / 2, 1 / 2, 2),
            ("1", 3 / 4, 3 / 4, 3 / 4, 4),
            ("accuracy", 2 / 3, 2 / 3, 2 / 3, 6),
            ("macro_avg", 5 / 8, 5 / 8, 5 / 8, 6),
            ("weighted_avg", 2 / 3, 2 / 3, 2 / 3, 6),
        ],
    )


def test_probability_threshold_is_inclusive(spark, data_dir):
    assert_rows(
        evaluation.threshold_comparison(spark, data_dir).drop("model"),
        [
            (50, 4, 1, 0, 1, 5 / 6, 4 / 5, 1, 8 / 9),
            (60, 3, 1, 1, 1, 4 / 6, 3 / 4, 3 / 4, 3 / 4),
            (70, 2, 1, 2, 1, 3 / 6, 2 / 3, 2 / 4, 4 / 7),
            (80, 1, 0, 3, 2, 3 / 6, 1, 1 / 4, 2 / 5),
        ],
    )


def test_segment_metrics_deduplicate_shipments(spark, data_dir):
    by_mode_df = evaluation.segment_metrics(spark, data_dir).filter(
        "column_name = 'shipment_mode'"
    )
    assert_rows(
        by_mode_df.drop("model", "column_name"),
        [("Flight", 4, 3 / 4, 3.5 / 4), ("Road", 1, 0, None)],
    )


def test_leaderboard_weights_folds_equally(spark, data_dir):
    assert_rows(
        evaluation.fold_accuracy_leaderboard(spark, data_dir),
        [("m", 2, 3 / 8, 3 / 8, 1)],
    )


def test_iqr_outliers_flags_value_just_above_upper_fence(spark, data_dir):
    """Cost has Q1 = 110 and Q3 = 130, so the upper fence (Q3 + 1.5 * IQR) is 160."""
    assert [row[:3] for row in profiling.iqr_outliers(spark, data_dir).collect()] == [
        (5, "cost", 161)
    ]

"""Tests for exactly sized, deterministic splits and folds, and for SMOTE interpolation between nearest neighbours."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from parcelcast.operators.splitting import allocate_holdout_counts
from parcelcast.plans import sampling
from parcelcast.runtime import run_concurrently
from parcelcast.schema import FEATURES
from parcelcast.sources.publish import current_version, read_published
from parcelcast.sql_definitions import sql_definition
from tests.support import (
    add_rows,
    assert_same_rows,
    physical_plan,
    run_sql,
    make_shipment,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def reordered_dir(small_dir, tmp_path_factory):
    """Write the `small_dir` shipments to multiple files, in reverse order and with extra duplicates."""
    rows = read_stored_rows(small_dir, "shipments")[::-1]
    data_dir = tmp_path_factory.mktemp("reordered")
    add_rows(data_dir, shipments=rows[:900])
    return add_rows(data_dir, shipments=rows[500:])


@pytest.mark.parametrize(
    ("sizes", "quota"),
    [
        ({0: 40, 1: 60}, {0: 8, 1: 12}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 4, 1: 7}, {0: 1, 1: 2}),
        ({1: 1}, {1: 1}),
        ({1: 0}, {1: 0}),
        ({}, {}),
    ],
)
def test_holdout_counts_are_allocated_by_largest_remainder(sizes, quota):
    assert allocate_holdout_counts(sizes) == quota


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_splits_share_test_set_and_match_reported_sizes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    two_way_df = sampling.stratified_split(spark, data_dir)
    three_way_df = sampling.validation_split(spark, data_dir)
    assert_same_rows(
        two_way_df.where("split = 'test'"), three_way_df.where("split = 'test'")
    )
    assert "Exchange" not in physical_plan(three_way_df)
    report_df = sampling.split_class_balance(spark, data_dir).where(
        "subset IN ('train', 'validation', 'test')"
    )
    assert sorted(three_way_df.groupBy("split", "label").count().collect()) == sorted(
        report_df.drop("share").collect()
    )


def test_shuffled_folds_are_balanced_and_uncorrelated_with_id_and_split(
    spark, medium_dir
):
    folds_pdf = sampling.shuffled_folds(spark, medium_dir).toPandas()
    sizes = pd.crosstab(folds_pdf.fold, folds_pdf.label)
    assert (
        list(sizes.index) == list(range(10)) and (sizes.max() - sizes.min() <= 1).all()
    )
    joined_pdf = folds_pdf.merge(
        sampling.stratified_split(spark, medium_dir).toPandas()
    )
    correlations = (
        joined_pdf.assign(test=joined_pdf.split == "test")[["id", "fold", "test"]]
        .corr()
        .to_numpy()
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.03


@pytest.mark.parametrize(
    "job",
    [sampling.validation_split, sampling.shuffled_folds, sampling.smote_oversample],
)
def test_sampling_is_invariant_to_row_order_and_duplicates(
    spark, small_dir, reordered_dir, job
):
    assert_same_rows(
        *run_concurrently(
            spark, lambda: job(spark, reordered_dir), lambda: job(spark, small_dir)
        )
    )


def test_fewer_rows_than_folds(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        shipments=[
            make_shipment(7),
            make_shipment(-(2**63)),
            make_shipment(2**63 - 1),
            make_shipment(3, 0),
        ],
    )
    folds_df = sampling.ordered_folds(spark, data_dir).orderBy("label", "id")
    assert [row.fold for row in folds_df.collect()] == [0, 0, 1, 3]


def test_export_round_trips_exactly_and_is_replaced_on_rerun(
    spark, small_dir, awkward_dir, tmp_path
):
    sampling.export_train_test_sets(spark, small_dir, str(tmp_path))
    exported_df = sampling.export_train_test_sets(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        exported_df.drop("split"),
        run_sql(sql_definition("prepare_training_features"), awkward_dir),
    )
    assert_same_rows(
        exported_df.select("id", "label", "split"),
        sampling.stratified_split(spark, awkward_dir),
    )
    csv_files = list(Path(current_version(spark, f"{tmp_path}/export")).glob("*/*.csv"))
    assert {file.parent.name for file in csv_files} == {"split=train", "split=test"}
    assert {file.read_text().splitlines()[0] for file in csv_files} == {
        ",".join(["id", *FEATURES, "label"])
    }


def test_smote_balances_classes_by_interpolating_between_nearest_neighbours(
    spark, awkward_dir, tmp_path
):
    synthetic = sampling.smote_oversample(spark, awkward_dir, str(tmp_path)).toPandas()
    original = (
        run_sql(sql_definition("prepare_training_features"), awkward_dir)
        .to_pandas()
        .set_index("id")
    )
    neighbours = run_sql(sql_definition("minority_neighbours"), awkward_dir).to_pandas()
    num_delayed, num_on_time = np.bincount(original.label)

    assert sorted(synthetic.synthetic_no) == list(
        range(1, num_on_time - num_delayed + 1)
    ) and set(synthetic.label) == {0}
    assert len(synthetic.rename(columns={"base_id": "id"}).merge(neighbours)) == len(
        synthetic
    )
    assert synthetic.gap.between(
        0, 1, inclusive="left"
    ).all() and synthetic.gap.mean() == pytest.approx(0.5, abs=0.1)
    base, target = (
        original.loc[synthetic[id_col], list(FEATURES)].to_numpy()
        for id_col in ("base_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        synthetic[list(FEATURES)],
        base + synthetic[["gap"]].to_numpy() * (target - base),
    )
    counts_df = read_published(spark, f"{tmp_path}/class_counts")
    assert sorted(counts_df.collect()) == [
        (0, num_delayed, num_on_time),
        (1, num_on_time, num_on_time),
    ]


@pytest.mark.parametrize("labels", [[], [1, 1], [1, 1, 1, 0]])
def test_smote_is_empty_with_fewer_than_two_minority_rows(spark, tmp_path, labels):
    data_dir = add_rows(
        tmp_path,
        shipments=[make_shipment(id, label) for id, label in enumerate(labels)],
    )
    assert sampling.smote_oversample(spark, data_dir).isEmpty()
    assert sampling.minority_neighbours(spark, data_dir).isEmpty()

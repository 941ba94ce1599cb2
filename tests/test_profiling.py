"""Tests for approximation error bounds and for profiling empty, constant and extreme-valued columns."""

import numpy as np
import pandas as pd
import pytest
from parcelcast.plans import profiling
from tests.support import (
    add_rows,
    physical_plan,
    make_request,
    make_shipment,
    read_stored_rows,
)


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    requests_pdf = pd.read_parquet(f"{medium_dir}/scoring_requests.parquet")
    estimates = profiling.approx_distinct_counts(spark, medium_dir).collect()
    assert [row.column_name for row in estimates] == list(requests_pdf)
    for name, non_null_count, estimate in estimates:
        assert non_null_count == requests_pdf[name].count()
        assert estimate == pytest.approx(requests_pdf[name].nunique(), rel=0.05, abs=2)


def test_approx_distinct_counts_include_empty_strings_but_not_nulls(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        scoring_requests=[make_request(1, gender=""), make_request(2, gender=None)],
    )
    estimates = {
        name: counts
        for name, *counts in profiling.approx_distinct_counts(spark, data_dir).collect()
    }
    assert (estimates["gender"], estimates["submitted_at"]) == ([1, 1], [0, 0])


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    shipments_pdf = pd.DataFrame(
        read_stored_rows(medium_dir, "shipments")
    ).drop_duplicates()
    derived_features = {
        "cost_to_weight": shipments_pdf.cost / shipments_pdf.weight_g,
        "cost_x_weight": shipments_pdf.cost * shipments_pdf.weight_g,
        "discount_ratio": shipments_pdf.discount / shipments_pdf.cost,
        "calls_to_purchases": shipments_pdf.care_calls
        / (shipments_pdf.prior_purchases + 1),
    }
    estimates = profiling.approx_feature_quartiles(spark, medium_dir).collect()
    assert len(estimates) == 12
    for name, pct, row_count, estimate in estimates:
        values = derived_features[name][np.isfinite(derived_features[name])]
        target_rank = row_count * pct / 100
        tolerance = row_count / 1000 + 1
        assert row_count == len(values) and (values == estimate).any()
        assert (
            (values < estimate).sum() + 1 - tolerance
            <= target_rank
            <= (values <= estimate).sum() + tolerance
        )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (profiling.shipment_profile_report, 12),
        (profiling.duplicate_row_count, 1),
        (profiling.value_shares, 0),
        (profiling.measure_correlations, 49),
        (profiling.measure_histograms, 0),
        (profiling.box_stats, 0),
        (profiling.pair_density, 0),
        (profiling.class_density, 0),
        (profiling.derived_feature_summary, 3),
        (profiling.ratio_histograms, 0),
    ],
)
def test_empty_history_produces_only_zeros_and_nulls(spark, tmp_path, job, rows):
    result = job(spark, add_rows(tmp_path, shipments=[])).collect()
    assert len(result) == rows
    assert not any(
        value for row in result for value in row if not isinstance(value, str)
    )


def test_handles_constant_and_all_null_measures(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, shipments=[make_shipment(id, rating=None) for id in range(4)]
    )
    bins = {
        row.column_name: row[1:]
        for row in profiling.measure_histograms(spark, data_dir).collect()
    }
    assert bins["cost"] == (0, 1, 199.5, 200.5, 4) and "rating" not in bins
    assert {row[2:] for row in profiling.pair_density(spark, data_dir).collect()} == {
        (0, 0, 1, 4)
    }
    assert profiling.class_density(spark, data_dir).isEmpty()
    assert {
        row.bin_no
        for row in profiling.ratio_histograms(spark, data_dir).collect()
        if row.row_count
    } == {15}


def test_pair_density_deduplicates_with_a_single_shuffle(spark, small_dir):
    assert (
        physical_plan(profiling.pair_density(spark, small_dir)).count("Exchange") == 1
    )

"""Tests for encoding, scaling and feature preparation."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, dense_rank

from parcelcast.operators.encoding import (
    MAX_INLINE_VALUES,
    CategoryCodes,
    one_hot_slots,
)
from parcelcast.operators.preparation import Preparation, require_finite_numbers
from parcelcast.operators.scaling import Standardizer
from parcelcast.plans import features
from parcelcast.runtime import create_small_df
from parcelcast.schema import DERIVED
from parcelcast.sources.fitted import load_fitted
from parcelcast.sources.tables import labelled_shipments
from tests.support import (
    FORM_DEFAULTS,
    add_rows,
    assert_same_rows,
    make_request,
    make_shipment,
)


def test_undefined_ratios_are_imputed_with_median_or_zero(spark, tmp_path):
    input_columns = ("cost", "weight_g", "discount", "care_calls", "prior_purchases")
    cases = {
        (100, 1000, 10, 4, 3): (0.1, 100_000, 0.1, 1.0, 1.1),
        (300, 1000, 0, 6, 2): (0.3, 300_000, 0.0, 2.0, 0.3),
        (200, 0, 5, 3, -1): (0.2, 0, 0.025, 1.0, 1.2),
        (None, 500, 5, 2, 3): (0.2, 0, 0.0, 0.5, 1.2),
    }
    rows = [
        make_shipment(id, **dict(zip(input_columns, values, strict=True)))
        for id, values in enumerate(cases)
    ]
    prepared = features.prepare_training_features(
        spark, add_rows(tmp_path, shipments=rows)
    )
    for actual, expected in zip(
        prepared.orderBy("id").select(*DERIVED).collect(), cases.values(), strict=True
    ):
        assert tuple(actual) == pytest.approx(expected)


def test_single_request_features_match_equivalent_training_row(spark, tmp_path):
    attributes = {
        "warehouse_block": "F",
        "shipment_mode": "Ship",
        "importance": "medium",
    }
    data_dir = add_rows(
        tmp_path,
        shipments=[
            make_shipment(1, **attributes),
            make_shipment(2, gender="F", importance="high"),
            make_shipment(3, importance="Z"),
        ],
        scoring_requests=[
            make_request(1, **attributes),
            make_request(2, importance="low"),
        ],
    )
    training_row = (
        features.prepare_training_features(spark, data_dir)
        .filter("id = 1")
        .drop("label")
        .first()
    )
    assert features.fitted_request_features(spark, data_dir).collect() == [training_row]
    assert (
        training_row.block_f,
        training_row.mode_ship,
        training_row.importance_code,
    ) == (1, 1, 2)


def test_saved_preparation_reproduces_training_features(spark, awkward_dir, tmp_path):
    prepared = features.prepare_training_features(spark, awkward_dir, str(tmp_path))
    loaded = load_fitted(spark, Preparation, f"{tmp_path}/preparation")
    transformed_df = loaded.transform(
        labelled_shipments(spark, awkward_dir, *FORM_DEFAULTS)
    )
    assert_same_rows(transformed_df.select(prepared.columns), prepared)


def test_dictionary_above_inline_limit_gives_same_codes(spark):
    note_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE concat(chr(200 + id % 9), id) END AS note"
    df = spark.range(4 * MAX_INLINE_VALUES).selectExpr("id", note_expr)
    codes = CategoryCodes.fit(df, ["note"])
    rank = dense_rank().over(Window.orderBy(asc_nulls_last("note")))
    assert_same_rows(codes.transform(df), df.withColumn("note_code", rank - 1))
    assert (
        codes.transform(create_small_df(spark, [("unseen",)], "note string"))
        .first()
        .note_code
        is None
    )
    assert one_hot_slots(df, codes, "id").agg(
        F.max("slot") + 1, F.max("indicators")
    ).first() == (400, 400)


def test_standardizer_scales_per_fit_preserves_nulls_and_zeroes_constants(spark):
    df = create_small_df(
        spark,
        [
            (0, 1.0, 0.1),
            (0, 3.0, 0.1),
            (0, None, 0.1),
            (1, 10.0, None),
            (1, 30.0, None),
        ],
        "fit int, varied double, flat double",
    )
    scaled = Standardizer.fit(df.repartition(3), ["varied", "flat"], fits=2).transform(
        df
    )
    assert scaled.collect() == [
        (0, -1, 0),
        (0, 1, 0),
        (0, None, 0),
        (1, -1, None),
        (1, 1, None),
    ]


def test_require_finite_numbers_reports_string_null_and_infinite_columns(spark):
    df = spark.range(2).selectExpr(
        "id", "'a' AS text", "nullif(id, 0) AS gap", "double('-inf') AS endless"
    )
    with pytest.raises(ValueError, match="in text, gap, endless$"):
        require_finite_numbers(df)

"""Tests for text measures, exact binomial tests and the cutoffs' false rejection rate guarantee."""

import random
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
from pyspark.sql.functions import col, expr

from parcelcast.llm.quality_rules import RiskControl, max_allowed_rejections
from parcelcast.llm.text_measures import with_measures
from parcelcast.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    junk,
    make_labels_df,
    prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import physical_plan


def test_measures_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A", "#é ", "\n", "\r", "\t"], k=length))
        for length in range(150)
    ]
    measures_df = with_measures(with_clashing_columns(make_texts_df(spark, texts)))
    for row in measures_df.collect():
        assert {
            **brute_force.measures(row.text),
            "words": "untouched",
        }.items() <= row.asDict().items()
    assert (
        physical_plan(measures_df.filter("n_repeat_words > n_words / 2")).count(
            "sort_array"
        )
        == 1
    )


def test_max_allowed_rejections_matches_exact_binomial_test(spark):
    def exact_max_rejections(trials, risk=Fraction(1, 20)):
        pmf = (
            comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
            for k in range(trials // 20 + 1)
        )
        return sum(tail <= Fraction(1, 100) for tail in accumulate(pmf)) - 1

    trials_df = create_small_df(spark, zip([0, 1, 89, 90, 500, 20_000]), "trials long")
    actual = trials_df.withColumn(
        "allowed", max_allowed_rejections(col("trials"), 0.05, 0.01)
    ).collect()
    assert actual[:5] == [
        (trials, exact_max_rejections(trials)) for trials, _ in actual[:5]
    ]
    assert [allowed for _, allowed in actual[2:4]] == [-1, 0] and 920 < actual[
        5
    ].allowed < 935


def test_each_stratum_respects_risk_limit_even_if_stricter_cutoffs_improve_recall(
    spark,
):
    """Good documents' shares are uniform up to the stratum maximum, so the true false rejection rate is known."""
    rng = np.random.default_rng(1)
    max_shares = {"narrow": 0.5, "wide": 1.0, "tiny": 0.2, None: 0.2}
    rows = []
    labels = []
    for lang, max_share in max_shares.items():
        for label in [1, 1, 0] * (700 if max_share > 0.2 else 5):
            rows.append(
                (
                    len(rows),
                    lang,
                    100,
                    0,
                    float(max_share * rng.uniform(0 if label else 0.5, 1)),
                )
            )
            labels.append(label)
    measures_df = create_small_df(
        spark,
        rows,
        "doc_id long, lang string, n_words long, n_repeat_words long, share double",
    )
    control = RiskControl(
        max_false_rejection=0.1,
        confidence=0.99,
        rejection_cost=0,
        rules={"share": col("share")},
    )
    cutoffs = control.calibrate(measures_df, make_labels_df(spark, labels))
    stratum_bounds = {
        "narrow": [0.5],
        "wide": [1.0],
        None: [max_shares[lang] for _, lang, *_ in rows],
    }
    cutoff_rows = cutoffs.table.collect()
    risks = {
        row.stratum: np.maximum(
            1 - row.cutoff / np.array(stratum_bounds[row.stratum]), 0
        ).mean()
        for row in cutoff_rows
    }
    assert set(risks) == {"narrow", "wide", None} and all(
        0.05 < risk <= 0.1 for risk in risks.values()
    )

    actual_rejections = (
        cutoffs.judge(measures_df).filter("NOT kept").groupBy("lang").count()
    )
    reported_rejections = cutoffs.table.dropna(subset="stratum").selectExpr(
        "stratum", "good_rejected + bad_rejected"
    )
    assert sorted(actual_rejections.collect()) == sorted(reported_rejections.collect())


def test_small_and_unseen_strata_use_pooled_cutoffs(spark):
    labels = [int(i % 5 > 0) for i in range(600)]
    docs = make_texts_df(
        spark, [(prose if label else junk)(n) for n, label in enumerate(labels)]
    )
    measures_df = with_measures(
        with_clashing_columns(docs.withColumn("lang", expr("string(doc_id div 50)")))
    )
    cutoffs = RiskControl().calibrate(measures_df, make_labels_df(spark, labels[:500]))
    results = cutoffs.judge(measures_df).orderBy("doc_id").collect()
    assert [row.kept for row in results] == labels and results[5].failed_rules == [
        "symbols",
        "non_letters",
    ]


def test_handles_rare_null_and_unlabelled_languages_alongside_large_strata(spark):
    langs = (
        ["large"] * 600
        + ["larger"] * 700
        + ["rare"] * 20
        + [None] * 20
        + ["unlabelled"] * 20
    )
    labels = [int(i % 5 > 0) for i in range(len(langs))]
    rows = [
        make_document(n, (prose if labels[n] else junk)(n), lang)
        for n, lang in enumerate(langs)
    ]
    measures_df = with_measures(make_documents_df(spark, rows))
    cutoffs = RiskControl().calibrate(measures_df, make_labels_df(spark, labels[:-20]))
    assert [
        row.kept for row in cutoffs.judge(measures_df).orderBy("doc_id").collect()
    ] == labels
    assert dict(cutoffs.table.select("stratum", "good").collect()) == {
        "large": 480,
        "larger": 560,
        None: 1072,
    }

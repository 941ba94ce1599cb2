"""Tests for hypergeometric sampling, shard assignment with the splitting tree, and source mixing."""

from collections import Counter
from itertools import pairwise
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from parcelcast.llm.mixing import Mixer, named_weights
from parcelcast.llm.splitting_tree import assign_to_shards, sample_hypergeometric
from parcelcast.runtime import run_concurrently, create_small_df
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def draws_of(spark, num_samples, *sizes):
    return (
        spark.range(num_samples)
        .select(sample_hypergeometric(*map(lit, sizes), col("id")))
        .toArrow()[0]
        .to_numpy()
    )


def test_samples_follow_hypergeometric_distribution(spark):
    expected = [comb(12, k) * comb(8, 11 - k) / comb(20, 11) for k in range(12)]
    counts = np.bincount(draws_of(spark, 20_000, 20, 12, 11), minlength=12)
    np.testing.assert_allclose(counts / 20_000, expected, atol=0.01)
    large_draws = draws_of(spark, 300, 4_000_000, 1_000_000, 2_000_000)
    assert (large_draws.mean(), large_draws.std()) == pytest.approx(
        (500_000, 433), abs=80
    )


def test_assigns_exact_quotas_to_balanced_random_shards(spark):
    quotas = {0: 9000, 1: 0, 2: 1, 3: 3000}
    assignments = assign_to_shards(
        create_small_df(spark, quotas.items(), "source_no int, quota long"), 300, seed=1
    ).toPandas()
    expected_draws = [
        [source, draw] for source, quota in quotas.items() for draw in range(quota)
    ]
    assert (
        sorted(assignments[["source_no", "draw"]].to_numpy().tolist()) == expected_draws
    )
    shard_counts = pd.crosstab(assignments.shard, assignments.source_no)
    assert list(shard_counts.index) == list(range(300)) and set(
        shard_counts.sum(axis=1)
    ) == {40, 41}
    assert shard_counts[3].var() == pytest.approx(40 * 0.25 * 0.75, rel=0.25)


def test_mixture_meets_target_word_counts_regardless_of_partitioning(spark):
    sources = ["hot"] * 300 + ["small"] * 10 + ["middle"] * 80 + ["unwanted"] * 10
    rows = [
        make_document(n, prose(n, 50).replace(" ", "\n", 3), source=source)
        for n, source in enumerate(sources)
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    mixer = Mixer(
        named_weights({"hot": 3, "small": 9, "middle": 4}),
        block_words=200,
        min_shards=5,
    )
    mixture, repartitioned_mixture = run_concurrently(
        spark, lambda: mixer.plan(docs), lambda: mixer.plan(docs.repartition(7))
    )
    assert_same_rows(mixture.usage(), repartitioned_mixture.usage())

    mixed = mixture.apply(docs).collect()
    word_counts = Counter()
    for row in mixed:
        assert rows[row.doc_id][1].startswith(row.text) and row.key == "untouched"
        word_counts[row.source] += len(row.text.split())
    assert word_counts == {"small": 1500, "hot": 7929, "middle": 10_571}
    doc_counts = Counter((row.source, row.doc_id) for row in mixed)
    repeat_counts = {(source, count) for (source, _), count in doc_counts.items()}
    assert repeat_counts == {("small", 3), ("hot", 1), ("middle", 2), ("middle", 3)}
    first_shard = [row.source for row in mixed if row.shard == 0]
    assert sum(a != b for a, b in pairwise(first_shard)) > len(first_shard) / 4

"""Test weighted SimHash and both Hamming neighbour searches against brute-force references."""

from itertools import product

import numpy as np
import pytest
import xxhash

from parcelcast.llm.fingerprints import find_neighbours_within_radius, weighted_simhash
from parcelcast.llm.pigeonhole import PigeonholeIndex, find_optimal_thresholds
from parcelcast.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import physical_plan


def plain_simhash(text):
    words, bit_sums = brute_force.words((text or "").lower()), np.zeros(64)
    for start in range(len(words)):
        term, term_hash = [word.encode() for word in words[start : start + 2]], 42
        for word in term:
            term_hash = xxhash.xxh64_intdigest(word, term_hash)
        bit_sums += min(sum(map(len, term)), 24) * np.array(
            [1 if term_hash >> bit & 1 else -1 for bit in range(64)]
        )
    return sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)


def clustered_fingerprints():
    """Generate fingerprints with a third clustered around zero and the rest around 30 random centres."""
    rng = np.random.default_rng(1)
    centres = np.append(
        rng.integers(-(2**63), 2**63, 30).repeat(12), np.zeros(180, int)
    )
    flip_masks = (1 << rng.integers(0, 64, (3, len(centres)))) * (
        rng.random((3, len(centres))) < 0.6
    )
    return np.unique(centres ^ np.bitwise_xor.reduce(flip_masks)).tolist()


def all_pairs_within(values, radius):
    return sorted(
        (a, b)
        for a, b in product(values, repeat=2)
        if 0 < brute_force.hamming_distance(a, b) <= radius
    )


def collect_pairs(neighbours_df):
    return sorted(
        (row.fingerprint, neighbour)
        for row in neighbours_df.collect()
        for neighbour in row.neighbours
    )


def test_weighted_simhash_matches_reference(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1)]
    docs_df = with_clashing_columns(make_texts_df(spark, texts))
    fingerprints_df = weighted_simhash(docs_df.union(docs_df), "doc_id")
    assert [value % 2**64 for _, value in sorted(fingerprints_df.collect())] == list(
        map(plain_simhash, texts)
    )
    assert "Python" not in physical_plan(fingerprints_df)


@pytest.mark.parametrize(("radius", "blocks"), [(0, None), (3, None), (3, 6)])
def test_block_tables_find_every_neighbour_once(spark, radius, blocks):
    values = clustered_fingerprints()
    df = create_small_df(spark, zip([*values, *values[:9], None]), "fingerprint long")
    assert collect_pairs(
        find_neighbours_within_radius(df, radius, blocks, page_entries=16)
    ) == all_pairs_within(values, radius)


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_pigeonhole_probes_find_every_neighbour(spark, radius):
    values = clustered_fingerprints()
    df = create_small_df(spark, zip(values), "fingerprint long")
    neighbours_df = PigeonholeIndex.fit(df, radius).neighbours(df, page_entries=16)
    assert sorted(set(collect_pairs(neighbours_df))) == all_pairs_within(values, radius)


def test_correlated_bits_share_a_partition_that_queries_skip(spark):
    rng = np.random.default_rng(2)
    correlated_bits = list(range(0, 44, 2))
    mask = sum(1 << bit for bit in correlated_bits)
    values = rng.integers(-(2**63), 2**63, 1000) & ~mask | mask * rng.integers(
        0, 2, 1000
    )
    values = np.unique(
        [
            *values,
            *(
                values[:200]
                ^ 1 << rng.integers(0, 64, 200)
                ^ 1 << rng.integers(0, 64, 200)
            ),
        ]
    )
    df = create_small_df(spark, zip(values.tolist()), "fingerprint long")
    index = PigeonholeIndex.fit(df, radius=2)
    thresholds = index.thresholds(values)
    assert (
        sorted(index.partitions[0].bits) == correlated_bits
        and not thresholds.sum(axis=0).any()
    )

    dense_index = PigeonholeIndex(index.partitions, 100 * index.count, index.radius)
    assert (dense_index.thresholds(values)[0] == -1).mean() > 0.8
    assert sorted(set(collect_pairs(dense_index.neighbours(df)))) == all_pairs_within(
        values.tolist(), 2
    )


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(3).random((3, 5, 40))
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    expected = [
        min(allocations, key=lambda units: costs[range(3), units, query].sum())
        for query in range(40)
    ]
    assert (find_optimal_thresholds(costs).T + 1 == expected).all()

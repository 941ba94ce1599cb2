"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.llm.components import connected_components
from parcelcast.llm.near_duplicates import NearDuplicateDetector, shingle_fingerprints
from parcelcast.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    prose,
    make_texts_df,
    with_clashing_columns,
)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_brute_force_on_edge_cases(length):
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    actual = shingle_fingerprints(pa.array(texts), length).to_pylist()
    assert [value % 2**64 for value in actual] == [
        brute_force.shingle_fingerprint(text, length) for text in texts
    ]


def test_near_duplicates_are_grouped_transitively(spark):
    words = prose(1, 700).split()
    texts = [" ".join(words[start : start + 600]) for start in range(60)] + [
        prose(n % 20) for n in range(60)
    ]
    fingerprints = [brute_force.shingle_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if brute_force.hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = brute_force.smallest_reachable(range(120), edges)
    assert any(
        brute_force.hamming_distance(fingerprints[n], fingerprints[root]) > 2
        for n, root in expected.items()
    )
    groups = NearDuplicateDetector().groups(
        with_clashing_columns(make_texts_df(spark, texts))
    )
    assert dict(groups.select("doc_id", "component_id").collect()) == expected


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    ids_by_text = {
        prose(1): [7, 3, 3, None],
        prose(2): [None, None],
        prose(3): [3],
        None: [9],
        "": [8],
    }
    docs = make_documents_df(
        spark,
        [make_document(n, text) for text, ids in ids_by_text.items() for n in ids],
    )
    deduplicated_df = NearDuplicateDetector().deduplicated(with_clashing_columns(docs))
    assert deduplicated_df.columns == with_clashing_columns(docs).columns
    expected = [(prose(1), 3), (prose(2), None), (prose(3), 3), ("", 8)]
    assert sorted(deduplicated_df.select("text", "doc_id").collect()) == sorted(
        expected
    )


def test_connected_components_spanning_multiple_tasks(spark):
    nodes = (np.random.default_rng(1).permutation(120) - 60).tolist()
    edges = [
        *pairwise(nodes[:50]),
        *((nodes[50], other) for other in nodes[51:90]),
        *combinations(nodes[90:], 2),
    ]
    adjacency = create_small_df(
        spark, [(a, [b]) for a, b in edges], "node long, neighbours array<long>"
    ).repartition(4)
    expected = brute_force.smallest_reachable(nodes, edges)
    actual = connected_components(adjacency, links_per_task=30).collect()
    assert sorted(actual) == sorted(
        (node, parent) for node, parent in expected.items() if node != parent
    )

"""Test that probing a bucket returns the correct neighbours regardless of bucket size."""

import random

import pytest

from parcelcast.llm.hamming import (
    FINGERPRINT_BITS,
    PagedIndex,
    bit_mask,
    count_flip_masks,
    generate_flip_masks,
)
from parcelcast.runtime import create_small_df

INDEX_SCHEMA = "table int, key long, fingerprint long"


def make_near_duplicates(count):
    """Generate distinct fingerprints that vary in only 13 bit positions, including the sign bit."""
    return random.Random(0).sample(
        generate_flip_masks(range(3, FINGERPRINT_BITS, 5), 13), count
    )


def test_flip_masks_enumerate_points_within_hamming_radius():
    assert generate_flip_masks([0, 2, 63], 2) == [
        0,
        1,
        4,
        -(2**63),
        5,
        bit_mask([0, 63]),
        bit_mask([2, 63]),
    ]
    assert [
        count_flip_masks(FINGERPRINT_BITS, max_flips) for max_flips in range(3)
    ] == [1, 65, 2081]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_dense_bucket_returns_every_neighbour_once_without_page_scan(
    spark, monkeypatch, radius
):
    visited_keys = set()
    visit_pages = PagedIndex._visit_pages

    def spy_visit_pages(index, probes_df, max_distance):
        visited_keys.update(row.key for row in probes_df.collect())
        return visit_pages(index, probes_df, max_distance)

    monkeypatch.setattr(PagedIndex, "_visit_pages", spy_visit_pages)
    buckets = {
        0: make_near_duplicates(2200),
        1: make_near_duplicates(60),
        2: make_near_duplicates(1),
    }
    entries_df = create_small_df(
        spark,
        [(key, key, entry) for key, entries in buckets.items() for entry in entries],
        INDEX_SCHEMA,
    )
    probe_rows = [
        (key, key, probe)
        for key in buckets
        for probe in [*make_near_duplicates(8), make_near_duplicates(1)[0] ^ 1]
    ]
    actual = (
        PagedIndex.of(entries_df, page_entries=1)
        .probe(create_small_df(spark, probe_rows, INDEX_SCHEMA), radius)
        .collect()
    )

    expected = [
        (table, probe, entry)
        for table, key, probe in probe_rows
        for entry in buckets[key]
        if 0 < ((probe ^ entry) % 2**FINGERPRINT_BITS).bit_count() <= radius
    ]
    assert sorted(
        (row.table, row.fingerprint, entry)
        for row in actual
        for entry in row.neighbours
    ) == sorted(expected)
    assert visited_keys == ({1, 2} if radius else {2})

"""Tests that vectorized text operations match plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelcast.llm import text_batches as batches
from parcelcast.llm.training import sum_over_partitions
from tests.llm import brute_force

TEXTS = st.lists(
    st.text(" \t\n\x0b\x0c\r\x1c abAé\U0001f600", max_size=30), max_size=12
)


@settings(deadline=None)
@given(TEXTS)
def test_slicing_preserves_all_words(texts):
    actual = []
    for text_slice in batches.iter_text_slices(
        pa.array(["left out", None, *texts])[1:], size=400
    ):
        words = batches.split_words(text_slice)
        actual += batches.split_into_lists(words.values, words.counts).to_pylist()
    assert actual == [[], *map(brute_force.words, texts)]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_texts_are_equal(texts):
    all_texts = [f"a long common start {text}" for text in texts] + texts * 2
    hashes = batches.hash_texts(pa.array(all_texts, pa.string())).tolist()
    assert (
        len(set(hashes))
        == len(set(all_texts))
        == len(set(zip(hashes, all_texts, strict=True)))
    )


def test_tree_aggregation_sums_many_partitions(spark):
    def count_and_sum(record_batches):
        return sum(
            (
                np.array([len(batch), batch["id"].sum().as_py()])
                for batch in record_batches
            ),
            np.zeros(2),
        )

    assert sum_over_partitions(
        spark.range(0, 100, 1, 20), count_and_sum, np.zeros(2)
    ).tolist() == [100, 4950]

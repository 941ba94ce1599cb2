"""Tests that packed sequences round-trip to the original token IDs and need little padding."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelcast.llm.differencing import (
    partition_balanced_windows,
    partition_within_capacity,
)
from parcelcast.llm.packing import SequencePacker
from parcelcast.llm.tokenizing import TextEncoder
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85  .,'!1é\U0001f600",
    " ",
    "  ",
    "s",
    "ll",
    "the",
    "Ab",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    """Return the encoder and a reference function that encodes one text without chunking."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return (
        TextEncoder.from_file(path),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(vocabulary, texts):
    encoder, encode = vocabulary
    for ids, counts in encoder.encode([pa.array(texts)] * 2):
        assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == list(
            map(encode, texts)
        )


def test_differencing_matches_hand_computed_partitions():
    assert [load for load, _ in partition_balanced_windows([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [load for load, _ in partition_balanced_windows([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


def test_window_count_increases_until_all_items_fit():
    assert (
        len(partition_within_capacity([8, 7, 6, 5, 4], 16)) == 2
        and len(partition_within_capacity([8, 7, 6, 5, 4], 15)) == 3
    )
    assert (
        len(partition_within_capacity([6] * 9, 10)) == 9
        and partition_within_capacity([6] * 9, 10, max_count=8) is None
    )
    assert partition_within_capacity([], 10) == []


def test_documents_are_not_split_unnecessarily():
    pieces = SequencePacker(encoder=None, capacity=100).arrange(
        np.array([60, 30, 200, 40, 70])
    )
    assert sorted(pieces[:, 2]) == [30, 40, 60, 70, 100, 100] and pieces[-1, 3] == 3
    assert SequencePacker(encoder=None, capacity=100).arrange(
        np.array([100])
    ).tolist() == [[0, 0, 100, 0]]


def test_packed_pieces_round_trip_to_document_tokens(spark, vocabulary):
    (encoder, encode), texts = vocabulary, [
        *EDGE_CASE_TEXTS,
        *(prose(n, n % 170) for n in range(900)),
    ]
    packer = SequencePacker(encoder, capacity=512, pool_bytes=100_000)
    pieces = packer.pieces(with_clashing_columns(make_texts_df(spark, texts)))
    expected = {doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)}
    assert brute_force.unpack(pieces.toArrow().to_pylist(), 512) == expected

    sequences = packer.sequences(pieces).collect()
    assert all(
        len(row.ids) == 4 * sum(row.piece_lengths) == 4 * (512 - row.padding)
        for row in sequences
    )
    assert np.mean([row.padding for row in sequences]) < 0.02 * 512

"""Tests that the maximum-entropy model is normalized and learns from its n-gram and skip-gram features."""

import random

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.llm import unigrams
from parcelcast.llm.language_model import Events, FactoredSoftmax, LanguageModelTrainer
from parcelcast.llm.unigrams import TokenBatch
from parcelcast.llm.word_tree import KeyIndex
from tests.llm import brute_force
from tests.llm.corpora import make_texts_df, with_clashing_columns


def make_phrases(seed, shift=0):
    """Generate three-word phrases where the first word determines the third and is independent of the second."""
    rng = random.Random(seed)
    word_indices = [(rng.randrange(4), rng.randrange(40)) for _ in range(60)]
    return " ".join(
        f"open{first} mid{middle} shut{(first + shift) % 4}"
        for first, middle in word_indices
    )


TRAINING_TEXTS = [make_phrases(seed) for seed in range(1500)]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModelTrainer(classes=8, hash_bits=14).fit(
        with_clashing_columns(make_texts_df(spark, TRAINING_TEXTS))
    )


def score_texts(spark, model, texts, **options):
    return (
        model.score(with_clashing_columns(make_texts_df(spark, texts)), **options)
        .orderBy("doc_id")
        .toPandas()
    )


def test_context_raises_held_out_likelihood_and_penalizes_corrupted_text(spark, model):
    scores = score_texts(
        spark, model, [make_phrases(9001), make_phrases(9001, shift=1)]
    )
    valid_score, corrupted_score = scores.score
    assert (
        corrupted_score < valid_score - 60 and scores.base_score[0] < valid_score - 80
    )
    # The source entropy bounds the score: 4 first words and 40 middle words in each of 60 phrases.
    assert valid_score < -60 * np.log10(4 * 40) + 3


@pytest.mark.parametrize("common_tokens", [0, 5])
def test_broadcast_and_joined_counts_match(spark, model, common_tokens):
    texts = [None, "OPEN1 unseen mid3 mid3", make_phrases(9002), "unseen"]
    scores = score_texts(spark, model, texts, common_tokens=common_tokens)
    expected = brute_force.unigram_scores(TRAINING_TEXTS, texts)
    np.testing.assert_allclose(scores[["n_tokens", "n_known", "base_score"]], expected)


def test_softmax_is_reused_for_identical_contexts(model, monkeypatch):
    call_sizes = []
    original_odds = FactoredSoftmax._odds
    monkeypatch.setattr(
        FactoredSoftmax,
        "_odds",
        lambda *args: call_sizes.append(len(args[3])) or original_odds(*args),
    )
    single, repeated = (
        model.softmax.events(TokenBatch.of(pa.array([make_phrases(9003)] * copies)))
        for copies in (1, 10)
    )
    expected = np.tile(model.softmax.gains(model.weights, single), 10)
    baseline_count = sum(call_sizes)
    np.testing.assert_array_equal(
        model.softmax.gains(model.weights, repeated), expected
    )
    assert sum(call_sizes) == 2 * baseline_count


def test_scoring_uses_cache_line_aligned_weights(model, monkeypatch):
    offsets = set()
    original_odds = FactoredSoftmax._odds
    monkeypatch.setattr(
        FactoredSoftmax,
        "_odds",
        lambda *args: offsets.add(args[1].ctypes.data % 64) or original_odds(*args),
    )
    events = model.softmax.events(
        TokenBatch.of(pa.array([make_phrases(9004), "unseen open1"]))
    )
    misaligned = np.append(np.float32(0), model.weights)[1:].reshape(
        model.weights.shape
    )
    np.testing.assert_array_equal(
        model.softmax.gains(misaligned, events),
        model.softmax.gains(model.weights, events),
    )
    assert offsets == {0}


def test_common_token_lookup_handles_hash_collisions():
    common_counts = unigrams._sort_by_token_hash(
        pa.table({"token": ["a", "", "a long token"], "count": [7, 5, 3]})
    )
    query_tokens = pa.array(["a long token", "a\0", "b", "", "a"])
    assert unigrams._lookup_common_counts(query_tokens, common_counts).tolist() == [
        3,
        0,
        0,
        5,
        7,
    ]
    assert unigrams._lookup_common_counts(pa.array(["b"]), common_counts).tolist() == [
        0
    ]


def assert_word_probabilities_sum_to_one(model, context):
    tree = model.softmax.tree
    counts = model.unigrams.counts.toArrow()
    unseen_slots = [
        slot for cell, slot in enumerate(tree.unseen) if tree.cells.is_shared(cell)
    ]
    leaves = np.append(tree.locate(counts["token"].combine_chunks())[2], unseen_slots)
    masses = np.append(counts["count"].to_numpy() + 1, np.ones(len(unseen_slots)))
    contexts = model.softmax.events(TokenBatch.of(pa.array([context]))).contexts[:, -1:]
    events = Events(leaves, contexts.repeat(len(leaves), axis=1))
    assert 10 ** model.softmax.gains(
        model.weights, events
    ) @ masses / masses.sum() == pytest.approx(1, abs=1e-5)
    num_shared_cells = len(tree.unseen) - len(tree.cells.own)
    assert (
        tree.mass
        == masses.sum()
        == model.unigrams.total + model.unigrams.distinct + num_shared_cells
    )
    assert len(set(leaves)) == len(leaves)


def test_next_word_probabilities_sum_to_one(model):
    assert_word_probabilities_sum_to_one(model, "open1 mid3")


def test_learns_word_order_in_minority_script_with_only_rare_words(spark):
    # Both languages are synthetic. Each of the 600 majority words is more frequent than any of the 200 minority words.
    rng = random.Random(0)
    rare_words = [f"жу{i}" for i in range(200)]
    majority_texts = [
        " ".join(f"w{i}" for i in rng.sample(range(600), 600)) for _ in range(300)
    ]
    minority_texts = [
        " ".join(rare_words[start:] + rare_words[:start]) for start in range(1, 200)
    ]
    fitted = LanguageModelTrainer().fit(
        make_texts_df(spark, majority_texts + minority_texts)
    )
    swapped = [*rare_words[:50], rare_words[51], rare_words[50], *rare_words[52:]]
    in_order, one_swap, shuffled = score_texts(
        spark, fitted, map(" ".join, [rare_words, swapped, rng.sample(rare_words, 200)])
    ).score
    assert shuffled + 200 < one_swap < in_order - 3
    assert fitted.weights.size >= 2**15 * 32 + fitted.unigrams.distinct
    assert_word_probabilities_sum_to_one(fitted, "жу7 жу8")


def test_model_fitted_on_empty_input_has_no_known_tokens(spark):
    scores = score_texts(
        spark,
        LanguageModelTrainer(classes=10).fit(make_texts_df(spark, [])),
        ["two words"],
    )
    assert scores.iloc[0, 1:].tolist() == pytest.approx([3, 0, 0, -6])


@pytest.mark.parametrize(
    ("size", "highest"),
    [(1, 2**64), (5000, 2**64), (300, 100)],
    ids=["one", "even", "crowded"],
)
def test_key_index_matches_binary_search(size, highest):
    keys = np.sort(np.random.default_rng(0).integers(0, highest, size, np.uint64))
    query_keys = np.concatenate([keys, keys + 1, keys - 1, np.uint64([0, 2**64 - 1])])
    np.testing.assert_array_equal(
        KeyIndex(keys).places(query_keys), np.searchsorted(keys, query_keys)
    )

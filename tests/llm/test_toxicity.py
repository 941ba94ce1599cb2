"""Tests for the toxicity factorization machine, using synthetic insults and group names."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.llm.toxicity import (
    Bags,
    ToxicityTrainer,
    hashed_terms,
    log_odds,
    loss_gradients,
)
from tests.llm.brute_force import assert_gradients_match
from tests.llm.corpora import (
    make_labels_df,
    prose,
    make_texts_df,
    with_clashing_columns,
)

SETS = [[0, 2, 3], [], [1], [0, 1, 2, 4]]
BAGS = Bags(np.concatenate(SETS).astype(int), np.array([len(terms) for terms in SETS]))
RNG = np.random.default_rng(0)
PARAMETERS = {
    "bias": np.array([0.3]),
    "weights": RNG.normal(size=5),
    "vectors": RNG.normal(size=(5, 4)),
}


def test_log_odds_include_all_pairwise_interactions():
    bias, weights, vectors = PARAMETERS.values()
    expected = [
        bias[0]
        + weights[s].sum()
        + sum(vectors[a] @ vectors[b] for a, b in combinations(s, 2))
        for s in SETS
    ]
    np.testing.assert_allclose(log_odds(PARAMETERS, BAGS)[0], expected)


def test_gradients_match_finite_differences():
    labels = np.array([1, 0, 0, 1])

    def loss(parameters):
        return np.logaddexp(0, (1 - 2 * labels) * log_odds(parameters, BAGS)[0]).mean()

    assert_gradients_match(loss, PARAMETERS, loss_gradients(PARAMETERS, BAGS, labels))


def test_learns_interactions_that_are_not_linearly_separable(spark):
    """Each insult is toxic for only one group, so each word is equally frequent in toxic and clean texts."""
    cases = [(insult, group) for insult in range(2) for group in range(2)] * 200
    texts = [
        f"{prose(n, 6)} {('Blorf', 'zibb')[i]}, {('quorbs!', 'vexels')[g]}"
        for n, (i, g) in enumerate(cases)
    ]
    labels = [int(insult == group) for insult, group in cases]
    docs = with_clashing_columns(make_texts_df(spark, texts))
    scored = (
        ToxicityTrainer()
        .fit(docs, make_labels_df(spark, labels[:600]))
        .score(docs)
        .orderBy("doc_id")
        .collect()
    )
    assert [int(row.score >= 0.3) for row in scored[600:]] == labels[600:]
    assert {row.label for row in scored} == {"untouched"}


def test_learns_rare_word_interactions_in_typical_length_texts(spark):
    """Each paired word appears in 6% of the texts, and the toxic rate is 25% with or without it."""
    toxic_pairs = ["blorf quorbs", "zibb vexels"]
    clean_pairs = ["blorf vexels", "zibb quorbs"]
    clean_phrases = [
        *clean_pairs,
        *["blorf", "zibb", "quorbs", "vexels"] * 2,
        *[""] * 38,
    ]
    cases = [
        *((words, 1) for words in [*toxic_pairs, *["snarglo"] * 14]),
        *((words, 0) for words in clean_phrases),
    ] * 45
    docs = make_texts_df(
        spark,
        [
            f"{prose(n, 100)} {words} {prose(n + 5000, 100)}"
            for n, (words, _) in enumerate(cases)
        ],
    )
    labels = [label for _, label in cases]
    scored = (
        ToxicityTrainer()
        .fit(docs, make_labels_df(spark, labels[:2560]))
        .score(docs)
        .orderBy("doc_id")
        .collect()
    )
    assert [int(row.score >= 0.3) for row in scored[2560:]] == labels[2560:]


def test_learns_rare_word_that_neutralizes_an_insult(spark):
    # The words are synthetic. The second occurs only in clean texts, so testing for toxic terms won't select it.
    cases = [*[("blorf", 1)] * 3, ("blorf quoth", 0), *[("", 0)] * 16] * 100
    docs = make_texts_df(
        spark, [f"{prose(n, 200)} {words}" for n, (words, _) in enumerate(cases)]
    )
    labels = [label for _, label in cases]
    scored = (
        ToxicityTrainer()
        .fit(docs, make_labels_df(spark, labels[:1800]))
        .score(docs)
        .orderBy("doc_id")
        .collect()
    )
    assert [int(row.score >= 0.3) for row in scored[1800:]] == labels[1800:]


def test_detects_unseen_inflection_at_end_of_long_text(spark):
    texts = [
        f"{prose(n, 40)} {'snarglo' + 'aeiou'[n % 5] if n % 4 == 0 else ''}"
        for n in range(400)
    ]
    docs = make_texts_df(
        spark, [*texts, prose(1, 30_000), prose(1, 30_000) + " “SNARGLOY”"]
    )
    model = ToxicityTrainer(max_examples=300).fit(
        docs, make_labels_df(spark, [int(n % 4 == 0) for n in range(400)])
    )
    clean, toxic = model.score(docs).filter("doc_id >= 400").orderBy("doc_id").collect()
    assert clean.score < 0.3 < toxic.score


def test_repeated_word_adds_term_only_when_frequent_within_document():
    texts = [
        "blorf",
        "",
        "blorf",
        "Blorf, blorf!",
        "blorf blorf" + " x" * 398,
        "blorf blorf" + " x" * 399,
    ]
    single, empty, duplicate_doc, repeated, frequent, infrequent = (
        set(t[:4]) for t in hashed_terms(pa.array(texts)).to_pylist()
    )
    assert (
        empty == set() and single == duplicate_doc == infrequent < repeated == frequent
    )


def test_distinguishes_repeated_word_from_single_mention(spark):
    labels = [int(n % 4 == 0) for n in range(400)]
    docs = make_texts_df(
        spark,
        [
            prose(n, 40) + " blorf" * (3 if is_toxic else 1)
            for n, is_toxic in enumerate(labels)
        ],
    )
    scored = (
        ToxicityTrainer()
        .fit(docs, make_labels_df(spark, labels[:300]))
        .score(docs)
        .orderBy("doc_id")
        .collect()
    )
    assert [int(row.score >= 0.3) for row in scored[300:]] == labels[300:]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([0, 0, 0], 0.125), ([1, 1, 1], 0.875)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_texts_df(spark, ["a b", "a b c", None])
    scored = ToxicityTrainer().fit(docs, make_labels_df(spark, labels)).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx(
        [score] * 3, abs=0.01
    )

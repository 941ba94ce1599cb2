"""Test the bidirectional GRU and the language identification model built on it."""

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.llm import recurrent
from parcelcast.llm.language_id import LanguageTrainer, build_byte_windows
from tests.llm.brute_force import assert_gradients_match
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    prose,
    with_clashing_columns,
)

HIDDEN_SIZE = 4
INITIAL_PARAMETERS = recurrent.initialise_parameters(
    HIDDEN_SIZE, 3, np.random.default_rng(0)
)
PARAMETERS = {name: values.astype(float) for name, values in INITIAL_PARAMETERS.items()}


def reference_gru_states(text_bytes, direction):
    hidden_slice = slice(HIDDEN_SIZE * direction, HIDDEN_SIZE * (direction + 1))
    state = np.zeros(HIDDEN_SIZE)
    for byte in text_bytes:
        input_proj = PARAMETERS["inputs"][:, 256 * direction + byte]
        hidden_proj = state @ PARAMETERS["recurrent"][:, hidden_slice, hidden_slice]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def test_padded_window_probabilities_match_reference_bidirectional_gru():
    text = "grüße dich".encode()
    states = np.hstack(
        [
            list(reference_gru_states(text, 0)),
            list(reference_gru_states(text[::-1], 1))[::-1],
        ]
    )
    exp_logits = np.exp(states @ PARAMETERS["output"].T)
    actual = recurrent.position_probabilities(
        PARAMETERS, build_byte_windows(pa.array([text.decode()]))[0]
    )[..., 0].T
    np.testing.assert_allclose(
        actual[: len(text)], exp_logits / exp_logits.sum(axis=1, keepdims=True)
    )
    assert not actual[len(text) :].any()


def test_backpropagation_through_time_matches_numerical_gradients():
    windows, labels = build_byte_windows(
        pa.array([prose(1, 20), "kurz", prose(2, 5, "cc")])
    )

    def compute_loss(parameters):
        probabilities = recurrent.position_probabilities(parameters, windows)[
            labels, :, np.arange(len(windows))
        ]
        return -np.log(probabilities[windows != recurrent.PADDING]).mean()

    assert_gradients_match(
        compute_loss, PARAMETERS, recurrent.loss_gradients(PARAMETERS, windows, labels)
    )


def test_identifies_languages_by_byte_order_over_full_text(spark):
    """``rev`` is ``aa`` reversed, so the two languages differ only in byte order. ``cc`` is a minority class."""

    def make_text(seed, lang, length=30):
        return prose(seed, length)[::-1] if lang == "rev" else prose(seed, length, lang)

    languages = ["aa", "rev", "bb"] * 30 + ["cc"] * 2
    train_docs = [
        make_document(n, make_text(n, lang), lang) for n, lang in enumerate(languages)
    ]
    model = LanguageTrainer(steps=80).fit(
        with_clashing_columns(make_documents_df(spark, train_docs))
    )
    test_docs = [
        make_document(n, make_text(1000 + n, lang), None)
        for n, lang in enumerate(languages)
    ]
    test_docs.append(
        make_document(999, f"{make_text(1, 'aa', 2000)} {make_text(2, 'bb', 6000)}")
    )
    *monolingual, mixed = (
        model.identify(with_clashing_columns(make_documents_df(spark, test_docs)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in monolingual] == languages and min(
        row.score for row in monolingual
    ) > 0.8
    assert (mixed.lang_pred, mixed.score) == ("bb", pytest.approx(0.8, abs=0.05))

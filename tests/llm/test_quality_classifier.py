"""Tests for the quality classifier, which uses attention over passages."""

import numpy as np
import pyarrow as pa

from parcelcast.llm.passages import encode_passages
from parcelcast.llm.quality_classifier import QualityTrainer, forward, loss_gradients
from parcelcast.llm.training import collect_sample, compute_text_digests
from tests.llm.brute_force import assert_gradients_match
from tests.llm.corpora import (
    junk,
    make_labels_df,
    prose,
    make_texts_df,
    with_clashing_columns,
)


def make_text_with_junk_passage(seed, num_passages, junk_index):
    return " ".join(
        (junk if i == junk_index else prose)(1000 * seed + i, 64)
        for i in range(num_passages)
    )


def test_passages_cover_all_words():
    passages = encode_passages(
        pa.array(["", "one", prose(1, 64), prose(2, 65), prose(3, 6400)])
    )
    assert passages.counts.tolist() == [1, 1, 1, 2, 100]
    assert not passages.features[0].any() and passages.features[1:].any(axis=1).all()


def test_gradients_match_finite_differences():
    texts = pa.array([make_text_with_junk_passage(1, 3, 1), "", prose(2, 200)])
    labels = np.array([0, 1, 1])
    fitted = QualityTrainer(steps=10).fit_texts(texts, labels.tolist()).parameters
    parameters = {name: values.astype(float) for name, values in fitted.items()}
    passages = encode_passages(texts)

    def loss(trial_parameters):
        return -np.log(
            abs(1 - labels - forward(trial_parameters, passages).probability)
        ).mean()

    assert_gradients_match(
        loss, parameters, loss_gradients(parameters, passages, labels)
    )


def test_attention_learns_to_locate_junk_passage_from_document_labels(spark):
    labels = [i % 2 for i in range(200)]
    texts = [
        make_text_with_junk_passage(n, 8, None if label else n // 2 % 8)
        for n, label in enumerate(labels)
    ]
    docs = with_clashing_columns(make_texts_df(spark, texts))
    model = QualityTrainer().fit(docs, make_labels_df(spark, labels[:150]))
    accepted = model.accepted(docs)
    assert accepted.columns == docs.columns
    assert sorted(row.doc_id for row in accepted.collect()) == list(range(1, 200, 2))

    long_doc_output = forward(
        model.parameters,
        encode_passages(pa.array([make_text_with_junk_passage(999, 20, 19)])),
    )
    assert long_doc_output.probability[0] < 0.5 < long_doc_output.attention[19]


def test_accepts_all_documents_when_fitted_without_labels(spark):
    docs = make_texts_df(spark, [None, junk(1)])
    assert (
        QualityTrainer().fit(docs, make_labels_df(spark, [])).accepted(docs).count()
        == 2
    )


def test_collect_sample_returns_whole_texts_within_byte_budget(spark):
    docs = make_texts_df(spark, ["a" * 40, "b" * 70, None, "c" * 60, "d"])
    candidates_df = (
        compute_text_digests(docs, "doc_id")
        .withColumnRenamed("doc_id", "label")
        .orderBy("label")
    )
    texts, labels = collect_sample(docs, candidates_df, max_bytes=100)
    assert (texts.to_pylist(), labels) == (["a" * 40, "", "c" * 60], [0, 2, 3])

"""Test that every job handles edge-case rows and empty tables, and excludes held-out rows from training."""

from collections import Counter

import numpy as np
import pytest

from parcelcast.llm import jobs
from parcelcast.llm.corpus import get_binary_labels, read_corpus
from parcelcast.runtime import run_concurrently
from tests.llm import brute_force
from tests.llm.corpora import write_corpus
from tests.support import assert_same_rows


@pytest.fixture
def on_odd_rows(spark, odd_dir, empty_dir):
    """Run a job on the edge-case tables, also asserting that empty input gives no rows and the same columns."""

    def run(job):
        result, empty_result = run_concurrently(
            spark,
            lambda: job(spark, odd_dir).toArrow(),
            lambda: job(spark, empty_dir).toArrow(),
        )
        assert (empty_result.num_rows, empty_result.column_names) == (
            0,
            result.column_names,
        )
        return result.to_pylist()

    return run


@pytest.fixture
def by_id(on_odd_rows, odd_rows):
    """Wrap ``on_odd_rows`` to assert one output row per input document and key the results by ``doc_id``."""

    def run(job):
        rows = on_odd_rows(job)
        assert Counter(row["doc_id"] for row in rows) == Counter(
            doc_id for doc_id, *_ in odd_rows
        )
        return {row["doc_id"]: row for row in rows}

    return run


@pytest.mark.parametrize(
    ("job", "fold", "threshold"),
    [(jobs.toxicity_scores, (2, 4), 0.3), (jobs.quality_scores, (1, 3), 0.5)],
)
def test_classifiers_score_every_row(by_id, job, fold, threshold):
    rows = by_id(job)
    for doc_id, row in rows.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == brute_force.in_fold(doc_id, *fold)
    assert rows[-1]["score"] == pytest.approx(rows[-2]["score"], abs=1e-6)


@pytest.mark.parametrize(
    ("job", "fold"), [(jobs.toxicity_scores, (2, 4)), (jobs.quality_scores, (1, 3))]
)
def test_held_out_labels_do_not_affect_scores(
    spark, odd_rows, tmp_path_factory, job, fold
):
    def compute_scores(folder, held_out_label):
        labels = [
            (
                n,
                *[held_out_label if brute_force.in_fold(n, *fold) else int(n % 5 > 0)]
                * 2,
            )
            for n in range(60)
        ]
        return job(
            spark, write_corpus(folder, documents=odd_rows, labels=labels)
        ).toArrow()

    dir_a, dir_b = (tmp_path_factory.mktemp("labels") for _ in range(2))
    assert_same_rows(
        *run_concurrently(
            spark, lambda: compute_scores(dir_a, 0), lambda: compute_scores(dir_b, 1)
        )
    )


def test_invalid_and_conflicting_labels_are_excluded(spark, odd_dir):
    labels = dict(
        get_binary_labels(read_corpus(spark, odd_dir, "labels"), "quality").collect()
    )
    assert labels == {-2: 0, 99: 1, **{n: int(n % 5 > 0) for n in range(60)}}


def test_base_scores_use_exact_training_counts(by_id, odd_rows):
    rows = by_id(jobs.language_model_scores)
    train_texts = [
        text for doc_id, text, *_ in odd_rows if not brute_force.in_fold(doc_id, 2, 7)
    ]
    actual = [
        [rows[doc_id][name] for name in ("n_tokens", "n_known", "base_score")]
        for doc_id, *_ in odd_rows
    ]
    np.testing.assert_allclose(
        actual,
        brute_force.unigram_scores(train_texts, [text for _, text, *_ in odd_rows]),
    )
    assert {row["train_tokens"] for row in rows.values()} == {
        sum(len(brute_force.words(t)) + 1 for t in train_texts)
    }
    assert all(-np.inf < row["score"] < 0 for row in rows.values())


def test_every_distinct_document_gets_a_fingerprint(on_odd_rows, odd_rows):
    rows = on_odd_rows(jobs.document_fingerprints)
    fingerprints = {row["doc_id"]: row["fingerprint"] for row in rows}
    assert (
        len(rows) == len(set(odd_rows))
        and fingerprints[-50] == fingerprints[2**62] != fingerprints[-1] == "0" * 16
    )


def test_falls_back_to_base_rules_with_too_few_labels(by_id, odd_rows):
    rows = by_id(jobs.quality_rule_verdicts)
    for doc_id, text, *_ in odd_rows:
        expected = brute_force.measures(text)
        failed = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert {**expected, "base_failed": failed, "kept": not failed}.items() <= rows[
            doc_id
        ].items()


def test_duplicate_and_blank_texts_form_groups(by_id, odd_rows):
    rows = by_id(jobs.near_duplicate_groups)
    assert all(
        rows[n]["fingerprint"] == f"{brute_force.shingle_fingerprint(text):016x}"
        for n, text, *_ in odd_rows
    )
    duplicate_to_component = {
        n: row["component_id"] for n, row in rows.items() if row["component_id"] != n
    }
    assert duplicate_to_component == {-1: -3, -2: -3, 2**62: -50}


def test_texts_without_letters_have_undetermined_language(by_id):
    rows = by_id(jobs.language_predictions)
    assert {
        n for n, row in rows.items() if (row["lang_pred"], row["score"]) == ("und", 0)
    } == {-1, -2, -3, -6}
    assert {row["lang_pred"] for row in rows.values()} == {"aa", "und"}


def test_every_page_gets_a_verdict(on_odd_rows):
    assert Counter(
        tuple(row.values())[:5] for row in on_odd_rows(jobs.url_verdicts)
    ) == {
        (1, "", "", None, "allow"): 1,
        (2, "", "", None, "allow"): 1,
        (None, "a.org", "/", "org/", "allow"): 1,
        (3, "example.org", "/es/1", "example.org/es/", "block"): 2,
    }


def test_source_mixture_meets_capped_targets_with_null_source_last(by_id, odd_rows):
    rows = by_id(jobs.source_mixture)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, _, source, _ in odd_rows:
        assert (
            rows[doc_id]["taken"]
            <= 3 * rows[doc_id]["size"]
            == 3 * len(brute_force.words(text))
        )
        sizes[source] += rows[doc_id]["size"]
        sampled_sizes[source] += rows[doc_id]["taken"]
    sources = [*(f"source {number}" for number in range(4)), "web", None]
    targets = brute_force.capped_targets(
        sizes, dict(zip(sources, [5, 2, 1] * 2, strict=True))
    )
    assert {
        source: rows[doc_id]["target"] for doc_id, _, _, source, _ in odd_rows
    } == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=2)


def test_every_row_is_packed_once(on_odd_rows, odd_rows):
    pieces = on_odd_rows(jobs.packed_pieces)
    packed_counts = Counter()
    for piece in pieces:
        packed_counts[piece["doc_id"]] += piece["length"] / piece["doc_tokens"]
    assert dict(packed_counts) == pytest.approx(
        dict(Counter(doc_id for doc_id, *_ in odd_rows))
    )
    assert [piece["ids_crc32"] for piece in pieces if piece["doc_id"] in (-1, -2)] == [
        0x99F8B879
    ] * 2

"""Tests that each pipeline stage consumes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from parcelcast.runtime import run_concurrently
from parcelcast.sources.publish import read_published
from tests.llm import brute_force


def test_pipeline_filters_deduplicates_mixes_and_packs(
    spark, odd_rows, odd_dir, empty_dir, tmp_path
):
    pieces, empty_df = run_concurrently(
        spark,
        lambda: corpus_pipeline.run_pipeline(spark, odd_dir, str(tmp_path)),
        lambda: corpus_pipeline.run_pipeline(spark, empty_dir),
    )
    assert empty_df.isEmpty() and empty_df.columns == pieces.columns
    classified, rule_filtered, deduplicated, mixed = (
        [tuple(row) for row in read_published(spark, f"{tmp_path}/{name}").collect()]
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    )
    assert (
        set(mixed)
        <= set(deduplicated)
        <= set(rule_filtered)
        <= set(classified)
        < set(odd_rows)
    )

    clean_ids = {n for n in range(60) if n % 5}
    assert {row[0] for row in classified} & set(range(60)) == clean_ids
    assert all(len(brute_force.words(text)) >= 50 for _, text, *_ in rule_filtered)
    assert Counter(row[0] for row in deduplicated) == Counter(
        [*clean_ids, -11, -50, None]
    )
    assert max(Counter(mixed).values()) == 3
    assert Counter(
        piece.doc_id for piece in pieces.filter("start = 0").collect()
    ) == Counter(row[0] for row in mixed)

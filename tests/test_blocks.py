"""Tests that tasks read cached training rows one block at a time, regardless of partition size."""

import numpy as np
import pyarrow as pa

from parcelcast.models import blocks
from parcelcast.models.base import TrainingSet
from tests.toy_data import FEATURES, toy_rows


def test_pack_batches_consumes_input_lazily():
    ids = np.arange(10_000)
    batch = pa.record_batch(
        {
            "fit_mask": ids**0,
            "id": ids,
            "key": ids,
            "label": ids % 2,
            "vector": [[1.0]] * len(ids),
        }
    )
    batches = iter([batch] * 10)
    next(blocks._pack_batches(batches))
    assert len(list(batches)) == 8


def test_partition_blocks_are_cached_separately_in_id_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 10**6)
    rows = toy_rows(2 * blocks.BLOCK_ROWS + 5).assign(x=lambda pdf: pdf.id)
    with TrainingSet(
        spark.createDataFrame(pa.table(rows[::-1])), features=FEATURES
    ) as training:
        mapped_blocks = training.shared_blocks().map(lambda block: block.features[:, 0])
        cache_entries = mapped_blocks._rdd.collect()
        mapped_blocks.release()
        assert (
            training.shared_blocks()._rdd.map(len).collect()
            == list(map(len, cache_entries))
            == [1, 1, 1]
        )
    assert np.hstack(cache_entries).ravel().tolist() == rows.id.tolist()


def test_blocks_are_cached_deserialized(spark):
    with TrainingSet(
        spark.createDataFrame(toy_rows(50)), features=FEATURES
    ) as training:
        assert training.shared_blocks()._rdd.getStorageLevel().deserialized


def test_task_count_for_large_datasets_is_small_multiple_of_cores():
    row_counts = [0, 30_000, 10**6, 12 * 10**6, 30 * 10**6]
    assert [
        blocks._choose_task_count(num_rows, cores=12) for num_rows in row_counts
    ] == [1, 2, 12, 12, 24]

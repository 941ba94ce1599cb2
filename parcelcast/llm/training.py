"""Shared training utilities for text models: bounded sampling, tree aggregation and a gradient optimiser."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from parcelcast.llm.corpus import text_or_empty
from parcelcast.runtime import ship_library, create_small_df

type Parameters = dict[str, np.ndarray]

_FAN_IN = 8
_VALUES_PER_CHUNK = 2**15


def compute_text_digests(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``text_hash`` and ``n_bytes``, to avoid shuffling the text itself."""
    text = text_or_empty()
    return docs.select(
        *columns, xxhash64(text).alias("text_hash"), octet_length(text).alias("n_bytes")
    )


def collect_sample(
    docs: DataFrame, candidates: DataFrame, max_bytes: int
) -> tuple[pa.Array, list]:
    """Collect untruncated texts totalling at most ``max_bytes``, along with their labels.

    ``candidates`` is the sorted and limited output of ``compute_text_digests`` with a ``label`` column. Texts are
    selected in order, skipping any that exceed the remaining byte budget.
    """
    selected, remaining_bytes = [], max_bytes
    for row in candidates.collect():
        if row.n_bytes <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.n_bytes
    selected_hashes = create_small_df(
        docs.sparkSession, [(row.text_hash,) for row in selected], "text_hash long"
    )
    hashed_docs = docs.select(
        xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text")
    )
    text_by_hash = dict(
        hashed_docs.join(broadcast(selected_hashes), "text_hash", "left_semi")
        .distinct()
        .collect()
    )
    return pa.array([text_by_hash[row.text_hash] for row in selected], pa.string()), [
        row.label for row in selected
    ]


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the results, which match ``zero_value`` in shape and dtype.

    The arrays are split into chunks and summed by tree aggregation, so each task and the driver receive only
    about one array's worth of data.
    """
    ship_library(df.sparkSession)
    dtype = zero_value.dtype
    schema = "source long, start long, values binary"

    def to_batch(source: int, start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "source": [source // _FAN_IN],
                "start": [start],
                "values": [values.tobytes()],
            }
        )

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        for start in range(0, len(values), _VALUES_PER_CHUNK):
            yield to_batch(
                TaskContext.get().partitionId(),
                start,
                values[start : start + _VALUES_PER_CHUNK].astype(dtype),
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for source, start, values in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            key = source.as_py(), start.as_py()
            sums[key] = sums.get(key, 0) + np.frombuffer(values.as_buffer(), dtype)
        return (to_batch(*key, values) for key, values in sums.items())

    partial_sums = df.mapInArrow(compute_partials, schema)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > 1:
        partial_sums = partial_sums.repartition(
            n_partitions, "source", "start"
        ).mapInArrow(merge_partials, schema)
        n_partitions = -(-n_partitions // _FAN_IN)
    total = zero_value.flatten()
    for _, start, values in partial_sums.collect():
        total[start : start + _VALUES_PER_CHUNK] += np.frombuffer(values, dtype)
    return total.reshape(zero_value.shape)


def optimise_with_adam(
    parameters: Parameters, gradient_fn: Callable[[], Parameters], steps: int, lr: float
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in parameters.items()}
    second_moments = {
        name: np.zeros_like(values) for name, values in parameters.items()
    }
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def sum_rows_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of a matrix, grouped by ``group_ids``."""
    return scatter_add_rows(
        np.zeros((n_groups, values.shape[1]), values.dtype), values, group_ids
    )


def scatter_add_rows(
    totals: np.ndarray, values: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Add each row of ``values`` in place to the row of ``totals`` indexed by ``group_ids``."""
    # Scatter-add costs the same for any element size, so pack each pair of columns into one complex number.
    packed_dtype = (
        np.result_type(values.dtype, np.complex64)
        if values.shape[1] % 2 == 0
        else values.dtype
    )
    target = totals.view(packed_dtype)
    source = np.ascontiguousarray(values).view(packed_dtype)
    flat_indices = np.arange(target.size).reshape(target.shape).take(group_ids, axis=0)
    np.add.at(target.ravel(), flat_indices.ravel(), source.ravel())
    return totals


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)

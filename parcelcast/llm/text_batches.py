"""Vectorised operations on Arrow string arrays, for use inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from parcelcast.runtime import ship_library

SLICE_BYTES = 2**20

_ROW_OVERHEAD_BYTES = 128
_LOW_BYTE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """The words of a batch of texts in order, with each word's parent text index and each text's word count."""

    values: pa.Array
    owner: np.ndarray
    counts: np.ndarray


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF, returning one value per text."""
    ship_library(spark)

    @arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, size)]
        )

    return apply_to_slices("text")


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, about ``size`` bytes each, to bound memory use. Nulls become empty strings."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = start_offsets(lengths + _ROW_OVERHEAD_BYTES) // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end].fill_null("")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, with the total length as the last offset."""
    _, offset_buffer, data_buffer = texts.buffers()
    if len(texts) == 0 or data_buffer is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the bytes of ``data`` between consecutive ``offsets``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(words.flatten()), 0)
    text_indices = pc.list_parent_indices(words).filter(non_empty).to_numpy()
    return WordBatch(
        words.flatten().filter(non_empty),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def split_into_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def factorise_keys(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode keys as zero-based integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag ``factorise_keys`` codes that duplicate an earlier one. Only a new code raises the running maximum."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def prefix_sort_keys(texts: pa.Array, prefix_bytes: int = 8) -> np.ndarray:
    """Pack up to eight leading bytes of each text into an order-preserving integer sort key."""
    data, offsets = to_utf8_buffers(texts)
    return _load_uint64(
        data, offsets[:-1], np.minimum(np.diff(offsets), prefix_bytes)
    ).byteswap()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each text."""
    data, offsets = to_utf8_buffers(texts)
    lengths = np.diff(offsets)
    hashes = splitmix64(_load_uint64(data, offsets[:-1], np.minimum(lengths, 8)))
    long_indices = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_indices] - 1) // 8
    text_indices = np.repeat(long_indices, extra_lanes)
    lane_offsets = 8 * (positions_within_runs(extra_lanes) + 1)
    lanes = _load_uint64(
        data,
        offsets[text_indices] + lane_offsets,
        np.minimum(lengths[text_indices] - lane_offsets, 8),
    )
    np.add.at(hashes, text_indices, splitmix64(lanes + splitmix64(lane_offsets)))
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to well-mixed 64-bit values using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS[lengths]

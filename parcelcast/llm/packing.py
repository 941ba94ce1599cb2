"""Pack tokenised documents into fixed-length sequences with little padding.

Each task tokenises its own documents and packs them in pools of a few megabytes, so neither texts nor token ids
are shuffled. A long document first fills whole sequences; the remainders of all documents are then partitioned
into sequences of near-equal length by multiway differencing.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from parcelcast.llm import text_batches as batches
from parcelcast.llm.differencing import Window, partition_within_capacity
from parcelcast.llm.tokenizing import TextEncoder
from parcelcast.runtime import ship_library

# (document index within its pool, start offset within the document, length)
type Piece = Sequence[int]

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SHARED_ENCODING_BYTES = 48 * 2**20
_SEQUENCES_PER_TASK = 2**32
_MIN_FILLER_TOKENS = 16
# Tried in order until padding is low enough. Stride n splits every nth remainder into fillers; 0 disables splitting.
_FILLER_STRIDES = (0, 16, 4, 1)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens, appending ``separator`` to each document.

    Documents are split further only while a pool's padding ratio exceeds ``max_padding``.
    """

    encoder: TextEncoder
    capacity: int = 2048
    separator: int = 1
    max_padding: float = 0.005
    pool_bytes: int = 4 * 2**20

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one ``PIECE_SCHEMA`` row per document piece, with its ``ids`` as little-endian 32-bit integers.

        ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in its sequence.
        Every row is packed, including duplicates; a null or empty text yields only the separator. Sequence ids are
        unique but not consecutive. Each partition is sorted first so that task retries are deterministic; that order
        also breaks ties between equal-length pieces. Other columns are ignored, and empty input gives empty output.
        """
        ship_library(docs.sparkSession)
        rows = docs.select(col("doc_id").cast("long"), "text")
        return rows.sortWithinPartitions(xxhash64("doc_id"), "text").mapInArrow(
            self._pack_partition, PIECE_SCHEMA
        )

    def sequences(self, pieces: DataFrame) -> DataFrame:
        """Assemble each sequence's ordered ``ids``, ``piece_lengths`` (the piece boundaries) and ``padding``."""
        sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
        grouped = pieces.groupBy("sequence_id").agg(
            sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
        )
        return grouped.select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.length").alias("piece_lengths"),
            (self.capacity - col("filled")).alias("padding"),
        )

    def arrange(self, doc_tokens: np.ndarray) -> np.ndarray:
        """Pack documents of the given lengths into (document, start, length, sequence) rows, sorted by sequence."""
        n_full, tails = np.divmod(doc_tokens, self.capacity)
        doc_idx = np.repeat(np.arange(len(n_full)), n_full)
        starts = self.capacity * batches.positions_within_runs(n_full)
        full_rows = np.column_stack(
            [
                doc_idx,
                starts,
                np.full_like(doc_idx, self.capacity),
                np.arange(len(doc_idx)),
            ]
        )
        remainders = np.column_stack(
            [np.arange(len(tails)), doc_tokens - tails, tails]
        )[tails > 0].tolist()
        max_windows = math.floor(
            -(-doc_tokens.sum() // self.capacity) * (1 + self.max_padding)
        ) - len(full_rows)
        pieces, windows = self._fit(remainders, max_windows)
        numbered = enumerate(windows, len(full_rows))
        remainder_rows = [
            (*pieces[item], sequence)
            for sequence, (_, items) in numbered
            for item in sorted(items)
        ]
        return np.vstack([full_rows, np.array(remainder_rows, np.int64).reshape(-1, 4)])

    def _fit(
        self, remainders: list[Piece], max_windows: int
    ) -> tuple[list[Piece], list[Window]]:
        """Pack into ``max_windows`` windows with the least splitting; only the finest split may exceed that limit."""
        for stride in _FILLER_STRIDES:
            pieces = list(_split_into_fillers(remainders, stride))
            limit = math.inf if stride == _FILLER_STRIDES[-1] else max_windows
            if (
                windows := partition_within_capacity(
                    [length for *_, length in pieces], self.capacity, limit
                )
            ) is not None:
                break
        return pieces, windows

    def _pack_partition(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in record_batches:
            doc_ids = batch["doc_id"]
            for texts in batches.iter_text_slices(
                batch["text"], _SHARED_ENCODING_BYTES
            ):
                for ids, counts in self.encoder.encode(
                    list(batches.iter_text_slices(texts, self.pool_bytes))
                ):
                    ids_with_sep = np.insert(
                        ids, np.cumsum(counts), self.separator
                    ).astype(_TOKEN_ID_DTYPE, copy=False)
                    packed = self._pack_pool(
                        doc_ids[: len(counts)],
                        ids_with_sep,
                        counts + 1,
                        next_sequence_id,
                    )
                    doc_ids = doc_ids[len(counts) :]
                    next_sequence_id = packed["sequence_id"][-1].as_py() + 1
                    yield packed

    def _pack_pool(
        self, doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, first_id: int
    ) -> pa.RecordBatch:
        doc_idx, start, length, sequence = self.arrange(doc_tokens).T
        src_offsets = batches.start_offsets(doc_tokens)[doc_idx] + start
        dst_offsets = batches.start_offsets(length)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "start": start,
                "length": length,
                "ids": [
                    ids[begin:end].tobytes()
                    for begin, end in zip(
                        src_offsets, src_offsets + length, strict=True
                    )
                ],
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": first_id + sequence,
                "offset": dst_offsets
                - dst_offsets[np.searchsorted(sequence, sequence)],
            }
        )


def _split_into_fillers(remainders: list[Piece], stride: int) -> Iterator[Piece]:
    """Yield the remainders, repeatedly halving every ``stride``-th one to provide fillers for gaps of any size."""
    for i, (doc_idx, start, length) in enumerate(remainders):
        while stride and i % stride == 0 and length >= 2 * _MIN_FILLER_TOKENS:
            yield doc_idx, start, length // 2
            start = start + length // 2
            length = length - length // 2
        yield doc_idx, start, length

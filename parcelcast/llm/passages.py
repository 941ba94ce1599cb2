"""Split texts into passages and encode each passage as a fixed-length feature vector."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parcelcast.llm import text_batches as batches

PASSAGE_WORDS = 64

_BYTE_VALUES = 256
_LENGTH_BINS = 16
_WORD_BUCKETS = 128
_REPEAT_SIGNALS = 3
NUM_FEATURES = _BYTE_VALUES + _LENGTH_BINS + _WORD_BUCKETS + _REPEAT_SIGNALS


class Passages(NamedTuple):
    """A feature matrix with one row per passage, in text order, and the passage count of each text."""

    features: np.ndarray
    counts: np.ndarray

    def take(self, texts: np.ndarray) -> "Passages":
        """Return the passages of the texts at the given indices."""
        counts = self.counts[texts]
        starts = batches.start_offsets(self.counts)[texts]
        return Passages(
            self.features[
                np.repeat(starts, counts) + batches.positions_within_runs(counts)
            ],
            counts,
        )


def encode_passages(texts: pa.Array) -> Passages:
    """Encode each text as near-equal passages of at most ``PASSAGE_WORDS`` words (one blank passage if wordless).

    Features are the square roots of the relative frequencies of byte values, word lengths, word hash buckets and
    three kinds of repetition: of the previous word, of a word within the passage, and of a trigram within the text.
    """
    words = batches.split_words(texts)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    n_passages = int(counts.sum())
    position = batches.positions_within_runs(words.counts)
    passage = (
        batches.start_offsets(counts)[words.owner]
        + position * counts[words.owner] // words.counts[words.owner]
    )

    data, offsets = batches.to_utf8_buffers(words.values)
    lengths = np.diff(offsets)
    hashes = batches.hash_texts(words.values)
    lag1_hashes, lag2_hashes = (
        np.where(position >= lag, np.roll(hashes, lag), 0) for lag in (1, 2)
    )
    word_codes = batches.factorise_keys(hashes + batches.splitmix64(passage))
    trigram_hashes = hashes + 3 * lag1_hashes + 9 * lag2_hashes
    trigram_codes = batches.factorise_keys(
        trigram_hashes + batches.splitmix64(words.owner)
    )
    repeat_masks = (
        hashes == lag1_hashes,
        batches.duplicate_mask(word_codes),
        batches.duplicate_mask(trigram_codes),
    )
    frequencies = [
        _relative_frequencies(
            np.repeat(passage, lengths), data, n_passages, _BYTE_VALUES
        ),
        _relative_frequencies(
            passage, np.minimum(lengths, _LENGTH_BINS) - 1, n_passages, _LENGTH_BINS
        ),
        _relative_frequencies(
            passage,
            (hashes % _WORD_BUCKETS).astype(np.int64),
            n_passages,
            _WORD_BUCKETS,
        ),
        *(
            _relative_frequencies(passage, mask, n_passages, 2)[:, 1:]
            for mask in repeat_masks
        ),
    ]
    return Passages(np.sqrt(np.hstack(frequencies)), counts)


def _relative_frequencies(
    passage: np.ndarray, bin_idx: np.ndarray, n_passages: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        passage * n_bins + bin_idx, minlength=n_passages * n_bins
    ).reshape(n_passages, n_bins)
    return counts.astype(np.float32) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ).astype(np.float32)

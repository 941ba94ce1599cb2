"""Exact corpus token counts and unigram text probabilities with add-one smoothing.

A text's tokens are its ASCII-lower-cased words plus one end token. The vocabulary can be of any size: only the
most frequent tokens are broadcast, which removes the hot keys from the join that looks up the remaining counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    split,
)

from parcelcast.llm import text_batches as batches
from parcelcast.runtime import materialize, ship_library

# Words are never empty, so the empty string is a safe end-of-document marker.
END_TOKEN = ""
MAX_COMMON_TOKENS = 2**18

_COMMON_TOKEN_BYTES = 64
_COUNTING_BYTES = 16 * 2**20
_LOOKUP_BYTES = 4 * 2**20


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: ordered ``codes`` into ``distinct``, and counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenise texts."""
        words = batches.split_words(pc.ascii_lower(texts))
        encoded = words.values.dictionary_encode()
        dictionary = pa.concat_arrays(
            [encoded.dictionary, pa.array([END_TOKEN], texts.type)]
        )
        codes = np.insert(
            encoded.indices.to_numpy(), np.cumsum(words.counts), len(dictionary) - 1
        )
        return cls(dictionary, codes, words.counts + 1)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` within each text."""
        return np.add.reduceat(values, batches.start_offsets(self.counts))


@dataclass(frozen=True)
class UnigramCounts:
    """A DataFrame of ``token`` and ``count``, with the total and distinct token counts."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Count tokens across all rows."""
        ship_library(docs.sparkSession)
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, n_tokens or 0, vocab_size)

    def commonest(self, limit: int) -> pa.Table:
        """Return the counts of the top ``limit`` tokens of at most ``_COMMON_TOKEN_BYTES``, most frequent first."""
        short_tokens = self.counts.filter(octet_length("token") <= _COMMON_TOKEN_BYTES)
        # Find the frequency cutoff first to avoid sorting rare tokens.
        histogram = short_tokens.groupBy(floor(log2("count") * 8).alias("level")).agg(
            count("*").alias("tokens")
        )
        min_bucket, n_candidates = 0, 0
        for bucket, n_tokens in sorted(histogram.collect(), reverse=True):
            if n_candidates < limit:
                min_bucket = bucket
                n_candidates = n_candidates + n_tokens
        candidates = short_tokens.filter(log2("count") * 8 >= min_bucket)
        return candidates.orderBy(desc("count"), "token").limit(limit).toArrow()

    def score(
        self,
        docs: DataFrame,
        context_gain: Callable[[TokenBatch], np.ndarray],
        common_tokens: int = MAX_COMMON_TOKENS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (log10 probability) and ``gain`` for each row.

        ``gain`` is the sum of the per-token ``context_gain`` values, computed in the same pass over the texts.
        """
        common_bc = docs.sparkSession.sparkContext.broadcast(
            _sort_by_token_hash(self.commonest(common_tokens))
        )

        def compute_stats(texts: pa.Array) -> pa.StructArray:
            tokens = TokenBatch.of(texts)
            fields = {
                **_tally_common_tokens(tokens, common_bc.value),
                "gain": pa.array(tokens.sum_by_text(context_gain(tokens))),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        schema = "struct<n_tokens long, n_known long, log_counts double, rare string, gain double>"
        df = docs.withColumn(
            "tally",
            batches.apply_text_udf(
                docs.sparkSession, compute_stats, schema, _LOOKUP_BYTES
            ),
        )
        doc_stats = materialize(
            df.select("doc_id", "tally.*", monotonically_increasing_id().alias("row"))
        )

        rare_tokens = doc_stats.select(
            "row", explode(split("rare", " ")).alias("token")
        )
        # Token occurrences far outnumber vocabulary entries, so use a shuffle hash join to avoid sorting them.
        by_row = rare_tokens.join(self.counts.hint("shuffle_hash"), "token").groupBy(
            "row"
        )
        rare_stats = by_row.agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
        joined_stats = (
            doc_stats.drop("rare")
            .join(rare_stats, "row", "left")
            .fillna(0, ["rare_known", "rare_logs"])
        )
        log_normaliser = float(np.log10(self.total + self.distinct + 1))
        return joined_stats.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("rare_known")).alias("n_known"),
            (
                col("log_counts") + col("rare_logs") - col("n_tokens") * log_normaliser
            ).alias("base_score"),
            "gain",
        )


def _count_tokens(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        for texts in batches.iter_text_slices(batch["text"], _COUNTING_BYTES):
            words = [
                batches.split_words(pc.ascii_lower(chunk)).values
                for chunk in batches.iter_text_slices(texts)
            ]
            token_counts = pa.chunked_array(
                [*words, pa.array([END_TOKEN] * len(texts), texts.type)]
            ).value_counts()
            yield pa.record_batch(token_counts.flatten(), ["token", "count"])


def _sort_by_token_hash(counts: pa.Table) -> pa.Table:
    """Add a token ``hash`` column and sort by it, so tasks do not have to build their own index."""
    hashes = batches.hash_texts(counts["token"].combine_chunks())
    return (
        counts.append_column("hash", pa.array(hashes)).sort_by("hash").combine_chunks()
    )


def _lookup_common_counts(tokens: pa.Array, lookup: pa.Table) -> np.ndarray:
    """Return each token's count in ``lookup``, or 0 if it is missing or is not the first entry with its hash."""
    if not len(lookup):
        return np.zeros(len(tokens), np.int64)
    hashes = batches.hash_texts(tokens)
    lookup_keys = lookup["hash"].to_numpy()
    counts = np.zeros(len(tokens), np.int64)
    order = np.argsort(hashes)
    positions = np.minimum(
        np.searchsorted(lookup_keys, hashes[order]), len(lookup_keys) - 1
    )
    hash_matches = np.flatnonzero(lookup_keys[positions] == hashes[order])
    matched = lookup.take(positions[hash_matches])
    token_indices = order[hash_matches]
    counts[token_indices] = (
        matched["count"].to_numpy()
        * pc.equal(matched["token"], tokens.take(token_indices)).to_numpy()
    )
    return counts


def _tally_common_tokens(tokens: TokenBatch, lookup: pa.Table) -> dict[str, pa.Array]:
    """For each text, aggregate the tokens found in ``lookup`` and concatenate the rest, separated by spaces."""
    counts = _lookup_common_counts(tokens.distinct, lookup)
    is_rare = (counts == 0)[tokens.codes]
    rare_counts = tokens.sum_by_text(is_rare.astype(np.int64))
    rare_tokens = batches.split_into_lists(
        tokens.distinct.take(tokens.codes[is_rare]), rare_counts
    )
    return {
        "n_tokens": pa.array(tokens.counts),
        "n_known": pa.array(tokens.counts - rare_counts),
        "log_counts": pa.array(tokens.sum_by_text(np.log10(counts + 1)[tokens.codes])),
        "rare": pc.if_else(
            rare_counts > 0,
            pc.binary_join(rare_tokens, pa.scalar(" ", tokens.distinct.type)),
            None,
        ),
    }

"""Group near-duplicate documents as connected components of SimHash fingerprints within a small Hamming distance.

Only distinct fingerprints are searched and linked, so exact duplicates add no cost to those steps.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct

from parcelcast.llm import text_batches as batches
from parcelcast.llm.components import connected_components
from parcelcast.llm.corpus import document_key, get_unused_column_name
from parcelcast.llm.pigeonhole import PigeonholeIndex
from parcelcast.operators.lookup import lookup_join
from parcelcast.runtime import materialize

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def shingle_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its shingles.

    A shingle is a space-joined word n-gram with A-Z lower-cased. A text shorter than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = batches.start_offsets(words.counts)[
        text_idx
    ] + batches.positions_within_runs(shingle_counts)
    ends = starts + np.minimum(words.counts, shingle_words)[text_idx]

    data, offsets = batches.to_utf8_buffers(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    spans = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    digests = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().__getitem__, spans),
        repeat(_HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(text_idx)).view(np.uint8).reshape(-1, 8)
    )

    byte_histograms = (
        np.bincount(text_idx * 256 + values, minlength=len(texts) * 256)
        for values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in byte_histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links texts whose fingerprints over ``shingle_words``-word shingles differ in at most ``max_distance`` bits.

    Null, empty and wordless texts share fingerprint 0, so they form one group. Tied bits resolve to 0, and long texts
    are hashed in full. Columns other than ``doc_id`` and ``text`` are ignored. Empty input gives empty output.
    """

    shingle_words: int = 3
    max_distance: int = 2

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest non-null id in its group."""
        component_id = col("leader.doc_id").alias("component_id")
        return self._with_leaders(docs).select(
            "key.doc_id", "fingerprint", component_id
        )

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one unchanged row per group, keeping the smallest id (nulls last)."""
        key = get_unused_column_name(docs, "key")
        canonical = (
            self._with_leaders(docs)
            .filter(col("key") == col("leader"))
            .select(col("key").alias(key))
        )
        return (
            docs.withColumn(key, document_key())
            .join(canonical, key, "left_semi")
            .dropDuplicates([key])
            .drop(key)
        )

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key`` and ``fingerprint``, with the key of its group's canonical row as ``leader``."""
        compute_fingerprints = partial(
            shingle_fingerprints, shingle_words=self.shingle_words
        )
        fingerprint = batches.apply_text_udf(
            docs.sparkSession, compute_fingerprints, "long"
        )
        hashed = materialize(
            docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
        )
        min_key = F.min(
            struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
        ).alias("first")
        distinct = materialize(
            hashed.groupBy("fingerprint").agg(min_key, count("*").alias("rows"))
        )

        edges = PigeonholeIndex.fit(distinct, self.max_distance).neighbours(distinct)
        parents = connected_components(edges.withColumnRenamed("fingerprint", "node"))
        linked = parents.select(
            explode(array("node", "parent")).alias("fingerprint"), "parent"
        ).distinct()
        dupes = distinct.join(linked, "fingerprint", "left").filter(
            (col("rows") > 1) | col("parent").isNotNull()
        )
        members = materialize(
            dupes.select(
                "fingerprint", "first", coalesce("parent", "fingerprint").alias("group")
            )
        )
        canonical = members.groupBy("group").agg(F.min("first")["key"].alias("leader"))
        key_lookup = lookup_join(members, canonical, ["group"]).select(
            "fingerprint", "leader"
        )
        return lookup_join(hashed, key_lookup, ["fingerprint"], "left").withColumn(
            "leader", coalesce("leader", "key")
        )

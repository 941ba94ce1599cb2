"""Weighted SimHash fingerprints (Charikar, 2002) and neighbour search with permuted block tables (Manku et al., 2007).

Implemented entirely with built-in Spark expressions.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    expr,
    forall,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from parcelcast.llm.corpus import text_or_empty, split_words
from parcelcast.llm.hamming import (
    FINGERPRINT_BITS,
    ENTRIES_PER_PAGE,
    PagedIndex,
    bit_mask,
    hamming_distance,
)
from parcelcast.runtime import materialize

MAX_TERM_WEIGHT = 24

# The counters for bits i and i + 32 are packed into the low and high halves of one 64-bit sum.
_HALF_BITS = FINGERPRINT_BITS // 2


def weighted_simhash(docs: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys`` and a 64-bit SimHash ``fingerprint`` for each distinct combination of keys and ``text``.

    Terms are lowercased word bigrams. Each occurrence votes for the set bits of its hash and against the rest.
    Votes are weighted by term length, capped at ``MAX_TERM_WEIGHT``, because terms shared by unrelated texts
    tend to be short. No corpus statistics are used, so fingerprints are comparable across runs.
    Ties resolve to 0, so null or blank text hashes to all zeros. Rows with the same keys and text share one set
    of counters, which can hold about 1 GB of text; duplicates under different keys do not count towards this limit.
    """
    group_key = struct(
        struct(*keys).alias("keys"), xxhash64(text_or_empty()).alias("content")
    )
    words_df = docs.select(
        group_key.alias("identity"), split_words(lower(text_or_empty())).alias("word")
    )
    next_words = F.slice("word", 2, size("word")).alias("successor")
    bigrams = words_df.select("identity", inline_outer(arrays_zip("word", next_words)))
    term_length = sum(
        coalesce(octet_length(column), lit(0)) for column in ("word", "successor")
    )
    weight = least(term_length, lit(MAX_TERM_WEIGHT)).cast("long")
    term_hashes = bigrams.select(
        "identity", xxhash64("word", "successor").alias("hash"), weight.alias("weight")
    )
    pair_mask = 1 | 1 << _HALF_BITS
    bit_sums = [
        expr(f"sum((shiftright(hash, {bit}) & {pair_mask}) * weight)")
        for bit in range(_HALF_BITS)
    ]
    totals = term_hashes.groupBy("identity").agg(
        array(*bit_sums).alias("in_favour"), F.sum("weight").alias("cast")
    )

    def append_bit(acc: Column, bit: Column) -> Column:
        shifted_sum = call_function(
            "shiftrightunsigned",
            col("in_favour")[bit % _HALF_BITS],
            bit - bit % _HALF_BITS,
        )
        majority_bit = (
            2 * shifted_sum.bitwiseAND(2**_HALF_BITS - 1) > col("cast")
        ).cast("long")
        return shiftleft(acc, 1).bitwiseOR(majority_bit)

    fingerprint = aggregate(
        sequence(lit(FINGERPRINT_BITS - 1), lit(0)), lit(0).cast("long"), append_bit
    )
    return totals.select("identity.keys.*", fingerprint.alias("fingerprint"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical fingerprints and about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def build_table_masks(radius: int, num_blocks: int) -> list[int]:
    """Build the key mask for each table. For any ``radius`` differing blocks, at least one mask excludes them all."""
    block_bits = [
        range(
            FINGERPRINT_BITS * block // num_blocks,
            FINGERPRINT_BITS * (block + 1) // num_blocks,
        )
        for block in range(num_blocks)
    ]
    return [
        bit_mask(bit for bits in key_blocks for bit in bits)
        for key_blocks in combinations(block_bits, num_blocks - radius)
    ]


def find_neighbours_within_radius(
    fingerprints: DataFrame,
    radius: int,
    num_blocks: int | None = None,
    page_entries: int = ENTRIES_PER_PAGE,
) -> DataFrame:
    """Find the ``neighbours`` within Hamming distance ``radius`` of each distinct, non-null ``fingerprint``.

    A fingerprint's neighbours may be split across several rows, but each appears once. Results are exact for any
    ``num_blocks``. By default each table is keyed on half the bits, which scales to billions of fingerprints.
    """
    num_blocks = num_blocks or max(2 * radius, 1)
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            "the radius must be at least 0 and less than the number of blocks"
        )
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    all_masks = lit(build_table_masks(radius, num_blocks)).cast("array<long>")
    fingerprint = col("fingerprint")
    tables = distinct_df.select(
        fingerprint, posexplode(all_masks).alias("table", "mask")
    )
    entries = tables.select(
        "table", fingerprint.bitwiseAND(col("mask")).alias("key"), fingerprint
    )

    def is_first_matching_table(neighbour: Column) -> Column:
        previous_masks = F.slice(all_masks, 1, col("table"))
        return forall(
            previous_masks,
            lambda mask: neighbour.bitwiseXOR(fingerprint).bitwiseAND(mask) != 0,
        )

    matches = PagedIndex.of(entries, page_entries).probe_with_own_entries(radius)
    return matches.select(
        fingerprint, F.filter("neighbours", is_first_matching_table).alias("neighbours")
    ).filter(size("neighbours") > 0)

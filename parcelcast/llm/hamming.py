"""Hamming distance search over a bucketed index of 64-bit fingerprints."""

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from itertools import combinations
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from parcelcast.operators.lookup import lookup_join
from parcelcast.runtime import materialize

FINGERPRINT_BITS = 64
ENTRIES_PER_PAGE = 512

_BUCKET_COLUMNS = ("table", "key")
_SINGLE_PAGE_ID = 0


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    unsigned = sum(1 << int(bit) for bit in bits)
    return (
        unsigned - 2**FINGERPRINT_BITS
        if unsigned >> (FINGERPRINT_BITS - 1)
        else unsigned
    )


def generate_flip_masks(bits: Collection[int], max_flips: int) -> list[int]:
    """Generate every mask with at most ``max_flips`` of the given bits set."""
    return [
        bit_mask(subset)
        for num_flips in range(max_flips + 1)
        for subset in combinations(bits, num_flips)
    ]


def count_flip_masks(num_bits: int, max_flips: int) -> int:
    """Count the masks that ``generate_flip_masks`` would return for ``num_bits`` bits."""
    return sum(math.comb(num_bits, num_flips) for num_flips in range(max_flips + 1))


@dataclass(frozen=True)
class PagedIndex:
    """Fingerprint index that stores each bucket's ``entries`` in ``pages`` of bounded size.

    A bucket is identified by ``table`` and ``key``. Skewed buckets, listed in ``crowded``, are hash-partitioned
    into multiple pages that are distributed across tasks.
    """

    crowded: DataFrame
    pages: DataFrame

    @classmethod
    def of(cls, entries: DataFrame, page_entries: int = ENTRIES_PER_PAGE) -> Self:
        """Build an index from distinct (``table``, ``key``, ``fingerprint``) rows."""
        page_count = ceil(count("*") / page_entries).alias("pages")
        skewed_buckets = materialize(
            entries.groupBy(*_BUCKET_COLUMNS).agg(page_count).filter(col("pages") > 1)
        )
        page_id = coalesce(
            pmod(xxhash64("fingerprint"), "pages") + 1, lit(_SINGLE_PAGE_ID)
        )
        paged_df = lookup_join(
            entries, skewed_buckets, _BUCKET_COLUMNS, "left"
        ).withColumn("page", page_id)
        return cls(
            skewed_buckets,
            paged_df.groupBy(*_BUCKET_COLUMNS, "page").agg(
                collect_list("fingerprint").alias("entries")
            ),
        )

    def probe(self, probes: DataFrame, radius: int) -> DataFrame:
        """Find other fingerprints within ``radius`` in each probe's bucket, as disjoint ``neighbours`` arrays.

        Each probe scans its bucket's pages or enumerates the values within half the radius, whichever are fewer.
        Both strategies are exact; the second bounds the work per probe even in buckets with many near duplicates.
        """
        sized_probes = lookup_join(probes, self.crowded, _BUCKET_COLUMNS, "left")
        is_dense = coalesce("pages", lit(1)) > float(
            count_flip_masks(FINGERPRINT_BITS, radius - radius // 2)
        )
        if self.crowded.filter(is_dense).count() == 0:
            return self._visit_pages(sized_probes, radius)
        sized_probes = materialize(sized_probes)
        dense_pages = lookup_join(
            self.pages, self.crowded.filter(is_dense), _BUCKET_COLUMNS
        )
        dense_matches = _join_meet_in_the_middle(
            sized_probes.filter(is_dense), _explode_entries(dense_pages), radius
        )
        return self._visit_pages(sized_probes.filter(~is_dense), radius).unionByName(
            dense_matches
        )

    def probe_with_own_entries(self, radius: int) -> DataFrame:
        """Self-join the index using :meth:`probe`, skipping single-entry buckets because they cannot match."""
        candidate_pages = materialize(
            self.pages.filter((size("entries") > 1) | (col("page") != _SINGLE_PAGE_ID))
        )
        return replace(self, pages=candidate_pages).probe(
            _explode_entries(candidate_pages), radius
        )

    def _visit_pages(self, sized_probes: DataFrame, radius: int) -> DataFrame:
        fingerprint = col("fingerprint")
        page_ids = coalesce(sequence(lit(1), "pages"), lit([_SINGLE_PAGE_ID]))
        page_probes = sized_probes.withColumn("page", explode(page_ids))
        neighbours = F.filter(
            "entries",
            lambda entry: (hamming_distance(entry, fingerprint) <= radius)
            & (entry != fingerprint),
        )
        matches = page_probes.join(self.pages, [*_BUCKET_COLUMNS, "page"]).select(
            "table", fingerprint, neighbours.alias("neighbours")
        )
        return matches.filter(size("neighbours") > 0)


def _explode_entries(pages: DataFrame) -> DataFrame:
    return pages.select(*_BUCKET_COLUMNS, explode("entries").alias("fingerprint"))


def _join_meet_in_the_middle(
    probes: DataFrame, entries: DataFrame, radius: int
) -> DataFrame:
    """Join probes to entries on the midpoints reached by flipping up to half of ``radius`` bits on each side.

    Two fingerprints share a midpoint if and only if they are within the radius. The number of fingerprints per
    midpoint is bounded by the radius alone, so group sizes stay bounded as the data grows.
    """
    fingerprint = col("fingerprint")

    def explode_midpoints(df: DataFrame, max_flips: int) -> DataFrame:
        masks = lit(generate_flip_masks(range(FINGERPRINT_BITS), max_flips)).cast(
            "array<long>"
        )
        return df.select(
            *_BUCKET_COLUMNS,
            fingerprint,
            explode(transform(masks, lambda mask: fingerprint.bitwiseXOR(mask))).alias(
                "at"
            )
        )

    entries_by_midpoint = (
        explode_midpoints(entries, radius // 2)
        .groupBy(*_BUCKET_COLUMNS, "at")
        .agg(collect_list(fingerprint).alias("entries"))
    )
    matches = explode_midpoints(probes, radius - radius // 2).join(
        entries_by_midpoint, [*_BUCKET_COLUMNS, "at"]
    )
    pairs = matches.select(
        "table", fingerprint, explode("entries").alias("entry")
    ).filter(col("entry") != fingerprint)
    return pairs.groupBy("table", fingerprint).agg(
        collect_set("entry").alias("neighbours")
    )

"""Mix sources to target weights, producing shards that each resemble a random sample of the whole mixture.

Each source's documents are hashed into blocks. The blocks are permuted again on every pass over the source
and sampled in that order until its target is met, which determines its quota. A splitting tree distributes the
quotas across shards, and each shard shuffles its own documents. Planning uses only document sizes; texts move
only when the mixture is written. Everything here runs as built-in Spark expressions.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from parcelcast.llm.corpus import (
    document_key,
    get_unused_column_name,
    text_or_empty,
    word_count,
)
from parcelcast.llm.splitting_tree import assign_to_shards
from parcelcast.operators.ordered import OrderedGroups
from parcelcast.runtime import materialize

# Limit the number of sources because the sources table is broadcast and populates the root of the splitting tree.
MAX_SOURCES = 100_000


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, in code point order with nulls last."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, "source"), lit(float(default)))


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: its ``sources``, ``documents`` with their sizes, and one ``placements`` row per document use."""

    sources: DataFrame
    documents: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source size and target, words ``taken`` and ``shards``."""
        usage_by_key = self.placements.groupBy("key").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        doc_usage = _join_sources(self.documents, self.sources).join(
            usage_by_key, "key", "left"
        )
        return doc_usage.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            coalesce("shards", array()).alias("shards"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to its original input: one row per placement, with its ``shard``, shuffled within shards."""
        key_col = get_unused_column_name(docs, "key")
        placement_col = get_unused_column_name(docs, "place")
        placement = struct("shard", "order", "words", "size")
        placements = self.placements.select(
            col("key").alias(key_col), placement.alias(placement_col)
        )
        shard, order, words, size = (
            col(placement_col)[name] for name in ("shard", "order", "words", "size")
        )
        truncated = array_join(
            F.slice(split("text", r"(?<=\S)(?=\s)"), 1, words.cast("int")), ""
        )
        joined = docs.withColumn(key_col, document_key("source")).join(
            placements, key_col
        )
        sharded = joined.withColumns(
            {
                "text": when(words < size, truncated).otherwise(col("text")),
                "shard": shard,
            }
        )
        return (
            sharded.repartition("shard")
            .sortWithinPartitions("shard", order)
            .drop(key_col, placement_col)
        )


@dataclass(frozen=True)
class Mixer:
    """Plans a mixture of ``share`` times the corpus word count, allocated to the sources by ``weight``.

    Each target is capped at ``max_repeats`` times its source's size; the excess is redistributed by weight.
    If ``exact``, the last document sampled from each source is truncated at the word that meets the target.
    Otherwise it is included in full or dropped, whichever is closer to the target.
    """

    weight: Column
    share: float = 1.0
    max_repeats: int = 3
    exact: bool = True
    block_words: int = 4096
    shard_words: int = 2**21
    min_shards: int = 16
    seed: int = 0

    def plan(self, docs: DataFrame) -> Mixture:
        """Plan a mixture from rows with ``doc_id``, ``text`` and ``source``.

        Null is treated as a regular source. Null and wordless texts have size 0 and are never sampled. Duplicate rows
        all count and are kept or dropped together. Other columns are ignored, and empty input gives an empty mixture.
        """
        sized = docs.select(
            document_key("source").alias("key"),
            "source",
            word_count(text_or_empty()).alias("size"),
        )
        documents = materialize(
            sized.groupBy("key", "source", "size").agg(F.count("*").alias("copies"))
        )
        sources, word_budget = self._targets(documents)
        block = pmod(xxhash64(lit(self.seed), "key"), "blocks")
        block_docs = (
            _join_sources(documents, sources)
            .filter(col("size") > 0)
            .withColumn("block", block)
        )

        draws = self._draw_blocks(block_docs)
        quotas = draws.groupBy("source_no").agg(F.count("*").alias("quota"))
        shards = assign_to_shards(
            quotas,
            max(self.min_shards, math.ceil(word_budget / self.shard_words)),
            self.seed,
        )
        sampled_docs = block_docs.join(
            draws.join(shards.hint("merge"), ["source_no", "draw"]),
            ["source_no", "block"],
        )
        return Mixture(sources, documents, materialize(self._fill_blocks(sampled_docs)))

    def _targets(self, documents: DataFrame) -> tuple[DataFrame, float]:
        """Return the sources table with per-source targets, and the mixture's total word budget."""
        sizes = materialize(
            documents.groupBy("source").agg(
                F.sum(_total_copy_words()).alias("source_size")
            )
        )
        count, total = sizes.agg(F.count("*"), F.sum("source_size")).first()
        if count > MAX_SOURCES:
            raise ValueError(
                f"there are {count} sources; group them into at most {MAX_SOURCES}"
            )
        word_budget = self.share * (total or 0)
        weight = col("weight")
        cap = self.max_repeats * col("source_size")
        global_window = Window.partitionBy(lit(0))
        name_window = global_window.orderBy(asc_nulls_last("source"))
        numbered = sizes.withColumn("source_no", row_number().over(name_window) - 1)
        # Water-filling: sources reach their caps in this order. Each row computes the words per unit of weight assuming
        # only the preceding sources are capped. A wrong assumption underestimates, so the maximum is the true level.
        headroom_window = global_window.orderBy(
            try_divide(cap, weight).asc_nulls_last(), "source_no"
        )
        capped_words = F.sum(cap).over(headroom_window) - cap
        uncapped_weight = (
            F.sum(weight).over(global_window)
            - F.sum(weight).over(headroom_window)
            + weight
        )
        level = when(
            weight > 0, (word_budget - capped_words) / uncapped_weight
        ).otherwise(0.0)
        levels = numbered.withColumn("weight", self.weight).withColumn("level", level)
        target = least(cap.cast("double"), weight * F.max("level").over(global_window))
        n_blocks = floor(col("source_size") / self.block_words) + 1
        return (
            materialize(
                levels.withColumns({"target": target, "blocks": n_blocks}).drop("level")
            ),
            word_budget,
        )

    def _draw_blocks(self, block_docs: DataFrame) -> DataFrame:
        """Sample each source's blocks, with their ``draw`` index and the word budget left before each as ``room``."""
        passes = explode(sequence(lit(1), ceil(col("target") / col("source_size"))))
        by_block = block_docs.filter(col("target") > 0).groupBy(
            "source_no", "source_size", "target", "block"
        )
        blocks = by_block.agg(F.sum(_total_copy_words()).alias("words")).withColumn(
            "pass_no", passes
        )
        order = [
            col("pass_no"),
            xxhash64(lit(self.seed), "source_no", "pass_no", "block"),
            col("block"),
        ]
        totals = OrderedGroups.of(blocks, ["source_no"], order).running_totals(
            draws=lit(1), reached=col("words")
        )
        remaining_words = F.round("target").cast("long") - col("reached") + col("words")
        draws = totals.select(
            "source_no",
            "block",
            (col("draws") - 1).alias("draw"),
            remaining_words.alias("room"),
        )
        return materialize(draws.filter(col("room") > 0))

    def _fill_blocks(self, sampled_docs: DataFrame) -> DataFrame:
        order = xxhash64(lit(self.seed), "key", "draw")
        size = col("size")
        block_window = Window.partitionBy("source_no", "block", "draw").orderBy(
            order, "key"
        )
        budget_per_copy = (
            col("room") - F.sum(_total_copy_words()).over(block_window)
        ) / col("copies") + size
        words = (
            least(size, floor(budget_per_copy))
            if self.exact
            else when(2 * budget_per_copy >= size, size)
        )
        placements = sampled_docs.select(
            "key", "shard", order.alias("order"), words.alias("words"), "size"
        )
        return placements.filter(col("words") > 0)


def _total_copy_words() -> Column:
    return col("size") * col("copies")


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    return documents.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )

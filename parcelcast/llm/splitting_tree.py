"""Distribute exact block quotas across shards using a tree of multivariate hypergeometric draws.

Each node covers a range of shards and holds their block count per source. It samples its left child's blocks
without replacement and assigns the rest to its right child. This gives the same distribution as a global shuffle
(Sanders et al., 2018) without communication between nodes. Each draw is seeded by a hash of its position in the
tree, so results are deterministic across reruns and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

# Outcomes more than this many standard deviations, plus the margin, from the mean have probability below 1e-15.
_DEVIATIONS, _MARGIN = 9, 20
_LEVELS_PER_STAGE = 8


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws without replacement.

    Computes unnormalised log probabilities from the ratio of successive outcome probabilities, then applies
    the Gumbel-max trick, which selects each outcome with exactly its probability.
    """
    mean = draws * (successes / population)
    half_width = _DEVIATIONS * sqrt(mean) + _MARGIN
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - half_width)
    )
    upper_bound = least(successes, draws, ceil(mean + half_width))

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2**52
        best = greatest(
            acc["best"], build_candidate(acc["log_odds"] - log(-log(uniform)), k)
        )
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return struct(
            (acc["log_odds"] + log(ratio)).alias("log_odds"), best.alias("best")
        )

    def build_candidate(gumbel_score: Column, outcome: Column) -> Column:
        return struct(
            gumbel_score.alias("noisy_odds"), outcome.cast("long").alias("outcome")
        )

    initial = struct(
        lit(0.0).alias("log_odds"),
        build_candidate(lit(float("-inf")), lit(0)).alias("best"),
    )
    return aggregate(sequence(lower_bound, upper_bound), initial, update_argmax)[
        "best"
    ]["outcome"]


def assign_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each (``source_no``, ``draw``) pair, with ``draw`` in [0, ``quota``) for each source.

    Shard sizes differ by at most one block. Each tree node is one row, with an entry per source that has blocks in it.
    """
    entry = struct(
        "source_no",
        lit(0).cast("long").alias("first"),
        col("quota").cast("long").alias("count"),
    )
    nodes = quotas.filter(col("quota") > 0).agg(
        lit(0).cast("long").alias("shard"),
        lit(num_shards).cast("long").alias("shards"),
        F.sum("quota").alias("blocks"),
        sort_array(collect_list(entry)).alias("entries"),
    )
    remaining = _remaining_draws_by_source(seed)
    children = inline(_split_node())
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("undrawn", remaining)
            .select(children)
            .filter(col("blocks") > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism
            )
    draws = sequence("first", col("first") + col("count") - 1)
    return nodes.select("shard", inline("entries")).select(
        "source_no", explode(draws).alias("draw"), "shard"
    )


def _remaining_draws_by_source(seed: int) -> Column:
    """Return the number of blocks the left child still needs, initially and after sampling from each source."""

    def sample_source(acc: Column, entry: Column) -> Column:
        needed = element_at(acc["undrawn"], -1)
        draw_seed = xxhash64(lit(seed), "shard", "shards", entry["source_no"])
        drawn = sample_hypergeometric(
            acc["population"], entry["count"], needed, draw_seed
        )
        remaining = array_append(acc["undrawn"], needed - drawn)
        return struct(
            (acc["population"] - entry["count"]).alias("population"),
            remaining.alias("undrawn"),
        )

    left_blocks = expr(
        "blocks div shards * (shards div 2) + least(blocks % shards, shards div 2)"
    )
    initial = struct(
        col("blocks").alias("population"), array(left_blocks).alias("undrawn")
    )
    return aggregate("entries", initial, sample_source)["undrawn"]


def _split_node() -> Column:
    """Split a node into two children with disjoint draw ranges. The left child gets each source's first draws."""
    remaining = col("undrawn")
    left_shards = expr("shards div 2")

    def left_entry(entry: Column, index: Column) -> Column:
        return entry.withField("count", remaining[index] - remaining[index + 1])

    def right_entry(entry: Column, index: Column) -> Column:
        drawn = remaining[index] - remaining[index + 1]
        return entry.withField("first", entry["first"] + drawn).withField(
            "count", entry["count"] - drawn
        )

    def node(shard: Column, shards: Column, blocks: Column, entries: Column) -> Column:
        nonzero = F.filter(entries, lambda entry: entry["count"] > 0)
        return struct(
            shard.alias("shard"),
            shards.alias("shards"),
            blocks.alias("blocks"),
            nonzero.alias("entries"),
        )

    shard = col("shard")
    shards = col("shards")
    blocks = col("blocks")
    return array(
        node(shard, left_shards, remaining[0], transform("entries", left_entry)),
        node(
            shard + left_shards,
            shards - left_shards,
            blocks - remaining[0],
            transform("entries", right_entry),
        ),
    )

"""Quality rules with risk-controlled cutoffs, based on Learn then Test (Angelopoulos et al., 2021).

Each rule rejects texts in which a ratio exceeds a cutoff. Nothing is fitted to the labels beforehand, so all
labelled documents serve as the holdout set. Within each stratum, a rule's cutoffs are tested from lenient to
strict with an exact binomial test on the number of false rejections. Fixed-sequence testing needs no
multiple-testing correction; a Bonferroni correction is applied across strata and rules. The guarantee therefore
holds simultaneously for all passing cutoffs, so the same labels can be used to select among them.

This module uses only built-in Spark expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    log,
    log1p,
    min_by,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from parcelcast.llm.corpus import get_unused_column_name
from parcelcast.operators.lookup import lookup_join
from parcelcast.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_GRID_STEPS = 200


def standard_rules() -> dict[str, Column]:
    """Return the default rules: ratios in [0, 1] over ``with_measures`` columns, where higher means lower quality."""
    return {
        "symbols": try_divide("n_symbols", "word_chars"),
        "non_letters": 1 - try_divide("n_letters", "word_chars"),
        "capitals": try_divide("n_capitals", "n_letters"),
        "duplicate_lines": try_divide("n_dup_lines", "n_lines"),
    }


def fails_base_rules() -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of the calibrated cutoffs."""
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def max_allowed_rejections(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if there is none."""

    def accumulate_cdf(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + exp(acc["log_mass"])
        log_mass = acc["log_mass"] + log((trials - k) / (k + 1) * (risk / (1 - risk)))
        return build_state(
            log_mass, cdf, when(cdf <= alpha, k).otherwise(acc["allowed"])
        )

    def build_state(log_mass: Column, cdf: Column, allowed: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"),
            cdf.alias("tail"),
            allowed.cast("long").alias("allowed"),
        )

    initial_state = build_state(trials * log1p(lit(-risk)), lit(0.0), lit(-1))
    return aggregate(
        sequence(lit(0), ceil(trials * risk)), initial_state, accumulate_cdf
    )["allowed"]


@dataclass(frozen=True)
class CalibratedCutoffs:
    """Calibrated rules. ``table`` has one row per ``stratum`` and ``rule`` for which a cutoff passed the test.

    Each row holds the ``cutoff``, the number of ``good`` documents tested, and the good and bad rejection counts.
    The null stratum pools all texts and is the fallback for rows whose stratum is null or has no cutoffs.
    """

    table: DataFrame
    stratum: str
    rules: Mapping[str, Column]

    def judge(self, docs: DataFrame) -> DataFrame:
        """Apply the rules, adding ``base_failed``, ``failed_rules`` (rule names) and ``kept`` (true if all pass).

        A null or empty text fails the base rules. A ratio equal to its cutoff passes. The three output columns
        are replaced if present. All other columns and all rows, including duplicates, are preserved.
        """
        key = get_unused_column_name(docs, "stratum")
        cutoffs_col = get_unused_column_name(docs, "cutoffs")
        per_rule = struct(
            *(
                F.max(when(col("rule") == name, col("cutoff"))).alias(name)
                for name in self.rules
            )
        )
        by_stratum = self.table.groupBy(col("stratum").alias(key)).agg(
            per_rule.alias(cutoffs_col)
        )
        pooled_cutoffs = (
            self.table.filter(col("stratum").isNull()).agg(per_rule).first()[0]
        )
        cutoffs = {
            name: coalesce(col(cutoffs_col)[name], lit(pooled_cutoffs[name]))
            for name in self.rules
        }
        failed = array_compact(
            array(
                *(
                    when(ratio > cutoffs[name], name)
                    for name, ratio in self.rules.items()
                )
            )
        )
        joined = lookup_join(
            docs.withColumn(key, col(self.stratum).cast("string")),
            by_stratum,
            [key],
            "left",
        )
        flagged = joined.withColumns(
            {"base_failed": fails_base_rules(), "failed_rules": failed}
        )
        return flagged.withColumn(
            "kept", ~col("base_failed") & (size("failed_rules") == 0)
        ).drop(key, cutoffs_col)


@dataclass(frozen=True)
class RiskControl:
    """Bounds each stratum's false rejection rate by ``max_false_rejection``, with probability ``confidence``.

    The guarantee covers good texts that pass the base rules, assuming the labelled ones are a random sample.
    Null strata and strata with too few labels to pass a test fall back to cutoffs calibrated on all labelled texts.
    The fallback guarantee holds for the whole corpus, not for each stratum that uses it. The base rules apply
    alone only if the pooled labels are also insufficient. Among the passing cutoffs, the one with the lowest cost
    on the labels is selected, where one false rejection costs as much as ``rejection_cost`` false acceptances.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.9
    rejection_cost: int = 50
    rules: Mapping[str, Column] = field(default_factory=standard_rules)

    def calibrate(self, docs: DataFrame, labels: DataFrame) -> CalibratedCutoffs:
        """Calibrate cutoffs on all ``with_measures`` output rows that have a ``label`` (1 for good, 0 for bad)."""
        histogram, num_strata = self._tested_strata(self._histogram(docs, labels))
        rule_window = Window.partitionBy("stratum", "rule")
        higher = rule_window.orderBy(desc("step")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        # Each row represents the cutoffs from its step up to the next non-empty bin, which all reject the same texts.
        candidates = histogram.select(
            "stratum",
            "rule",
            (
                (
                    col("step")
                    + coalesce(F.min("step").over(higher) - 1, lit(_GRID_STEPS))
                )
                / 2
            ).alias("middle"),
            *(
                coalesce(F.sum(label).over(higher), lit(0)).alias(f"{label}_rejected")
                for label in ("good", "bad")
            ),
        )
        valid = candidates.join(
            self._allowances(histogram, num_strata), "stratum"
        ).filter("good_rejected <= allowed")
        cost = self.rejection_cost * col("good_rejected") - col("bad_rejected")
        record = struct(
            (col("middle") / _GRID_STEPS).alias("cutoff"),
            "good",
            "good_rejected",
            "bad_rejected",
        )
        best = valid.groupBy("stratum", "rule").agg(
            min_by(record, struct(cost, -col("middle"))).alias("best")
        )
        table = best.select(col("stratum.name").alias("stratum"), "rule", "best.*")
        return CalibratedCutoffs(materialize(table), self.stratum, self.rules)

    def _histogram(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Count good and bad texts by stratum, rule and ``step``, the strictest grid cutoff that a text passes."""
        steps = (
            struct(
                lit(name).alias("rule"),
                ceil(coalesce(ratio, lit(0)) * _GRID_STEPS).alias("step"),
            )
            for name, ratio in self.rules.items()
        )
        eligible = docs.filter(~fails_base_rules())
        binned = eligible.select(
            "doc_id", _stratum_key(col(self.stratum)), array(*steps).alias("steps")
        )
        labelled = binned.join(labels.select("doc_id", "label"), "doc_id").select(
            "stratum", "label", inline("steps")
        )
        good_count = F.sum("label").alias("good")
        bad_count = F.sum(1 - col("label")).alias("bad")
        return materialize(
            labelled.groupBy("stratum", "rule", "step").agg(good_count, bad_count)
        )

    def _tested_strata(self, histogram: DataFrame) -> tuple[DataFrame, int]:
        """Return the histograms and count of the strata to test: those large enough to pass, plus the pooled one."""
        non_null = histogram.filter(col("stratum.name").isNotNull())
        eligible_strata = self._allowances(
            non_null, _count_strata(non_null) + 1
        ).filter("allowed >= 0")
        grouped = histogram.groupBy(_stratum_key(lit(None)), "rule", "step")
        pooled = grouped.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        tested = materialize(
            non_null.join(eligible_strata, "stratum", "left_semi").unionByName(pooled)
        )
        return tested, _count_strata(tested)

    def _allowances(self, histogram: DataFrame, num_strata: int) -> DataFrame:
        """Return each stratum's ``good`` text count and the maximum number of false rejections allowed per rule."""
        risk = self.max_false_rejection / len(self.rules)
        alpha = (1 - self.confidence) / (max(num_strata, 1) * len(self.rules))
        first_rule_histogram = histogram.filter(col("rule") == next(iter(self.rules)))
        good_counts = first_rule_histogram.groupBy("stratum").agg(
            F.sum("good").alias("good")
        )
        return materialize(
            good_counts.withColumn(
                "allowed", max_allowed_rejections(col("good"), risk, alpha)
            )
        )


def _stratum_key(name: Column) -> Column:
    # Wrap the name in a struct to make the join key null-safe.
    return struct(name.cast("string").alias("name")).alias("stratum")


def _count_strata(histogram: DataFrame) -> int:
    return histogram.select("stratum").distinct().count()

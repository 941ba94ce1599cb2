"""Stratified splits and folds with exact sizes.

Within each label, rows are ranked by ``id`` or by a seeded hash of it, then bucketed at exact rank
boundaries. Only the boundary values are computed, so assigning a row takes a comparison and does not
sort or shuffle the rows. The hash of a 64-bit id is one-to-one, so distinct ids never collide.

Input DataFrames must have a unique ``id`` and a ``label`` of 0 or 1.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from parcelcast.operators.quantiles import values_at_ranks
from parcelcast.runtime import create_small_df
from parcelcast.schema import SEED

HOLDOUT_DIVISOR = 5
SHUFFLED_FOLDS = 10
ORDERED_FOLDS = 5

LabelCounts = Mapping[int, int]
BoundaryFn = Callable[[LabelCounts], dict[int, list[int]]]


def allocate_holdout_counts(label_counts: LabelCounts) -> dict[int, int]:
    """Allocate a 20% holdout, rounded up, across labels by the largest remainder method. Ties favour label 0."""
    total = sum(label_counts.values())
    holdout_size = _ceiling_division(total, HOLDOUT_DIVISOR)
    quota = {
        label: holdout_size * count // total if count else 0
        for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (
            quota[label] * total - holdout_size * label_counts[label],
            label,
        ),
    )
    for label in by_remainder[: holdout_size - sum(quota.values())]:
        quota[label] += 1
    return quota


def with_train_test_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column: ``test`` for a stratified random 20% of rows and ``train`` for the rest."""

    def get_boundaries(label_counts: LabelCounts) -> dict[int, list[int]]:
        return {
            label: [test_count]
            for label, test_count in allocate_holdout_counts(label_counts).items()
        }

    return df.withColumn(
        "split",
        lit(["test", "train"])[
            _bucket_by_rank(df, _random_sort_key("split", seed), get_boundaries)
        ],
    )


def with_validation_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Split like :func:`with_train_test_split`, but assign 20% of the training rows to ``validation``."""

    def get_boundaries(label_counts: LabelCounts) -> dict[int, list[int]]:
        test_counts = allocate_holdout_counts(label_counts)
        validation_counts = allocate_holdout_counts(
            _subtract_counts(label_counts, test_counts)
        )
        return {
            label: [test_counts[label], test_counts[label] + validation_counts[label]]
            for label in label_counts
        }

    split_names = lit(["test", "validation", "train"])
    return df.withColumn(
        "split",
        split_names[
            _bucket_by_rank(df, _random_sort_key("split", seed), get_boundaries)
        ],
    )


def with_shuffled_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a random, zero-based ``fold`` column. Within a label, fold sizes differ by at most one."""
    return df.withColumn(
        "fold",
        _bucket_by_rank(
            df, _random_sort_key("fold", seed), _equal_size_boundaries(num_folds)
        ),
    )


def with_ordered_folds(df: DataFrame, num_folds: int) -> DataFrame:
    """Add a zero-based ``fold`` column in ``id`` order. Within a label, fold sizes differ by at most one."""
    return df.withColumn(
        "fold", _bucket_by_rank(df, col("id"), _equal_size_boundaries(num_folds))
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(col("split").isin(*splits))


def class_balance(df: DataFrame) -> DataFrame:
    """Return label counts and proportions for ``all`` rows and each :func:`with_validation_split` subset.

    ``train_full`` is all non-test rows, and ``balanced`` is ``train_full`` after oversampling. Sizes are
    derived from the label counts, so no sampling is needed.
    """
    label_counts = dict(df.groupBy("label").count().collect())
    test_counts = allocate_holdout_counts(label_counts)
    train_full_counts = _subtract_counts(label_counts, test_counts)
    validation_counts = allocate_holdout_counts(train_full_counts)
    subset_counts = {
        "all": label_counts,
        "train": _subtract_counts(train_full_counts, validation_counts),
        "validation": validation_counts,
        "test": test_counts,
        "train_full": train_full_counts,
        "balanced": {
            label: max(train_full_counts.values())
            for label, count in train_full_counts.items()
            if count
        },
    }
    balance_rows = [
        (subset, label, count, count / sum(counts.values()))
        for subset, counts in subset_counts.items()
        for label, count in counts.items()
        if count
    ]
    return create_small_df(
        df.sparkSession,
        balance_rows,
        "subset string, label int, row_count bigint, share double",
    )


def _subtract_counts(
    label_counts: LabelCounts, holdout_counts: LabelCounts
) -> dict[int, int]:
    return {
        label: count - holdout_counts[label] for label, count in label_counts.items()
    }


def _random_sort_key(salt: str, seed: int) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), col("id").cast("long"))


def _equal_size_boundaries(num_buckets: int) -> BoundaryFn:
    return lambda label_counts: {
        label: [
            _ceiling_division(bucket * count, num_buckets)
            for bucket in range(1, num_buckets)
        ]
        for label, count in label_counts.items()
    }


def _bucket_by_rank(df: DataFrame, sort_key: Column, boundary_fn: BoundaryFn) -> Column:
    """Return each row's bucket index: the number of its label's boundaries at or below its ``sort_key`` rank."""

    def get_valid_boundaries(label_counts: LabelCounts) -> dict[int, list[int]]:
        return {
            label: [rank for rank in ranks if rank < label_counts[label]]
            for label, ranks in boundary_fn(label_counts).items()
        }

    values_df = df.select("label", sort_key.alias("value"), lit(1).alias("row_count"))
    rank_stats = values_at_ranks(values_df, "label", get_valid_boundaries)
    bucket = lit(0)
    for label, ranks in get_valid_boundaries(
        {label: stats.count for label, stats in rank_stats.items()}
    ).items():
        label_bucket = sum(
            ((sort_key >= rank_stats[label].at[rank]).cast("int") for rank in ranks),
            lit(0),
        )
        bucket = when(col("label") == label, label_bucket).otherwise(bucket)
    return bucket


def _ceiling_division(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)

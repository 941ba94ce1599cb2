"""Publish versioned outputs atomically, so that a rerun supersedes the previous output.

An output is a directory of numbered versions. A version is committed once its marker file is written, and
readers use the latest committed version. An interrupted job therefore leaves either the old output or the
new one visible, never a partial write, and no job has to delete anything.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from parcelcast.runtime import new_scratch_dir, run_concurrently
from parcelcast.sources import files

MARKER = "_PUBLISHED"
REPORT_DECIMALS = 4

# Later versions are grouped into subdirectories of this size to keep listings small for long-running streams.
_SHELF_VERSIONS = 1000
_ENTRY_NAME = re.compile(r"v(\d+)-[0-9a-f]+|from-(\d+)")


def _iter_versions(spark: SparkSession, folder: str) -> Iterator[tuple[int, str]]:
    """Yield the number and path of each version, newest first. Subdirectories are listed lazily."""
    matches = filter(None, map(_ENTRY_NAME.fullmatch, files.list_names(spark, folder)))
    for number, name in sorted(
        ((int(match[1] or match[2]), match[0]) for match in matches), reverse=True
    ):
        path = f"{folder}/{name}"
        yield from (
            _iter_versions(spark, path)
            if name.startswith("from-")
            else [(number, path)]
        )


def published_versions(spark: SparkSession, folder: str) -> Iterator[tuple[int, str]]:
    """Yield the number and path of each committed version, newest first, with one path per number."""
    last_number = None
    for number, path in _iter_versions(spark, folder):
        if number != last_number and files.exists(spark, f"{path}/{MARKER}"):
            last_number = number
            yield number, path


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether the output has a committed version."""
    return any(published_versions(spark, folder))


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    for _, path in published_versions(spark, folder):
        return path
    raise FileNotFoundError(f"nothing has been published in {folder}")


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[str]:
    """Yield the path for a new version and commit it if the block exits without an error."""
    if number is None:
        number = 1 + next(
            (existing_number for existing_number, _ in _iter_versions(spark, folder)), 0
        )
    subdir = (
        f"/from-{number - number % _SHELF_VERSIONS:06d}"
        if number >= _SHELF_VERSIONS
        else ""
    )
    path = f"{folder}{subdir}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    yield path
    files.write_bytes(spark, f"{path}/{MARKER}", b"")


def publish_table(
    rows: DataFrame,
    folder: str,
    number: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as a new version of a Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    with new_version(spark, folder, number) as path:
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish each table under its name in ``folder`` concurrently, and return the published tables by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(publish_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish_table`."""
    return spark.read.parquet(current_version(spark, folder))


def write_leaderboard_csv(leaderboard: DataFrame, path: str) -> None:
    """Write one row per model to a single CSV file with a header, sorted by rank and with metrics rounded."""
    spark = leaderboard.sparkSession
    rounded_columns = {
        field.name: F.round(field.name, REPORT_DECIMALS)
        for field in leaderboard.schema
        if isinstance(field.dataType, DoubleType)
    }
    staging_dir = new_scratch_dir(spark)
    leaderboard.withColumns(rounded_columns).repartition(1).sortWithinPartitions(
        "place"
    ).write.csv(
        staging_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    (part_file,) = (
        name for name in files.list_names(spark, staging_dir) if name.endswith(".csv")
    )
    files.replace_bytes(
        spark, path, files.read_bytes(spark, f"{staging_dir}/{part_file}")
    )

"""Read tables as streams and run checkpointed streaming queries."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from parcelcast.schema import TABLES
from parcelcast.sources.tables import table_path

BYTES_PER_BATCH = 256 * 2**30

# Duplicates can arrive arbitrarily late, so there is no watermark to evict state. RocksDB keeps the state
# off-heap, and changelog checkpointing makes the cost of a checkpoint proportional to the batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a reader that ingests new files in size-limited micro-batches, regardless of file age."""
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table as a file stream, using ``schema`` if given and its declared schema otherwise."""
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches only that path.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", data_dir)
    return (
        file_stream(spark)
        .schema(schema or TABLES[name])
        .parquet(table_path(escaped_dir, f"{{{name}}}"))
    )


def run_streams(
    spark: SparkSession, folder: str, interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run the named queries, each resuming from its own checkpoint under ``folder``.

    Without ``interval``, the queries run sequentially, process the available data and stop. With a trigger
    interval such as ``"1 minute"``, they run concurrently until one of them is stopped or fails.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            with _temporary_state_settings(spark):
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{folder}/checkpoints/{name}"
                    )
                )
            if not interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that are unset in the session; a query copies them at startup."""
    with _settings_lock:
        missing_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)

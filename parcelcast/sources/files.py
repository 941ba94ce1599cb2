"""Helpers for small files on any Hadoop-compatible file system. There are no delete operations."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file and creating parent directories if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def replace_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Like :func:`write_bytes`, but via a sibling temp file and rename, so an interruption never truncates ``path``."""
    parent_dir, _, file_name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{file_name}.{uuid.uuid4().hex[:8]}"
    hadoop = spark._jvm.org.apache.hadoop.fs
    write_bytes(spark, temp_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(hadoop.Path(temp_path)), fs.makeQualified(hadoop_path), options
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()

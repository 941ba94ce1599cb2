"""Tests for reading export files and publishing outputs atomically."""

import gzip
from itertools import groupby
from pathlib import Path

import pytest
from parcelcast.runtime import resolve_output_dir
from parcelcast.sources import files, publish
from parcelcast.sources.publish import (
    is_published,
    new_version,
    publish_table,
    read_published,
)


def test_interrupted_replace_leaves_original_file_intact(spark, tmp_path, monkeypatch):
    def write_partial_then_fail(
        session, path, content, original_write=files.write_bytes
    ):
        original_write(session, path, content[:2])
        raise InterruptedError

    path = f"{tmp_path}/board.csv"
    for content in (b"first", b"second"):
        files.replace_bytes(spark, path, content)
    monkeypatch.setattr(files, "write_bytes", write_partial_then_fail)
    with pytest.raises(InterruptedError):
        files.replace_bytes(spark, path, b"third")
    assert files.read_bytes(spark, path) == b"second"


def test_temporary_output_dir_is_logged(spark, caplog):
    assert resolve_output_dir(spark) in caplog.text


def test_interrupted_publish_keeps_previous_version_and_deletes_nothing(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    (tmp_path / "keep.txt").write_text("someone else's file")
    assert not is_published(spark, output_dir)
    publish_table(spark.range(3), output_dir)
    with pytest.raises(InterruptedError), new_version(spark, output_dir) as path:
        spark.range(5).write.parquet(path)
        raise InterruptedError
    assert read_published(spark, output_dir).count() == 3
    publish_table(spark.range(7), output_dir)
    assert read_published(spark, output_dir).count() == 7
    assert (tmp_path / "keep.txt").exists() and Path(path).exists()


def test_latest_version_lookup_lists_only_one_version_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publish, "_SHELF_VERSIONS", 3)
    for _ in range(10):
        with new_version(spark, str(tmp_path)) as latest_path:
            continue
    assert [
        version for version, _ in publish.published_versions(spark, str(tmp_path))
    ] == list(range(10, 0, -1))
    list_calls, list_names = [], files.list_names
    monkeypatch.setattr(
        files, "list_names", lambda *args: list_calls.append(args) or list_names(*args)
    )
    assert (
        publish.current_version(spark, str(tmp_path)) == latest_path
        and len(list_calls) == 2
    )

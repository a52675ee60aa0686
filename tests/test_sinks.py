"""Outputs that a retry may write again are committed exactly once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from podium.sources.sinks import commit_once, committed_attempt, read_text, write_text_once


def test_retry_reuses_the_committed_attempt(spark, tmp_path):
    root = str(tmp_path / "batch=0")
    first = commit_once(spark, root, lambda path: spark.range(3).write.parquet(path))
    again = commit_once(spark, root, lambda path: pytest.fail("written twice"))
    assert first == again == committed_attempt(spark, root)
    assert spark.read.parquet(again).count() == 3


def test_failed_attempt_leaves_nothing_committed(spark, tmp_path):
    root = str(tmp_path / "batch=0")

    def broken(path):
        spark.range(3).write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError):
        commit_once(spark, root, broken)
    assert committed_attempt(spark, root) is None
    done = commit_once(spark, root, lambda path: spark.range(5).write.parquet(path))
    assert spark.read.parquet(done).count() == 5


def test_a_commit_made_meanwhile_wins(spark, tmp_path):
    root = str(tmp_path / "batch=0")
    other = []

    def slow(path):
        other.append(commit_once(spark, root, lambda p: spark.range(2).write.parquet(p)))
        spark.range(2).write.parquet(path)

    assert commit_once(spark, root, slow) == other[0]


def test_an_empty_marker_is_an_error(spark, tmp_path):
    root = tmp_path / "batch=0"
    root.mkdir()
    (root / "_COMMITTED").write_text("")
    with pytest.raises(RuntimeError, match="empty commit marker"):
        committed_attempt(spark, str(root))


def test_a_small_file_is_never_replaced(spark, tmp_path):
    path = str(tmp_path / "marker")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: write_text_once(spark, path, f"writer {i}"), range(8)))
    kept = read_text(spark, path)
    write_text_once(spark, path, "late writer")
    assert kept.startswith("writer ") and read_text(spark, path) == kept

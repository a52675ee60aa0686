"""Numbering the lines of a text log, however the text is cut into files and blocks."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from podium.sources import text_log
from podium.sources.sinks import write_table
from podium.sources.text_log import import_text_log

# Made-up lines: empty, repeated, padded, broken and non-Latin ones.
LINES = ['{"open": {}}', "", "  padded \t", "", "not json", "café 会议", '{"open": {}}'] * 60 + ["last"]


@pytest.mark.parametrize("files,block", [(1, "128m"), (1, "100b"), (7, "128m"), (7, "64b")])
def test_positions_follow_the_text(spark, tmp_path, files, block):
    source = tmp_path / "text"
    source.mkdir()
    step = -(-len(LINES) // files)
    for i in range(files):
        (source / f"part-{i:03}.txt").write_text("".join(f"{x}\n" for x in LINES[i * step:(i + 1) * step]), "utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = import_text_log(spark, str(source), str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in got) == list(enumerate(LINES, 1))


def test_lines_are_stored_packed_and_not_shuffled(spark, tmp_path, monkeypatch):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "part-0.txt").write_text("\n".join(LINES), "utf-8")
    plans = []
    monkeypatch.setattr(text_log, "write_table", lambda df, *a, **k: plans.append(df) or write_table(df, *a, **k))
    import_text_log(spark, str(tmp_path / "text"), str(tmp_path / "out"))
    joined = plans[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in joined
    for copy in ("read", "numbered"):
        for file in (tmp_path / "out" / copy).glob("*.parquet"):
            groups = pq.ParquetFile(file).metadata
            assert {groups.row_group(i).column(0).compression for i in range(groups.num_row_groups)} <= {"ZSTD"}
        assert list((tmp_path / "out" / copy).glob("*.zstd.parquet"))

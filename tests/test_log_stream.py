"""Landing arriving log files: every seq once, whatever is delivered again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from podium.plans import replay as RP
from podium.sources.tables import Tables
from podium.streaming.jobs import STATUS_PARTS, stream_log_to_table, stream_talk_status
from podium.streaming.log_stream import read_batches
from tests.oracle import assert_same_rows, rows_of


def test_redelivered_lines_land_once(spark, tmp_path):
    # Made-up lines: one without an arrival time, and one without a text.
    day = dt.datetime(2025, 3, 1, 12)
    rows = [(1, None, "a"), (2, day, None), (3, day + dt.timedelta(days=3), "c")]
    incoming, work = str(tmp_path / "incoming"), str(tmp_path / "work")
    schema = "seq long, ingest_ts timestamp_ntz, line string"
    for batch in (rows[:2], rows[:1], [rows[0], rows[2]], rows):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(incoming)
        landed = stream_log_to_table(spark, incoming, work)
    assert sorted(tuple(r) for r in landed.collect()) == rows


def test_a_batch_writes_only_the_parts_it_changes(spark, small_dir, tmp_path):
    log = Tables(spark, small_dir).command_log
    changes = RP._replay(spark, small_dir).status_changes
    last = changes.agg(F.max("seq")).first()[0]
    incoming, work = str(tmp_path / "incoming"), str(tmp_path / "work")
    for part in (log.filter(F.col("seq") < last), log.filter(F.col("seq") >= last)):
        part.coalesce(1).write.mode("append").parquet(incoming)
        got = stream_talk_status(spark, incoming, small_dir, work, RP.DEFAULT_SECRET)
    assert_same_rows(rows_of(got), rows_of(RP._replay(spark, small_dir).talk_status()))
    written = read_batches(spark, f"{work}/status", "part int, talk_id string").groupBy("batch").agg(F.count_distinct("part")).collect()
    first, second = [n for _, n in sorted(tuple(r) for r in written)]
    assert second == 1 < first <= STATUS_PARTS

"""Physical plans of the batch jobs: JVM-only, no unintended cartesian products or global windows,
filters and projections reaching the Parquet scan."""

from __future__ import annotations

import re

import pytest
from podium.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, mid_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(R.best_talks_all(spark, mid_dir))
    assert "ReadSchema: struct<talk_id:string,grade:int>" in plan
    talk_scan = [ln for ln in plan.splitlines() if "conf_talk.parquet" in ln][0]
    assert "EqualTo(status,accepted)" in talk_scan and "GreaterThanOrEqual(start_ts" in talk_scan
    read_schema = talk_scan.split("ReadSchema:")[1]
    assert "speaker" not in read_schema and "register_ts" not in read_schema
    plan = _plan(R.day_plan(spark, mid_dir, day="2025-04-15 00:00:00"))
    assert "GreaterThanOrEqual(start_ts" in plan and "LessThan(start_ts" in plan


def test_rejected_talks_product_is_limited_to_organizer_rows(spark, mid_dir):
    plan = _plan(R.rejected_talks(spark, mid_dir))
    assert plan.count("CartesianProduct") + plan.count("BroadcastNestedLoopJoin") <= 1

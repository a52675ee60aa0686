"""Streamed friendships keep their state between batches and correct it after late lines."""

from __future__ import annotations

import datetime
import json
import os

from podium.plans.replay import DEFAULT_SECRET, replay_from
from podium.streaming.jobs import stream_friendships
from podium.streaming.log_stream import read_batches

DAY = datetime.datetime(2025, 3, 1)
SCHEMA = "seq bigint, ingest_ts timestamp_ntz, line string"


def _user(seq, name):
    return seq, DAY, json.dumps({"user": {"login": "boss", "password": "b", "newlogin": name, "newpassword": name}})


def _request(seq, sender, receiver):
    return seq, DAY, json.dumps({"friends": {"login1": sender, "password": sender, "login2": receiver}})


# Made-up accounts and requests, in the files they arrive in.
FILES = [
    [(1, DAY, json.dumps({"organizer": {"secret": DEFAULT_SECRET, "newlogin": "boss", "newpassword": "b"}})),
     _user(2, "s-ann"), _user(3, "s-bob"), _user(4, "s-cyd"), _request(10, "s-ann", "s-bob"), _request(11, "s-eve", "s-bob")],
    [_request(20, "s-bob", "s-ann"), _request(21, "s-cyd", "s-cyd")],
    [_request(12, "s-bob", "s-ann"), _request(30, "s-ann", "s-cyd")],  # the first is late and moves a friendship
    [_request(30, "s-ann", "s-cyd"), _user(40, "s-dan"), _request(41, "s-dan", "s-ann"), _request(42, "s-cyd", "s-cyd"),
     _request(43, "s-eve", "s-ann")],  # the first came before
    [_user(25, "s-eve"), _request(50, "s-ann", "s-dan"), _request(51, "s-ann", "s-eve")],  # the account is late
]


def test_state_is_kept_between_batches(spark, tmp_path, small_dir):
    incoming, work = str(tmp_path / "incoming"), str(tmp_path / "work")

    def arrive(files):
        for rows in files:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        return {tuple(r) for r in stream_friendships(spark, incoming, small_dir, work, DEFAULT_SECRET).collect()
                if r.user1.startswith("s-")}

    assert arrive(FILES[:3]) == {("s-bob", "s-ann", 12)}
    found = arrive(FILES[3:])
    assert found == {("s-bob", "s-ann", 12), ("s-cyd", "s-cyd", 42), ("s-ann", "s-dan", 50), ("s-ann", "s-eve", 51)}
    log = spark.createDataFrame([row for rows in FILES for row in rows], SCHEMA)
    assert found == {tuple(r) for r in replay_from(spark, small_dir, log).new_friendships.collect()}
    progress = read_batches(spark, os.path.join(work, "progress"), "last_seq bigint, anew boolean")
    assert {r.batch for r in progress.filter("anew").collect()} == {0, 4}

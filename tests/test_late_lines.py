"""A late line takes the streamed snapshot back only as far as the line, and the tables end up as in one pass."""

from __future__ import annotations

import datetime
import json

from podium import schemas
from podium.plans.replay import DEFAULT_SECRET, ingest_command_log
from podium.sources.sinks import committed_attempt
from podium.sources.tables import read_table, table_parts
from podium.streaming.jobs import stream_ingest_commands
from tests.oracle import assert_same_rows, rows_of

DAY = datetime.datetime(2025, 3, 1)
BOSS, ANN, BOB = ({"login": n, "password": n} for n in ("boss", "ann", "bob"))


def _line(seq, command, **args):
    return seq, DAY, json.dumps({command: args})


def _proposal(seq, who, talk):
    return _line(seq, "proposal", **who, talk=talk, title=talk, start_timestamp="2025-04-01 10:00:00")


def _friends(seq, a, b):
    return _line(seq, "friends", login1=a, password=a, login2=b)


# Made-up accounts, talks and requests, in the files they arrive in.
FILES = [
    [_line(1, "organizer", secret=DEFAULT_SECRET, newlogin="boss", newpassword="boss"),
     *[_line(2 + i, "user", **BOSS, newlogin=n, newpassword=n) for i, n in enumerate(("ann", "bob"))],
     _proposal(10, ANN, "t1"), _proposal(11, ANN, "t2"), _friends(12, "ann", "bob"),
     _line(20, "attendance", **BOB, talk="t1"), _line(30, "reject", **BOSS, talk="t1"), _friends(31, "bob", "ann"),
     _proposal(32, BOB, "t3"), _line(33, "attendance", **BOB, talk="t3"), _friends(34, "ann", "ann")],
    # Late: t3 has another speaker, t1 is accepted before it is rejected, and bob answers sooner.
    [_proposal(25, ANN, "t3"), _proposal(26, BOB, "t1"), _friends(27, "bob", "ann"), _friends(40, "ann", "ann")],
    [_line(50, "reject", **BOSS, talk="t2"), _line(51, "user", **BOSS, newlogin="cyd", newpassword="cyd")],  # in order
    [_line(45, "attendance", **ANN, talk="t2"), _line(46, "user", **ANN, newlogin="dan", newpassword="dan"),
     _line(47, "user", **BOSS, newlogin="cyd", newpassword="late")],
]


def test_tables_equal_one_pass(spark, tmp_path):
    stored, incoming, work, once = (str(tmp_path / n) for n in ("stored", "incoming", "work", "once"))
    for name, schema in schemas.STATE_TABLES.items():
        # A made-up talk and a request that were there before the log.
        rows = {"conf_talk": [("t0", "t0", DAY, 1, "eve", None, DAY, "proposed", 5)],
                "user_proposes_friends": [("bob", "eve", 6)]}.get(name, [])
        spark.createDataFrame(rows, schema).write.parquet(f"{stored}/{name}.parquet")
    log = spark.createDataFrame([r for rows in FILES for r in rows], schemas.COMMAND_LOG)
    log.write.parquet(f"{stored}/command_log.parquet")
    ingest_command_log(spark, stored, once)
    for rows in FILES:
        spark.createDataFrame(rows, schemas.COMMAND_LOG).coalesce(1).write.mode("append").parquet(incoming)
        stream_ingest_commands(spark, incoming, stored, work, DEFAULT_SECRET)
    last = committed_attempt(spark, f"{work}/snapshots/batch=3")
    for name in schemas.STATE_TABLES:
        assert_same_rows(rows_of(read_table(spark, last, name)), rows_of(read_table(spark, once, name)))
    assert read_table(spark, last, "user_likes_user").count() == 2

    # The second batch applies again what follows its late lines (seq 33), not what came before them (seq 20).
    second = committed_attempt(spark, f"{work}/snapshots/batch=1")
    added = spark.read.schema(schemas.ATTENDANCE).parquet(table_parts(spark, second, "user_attends_talk")[-1])
    assert [r.seq for r in added.collect()] == [33]

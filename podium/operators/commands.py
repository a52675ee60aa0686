"""Operators over the raw command log: decoding, typing, quarantine, monitoring.

The log is the largest table.  Decoding is a narrow, per-row projection;
the only shuffles are the redelivery dedupe on ``seq`` (done after
projecting to the few columns a job needs, and after its filters) and the
job's own grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.catalog import REQUIRED_ROLE
from podium.functions.commands import (arg, caller_login, command_kind, decode_lines,
                                       parsed_arg_columns, typed_arg_columns)
from podium.session import shared_dir
from podium.sources.sinks import write_table

MALFORMED = "<malformed>"


def one_per_seq(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows with equal ``seq`` are identical, keep one."""
    return df.dropDuplicates(["seq"])


def may_name(*commands: str):
    """Cheap exact prefilter: can this raw line decode to one of ``commands``?

    A line's command is its first key, and its value is an object; unless the
    key is written with ``\\u`` escapes, both show literally in the line.  The
    brace tells a command from an argument of the same name (``talk``).  Lines
    failing this test are skipped before any JSON parsing.
    """
    line = F.col("line")
    named = rf'"(?:{"|".join(commands)})"[ \t\r\n]*+:[ \t\r\n]*+\{{'
    return line.contains("\\u") | F.regexp_like(line, F.lit(named))


def decode(log: DataFrame) -> DataFrame:
    """Add ``command``, ``args`` and ``malformed`` to every log row (no dedupe)."""
    return decode_lines(log, "line")


def command_log_decode(log: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, ingest_ts, command, args, malformed."""
    return decode(one_per_seq(log)).select("seq", "ingest_ts", "command", "args", "malformed")


def with_types(decoded: DataFrame) -> DataFrame:
    """Well-formed rows with kind, caller login and typed arguments."""
    return with_types_all(decoded.filter(~F.col("malformed")))


def with_types_all(decoded: DataFrame) -> DataFrame:
    """Every row with kind, caller login and typed arguments (null for malformed rows)."""
    wf = decoded
    parsed = parsed_arg_columns()
    typed = typed_arg_columns()
    known = F.col("kind") != "unknown"
    return (wf.withColumn("kind", command_kind(F.col("command")))
            .withColumn("login", caller_login())
            .withColumns(parsed)
            .withColumns({k: F.when(known, v) for k, v in typed.items() if k != "bad_argument"})
            .withColumn("bad_argument", F.when(known, typed["bad_argument"]).otherwise(F.lit(False)))
            .drop(*parsed))


TYPED_COLUMNS = ["seq", "command", "kind", "login", "start_ts", "end_ts", "room", "grade",
                 "limit_n", "bad_argument"]


def command_typed_args(log: DataFrame) -> DataFrame:
    return with_types(decode(one_per_seq(log))).select(*TYPED_COLUMNS)


def malformed_quarantine(log: DataFrame) -> DataFrame:
    """Lines that cannot be decoded or name no known command, with a reason."""
    d = decode(log)
    kind = command_kind(F.col("command"))
    reason = F.when(F.col("malformed"), F.lit("malformed")).when(kind == "unknown", F.lit("unknown_command"))
    return (d.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("seq", "ingest_ts", "line", "command", "reason")
            .transform(one_per_seq))


def command_mix_by_day(log: DataFrame) -> DataFrame:
    """Distinct lines and distinct callers per arrival day and command."""
    d = decode(log).select(
        "seq", F.to_date("ingest_ts").alias("day"),
        F.coalesce(F.col("command"), F.lit(MALFORMED)).alias("command"),
        F.when(~F.col("malformed"), caller_login()).alias("login"))
    return (one_per_seq(d).groupBy("day", "command")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("login").alias("readers")))


def report_request_mix(log: DataFrame) -> DataFrame:
    """Per report command: requests, distinct requesters, unlimited and limited requests."""
    t = command_typed_args(log).filter(F.col("kind") == "read")
    return t.groupBy("command").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("login").alias("requesters"),
        F.count_if(F.col("limit_n") <= 0).alias("unlimited"),
        F.count_if(F.col("limit_n") > 0).alias("limited"))


def late_rows(log: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Rows that some later-seq row precedes by more than the lateness bound.

    ``behind`` = this row's ingest_ts minus the smallest ingest_ts among rows
    with a larger seq, in whole seconds.  That suffix minimum is computed in
    two levels so no task sees more than one slice of the log: Spark's range
    partitioning cuts (seq, ingest_ts) into consecutive slices, stored once
    with their numbers; a window gives the minimum over later rows of the
    same slice, and one row per slice gives that over all later slices.  The
    raw lines are read only for the rows found late.
    """
    spark = log.sparkSession
    ranged = log.select("seq", "ingest_ts").repartitionByRange("seq").withColumn("_slice", F.spark_partition_id())
    times = write_table(ranged, shared_dir(spark, "log-times")).dropDuplicates(["_slice", "seq"])
    # Frames run backwards from the largest seq so each minimum is a running one (linear time).
    inside = Window.partitionBy("_slice").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = Window.orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = (times.groupBy("_slice").agg(F.min("ingest_ts").alias("_least"))
             .select("_slice", F.min("_least").over(beyond).alias("_later_out")))
    later = F.least(F.min("ingest_ts").over(inside), F.col("_later_out"))
    behind_us = F.timestamp_diff("MICROSECOND", later, F.col("ingest_ts"))
    late = (times.join(after, "_slice").withColumn("_behind", behind_us)
            .filter(F.col("_behind") > F.lit(lateness_seconds * 1_000_000))
            .select("seq", F.floor(F.col("_behind") / F.lit(1_000_000)).cast("long").alias("behind")))
    return one_per_seq(log.join(late, "seq")).select("seq", "ingest_ts", "line", "behind")


def credentialed(typed_with_args: DataFrame) -> DataFrame:
    """Well-formed rows of commands that carry credentials, with their required role."""
    role = F.lit(None).cast("string")
    for cmd, r in REQUIRED_ROLE.items():
        role = F.when(F.col("command") == cmd, F.lit(r)).otherwise(role)
    return (typed_with_args.filter(F.col("command").isin(*REQUIRED_ROLE))
            .withColumn("required_role", role).withColumn("password", arg("password")))


def authorize(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``authorized``: login, password and required role match a stored account.

    ``commands`` needs login, password and required_role.  Accounts are
    joined on (login, password); a login is unique, so the join adds at
    most one row per command.
    """
    acc = users.filter(F.col("role").isin("usr", "org")).select(
        F.col("login").alias("_login"), F.col("pssw").alias("_pssw"), F.col("role").alias("_role"))
    j = commands.join(acc, (commands["login"] == acc["_login"]) & (commands["password"] == acc["_pssw"]), "left")
    ok = (F.col("_role").isNotNull()
          & ((F.col("required_role") == "either") | (F.col("required_role") == F.col("_role"))))
    return j.withColumn("authorized", F.coalesce(ok, F.lit(False))).drop("_login", "_pssw", "_role")


def authorize_commands(log: DataFrame, users: DataFrame) -> DataFrame:
    """One row per well-formed credentialed line: seq, command, login, authorized."""
    cmds = credentialed(decode(log).filter(~F.col("malformed")).withColumn("login", caller_login()))
    cmds = one_per_seq(cmds.select("seq", "command", "login", "password", "required_role"))
    return authorize(cmds, users).select("seq", "command", "login", "authorized")


def login_failures(log: DataFrame, users: DataFrame) -> DataFrame:
    """Per login with at least one failed authorization: attempts, failures, known."""
    a = authorize_commands(log, users).filter(F.col("login").isNotNull())
    per = a.groupBy("login").agg(F.count(F.lit(1)).alias("attempts"),
                                 F.count_if(~F.col("authorized")).alias("failures"))
    known = users.select("login").distinct().withColumn("known", F.lit(True))
    return (per.filter(F.col("failures") > 0).join(known, "login", "left")
            .select("login", "attempts", "failures", F.coalesce("known", F.lit(False)).alias("known")))


def attendance_lines(log: DataFrame) -> DataFrame:
    """Well-formed attendance lines, one per seq: seq, ingest_ts, talk."""
    d = decode(log.filter(may_name("attendance"))).filter(F.col("command") == "attendance")
    return one_per_seq(d.select("seq", "ingest_ts", arg("talk").alias("talk")))


def heavy_hitter_talks(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Talks named by at least ``share`` of all attendance lines, with their counts.

    Counts are exact (a grouped count with map-side combining, so the hot
    talk is pre-counted inside every task); the share threshold needs the
    total, taken from the same grouped counts.
    """
    counts = attendance_lines(log).groupBy("talk").agg(F.count(F.lit(1)).alias("lines_est"))
    total = counts.agg(F.sum("lines_est")).scalar()
    return (counts.filter(F.col("talk").isNotNull() & (F.col("lines_est") >= total * F.lit(share)))
            .select("talk", "lines_est"))


def daily_active_users(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct callers per arrival day (redelivered copies change nothing)."""
    d = decode(log).filter(~F.col("malformed")).select(F.to_date("ingest_ts").alias("day"),
                                                       caller_login().alias("login"))
    return (d.filter(F.col("login").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("login", rsd).cast("double").alias("users_est")))


def hourly_counts(log: DataFrame) -> DataFrame:
    """Distinct lines per whole arrival hour and command (malformed under '<malformed>')."""
    d = decode(log).select("seq", F.window("ingest_ts", "1 hour").start.alias("window_start"),
                           F.coalesce("command", F.lit(MALFORMED)).alias("command"))
    return one_per_seq(d).groupBy("window_start", "command").agg(F.count(F.lit(1)).alias("lines"))


def authorized_lines(log: DataFrame, users: DataFrame, command: str) -> DataFrame:
    """Well-formed lines of ``command`` whose credentials match a stored account of its role."""
    d = decode(log.filter(may_name(command))).filter((F.col("command") == command) & ~F.col("malformed"))
    d = credentialed(d.withColumn("login", caller_login()))
    return authorize(d, users).filter("authorized")


def talk_attendance_counts(log: DataFrame, users: DataFrame, talks: DataFrame) -> DataFrame:
    """Distinct logins per stored talk among authorized attendance lines."""
    lines = one_per_seq(authorized_lines(log, users, "attendance").select("seq", arg("talk").alias("talk_id"), "login"))
    ids = talks.select("talk_id").distinct()
    return (lines.join(ids, "talk_id").groupBy("talk_id")
            .agg(F.count_distinct("login").alias("attendees")))


def event_registration_counts(log: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Authorized registration lines and distinct registrants per stored event."""
    lines = one_per_seq(authorized_lines(log, users, "register_user_for_event")
                        .select("seq", arg("eventname").alias("event_id"), "login"))
    ids = events.select("event_id").distinct()
    return (lines.join(ids, "event_id").groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("registrations"), F.count_distinct("login").alias("registrants")))

"""Streaming jobs over arriving command-log files.

Each job runs (or resumes) its stream until the files present now are
processed, then returns its current result as a DataFrame read from what
the stream wrote.  ``source_dir`` is the folder the log files arrive in,
``state_dir`` the stored tables the log applies to, and ``work_dir`` the
job's own folder (checkpoint, landed log, outputs); calling a job again
with the same ``work_dir`` resumes it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.catalog import WRITE_COMMANDS
from podium.operators import commands as cmd
from podium.operators.replay import Replay, completed_friendships, requests_by_pair
from podium.plans.history import take_back, write_history
from podium.plans.replay import DEPENDS_ON, replay_from, row_counts, write_snapshot
from podium.session import shared_dir
from podium.sources.tables import Tables
from podium.sources.sinks import commit_once, committed_attempt, committed_batches, write_table
from podium.streaming.log_stream import BATCH_COL, landed, read_batches, run_log_stream, write_batch_output


# Parts of the streamed status table; a batch writes again only those that it changes.
STATUS_PARTS = 64


def _out(work_dir: str, name: str) -> str:
    return os.path.join(work_dir, name)


def stream_log_to_table(spark: SparkSession, source_dir: str, work_dir: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Land the log exactly once per seq; late rows kept, redelivered copies dropped."""
    run_log_stream(spark, source_dir, work_dir, None, files_per_batch)
    return landed(spark, _out(work_dir, "landed")).select("seq", "ingest_ts", "line")


QUARANTINE_SCHEMA = "seq bigint, ingest_ts timestamp_ntz, line string, command string, reason string"


def stream_malformed_lines(spark: SparkSession, source_dir: str, work_dir: str,
                           files_per_batch: int | None = 1) -> DataFrame:
    """Divert undecodable and unknown-command lines to a quarantine table as they arrive."""
    root = _out(work_dir, "quarantine")

    def derive(new: DataFrame, batch_id: int) -> None:
        write_batch_output(cmd.malformed_quarantine(new), root, batch_id)

    run_log_stream(spark, source_dir, work_dir, derive, files_per_batch)
    return read_batches(spark, root, QUARANTINE_SCHEMA).drop(BATCH_COL)


def stream_command_counts(spark: SparkSession, source_dir: str, work_dir: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Lines per arrival hour and command; each batch adds its counts of newly landed seqs."""
    root = _out(work_dir, "counts")

    def derive(new: DataFrame, batch_id: int) -> None:
        d = cmd.decode(new).select(
            F.window("ingest_ts", "1 hour").start.alias("window_start"),
            F.coalesce("command", F.lit(cmd.MALFORMED)).alias("command"))
        write_batch_output(d.groupBy("window_start", "command").agg(F.count(F.lit(1)).alias("lines")),
                           root, batch_id)

    run_log_stream(spark, source_dir, work_dir, derive, files_per_batch)
    counts = read_batches(spark, root, "window_start timestamp_ntz, command string, lines bigint")
    return counts.groupBy("window_start", "command").agg(F.sum("lines").alias("lines"))


def stream_talk_attendance(spark: SparkSession, source_dir: str, state_dir: str, work_dir: str,
                           files_per_batch: int | None = 1) -> DataFrame:
    """Distinct attendees per stored talk from authorized attendance commands."""
    t = Tables(spark, state_dir)
    root = _out(work_dir, "attendees")
    schema = "talk_id string, login string"

    def derive(new: DataFrame, batch_id: int) -> None:
        lines = cmd.authorized_lines(new, t.users, "attendance")
        talks = t.talks_raw.select("talk_id").distinct()
        pairs = (lines.select(cmd.arg("talk").alias("talk_id"), "login").distinct()
                 .join(talks, "talk_id"))
        seen = read_batches(spark, root, schema).filter(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)
        write_batch_output(pairs.join(seen, ["talk_id", "login"], "left_anti"), root, batch_id)

    run_log_stream(spark, source_dir, work_dir, derive, files_per_batch)
    return read_batches(spark, root, schema).groupBy("talk_id").agg(F.count(F.lit(1)).alias("attendees"))


def stream_event_registrations(spark: SparkSession, source_dir: str, state_dir: str, work_dir: str,
                               files_per_batch: int | None = 1) -> DataFrame:
    """Registrations and distinct registrants per stored event from authorized commands."""
    t = Tables(spark, state_dir)
    counts_root, pairs_root = _out(work_dir, "registrations"), _out(work_dir, "registrants")
    pair_schema = "event_id string, login string"

    def derive(new: DataFrame, batch_id: int) -> None:
        events = t.events.select("event_id").distinct()
        lines = (cmd.authorized_lines(new, t.users, "register_user_for_event")
                 .select(cmd.arg("eventname").alias("event_id"), "login").join(events, "event_id"))
        write_batch_output(lines.groupBy("event_id").agg(F.count(F.lit(1)).alias("registrations")),
                           counts_root, batch_id)
        seen = read_batches(spark, pairs_root, pair_schema).filter(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)
        write_batch_output(lines.distinct().join(seen, ["event_id", "login"], "left_anti"), pairs_root, batch_id)

    run_log_stream(spark, source_dir, work_dir, derive, files_per_batch)
    counts = (read_batches(spark, counts_root, "event_id string, registrations bigint")
              .groupBy("event_id").agg(F.sum("registrations").alias("registrations")))
    people = (read_batches(spark, pairs_root, pair_schema)
              .groupBy("event_id").agg(F.count(F.lit(1)).alias("registrants")))
    return counts.join(people, "event_id", "left").select(
        "event_id", "registrations", F.coalesce("registrants", F.lit(0)).alias("registrants"))


def _replay_so_far(spark: SparkSession, state_dir: str, work_dir: str, batch_id: int, secret: str,
                   commands: Sequence[str]) -> Replay:
    t = Tables(spark, state_dir)
    log = landed(spark, _out(work_dir, "landed")).filter(F.col(BATCH_COL) <= batch_id).select(
        "seq", "ingest_ts", "line")
    return Replay(log, t.users, t.events, t.talks_raw, t.grades, t.registrations, t.attendance,
                  t.requests, t.friendships, secret, work_dir=_out(work_dir, f"replay/batch={batch_id}"),
                  commands=commands, deduplicated=True)


def stream_talk_status(spark: SparkSession, source_dir: str, state_dir: str, work_dir: str, secret: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    """Every talk's current status and the seq that last set it, kept up to date per batch.

    A command's effect depends on accounts, events and talks created
    earlier in seq order, and a late line can change that history, so each
    batch derives the statuses from the stored tables and the landed log.  The
    status table is split into ``STATUS_PARTS`` parts by talk, and only parts
    where a status changed are written again; the latest copy of a part counts.
    """
    root = _out(work_dir, "status")
    part = F.pmod(F.xxhash64("talk_id"), F.lit(STATUS_PARTS)).cast("int").alias("part")

    def current(before: int | None = None) -> DataFrame:
        written = read_batches(spark, root, "part int, talk_id string, status string, last_seq bigint")
        if before is not None:
            written = written.filter(F.col(BATCH_COL) < before)
        latest = written.groupBy("part").agg(F.max(BATCH_COL).alias(BATCH_COL))  # one row per part
        return written.join(latest, ["part", BATCH_COL]).filter("talk_id is not null").select("part", "talk_id", "status", "last_seq")

    def derive(new: DataFrame, batch_id: int) -> None:
        so_far = _replay_so_far(spark, state_dir, work_dir, batch_id, secret, DEPENDS_ON["replay_talks"])
        now = write_table(so_far.talk_status().select(part, "talk_id", "status", "last_seq"), shared_dir(spark, "statuses"))
        was = current(batch_id)
        touched = now.exceptAll(was).unionByName(was.exceptAll(now)).select("part").distinct()
        # A part that lost its last talk is written with an empty row.
        write_batch_output(touched.join(now, "part", "left").repartition("part"), root, batch_id)

    run_log_stream(spark, source_dir, work_dir, derive, files_per_batch)
    return current().drop("part")


def stream_friendships(spark: SparkSession, source_dir: str, state_dir: str, work_dir: str, secret: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    """Friendships completed by the log, each emitted in the batch where its handshake completes.

    The stream's state, kept without expiry, is the accounts created and the
    valid friend requests so far.  A batch checks its own lines and looks again
    only at the pairs they name, also where a request comes late: a handshake
    depends on the first request of each side, in whatever order they arrive.
    Only a late claim on an account can change which earlier requests were valid; such a
    batch builds the state anew from the landed log.  If a late line moves or undoes a
    handshake, the pair is emitted again, with nulls if undone.  The latest emission of a pair counts.
    """
    t = Tables(spark, state_dir)
    root, accounts_root, requests_root, progress_root = (
        _out(work_dir, name) for name in ("friendships", "accounts", "requests", "progress"))
    friendship = F.struct("user1", "user2", "created_seq")
    pair = {"a": F.least("sender", "receiver"), "b": F.greatest("sender", "receiver")}

    def current(before: int | None = None) -> DataFrame:
        emitted = read_batches(spark, root, "a string, b string, user1 string, user2 string, created_seq bigint")
        if before is not None:
            emitted = emitted.filter(F.col(BATCH_COL) < before)
        return emitted.groupBy("a", "b").agg(F.max_by(friendship, BATCH_COL).alias("was"))

    def accounts(first: int, last: int) -> DataFrame:
        return read_batches(spark, accounts_root, "login string, pssw string, role string, created_seq bigint").filter(
            F.col(BATCH_COL).between(first, last)).drop(BATCH_COL)

    def replay(lines: DataFrame, users: DataFrame, created: DataFrame | None = None) -> Replay:
        return Replay(lines, users, t.events, t.talks_raw, t.grades, t.registrations, t.attendance, t.requests,
                      t.friendships, secret, commands=DEPENDS_ON["replay_friendships"], created=created,
                      deduplicated=True)

    def derive(new: DataFrame, batch_id: int) -> None:
        # One row per batch: its last seq, and whether it built the state anew.
        progress = read_batches(spark, progress_root, "last_seq bigint, anew boolean").filter(F.col(BATCH_COL) < batch_id)
        applied, start = progress.agg(F.max("last_seq"), F.max(F.when(F.col("anew"), F.col(BATCH_COL)))).first()
        first_claim = new.filter(cmd.may_name("organizer", "user")).agg(F.min("seq")).first()[0]
        anew = start is None or (None not in (first_claim, applied) and first_claim < applied)
        if anew:
            start = batch_id
            lines = landed(spark, _out(work_dir, "landed")).filter(F.col(BATCH_COL) <= batch_id)
            made = replay(lines, t.users).new_users()
        else:
            lines = new
            known = t.users.unionByName(accounts(start, batch_id - 1))
            made = replay(new.filter(cmd.may_name("organizer", "user")), known).new_users()
        write_batch_output(made, accounts_root, batch_id)
        write_batch_output(replay(lines, t.users, accounts(start, batch_id)).new_requests(), requests_root, batch_id)

        logged = read_batches(spark, requests_root, "sender string, receiver string, seq bigint").filter(
            F.col(BATCH_COL).between(start, batch_id))
        requests = logged.drop(BATCH_COL).unionByName(t.requests.select("sender", "receiver", "seq")).withColumns(pair)
        before = current(batch_id)
        if not anew:
            named = logged.filter(F.col(BATCH_COL) == batch_id).select(*(c.alias(n) for n, c in pair.items())).distinct()
            requests, before = requests.join(named, ["a", "b"], "left_semi"), before.join(named, ["a", "b"], "left_semi")
        now = completed_friendships(requests.drop("a", "b"), requests_by_pair(requests, t.friendships)).select(
            F.least("user1", "user2").alias("a"), F.greatest("user1", "user2").alias("b"), friendship.alias("now"))
        changed = now.join(before, ["a", "b"], "full").filter(
            ~F.col("now.created_seq").eqNullSafe(F.col("was.created_seq"))
            | ~F.col("now.user1").eqNullSafe(F.col("was.user1")))
        write_batch_output(changed.select("a", "b", "now.user1", "now.user2", "now.created_seq"), root, batch_id)
        write_batch_output(new.agg(F.max("seq").alias("last_seq"), F.lit(anew).alias("anew")), progress_root, batch_id)

    run_log_stream(spark, source_dir, work_dir, derive, files_per_batch)
    return current().select("was.*").filter(F.col("created_seq").isNotNull())


def stream_ingest_commands(spark: SparkSession, source_dir: str, state_dir: str, work_dir: str, secret: str,
                           files_per_batch: int | None = 1) -> DataFrame:
    """Apply arriving log lines to the stored tables, one snapshot per batch.

    A batch whose lines all follow everything applied so far is replayed
    over the previous snapshot alone.  If a batch carries a line older than
    that (a late line), the previous snapshot is first taken back to where it
    stood before that line, and the landed log is replayed from there, which
    gives the batch result regardless of arrival order.
    Returns the row counts of the latest snapshot's tables.
    """
    snaps = _out(work_dir, "snapshots")

    def derive(new: DataFrame, batch_id: int) -> None:
        prev = committed_attempt(spark, os.path.join(snaps, f"{BATCH_COL}={batch_id - 1}")) if batch_id > 0 else None
        so_far = landed(spark, _out(work_dir, "landed")).filter(F.col(BATCH_COL) <= batch_id)
        applied_max = so_far.filter(F.col(BATCH_COL) < batch_id).agg(F.max("seq")).first()[0]
        new_min = new.agg(F.min("seq")).first()[0]
        late = prev is not None and None not in (applied_max, new_min) and new_min < applied_max

        def write(path: str) -> None:
            base, log = prev or state_dir, new
            if late:
                base = take_back(spark, state_dir, prev, new_min, os.path.join(path, "before"))
                log = so_far.filter(F.col("seq") >= new_min)
            rp = replay_from(spark, base, log, secret, commands=WRITE_COMMANDS, deduplicated=True)
            write_snapshot(rp, base, path)
            write_history(rp, None if prev is None else base, path)

        commit_once(spark, os.path.join(snaps, f"{BATCH_COL}={batch_id}"), write)

    run_log_stream(spark, source_dir, work_dir, derive, files_per_batch)
    done = committed_batches(spark, snaps)
    latest = max(done, key=lambda p: int(p.split(f"{BATCH_COL}=")[1].split("/")[0]))
    return row_counts(spark, latest)

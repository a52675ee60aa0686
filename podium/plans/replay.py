"""Log replay jobs: rebuild the state tables from stored state plus the command log.

``replay_*`` jobs write and return one updated table each.  ``ingest_command_log``
writes all eight as a new snapshot, in which the tables that only grow take over
the stored files and add their new rows; ``replay_to_seq`` gives the state a
command at a given seq saw; ``apply_batch`` merges one log batch into a
snapshot idempotently (a retried batch finds its snapshot committed and
changes nothing).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.catalog import WRITE_COMMANDS
from podium.operators.answers import answers
from podium.operators.outcomes import outcomes
from podium.operators.replay import Replay
from podium.session import shared_dir
from podium.sources.sinks import commit_once, write_table
from podium.sources.tables import Tables, append_rows, read_table, table_path

# The organizer secret of the demo deployment the stored tables come from.
DEFAULT_SECRET = "orgkey-7Qp2-demo"

# Replay output name -> stored table name.
SNAPSHOT_TABLES = {
    "replay_users": "conf_users",
    "replay_events": "conf_event",
    "replay_talks": "conf_talk",
    "replay_evaluations": "user_evals_talk",
    "replay_registrations": "user_registered_for_event",
    "replay_attendance": "user_attends_talk",
    "replay_pending_requests": "user_proposes_friends",
    "replay_friendships": "user_likes_user",
}

# Tables that the log only adds rows to, and where a replay has those rows.
NEW_ROWS = {
    "conf_users": Replay.new_users,
    "conf_event": Replay.new_events,
    "user_evals_talk": Replay.new_grades,
    "user_registered_for_event": Replay.new_registrations,
    "user_attends_talk": Replay.new_attendance,
    "user_likes_user": lambda rp: rp.new_friendships,
}
# Tables that the log also changes or removes rows of: these are written whole.
ALL_ROWS = {
    "conf_talk": Replay.replay_talks,
    "user_proposes_friends": Replay.replay_pending_requests,
}

# The commands that each table depends on, through the entities that they must find.
_ACCOUNT_COMMANDS = ("organizer", "user")
_EVENT_COMMANDS = (*_ACCOUNT_COMMANDS, "event")
_TALK_COMMANDS = (*_EVENT_COMMANDS, "talk", "proposal", "reject")
DEPENDS_ON = {
    "replay_users": _ACCOUNT_COMMANDS,
    "replay_events": _EVENT_COMMANDS,
    "replay_talks": _TALK_COMMANDS,
    "replay_evaluations": (*_TALK_COMMANDS, "evaluation"),
    "replay_registrations": (*_EVENT_COMMANDS, "register_user_for_event"),
    "replay_attendance": (*_TALK_COMMANDS, "attendance"),
    "replay_pending_requests": (*_ACCOUNT_COMMANDS, "friends"),
    "replay_friendships": (*_ACCOUNT_COMMANDS, "friends"),
}


def replay_from(spark: SparkSession, state_dir: str, log: DataFrame, secret: str = DEFAULT_SECRET,
                upto_seq: int | None = None, commands: Sequence[str] | None = None,
                deduplicated: bool = False) -> Replay:
    """A replay of ``log`` over the stored tables of ``state_dir``."""
    t = Tables(spark, state_dir)
    return Replay(log, t.users, t.events, t.talks_raw, t.grades, t.registrations, t.attendance,
                  t.requests, t.friendships, secret, upto_seq, commands=commands, deduplicated=deduplicated)


def _replay(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
            upto_seq: int | None = None, commands: Sequence[str] | None = None) -> Replay:
    return replay_from(spark, data_dir, Tables(spark, data_dir).command_log, secret, upto_seq, commands)


def _typed(df: DataFrame, table: str) -> DataFrame:
    schema = schemas.STATE_TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _write_updated(rp: Replay, state_dir: str, table: str, out_dir: str) -> DataFrame:
    """Write one table as the replay leaves it below ``out_dir``; read it back."""
    spark = rp.raw_log.sparkSession
    if table in NEW_ROWS:
        return append_rows(spark, state_dir, table, _typed(NEW_ROWS[table](rp), table), out_dir)
    return write_table(_typed(ALL_ROWS[table](rp), table), table_path(out_dir, table))


def _replay_table(spark: SparkSession, data_dir: str, name: str, secret: str, out_dir: str | None) -> DataFrame:
    """Update one table, write it below ``out_dir`` and return it as read back."""
    rp = _replay(spark, data_dir, secret, commands=DEPENDS_ON[name])
    return _write_updated(rp, data_dir, SNAPSHOT_TABLES[name], out_dir or shared_dir(spark, "replayed"))


def replay_users(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                 out_dir: str | None = None) -> DataFrame:
    """The accounts table: stored accounts plus the first valid claim on each new login."""
    return _replay_table(spark, data_dir, "replay_users", secret, out_dir)


def replay_events(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                  out_dir: str | None = None) -> DataFrame:
    """The events table: stored events plus the first valid command for each new name."""
    return _replay_table(spark, data_dir, "replay_events", secret, out_dir)


def replay_talks(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                 out_dir: str | None = None) -> DataFrame:
    """The talks table: stored and created talks under their latest status."""
    return _replay_table(spark, data_dir, "replay_talks", secret, out_dir)


def replay_registrations(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                         out_dir: str | None = None) -> DataFrame:
    """Stored registrations with those of the log appended; stored files stay as they are."""
    return _replay_table(spark, data_dir, "replay_registrations", secret, out_dir)


def replay_attendance(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                      out_dir: str | None = None) -> DataFrame:
    """Stored attendance with that of the log appended; stored files stay as they are."""
    return _replay_table(spark, data_dir, "replay_attendance", secret, out_dir)


def replay_evaluations(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                       out_dir: str | None = None) -> DataFrame:
    """Stored grades with those of the log appended; stored files stay as they are."""
    return _replay_table(spark, data_dir, "replay_evaluations", secret, out_dir)


def replay_friendships(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                       out_dir: str | None = None) -> DataFrame:
    """Stored friendships with those completed by the log appended; stored files stay as they are."""
    return _replay_table(spark, data_dir, "replay_friendships", secret, out_dir)


def replay_pending_requests(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET,
                            out_dir: str | None = None) -> DataFrame:
    """The friend requests still waiting after the log."""
    return _replay_table(spark, data_dir, "replay_pending_requests", secret, out_dir)


def talk_status_history(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The periods in which each talk had one status, for reports as of an earlier seq."""
    return _replay(spark, data_dir, secret, commands=DEPENDS_ON["replay_talks"]).talk_status_history()


def reproposal_accepted_talks(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Talks accepted because someone proposed them again."""
    return _replay(spark, data_dir, secret, commands=DEPENDS_ON["replay_talks"]).reproposals()


def row_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``table_name, rows`` of the eight state tables in a folder."""
    counts = [read_table(spark, state_dir, table).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(table).alias("table_name"), "rows") for table in SNAPSHOT_TABLES.values()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_snapshot(rp: Replay, state_dir: str, out_dir: str) -> DataFrame:
    """Write the eight state tables below ``out_dir`` and summarize them as read back.

    ``rp`` replays over the tables of ``state_dir``, whose files the new
    snapshot goes on using for tables that only grow.
    """
    for table in SNAPSHOT_TABLES.values():
        _write_updated(rp, state_dir, table, out_dir)
    return row_counts(rp.raw_log.sparkSession, out_dir)


def ingest_command_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       secret: str = DEFAULT_SECRET) -> DataFrame:
    """Replay the whole log over the stored tables and write the eight updated tables."""
    out = out_dir or shared_dir(spark, "snapshot")
    return write_snapshot(_replay(spark, data_dir, secret, commands=WRITE_COMMANDS), data_dir, out)


def _middle_seq(log: DataFrame) -> int:
    """The seq halfway between the first and the last of the log."""
    first, last = log.agg(F.min("seq"), F.max("seq")).first()
    return (first + last) // 2


def replay_to_seq(spark: SparkSession, data_dir: str, upto_seq: int | None = None,
                  out_dir: str | None = None, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The eight state tables as they stood just after ``upto_seq`` (default: halfway through the log's seqs)."""
    log = Tables(spark, data_dir).command_log
    if upto_seq is None:
        upto_seq = _middle_seq(log)
    rp = replay_from(spark, data_dir, log, secret, upto_seq, WRITE_COMMANDS)
    return write_snapshot(rp, data_dir, out_dir or shared_dir(spark, f"snapshot-at-{upto_seq}"))


def apply_batch(spark: SparkSession, state_dir: str, batch: DataFrame, out_root: str, batch_id: str,
                secret: str = DEFAULT_SECRET) -> str:
    """Merge one log batch into the snapshot in ``state_dir``; return the new snapshot folder.

    The snapshot is written once under ``out_root/batch=<batch_id>``: a
    retried batch finds the committed snapshot and returns it without
    writing anything.
    """
    return commit_once(spark, os.path.join(out_root, f"batch={batch_id}"),
                       lambda path: write_snapshot(replay_from(spark, state_dir, batch, secret, commands=WRITE_COMMANDS),
                                                   state_dir, path))


def apply_batch_to_snapshot(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            secret: str = DEFAULT_SECRET) -> DataFrame:
    """Apply the log in two batches (split halfway through its seqs), retrying the first.

    Returns the row counts of the final snapshot; they equal a one-pass
    ingest of the whole log.
    """
    log = Tables(spark, data_dir).command_log
    cut = _middle_seq(log)
    root = out_root or shared_dir(spark, "batches")
    first = apply_batch(spark, data_dir, log.filter(F.col("seq") <= cut), root, "1", secret)
    first = apply_batch(spark, data_dir, log.filter(F.col("seq") <= cut), root, "1", secret)
    final = apply_batch(spark, first, log.filter(F.col("seq") > cut), root, "2", secret)
    return row_counts(spark, final)


def command_outcomes(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Status and first failure reason of every distinct log line."""
    return outcomes(_replay(spark, data_dir, secret))


def answer_report_requests(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Rows each per-user report request in the log gets from the state at its seq."""
    return answers(_replay(spark, data_dir, secret))

"""Taking a snapshot back to an earlier seq, so that late lines can still be applied in order.

Rows that the log added carry the seq of their line, so most tables are taken
back by leaving out later rows.  Two tables lose their past: a talk keeps only
its latest status, and friend requests go once they are answered.  A snapshot
that may be taken back therefore also holds every status change and every
valid friend request of the log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.operators.replay import Replay
from podium.plans.replay import NEW_ROWS
from podium.sources.sinks import write_table, write_text_once
from podium.sources.tables import append_rows, read_table, table_parts, table_path

STATUS_CHANGES, LOGGED_REQUESTS = "talk_status_changes", "logged_requests"
_SCHEMAS = {STATUS_CHANGES: "talk_id string, seq bigint, status string",
            LOGGED_REQUESTS: "sender string, receiver string, seq bigint"}


def _save(rows: DataFrame, name: str, earlier: list[str], out_dir: str) -> None:
    """Write ``rows`` below ``out_dir`` as the newest part of a history table."""
    path = table_path(out_dir, name)
    write_table(rows, path)
    write_text_once(rows.sparkSession, os.path.join(out_dir, f"{name}.parts"), "\n".join([*earlier, path]))


def write_history(rp: Replay, base_dir: str | None, out_dir: str) -> None:
    """Add the history of a replay to its snapshot in ``out_dir``.

    ``base_dir`` is the snapshot it replayed over, or None if it started from
    the stored tables.
    """
    spark = rp.raw_log.sparkSession
    for name, rows in ((STATUS_CHANGES, rp.status_changes.select("talk_id", "seq", "status")),
                       (LOGGED_REQUESTS, rp.new_requests())):
        _save(rows, name, [] if base_dir is None else table_parts(spark, base_dir, name), out_dir)


def take_back(spark: SparkSession, state_dir: str, snapshot: str, seq: int, out_dir: str) -> str:
    """Write the tables of ``snapshot`` below ``out_dir`` as they stood before the line ``seq``.

    ``state_dir`` has the stored tables that the first snapshot started from; their rows all stay.
    Answered friend requests come back too: a replay drops them again.
    """
    history = {name: spark.read.schema(schema).parquet(*table_parts(spark, snapshot, name)).filter(F.col("seq") < seq)
               for name, schema in _SCHEMAS.items()}
    for name, rows in history.items():
        _save(rows, name, [], out_dir)

    for table in NEW_ROWS:
        schema = schemas.STATE_TABLES[table]
        added = table_parts(spark, snapshot, table)[len(table_parts(spark, state_dir, table)):]
        at = "created_seq" if "created_seq" in schema.names else "seq"
        append_rows(spark, state_dir, table, spark.read.schema(schema).parquet(*added).filter(F.col(at) < seq), out_dir)

    stored = read_table(spark, state_dir, "conf_talk")
    created = read_table(spark, snapshot, "conf_talk").filter(F.col("created_seq") < seq).join(stored, "talk_id", "left_anti")
    last = history[STATUS_CHANGES].groupBy("talk_id").agg(F.max_by("status", "seq").alias("_last"))
    talks = stored.unionByName(created).join(last, "talk_id", "left").withColumn("status", F.coalesce("_last", "status"))
    write_table(talks.select(*stored.columns), table_path(out_dir, "conf_talk"))
    requests = read_table(spark, state_dir, "user_proposes_friends").unionByName(history[LOGGED_REQUESTS])
    write_table(requests, table_path(out_dir, "user_proposes_friends"))
    return out_dir

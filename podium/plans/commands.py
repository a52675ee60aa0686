"""Command-log jobs: decoding, typing, quarantine, monitoring and authorization.

Each job takes ``(spark, data_dir)``.  Jobs marked as landing a table write
it below ``out_dir`` (by default a fresh folder in the cluster's shared
checkpoint folder) and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators import commands as cmd
from podium.session import shared_dir
from podium.sources.sinks import write_table
from podium.sources.tables import Tables

LATENESS_SECONDS = 3600


def command_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmd.command_log_decode(Tables(spark, data_dir).command_log)


def command_typed_args(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmd.command_typed_args(Tables(spark, data_dir).command_log)


def late_command_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Set aside lines a later-seq line precedes by more than the lateness bound."""
    late = cmd.late_rows(Tables(spark, data_dir).command_log, lateness_seconds)
    return write_table(late, out_dir or shared_dir(spark, "late-commands"))


LATE_COMMAND_QUARANTINE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, ingest_ts, line FROM command_log),
s AS (SELECT seq, ingest_ts, line,
        min(ingest_ts) OVER (ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
      FROM r)
SELECT seq, ingest_ts, line, CAST(floor(epoch_us(ingest_ts - later) / 1000000) AS BIGINT) AS behind
FROM s WHERE later IS NOT NULL AND epoch_us(ingest_ts - later) > CAST({LATENESS_SECONDS} AS BIGINT) * 1000000
"""


def malformed_command_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land undecodable and unknown-command lines in their own table."""
    q = cmd.malformed_quarantine(Tables(spark, data_dir).command_log)
    return write_table(q, out_dir or shared_dir(spark, "malformed-commands"))


def command_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmd.command_mix_by_day(Tables(spark, data_dir).command_log)


def report_request_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmd.report_request_mix(Tables(spark, data_dir).command_log)


def authorize_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check credentialed lines against stored accounts; land passing and failing lines apart."""
    t = Tables(spark, data_dir)
    checked = cmd.authorize_commands(t.command_log, t.users)
    root = out_dir or shared_dir(spark, "authorized-commands")
    return write_table(checked, root, partition_by=["authorized"])


def login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cmd.login_failures(t.command_log, t.users)


def approx_heavy_hitter_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmd.heavy_hitter_talks(Tables(spark, data_dir).command_log)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmd.daily_active_users(Tables(spark, data_dir).command_log)

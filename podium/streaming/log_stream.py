"""Structured Streaming over a folder of command-log files.

Every stream job reads new Parquet files of log rows as they arrive and
processes each micro-batch in ``foreachBatch``:

1. *Land*: the batch's rows, one per seq, minus the seqs already landed,
   are written to the landed log under ``batch=<id>``, one file per task.
   A redelivered seq is looked for only among landed rows between the batch's
   first and last ingest date, and those without a date (copies of a seq
   are identical, so they share an ingest date or have none); files that
   hold no such date are skipped by their statistics.
2. *Derive*: each job turns the newly landed rows into its own output,
   written under the batch id.

Both writes are commit-once (see ``podium.sources.sinks``): a retried batch
finds its committed output and reuses it, so nothing is written twice and
nothing is ever deleted.

Progress is kept in the checkpoint folder; a stopped job restarts from the
last committed batch and the landed log makes redelivered or replayed
files harmless.  Jobs run with ``availableNow`` (all files present now, then
stop), which suits scheduled runs; a long-running deployment passes its own
trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.sources.sinks import commit_once, committed_batches

BATCH_COL = "batch"
DATE_COL = "ingest_date"


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The log files of ``source_dir`` as an unbounded stream, under the log's fixed schema."""
    reader = spark.readStream.schema(schemas.COMMAND_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def write_batch_output(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch's output under ``root/batch=<id>`` once; a retry reuses the committed copy."""
    return commit_once(df.sparkSession, f"{root}/{BATCH_COL}={batch_id}",
                       lambda path: df.write.mode("errorifexists").parquet(path))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every committed batch output under ``root``, with its ``batch`` id (empty when none yet).

    ``schema`` lists the output's own columns; ``batch`` is added from the folder names.
    """
    full = f"{schema}, {BATCH_COL} bigint, attempt string"
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", root).parquet(*paths).drop("attempt")


LANDED_SCHEMA = "seq bigint, ingest_ts timestamp_ntz, line string, ingest_date date"


def landed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed log: seq, ingest_ts, line, ingest_date and the batch that landed each row."""
    return read_batches(spark, landed_dir, LANDED_SCHEMA)


def land(batch: DataFrame, batch_id: int, landed_dir: str) -> DataFrame:
    """Land the batch's seqs not landed by earlier batches; return exactly those rows."""
    spark = batch.sparkSession
    batch = batch.withColumn(DATE_COL, F.to_date("ingest_ts"))
    first, last = batch.agg(F.min(DATE_COL), F.max(DATE_COL)).first()
    # Shuffled first, the lines are sorted once instead of both before and after the shuffle.
    rows = batch.repartition("seq").dropDuplicates(["seq"])
    near = F.col(DATE_COL).isNull() | F.col(DATE_COL).between(first, last)
    seen = landed(spark, landed_dir).filter((F.col(BATCH_COL) < batch_id) & near).select("seq")
    rows = rows.join(seen, "seq", "left_anti")
    commit_once(spark, f"{landed_dir}/{BATCH_COL}={batch_id}",
                lambda path: rows.write.mode("errorifexists").parquet(path))
    return (landed(spark, landed_dir).filter(F.col(BATCH_COL) == batch_id)
            .select("seq", "ingest_ts", "line"))


def run_log_stream(spark: SparkSession, source_dir: str, work_dir: str,
                   derive: Callable[[DataFrame, int], None] | None = None,
                   files_per_batch: int | None = 1, trigger: dict | None = None) -> None:
    """Run (or resume) a log stream until the files present now are processed.

    ``work_dir`` holds the checkpoint and the landed log; ``derive`` gets
    each batch's newly landed rows and the batch id.
    """
    landed_dir = os.path.join(work_dir, "landed")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = land(batch, batch_id, landed_dir)
        if derive is not None:
            derive(new, batch_id)

    writer = (read_log_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(on_batch)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()

"""Reading a command log kept as plain text, one JSON command per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.session import shared_dir
from podium.sources.sinks import write_table


def import_text_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the lines of all text files in ``source_dir``, in file name order, and land them as a table.

    ``position`` counts from 1 without gaps; ``line`` is the text unchanged.
    Spark reads a large file in blocks.  The lines of a block carry
    consecutive ids, so a line's position is its place in its block plus the
    lines of all earlier blocks: only one row per block is ever sorted or
    sent to all tasks, and the lines are never shuffled.  The
    lines are stored under their ids first, so that ids and counts agree.
    Both copies are packed with zstd, which suits long lines much alike.
    """
    out = out_dir or shared_dir(spark, "text-log")
    read = (spark.read.option("lineSep", "\n").text(source_dir)
            .select(F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    lines = write_table(read, f"{out}/read", compression="zstd")
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", "_first",
                           F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    placed = lines.join(F.broadcast(starts), ["_file", "_block"]).select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("position"), "line")
    return write_table(placed, f"{out}/numbered", compression="zstd")

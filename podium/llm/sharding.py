"""Assign documents to shards by jump consistent hashing.

A key jumps from shard to shard; the last one below the shard count is its
shard.  The jumps depend on the key alone, so when a shard is appended a key
either stays or moves into the new shard, and no ring table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import free_name, staged

# A key makes about ln(shards) jumps, 22 for two billion shards; more than 128
# has a probability below 1e-40.  With fewer shards each jump gains one at least.
MAX_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key.  Null keys share one shard."""
    if not 1 <= shards < 1 << 31:
        raise ValueError("shards must be between 1 and 2^31 - 1")

    def state(draw: Column, at: Column, then: Column) -> Column:
        return F.struct(draw.cast("long").alias("draw"), at.cast("long").alias("at"), then.cast("long").alias("then"))

    def jump(s: Column, _: Column) -> Column:
        draw = F.xxhash64(s["draw"])
        far = (s["then"] + 1) * F.lit(float(1 << 31)) / (F.shiftrightunsigned(draw, 33) + 1)
        return F.when(s["then"] < shards, state(draw, s["then"], F.floor(far))).otherwise(s)

    jumps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(jumps, state(F.xxhash64(key), F.lit(0), F.lit(0)), jump, lambda s: s["at"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", slices: int = 1024) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` (the shard with one more) to every row.

    Slots number each shard's rows from 0 without gaps, in the order of a hash,
    so a shard read in slot order is shuffled.  Each shard is numbered in
    ``slices`` parts whose counts are added up, so no task orders a whole shard.
    Rows are staged once; drop columns that the caller doesn't need.
    """
    docs = docs.drop(*[c for c in docs.columns if c in ("shard", "slot", "grown_shard")])
    order, part, before, rows = (free_name(docs, n) for n in ("slot_order", "slice", "rows_before", "slice_rows"))
    placed = staged(
        docs.withColumn("shard", jump_shard(F.col(key), shards))
        .withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
        .withColumn(order, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
        .withColumn(part, F.pmod(F.col(order), F.lit(slices)).cast("int")), "shards")
    counts = placed.groupBy("shard", part).agg(F.count("*").alias(rows)).select(
        "shard", part, (F.sum(rows).over(Window.partitionBy("shard").orderBy(part)) - F.col(rows)).alias(before))
    place = F.row_number().over(Window.partitionBy("shard", part).orderBy(order)) - 1
    return (placed.withColumn(rows, place).join(counts, ["shard", part])
            .withColumn("slot", (F.col(rows) + F.col(before)).cast("long"))
            .select(*docs.columns, "shard", "slot", "grown_shard"))


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each shard to a folder ``shard=<n>`` of ``path``, which must be new."""
    block = F.floor(F.col("slot") / rows_per_file)
    assigned.repartition("shard", block).write.partitionBy("shard").parquet(path)

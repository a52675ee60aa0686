"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.session import shared_dir
from podium.sources.sinks import write_table

# A word is a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps then read stored files, so losing an executor never repeats
    the work behind them, and narrow tables taken from long texts are made once.
    """
    return write_table(df, shared_dir(df.sparkSession, purpose))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def uniform(*keys) -> Column:
    """A repeatable number in [0, 1) drawn from a hash of ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def remainder(doc_id: Column, n: int) -> Column:
    """crc32 of the id written as text, modulo ``n``: a stable split of documents."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % F.lit(n)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add gapless positions from 0 over the whole table in ``order``.

    The table is cut into ordered ranges, each range is numbered on its own,
    and the counts of the ranges before it are added, so no task sorts it all.
    """
    part, before, size = (free_name(df, n) for n in ("range_id", "rows_before", "range_rows"))
    cut = staged(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    counts = (cut.groupBy(part).agg(F.count("*").alias(size))
              .select(part, (F.sum(size).over(Window.orderBy(part)) - F.col(size)).alias(before)))
    place = F.row_number().over(Window.partitionBy(part).orderBy(*order)) - 1
    return (cut.join(counts, part).withColumn(name, place + F.col(before)).drop(part, before))


def sampled_ids(df: DataFrame, doc_id: str, n: int) -> DataFrame:
    """About ``n`` distinct ids (column ``id``), or all if there are fewer; the same ones on every run.

    An id is taken if its hash lies below the share wanted, so no task compares them all.
    """
    ids = df.select(F.col(doc_id).alias("id")).filter("id is not null")
    return ids.filter(uniform("id") < n / max(ids.count(), 1)).distinct()

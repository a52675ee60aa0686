"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Fingerprints are made in Arrow batches.  Pairs are found without comparing
all of them: the 64 bits are cut into 16 segments, and the counts of set bits
per segment place a fingerprint in a grid.  The Manhattan distance of two cells
never exceeds the bit distance, so two fingerprints at most two bits apart
have a cell between them that is at most one step from both.  Each fingerprint
is put into its own cell and those one step away; cells that hold a single
fingerprint are dropped.  In the rest the exact check follows: a fingerprint
names the values of that cell at most one bit from it, and fingerprints that
name the same value are at most two bits apart.  At most 65 can name one value,
so large groups of copies never turn into all of their pairs.

Joins are merge joins: broadcasting a side would gather it in the driver, once
for every join and every round of linking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import free_name, staged
from podium.llm.components import connected_components

SEGMENTS, WIDTH = 16, 4


def simhash(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """The fingerprint of one text (UTF-8), as a signed 64-bit integer.

    A-Z count as a-z; words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle, a text without words (or null) gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 15):  # a very long text takes bounded memory
        bits = np.unpackbits(hashes[i:i + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed long; see ``simhash``."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text.cast("binary"))


def _bit(at: int) -> int:
    return (1 << at) - (1 << 64 if at == 63 else 0)


def _cells(fingerprints: DataFrame) -> DataFrame:
    """``fp, cell, step``: the own cell (step 0), and those one segment count away.

    ``step`` is the segment from 1 on, negative where the cell has one set bit less.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fp", WIDTH * s).bitwiseAND((1 << WIDTH) - 1)).cast("long")
              for s in range(SEGMENTS)]
    own = counts[0]
    for s in range(1, SEGMENTS):
        own = own.bitwiseOR(F.shiftleft(counts[s], WIDTH * s))
    placed = fingerprints.withColumn("own", own)

    def near(s: int, up: bool) -> Column:
        count = F.shiftrightunsigned("own", WIDTH * s).bitwiseAND((1 << WIDTH) - 1)
        unit = F.lit(1 << WIDTH * s)
        cell = F.struct((F.col("own") + unit if up else F.col("own") - unit).alias("cell"),
                        F.lit(s + 1 if up else -s - 1).alias("step"))
        return F.when(count < WIDTH if up else count > 0, cell)

    around = [near(s, up) for s in range(SEGMENTS) for up in (True, False)]
    here = F.struct(F.col("own").alias("cell"), F.lit(0).alias("step"))
    return (placed.select("fp", F.explode(F.array(here, *around)).alias("at"))
            .filter("at is not null").select("fp", "at.cell", "at.step"))


def _shared_values() -> Column:
    """The values in the cell that are at most one bit from ``fp``."""
    flips = F.array(*[F.struct(F.lit(s + 1).alias("segment"), F.lit(_bit(WIDTH * s + b)).alias("bit"))
                      for s in range(SEGMENTS) for b in range(WIDTH)])
    fits = F.filter(flips, lambda f: (f["segment"] == F.abs("step"))
                    & ((F.col("fp").bitwiseAND(f["bit"]) == 0) == (F.col("step") > 0)))
    return F.when(F.col("step") == 0, F.array("fp")).otherwise(
        F.transform(fits, lambda f: F.col("fp").bitwiseXOR(f["bit"])))


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` (0 to 2) apart.

    ``fingerprints`` has distinct longs ``fp``.  Every link is within the
    distance, and fingerprints within it are connected, directly or through others.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    cells = _cells(fingerprints)
    crowded = (cells.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
               .filter("low < high").select("cell"))
    values = cells.join(crowded.hint("merge"), "cell").select("fp", F.explode(_shared_values()).alias("value"))
    groups = values.groupBy("value").agg(F.sort_array(F.collect_set("fp")).alias("near")).filter(F.size("near") > 1)
    if max_bits == 2:
        centre = F.col("near")[0]
    else:  # one bit apart: only the value itself has all the others within one bit
        centre = F.col("value")
        groups = groups.filter(F.array_contains("near", F.col("value")) & F.lit(max_bits == 1))
    return groups.select(centre.alias("a"), F.explode("near").alias("b")).filter("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, text_key, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links reach, null if all are null.
    ``text_key`` is a hash of the text that tells rows with one id apart.
    ``fingerprint`` has 16 hex digits.  Texts without words are linked like others.
    """
    marked = staged(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                                fingerprint(F.col(text), shingle_words).alias("fp")), "fingerprints")
    distinct = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    parts = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(parts.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    ids = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(ids.hint("merge"), "component").select("fp", "component", "component_id")
    return marked.join(named.hint("merge"), "fp").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row left of each group: the one with the smallest id.

    Null ids come after all others; rows equal in id and text count as one.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, text, doc_id)
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    keep = groups.groupBy("component").agg(F.min(row).alias("row")).select("row.doc_id", "row.text_key")
    key = free_name(docs, "row_key")

    def row_key(row_id: str, text_hash: Column) -> Column:
        return F.concat(F.coalesce(F.col(row_id).cast("string"), F.lit("")), F.lit(" "), text_hash.cast("string")).alias(key)

    # One string, so that the join and the removal of repeats share a partitioning: texts are shuffled once.
    keep, own = keep.select(row_key("doc_id", F.col("text_key"))), row_key(doc_id, F.xxhash64(text))
    return docs.withColumn(key, own).join(keep.hint("merge"), key, "left_semi").dropDuplicates([key]).drop(key)

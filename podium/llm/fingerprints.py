"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor would: each phrase is the longest
one seen before plus the next word, or the next character in scripts written
without spaces.  Texts that share passages share phrases,
so the overlap of two phrase sets says how well one text would help to
compress the other.  The fingerprint holds the smallest hashes of the phrase
set, from which that overlap is estimated without the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType
from xxhash import xxh64_intdigest

HASHES = 128  # hashes kept per text: the estimated overlap has a standard error below 0.045
DIGITS = 8

# Runs are also cut after a byte of this class that follows another one at a distance of two.  In a run
# without white space, such as encoded data, that happens every 64 bytes or so, and the cuts depend on the
# bytes around them alone: an edit elsewhere moves none.  A word that is cut is cut alike everywhere.
ANCHORS = "".join(f"\\x{b:02x}" for b in range(3, 256, 8) if not chr(b).isspace())
CUT = re.compile(rf"([{ANCHORS}]\S[{ANCHORS}])(?=\S)".encode())

# A character (UTF-8) of a script written without spaces between words: Thai, Lao, Tibetan,
# Burmese, Khmer, kana and Chinese characters.
UNSPACED = (rb"(?:\xE0[\xB8-\xBF][\x80-\xBF]|\xE1(?:[\x80-\x81]|\x82(?=[\x80-\x9F])|[\x9E-\x9F])[\x80-\xBF]"
            rb"|\xE3(?:[\x81-\x83]|[\x90-\xBF])[\x80-\xBF]|[\xE4-\xE9][\x80-\xBF]{2}|\xEF[\xA4-\xAB][\x80-\xBF]"
            rb"|\xF0[\xA0-\xBF][\x80-\xBF]{2})")
HAS_UNSPACED = re.compile(UNSPACED)
MAY_START = re.compile(rb"[\xE0\xE1\xE3-\xE9\xEF\xF0]")  # their first bytes, which are found faster
PIECES = re.compile(UNSPACED + rb"|(?:(?!" + UNSPACED + rb").)+", re.DOTALL)


def units(text: bytes) -> list[bytes]:
    """What phrases are made of: words, cut at ``ANCHORS``, and single characters of unspaced scripts."""
    if not (MAY_START.search(text) and HAS_UNSPACED.search(text)):
        return CUT.sub(rb"\1 ", text).split()
    return [u for w in text.split() for p in (PIECES.findall(w) if HAS_UNSPACED.search(w) else (w,))
            for u in CUT.sub(rb"\1 ", p).split()]


def phrase_hashes(text: bytes) -> np.ndarray:
    """Hashes of the phrases of a text (UTF-8), over its ``units``; words end at ASCII white space.

    An unfinished last phrase has been seen before and adds nothing.
    """
    seen: set[int] = set()
    phrase = 0
    for unit in units(text):
        phrase = xxh64_intdigest(unit, phrase)
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return np.fromiter(seen, dtype=np.uint64, count=len(seen))


def signature(text: bytes) -> np.ndarray:
    """The ``HASHES`` smallest 32-bit phrase hashes, ascending; all of them if fewer."""
    return np.unique((phrase_hashes(text) >> np.uint64(32)).astype(np.uint32))[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common (0 to 1); two texts without words are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.union1d(a, b)
    if max(len(a), len(b)) == HASHES:  # larger hashes of a full signature are unknown
        both = both[:HASHES]
    return float(np.isin(both, np.intersect1d(a, b)).mean())


def to_text(sig: np.ndarray) -> str:
    return sig.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a binary column of texts; null counts as empty."""
    return pa.array([to_text(signature(t.as_py() or b"")) for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprint columns."""
    return pa.array([likeness(from_text(x.as_py()), from_text(y.as_py())) for x, y in zip(a, b, strict=True)],
                    pa.float64())


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text, tail``: each partition a run of the documents in descending order of id.

    A run ends with the first document of the next run, marked ``tail``; the
    last run ends with the first document of all.  Texts are shuffled once.
    Null ids come last, in an order that their texts give.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    no_id = F.lit(-(1 << 63)) + F.pmod(F.xxhash64(text), F.lit(1 << 40))
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"),
                       F.coalesce(F.col(doc_id).cast("long"), no_id).alias("place"))
    shares = [i / runs for i in range(1, runs)] or [0.5]
    cuts = docs.agg(F.percentile_approx("place", shares, max(10_000, 10 * runs))).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    runs_of = Bucketizer(splits=splits, inputCol="place_", outputCol="run")
    placed = runs_of.transform(docs.withColumn("place_", F.col("place").cast("double"))).drop("place_")
    # One row per run, so small enough to send to every task.
    heads = placed.groupBy("run").agg(F.max("place").alias("place")).select(
        "place", F.coalesce(F.lead("run").over(Window.orderBy("run")),
                            F.min("run").over(Window.partitionBy(F.lit(1)))).alias("ends"))
    both = F.array(F.struct(F.col("run"), F.lit(False).alias("tail")),
                   F.when(F.col("ends").isNotNull(), F.struct(F.col("ends").alias("run"), F.lit(True).alias("tail"))))
    return (placed.join(F.broadcast(heads), "place", "left").withColumn("at", F.explode(both)).filter("at is not null")
            .select("id", "text", "place", "at.run", "at.tail")
            .repartitionById(len(splits) - 1, F.col("run").cast("int"))
            .sortWithinPartitions("run", "tail", F.desc("place"), "text").select("id", "text", "tail"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = []
        for doc_id, data, tail in zip(*batch.columns, strict=True):
            data = data.as_py() or b""
            text, sig = data.decode("utf-8", "replace"), signature(data)
            if held is not None:
                before_id, before, before_sig = held
                half = len(before) // 2
                edited = (before[:len(before) - half] + text[:half]).encode()
                edited_sig = signature(edited)
                rows.append((before_id, len(before), hashlib.sha256(edited).hexdigest(), to_text(before_sig),
                             to_text(edited_sig), likeness(before_sig, edited_sig), likeness(before_sig, sig)))
            held = None if tail.as_py() else (doc_id.as_py(), text, sig)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), EDIT_TYPES.values(), strict=True)],
                list(EDIT_TYPES))


EDIT_TYPES = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
              "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def edit_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each document against itself with its second half replaced.

    The last half (rounded down) of its characters gives way to as many from
    the start of the next document by descending id; the first follows the
    last.  ``near_edited`` is the likeness to the edited text, ``near_next`` to
    the next document.  Null texts count as empty; every row has a result.
    """
    return with_next(docs, doc_id, text).mapInArrow(
        _edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")

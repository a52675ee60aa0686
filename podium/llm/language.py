"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language in order.
A document's own list is compared with each profile by how far every n-gram is
out of place; the language with the smallest sum is the document's.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import uniform
from podium.operators.common import top_k_per_group

GRAMS, TOP = 3, 300
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams (1 to ``GRAMS`` characters, as numbers) of a text, and how often each occurs.

    Letters are lower-cased; each run of other characters is one word border.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    codes[~_letters()[codes]] = 1
    border = codes == 1
    codes = codes[~border | np.append(True, ~border[:-1])] if len(codes) else codes
    grams = [codes[codes != 1]]
    if not len(grams[0]):
        return grams[0], grams[0]
    joined = codes
    for n in range(2, GRAMS + 1):
        joined = (joined[:-1] << np.uint64(21)) | codes[n - 1:]
        grams.append(joined)
    return np.unique(np.concatenate(grams), return_counts=True)


def top_grams(text: str) -> np.ndarray:
    """The ``TOP`` most frequent n-grams of a text, most frequent first, ties by code point."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts.astype(np.int64), kind="stable")[:TOP]]


def _profile_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            grams, counts = gram_counts(text.as_py().decode("utf-8", "replace"))
            totals[lang.as_py()].update(dict(zip(grams.tolist(), counts.tolist(), strict=True)))
    for lang, found in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.int64()),
                                          pa.array(found.values(), pa.int64())], ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                   per_language: int = 1000, least_share: float = 1e-4) -> dict[str, list[int]]:
    """Profiles of every language in ``docs``: its ``TOP`` n-grams, most frequent first.

    About ``per_language`` documents of each, chosen by a hash of their id, are
    read.  Rows without text or language teach nothing, nor do labels that fewer
    than ``least_share`` of the labelled rows have, which are taken for mistakes.
    """
    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # At most 1 / least_share rows.
    common = F.broadcast(sizes.filter(F.col("size") >= least_share * total))
    chosen = known.join(common, "lang").filter(F.coalesce(uniform("id"), F.lit(0.0)) * F.col("size") < per_language)
    counts = chosen.select("lang", "text").mapInArrow(_profile_counts, "lang string, gram long, n long")
    ranked = top_k_per_group(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "lang", TOP,
                             [F.desc("n"), F.col("gram")])
    profiles = ranked.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))).alias("top"))
    return {r.lang: [x.gram for x in r.top] for r in profiles.orderBy("lang").collect()}


def identify(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct ``lang_pred, score`` for a text column.

    The score is 1 for a document whose n-grams stand exactly where the profile
    has them, and 0 if it shares none.  Texts without a letter, and null, give
    ``UNKNOWN`` and 0, and so do all if no profile was learned.  Ties go to the
    first language in alphabetical order.  Bytes that are not UTF-8 count as no letters.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], dtype=np.uint64))
    ranks = np.full((len(names), len(known)), TOP, dtype=np.int32)
    for row, name in zip(ranks, names, strict=True):
        row[np.searchsorted(known, np.array(profiles[name], dtype=np.uint64))] = np.arange(len(profiles[name]))

    def one(value: bytes | None) -> tuple[str, float]:
        own = top_grams((value or b"").decode("utf-8", "replace"))
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        place = np.where(known[at] == own, ranks[:, at], TOP)
        missed = np.where(place == TOP, TOP, np.abs(place - np.arange(len(own)))).sum(axis=1)
        best = int(missed.argmin())
        return names[best], 1.0 - float(missed[best]) / (TOP * len(own))

    @F.arrow_udf("lang_pred string, score double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [one(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"])

    return identified(text.cast("binary"))

"""Toxicity scores from confirmed toxic and unlabelled documents.

Unlabelled text holds toxic documents too, so it can't serve as the clean
class.  Non-negative positive-unlabelled learning corrects for that: the loss
of calling the toxic share of the unlabelled documents clean is taken off, using
the known share of toxic documents, and the rest is kept from going below zero,
which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import sampled_ids

# ASCII letters in lower case and all bytes of other scripts stay; the rest separates words.
KEPT = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


STEM = 4


def word_set(text: bytes | None) -> set[bytes]:
    """The words of a text, and the beginnings of its longer words (``stem*``), so that endings don't hide them."""
    words = set((text or b"").translate(KEPT).split())
    return words | {w[:STEM] + b"*" for w in words if len(w) > STEM}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def logit(self, text: bytes | None) -> float:
        found = self.weights.keys() & word_set(text)
        return self.bias + sum(self.weights[w] for w in sorted(found))


def fit_non_negative(features: list[np.ndarray], toxic: np.ndarray, prior: float, n_features: int,
                     steps: int = 400, rate: float = 0.1, decay: float = 3e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model on sets of feature numbers.

    ``toxic`` marks the confirmed rows, all others are unlabelled.
    """
    index = np.concatenate([*features, np.empty(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    w = np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    share_p, share_u = toxic / max(toxic.sum(), 1), ~toxic / max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[index], len(features)) + w[-1]
        as_clean, p = np.logaddexp(0, z), 1 / (1 + np.exp(-z))
        clean_risk = share_u @ as_clean - prior * (share_p @ as_clean)
        clean_pull = share_u * p - prior * share_p * p
        # Below zero the clean part has been overfitted: step back along it alone.
        pull = prior * share_p * (p - 1) + clean_pull if clean_risk >= 0 else -clean_pull
        gradient = np.append(np.bincount(index, pull[row], n_features), pull.sum()) + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [list(word_set(t.as_py())) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.binary()))], ["toxic", "words"])


def learn_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, doc_id: str = "doc_id", text: str = "text",
                   sample: int = 10_000, vocabulary: int = 4000, least: int = 3) -> ToxicityModel:
    """Fit a model on about ``sample`` confirmed and ``sample`` unlabelled documents.

    ``confirmed`` has the ids (``doc_id``) of toxic documents; all of ``docs`` may
    serve as unlabelled text.  The features are the up to ``vocabulary`` words,
    each in ``least`` confirmed documents or more and clearly commoner there,
    that set them apart best.
    Without confirmed documents every document gets the score 0.
    """
    # About twice `sample` ids.
    ids = (sampled_ids(confirmed, "doc_id", sample).withColumn("toxic", F.lit(True))
           .unionByName(sampled_ids(docs, doc_id, sample).withColumn("toxic", F.lit(False))))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
            .join(F.broadcast(ids), "id").select("toxic", "text")
            .mapInArrow(_words, "toxic boolean, words array<binary>").persist())
    n_toxic, n = rows.agg(F.count_if("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic == n:
        rows.unpersist()
        return ToxicityModel({}, -50.0)
    seen = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("n_toxic"), F.count_if(~F.col("toxic")).alias("n_other"))
    p, u = F.col("n_toxic") / n_toxic, F.col("n_other") / (n - n_toxic)
    both = (F.col("n_toxic") + F.col("n_other") + 1) / (n + 1)
    apart = (p - u) / F.sqrt(both * (1 - both) * (1 / n_toxic + 1 / (n - n_toxic)))  # in standard errors
    words = [bytes(r.word) for r in seen.filter((F.col("n_toxic") >= least) & (p > 4 * u) & (apart > 4))
             .orderBy(apart.desc(), "word").limit(vocabulary).collect()]
    place = {w: i for i, w in enumerate(words)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(place[w] for w in ws.as_py() if w in place) for ws in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    data = rows.mapInArrow(numbered, "toxic boolean, found array<int>").collect()
    rows.unpersist()
    weights, bias = fit_non_negative([np.array(r.found, np.int64) for r in data], np.array([r.toxic for r in data]),
                                     prior, len(words))
    return ToxicityModel(dict(zip(words, weights.tolist(), strict=True)), bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Estimated probability that a text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logits = np.clip([model.logit(t.as_py()) for t in texts], -50, 50)
            yield pa.array(1 / (1 + np.exp(-logits)), pa.float64())

    return score(text.cast("binary"))

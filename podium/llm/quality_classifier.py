"""Document quality by co-training two classifiers.

One sees the text's content (which letter sequences it has), the other the
page's metadata (source, language, size and layout).  In each round both are
fitted, and each labels the unlabelled documents it is surest about for the
other one.  In the end both are calibrated on labelled documents set aside for
that, and their evidence is added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import sampled_ids

BINS, GROUPS = 2048, 16
UPPER, LOWER, DIGIT, SPACE, OTHER, HIGH = range(6)
KIND = np.array([UPPER if 65 <= b <= 90 else LOWER if 97 <= b <= 122 else DIGIT if 48 <= b <= 57
                 else SPACE if b == 32 or 9 <= b <= 13 else HIGH if b > 127 else OTHER for b in range(256)])


def content_view(text: bytes) -> np.ndarray:
    """How often each hashed run of three bytes occurs (square roots of shares), and how varied they are."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    view = np.zeros(BINS + 1, np.float32)
    if len(b) < 3:
        return view
    runs = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA6B)) ^ (b[2:] * np.uint32(0xC2B2AE35))
    counts = np.bincount(runs >> np.uint32(21), minlength=BINS)
    view[:BINS] = np.sqrt(counts / len(runs)) * 4
    view[BINS] = np.log1p(np.count_nonzero(counts)) / np.log1p(min(len(runs), BINS))
    return view


def metadata_view(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language (hashed), length, lines, kinds of characters and share of distinct words and lines."""
    n = max(len(text), 1)
    kinds = np.bincount(KIND, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 6) / n
    words, lines = text.split(), text.split(b"\n")
    layout = [np.log10(n) / 3, np.log1p(len(lines)) / 5, np.log1p(n / len(lines)) / 5, *(3 * kinds),
              3 * len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines),
              np.log1p(len(set(words))) / np.log1p(max(len(words), 1))]
    view = np.zeros(2 * GROUPS + len(layout), np.float32)
    view[zlib.crc32((source or "").encode()) % GROUPS] = 0.3
    view[GROUPS + zlib.crc32((lang or "").encode()) % GROUPS] = 0.3
    view[2 * GROUPS:] = layout
    return view


def fit_logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, steps: int = 150,
                 rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, of a logistic regression whose two classes count alike."""
    share = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32) if start is None else start.copy()
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        pull = share * (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - y)
        gradient = np.append(pull @ x + decay * w[:-1], pull.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def _logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _calibration(z: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a classifier's logits into log-odds (Platt), by Newton's method."""
    a, b = 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([z, np.ones_like(z)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        da, db = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * np.array([a - 1, 0]))
        a, b = a - np.clip(da, -1, 1), b - np.clip(db, -1, 1)
    return float(max(a, 0.0)), float(b)


@dataclass(frozen=True)
class QualityModel:
    """Weights and calibration of both views, and the log-odds of a good document."""

    content: np.ndarray
    metadata: np.ndarray
    scales: tuple[tuple[float, float], tuple[float, float]]
    prior: float

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: probability of a good document by content, by metadata, and by both."""
        a, b = (s * _logits(x, w) + t for x, w, (s, t) in zip(
            (content, metadata), (self.content, self.metadata), self.scales, strict=True))
        odds = np.stack([a, b, a + b - self.prior], axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _log_odds(share: float) -> float:
    return float(np.log(share / (1 - share)))


def co_train(views: tuple[np.ndarray, np.ndarray], good: np.ndarray, labelled: np.ndarray, share: float,
             rounds: int = 4, grow: float = 0.1) -> QualityModel:
    """Fit both views.  ``good`` counts only where ``labelled``; every fifth labelled row of a class calibrates.

    ``share`` is the share of good documents among all, which the labelled rows
    need not have.  In each round a view passes on the ``grow`` share of the
    unlabelled rows it is surest about, good and bad in that proportion.
    """
    held, fitted = np.zeros(len(good), bool), labelled.copy()
    for of_class in (np.flatnonzero(labelled & good), np.flatnonzero(labelled & ~good)):
        held[of_class[::5]] = True
        fitted[of_class[::5]] = len(of_class) == 1  # a class's only document serves both
    known = [fitted.copy(), fitted.copy()]
    says = [good.copy(), good.copy()]
    weights: list[np.ndarray | None] = [None, None]
    for turn in range(rounds + 1):
        weights = [fit_logistic(x[k], y[k], w) for x, k, y, w in zip(views, known, says, weights, strict=True)]
        if turn == rounds:
            break
        for me, other in ((0, 1), (1, 0)):
            open_rows = np.flatnonzero(~known[other] & ~labelled)
            order = open_rows[np.argsort(_logits(views[me][open_rows], weights[me]), kind="stable")]
            n = int(grow * (~labelled).sum())
            n_bad, n_good = min(round(n * (1 - share)), len(order) // 2), min(round(n * share), len(order) // 2)
            for rows, label in ((order[:n_bad], False), (order[len(order) - n_good:], True)):
                says[other][rows], known[other][rows] = label, True
    # Calibrated on the held rows' mix of classes, then moved to that of all documents.
    prior = _log_odds(share)
    moved = prior - _log_odds(good[held].mean())
    fits = [_calibration(_logits(x[held], w), good[held]) for x, w in zip(views, weights, strict=True)]
    return QualityModel(*weights, tuple((a, b + moved) for a, b in fits), prior)


def _stacked(rows: list[tuple[bytes | None, str | None, str | None]]) -> tuple[np.ndarray, np.ndarray]:
    return (np.stack([content_view(t or b"") for t, _, _ in rows]),
            np.stack([metadata_view(t or b"", s, g) for t, s, g in rows]))


def _view_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, source, lang, quality = (c.to_pylist() for c in batch.columns)
        if text:
            content, metadata = _stacked(list(zip(text, source, lang, strict=True)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in content]), pa.array([x.tobytes() for x in metadata]),
                 pa.array(quality, pa.int32())], ["content", "metadata", "quality"])


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally many floats, from their bytes."""
    first = np.frombuffer(rows[0].as_buffer(), np.float32)
    out = np.empty((len(rows), len(first)), np.float32)
    for i, row in enumerate(rows):
        out[i] = np.frombuffer(row.as_buffer(), np.float32)
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source", lang: str = "lang", sample: int = 3000) -> QualityModel | None:
    """Co-train on about ``sample`` documents each of the good, the bad and the unlabelled ones.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; null is no label).  Classes
    are drawn apart, so a rare one is learned too.  None if no document is
    labelled good, or none bad.
    """
    rated = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    rated = rated.join(docs.select(F.col(doc_id).alias("doc_id")), "doc_id", "left_semi")
    sizes = {r["quality"]: r["count"] for r in rated.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    # About three times `sample` ids.
    good, bad = (sampled_ids(rated.filter(F.col("quality") == q), "doc_id", sample)
                 .withColumn("quality", F.lit(q).cast("int")) for q in (1, 0))
    others = sampled_ids(docs.join(rated, docs[doc_id] == rated["doc_id"], "left_anti"), doc_id, sample)
    ids = good.unionByName(bad).unionByName(others.withColumn("quality", F.lit(None).cast("int")))
    found = (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"),
                         F.col(source).alias("source"), F.col(lang).alias("lang"))
             .join(F.broadcast(ids), "id").select("id", "text", "source", "lang", "quality")
             .repartition("id").sortWithinPartitions("id", "text").drop("id")
             .mapInArrow(_view_bytes, "content binary, metadata binary, quality int").toArrow())
    quality = found["quality"].fill_null(-1).to_numpy()
    views = tuple(_matrix(found[k]) for k in ("content", "metadata"))
    del found  # the views hold copies
    return co_train(views, quality == 1, quality >= 0, sizes[1] / (sizes[0] + sizes[1]))


def quality_scores(text: Column, source: Column, lang: Column, model: QualityModel | None) -> Column:
    """Struct ``content_score, metadata_score, score``: probabilities that a document is good.

    Null texts count as empty.  Without a model every document gets 1.
    """
    kind = "content_score double, metadata_score double, score double"

    @F.arrow_udf(kind)
    def scored(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = list(zip(*(c.to_pylist() for c in columns), strict=True))
            found = np.ones((len(rows), 3))
            for i in range(0, len(rows) if model else 0, 500):  # few views in memory at a time
                found[i:i + 500] = model.scores(*_stacked(rows[i:i + 500]))
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["content_score", "metadata_score", "score"])

    return scored(text.cast("binary"), source, lang)

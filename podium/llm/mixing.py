"""Mix sources to target weights by repeating documents.

The words of each source are added up, each source gets a target, and
target / size is the rate at which its documents repeat: every document is
taken floor(rate) times, plus once more when a number drawn from a hash of its
id falls below the fraction that is left.  Reruns therefore take the same copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import free_name, numbered, staged, uniform


def source_sizes(docs: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """One row per source (null included): ``source, source_size``."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size"))


def share_out(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows ``source, source_size, weight``.

    The targets add up to ``share`` times all sizes, in proportion to the
    weights, but none passes ``max_repeats`` times its source's size; what a
    full source leaves over goes to the others by weight.  If all are full, all
    get their maximum.  Each round is one aggregate over the sources.
    """
    full = F.col("source_size") * F.lit(float(max_repeats))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    budget *= share
    per_weight, n_full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(per_weight) >= full
        used, weights, n = sources.agg(F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, F.col("weight"))),
                                       F.count_if(is_full)).first()
        if n == n_full or not weights:
            break
        per_weight, n_full = max(per_weight, (budget - (used or 0.0)) / weights), n
    level = F.col("weight") * F.lit(per_weight) if weights else full
    return sources.withColumn("target", F.least(full, level).cast("double"))


def mix(docs: DataFrame, sources: DataFrame, doc_id: str = "doc_id", source: str = "source",
        seed: int = 17) -> DataFrame:
    """Add ``source_size, target, copies`` to every document.

    ``sources`` has ``source, source_size, target``.  A null source is a source
    of its own; sources without words take no copies.  Rows that share an id
    share their draw.  Columns of ``docs`` with the added names are replaced.
    """
    added = ["source_size", "target", "copies"]
    docs = docs.drop(*[c for c in docs.columns if c in added])
    key = free_name(docs, "mixed_source")
    rates = sources.select(F.col("source").alias(key), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = uniform(F.lit(seed), F.col(doc_id)) < rate - F.floor(rate)
    return (docs.join(rates, F.col(source).eqNullSafe(F.col(key)), "left").drop(key)
            .withColumn("copies", (F.floor(rate) + extra.cast("int")).cast("int")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as its ``copies``."""
    again = free_name(mixed, "copy_no")
    return (mixed.filter(F.col("copies") > 0)
            .withColumn(again, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop(again))


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code point order, null last."""
    ranked = numbered(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    return staged(ranked.withColumn("weight", turn).drop("place"), "weights")

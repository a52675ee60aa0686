"""Small building blocks shared by the reports and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.schemas import GRADE_MAX, GRADE_MIN


def one_per_talk(talks: DataFrame) -> DataFrame:
    """Talk rows with exported copies counted once.

    Rows sharing a talk id are copies of one another, so deduplicating on
    the key is enough.  Jobs filter first and deduplicate after, so their
    filters still reach the Parquet scan and only the columns they use are
    read.
    """
    return talks.dropDuplicates(["talk_id"])


def accepted(talks: DataFrame) -> DataFrame:
    """Talks whose status is exactly ``accepted``, one row per talk."""
    return one_per_talk(talks.filter(F.col("status") == "accepted"))


def with_status(talks: DataFrame, status: str) -> DataFrame:
    """Talks whose status is exactly ``status``, one row per talk."""
    return one_per_talk(talks.filter(F.col("status") == status))


def in_range(col: str, start, end) -> Column:
    """Inclusive time range; a missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("timestamp_ntz"))
    return cond


def counted_grades(grades: DataFrame) -> DataFrame:
    """Grade rows that count: grade present and within 0..10 (repeats kept)."""
    return grades.filter(F.col("grade").between(GRADE_MIN, GRADE_MAX))


def talk_columns(df: DataFrame, *extra: str | Column) -> DataFrame:
    """The report columns talk, start_timestamp, title, room (plus extras)."""
    return df.select(F.col("talk_id").alias("talk"), F.col("start_ts").alias("start_timestamp"),
                     "title", "room", *extra)


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """Sorted rows, limited to the first ``k`` when ``k`` is positive.

    Sort and limit stay adjacent so Spark plans a single top-k
    (TakeOrderedAndProject) instead of a full sort.
    """
    out = df.orderBy(*order)
    return out.limit(k) if k is not None and k > 0 else out


def top_k_per_group(df: DataFrame, key: str | Sequence[str], k: int | None,
                    order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows of every group by ``order``; every row when ``k`` <= 0.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle (WindowGroupLimit), so each group ships at most ``k`` rows per
    input partition however large the group is.
    """
    if k is None or k <= 0:
        return df
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (a, b) pairs with non-null ``a``."""
    return df.filter(F.col(a).isNotNull()).select(a, b).distinct()

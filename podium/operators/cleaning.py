"""Splitting the stored tables into loadable rows and rows set aside.

Tables are judged parents first: a reference counts only if a parent row it
names was itself kept, so a bad account takes its talks along, and these
their grades and attendance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.integrity import DOMAINS, FOREIGN_KEYS, REQUIRED, any_required_null
from podium.schemas import GRADE_MAX, GRADE_MIN, STATE_TABLES

REASON = "reason"


def _first_of(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds; null when none does."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules])


def judge(table: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason``: the first constraint each row breaks, null for rows to keep.

    ``kept`` holds the clean rows of the tables that this one refers to.
    """
    rules = []
    if table in REQUIRED:
        rules.append(("null_required", any_required_null(REQUIRED[table])))
    if table in DOMAINS:
        _, column, allowed = DOMAINS[table]
        rules.append(("bad_domain", F.col(column).isNotNull() & ~F.col(column).isin(*allowed)))
    if table == "user_evals_talk":
        rules.append(("grade_range", F.col("grade").isNotNull() & ~F.col("grade").between(GRADE_MIN, GRADE_MAX)))
    out, orphan, extra = rows, F.lit(False), []
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            found = f"_has_{column}"
            keys = kept[parent].select(F.col(key).alias(column)).distinct().withColumn(found, F.lit(True))
            out = out.join(keys, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(found).isNull())
            extra.append(found)
    if extra:
        rules.append(("orphan_key", orphan))
    if table == "conf_talk":
        events = kept["conf_event"].groupBy("event_id").agg(
            F.max("begin_ts").alias("_begin"), F.min("end_ts").alias("_end"))
        out = out.join(events, "event_id", "left")
        rules.append(("talk_outside_event", (F.col("start_ts") < F.col("_begin")) | (F.col("start_ts") > F.col("_end"))))
    out = out.withColumn(REASON, _first_of(rules) if rules else F.lit(None).cast("string")).select(*rows.columns, REASON)
    if table == "conf_talk":
        copy = F.row_number().over(Window.partitionBy(*rows.columns, REASON).orderBy(F.lit(1)))
        out = (out.withColumn("_copy", copy)
               .withColumn(REASON, F.when(F.col(REASON).isNull() & (F.col("_copy") > 1), F.lit("duplicate_key"))
                           .otherwise(F.col(REASON))).drop("_copy"))
    return out


def clean(read: Callable[[str], DataFrame], write: Callable[[str, DataFrame], tuple[DataFrame, DataFrame]]
          ) -> dict[str, DataFrame]:
    """Judge all stored tables, parents first; returns the rows set aside by table.

    ``write(table, judged)`` stores a judged table and gives back the rows
    kept and the rows set aside.
    """
    kept, aside = {}, {}
    for table in STATE_TABLES:
        kept[table], aside[table] = write(table, judge(table, read(table), kept))
    return aside

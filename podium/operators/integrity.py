"""Constraint checks over stored tables.

Spark does not enforce keys, required columns, domains or references on
Parquet, so these checks find the rows that break them.  Each check scans a
table once; references are checked on pre-aggregated distinct values, so a
hot key (the keynote talk, the flagship event) costs one row, not millions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.schemas import GRADE_MAX, GRADE_MIN, ROLES, STATUSES

# Primary keys of the entity tables.
PRIMARY_KEYS = {"conf_users": "login", "conf_event": "event_id", "conf_talk": "talk_id"}

# Columns the schema declares NOT NULL, per table, in schema order.
REQUIRED = {
    "conf_users": ["login", "pssw"],
    "conf_event": ["event_id", "begin_ts", "end_ts"],
    "conf_talk": ["talk_id", "title", "start_ts", "speaker", "register_ts"],
    "user_proposes_friends": ["sender", "receiver"],
    "user_likes_user": ["user1", "user2"],
}

# Enumerated columns: table -> (key column, checked column, allowed values).
DOMAINS = {
    "conf_users": ("login", "role", ROLES),
    "conf_talk": ("talk_id", "status", STATUSES),
}

# References: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("conf_talk", "speaker", "conf_users", "login"),
    ("conf_talk", "event_id", "conf_event", "event_id"),
    ("user_evals_talk", "user_id", "conf_users", "login"),
    ("user_evals_talk", "talk_id", "conf_talk", "talk_id"),
    ("user_registered_for_event", "user_id", "conf_users", "login"),
    ("user_registered_for_event", "event_id", "conf_event", "event_id"),
    ("user_attends_talk", "user_id", "conf_users", "login"),
    ("user_attends_talk", "talk_id", "conf_talk", "talk_id"),
    ("user_proposes_friends", "sender", "conf_users", "login"),
    ("user_proposes_friends", "receiver", "conf_users", "login"),
    ("user_likes_user", "user1", "conf_users", "login"),
    ("user_likes_user", "user2", "conf_users", "login"),
]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, and whether those rows are identical."""
    keyed = df.filter(F.col(key).isNotNull())
    copies = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    variants = keyed.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
    return (copies.join(variants, key)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "copies", (F.col("_variants") == 1).alias("identical")))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per required column with its null count, zeros included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"'{table}' AS table_name",
                          f"stack({len(columns)}, {stack}) AS (column_name, nulls)")


def any_required_null(columns: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def domain_failures(df: DataFrame, table: str, key: str, column: str, allowed) -> DataFrame:
    """Rows whose ``column`` is present and outside ``allowed`` (exact text)."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                      F.lit(column).alias("column_name"), F.col(column).alias("value"))


def grade_out_of_range(grades: DataFrame) -> DataFrame:
    """Grade rows with a present grade outside 0..10."""
    return grades.filter(F.col("grade").isNotNull() & ~F.col("grade").between(GRADE_MIN, GRADE_MAX))


def dangling(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``child.column`` with no equal ``parent.key``, with row counts.

    The child is counted per value before the anti-join, so the join sees
    each value once however many rows hold it.
    """
    values = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(key).alias("value")).distinct()
    return values.join(keys, "value", "left_anti")


def orphan_rows(child: DataFrame, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Number of child rows with at least one dangling reference (one-row frame).

    Rows are first grouped by their reference values; each group is checked
    once against every parent and contributes its row count.
    """
    cols = [c for c, _, _ in refs]
    groups = child.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    bad = F.lit(False)
    for i, (col, parent, key) in enumerate(refs):
        flag = f"_ok{i}"
        keys = parent.select(F.col(key).alias(col)).distinct().withColumn(flag, F.lit(True))
        groups = groups.join(keys, col, "left")
        bad = bad | (F.col(col).isNotNull() & F.col(flag).isNull())
    return groups.agg(F.coalesce(F.sum(F.when(bad, F.col("_rows"))), F.lit(0)).alias("violations"))


def talks_outside_event(talks: DataFrame, events: DataFrame) -> DataFrame:
    """Talks of a known event starting before it begins or after it ends (ends inclusive)."""
    ev = events.select("event_id", "begin_ts", "end_ts")
    return (talks.select("talk_id", "event_id", "start_ts").join(ev, "event_id")
            .filter((F.col("start_ts") < F.col("begin_ts")) | (F.col("start_ts") > F.col("end_ts")))
            .select("talk_id", "event_id", "start_ts", "begin_ts", "end_ts"))

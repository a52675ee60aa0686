"""Renaming keys and carrying each rename into every table that refers to them.

A rename is a mapping (old, new) for one kind of key: user logins, event
ids or talk ids.  Every column holding that kind of key, the primary key
included, is rewritten by a left join to the mapping; values the mapping
does not name stay as they are.  The mapping is joined, not broadcast by
hint: Spark broadcasts it at run time when it is small and otherwise
shuffles both sides, splitting a hot key's partition if one appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key kind -> every (table, column) holding such a key; the primary key first.
KEY_COLUMNS = {
    "user": [("conf_users", "login"), ("conf_talk", "speaker"), ("user_evals_talk", "user_id"),
             ("user_registered_for_event", "user_id"), ("user_attends_talk", "user_id"),
             ("user_proposes_friends", "sender"), ("user_proposes_friends", "receiver"),
             ("user_likes_user", "user1"), ("user_likes_user", "user2")],
    "event": [("conf_event", "event_id"), ("conf_talk", "event_id"),
              ("user_registered_for_event", "event_id")],
    "talk": [("conf_talk", "talk_id"), ("user_evals_talk", "talk_id"), ("user_attends_talk", "talk_id")],
}


def rename_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` named in ``mapping`` (old, new); keep the others."""
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    j = df.join(m, df[column] == m["_old"], "left")
    return j.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).select(*df.columns)


def cascade_key_rename(tables: dict[str, DataFrame], kind: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Apply a rename of ``kind`` keys to every table; returns all tables, renamed or not.

    The mapping is first reduced to one target per old key (the smallest
    new value, so an ambiguous mapping still gives one answer) and to real
    changes.
    """
    m = (mapping.filter(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new")))
         .groupBy("old").agg(F.min("new").alias("new")))
    out = dict(tables)
    for table, column in KEY_COLUMNS[kind]:
        out[table] = rename_column(out[table], column, m)
    return out


def rename_summary(before: dict[str, DataFrame], kind: str, mapping: DataFrame) -> DataFrame:
    """Per (table, column) of the key kind: rows whose value the mapping changes."""
    m = (mapping.filter(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new")))
         .select("old").distinct())
    parts = []
    for table, column in KEY_COLUMNS[kind]:
        counts = (before[table].groupBy(F.col(column).alias("old")).agg(F.count(F.lit(1)).alias("n"))
                  .join(m, "old").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("renamed_rows")))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   "renamed_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

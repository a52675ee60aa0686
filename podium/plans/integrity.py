"""Data-quality jobs over a folder of stored tables.

The individual checks list the offending values or rows; ``integrity_audit``
condenses every rule into one count per rule and table for a nightly report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.operators import integrity as ic
from podium.operators.cleaning import REASON, clean
from podium.session import shared_dir
from podium.sources.sinks import write_table
from podium.sources.tables import Tables, table_parts, table_path


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ic.union_all([ic.duplicate_keys(t.read(name), name, key) for name, key in ic.PRIMARY_KEYS.items()])


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, CAST(c.k AS VARCHAR) AS key_value, c.copies, v.variants = 1 AS identical
    FROM (SELECT {key} AS k, count(*) AS copies FROM {name} WHERE {key} IS NOT NULL
          GROUP BY {key} HAVING count(*) > 1) c
    JOIN (SELECT {key} AS k, count(*) AS variants FROM (SELECT DISTINCT * FROM {name})
          WHERE {key} IS NOT NULL GROUP BY {key}) v ON v.k = c.k"""
    for name, key in ic.PRIMARY_KEYS.items())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ic.union_all([ic.null_counts(t.read(name), name, cols) for name, cols in ic.REQUIRED.items()])


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {name}"
    for name, cols in ic.REQUIRED.items() for c in cols)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    u_key, u_col, u_allowed = ic.DOMAINS["conf_users"]
    t_key, t_col, t_allowed = ic.DOMAINS["conf_talk"]
    return ic.domain_failures(t.users, "conf_users", u_key, u_col, u_allowed).unionByName(
        ic.domain_failures(t.talks_exact, "conf_talk", t_key, t_col, t_allowed))


CHECK_DOMAINS_SQL = """
SELECT 'conf_users' AS table_name, login AS key_value, 'role' AS column_name, role AS value
FROM conf_users WHERE role IS NOT NULL AND role NOT IN ('usr', 'org')
UNION ALL
SELECT 'conf_talk', talk_id, 'status', status
FROM (SELECT DISTINCT * FROM conf_talk) WHERE status IS NOT NULL AND status NOT IN ('accepted', 'proposed', 'rejected')
"""


def check_grade_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ic.grade_out_of_range(Tables(spark, data_dir).grades)


CHECK_GRADE_RANGE_SQL = """
SELECT user_id, talk_id, grade, seq FROM user_evals_talk WHERE grade IS NOT NULL AND (grade < 0 OR grade > 10)
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = []
    for child, col, parent, key in ic.FOREIGN_KEYS:
        d = ic.dangling(t.read(child), col, t.read(parent), key)
        parts.append(d.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                              "value", "rows"))
    return ic.union_all(parts)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, {col} AS value, count(*) AS rows
    FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})
    GROUP BY {col}"""
    for child, col, parent, key in ic.FOREIGN_KEYS)


def talk_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ic.talks_outside_event(t.talks_exact, t.events)


TALK_WINDOW_CHECK_SQL = """
SELECT t.talk_id, t.event_id, t.start_ts, e.begin_ts, e.end_ts
FROM (SELECT DISTINCT * FROM conf_talk) t JOIN conf_event e ON e.event_id = t.event_id
WHERE t.start_ts < e.begin_ts OR t.start_ts > e.end_ts
"""


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per rule and table, all 18 rows, zeros included."""
    t = Tables(spark, data_dir)

    def row(rule: str, table: str, counted: DataFrame) -> DataFrame:
        return counted.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                              F.col("violations").cast("long").alias("violations"))

    parts = []
    for name, key in ic.PRIMARY_KEYS.items():
        df = t.read(name)
        parts.append(row("duplicate_key", name, df.agg(
            (F.count(F.lit(1)) - F.count_distinct(key)).alias("violations"))))
    for name, cols in ic.REQUIRED.items():
        parts.append(row("null_required", name, t.read(name).agg(
            F.count_if(ic.any_required_null(cols)).alias("violations"))))
    for name, (key, col, allowed) in ic.DOMAINS.items():
        parts.append(row("bad_domain", name, t.read(name).agg(
            F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)).alias("violations"))))
    parts.append(row("grade_range", "user_evals_talk",
                     ic.grade_out_of_range(t.grades).agg(F.count(F.lit(1)).alias("violations"))))
    by_child: dict[str, list] = {}
    for child, col, parent, key in ic.FOREIGN_KEYS:
        by_child.setdefault(child, []).append((col, t.read(parent), key))
    for child, refs in by_child.items():
        parts.append(row("orphan_key", child, ic.orphan_rows(t.read(child), refs)))
    parts.append(row("talk_outside_event", "conf_talk",
                     ic.talks_outside_event(t.talks_exact, t.events).agg(F.count(F.lit(1)).alias("violations"))))
    return ic.union_all(parts)


def _orphan_sql(child: str) -> str:
    refs = [(c, p, k) for ch, c, p, k in ic.FOREIGN_KEYS if ch == child]
    cond = " OR ".join(f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{k} = x.{c}))"
                       for c, p, k in refs)
    return f"SELECT 'orphan_key', '{child}', count(*) FILTER (WHERE {cond}) FROM {child} x"


INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT 'duplicate_key' AS rule, '{n}' AS table_name, count(*) - count(DISTINCT {k}) AS violations FROM {n}"
     for n, k in ic.PRIMARY_KEYS.items()]
    + [f"SELECT 'null_required', '{n}', count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in cols)}) FROM {n}"
       for n, cols in ic.REQUIRED.items()]
    + ["SELECT 'bad_domain', 'conf_users', count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ('usr', 'org')) FROM conf_users",
       "SELECT 'bad_domain', 'conf_talk', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('accepted', 'proposed', 'rejected')) FROM conf_talk",
       "SELECT 'grade_range', 'user_evals_talk', count(*) FILTER (WHERE grade < 0 OR grade > 10) FROM user_evals_talk"]
    + [_orphan_sql(c) for c in dict.fromkeys(ch for ch, _, _, _ in ic.FOREIGN_KEYS)]
    + ["""SELECT 'talk_outside_event', 'conf_talk', count(*) FROM (SELECT DISTINCT * FROM conf_talk) t
          JOIN conf_event e ON e.event_id = t.event_id WHERE t.start_ts < e.begin_ts OR t.start_ts > e.end_ts"""])


def table_scan_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table and whether its files carry the fixed schema.

    The file schema comes from Parquet footers (metadata only); the rows
    are counted by reading each table under its fixed schema.
    """
    parts = []
    for name, fixed in schemas.STATE_TABLES.items():
        found = spark.read.parquet(*table_parts(spark, data_dir, name)).schema
        matches = [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in fixed.fields]
        counted = Tables(spark, data_dir).read(name).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "rows", F.lit(matches).alias("matches")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def clean_stored_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored tables without the rows that break a constraint; list those set aside.

    ``clean/`` below ``out_dir`` gets the eight tables, ready to load, and
    ``set_aside/`` the other rows, unchanged, each with the first rule it
    breaks.  Returns one row per row set aside: table_name, key_value (the
    key of an account, event or talk), seq and reason.
    """
    root = out_dir or shared_dir(spark, "cleaned")

    def write(table: str, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
        stored = write_table(judged, f"{root}/judged/{table}")
        kept = write_table(stored.filter(F.col(REASON).isNull()).drop(REASON), table_path(f"{root}/clean", table))
        return kept, write_table(stored.filter(F.col(REASON).isNotNull()), table_path(f"{root}/set_aside", table))

    listed = []
    for table, rows in clean(Tables(spark, data_dir).read, write).items():
        key = F.col(ic.PRIMARY_KEYS[table]) if table in ic.PRIMARY_KEYS else F.lit(None).cast("string")
        seq = "created_seq" if "created_seq" in rows.columns else "seq"
        listed.append(rows.select(F.lit(table).alias("table_name"), key.alias("key_value"),
                                  F.col(seq).alias("seq"), REASON))
    return ic.union_all(listed)

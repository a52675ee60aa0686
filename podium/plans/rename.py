"""Key-rename job: rewrite one kind of key across all stored tables and write the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.operators.integrity import duplicate_keys
from podium.operators.rename import KEY_COLUMNS, cascade_key_rename, rename_summary
from podium.session import shared_dir
from podium.sources.tables import Tables, read_table


def rename_keys(spark: SparkSession, data_dir: str, kind: str, mapping: DataFrame,
                out_dir: str | None = None) -> DataFrame:
    """Rename ``kind`` keys by ``mapping`` (old, new) in every table; write all eight tables.

    Returns, per (table, column) holding the key, the rows the rename
    changed, plus a ``duplicate_keys`` count: keys the rename made collide
    in the entity table (zero for a clean rename).
    """
    t = Tables(spark, data_dir)
    before = {name: t.read(name) for name in schemas.STATE_TABLES}
    after = cascade_key_rename(before, kind, mapping)
    out = out_dir or shared_dir(spark, f"renamed-{kind}")
    for name, df in after.items():
        df.write.mode("errorifexists").parquet(os.path.join(out, f"{name}.parquet"))
    parts = [rename_summary(before, kind, mapping)]
    entity, key = KEY_COLUMNS[kind][0]
    dups = duplicate_keys(read_table(spark, out, entity), entity, key).agg(F.count(F.lit(1)).alias("n"))
    parts.append(dups.select(F.lit(entity).alias("table_name"), F.lit("duplicate_keys").alias("column_name"),
                             F.col("n").alias("renamed_rows")))
    return parts[0].unionByName(parts[1])

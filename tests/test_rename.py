"""Key renames reach every referencing column and nothing else."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium import schemas
from podium.operators.rename import KEY_COLUMNS, cascade_key_rename
from podium.sources.tables import Tables
from tests.oracle import assert_same_rows, rows_of


def test_rename_talk_ids(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)
    tables = {n: t.read(n) for n in schemas.STATE_TABLES}
    # Made-up mapping for the test: the keynote and one unknown id get new names.
    mapping = spark.createDataFrame([("tk-keynote-open", "tk-keynote-2025"), ("no-such-talk", "x")], "old string, new string")
    out = cascade_key_rename(tables, "talk", mapping)
    for table, column in KEY_COLUMNS["talk"]:
        before = dict(rows_of(tables[table].groupBy(column).count()))
        after = dict(rows_of(out[table].groupBy(column).count()))
        assert after.get("tk-keynote-open") is None
        assert after.get("tk-keynote-2025", 0) == before.get("tk-keynote-open", 0) + before.get("tk-keynote-2025", 0)
        assert sum(after.values()) == sum(before.values())
    for name in schemas.STATE_TABLES:
        if name not in {tb for tb, _ in KEY_COLUMNS["talk"]}:
            assert_same_rows(rows_of(out[name]), rows_of(tables[name]))
    assert out["conf_talk"].filter(F.col("talk_id") == "x").count() == 0

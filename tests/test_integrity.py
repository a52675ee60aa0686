"""Data-quality checks against their SQL statements, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from podium.plans import integrity as I
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = [
    (I.check_unique_keys, I.CHECK_UNIQUE_KEYS_SQL),
    (I.check_not_null, I.CHECK_NOT_NULL_SQL),
    (I.check_domains, I.CHECK_DOMAINS_SQL),
    (I.check_grade_range, I.CHECK_GRADE_RANGE_SQL),
    (I.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    (I.talk_window_check, I.TALK_WINDOW_CHECK_SQL),
    (I.integrity_audit, I.INTEGRITY_AUDIT_SQL),
]
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, job, sql, scale):
    d = os.path.join(DATA_ROOT, scale)
    assert_same_rows(rows_of(job(spark, d)), sql_rows(d, sql))


def test_audit_has_all_rules(spark, mid_dir):
    rows = I.integrity_audit(spark, mid_dir).collect()
    assert len(rows) == 18
    assert len({(r.rule, r.table_name) for r in rows}) == 18


def test_schema_check(spark, mid_dir):
    rows = {r.table_name: r for r in I.table_scan_schema_check(spark, mid_dir).collect()}
    assert len(rows) == 8
    assert all(r.matches for r in rows.values())
    want = dict(sql_rows(mid_dir, " UNION ALL ".join(
        f"SELECT '{t}', count(*) FROM {t}" for t in rows)))
    assert {t: r.rows for t, r in rows.items()} == want

"""Splitting stored tables into clean rows and rows set aside, against a row-by-row reading of the rules."""

from __future__ import annotations

import os

import pytest

from podium.operators.integrity import DOMAINS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED
from podium.plans import integrity
from podium.schemas import STATE_TABLES
from podium.sources.tables import Tables
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same_rows, rows_of


def _expected(tables):
    """Rows set aside as (table, key, seq, reason), and the number of rows kept by table."""
    kept, aside = {}, []
    for name, rows in tables.items():
        kept[name], seen = [], set()
        parents = [(c, {p[k] for p in kept[parent]}) for child, c, parent, k in FOREIGN_KEYS if child == name]
        events = {e["event_id"]: e for e in kept.get("conf_event", [])}
        key, column, allowed = DOMAINS.get(name, (None, None, ()))
        for row in rows:
            r = row.asDict()
            event = events.get(r["event_id"]) if name == "conf_talk" else None
            if any(r[c] is None for c in REQUIRED.get(name, [])):
                reason = "null_required"
            elif column and r[column] is not None and r[column] not in allowed:
                reason = "bad_domain"
            elif r.get("grade") is not None and not 0 <= r["grade"] <= 10:
                reason = "grade_range"
            elif any(r[c] is not None and r[c] not in keys for c, keys in parents):
                reason = "orphan_key"
            elif event and not event["begin_ts"] <= r["start_ts"] <= event["end_ts"]:
                reason = "talk_outside_event"
            elif name == "conf_talk" and row in seen:
                reason = "duplicate_key"
            else:
                kept[name].append(r)
                seen.add(row)
                continue
            aside.append((name, r.get(PRIMARY_KEYS.get(name)), r.get("created_seq", r.get("seq")), reason))
    return {name: len(rows) for name, rows in kept.items()}, aside


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_tables_match_the_rules(spark, scale, tmp_path):
    data_dir = os.path.join(DATA_ROOT, scale)
    counts, aside = _expected({name: Tables(spark, data_dir).read(name).collect() for name in STATE_TABLES})
    got = rows_of(integrity.clean_stored_tables(spark, data_dir, str(tmp_path / "out")))
    assert got
    assert_same_rows(got, aside)
    clean = str(tmp_path / "out" / "clean")
    assert {name: Tables(spark, clean).read(name).count() for name in STATE_TABLES} == counts
    assert integrity.clean_stored_tables(spark, clean, str(tmp_path / "again")).isEmpty()

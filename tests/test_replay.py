"""The set-based log replay against a sequential line-by-line model."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from podium.operators.replay import stage
from podium.plans import replay as RP
from podium.session import shared_dir
from podium.sources.tables import Tables, read_table, table_parts
from tests import replay_model
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same_rows, norm, rows_of


def _prior(spark, d):
    t = Tables(spark, d)
    out = {}
    for name in ["conf_users", "conf_event", "conf_talk", "user_evals_talk", "user_registered_for_event",
                 "user_attends_talk", "user_proposes_friends", "user_likes_user"]:
        df = t.read(name)
        if name == "conf_talk":
            df = df.distinct()
        out[name] = [r.asDict() for r in df.collect()]
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    d = os.path.join(DATA_ROOT, request.param)
    log = [tuple(r) for r in Tables(spark, d).command_log.collect()]
    tables, outcomes = replay_model.replay(log, _prior(spark, d), RP.DEFAULT_SECRET)
    return d, tables, outcomes


@pytest.mark.parametrize("job,table", [(getattr(RP, n), t) for n, t in RP.SNAPSHOT_TABLES.items()],
                         ids=list(RP.SNAPSHOT_TABLES))
def test_replayed_table_matches_model(spark, case, job, table):
    d, tables, _ = case
    want = [tuple(norm(x) for x in r) for r in tables[table]]
    assert_same_rows(rows_of(job(spark, d)), want)


def test_outcomes_match_model(spark, case):
    d, _, outcomes = case
    got = {r.seq: (r.status, r.reason) for r in RP.command_outcomes(spark, d).collect()}
    assert got.keys() == outcomes.keys()
    wrong = [(s, got[s], outcomes[s]) for s in outcomes if got[s] != outcomes[s]]
    assert not wrong, wrong[:10]


def test_status_history_gives_the_status_at_any_seq(spark, case):
    d, _, _ = case
    periods = {}
    for r in RP.talk_status_history(spark, d).collect():
        periods.setdefault(r.talk_id, []).append(r)
    log = [tuple(r) for r in Tables(spark, d).command_log.collect()]
    seqs = sorted({row[0] for row in log})
    for cut in (seqs[len(seqs) // 4], seqs[len(seqs) // 2], seqs[-1]):
        tables, _ = replay_model.replay([row for row in log if row[0] <= cut], _prior(spark, d), RP.DEFAULT_SECRET)
        statuses = {row[0]: row[7] for row in tables["conf_talk"]}
        found = {t: p.status for t, ps in periods.items() for p in ps
                 if p.from_seq <= cut and (p.to_seq is None or cut < p.to_seq)}
        assert found == statuses
    assert all(sum(p.to_seq is None for p in ps) == 1 for ps in periods.values())


def test_growing_tables_keep_their_files(spark, tmp_path):
    d = os.path.join(DATA_ROOT, "sf0.001")
    out = str(tmp_path / "updated")
    first = RP.replay_registrations(spark, d, out_dir=out)
    stored, added = table_parts(spark, out, "user_registered_for_event")
    assert stored == os.path.join(d, "user_registered_for_event.parquet")
    new = spark.read.parquet(added).count()
    assert 0 < new == first.count() - spark.read.parquet(stored).count()
    again = RP.replay_registrations(spark, d, out_dir=out)  # a retry
    assert again.count() == first.count() and table_parts(spark, out, "user_registered_for_event") == [stored, added]


def test_batches_share_the_stored_files(spark, tmp_path):
    d = os.path.join(DATA_ROOT, "odd")
    log = Tables(spark, d).command_log
    cuts = [None, *[r[0] for r in log.select("seq").distinct().orderBy("seq").collect()][::len(log.columns) * 90][1:3], None]
    state = d
    for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        batch = log.filter(F.lit(True) if low is None else F.col("seq") > low).filter(F.lit(True) if high is None else F.col("seq") <= high)
        state = RP.apply_batch(spark, state, batch, str(tmp_path), str(i))
    assert len(table_parts(spark, state, "user_attends_talk")) == 1 + len(cuts) - 1
    whole = RP.ingest_command_log(spark, d, str(tmp_path / "whole"))
    assert whole.count() == 8
    for table in RP.SNAPSHOT_TABLES.values():
        assert_same_rows(rows_of(read_table(spark, state, table)), rows_of(read_table(spark, str(tmp_path / "whole"), table)))


def test_state_at_a_seq(spark, tmp_path):
    d = os.path.join(DATA_ROOT, "odd")
    log = [tuple(r) for r in Tables(spark, d).command_log.collect()]
    cut = sorted(row[0] for row in log)[len(log) // 2]
    tables, _ = replay_model.replay([row for row in log if row[0] <= cut], _prior(spark, d), RP.DEFAULT_SECRET)
    counts = {r.table_name: r["rows"] for r in RP.replay_to_seq(spark, d, cut, str(tmp_path / "then")).collect()}
    assert counts == {table: len(rows) for table, rows in tables.items()}
    for table in ("conf_talk", "user_evals_talk", "user_proposes_friends"):
        want = [tuple(norm(x) for x in r) for r in tables[table]]
        assert_same_rows(rows_of(read_table(spark, str(tmp_path / "then"), table)), want)


def _line(command, **arguments):
    return json.dumps({command: arguments})


@pytest.fixture(scope="module")
def contested(spark):
    """Made-up claims: each organizer takes the next one's login as a user just before it is claimed."""
    lines = [_line("organizer", secret=RP.DEFAULT_SECRET, newlogin="chain-0", newpassword="pw-0")]
    for i in range(50):
        lines += [_line("user", login=f"chain-{i}", password=f"pw-{i}", newlogin=f"chain-{i + 1}", newpassword=f"pw-{i + 1}"),
                  _line("organizer", secret=RP.DEFAULT_SECRET, newlogin=f"chain-{i + 1}", newpassword=f"pw-{i + 1}")]
    lines += [_line("user", login="chain-4", password="wrong", newlogin="stray", newpassword="x"),
              _line("organizer", secret="wrong", newlogin="stray", newpassword="x"),
              _line("user", login="chain-4", password="pw-4", newlogin="chain-4", newpassword="x")]
    base = 10 ** 15
    rows = [(base + i, None, line) for i, line in enumerate(lines)]
    return rows, spark.createDataFrame(rows, "seq bigint, ingest_ts timestamp_ntz, line string")


def test_chain_of_contested_logins(spark, contested):
    rows, log = contested
    d = os.path.join(DATA_ROOT, "odd")
    tables, _ = replay_model.replay(rows, _prior(spark, d), RP.DEFAULT_SECRET)
    want = {r for r in tables["conf_users"] if (r[0] or "").startswith("chain-")}
    assert {r[2] for r in want} == {"org", "usr"} and len(want) == 51
    assert {tuple(r) for r in RP.replay_from(spark, d, log).new_users().collect()} == want


def test_staged_commands_hold_no_credentials(spark, contested):
    _, log = contested
    staged = RP.replay_from(spark, os.path.join(DATA_ROOT, "odd"), log).decoded
    text = " ".join(str(r) for r in staged.collect())
    assert "chain-7" in text and "pw-7" not in text and RP.DEFAULT_SECRET not in text


def test_wide_tables_are_staged_in_small_methods(spark):
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(name)

    class Watched:
        sparkSession = spark

        @property
        def write(self):
            seen.append(spark.conf.get(name))
            return spark.range(3).write

    assert stage(Watched(), shared_dir(spark, "staged"), "numbers").count() == 3
    assert seen == ["8000"] and spark.conf.get(name) == before

"""Command-log jobs against plain-Python readings of the protocol and against SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from podium.functions.commands import _PLAIN_LINE, decode_lines
from podium.operators import commands as C
from podium.plans import commands as P
from tests import log_model
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same_rows, rows_of, sql_rows

# Made-up lines covering the odd shapes a log can hold.
ODD_LINES = [
    '{"attendance": {"login": "ann", "password": "p", "talk": "t1"}}',
    '  {"evaluation": {"login": "ann", "password": "p", "talk": "t1", "rating": 8}, "x": 1}\t',
    '{"evaluation": {"login": "ann", "password": "p", "talk": "t1", "rating": " +7 "}}',
    '{"evaluation": {"login": "ann", "password": "p", "talk": "t1", "rating": "7.5"}}',
    '{"talk": {"login": "o", "password": "p", "speakerlogin": "s", "talk": "t9", "title": "caf\\u00e9 \\"q\\"\\t",'
    ' "start_timestamp": "2024/01/10T09:00", "room": "B2", "initial_evaluation": "5", "eventname": ""}}',
    '{"event": {"login": "o", "password": "p", "eventname": "e", "start_timestamp": "2024-01-10 09:00:00",'
    ' "end_timestamp": "2024-02-30 10:00"}}',
    '{"day_plan": {"timestamp": "2024-01-10T09:15:30"}}',
    '{"user_plan": {"login": "ann"}}',
    '{"open": {"login": "ann", "password": "p"}}',
    '{"attendence": {"login": "ann"}}',
    '{"attendance": {"login": "ann", "flag": true}}',
    '{"attendance": {"login": "ann", "login": "bob"}}',
    '{"attendance": {"login": "ann"}, "attendance": {"login": "bob"}}',
    '{"b\u00e9": {"x y": "1"}}',
    '{"\u0061ttendance": {"login": "ann", "password": "p", "talk": "t2"}}',
    '{"attendance": {"login": null}}',
    '{"attendance": {"tags": ["a"]}}',
    '{"attendance": "t1"}',
    '{"attendance": "{\\"talk\\": \\"t1\\"}"}',
    '{"evaluation": {"login": "a: 5, b", "talk": "-1.50", "rating": 1e1, "x": -7.50, "y": 8.0, "z\\"3": 1E-2 }, "n": 3}',
    '{"evaluation": {5: "a"}}',
    '{"evaluation": {"rating": 05}}',
    '{"attendance": {"login": "ann"}} trailing',
    '{"attendance": {"login": "ann"}}, {"x": {}}',
    "{'attendance': {'login': 'ann'}}",
    '{"attendance": {"login": "ann"',
    '[{"attendance": {}}]',
    '{}',
    '',
    'null',
    None,
    '{"friends": {"login1": "ann", "password": "p", "login2": "bob"}}',
    '{"best_talks": {"start_timestamp": "2024-01-01 00:00", "end_timestamp": "2024-12-31 00:00",'
    ' "limit": "-3", "all": "1"}}',
]


@pytest.fixture(scope="module")
def odd_log(spark):
    base = dt.datetime(2025, 3, 1)
    rows = [(i, base + dt.timedelta(minutes=i), line) for i, line in enumerate(ODD_LINES)]
    rows += rows[:3]  # redelivered copies
    return spark.createDataFrame(rows, "seq bigint, ingest_ts timestamp_ntz, line string")


def _log(spark, scale):
    from podium.sources.tables import Tables
    return Tables(spark, os.path.join(DATA_ROOT, scale)).command_log


def _expected_decode(rows):
    out = {}
    for seq, ts, line in rows:
        c, a, m = log_model.decode(line)
        out[seq] = (seq, ts, c, tuple(sorted(a.items())) if a is not None else None, m)
    return list(out.values())


def test_decode_odd_lines(spark, odd_log):
    got = rows_of(C.command_log_decode(odd_log))
    assert_same_rows(got, _expected_decode(odd_log.collect()))


def test_lines_that_only_have_an_argument_of_that_name_are_skipped(spark):
    # Made-up lines.
    kept = ['{"talk": {"login": "o"}}', ' {"talk"\t:\n{"login": "o"}}', '{"\\u0074alk": {"login": "o"}}', '{"reject": {"talk": "t1"}}']
    other = ['{"attendance": {"login": "ann", "password": "p", "talk": "t1"}}', '{"talks": {"login": "o"}}']
    lines = spark.createDataFrame([(x,) for x in kept + other], "line string")
    assert {r.line for r in lines.filter(C.may_name("talk", "reject")).collect()} == set(kept)


def test_plain_lines_are_told_by_their_shape(spark):
    # Made-up lines.
    plain = ['{"attendance": {"login": "ann", "password": "p", "talk": "t1"}}', '{"day_plan":{"timestamp":""}}']
    other = [x + y for x in plain for y in ("\n", " ", "}", ', {"x": {}}')] + [
        '{"a": {"b": "\\\\"}}', '{"a": {"b": "\t"}}', '{"a": {"b": 1}}', '{"a": {"b": "1",}}', '{"a": {}}', '{"a": {"b": "1"}, "c": {"d": "1"}}']
    lines = spark.createDataFrame([(x,) for x in plain + other], "line string")
    got = {r.line: r.plain for r in lines.selectExpr("line", f"regexp_like(line, r'{_PLAIN_LINE}') AS plain").collect()}
    assert got == {**dict.fromkeys(plain, True), **dict.fromkeys(other, False)}
    assert all(log_model.decode(x)[2] is False for x in plain)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_model(spark, scale):
    log = _log(spark, scale)
    assert_same_rows(rows_of(C.command_log_decode(log)), _expected_decode(log.collect()))


def _expected_typed(rows):
    out = {}
    for seq, _ts, line in rows:
        c, a, m = log_model.decode(line)
        if not m:
            out[seq] = (seq, c, *log_model.typed(c, a))
    return list(out.values())


def test_typed_odd_lines(spark, odd_log):
    assert_same_rows(rows_of(C.command_typed_args(odd_log)), _expected_typed(odd_log.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_matches_model(spark, scale):
    log = _log(spark, scale)
    assert_same_rows(rows_of(C.command_typed_args(log)), _expected_typed(log.collect()))


def test_quarantine_and_mix(spark, odd_log):
    rows = {r[0]: r for r in odd_log.collect()}
    want_q, mix = [], defaultdict(lambda: (set(), set()))
    for seq, ts, line in rows.values():
        c, a, m = log_model.decode(line)
        kind = None if m else log_model.typed(c, a)[0]
        if m or kind == "unknown":
            want_q.append((seq, ts, line, c, "malformed" if m else "unknown_command"))
        key = (ts.date(), "<malformed>" if m else c)
        mix[key][0].add(seq)
        login = None if m else (a.get("login1") if c == "friends" else a.get("login"))
        if login is not None:
            mix[key][1].add(login)
    assert_same_rows(rows_of(C.malformed_quarantine(odd_log)), want_q)
    assert_same_rows(rows_of(C.command_mix_by_day(odd_log)),
                     [(d, c, len(s), len(u)) for (d, c), (s, u) in mix.items()])


def test_request_mix(spark, mid_dir):
    log = _log(spark, "sf0.01")
    stats = defaultdict(lambda: [0, set(), 0, 0])
    for seq, _c, kind, login, *_rest in _expected_typed(log.collect()):
        pass
    for row in _expected_typed(log.collect()):
        _seq, c, kind, login, _s, _e, _r, _g, limit_n, _bad = row
        if kind != "read":
            continue
        st = stats[c]
        st[0] += 1
        if login is not None:
            st[1].add(login)
        if limit_n is not None:
            st[2 if limit_n <= 0 else 3] += 1
    want = [(c, n, len(u), un, li) for c, (n, u, un, li) in stats.items()]
    assert_same_rows(rows_of(C.report_request_mix(log)), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_quarantine_matches_sql(spark, scale, tmp_path):
    d = os.path.join(DATA_ROOT, scale)
    got = rows_of(P.late_command_quarantine(spark, d, out_dir=str(tmp_path / "late")))
    assert_same_rows(got, sql_rows(d, P.LATE_COMMAND_QUARANTINE_SQL))


def test_late_rows_same_for_any_slicing(spark):
    log = _log(spark, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for n in (1, 3, 17):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(rows_of(C.late_rows(log)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0]
    for other in found[1:]:
        assert_same_rows(other, found[0])


def test_authorization(spark, mid_dir):
    from podium.sources.tables import Tables
    t = Tables(spark, mid_dir)
    users = {r.login: r for r in t.users.collect()}
    from podium.functions.catalog import REQUIRED_ROLE
    want = {}
    for seq, _ts, line in t.command_log.collect():
        c, a, m = log_model.decode(line)
        if m or c not in REQUIRED_ROLE:
            continue
        login = a.get("login1") if c == "friends" else a.get("login")
        u = users.get(login)
        need = REQUIRED_ROLE[c]
        ok = (u is not None and "password" in a and u.pssw == a["password"] and u.role in ("usr", "org")
              and (need == "either" or need == u.role))
        want[seq] = (seq, c, login, ok)
    got = rows_of(C.authorize_commands(t.command_log, t.users))
    assert_same_rows(got, list(want.values()))
    fails = Counter()
    attempts = Counter()
    for _s, _c, login, ok in want.values():
        if login is not None:
            attempts[login] += 1
            fails[login] += 0 if ok else 1
    want_lf = [(lg, attempts[lg], fails[lg], lg in users) for lg in attempts if fails[lg] > 0]
    assert_same_rows(rows_of(C.login_failures(t.command_log, t.users)), want_lf)


def test_heavy_hitters_and_active_users(spark, mid_dir):
    log = _log(spark, "sf0.01")
    seen = {}
    per_day = defaultdict(set)
    for seq, ts, line in log.collect():
        c, a, m = log_model.decode(line)
        if m:
            continue
        login = a.get("login1") if c == "friends" else a.get("login")
        if login is not None:
            per_day[ts.date()].add(login)
        if c == "attendance":
            seen[seq] = a.get("talk")
    n = len(seen)
    counts = Counter(t for t in seen.values() if t is not None)
    got = dict(rows_of(C.heavy_hitter_talks(log)))
    for talk, cnt in counts.items():
        if cnt >= 0.01 * n:
            assert talk in got
        if cnt < 0.005 * n:
            assert talk not in got
    for talk, est in got.items():
        assert abs(est - counts[talk]) <= 0.005 * n
    dau = dict(rows_of(C.daily_active_users(log)))
    assert dau.keys() == per_day.keys()
    for day, users in per_day.items():
        assert abs(dau[day] - len(users)) <= 0.03 * len(users)


def test_command_prefilter_keeps_escaped_names(spark, odd_log):
    got = {r.seq for r in C.attendance_lines(odd_log).collect()}
    want = {seq for seq, _ts, line in odd_log.collect() if log_model.decode(line)[0] == "attendance"}
    assert got == want and len(want) >= 3


def test_lines_made_to_break_the_decoder(spark):
    # Made-up lines: a very long name, many arguments, text after the object, a repeated name and a decimal number.
    many = ", ".join(f'"k{i}": "v"' for i in range(20_000))
    lines = ['{"a": {"' + "n" * 20_000 + '": "1"}}', '{"a": {' + many + "}}", '{"a": {"x": "1"}}] junk }',
             '{"a": {"x": "1", "y": "3", "x": "2"}}', '{"a": {"rating": 8.0}}']
    rows = decode_lines(spark.createDataFrame(list(enumerate(lines)), "i int, line string")).orderBy("i").collect()
    assert [r.malformed for r in rows] == [False, False, True, False, False]
    assert len(rows[1].args) == 20_000
    assert rows[3].args == {"x": "2", "y": "3"} and rows[4].args == {"rating": "8.0"}


def test_authorized_is_boolean(spark, small_dir):
    assert dict(P.authorize_commands(spark, small_dir).dtypes)["authorized"] == "boolean"


def test_numbers_beyond_a_double_keep_their_spelling(spark):
    lines = ['{"evaluation": {"login": "a", "rating": 1e999}}', '{"evaluation": {"login": "Infinity", "rating": "-1e999"}}']
    got = C.decode(spark.createDataFrame(list(enumerate(lines)), "seq long, line string")).orderBy("seq").collect()
    assert [r.args["rating"] for r in got] == ["1e999", "-1e999"] and got[1].args["login"] == "Infinity"

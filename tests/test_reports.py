"""Reports against their SQL statements, plus ordering checks."""

from __future__ import annotations

import gzip
import json
from collections import Counter, defaultdict

import pytest

from podium.plans import reports as R
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = [
    (R.user_plan, R.USER_PLAN_SQL),
    (R.day_plan, R.DAY_PLAN_SQL),
    (R.best_talks_all, R.BEST_TALKS_ALL_SQL),
    (R.best_talks_attendees, R.BEST_TALKS_ATTENDEES_SQL),
    (R.most_popular_talks, R.MOST_POPULAR_TALKS_SQL),
    (R.attended_talks, R.ATTENDED_TALKS_SQL),
    (R.abandoned_talks, R.ABANDONED_TALKS_SQL),
    (R.recently_added_talks, R.RECENTLY_ADDED_TALKS_SQL),
    (R.rejected_talks, R.REJECTED_TALKS_SQL),
    (R.proposals, R.PROPOSALS_SQL),
    (R.friends_of, R.FRIENDS_OF_SQL),
    (R.friends_talks, R.FRIENDS_TALKS_SQL),
    (R.friends_events, R.FRIENDS_EVENTS_SQL),
    (R.registered_for_event, R.REGISTERED_FOR_EVENT_SQL),
    (R.absentee_count, R.ABSENTEE_COUNT_SQL),
    (R.talk_absentee_rate, R.TALK_ABSENTEE_RATE_SQL),
    (R.suggested_friends, R.SUGGESTED_FRIENDS_SQL),
    (R.self_friendships, R.SELF_FRIENDSHIPS_SQL),
    (R.friend_request_backlog, R.FRIEND_REQUEST_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(rows_of(job(spark, mid_dir)), sql_rows(mid_dir, sql))


def test_day_plan_order(spark, mid_dir):
    rows = R.day_plan(spark, mid_dir).collect()
    keys = [(r.day, r.room is None, r.room or 0, r.start_timestamp, r.talk) for r in rows]
    assert keys == sorted(keys)


def test_single_user_forms_are_slices(spark, mid_dir):
    everyone = R.user_plan(spark, mid_dir).collect()
    login = everyone[0].login
    one = R.user_plan(spark, mid_dir, login=login).collect()
    assert sorted(one) == sorted(r for r in everyone if r.login == login)


def test_unlimited_ranking_keeps_every_candidate(spark, mid_dir):
    limited = R.best_talks_all(spark, mid_dir).collect()
    full = R.best_talks_all(spark, mid_dir, k=0).collect()
    assert len(full) >= len(limited)
    assert full[:len(limited)] == limited
    avgs = [r.avg_grade for r in full]
    assert avgs == sorted(avgs, reverse=True)


def _text(value):
    if value is None:
        return None
    return value.strftime("%Y-%m-%d %H:%M:%S") if hasattr(value, "strftime") else str(value)


def test_json_answers_hold_the_reports(spark, mid_dir, tmp_path):
    got = R.export_report_answers(spark, mid_dir, str(tmp_path / "answers")).collect()
    answers = {(r.report, r.login, r.event, r.day): json.loads(r.answer) for r in got}
    assert len(answers) == len(got)
    assert all(a["status"] == "OK" and a["data"] for a in answers.values())

    ranked = {"best_talks_all": {}, "best_talks_attendees": {}, "most_popular_talks": {}, "recently_added_talks": {},
              "abandoned_talks": {"k": R.RANKING_LIMIT}}
    for name, limits in ranked.items():
        rows = getattr(R, name)(spark, mid_dir, **limits).collect()
        data = answers[name, None, None, None]["data"]
        assert [d["talk"] for d in data] == [r.talk for r in rows]
        assert [d["start_timestamp"] for d in data] == [_text(r.start_timestamp) for r in rows]
        assert [d["room"] for d in data] == [_text(r.room) for r in rows]
        if name == "abandoned_talks":
            assert [d["number"] for d in data] == [r.number for r in rows]

    days = defaultdict(list)
    for r in R.day_plan(spark, mid_dir).collect():
        days[r.day].append(r.talk)
    assert days == {k[3]: [d["talk"] for d in a["data"]] for k, a in answers.items() if k[0] == "day_plan"}

    events = Counter(tuple(r) for r in R.friends_events(spark, mid_dir).collect())
    assert events == Counter((k[1], k[2], d["friendlogin"]) for k, a in answers.items() if k[0] == "friends_events"
                             for d in a["data"])
    rejected = {r.talk for r in R.rejected_talks(spark, mid_dir).collect()}
    assert rejected == {d["talk"] for d in answers["rejected_talks", None, None, None]["data"]}


def test_json_answers_are_stored_packed(spark, small_dir, tmp_path):
    out = tmp_path / "answers"
    n = R.export_report_answers(spark, small_dir, str(out)).count()
    files = list(out.glob("part-*"))
    assert files and all(f.name.endswith(".gz") for f in files)
    assert sum(len(gzip.decompress(f.read_bytes()).splitlines()) for f in files) == n

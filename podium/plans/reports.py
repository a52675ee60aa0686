"""Report jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)`` plus report parameters and returns the
report for every user (or event, or day) at once.  The default parameters
are the platform's standard dashboard settings.  Beside each job sits SQL
stating the same result directly (a brute-force form, for DuckDB or any SQL
engine with the tables registered under their names); the tests compare
the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import friends as fr
from podium.operators import reports as rep
from podium.session import shared_dir
from podium.sources.tables import Tables

# Standard dashboard parameters.
PLAN_AS_OF = "2024-11-15 00:00:00"
PLAN_LIMIT = 5
RANGE_START = "2024-10-01 00:00:00"
RANGE_END = "2024-12-31 23:59:59"
RANKING_LIMIT = 20
FRIENDS_LIMIT = 5

_TALKS = "(SELECT DISTINCT * FROM conf_talk)"
_RANGE = f"t.start_ts BETWEEN TIMESTAMP '{RANGE_START}' AND TIMESTAMP '{RANGE_END}'"
_FRIENDS = ("(SELECT user1 AS login, user2 AS friend FROM user_likes_user "
            "UNION SELECT user2 AS login, user1 AS friend FROM user_likes_user)")


def user_plan(spark: SparkSession, data_dir: str, as_of: str = PLAN_AS_OF, k: int = PLAN_LIMIT,
              login: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.user_plan(t.talks, t.registrations, as_of, k, login)


USER_PLAN_SQL = f"""
SELECT login, talk, start_timestamp, title, room FROM (
  SELECT r.user_id AS login, t.talk_id AS talk, t.start_ts AS start_timestamp, t.title, t.room,
         row_number() OVER (PARTITION BY r.user_id ORDER BY t.start_ts, t.talk_id) AS rn
  FROM user_registered_for_event r JOIN {_TALKS} t ON r.event_id = t.event_id
  WHERE r.user_id IS NOT NULL AND t.status = 'accepted' AND t.start_ts >= TIMESTAMP '{PLAN_AS_OF}')
WHERE rn <= {PLAN_LIMIT}
"""


def day_plan(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return rep.day_plan(Tables(spark, data_dir).talks, day)


DAY_PLAN_SQL = f"""
SELECT CAST(t.start_ts AS DATE) AS day, t.talk_id AS talk, t.start_ts AS start_timestamp, t.title, t.room
FROM {_TALKS} t WHERE t.status = 'accepted'
"""


def best_talks_all(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END,
                   k: int = RANKING_LIMIT) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.best_talks_all(t.talks, t.grades, start, end, k)


BEST_TALKS_ALL_SQL = f"""
SELECT t.talk_id AS talk, t.start_ts AS start_timestamp, t.title, t.room, g.avg_grade
FROM {_TALKS} t JOIN (
  SELECT talk_id, avg(grade) AS avg_grade FROM user_evals_talk
  WHERE grade BETWEEN 0 AND 10 GROUP BY talk_id) g ON g.talk_id = t.talk_id
WHERE t.status = 'accepted' AND {_RANGE}
ORDER BY g.avg_grade DESC, t.talk_id LIMIT {RANKING_LIMIT}
"""


def best_talks_attendees(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                         end: str = RANGE_END, k: int = RANKING_LIMIT) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.best_talks_attendees(t.talks, t.grades, t.attendance, t.users, start, end, k)


BEST_TALKS_ATTENDEES_SQL = f"""
SELECT t.talk_id AS talk, t.start_ts AS start_timestamp, t.title, t.room, g.avg_grade
FROM {_TALKS} t JOIN (
  SELECT e.talk_id, avg(e.grade) AS avg_grade FROM user_evals_talk e
  WHERE e.grade BETWEEN 0 AND 10 AND e.user_id IS NOT NULL AND (
    EXISTS (SELECT 1 FROM user_attends_talk a WHERE a.user_id = e.user_id AND a.talk_id = e.talk_id)
    OR e.user_id IN (SELECT login FROM conf_users WHERE role = 'org'))
  GROUP BY e.talk_id) g ON g.talk_id = t.talk_id
WHERE t.status = 'accepted' AND {_RANGE}
ORDER BY g.avg_grade DESC, t.talk_id LIMIT {RANKING_LIMIT}
"""


def most_popular_talks(spark: SparkSession, data_dir: str, start: str = RANGE_START,
                       end: str = RANGE_END, k: int = RANKING_LIMIT) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.most_popular_talks(t.talks, t.attendance, start, end, k)


MOST_POPULAR_TALKS_SQL = f"""
SELECT t.talk_id AS talk, t.start_ts AS start_timestamp, t.title, t.room, a.attendees
FROM {_TALKS} t JOIN (
  SELECT talk_id, count(DISTINCT user_id) AS attendees FROM user_attends_talk
  WHERE user_id IS NOT NULL GROUP BY talk_id) a ON a.talk_id = t.talk_id
WHERE t.status = 'accepted' AND {_RANGE}
ORDER BY a.attendees DESC, t.talk_id LIMIT {RANKING_LIMIT}
"""


def attended_talks(spark: SparkSession, data_dir: str, login: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.attended_talks(t.talks, t.attendance, login)


ATTENDED_TALKS_SQL = f"""
SELECT a.user_id AS login, t.talk_id AS talk, t.start_ts AS start_timestamp, t.title, t.room
FROM user_attends_talk a JOIN {_TALKS} t ON a.talk_id = t.talk_id
WHERE a.user_id IS NOT NULL AND t.status = 'accepted'
"""


def abandoned_talks(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.abandoned_talks(t.talks, t.registrations, t.attendance, k)


ABANDONED_TALKS_SQL = f"""
WITH t AS (SELECT * FROM {_TALKS} WHERE status = 'accepted'),
ab AS (
  SELECT t.talk_id, count(DISTINCT r.user_id) AS n
  FROM t JOIN user_registered_for_event r ON r.event_id = t.event_id
  WHERE r.user_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_attends_talk a WHERE a.talk_id = t.talk_id AND a.user_id = r.user_id)
  GROUP BY t.talk_id)
SELECT t.talk_id AS talk, t.start_ts AS start_timestamp, t.title, t.room, coalesce(ab.n, 0) AS number
FROM t LEFT JOIN ab ON ab.talk_id = t.talk_id
"""


def recently_added_talks(spark: SparkSession, data_dir: str, k: int = RANKING_LIMIT) -> DataFrame:
    return rep.recently_added_talks(Tables(spark, data_dir).talks, k)


RECENTLY_ADDED_TALKS_SQL = f"""
SELECT t.talk_id AS talk, t.speaker AS speakerlogin, t.start_ts AS start_timestamp, t.title, t.room
FROM {_TALKS} t WHERE t.status IN ('accepted', 'proposed')
ORDER BY t.register_ts DESC, t.created_seq DESC, t.talk_id LIMIT {RANKING_LIMIT}
"""


def rejected_talks(spark: SparkSession, data_dir: str, login: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.rejected_talks(t.talks, t.users, login)


REJECTED_TALKS_SQL = f"""
WITH r AS (SELECT * FROM {_TALKS} WHERE status = 'rejected')
SELECT u.login, r.talk_id AS talk, r.speaker AS speakerlogin, r.start_ts AS start_timestamp, r.title
FROM conf_users u JOIN r ON u.role = 'org' OR (u.role = 'usr' AND r.speaker = u.login)
"""


def proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.proposals(Tables(spark, data_dir).talks)


PROPOSALS_SQL = f"""
SELECT t.talk_id AS talk, t.speaker AS speakerlogin, t.start_ts AS start_timestamp, t.title
FROM {_TALKS} t WHERE t.status = 'proposed'
"""


def friends_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.friends_of(Tables(spark, data_dir).friendships)


FRIENDS_OF_SQL = f"SELECT login, friend FROM {_FRIENDS}"


def suggested_friends(spark: SparkSession, data_dir: str, k: int = FRIENDS_LIMIT) -> DataFrame:
    """People each user may know, by the number of friends they share."""
    return fr.suggested_friends(Tables(spark, data_dir).friendships, k)


SUGGESTED_FRIENDS_SQL = f"""
WITH f AS (SELECT * FROM {_FRIENDS} WHERE login <> friend)
SELECT login, suggestion, common FROM (
  SELECT a.login, b.friend AS suggestion, count(*) AS common,
         row_number() OVER (PARTITION BY a.login ORDER BY count(*) DESC, b.friend) AS rn
  FROM f a JOIN f b ON b.login = a.friend
  WHERE b.friend <> a.login AND NOT EXISTS (SELECT 1 FROM f c WHERE c.login = a.login AND c.friend = b.friend)
  GROUP BY a.login, b.friend)
WHERE rn <= {FRIENDS_LIMIT}
"""


def friends_talks(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END,
                  k: int = FRIENDS_LIMIT, login: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.friends_talks(t.talks, t.friendships, start, end, k, login)


FRIENDS_TALKS_SQL = f"""
SELECT login, talk, speakerlogin, start_timestamp, title, room FROM (
  SELECT f.login, t.talk_id AS talk, t.speaker AS speakerlogin, t.start_ts AS start_timestamp,
         t.title, t.room,
         row_number() OVER (PARTITION BY f.login ORDER BY t.start_ts, t.talk_id) AS rn
  FROM {_FRIENDS} f JOIN {_TALKS} t ON t.speaker = f.friend
  WHERE t.status = 'accepted' AND {_RANGE})
WHERE rn <= {FRIENDS_LIMIT}
"""


def friends_events(spark: SparkSession, data_dir: str, login: str | None = None,
                   event: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.friends_events(t.registrations, t.friendships, login, event)


FRIENDS_EVENTS_SQL = f"""
SELECT f.login, r.event_id AS event, f.friend AS friendlogin
FROM {_FRIENDS} f JOIN user_registered_for_event r ON r.user_id = f.friend
"""


def registered_for_event(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.registered_for_event(t.events, t.registrations)


REGISTERED_FOR_EVENT_SQL = """
SELECT e.event_id, count(DISTINCT r.user_id) AS registered
FROM (SELECT DISTINCT event_id FROM conf_event) e
LEFT JOIN user_registered_for_event r ON r.event_id = e.event_id
GROUP BY e.event_id
"""


def absentee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.absentee_count(t.talks, t.registrations, t.attendance)


ABSENTEE_COUNT_SQL = f"""
SELECT t.event_id, t.talk_id, (
  SELECT count(DISTINCT r.user_id) FROM user_registered_for_event r
  WHERE r.event_id = t.event_id AND r.user_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_attends_talk a WHERE a.talk_id = t.talk_id AND a.user_id = r.user_id)) AS absentees
FROM {_TALKS} t WHERE t.event_id IS NOT NULL
"""


def talk_absentee_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rep.talk_absentee_rate(t.talks, t.registrations, t.attendance)


TALK_ABSENTEE_RATE_SQL = f"""
WITH t AS (SELECT * FROM {_TALKS} WHERE status = 'accepted' AND event_id IS NOT NULL),
x AS (
  SELECT t.talk_id, t.event_id,
    (SELECT count(DISTINCT r.user_id) FROM user_registered_for_event r
     WHERE r.event_id = t.event_id AND r.user_id IS NOT NULL) AS registered,
    (SELECT count(DISTINCT r.user_id) FROM user_registered_for_event r
     WHERE r.event_id = t.event_id AND r.user_id IS NOT NULL AND NOT EXISTS (
       SELECT 1 FROM user_attends_talk a WHERE a.talk_id = t.talk_id AND a.user_id = r.user_id)) AS absentees
  FROM t)
SELECT talk_id, event_id, registered, absentees,
       CASE WHEN registered > 0 THEN absentees / registered END AS rate
FROM x
"""


def self_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.self_friendships(Tables(spark, data_dir).friendships)


SELF_FRIENDSHIPS_SQL = """
SELECT user1 AS login, count(*) AS rows FROM user_likes_user WHERE user1 = user2 GROUP BY user1
"""


def friend_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.request_backlog(Tables(spark, data_dir).requests)


FRIEND_REQUEST_BACKLOG_SQL = """
SELECT receiver, count(*) AS waiting, count(DISTINCT sender) AS senders, min(seq) AS oldest_seq
FROM user_proposes_friends GROUP BY receiver
"""


def report_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of: str = PLAN_AS_OF, k: int = PLAN_LIMIT) -> DataFrame:
    """Each attendee's plan as the one-line JSON answer the application serves.

    One text line per login is written below ``out_dir`` (default: a fresh
    folder in the shared checkpoint folder); the (login, answer) rows are
    returned as read back from the written files.
    """
    answers = rep.plan_as_json(user_plan(spark, data_dir, as_of, k))
    out = out_dir or shared_dir(spark, "plan-answers")
    answers.select(F.to_json(F.struct("login", "answer")).alias("value")).write.mode("errorifexists").text(out)
    back = spark.read.text(out).select(F.from_json("value", "login string, answer string").alias("r"))
    return back.select("r.login", "r.answer")


def export_report_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          start: str = RANGE_START, end: str = RANGE_END, k: int = RANKING_LIMIT,
                          friends_k: int = FRIENDS_LIMIT) -> DataFrame:
    """Every report but the user plan as the one-line JSON answers the application serves.

    One text line per answer is written below ``out_dir`` (default: a fresh
    folder in the shared checkpoint folder), in gzip files: answers repeat
    most of their text.  The rows returned are read back from it: report, the login, event and day the answer is for (null
    where the report has none), and the answer.
    """
    t = Tables(spark, data_dir)
    by_time = ["start_timestamp", "talk"]
    answers = [
        rep.as_answers("day_plan", rep.day_plan(t.talks), ["day"], [F.col("room").isNull(), "room", *by_time]),
        rep.as_answers("attended_talks", rep.attended_talks(t.talks, t.attendance), ["login"], by_time),
        rep.as_answers("friends_talks", rep.friends_talks(t.talks, t.friendships, start, end, friends_k),
                       ["login"], by_time),
        rep.as_answers("friends_events", rep.friends_events(t.registrations, t.friendships),
                       ["login", "event"], ["friendlogin"]),
        rep.as_answers("best_talks_all", rep.best_talks_all(t.talks, t.grades, start, end, k), [],
                       [-F.col("avg_grade"), "talk"]),
        rep.as_answers("best_talks_attendees",
                       rep.best_talks_attendees(t.talks, t.grades, t.attendance, t.users, start, end, k), [],
                       [-F.col("avg_grade"), "talk"]),
        rep.as_answers("most_popular_talks", rep.most_popular_talks(t.talks, t.attendance, start, end, k), [],
                       [-F.col("attendees"), "talk"]),
        rep.as_answers("abandoned_talks", rep.abandoned_talks(t.talks, t.registrations, t.attendance, k), [],
                       [-F.col("number"), "talk"]),
        rep.as_answers("recently_added_talks", rep.recently_added_talks(t.talks, k, keep_order=True), [],
                       [-F.unix_micros(F.col("register_ts").cast("timestamp")), -F.col("created_seq"), "talk"]),
        rep.as_answers("proposals", rep.proposals(t.talks), [], ["talk"]),
        rep.as_answers("rejected_talks", rep.rejected_talks_for_organizers(t.talks), [], ["talk"]),
        rep.as_answers("rejected_talks", rep.own_rejected_talks(t.talks, t.users), ["login"], ["talk"]),
    ]
    out = out_dir or shared_dir(spark, "report-answers")
    lines = reduce(DataFrame.unionByName, answers).select(
        F.to_json(F.struct("report", "login", "event", "day", "answer")).alias("value"))
    lines.write.mode("errorifexists").text(out, compression="gzip")
    schema = "report string, login string, event string, day date, answer string"
    return spark.read.text(out).select(F.from_json("value", schema).alias("r")).select("r.*")

"""Organizer summaries and fact-table anomalies.

Fact tables are reduced to one row per key (or per distinct pair) with
partial aggregation before any join, so hot talks and heavy users cost a
handful of rows in the shuffle.  Means are carried as (sum, count) so they
can be combined across talks exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.common import accepted, counted_grades, distinct_pairs, one_per_talk
from podium.operators.friends import friends_of
from podium.operators.reports import attendee_or_org_grades


def _grade_sums(grades: DataFrame) -> DataFrame:
    """Per talk: sum and number of counted grades."""
    return counted_grades(grades).groupBy("talk_id").agg(
        F.sum("grade").alias("_gsum"), F.count(F.lit(1)).alias("_gcnt"))


def _mean(sum_col: str, cnt_col: str):
    return F.when(F.col(cnt_col) > 0, F.col(sum_col) / F.col(cnt_col))


def event_summary(events: DataFrame, talks: DataFrame, registrations: DataFrame,
                  attendance: DataFrame, grades: DataFrame) -> DataFrame:
    """Per stored event: accepted talks, registrants, attendees of its talks, mean grade."""
    acc = accepted(talks).filter(F.col("event_id").isNotNull()).select("talk_id", "event_id")
    talk_counts = acc.groupBy("event_id").agg(F.count(F.lit(1)).alias("talks"))
    regs = (registrations.filter(F.col("user_id").isNotNull())
            .groupBy("event_id").agg(F.count_distinct("user_id").alias("registrants")))
    att = (distinct_pairs(attendance, "user_id", "talk_id").join(acc, "talk_id")
           .groupBy("event_id").agg(F.count_distinct("user_id").alias("attendees")))
    gr = (_grade_sums(grades).join(acc, "talk_id").groupBy("event_id")
          .agg(F.sum("_gsum").alias("_gsum"), F.sum("_gcnt").alias("_gcnt")))
    out = (events.select("event_id", "begin_ts", "end_ts")
           .join(talk_counts, "event_id", "left").join(regs, "event_id", "left")
           .join(att, "event_id", "left").join(gr, "event_id", "left"))
    return out.select("event_id", "begin_ts", "end_ts",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("talks", "registrants", "attendees")],
                      _mean("_gsum", "_gcnt").alias("avg_grade"))


def speaker_summary(talks: DataFrame, attendance: DataFrame, grades: DataFrame) -> DataFrame:
    """Per speaker: talks by status, distinct audience of accepted talks, mean grade."""
    counts = one_per_talk(talks.select("talk_id", "speaker", "status")).groupBy("speaker").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("accepted", "proposed", "rejected")])
    acc = accepted(talks).select("talk_id", "speaker")
    aud = (distinct_pairs(attendance, "user_id", "talk_id").join(acc, "talk_id")
           .groupBy("speaker").agg(F.count_distinct("user_id").alias("attendees")))
    gr = (_grade_sums(grades).join(acc, "talk_id").groupBy("speaker")
          .agg(F.sum("_gsum").alias("_gsum"), F.sum("_gcnt").alias("_gcnt")))
    out = counts.join(aud, "speaker", "left").join(gr, "speaker", "left")
    return out.select("speaker", "accepted", "proposed", "rejected",
                      F.coalesce("attendees", F.lit(0)).alias("attendees"),
                      _mean("_gsum", "_gcnt").alias("avg_grade"))


def talk_grade_comparison(talks: DataFrame, grades: DataFrame, attendance: DataFrame,
                          users: DataFrame) -> DataFrame:
    """Per graded accepted talk: mean of all grades against attendees' and organizers' mean."""
    allg = counted_grades(grades).groupBy("talk_id").agg(
        F.count(F.lit(1)).alias("grades_all"), F.avg("grade").alias("avg_all"))
    sel = attendee_or_org_grades(grades, attendance, users).groupBy("talk_id").agg(
        F.count(F.lit(1)).alias("grades_attendees"), F.avg("grade").alias("avg_attendees"))
    out = accepted(talks).select("talk_id").join(allg, "talk_id").join(sel, "talk_id", "left")
    return out.select(F.col("talk_id").alias("talk"), "grades_all", "avg_all",
                      F.coalesce("grades_attendees", F.lit(0)).alias("grades_attendees"), "avg_attendees")


def user_activity_summary(users: DataFrame, registrations: DataFrame, attendance: DataFrame,
                          grades: DataFrame, friendships: DataFrame, requests: DataFrame) -> DataFrame:
    """Per stored account: its facts, friends and friend requests sent and received."""
    def per_user(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("login")).agg(F.count(F.lit(1)).alias(name))

    parts = [per_user(registrations, "user_id", "registrations"),
             per_user(attendance, "user_id", "attendances"),
             per_user(grades, "user_id", "grades"),
             friends_of(friendships).groupBy("login").agg(F.count(F.lit(1)).alias("friends")),
             per_user(requests, "sender", "requests_sent"),
             per_user(requests, "receiver", "requests_received")]
    out = users.select("login", "role")
    names = ["registrations", "attendances", "grades", "friends", "requests_sent", "requests_received"]
    for p in parts:
        out = out.join(p, "login", "left")
    return out.select("login", "role", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])


def attendance_without_registration(talks: DataFrame, registrations: DataFrame,
                                    attendance: DataFrame) -> DataFrame:
    """Attendance at event talks by users never registered for that event."""
    t = one_per_talk(talks.filter(F.col("event_id").isNotNull()).select("talk_id", "event_id"))
    reg = distinct_pairs(registrations, "user_id", "event_id")
    return (attendance.filter(F.col("user_id").isNotNull()).join(t, "talk_id")
            .join(reg, ["user_id", "event_id"], "left_anti")
            .select("user_id", "talk_id", "event_id", "seq"))


def grades_without_attendance(grades: DataFrame, attendance: DataFrame, users: DataFrame) -> DataFrame:
    """Counted grades from users who never attended the talk and are not organizers."""
    pairs = distinct_pairs(attendance, "user_id", "talk_id")
    orgs = users.filter(F.col("role") == "org").select(F.col("login").alias("user_id")).distinct()
    return (counted_grades(grades).filter(F.col("user_id").isNotNull())
            .join(pairs, ["user_id", "talk_id"], "left_anti").join(orgs, "user_id", "left_anti")
            .select("user_id", "talk_id", "grade", "seq"))


def repeated_facts(registrations: DataFrame, attendance: DataFrame, grades: DataFrame) -> DataFrame:
    """(user, key) pairs held by two or more rows of a fact table, with the first seq."""
    def rep(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.filter(F.col("user_id").isNotNull())
                .groupBy("user_id", F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"))
                .filter(F.col("rows") >= 2)
                .select(F.lit(table).alias("table_name"), "user_id", "key_value", "rows", "first_seq"))

    return (rep(registrations, "user_registered_for_event", "event_id")
            .unionByName(rep(attendance, "user_attends_talk", "talk_id"))
            .unionByName(rep(grades, "user_evals_talk", "talk_id")))

"""The platform's reports, for one user or for every user at once.

Every report takes the stored tables as DataFrames and returns a DataFrame.
Fact tables are aggregated to one row per key before they meet the talks,
so a hot talk or event never drags its raw rows through a join.  Per-user
limits use a windowed row number, which Spark turns into a partial top-k
before the shuffle.  Ties are broken by talk id so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.common import (accepted, counted_grades, distinct_pairs, in_range, one_per_talk,
                                     talk_columns, top_k, top_k_per_group, with_status)
from podium.operators.friends import friends_of


def user_plan(talks: DataFrame, registrations: DataFrame, as_of, k: int = 5,
              login: str | None = None) -> DataFrame:
    """Upcoming accepted talks of the events each attendee registered for.

    One candidate per (registration row, accepted talk of that event starting
    at or after ``as_of``); per login the first ``k`` by start time, then talk.
    Registrations are first counted per (login, event): a heavy user's
    repeated rows become one row with a multiplicity, capped at ``k`` because
    no more copies can survive the limit.  Likewise only an event's first
    ``k`` upcoming talks can reach any attendee's top ``k``.
    """
    regs = registrations.filter(F.col("user_id").isNotNull())
    if login is not None:
        regs = regs.filter(F.col("user_id") == login)
    regs = regs.groupBy("user_id", "event_id").agg(F.count(F.lit(1)).alias("mult"))
    upcoming = accepted(talks.filter(F.col("event_id").isNotNull() & in_range("start_ts", as_of, None)))
    if k is not None and k > 0:
        upcoming = top_k_per_group(upcoming, "event_id", k, [F.col("start_ts"), F.col("talk_id")])
        regs = regs.withColumn("mult", F.least(F.col("mult"), F.lit(k)))
    cands = (regs.join(upcoming, "event_id")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mult").cast("int")))))
    cands = top_k_per_group(cands, "user_id", k, [F.col("start_ts"), F.col("talk_id")])
    return cands.select(F.col("user_id").alias("login"), F.col("talk_id").alias("talk"),
                        F.col("start_ts").alias("start_timestamp"), "title", "room")


def day_plan(talks: DataFrame, day=None) -> DataFrame:
    """Accepted talks under the calendar day they start, by room (nulls last), start, talk.

    With ``day`` given, only that day's talks; the filter is a half-open range
    on ``start_ts`` so it reaches the Parquet scan.
    """
    df = talks
    if day is not None:
        d = F.to_date(F.lit(day).cast("timestamp_ntz"))
        lo = d.cast("timestamp_ntz")
        df = df.filter((F.col("start_ts") >= lo) & (F.col("start_ts") < F.date_add(d, 1).cast("timestamp_ntz")))
    df = accepted(df)
    df = df.withColumn("day", F.to_date("start_ts"))
    return (df.select("day", F.col("talk_id").alias("talk"), F.col("start_ts").alias("start_timestamp"),
                      "title", "room")
            .orderBy("day", F.col("room").asc_nulls_last(), "start_timestamp", "talk"))


def _ranked(cands: DataFrame, metric: str, k: int | None, out_metric: bool = True) -> DataFrame:
    extra = [metric] if out_metric else []
    return top_k(talk_columns(cands, *extra), k, [F.col(metric).desc(), F.col("talk").asc()])


def best_talks_all(talks: DataFrame, grades: DataFrame, start, end, k: int = 20) -> DataFrame:
    """Accepted talks in range by the mean of all counted grades, highest first."""
    avg = counted_grades(grades).groupBy("talk_id").agg(F.avg("grade").alias("avg_grade"))
    cands = accepted(talks.filter(in_range("start_ts", start, end))).join(avg, "talk_id")
    return _ranked(cands, "avg_grade", k)


def attendee_or_org_grades(grades: DataFrame, attendance: DataFrame, users: DataFrame) -> DataFrame:
    """Counted grades from the talk's own attendees or from organizers.

    Attendance is reduced to distinct (user, talk) pairs first, so repeated
    attendance cannot multiply a grade while repeated grades still count.
    """
    pairs = distinct_pairs(attendance, "user_id", "talk_id").withColumn("_att", F.lit(True))
    orgs = (users.filter(F.col("role") == "org").select(F.col("login").alias("user_id"))
            .distinct().withColumn("_org", F.lit(True)))
    g = counted_grades(grades).filter(F.col("user_id").isNotNull())
    return (g.join(pairs, ["user_id", "talk_id"], "left").join(orgs, "user_id", "left")
            .filter(F.col("_att") | F.col("_org")).drop("_att", "_org"))


def best_talks_attendees(talks: DataFrame, grades: DataFrame, attendance: DataFrame,
                         users: DataFrame, start, end, k: int = 20) -> DataFrame:
    """As ``best_talks_all``, counting only attendees' and organizers' grades."""
    avg = (attendee_or_org_grades(grades, attendance, users)
           .groupBy("talk_id").agg(F.avg("grade").alias("avg_grade")))
    cands = accepted(talks.filter(in_range("start_ts", start, end))).join(avg, "talk_id")
    return _ranked(cands, "avg_grade", k)


def attendee_counts(attendance: DataFrame) -> DataFrame:
    """Distinct non-null attendees per talk."""
    return (attendance.filter(F.col("user_id").isNotNull())
            .groupBy("talk_id").agg(F.count_distinct("user_id").alias("attendees")))


def most_popular_talks(talks: DataFrame, attendance: DataFrame, start, end, k: int = 20) -> DataFrame:
    """Accepted talks in range by distinct attendees, most first."""
    cands = accepted(talks.filter(in_range("start_ts", start, end))).join(attendee_counts(attendance), "talk_id")
    return _ranked(cands, "attendees", k)


def attended_talks(talks: DataFrame, attendance: DataFrame, login: str | None = None) -> DataFrame:
    """Accepted talks each user attended; repeated attendance repeats rows."""
    att = attendance.filter(F.col("user_id").isNotNull())
    if login is not None:
        att = att.filter(F.col("user_id") == login)
    df = att.join(accepted(talks).select("talk_id", "start_ts", "title", "room"), "talk_id")
    return df.select(F.col("user_id").alias("login"), F.col("talk_id").alias("talk"),
                     F.col("start_ts").alias("start_timestamp"), "title", "room")


def registrant_counts(registrations: DataFrame) -> DataFrame:
    """Distinct non-null registrants per event."""
    return (registrations.filter(F.col("user_id").isNotNull())
            .groupBy("event_id").agg(F.count_distinct("user_id").alias("registered")))


def absentees(talks: DataFrame, registrations: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per talk with an event: registrants of the event who never attended the talk.

    Counted as (distinct registrants of the event) minus (distinct attendees
    of the talk who also registered for the event), which never pairs a talk
    with all of its event's registrants.
    Returns event_id, talk_id, registered, absentees for every given talk row.
    """
    t = one_per_talk(talks.filter(F.col("event_id").isNotNull()).select("talk_id", "event_id"))
    reg_pairs = distinct_pairs(registrations, "user_id", "event_id")
    att_pairs = distinct_pairs(attendance, "user_id", "talk_id")
    present = (att_pairs.join(t, "talk_id").join(reg_pairs, ["user_id", "event_id"], "left_semi")
               .groupBy("talk_id", "event_id").agg(F.count(F.lit(1)).alias("_present")))
    regs = registrant_counts(registrations)
    return (t.join(regs, "event_id", "left").join(present, ["talk_id", "event_id"], "left")
            .select("event_id", "talk_id",
                    F.coalesce("registered", F.lit(0)).alias("registered"),
                    (F.coalesce("registered", F.lit(0)) - F.coalesce("_present", F.lit(0))).alias("absentees")))


def abandoned_talks(talks: DataFrame, registrations: DataFrame, attendance: DataFrame,
                    k: int | None = None) -> DataFrame:
    """Every accepted talk with its absentee count, most abandoned first."""
    acc = accepted(talks)
    counts = absentees(acc, registrations, attendance).select("talk_id", F.col("absentees").alias("number"))
    df = acc.join(counts, "talk_id", "left").withColumn("number", F.coalesce("number", F.lit(0)))
    return top_k(talk_columns(df, "number"), k, [F.col("number").desc(), F.col("talk").asc()])


def recently_added_talks(talks: DataFrame, k: int = 20, keep_order: bool = False) -> DataFrame:
    """Accepted and proposed talks, newest ``register_ts`` first.

    ``keep_order`` also returns the columns that order them.
    """
    df = one_per_talk(talks.filter(F.col("status").isin("accepted", "proposed")))
    out = df.select(F.col("talk_id").alias("talk"), F.col("speaker").alias("speakerlogin"),
                    F.col("start_ts").alias("start_timestamp"), "title", "room", "register_ts", "created_seq")
    out = top_k(out, k, [F.col("register_ts").desc(), F.col("created_seq").desc(), F.col("talk").asc()])
    return out if keep_order else out.drop("register_ts", "created_seq")


def rejected_talks_for_organizers(talks: DataFrame) -> DataFrame:
    """All rejected talks, which every organizer may see."""
    return with_status(talks, "rejected").select(
        F.col("talk_id").alias("talk"), F.col("speaker").alias("speakerlogin"),
        F.col("start_ts").alias("start_timestamp"), "title")


def own_rejected_talks(talks: DataFrame, users: DataFrame) -> DataFrame:
    """The rejected talks of each user account, which only their speaker may see."""
    rej = rejected_talks_for_organizers(talks)
    usrs = users.filter(F.col("role") == "usr").select("login")
    return usrs.join(rej, usrs["login"] == rej["speakerlogin"]).select("login", *rej.columns)


def rejected_talks(talks: DataFrame, users: DataFrame, login: str | None = None) -> DataFrame:
    """Rejected talks each account may see: all for organizers, their own for users.

    The organizer rows are, by definition, every organizer paired with every
    rejected talk; the user rows are an equi-join on the speaker.
    """
    accounts = users if login is None else users.filter(F.col("login") == login)
    orgs = accounts.filter(F.col("role") == "org").select("login")
    return orgs.crossJoin(rejected_talks_for_organizers(talks)).unionByName(own_rejected_talks(talks, accounts))


def proposals(talks: DataFrame) -> DataFrame:
    """Talks still proposed."""
    return with_status(talks, "proposed").select(
        F.col("talk_id").alias("talk"), F.col("speaker").alias("speakerlogin"),
        F.col("start_ts").alias("start_timestamp"), "title")


def friends_talks(talks: DataFrame, friendships: DataFrame, start, end, k: int = 5,
                  login: str | None = None) -> DataFrame:
    """Accepted talks in range given by each user's friends, earliest first, ``k`` per user.

    Only a speaker's first ``k`` talks in range can reach any friend's top
    ``k``, so each friendship edge fans out to at most ``k`` talks.
    """
    fr = friends_of(friendships)
    if login is not None:
        fr = fr.filter(F.col("login") == login)
    t = accepted(talks.filter(in_range("start_ts", start, end)))
    t = top_k_per_group(t, "speaker", k, [F.col("start_ts"), F.col("talk_id")])
    df = fr.join(t, fr["friend"] == t["speaker"])
    df = top_k_per_group(df, "login", k, [F.col("start_ts"), F.col("talk_id")])
    return df.select("login", F.col("talk_id").alias("talk"), F.col("speaker").alias("speakerlogin"),
                     F.col("start_ts").alias("start_timestamp"), "title", "room")


def friends_events(registrations: DataFrame, friendships: DataFrame, login: str | None = None,
                   event: str | None = None) -> DataFrame:
    """Each user's friends registered for each event; repeated registrations repeat rows."""
    fr = friends_of(friendships)
    if login is not None:
        fr = fr.filter(F.col("login") == login)
    regs = registrations.filter(F.col("user_id").isNotNull())
    if event is not None:
        regs = regs.filter(F.col("event_id") == event)
    df = fr.join(regs, fr["friend"] == regs["user_id"])
    return df.select("login", F.col("event_id").alias("event"), F.col("friend").alias("friendlogin"))


def registered_for_event(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Distinct registrants of every stored event, 0 when none."""
    return (events.select("event_id").distinct().join(registrant_counts(registrations), "event_id", "left")
            .select("event_id", F.coalesce("registered", F.lit(0)).alias("registered")))


def absentee_count(talks: DataFrame, registrations: DataFrame, attendance: DataFrame) -> DataFrame:
    """For every talk of any status with an event: absentees among the event's registrants."""
    return absentees(talks, registrations, attendance).select("event_id", "talk_id", "absentees")


def talk_absentee_rate(talks: DataFrame, registrations: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per accepted talk with an event: registrants, absentees and their share."""
    df = absentees(accepted(talks), registrations, attendance)
    return df.select("talk_id", "event_id", "registered", "absentees",
                     F.when(F.col("registered") > 0, F.col("absentees") / F.col("registered")).alias("rate"))


def plan_as_json(plan: DataFrame) -> DataFrame:
    """One JSON answer per login: {"status": "OK", "data": [rows in plan order]}.

    Rows are gathered per login (at most ``k`` each), sorted inside the
    array by start time then talk, and rendered with every member as a JSON
    string; a missing room is JSON null.
    """
    row = F.struct(
        F.col("start_timestamp").alias("_s"), F.col("talk").alias("_t"),
        F.struct(F.col("login"), F.col("talk"),
                 F.date_format("start_timestamp", "yyyy-MM-dd HH:mm:ss").alias("start_timestamp"),
                 F.col("title"), F.col("room").cast("string").alias("room")).alias("r"))
    grouped = plan.groupBy("login").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    answer = F.to_json(F.struct(F.lit("OK").alias("status"),
                                F.transform("rows", lambda x: x["r"]).alias("data")),
                       {"ignoreNullFields": "false"})
    return grouped.select("login", answer.alias("answer"))


# Members an answer's objects may have, in order.
ANSWER_MEMBERS = ["talk", "speakerlogin", "start_timestamp", "title", "room", "number"]


def as_answers(report: str, rows: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """A report's rows as JSON answers: report, login, event, day, answer.

    There is one answer for each value of ``keys`` (one in all when there are
    none), with its rows sorted by ``order``.  Members are JSON strings, but
    for counts, and a missing value is JSON null.  Members that are keys are
    the same in all rows of an answer, so they are added once it is gathered.
    """
    def member(name: str) -> Column:
        if name == "start_timestamp":
            return F.date_format(name, "yyyy-MM-dd HH:mm:ss").alias(name)
        return F.col(name) if name == "number" else F.col(name).cast("string").alias(name)

    names = (["login", "event", "friendlogin"] if report == "friends_events"
             else [m for m in ANSWER_MEMBERS if m in rows.columns])
    sort_key = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_{i}") for i, c in enumerate(order)])
    row = F.struct(sort_key.alias("k"), F.struct(*[member(m) for m in names if m not in keys]).alias("r"))

    def whole(x: Column) -> Column:
        return F.struct(*[(F.col(m) if m in keys else x["r"][m]).alias(m) for m in names])

    grouped = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(row)).alias("rows")).filter(F.size("rows") > 0)
    answer = F.to_json(F.struct(F.lit("OK").alias("status"), F.transform("rows", whole).alias("data")),
                       {"ignoreNullFields": "false"})
    blank = {"login": "string", "event": "string", "day": "date"}
    return grouped.select(F.lit(report).alias("report"),
                          *[F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in blank.items()],
                          answer.alias("answer"))

"""Per-line outcomes of a replayed command log.

Every distinct line gets a status (OK, ERROR or NOT IMPLEMENTED) and, when
something failed or did something surprising, a reason.  Failure reasons
are checked in a fixed order and the first that applies is reported:
malformed, not_implemented, unauthorized, bad_argument, outside_event,
grade_range, duplicate_key, missing_parent.  Successful lines may carry
grade_only (a talk command that only added a grade), reproposal_accepted
(a proposal that accepted an existing talk) or no_effect.

All facts come from the replay's entity tables, each joined once on its
key with a seq comparison; nothing is evaluated line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.catalog import REQUIRED_ROLE
from podium.operators.replay import BEFORE_LOG, Replay

REASON_ORDER = ("malformed", "not_implemented", "unauthorized", "bad_argument", "outside_event",
                "grade_range", "duplicate_key", "missing_parent")


def _required_role():
    role = F.lit(None).cast("string")
    for cmd, r in REQUIRED_ROLE.items():
        role = F.when(F.col("command") == cmd, F.lit(r)).otherwise(role)
    return role


def outcomes(rp: Replay) -> DataFrame:
    d = rp.decoded
    role = F.col("caller_role")
    d = d.withColumn("_need", _required_role())
    fits = F.coalesce((F.col("_need") == "either") & role.isNotNull() | (F.col("_need") == role), F.lit(False))
    d = d.withColumn("_auth", F.when(F.col("command") == "organizer", F.col("secret_ok"))
                     .when(F.col("_need").isNotNull(), fits).otherwise(F.lit(True)))

    # Entity existence at the line's seq.  Lines are split by command family
    # so each line joins only the entities its command names; the families
    # are put back together afterwards.
    facts = ["_login_taken", "_receiver_ok", "_speaker_ok", "_known", "_inside", "_exists", "_friends"]
    d = d.withColumns({c: F.lit(False) for c in facts})
    cmd = F.col("command")

    def since_check(df: DataFrame, col: str, table: DataFrame, key: str, flag: str) -> DataFrame:
        t = table.select(F.col(key).alias("_k"), F.col("since").alias("_s"))
        j = df.join(t, df[col] == t["_k"], "left")
        return j.withColumn(flag, F.coalesce(F.col("_s") < F.col("seq"), F.lit(False))).drop("_k", "_s")

    def with_event(df: DataFrame) -> DataFrame:
        ev = rp.event_table.select(F.col("event_id").alias("_ev"), F.col("begin_ts").alias("_eb"),
                                   F.col("end_ts").alias("_ee"), F.col("since").alias("_es"))
        j = df.join(ev, F.nullif(df["eventname"], F.lit("")) == ev["_ev"], "left")
        known = F.coalesce(F.col("_es") < F.col("seq"), F.lit(False))
        inside = known & F.coalesce(F.col("start_ts").between(F.col("_eb"), F.col("_ee")), F.lit(False))
        return j.withColumns({"_known": known, "_inside": inside}).drop("_ev", "_eb", "_ee", "_es")

    def with_friendship(df: DataFrame) -> DataFrame:
        # Friendships in force before the line: stored ones, or completed at a smaller seq.
        fr = rp.new_friendships.select("user1", "user2", "created_seq").unionByName(
            rp.prior_friendships.select("user1", "user2", F.lit(BEFORE_LOG).alias("created_seq")))
        fr = fr.select(F.least("user1", "user2").alias("_fa"), F.greatest("user1", "user2").alias("_fb"),
                       "created_seq").groupBy("_fa", "_fb").agg(F.min("created_seq").alias("_fs"))
        j = df.join(fr, (F.least("login", "login2") == fr["_fa"]) & (F.greatest("login", "login2") == fr["_fb"]),
                    "left")
        return j.withColumn("_friends", F.coalesce(F.col("_fs") < F.col("seq"), F.lit(False))).drop("_fa", "_fb", "_fs")

    accounts, creators = rp.accounts, rp.talk_creators
    logins = since_check(d.filter(cmd.isin("organizer", "user")), "newlogin", accounts, "login", "_login_taken")
    events = with_event(d.filter(cmd.isin("event", "register_user_for_event")))
    talks = since_check(since_check(with_event(d.filter(cmd == "talk")), "speakerlogin", accounts, "login",
                                    "_speaker_ok"), "talk", creators, "talk_id", "_exists")
    on_talks = since_check(d.filter(cmd.isin("proposal", "reject", "attendance", "evaluation")),
                           "talk", creators, "talk_id", "_exists")
    friends = with_friendship(since_check(d.filter(cmd == "friends"), "login2", accounts, "login", "_receiver_ok"))
    joined = ["organizer", "user", "event", "register_user_for_event", "talk", "proposal", "reject",
              "attendance", "evaluation", "friends"]
    rest = d.filter(cmd.isNull() | ~cmd.isin(*joined))
    cols = d.columns
    d = rest.select(*cols)
    for part in (logins, events, talks, on_talks, friends):
        d = d.unionByName(part.select(*cols))

    grade_ok = F.coalesce(F.col("grade").between(0, 10), F.lit(False))
    empty_event = F.col("eventname") == ""
    fail = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("kind") == "unknown", F.when(cmd == "open", F.lit(None)).otherwise(F.lit("not_implemented")))
        .when(~F.col("_auth"), F.lit("unauthorized"))
        .when(F.col("bad_argument"), F.lit("bad_argument"))
        .when(F.col("kind") == "read", F.lit(None))
        .when(cmd.isin("organizer", "user"), F.when(F.col("_login_taken"), F.lit("duplicate_key")))
        .when(cmd == "event", F.when(F.col("_known"), F.lit("duplicate_key")))
        .when(cmd == "talk",
              F.when(~F.col("_exists"),
                     F.when(F.col("_known") & ~F.col("_inside"), F.lit("outside_event"))
                     .when(~grade_ok, F.lit("grade_range"))
                     .when(~empty_event & ~F.col("_known"), F.lit("missing_parent"))
                     .when(~F.col("_speaker_ok"), F.lit("missing_parent")))
              .when(~grade_ok, F.lit("grade_range"))
              .when(F.col("_inside"), F.lit("duplicate_key")))
        .when(cmd == "register_user_for_event", F.when(~F.col("_known"), F.lit("missing_parent")))
        .when(cmd == "attendance", F.when(~F.col("_exists"), F.lit("missing_parent")))
        .when(cmd == "evaluation", F.when(~grade_ok, F.lit("grade_range"))
              .when(~F.col("_exists"), F.lit("missing_parent")))
        .when(cmd == "friends", F.when(~F.col("_receiver_ok"), F.lit("missing_parent"))))
    note = (F.when(cmd == "open", F.lit("no_effect"))
            .when((cmd == "talk") & F.col("_exists") & F.col("_known"), F.lit("grade_only"))
            .when((cmd == "proposal") & F.col("_exists"), F.lit("reproposal_accepted"))
            .when((cmd == "reject") & ~F.col("_exists"), F.lit("no_effect"))
            .when((cmd == "friends") & F.col("_friends"), F.lit("no_effect")))
    status = (F.when(F.col("_fail") == "not_implemented", F.lit("NOT IMPLEMENTED"))
              .when(F.col("_fail").isNotNull(), F.lit("ERROR")).otherwise(F.lit("OK")))
    return (d.withColumn("_fail", fail)
            .select("seq", "command", F.coalesce("kind", F.lit("malformed")).alias("kind"),
                    status.alias("status"), F.coalesce(F.col("_fail"), note).alias("reason")))

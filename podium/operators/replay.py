"""Replaying a command log over stored state, as set operations.

Commands take effect in ``seq`` order, but no command's effect depends on a
row-by-row fold: each check is "does a matching row exist, created at a
smaller seq".  So every table is an equi-join between commands and the
entities they name, plus a comparison of seqs:

- accounts: the first valid claim on each login wins.  An organizer claim
  needs the secret; a user claim needs an organizer account created
  earlier.  A user claim can take a login before an organizer asks for it,
  and so undo what that organizer would have claimed.  Only such contests
  are settled in rounds, each of which reads the contests still open.
- events: the first valid claim on each name wins.
- talks: the first command that would create an id is its creator; every
  other command on the id is "new" or "existing" by comparing its seq with
  the creator's; the final status is the one set by the highest seq.
- facts (registrations, attendance, grades): valid commands append rows.
- friendships: two opposite requests make a friendship at the later of the
  two first requests; a second request to oneself makes a self-friendship.

Stored tables are the state before every log line.  Entity tables are
small next to the log, and are staged as Parquet in the shared checkpoint folder
once built, so later joins do not recompute them and a lost executor never
replays the whole lineage.  Callers are checked before their commands are
staged: staged commands carry the caller's role, never a password or the secret.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.commands import arg
from podium.operators.commands import decode, may_name, one_per_seq, with_types_all
from podium.session import compiled_in_parts, shared_dir

# "Existed before every log line": stored rows get the smallest seq.
BEFORE_LOG = -(2 ** 63)

# Arguments kept as columns of the decoded commands, and those only needed to check and create accounts.
_ARGS = {
    "newlogin": "newlogin", "eventname": "eventname", "talk": "talk", "title": "title",
    "speakerlogin": "speakerlogin", "login2": "login2", "event": "event", "all_grades": "all",
}
_CREDENTIALS = {"password": "password", "secret": "secret", "newpassword": "newpassword"}


def stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under ``folder`` and continue from the stored copy.

    Staging computes an intermediate table exactly once, cuts its lineage
    (a lost executor re-reads files instead of replaying the log), and gives
    the optimizer the table's real size, so small entity tables are
    broadcast to the large command side without a hint.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    with compiled_in_parts(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def requests_by_pair(requests: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per unordered pair (a, b): the first request of each side, their number, and whether they were friends."""
    req = requests.withColumns({"a": F.least("sender", "receiver"), "b": F.greatest("sender", "receiver")})
    stats = req.groupBy("a", "b").agg(
        F.min(F.when(F.col("sender") == F.col("a"), F.col("seq"))).alias("first_ab"),
        F.min(F.when(F.col("sender") == F.col("b"), F.col("seq"))).alias("first_ba"),
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("s1"))
    prior = friendships.select(F.least("user1", "user2").alias("a"), F.greatest("user1", "user2").alias("b")).distinct() \
        .withColumn("was_friends", F.lit(True))
    return stats.join(prior, ["a", "b"], "left").withColumn("was_friends", F.coalesce("was_friends", F.lit(False)))


def completed_friendships(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Friendships that ``requests`` complete: (user1, user2, created_seq); ``pairs`` is their ``requests_by_pair``."""
    pairs = pairs.filter(~F.col("was_friends"))
    two_sided = pairs.filter((F.col("a") != F.col("b")) & F.col("first_ab").isNotNull() & F.col("first_ba").isNotNull())
    later = F.greatest("first_ab", "first_ba")
    two = two_sided.select(
        F.when(F.col("first_ab") > F.col("first_ba"), F.col("a")).otherwise(F.col("b")).alias("user1"),
        F.when(F.col("first_ab") > F.col("first_ba"), F.col("b")).otherwise(F.col("a")).alias("user2"),
        later.alias("created_seq"))
    # A self-friendship dates from the user's second request to themself.
    self_pairs = pairs.filter((F.col("a") == F.col("b")) & (F.col("n") >= 2)).select(F.col("a").alias("sender"), F.col("s1"))
    second = (requests.filter(F.col("sender") == F.col("receiver")).join(self_pairs, "sender")
              .filter(F.col("seq") > F.col("s1")).groupBy("sender").agg(F.min("seq").alias("created_seq"))
              .select(F.col("sender").alias("user1"), F.col("sender").alias("user2"), "created_seq"))
    return two.unionByName(second)


class Replay:
    """The state after applying ``log`` on top of the stored tables.

    ``log`` is the raw command log (seq, ingest_ts, line); ``upto_seq``
    keeps only lines at or before that seq.  ``commands`` names the commands
    that the wanted tables depend on: other lines are left out before they
    are shuffled or parsed.  ``created`` gives the accounts that log lines
    create (as ``new_users`` does), where they are known already.  ``deduplicated``
    says that the log has every seq once, which saves shuffling its lines.  Every
    property is a lazily built DataFrame; entity tables are staged when first built.
    """

    def __init__(self, log: DataFrame, users: DataFrame, events: DataFrame, talks: DataFrame,
                 grades: DataFrame, registrations: DataFrame, attendance: DataFrame,
                 requests: DataFrame, friendships: DataFrame, secret: str,
                 upto_seq: int | None = None, work_dir: str | None = None,
                 commands: Sequence[str] | None = None, created: DataFrame | None = None,
                 deduplicated: bool = False):
        self.work_dir = work_dir or shared_dir(log.sparkSession, "replay")
        self.raw_log = log if upto_seq is None else log.filter(F.col("seq") <= upto_seq)
        if commands is not None:
            self.raw_log = self.raw_log.filter(may_name(*commands))
        self.prior_users = users
        self.prior_events = events
        self.prior_talks = talks.distinct()
        self.prior_grades = grades
        self.prior_registrations = registrations
        self.prior_attendance = attendance
        self.prior_requests = requests
        self.prior_friendships = friendships
        self.secret = secret
        self.created = created
        self.deduplicated = deduplicated

    # ------------------------------------------------------------------ commands

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, self.work_dir, name)

    def _typed(self, log: DataFrame) -> DataFrame:
        """Every distinct line of ``log`` with command, kind, typed arguments and credentials.

        Redelivered copies are dropped first, on the raw rows.
        """
        lines = log.select("seq", "ingest_ts", "line")
        if not self.deduplicated:
            lines = one_per_seq(lines)
        return with_types_all(decode(lines)).withColumns({k: arg(v) for k, v in {**_ARGS, **_CREDENTIALS}.items()})

    @cached_property
    def decoded(self) -> DataFrame:
        """Every distinct line with command, kind and typed arguments (malformed kept).

        ``caller_role`` is the role of the account whose login and password
        the line gives, if it was created earlier; ``secret_ok`` says whether
        the line gives the platform's secret.  Each line is decoded once,
        projected to the replay's columns and staged; every later step reads
        the staged table.
        """
        acc = self.accounts.filter(F.col("role").isin("usr", "org")).select(
            F.col("login").alias("_al"), F.col("pssw").alias("_ap"), F.col("role").alias("_ar"), F.col("since").alias("_as"))
        t = self._typed(self.raw_log)
        t = t.join(acc, t["login"] == acc["_al"], "left").withColumns({
            "caller_role": F.when((F.col("_ap") == F.col("password")) & (F.col("_as") < F.col("seq")), F.col("_ar")),
            "secret_ok": F.coalesce(F.col("secret") == self.secret, F.lit(False))})
        cols = ["seq", "ingest_ts", "command", "kind", "login", "caller_role", "secret_ok", "start_ts", "end_ts",
                "room", "grade", "limit_n", "bad_argument", "malformed", *_ARGS]
        return self._stage(t.select(*cols), "commands")

    def _allowed(self, command: str, role: str) -> DataFrame:
        """Well-formed write commands of one kind whose caller had ``role``, one per seq."""
        return self.decoded.filter((F.col("command") == command) & ~F.col("bad_argument")
                                   & (F.col("caller_role") == role)).drop("malformed", "kind", "limit_n")

    # ------------------------------------------------------------------ accounts

    @cached_property
    def _claims(self) -> DataFrame:
        """Claims on logins not stored: seq, login, pssw, role and the caller (null for organizer claims).

        Kept are each login's first organizer claim with the right secret, and
        the user claims whose caller gives the password of an organizer that
        is stored or claimed earlier.  The few lines that ask for accounts are
        found in one pass over the log and kept in memory until both are staged.
        """
        asked = self._typed(self.raw_log.filter(may_name("organizer", "user"))).filter("not bad_argument")
        asked = asked.join(self.prior_users.select(F.col("login").alias("newlogin")), "newlogin", "left_anti").select(
            "seq", "command", "login", "password", "secret", "newlogin", "newpassword").persist(StorageLevel.MEMORY_ONLY)
        claim = F.struct("seq", F.col("newpassword").alias("pssw"))
        orgs = self._stage(asked.filter((F.col("command") == "organizer") & (F.col("secret") == self.secret))
                           .groupBy(F.col("newlogin").alias("login")).agg(F.min_by(claim, "seq").alias("c"))
                           .select("login", "c.*"), "organizer_claims")
        callers = (self.prior_users.filter("role = 'org'").select("login", "pssw", F.lit(BEFORE_LOG).alias("seq"))
                   .unionByName(orgs).select(F.col("login").alias("caller"), F.col("pssw").alias("_ap"), F.col("seq").alias("_as")))
        users = asked.filter(F.col("command") == "user")
        users = users.join(callers, (users["login"] == callers["caller"]) & (F.col("password") == F.col("_ap"))
                           & (F.col("_as") < F.col("seq")))
        claims = self._stage(
            users.select("seq", F.col("newlogin").alias("login"), F.col("newpassword").alias("pssw"),
                         F.lit("usr").alias("role"), "caller")
            .unionByName(orgs.select("seq", "login", "pssw", F.lit("org").alias("role"), F.lit(None).cast("string").alias("caller"))),
            "account_claims")
        asked.unpersist()
        return claims

    def _lost_logins(self) -> DataFrame | None:
        """Logins that a user took before an organizer claimed them, or None if there are none.

        A contest is a user claim on a login that an organizer claims later.  It
        counts only if its caller did become an organizer, which may depend on
        another contest, over the caller's own login.  A caller's organizer claim
        always comes before the claims they make, so contests never depend on each
        other in a circle, and every round settles those whose callers are certain.
        """
        later = self._claims.filter("role = 'org'").select("login", F.col("seq").alias("_org"))
        contests = self._claims.filter("role = 'usr'").join(later, "login").filter(F.col("seq") < F.col("_org"))
        contests = self._stage(contests.select("caller", "login").distinct(), "contests")
        lost = None
        while not contests.isEmpty():
            uncertain = contests.select(F.col("login").alias("caller"))
            taken = self._stage(contests.join(uncertain, "caller", "left_anti").select("login").distinct(), "lost_logins")
            lost = taken if lost is None else lost.unionByName(taken)
            contests = self._stage(contests.join(taken, "login", "left_anti")
                                   .join(taken.select(F.col("login").alias("caller")), "caller", "left_anti"), "contests")
        return lost

    @cached_property
    def accounts(self) -> DataFrame:
        """Every account with ``since``: the seq that created it (stored ones: before the log)."""
        prior = self.prior_users.select("login", "pssw", "role", F.lit(BEFORE_LOG).alias("since"))
        if self.created is not None:
            return prior.unionByName(self.created.select("login", "pssw", "role", F.col("created_seq").alias("since")))
        claims, lost = self._claims, self._lost_logins()
        if lost is not None:
            claims = claims.join(lost.select(F.col("login").alias("caller")), "caller", "left_anti")
        first = claims.groupBy("login").agg(F.min_by(F.struct("pssw", "role", F.col("seq").alias("since")), "seq").alias("c"))
        return prior.unionByName(self._stage(first.select("login", "c.*"), "created_accounts"))

    def new_users(self) -> DataFrame:
        return self.accounts.filter(F.col("since") != BEFORE_LOG).select(
            "login", "pssw", "role", F.col("since").alias("created_seq"))

    # ------------------------------------------------------------------ events

    @cached_property
    def event_table(self) -> DataFrame:
        """Every event with ``since`` (stored ones: before the log)."""
        prior = self.prior_events.select("event_id", "begin_ts", "end_ts", F.lit(BEFORE_LOG).alias("since"))
        valid = (self._allowed("event", "org")
                 .select("seq", F.col("eventname").alias("event_id"), F.col("start_ts").alias("begin_ts"),
                         F.col("end_ts")))
        valid = valid.join(prior.select("event_id"), "event_id", "left_anti")
        first = valid.groupBy("event_id").agg(F.min_by(F.struct("seq", "begin_ts", "end_ts"), "seq").alias("c"))
        created = first.select("event_id", "c.begin_ts", "c.end_ts", F.col("c.seq").alias("since"))
        return self._stage(prior.unionByName(created), "events")

    def new_events(self) -> DataFrame:
        return self.event_table.filter(F.col("since") != BEFORE_LOG).select(
            "event_id", "begin_ts", "end_ts", F.col("since").alias("created_seq"))

    def _with_event(self, cmds: DataFrame) -> DataFrame:
        """Add the event named by ``eventname`` if it existed before the command (``known``)."""
        ev = self.event_table.select(F.col("event_id").alias("_ev"), F.col("begin_ts").alias("_eb"),
                                     F.col("end_ts").alias("_ee"), F.col("since").alias("_es"))
        # An empty event name means no event, even where a stored event has that name.
        j = cmds.join(ev, (F.nullif(cmds["eventname"], F.lit("")) == ev["_ev"]) & (ev["_es"] < cmds["seq"]), "left")
        inside = F.col("start_ts").between(F.col("_eb"), F.col("_ee"))
        return (j.withColumn("known", F.col("_ev").isNotNull())
                .withColumn("inside", F.coalesce(inside, F.lit(False)))
                .drop("_ev", "_eb", "_ee", "_es"))

    # ------------------------------------------------------------------ talks

    @cached_property
    def talk_commands(self) -> DataFrame:
        """Authorized, fully parsed talk commands with event and speaker checks."""
        cmds = self._with_event(self._allowed("talk", "org"))
        spk = self.accounts.select(F.col("login").alias("_sp"), F.col("since").alias("_ss"))
        cmds = cmds.join(spk, (cmds["speakerlogin"] == spk["_sp"]) & (spk["_ss"] < cmds["seq"]), "left")
        grade_ok = F.coalesce(F.col("grade").between(0, 10), F.lit(False))
        no_event = F.col("eventname") == ""
        return (cmds.withColumn("speaker_ok", F.col("_sp").isNotNull()).drop("_sp", "_ss")
                .withColumn("grade_ok", grade_ok)
                .withColumn("creates", grade_ok & F.col("speaker_ok") & (no_event | (F.col("known") & F.col("inside")))))

    @cached_property
    def proposal_commands(self) -> DataFrame:
        return self._allowed("proposal", "usr")

    @cached_property
    def reject_commands(self) -> DataFrame:
        return self._allowed("reject", "org")

    @cached_property
    def talk_creators(self) -> DataFrame:
        """Every talk id with ``since`` (its creating seq; stored talks: before the log)."""
        t = self.talk_commands.filter("creates").select(
            "seq", "ingest_ts", F.col("talk").alias("talk_id"), "title", "start_ts", "room",
            F.col("speakerlogin").alias("speaker"),
            F.when(F.col("eventname") != "", F.col("eventname")).alias("event_id"),
            F.lit("accepted").alias("status"))
        p = self.proposal_commands.select(
            "seq", "ingest_ts", F.col("talk").alias("talk_id"), "title", "start_ts",
            F.lit(None).cast("int").alias("room"), F.col("login").alias("speaker"),
            F.lit(None).cast("string").alias("event_id"), F.lit("proposed").alias("status"))
        cands = t.unionByName(p).join(self.prior_talks.select("talk_id"), "talk_id", "left_anti")
        first = cands.groupBy("talk_id").agg(F.min_by(F.struct(*[c for c in cands.columns if c != "talk_id"]),
                                                      "seq").alias("c"))
        created = first.select("talk_id", "c.*").withColumnRenamed("seq", "since")
        prior = self.prior_talks.select("talk_id", F.lit(BEFORE_LOG).alias("since"))
        return self._stage(created.unionByName(prior, allowMissingColumns=True), "talks_created")

    def _with_talk(self, cmds: DataFrame) -> DataFrame:
        """Add ``exists``: the talk id was created before the command, and ``creator``."""
        tc = self.talk_creators.select(F.col("talk_id").alias("_tid"), F.col("since").alias("_ts"))
        j = cmds.join(tc, cmds["talk"] == tc["_tid"], "left")
        return (j.withColumn("exists", F.coalesce(F.col("_ts") < F.col("seq"), F.lit(False)))
                .withColumn("creator", F.coalesce(F.col("_ts") == F.col("seq"), F.lit(False)))
                .drop("_tid", "_ts"))

    @cached_property
    def status_changes(self) -> DataFrame:
        """(talk_id, seq, status) for every command that set a talk's status, creators included."""
        t = self._with_talk(self.talk_commands)
        acc_t = t.filter(F.col("exists") & ~F.col("known") & F.col("grade_ok"))
        p = self._with_talk(self.proposal_commands).filter("exists")
        r = self._with_talk(self.reject_commands).filter("exists")
        created = self.talk_creators.filter(F.col("since") != BEFORE_LOG).select(
            "talk_id", F.col("since").alias("seq"), "status")
        return (created
                .unionByName(acc_t.select(F.col("talk").alias("talk_id"), "seq", F.lit("accepted").alias("status")))
                .unionByName(p.select(F.col("talk").alias("talk_id"), "seq", F.lit("accepted").alias("status")))
                .unionByName(r.select(F.col("talk").alias("talk_id"), "seq", F.lit("rejected").alias("status"))))

    def talk_status_history(self) -> DataFrame:
        """Every talk's status over time: talk_id, status, from_seq, to_seq (null for the last period).

        A stored talk's first period starts at its own created_seq, before
        every log line.  Setting the status a talk already has starts no period.
        """
        stored = self.prior_talks.select("talk_id", F.lit(BEFORE_LOG).alias("_at"), "status",
                                         F.col("created_seq").alias("from_seq")).dropDuplicates(["talk_id"])
        changes = self.status_changes.select("talk_id", F.col("seq").alias("_at"), "status",
                                             F.col("seq").alias("from_seq"))
        in_order = Window.partitionBy("talk_id").orderBy("_at")
        starts = (F.row_number().over(in_order) == 1) | ~F.lag("status").over(in_order).eqNullSafe(F.col("status"))
        periods = stored.unionByName(changes).withColumn("_starts", starts).filter("_starts")
        return periods.select("talk_id", "status", "from_seq", F.lead("from_seq").over(in_order).alias("to_seq"))

    def talk_status(self) -> DataFrame:
        """Current status and the seq that last set it, for every talk (stored or created)."""
        last = self.status_changes.groupBy("talk_id").agg(
            F.max_by("status", "seq").alias("_st"), F.max("seq").alias("_ls"))
        prior = self.prior_talks.select("talk_id", "status", "created_seq")
        created = self.talk_creators.filter(F.col("since") != BEFORE_LOG).select("talk_id")
        ids = prior.select("talk_id", "status", "created_seq").unionByName(
            created.select("talk_id", F.lit(None).cast("string").alias("status"),
                           F.lit(None).cast("long").alias("created_seq")))
        j = ids.join(last, "talk_id", "left")
        return j.select("talk_id", F.when(F.col("_ls").isNotNull(), F.col("_st")).otherwise(F.col("status"))
                        .alias("status"), F.coalesce("_ls", "created_seq").alias("last_seq"))

    def replay_talks(self) -> DataFrame:
        st = self.talk_status().select("talk_id", F.col("status").alias("_new"))
        prior = self.prior_talks.join(st, "talk_id", "left").withColumn("status", F.coalesce("_new", "status")).drop("_new")
        created = (self.talk_creators.filter(F.col("since") != BEFORE_LOG).drop("status")
                   .join(st, "talk_id")
                   .select("talk_id", "title", "start_ts", "room", "speaker", "event_id",
                           F.col("ingest_ts").alias("register_ts"), F.col("_new").alias("status"),
                           F.col("since").alias("created_seq")))
        return prior.select(*created.columns).unionByName(created)

    def reproposals(self) -> DataFrame:
        """Proposals that accepted an already existing talk, with the existing talk's speaker."""
        p = self._with_talk(self.proposal_commands).filter("exists")
        speakers = (self.prior_talks.select("talk_id", "speaker")
                    .unionByName(self.talk_creators.filter(F.col("since") != BEFORE_LOG).select("talk_id", "speaker")))
        return (p.join(speakers, p["talk"] == speakers["talk_id"])
                .select("seq", "talk_id", "login", "speaker"))

    # ------------------------------------------------------------------ facts

    def new_registrations(self) -> DataFrame:
        cmds = self._allowed("register_user_for_event", "usr")
        ev = self.event_table.select(F.col("event_id").alias("eventname"), F.col("since").alias("_es"))
        ok = cmds.join(ev, "eventname").filter(F.col("_es") < F.col("seq"))
        return ok.select(F.col("login").alias("user_id"), F.col("eventname").alias("event_id"), "seq")

    def replay_registrations(self) -> DataFrame:
        return self.prior_registrations.select("user_id", "event_id", "seq").unionByName(self.new_registrations())

    def new_attendance(self) -> DataFrame:
        ok = self._with_talk(self._allowed("attendance", "usr")).filter("exists")
        return ok.select(F.col("login").alias("user_id"), F.col("talk").alias("talk_id"), "seq")

    def replay_attendance(self) -> DataFrame:
        return self.prior_attendance.select("user_id", "talk_id", "seq").unionByName(self.new_attendance())

    def new_grades(self) -> DataFrame:
        ev = self._with_talk(self._allowed("evaluation", "usr")).filter(F.col("exists") & F.col("grade").between(0, 10))
        t = self._with_talk(self.talk_commands).filter(
            F.col("grade_ok") & (F.col("creator") | (F.col("exists") & ~(F.col("known") & F.col("inside")))))
        cols = [F.col("login").alias("user_id"), F.col("talk").alias("talk_id"), "grade", "seq"]
        return ev.select(*cols).unionByName(t.select(*cols))

    # ------------------------------------------------------------------ friendships

    def new_requests(self) -> DataFrame:
        """Valid friend requests from the log: (sender, receiver, seq)."""
        rcv = self.accounts.select(F.col("login").alias("login2"), F.col("since").alias("_rs"))
        ok = self._allowed("friends", "usr").join(rcv, "login2").filter(F.col("_rs") < F.col("seq"))
        return ok.select(F.col("login").alias("sender"), F.col("login2").alias("receiver"), "seq")

    @cached_property
    def valid_requests(self) -> DataFrame:
        """Stored waiting requests plus valid friend requests from the log."""
        return self._stage(self.prior_requests.select("sender", "receiver", "seq").unionByName(self.new_requests()), "requests")

    @cached_property
    def _pairs(self) -> DataFrame:
        return requests_by_pair(self.valid_requests, self.prior_friendships)

    @cached_property
    def new_friendships(self) -> DataFrame:
        """Friendships completed by the log: (user1, user2, created_seq)."""
        return completed_friendships(self.valid_requests, self._pairs)

    def replay_pending_requests(self) -> DataFrame:
        pairs = self._pairs
        friends_now = pairs.filter(
            F.col("was_friends")
            | ((F.col("a") != F.col("b")) & F.col("first_ab").isNotNull() & F.col("first_ba").isNotNull())
            | ((F.col("a") == F.col("b")) & (F.col("n") >= 2))).select("a", "b")
        req = self.valid_requests.withColumns({"a": F.least("sender", "receiver"), "b": F.greatest("sender", "receiver")})
        return req.join(friends_now, ["a", "b"], "left_anti").select("sender", "receiver", "seq")

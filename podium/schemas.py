"""Fixed schemas of the stored tables and the command log.

Column names and types, in order, as every job reads and writes them.
Timestamps are wall-clock values without a zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(("login", _S), ("pssw", _S), ("role", _S), ("created_seq", _L))
EVENTS = _schema(("event_id", _S), ("begin_ts", _TS), ("end_ts", _TS), ("created_seq", _L))
TALKS = _schema(("talk_id", _S), ("title", _S), ("start_ts", _TS), ("room", _I),
                ("speaker", _S), ("event_id", _S), ("register_ts", _TS),
                ("status", _S), ("created_seq", _L))
GRADES = _schema(("user_id", _S), ("talk_id", _S), ("grade", _I), ("seq", _L))
REGISTRATIONS = _schema(("user_id", _S), ("event_id", _S), ("seq", _L))
ATTENDANCE = _schema(("user_id", _S), ("talk_id", _S), ("seq", _L))
REQUESTS = _schema(("sender", _S), ("receiver", _S), ("seq", _L))
FRIENDSHIPS = _schema(("user1", _S), ("user2", _S), ("created_seq", _L))
COMMAND_LOG = _schema(("seq", _L), ("ingest_ts", _TS), ("line", _S))

# Stored table name -> fixed schema, in the order reports list them.
STATE_TABLES: dict[str, T.StructType] = {
    "conf_users": USERS,
    "conf_event": EVENTS,
    "conf_talk": TALKS,
    "user_evals_talk": GRADES,
    "user_registered_for_event": REGISTRATIONS,
    "user_attends_talk": ATTENDANCE,
    "user_proposes_friends": REQUESTS,
    "user_likes_user": FRIENDSHIPS,
}

TABLES: dict[str, T.StructType] = {**STATE_TABLES, "command_log": COMMAND_LOG}

# Role and status domains.
ROLES = ("usr", "org")
STATUSES = ("accepted", "proposed", "rejected")
GRADE_MIN, GRADE_MAX = 0, 10

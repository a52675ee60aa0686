"""Plain-Python readings of the command protocol, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

from podium.functions.catalog import COMMANDS, INT_ARGS, READ_COMMANDS, TS_ARGS, WRITE_COMMANDS


class _Obj(list):
    """A JSON object as its ordered (name, value) pairs."""


class _Number(str):
    """A JSON number as it is spelled."""


def _no_constants(name):
    raise ValueError(name)


def decode(line):
    """(command, args, malformed) by the protocol's definition."""
    if line is None:
        return None, None, True
    try:
        top = json.loads(line, object_pairs_hook=_Obj, parse_constant=_no_constants,
                         parse_int=_Number, parse_float=_Number)
    except ValueError:
        return None, None, True
    if not isinstance(top, _Obj) or not top:
        return None, None, True
    command, body = top[0]
    if not isinstance(body, _Obj):
        return None, None, True
    args = {}
    for k, v in body:
        if not isinstance(v, str):
            return None, None, True
        args[k] = str(v)
    return command, args, False


def parse_int(s):
    if s is None or not re.fullmatch(r" *[+-]?[0-9]+ *", s):
        return None
    v = int(s.strip())
    return v if -2**31 <= v < 2**31 else None


def parse_ts(s):
    import datetime as dt
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?", s)
    if not m:
        return None
    y, _, mo, d, h, mi, sec = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0))
    except ValueError:
        return None


def typed(command, args):
    """(kind, login, start_ts, end_ts, room, grade, limit_n, bad_argument)."""
    kind = "write" if command in WRITE_COMMANDS else "read" if command in READ_COMMANDS else "unknown"
    login = args.get("login1") if command == "friends" else args.get("login")
    if kind == "unknown":
        return kind, login, None, None, None, None, None, False
    sig = COMMANDS[command]
    bad = False
    for a in sig:
        if a not in args:
            bad = True
        elif a in INT_ARGS and parse_int(args[a]) is None:
            bad = True
        elif a in TS_ARGS and parse_ts(args[a]) is None:
            bad = True
    start = parse_ts(args.get("timestamp")) if command == "day_plan" else (
        parse_ts(args.get("start_timestamp")) if "start_timestamp" in sig else None)
    end = parse_ts(args.get("end_timestamp")) if "end_timestamp" in sig else None
    room = parse_int(args.get("room")) if "room" in sig else None
    grade = (parse_int(args.get("initial_evaluation")) if command == "talk"
             else parse_int(args.get("rating")) if command == "evaluation" else None)
    limit_n = parse_int(args.get("limit")) if "limit" in sig else None
    return kind, login, start, end, room, grade, limit_n, bad

"""A sequential, line-by-line model of the platform's write commands.

It applies each command in seq order to in-memory state, the way the
application does, and is the reference the set-based Spark replay is
checked against.
"""

from __future__ import annotations

from tests import log_model


def _auth(users, login, password, role):
    u = users.get(login)
    if u is None or password is None or u["pssw"] != password:
        return False
    return u["role"] in ("usr", "org") if role is None else u["role"] == role


def _answer(c, a, login, start, end, limit_n, ts, talks, regs, att, friends, grades, users):
    """Rows a report request gets from the current state, as dicts in answer order."""
    acc = {k: t for k, t in talks.items() if t["status"] == "accepted"}

    def friends_of(u):
        out = set()
        for pair in friends:
            if u in pair:
                rest = set(pair) - {u}
                out.add(rest.pop() if rest else u)
        return out

    def cut(rows):
        return rows if limit_n is None or limit_n <= 0 else rows[:limit_n]

    if c == "attended_talks":
        return [{"talk": r["talk_id"], "start_timestamp": acc[r["talk_id"]]["start_ts"],
                 "title": acc[r["talk_id"]]["title"], "room": acc[r["talk_id"]]["room"]}
                for r in att if r["user_id"] == login and r["talk_id"] in acc]
    if c == "user_plan":
        rows = [t for r in regs if r["user_id"] == login for t in acc.values()
                if t["event_id"] == r["event_id"] and t["start_ts"] >= ts]
        rows.sort(key=lambda t: (t["start_ts"], t["talk_id"]))
        return [{"login": login, "talk": t["talk_id"], "start_timestamp": t["start_ts"], "title": t["title"],
                 "room": t["room"]} for t in cut(rows)]
    if c == "friends_events":
        fr = friends_of(login)
        return [{"login": login, "event": r["event_id"], "friendlogin": r["user_id"]}
                for r in regs if r["user_id"] in fr and r["event_id"] == a["event"]]
    if c == "day_plan":
        rows = sorted((t for t in acc.values() if t["start_ts"].date() == start.date()),
                      key=lambda t: (t["room"] is None, t["room"] or 0, t["start_ts"], t["talk_id"]))
        return [{"talk": t["talk_id"], "start_timestamp": t["start_ts"], "title": t["title"], "room": t["room"]}
                for t in rows]
    if c == "friends_talks":
        fr = friends_of(login)
        rows = sorted((t for t in acc.values() if t["speaker"] in fr and start <= t["start_ts"] <= end),
                      key=lambda t: (t["start_ts"], t["talk_id"]))
        return [{"talk": t["talk_id"], "speakerlogin": t["speaker"], "start_timestamp": t["start_ts"],
                 "title": t["title"], "room": t["room"]} for t in cut(rows)]

    def shown(t, *extra):
        names = {"talk": "talk_id", "speakerlogin": "speaker", "start_timestamp": "start_ts", "title": "title", "room": "room"}
        return {k: t[names[k]] for k in ("talk", "start_timestamp", "title", *extra)}

    def best(metric, rows):
        return sorted((k for k in rows if metric.get(k) is not None), key=lambda k: (-metric[k], k))

    attendees = {}
    for r in att:
        if r["user_id"] is not None:
            attendees.setdefault(r["talk_id"], set()).add(r["user_id"])
    if c in ("best_talks", "most_popular_talks"):
        if c == "best_talks":
            given = {}
            for g in grades:
                u = g["user_id"]
                counts = a["all"] == "1" or (u is not None and (u in attendees.get(g["talk_id"], ())
                                                                or users.get(u, {}).get("role") == "org"))
                if g["grade"] is not None and 0 <= g["grade"] <= 10 and counts:
                    given.setdefault(g["talk_id"], []).append(g["grade"])
            metric = {k: sum(v) / len(v) for k, v in given.items()}
        else:
            metric = {k: len(v) for k, v in attendees.items()}
        rows = best(metric, [k for k, t in acc.items() if start <= t["start_ts"] <= end])
        return [shown(acc[k], "room") for k in cut(rows)]
    if c == "abandoned_talks":
        registered = {}
        for r in regs:
            if r["user_id"] is not None:
                registered.setdefault(r["event_id"], set()).add(r["user_id"])
        metric = {k: len(registered.get(t["event_id"], set()) - attendees.get(k, set())) if t["event_id"] is not None else 0
                  for k, t in acc.items()}
        return [{**shown(acc[k], "room"), "number": metric[k]} for k in cut(best(metric, acc))]
    if c == "recently_added_talks":
        rows = sorted((t for t in talks.values() if t["status"] in ("accepted", "proposed")), key=lambda t: t["talk_id"])
        rows.sort(key=lambda t: (t["register_ts"], t["created_seq"]), reverse=True)
        return [shown(t, "speakerlogin", "room") for t in cut(rows)]
    if c == "rejected_talks":
        everyones = users[login]["role"] == "org"
        return [shown(t, "speakerlogin") for t in talks.values()
                if t["status"] == "rejected" and (everyones or t["speaker"] == login)]
    if c == "proposals":
        return [shown(t, "speakerlogin") for t in talks.values() if t["status"] == "proposed"]
    return None


def replay(log_rows, prior, secret, answers=None):
    """Apply log rows (seq, ingest_ts, line) over ``prior`` (table -> list of dicts).

    Returns (tables, outcomes): tables as lists of tuples in stored column
    order, outcomes as {seq: (status, reason)}.
    """
    users = {r["login"]: dict(r) for r in prior["conf_users"]}
    events = {r["event_id"]: dict(r) for r in prior["conf_event"]}
    talks = {}
    for r in prior["conf_talk"]:
        talks.setdefault(r["talk_id"], dict(r))
    grades = [dict(r) for r in prior["user_evals_talk"]]
    regs = [dict(r) for r in prior["user_registered_for_event"]]
    att = [dict(r) for r in prior["user_attends_talk"]]
    pending = [dict(r) for r in prior["user_proposes_friends"]]
    likes = [dict(r) for r in prior["user_likes_user"]]
    friends = {frozenset((r["user1"], r["user2"])) for r in likes}
    out = {}
    seen = {}
    for seq, ts, line in log_rows:
        seen.setdefault(seq, (seq, ts, line))
    for seq, ts, line in sorted(seen.values(), key=lambda r: r[0]):
        c, a, malformed = log_model.decode(line)
        if malformed:
            out[seq] = ("ERROR", "malformed")
            continue
        kind, login, start, end, room, grade, limit_n, bad = log_model.typed(c, a)
        if kind == "unknown":
            out[seq] = ("OK", "no_effect") if c == "open" else ("NOT IMPLEMENTED", "not_implemented")
            continue
        pw = a.get("password")
        from podium.functions.catalog import REQUIRED_ROLE
        if c == "organizer":
            ok = a.get("secret") == secret
        elif c in REQUIRED_ROLE:
            need = REQUIRED_ROLE[c]
            ok = _auth(users, login, pw, None if need == "either" else need)
        else:
            ok = True
        if not ok:
            out[seq] = ("ERROR", "unauthorized")
            continue
        if bad:
            out[seq] = ("ERROR", "bad_argument")
            continue
        res = ("OK", None)
        if kind == "read":
            if answers is not None:
                rows = _answer(c, a, login, start, end, limit_n, ts, talks, regs, att, friends, grades, users)
                if rows is not None:
                    answers[seq] = (c, rows)
        elif c in ("organizer", "user"):
            nl = a["newlogin"]
            if nl in users:
                res = ("ERROR", "duplicate_key")
            else:
                users[nl] = {"login": nl, "pssw": a["newpassword"], "role": "org" if c == "organizer" else "usr",
                             "created_seq": seq}
        elif c == "event":
            en = a["eventname"]
            if en in events:
                res = ("ERROR", "duplicate_key")
            else:
                events[en] = {"event_id": en, "begin_ts": start, "end_ts": end, "created_seq": seq}
        elif c == "talk":
            tid, en = a["talk"], a["eventname"]
            ev = events.get(en) if en != "" else None
            known = ev is not None
            inside = known and ev["begin_ts"] <= start <= ev["end_ts"]
            gok = 0 <= grade <= 10
            if tid not in talks:
                if known and not inside:
                    res = ("ERROR", "outside_event")
                elif not gok:
                    res = ("ERROR", "grade_range")
                elif en != "" and not known:
                    res = ("ERROR", "missing_parent")
                elif a["speakerlogin"] not in users:
                    res = ("ERROR", "missing_parent")
                else:
                    talks[tid] = {"talk_id": tid, "title": a["title"], "start_ts": start, "room": room,
                                  "speaker": a["speakerlogin"], "event_id": en if en != "" else None,
                                  "register_ts": ts, "status": "accepted", "created_seq": seq}
                    grades.append({"user_id": login, "talk_id": tid, "grade": grade, "seq": seq})
            elif not gok:
                res = ("ERROR", "grade_range")
            elif inside:
                res = ("ERROR", "duplicate_key")
            elif known:
                res = ("OK", "grade_only")
                grades.append({"user_id": login, "talk_id": tid, "grade": grade, "seq": seq})
            else:
                talks[tid]["status"] = "accepted"
                grades.append({"user_id": login, "talk_id": tid, "grade": grade, "seq": seq})
        elif c == "proposal":
            tid = a["talk"]
            if tid in talks:
                talks[tid]["status"] = "accepted"
                res = ("OK", "reproposal_accepted")
            else:
                talks[tid] = {"talk_id": tid, "title": a["title"], "start_ts": start, "room": None,
                              "speaker": login, "event_id": None, "register_ts": ts, "status": "proposed",
                              "created_seq": seq}
        elif c == "reject":
            tid = a["talk"]
            if tid in talks:
                talks[tid]["status"] = "rejected"
            else:
                res = ("OK", "no_effect")
        elif c == "register_user_for_event":
            if a["eventname"] in events:
                regs.append({"user_id": login, "event_id": a["eventname"], "seq": seq})
            else:
                res = ("ERROR", "missing_parent")
        elif c == "attendance":
            if a["talk"] in talks:
                att.append({"user_id": login, "talk_id": a["talk"], "seq": seq})
            else:
                res = ("ERROR", "missing_parent")
        elif c == "evaluation":
            if not 0 <= grade <= 10:
                res = ("ERROR", "grade_range")
            elif a["talk"] not in talks:
                res = ("ERROR", "missing_parent")
            else:
                grades.append({"user_id": login, "talk_id": a["talk"], "grade": grade, "seq": seq})
        elif c == "friends":
            rcv = a["login2"]
            if rcv not in users:
                res = ("ERROR", "missing_parent")
            elif frozenset((login, rcv)) in friends:
                res = ("OK", "no_effect")
            elif any(p["sender"] == rcv and p["receiver"] == login for p in pending):
                friends.add(frozenset((login, rcv)))
                likes.append({"user1": login, "user2": rcv, "created_seq": seq})
                pending = [p for p in pending if frozenset((p["sender"], p["receiver"])) != frozenset((login, rcv))]
            else:
                pending.append({"sender": login, "receiver": rcv, "seq": seq})
        out[seq] = res

    def rows(items, cols):
        return [tuple(r[c] for c in cols) for r in items]

    tables = {
        "conf_users": rows(users.values(), ["login", "pssw", "role", "created_seq"]),
        "conf_event": rows(events.values(), ["event_id", "begin_ts", "end_ts", "created_seq"]),
        "conf_talk": rows(talks.values(), ["talk_id", "title", "start_ts", "room", "speaker", "event_id",
                                           "register_ts", "status", "created_seq"]),
        "user_evals_talk": rows(grades, ["user_id", "talk_id", "grade", "seq"]),
        "user_registered_for_event": rows(regs, ["user_id", "event_id", "seq"]),
        "user_attends_talk": rows(att, ["user_id", "talk_id", "seq"]),
        "user_proposes_friends": rows(pending, ["sender", "receiver", "seq"]),
        "user_likes_user": rows(likes, ["user1", "user2", "created_seq"]),
    }
    return tables, out

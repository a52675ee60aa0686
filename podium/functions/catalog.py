"""The platform's command set: names, arguments, kinds and required roles.

Each command line is ``{"<command>": {<argument>: <string>, ...}}``.  This
table is the application's fixed protocol; it is small and constant, so
jobs turn it into a literal lookup (a CASE over command names) rather than
a joined table.
"""

from __future__ import annotations

# Write commands and the arguments each one names, credentials included.
WRITE_COMMANDS: dict[str, tuple[str, ...]] = {
    "organizer": ("secret", "newlogin", "newpassword"),
    "user": ("login", "password", "newlogin", "newpassword"),
    "event": ("login", "password", "eventname", "start_timestamp", "end_timestamp"),
    "talk": ("login", "password", "speakerlogin", "talk", "title", "start_timestamp", "room",
             "initial_evaluation", "eventname"),
    "register_user_for_event": ("login", "password", "eventname"),
    "attendance": ("login", "password", "talk"),
    "evaluation": ("login", "password", "talk", "rating"),
    "reject": ("login", "password", "talk"),
    "proposal": ("login", "password", "talk", "title", "start_timestamp"),
    "friends": ("login1", "password", "login2"),
}

# Report requests and their arguments.
READ_COMMANDS: dict[str, tuple[str, ...]] = {
    "user_plan": ("login", "limit"),
    "day_plan": ("timestamp",),
    "best_talks": ("start_timestamp", "end_timestamp", "limit", "all"),
    "most_popular_talks": ("start_timestamp", "end_timestamp", "limit"),
    "attended_talks": ("login", "password"),
    "abandoned_talks": ("login", "password", "limit"),
    "recently_added_talks": ("limit",),
    "rejected_talks": ("login", "password"),
    "proposals": ("login", "password"),
    "friends_talks": ("login", "password", "start_timestamp", "end_timestamp", "limit"),
    "friends_events": ("login", "password", "event"),
}

COMMANDS: dict[str, tuple[str, ...]] = {**WRITE_COMMANDS, **READ_COMMANDS}

# Arguments parsed as integers and as timestamps (wherever they occur).
INT_ARGS = ("room", "initial_evaluation", "rating", "limit")
TS_ARGS = ("start_timestamp", "end_timestamp", "timestamp")

# Role a credentialed command requires; "either" accepts usr or org.
REQUIRED_ROLE: dict[str, str] = {
    "user": "org", "event": "org", "talk": "org", "reject": "org",
    "abandoned_talks": "org", "proposals": "org",
    "register_user_for_event": "usr", "attendance": "usr", "evaluation": "usr",
    "proposal": "usr", "friends": "usr", "attended_talks": "usr",
    "friends_talks": "usr", "friends_events": "usr",
    "rejected_talks": "either",
}

"""Column expressions for decoding command lines and parsing their arguments.

Everything here is a built-in Spark expression, so decoding stays inside
whole-stage code generation and never leaves the JVM.

A line is well formed when it is one JSON object (JSON white space around
it allowed) whose first member's value is an object whose member values are
strings or numbers.  The command is the first member's name; later
top-level members are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.catalog import COMMANDS, INT_ARGS, READ_COMMANDS, TS_ARGS, WRITE_COMMANDS

# Strict JSON: no single quotes, comments, unquoted names, NaN or leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
# The start of a line whose first member's value is an object.  Possessive
# repeats keep no way back, so very long names cannot exhaust the stack.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_COMMAND_START = r'^[ \t\r\n]*+\{[ \t\r\n]*+' + _STRING + r'[ \t\r\n]*+:[ \t\r\n]*+\{'
# A whole line with one command whose arguments are all strings, without escapes or control characters.
_PLAIN_STRING = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_ARG = _PLAIN_STRING + ' ?: ?' + _PLAIN_STRING
_PLAIN_LINE = r'^\{' + _PLAIN_STRING + r' ?: ?\{' + _PLAIN_ARG + '(?:, ?' + _PLAIN_ARG + r')*+\}\}\z'
# The next number outside a string, with everything before it.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|' + _STRING + r')*+)(-?[0-9][0-9.eE+-]*+)'


def decode_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``command``, ``args`` and ``malformed`` decoded from column ``line``.

    Nearly all lines have string arguments without escapes only.  Such a
    line is told by its shape and parsed once.  Any other line is parsed as the first element of an array whose second element
    names a hash of the line.  Both must come back, so a line that holds
    anything beside one object, or closes the array itself, is caught.  The
    first member's value is then read twice: as variants, which tell whether
    every argument is a string or a number, and as text.  Parsing respells
    some numbers (``1e1``, ``7.50``), so lines with number arguments are
    parsed again with their numbers in quotes.  If an argument is named
    twice, the last value counts.

    Each parse is its own named column, referenced by name afterwards, so
    the optimizer keeps one evaluation per row instead of inlining a copy
    of the parse into every later expression.  The result leaves through a
    generator of one row, which keeps callers' filters from being moved
    below it with copies of the parses.
    """
    seal = F.hex(F.xxhash64(line))
    wrapped = F.when(F.col("_plain").isNull(), F.from_json(
        F.concat(F.lit("["), F.col(line), F.lit(',{"'), seal, F.lit('":""}]')), "array<map<string,string>>", STRICT_JSON))
    plain_line = F.when(F.regexp_like(F.col(line), F.lit(_PLAIN_LINE)),
                        F.from_json(F.col(line), "map<string,map<string,string>>", STRICT_JSON))
    sealed = (F.size("_parts") == 2) & F.map_contains_key(F.try_element_at("_parts", F.lit(2)), seal)

    def plain(kind: Column) -> Column:
        return kind.isin("STRING", "BIGINT", "DOUBLE") | kind.startswith("DECIMAL")

    names, values = F.map_keys("_args"), F.map_values("_args")
    distinct = F.array_distinct(names)
    last = F.map_from_arrays(distinct, F.transform(
        distinct, lambda n: F.try_element_at(F.reverse(values), F.array_position(F.reverse(names), n).cast("int"))))
    args = F.when(F.size(distinct) < F.size(names), last).otherwise(F.col("_args"))
    quoted = F.regexp_replace(F.col(line), F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))
    # Numbers too large for a double come back as the word Infinity, in quotes.
    has_number = F.exists("_kinds", lambda kind: kind != "STRING") | F.contains("_body", F.lit('Infinity"'))
    out = (df.withColumn("_plain", plain_line)
           .withColumn("_parts", wrapped)
           .withColumn("_top", F.when(F.coalesce(sealed, F.lit(False)), F.try_element_at("_parts", F.lit(1))))
           .withColumn("_cmd", F.try_element_at(F.map_keys("_top"), F.lit(1)))
           .withColumn("_body", F.try_element_at(F.map_values("_top"), F.lit(1)))
           .withColumn("_kinds", F.transform(F.map_values(F.from_json("_body", "map<string,variant>", STRICT_JSON)),
                                             F.schema_of_variant))
           .withColumn("_ok", F.coalesce(F.forall("_kinds", plain) & F.regexp_like(F.col(line), F.lit(_COMMAND_START)),
                                         F.lit(False)))
           .withColumn("_exact", F.when(F.col("_ok") & has_number, F.from_json(quoted, "map<string,string>", STRICT_JSON)))
           .withColumn("_text", F.coalesce(F.try_element_at(F.map_values("_exact"), F.lit(1)), "_body"))
           .withColumn("_args", F.coalesce(F.try_element_at(F.map_values("_plain"), F.lit(1)),
                                           F.when(F.col("_ok"), F.from_json("_text", "map<string,string>", STRICT_JSON)))))
    command = F.coalesce(F.try_element_at(F.map_keys("_plain"), F.lit(1)), F.when(F.col("_ok"), F.col("_cmd")))
    decoded = F.struct(command.alias("command"), args.alias("args"), (F.col("_plain").isNull() & ~F.col("_ok")).alias("malformed"))
    return out.select(*df.columns, F.inline(F.array(decoded)))


def arg(name: str) -> Column:
    """Argument ``name`` of the decoded ``args`` map, null when absent."""
    return F.try_element_at(F.col("args"), F.lit(name))


def has_arg(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("args"), F.lit(name)), F.lit(False))


def caller_login() -> Column:
    """The caller's login: argument ``login``, or ``login1`` for friends."""
    return F.when(F.col("command") == "friends", arg("login1")).otherwise(arg("login"))


def parse_int(c: Column) -> Column:
    """Integer with optional surrounding spaces and sign, ASCII digits only; else null."""
    return F.when(F.regexp_like(c, F.lit(r"^ *[+-]?[0-9]+ *$")), F.trim(c).try_cast("int"))


_TS_PATTERN = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?$"


def parse_ts(c: Column) -> Column:
    """Wall-clock timestamp in one of the accepted spellings; else null.

    Accepted: ``yyyy-MM-dd HH:mm:ss``, the same with ``T`` between date and
    time, without ``:ss``, or with ``/`` as the date separator.
    """
    canonical = F.concat(F.translate(F.substring(c, 1, 10), "/", "-"), F.lit(" "), F.substring(c, 12, 5),
                         F.when(F.length(c) == 16, F.lit(":00")).otherwise(F.substring(c, 17, 3)))
    return F.when(F.regexp_like(c, F.lit(_TS_PATTERN)), canonical.try_cast("timestamp_ntz"))


def command_kind(command: Column) -> Column:
    return (F.when(command.isin(*WRITE_COMMANDS), F.lit("write"))
            .when(command.isin(*READ_COMMANDS), F.lit("read"))
            .otherwise(F.lit("unknown")))


def _signature_has(name: str) -> Column:
    """True for rows whose command's signature names argument ``name``."""
    holders = [c for c, args in COMMANDS.items() if name in args]
    return F.col("command").isin(*holders) if holders else F.lit(False)


def parsed_arg_columns() -> dict[str, Column]:
    """Each integer and timestamp argument parsed once, as ``_int_<name>`` / ``_ts_<name>``."""
    out = {f"_int_{a}": parse_int(arg(a)) for a in INT_ARGS}
    out.update({f"_ts_{a}": parse_ts(arg(a)) for a in TS_ARGS})
    return out


def typed_arg_columns() -> dict[str, Column]:
    """Typed columns start_ts, end_ts, room, grade, limit_n and the bad_argument flag.

    Expects ``command``, ``args`` and the columns of ``parsed_arg_columns``
    (added in an earlier projection so each argument is parsed once).  A
    typed column is filled only for commands whose signature names its
    argument.
    """
    cmd = F.col("command")
    start = F.when(cmd == "day_plan", F.col("_ts_timestamp")).when(
        _signature_has("start_timestamp"), F.col("_ts_start_timestamp"))
    end = F.when(_signature_has("end_timestamp"), F.col("_ts_end_timestamp"))
    room = F.when(_signature_has("room"), F.col("_int_room"))
    grade = F.when(cmd == "talk", F.col("_int_initial_evaluation")).when(cmd == "evaluation", F.col("_int_rating"))
    limit_n = F.when(_signature_has("limit"), F.col("_int_limit"))

    missing = None
    for name, args in COMMANDS.items():
        lacks = F.lit(False)
        for a in args:
            if a in INT_ARGS:
                lacks = lacks | F.col(f"_int_{a}").isNull()
            elif a in TS_ARGS:
                lacks = lacks | F.col(f"_ts_{a}").isNull()
            else:
                lacks = lacks | ~has_arg(a)
        cond = cmd == name
        missing = F.when(cond, lacks) if missing is None else missing.when(cond, lacks)
    missing = missing.otherwise(F.lit(False))
    return {"start_ts": start, "end_ts": end, "room": room, "grade": grade, "limit_n": limit_n,
            "bad_argument": F.coalesce(missing, F.lit(False))}

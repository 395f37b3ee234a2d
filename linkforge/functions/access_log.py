"""Grammar of a web server's log line in built-in functions.

A line reads ``CLIENT IDENTITY USER [DD/Mon/YYYY:HH:MM:SS +hhmm] "REQUEST" STATUS SIZE
"REFERRER" "AGENT"``.  Inside quotes a backslash protects the next character.  Escapes are
first covered by as many neutral characters, so that no pattern has to step through
them, and each part is then cut out of the line as it was written.  A line is matched
once: the other parts are cut from what the patterns found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# Everything up to the opening quote of the request.
_HEAD = (
    r"^[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-5][0-9] [+-](?:[01][0-9]|2[0-3])[0-5][0-9]\] " + '"'
)
# Its time has 26 characters and stands before the last three.
_TIME_FROM_END, _TIME_LENGTH = 29, 26
# What follows it, with escapes covered.
_TAIL = r'^[^"]*" [0-9]{3} (?:[0-9]+|-) "[^"]*" "[^"]*"\z'
_ESCAPE, _COVER = r"(?s)\\.", "__"
# A request line of exactly three parts.
_REQUEST = r"^[^ ]+ [^ ]+ [^ ]+\z"


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later steps use often; as generated rows they aren't computed again for each use."""
    return rows.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def utc_time(time: Column) -> Column:
    """``DD/Mon/YYYY:HH:MM:SS +hhmm`` in UTC; NULL if it names no real date and time."""

    def number(start: int, length: int) -> Column:
        return F.substring(time, start, length).try_cast("int")

    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(time, 4, 3)).cast("int")
    local = F.try_make_timestamp_ntz(number(8, 4), month, number(1, 2), number(13, 2), number(16, 2), number(19, 2))
    sign = F.when(F.substring(time, 22, 1) == "-", F.lit(1)).otherwise(F.lit(-1))
    return local + F.make_dt_interval(F.lit(0), sign * number(23, 2), sign * number(25, 2), F.lit(0))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed parts of each ``line``; ``sound`` tells whether it has all of them."""
    rows = _computed(lines, _head=F.regexp_extract("line", _HEAD, 0))
    tail = F.when(F.col("_head") != "", F.substr("line", F.length("_head") + 1))
    rows = _computed(rows, _tail=tail, _time=utc_time(F.substring("_head", -_TIME_FROM_END, _TIME_LENGTH)))
    rows = _computed(rows, _covered=F.regexp_replace("_tail", _ESCAPE, _COVER))
    # Request, status and size, referrer, a space, agent.
    rows = _computed(
        rows,
        sound=F.coalesce(F.col("_covered").rlike(_TAIL) & F.col("_time").isNotNull(), F.lit(False)),
        _parts=F.split("_covered", '"'),
    )

    def length(part: int) -> Column:
        return F.length(F.get("_parts", F.lit(part)))

    # Two quotes stand between the request and the referrer, and two with a space before the agent.
    referrer_at = length(0) + length(1) + 3
    agent_at = referrer_at + length(2) + 3
    sound = F.col("sound")
    rows = _computed(
        rows,
        _request=F.when(sound, F.substr("_tail", F.lit(1), length(0))),
        _referrer=F.when(sound, F.substr("_tail", referrer_at, length(2))),
        _agent=F.when(sound, F.substr("_tail", agent_at, length(4))),
    )
    rows = _computed(rows, _words=F.when(F.col("_request").rlike(_REQUEST), F.split("_request", " ")))
    target = F.get("_words", F.lit(1))
    mark = F.instr(target, "?")
    return rows.select(
        *lines.columns,
        "sound",
        F.when(sound, F.substring_index("_head", " ", 1)).alias("client"),
        F.when(sound, F.col("_time")).alias("ts"),
        F.get("_words", F.lit(0)).alias("method"),
        F.substring_index(target, "?", 1).alias("path"),
        F.when(mark > 0, F.substr(target, mark + 1)).alias("query_string"),
        F.when(sound, F.substring(F.get("_parts", F.lit(1)), 2, 3).try_cast("int")).alias("http_status"),
        F.when(~F.col("_referrer").isin("-", ""), F.col("_referrer")).alias("referrer"),
        F.when(~F.col("_agent").isin("-", ""), F.col("_agent")).alias("agent"),
    )

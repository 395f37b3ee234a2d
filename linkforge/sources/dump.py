"""Parsing a text dump of a registry into the registry's types.

A dump line holds five texts.  ``entry`` is the text less surrounding spaces,
digits only, as BIGINT when it fits; ``op_time`` is the text less
surrounding spaces in the form ``YYYY-MM-DD HH:MM:SS`` naming a real date and
time.  Anything else parses to NULL; the other columns stay verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"
_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def parse_entry(text) -> Column:
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def parse_op_time(text) -> Column:
    t = F.trim(F.col(text) if isinstance(text, str) else text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DATETIME, i).cast("int")

    real_date = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    ok = t.rlike(_DATETIME) & real_date.isNotNull()
    return F.when(ok, F.make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)))


def parse_dump(dump: DataFrame) -> DataFrame:
    """Distinct raw lines with their parsed values.

    Columns: ``raw_entry``, ``raw_op_time`` (the texts), ``entry`` and
    ``op_time`` (parsed), ``long_link``, ``short_link_ID``, ``entry_source_ip``.
    """
    lines = dump.distinct()
    return lines.select(
        F.col("entry").alias("raw_entry"),
        F.col("op_time").alias("raw_op_time"),
        parse_entry("entry").alias("entry"),
        "long_link",
        "short_link_ID",
        parse_op_time("op_time").alias("op_time"),
        "entry_source_ip",
    )

"""Judging dump lines before merging them into the registry.

Outcome of a line, first match: ``bad_entry``, ``bad_op_time``,
``bad_long_link`` (NULL, '' or over 500 characters), ``bad_short_link_ID``
(not six of a-zA-Z0-9), ``bad_entry_source_ip`` (not a dotted quad),
``present`` (a registry row equals it in all five values), ``conflict`` (its
entry, case-free link or case-free code is held by a registry row or by
another line reaching this check; every member of such a group is
rejected), else ``imported``.

Each conflict key is settled by one aggregation over the union of the
candidate lines' keys and the registry's keys, so no key ever collects its
rows into one task; the verdict per key is then joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.functions.urls import is_ipv4

_CODE = r"^[a-zA-Z0-9]{6}\z"


def _keys() -> dict:
    """Conflict kinds and the key each compares."""
    return {"entry": F.col("entry"), "link": F.lower("long_link"), "code": F.lower("short_link_ID")}


def format_outcome() -> F.Column:
    link = F.col("long_link")
    return (
        F.when(F.col("entry").isNull(), F.lit("bad_entry"))
        .when(F.col("op_time").isNull(), F.lit("bad_op_time"))
        .when(link.isNull() | (link == "") | (F.length(link) > schemas.MAX_LINK_LENGTH), F.lit("bad_long_link"))
        .when(~F.coalesce(F.col("short_link_ID").rlike(_CODE), F.lit(False)), F.lit("bad_short_link_ID"))
        .when(~is_ipv4(F.col("entry_source_ip")), F.lit("bad_entry_source_ip"))
    )


def judge_import(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``outcome`` to parsed dump lines (see the module text)."""
    judged = lines.withColumn("outcome", format_outcome()).withColumn("_line", F.monotonically_increasing_id())
    judged = judged.checkpoint()
    present = judged.filter(F.col("outcome").isNull()).join(
        links.select(*schemas.LINK_COLUMNS).distinct(), schemas.LINK_COLUMNS, "left_semi"
    ).select("_line")
    candidates = judged.filter(F.col("outcome").isNull()).join(present, "_line", "left_anti")
    clashing = []
    for key in _keys().values():
        keyed = candidates.select(key.alias("k"))
        held = links.select(key.alias("k"))
        verdict = (
            keyed.withColumn("lines", F.lit(1)).withColumn("held", F.lit(0))
            .unionByName(held.withColumn("lines", F.lit(0)).withColumn("held", F.lit(1)))
            .groupBy("k")
            .agg(F.sum("lines").alias("lines"), F.sum("held").alias("held"))
            .filter((F.col("lines") > 0) & ((F.col("lines") > 1) | (F.col("held") > 0)))
            .select("k")
        )
        clashing.append(candidates.select("_line", key.alias("k")).join(verdict, "k", "left_semi").select("_line"))
    conflicts = reduce(DataFrame.unionByName, clashing).distinct()
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col("_present").isNotNull(), F.lit("present"))
        .when(F.col("_conflict").isNotNull(), F.lit("conflict"))
        .otherwise(F.lit("imported"))
    )
    return (
        judged.join(present.withColumn("_present", F.lit(True)), "_line", "left")
        .join(conflicts.withColumn("_conflict", F.lit(True)), "_line", "left")
        .withColumn("outcome", outcome)
        .drop("_line", "_present", "_conflict")
    )


def pair_conflicts(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Each parsed dump line paired with the registry rows it clashes with.

    Lines without a parsed entry or time, and lines equal to a registry row,
    are skipped.  One row per (line, registry row, kind).
    """
    usable = lines.filter(F.col("entry").isNotNull() & F.col("op_time").isNotNull()).join(
        links.select(*schemas.LINK_COLUMNS).distinct(), schemas.LINK_COLUMNS, "left_anti"
    )
    parts = []
    for kind, key in _keys().items():
        left = usable.select(
            F.col("raw_entry").alias("dump_entry"),
            F.col("long_link").alias("dump_long_link"),
            F.col("short_link_ID").alias("dump_short_link_ID"),
            key.alias("k"),
        ).filter(F.col("k").isNotNull())
        right = links.select(key.alias("k"), F.col("entry").alias("registry_entry"))
        parts.append(left.join(right, "k").select(
            "dump_entry", "dump_long_link", "dump_short_link_ID", F.lit(kind).alias("kind"), "registry_entry"
        ))
    return reduce(DataFrame.unionByName, parts)

"""Shortening day by day with codes that lengthen as the registry fills up.

A day's codes have the smallest length at which the registry's codes of that length and the
day's new URLs stay within a small share of the code space, and never fewer characters than
the day before.  How many URLs are new on a day doesn't depend on their codes, so the
lengths of all days follow from counts, and codes of all days are allocated together.

Only a URL that ends a day without a code changes what later days see.  Days up to the
first such day are then registered, and the later ones are planned again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.functions.urls import link_key
from linkforge.operators.allocation import allocate_codes, assign_entries, max_entry
from linkforge.operators.constraints import check_constraints, require_clean
from linkforge.operators.hosts import reduce_hosts
from linkforge.operators.submissions import pre_registry_status
from linkforge.plans.daily import day_number
from linkforge.sources.registry import Registry

# Codes that differ ignoring case are words over letters and digits.
CODE_SIGNS = 36
# One code of so many may be in use before codes get longer.
ROOM = 1_000_000


@dataclass
class DailyRun:
    """What became of the submissions, and in which round each new URL of a day won its code."""

    outcomes: DataFrame  # request_id, batch_id, code_length, status, short_link_ID
    rounds: DataFrame  # url_key, batch_id, attempt (NULL without a code); only days that this call registered


def plan_lengths(used: dict[int, int], new: dict[int, int], created: dict[int, int], least: int, room: int) -> dict[int, int]:
    """Code length of each day, in the order of the days.

    ``used`` has the registered codes of each length before the first day, ``new`` the new
    URLs of each day and ``created`` those of them that get a code.
    """
    used, lengths, length = dict(used), {}, least
    for day in sorted(new):
        while (used.get(length, 0) + new[day]) * room > CODE_SIGNS**length:
            length += 1
        lengths[day] = length
        used[length] = used.get(length, 0) + created[day]
    return lengths


def run_growing_batches(
    registry: Registry,
    submissions: DataFrame,
    hosts: DataFrame,
    seed: int = 0,
    max_attempts: int = 8,
    least_length: int = schemas.MAX_CODE_LENGTH,
    room: int = ROOM,
) -> DailyRun:
    """Shorten ``submissions`` (one row per request) day by day into ``registry``.

    Batch ids are days since 1970-01-01.  A restart goes on at the first day that the
    registry lacks.  A URL without a code at the end of a day is ``code_exhausted`` there and
    new again on the next day that submits it; so is one that comes late for a finished day.
    With ``room`` 0 all codes have ``least_length`` characters.
    """
    spark = submissions.sparkSession
    subs = submissions.withColumn("batch_id", day_number("ts"))
    days = [r[0] for r in subs.select("batch_id").distinct().orderBy("batch_id").collect()]
    none = spark.createDataFrame([], "url_key string, batch_id int, attempt int")
    if not days:
        return DailyRun(spark.createDataFrame([], "request_id long, batch_id int, code_length int, status string, short_link_ID string"), none)
    base = registry.read(before=days[0])
    judged = pre_registry_status(subs, base, reduce_hosts(hosts)).checkpoint()
    # The first submission of each unregistered URL on each day.
    first = F.min_by(F.struct("request_id", "ts", "long_link", "ip"), F.struct("ts", "request_id"))
    leads = judged.filter("status is null").groupBy("url_key", "batch_id").agg(first.alias("w")).select("url_key", "batch_id", "w.*").checkpoint()
    used = {r[0]: r[1] for r in base.groupBy(F.length("short_link_ID")).agg(F.countDistinct(F.lower("short_link_ID"))).collect()}
    rounds = [none]
    while True:
        todo = [d for d in days if not registry.has_batch(d)]
        codes = registry.read_with_batch().filter(F.col("batch_id") >= days[0]).select(
            link_key("long_link").alias("url_key"), F.col("batch_id").cast("int").alias("made_on"), F.col("short_link_ID").alias("new_code")
        )
        known = leads.join(codes, "url_key", "left")
        finished = ~F.col("batch_id").isin(todo)
        pending = known.filter(~finished & F.col("made_on").isNull()).groupBy("url_key").agg(
            F.min_by(F.struct("batch_id", "request_id", "ts", "long_link", "ip"), "batch_id").alias("w")
        ).select("url_key", "w.*").checkpoint()
        past = known.filter(finished & (F.col("made_on").isNull() | (F.col("made_on") >= F.col("batch_id"))))
        counts = past.select("batch_id", (F.col("made_on") == F.col("batch_id")).alias("made")).unionByName(
            pending.select("batch_id", F.lit(True).alias("made"))
        ).groupBy("batch_id").agg(F.count(F.lit(1)), F.count_if("made")).collect()
        new, created = dict.fromkeys(days, 0) | {r[0]: r[1] for r in counts}, dict.fromkeys(days, 0) | {r[0]: r[2] for r in counts}
        lengths = plan_lengths(used, new, created, least_length, room)
        length_of = spark.createDataFrame(list(lengths.items()), "batch_id int, code_length int")
        if not todo:
            break
        allocated = allocate_codes(
            pending.join(F.broadcast(length_of), "batch_id"), registry.read(), "code_length", seed, max_attempts, day="batch_id"
        ).checkpoint()
        # What is planned for days after a URL went without a code doesn't hold.
        last = allocated.filter("short_link_ID is null").agg(F.min("batch_id")).first()[0]
        ready = [d for d in todo if last is None or d <= last]
        settled = allocated.filter(F.col("batch_id").isin(ready))
        rounds.append(settled.select("url_key", "batch_id", "attempt"))
        numbered = assign_entries(settled.filter("short_link_ID is not null"), max_entry(registry.read()))
        registry.append_batches(
            numbered.select("entry", "long_link", "short_link_ID", "op_time", F.col("ip").alias("entry_source_ip"), "batch_id"), ready
        )
    require_clean(check_constraints(registry.read(), max(lengths.values())), "days with growing codes")
    creators = leads.withColumnsRenamed({"batch_id": "made_on", "request_id": "creator"}).select("url_key", "made_on", "creator")
    made = codes.join(creators, ["url_key", "made_on"])
    open_rows = judged.filter("status is null").join(made, "url_key", "left")
    has_code = F.coalesce(F.col("made_on") <= F.col("batch_id"), F.lit(False))
    status = F.when(~has_code, F.lit("code_exhausted")).when(F.col("request_id") == F.col("creator"), F.lit("created")).otherwise(F.lit("existing"))
    outcomes = open_rows.select("request_id", "batch_id", status.alias("status"), F.when(has_code, F.col("new_code")).alias("short_link_ID"))
    registered = F.when(F.col("status") == "existing", F.col("registered_code"))
    outcomes = outcomes.unionByName(
        judged.filter("status is not null").select("request_id", "batch_id", "status", registered.alias("short_link_ID"))
    )
    outcomes = outcomes.join(F.broadcast(length_of), "batch_id").select("request_id", "batch_id", "code_length", "status", "short_link_ID")
    return DailyRun(outcomes, reduce(DataFrame.unionByName, rounds))

"""Shortening a submission log one calendar day at a time.

Each day is a batch (id = days since 1970-01-01) that must see the rows
registered by earlier days.  Only code allocation and entry numbering
actually depend on earlier days, so the plan splits the work:

1. Every submission is judged once against the registry as it stood before
   the first day (syntax, liveness, registered, too long).  A key's first
   valid, live submission decides the day it is created on: later rows of the
   key, on that day or after, are ``existing``.
2. Codes are allocated for all days together, with the outcome that one day
   after the other would give (see ``allocate_codes``).
3. New rows are numbered in ``(ts, request_id)`` order after the highest
   entry, which is the order the days would number them in, and every day is
   appended as its own registry batch.  Batches are committed in day order,
   so a restart reads the committed days back, resumes at the first
   unfinished day, and a replayed day changes nothing.
4. Outcomes of all rows come from one join of the judged rows with the codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.times import day_of
from linkforge.functions.urls import link_key
from linkforge.operators.allocation import allocate_codes, assign_entries, max_entry
from linkforge.operators.constraints import check_constraints, require_clean
from linkforge.operators.hosts import reduce_hosts
from linkforge.operators.submissions import pre_registry_status, select_new
from linkforge.sources.registry import Registry


def day_number(ts) -> F.Column:
    """Days since 1970-01-01 of a zone-free timestamp."""
    return F.datediff(day_of(ts), F.lit("1970-01-01").cast("date"))


def run_daily_batches(
    registry: Registry,
    submissions: DataFrame,
    hosts: DataFrame,
    code_length: int = 6,
    seed: int = 0,
    max_attempts: int = 8,
) -> DataFrame:
    """Shorten ``submissions`` (one row per request) day by day into ``registry``.

    Returns ``request_id, batch_id, status, short_link_ID`` for every row.  A new URL
    that comes late for a finished day is registered by the first day still open; if
    none is, its status is ``deferred``, and a run with a further day registers it.
    """
    spark = submissions.sparkSession
    subs = submissions.withColumn("batch_id", day_number("ts"))
    days = [r[0] for r in subs.select("batch_id").distinct().orderBy("batch_id").collect()]
    if not days:
        return spark.createDataFrame([], "request_id long, batch_id int, status string, short_link_ID string")
    judged = pre_registry_status(subs, registry.read(before=days[0]), reduce_hosts(hosts)).checkpoint()
    new = select_new(judged).withColumn("batch_id", day_number("ts"))
    todo = [d for d in days if not registry.has_batch(d)]
    before = registry.read().checkpoint()
    done = (
        registry.read_with_batch()
        .filter(F.col("batch_id") >= days[0])
        .select(link_key("long_link").alias("url_key"), F.col("short_link_ID").alias("done_code"))
    )
    keys = new.join(done, "url_key", "left").checkpoint()
    # A key of a finished day that has no row yet came late: the first open day takes it.
    open_day = F.when(F.col("batch_id").isin(todo), F.col("batch_id")).otherwise(F.lit(todo[0] if todo else days[-1]))
    pending = keys.filter("done_code is null").drop("done_code").withColumn("batch_id", open_day)
    allocated = allocate_codes(pending, before, code_length, seed, max_attempts, day="batch_id").checkpoint()
    if todo:
        numbered = assign_entries(allocated.filter(F.col("short_link_ID").isNotNull()), max_entry(before))
        rows = numbered.select(
            "entry", "long_link", "short_link_ID", "op_time", F.col("ip").alias("entry_source_ip"), "batch_id"
        )
        registry.append_batches(rows, todo)
        require_clean(check_constraints(registry.read(), code_length), "daily batches")
    codes = (
        keys.filter("done_code is not null")
        .select("url_key", "request_id", F.col("done_code").alias("short_link_ID"), F.lit(True).alias("registered"))
        .unionByName(allocated.select("url_key", "request_id", "short_link_ID", F.lit(bool(todo)).alias("registered")))
        .select("url_key", F.col("request_id").alias("creator"), F.col("short_link_ID").alias("new_code"), "registered")
    )
    pending_rows = judged.filter(F.col("status").isNull()).join(codes, "url_key").select(
        "request_id",
        "batch_id",
        F.when(F.col("new_code").isNull(), F.lit("code_exhausted"))
        .when(~F.col("registered"), F.lit("deferred"))
        .when(F.col("request_id") == F.col("creator"), F.lit("created"))
        .otherwise(F.lit("existing"))
        .alias("status"),
        F.when(F.col("registered"), F.col("new_code")).alias("short_link_ID"),
    )
    settled = judged.filter(F.col("status").isNotNull()).select(
        "request_id",
        "batch_id",
        "status",
        F.when(F.col("status") == "existing", F.col("registered_code")).alias("short_link_ID"),
    )
    out = settled.unionByName(pending_rows)
    return out.select("request_id", F.col("batch_id").cast("int"), "status", "short_link_ID")

"""Report jobs: request-log health, code popularity and registry profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.requests import code_head
from linkforge.functions.times import day_of, epoch_seconds
from linkforge.functions.urls import link_key, starts_with_stored_prefix, stored_link, target_host
from linkforge.operators.hosts import attach_ip, reduce_hosts
from linkforge.operators.reports import found_index, hits_by_code, lookups, status_counts, top_ranked
from linkforge.operators.resolution import classify_requests
from linkforge.plans import tables
from linkforge.plans.shorten import shorten

# -- request log -------------------------------------------------------------


def hits_per_code(spark, tables_dir: str) -> DataFrame:
    """Found hits per registry row over the whole log, with first and last hit."""
    out = hits_by_code(tables.requests(spark, tables_dir), tables.links(spark, tables_dir))
    return out.select("entry", "short_link_ID", "hits", "https_hits", "first_hit", "last_hit")


def top_codes_by_hits(spark, tables_dir: str) -> DataFrame:
    """The ten most requested registry rows of each day (ties kept)."""
    daily = hits_by_code(tables.requests(spark, tables_dir), tables.links(spark, tables_dir), by_day=True)
    return top_ranked(daily, "hits", 10, ["day"]).select("day", "entry", "short_link_ID", "hits", "rank")


def resolve_status_daily(spark, tables_dir: str) -> DataFrame:
    """Requests per day and outcome, with each outcome's share of the day."""
    counts = status_counts(tables.requests(spark, tables_dir), tables.links(spark, tables_dir), day_of("ts"))
    total = F.sum("requests").over(Window.partitionBy("bucket"))
    return counts.select(
        F.col("bucket").alias("day"), "status", "requests", (F.col("requests") / total).alias("share")
    )


def not_found_codes_top(spark, tables_dir: str) -> DataFrame:
    """The hundred most requested six-byte codes that resolve to nothing (ties kept)."""
    per_code = lookups(tables.requests(spark, tables_dir)).groupBy("code_key").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_seen")
    )
    missing = per_code.join(
        found_index(tables.links(spark, tables_dir), fields=("entry",)).select("code_key"), "code_key", "left_anti"
    )
    return top_ranked(missing, "requests", 100).select("code_key", "requests", "first_seen", "rank")


def unused_codes(spark, tables_dir: str) -> DataFrame:
    """Registry rows that no request resolved to."""
    links = tables.links(spark, tables_dir)
    asked = lookups(tables.requests(spark, tables_dir)).select("code_key").distinct()
    used = found_index(links, fields=("entry",)).join(asked, "code_key", "left_semi").select("entry")
    return links.join(used, "entry", "left_anti").select("entry", "short_link_ID", "op_time")


def first_hit_latency(spark, tables_dir: str) -> DataFrame:
    """Seconds from registration to first hit for every hit registry row."""
    hits = hits_by_code(tables.requests(spark, tables_dir), tables.links(spark, tables_dir))
    seconds = epoch_seconds("first_hit") - epoch_seconds("op_time")
    return hits.select("entry", "op_time", "first_hit", seconds.cast("double").alias("latency_seconds"))


def case_folded_hits(spark, tables_dir: str) -> DataFrame:
    """Found hits per registry row split by whether the code matched in exact case."""
    per_raw = lookups(tables.requests(spark, tables_dir)).groupBy("code_key", "code").agg(
        F.count(F.lit(1)).alias("hits")
    )
    joined = per_raw.join(found_index(tables.links(spark, tables_dir), fields=("entry", "short_link_ID")), "code_key")
    exact = F.when(F.col("code") == F.col("short_link_ID"), F.col("hits")).otherwise(F.lit(0))
    out = joined.groupBy("entry").agg(F.sum("hits").alias("hits"), F.sum(exact).alias("exact_case_hits"))
    return out.withColumn("folded_hits", F.col("hits") - F.col("exact_case_hits"))


def recoverable_long_requests(spark, tables_dir: str) -> DataFrame:
    """Too-long requests that are a registered code followed by extra parameters."""
    too_long = classify_requests(tables.requests(spark, tables_dir)).filter(F.col("route") == "code_too_long")
    heads = too_long.withColumn("head", code_head("query_string")).filter(F.octet_length("head") == 6)
    joined = heads.withColumn("code_key", F.lower("head")).join(
        found_index(tables.links(spark, tables_dir), fields=("entry",)).select("code_key", "entry"), "code_key"
    )
    return joined.select("request_id", "head", "entry")


# -- submissions --------------------------------------------------------------


def _outcomes(spark, tables_dir: str) -> DataFrame:
    """Shorten outcomes of all submissions, without registering anything."""
    submissions, links, hosts = (read(spark, tables_dir) for read in (tables.submissions, tables.links, tables.hosts))
    return shorten(submissions, links, hosts, deduplicate=False).outcomes


def submission_status_daily(spark, tables_dir: str) -> DataFrame:
    """Shorten outcomes per day and status."""
    outcomes = _outcomes(spark, tables_dir)
    return outcomes.groupBy(day_of("ts").alias("day"), "status").agg(F.count(F.lit(1)).alias("submissions"))


def unreachable_hosts_top(spark, tables_dir: str) -> DataFrame:
    """Hosts with the most unreachable submissions: the top fifty, ties kept.

    Unreachable is decided before any registry lookup, so only the syntax and
    liveness checks run.
    """
    from linkforge.operators.submissions import check_live, prepare_submissions

    judged = check_live(prepare_submissions(tables.submissions(spark, tables_dir)), reduce_hosts(tables.hosts(spark, tables_dir)))
    per_host = judged.filter(F.col("status") == "unreachable").groupBy("host").agg(
        F.count(F.lit(1)).alias("submissions")
    )
    return top_ranked(per_host, "submissions", 50).select("host", "submissions", "rank")


def legacy_duplicates_created(spark, tables_dir: str) -> DataFrame:
    """Created submissions whose target a legacy registry row holds with its scheme."""
    links = tables.links(spark, tables_dir)
    created = _outcomes(spark, tables_dir).filter(F.col("status") == "created")
    # A target may be stored under both schemes; the earliest entry speaks for it.
    legacy = (
        links.filter(starts_with_stored_prefix("long_link"))
        .groupBy(link_key(stored_link("long_link")).alias("url_key"))
        .agg(F.min("entry").alias("legacy_entry"), F.min_by("short_link_ID", "entry").alias("legacy_code"))
    )
    return created.join(legacy, "url_key").select("request_id", "url_key", "short_link_ID", "legacy_entry", "legacy_code")


def resubmission_report(spark, tables_dir: str) -> DataFrame:
    """URL keys submitted at least twice: count, spellings, first submission, last time."""
    subs = tables.submissions(spark, tables_dir).withColumn("url_key", link_key(stored_link("url")))
    first = F.min_by(F.struct("request_id", "ts"), F.struct("ts", "request_id"))
    return (
        subs.filter(F.col("url_key").isNotNull())
        .groupBy("url_key")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_distinct("url").alias("spellings"),
            first.alias("f"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("submissions") >= 2)
        .select("url_key", "submissions", "spellings", F.col("f.request_id").alias("first_request_id"),
                F.col("f.ts").alias("first_ts"), "last_ts")
    )


# -- registry profiles --------------------------------------------------------


def registry_legacy_rows(spark, tables_dir: str) -> DataFrame:
    """Registry rows still stored with a scheme, and their scheme-less twin if any."""
    links = tables.links(spark, tables_dir)
    legacy = links.filter(starts_with_stored_prefix("long_link")).withColumn("stripped", stored_link("long_link"))
    twins = links.select(
        link_key("long_link").alias("k"), F.col("entry").alias("other_entry"), F.col("short_link_ID").alias("other_code")
    )
    joined = legacy.join(twins, link_key("stripped") == twins.k, "left")
    return joined.select(
        "entry", "long_link", "stripped", F.col("other_entry").isNotNull().alias("also_registered"),
        "other_entry", "other_code",
    )


def registry_liveness_audit(spark, tables_dir: str) -> DataFrame:
    """Registry rows whose host no longer resolves, or resolves elsewhere."""
    links = tables.links(spark, tables_dir).withColumn("host", target_host("long_link"))
    current = attach_ip(links, reduce_hosts(tables.hosts(spark, tables_dir)), spread_by="entry", ip_col="current_ip")
    state = F.when(F.col("current_ip").isNull(), F.lit("unreachable")).when(
        F.col("current_ip") != F.col("entry_source_ip"), F.lit("moved")
    )
    return current.withColumn("state", state).filter(F.col("state").isNotNull()).select(
        "entry", "host", "entry_source_ip", "current_ip", "state"
    )


def registry_links_per_host(spark, tables_dir: str) -> DataFrame:
    """Registered links per target host, legacy links among them, first and last time."""
    links = tables.links(spark, tables_dir)
    return links.groupBy(target_host("long_link").alias("host")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(starts_with_stored_prefix("long_link")).alias("legacy_links"),
        F.min("op_time").alias("first_op_time"),
        F.max("op_time").alias("last_op_time"),
    )


def code_space_usage(spark, tables_dir: str) -> DataFrame:
    """Share of the case-free code space used, per code length."""
    links = tables.links(spark, tables_dir)
    n = F.col("code_length")
    return (
        links.groupBy(F.length("short_link_ID").alias("code_length"))
        .agg(F.count(F.lit(1)).alias("codes"), F.count_distinct(F.lower("short_link_ID")).alias("distinct_codes_ci"))
        .withColumn("capacity_cs", F.pow(F.lit(62.0), n))
        .withColumn("capacity_ci", F.pow(F.lit(36.0), n))
        .withColumn("usage_ci", F.col("distinct_codes_ci") / F.col("capacity_ci"))
    )


def registry_daily_growth(spark, tables_dir: str) -> DataFrame:
    """New registry rows per day of insertion, legacy rows among them, running total."""
    links = tables.links(spark, tables_dir)
    daily = links.groupBy(day_of("op_time").alias("day")).agg(
        F.count(F.lit(1)).alias("new_links"), F.count_if(starts_with_stored_prefix("long_link")).alias("legacy_links")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_links", F.sum("new_links").over(running))


def tracking_suffix_params(spark, tables_dir: str) -> DataFrame:
    """Parameter names appended after a registered code, per day.

    Requests too long to be a code whose head (up to the first '&' or '?')
    is a registered code lost their redirect to an appended suffix; this
    counts, per day, how many such requests carried each parameter name
    (the text before '=' of each '&'/'?'-separated part of the suffix).
    """
    too_long = classify_requests(tables.requests(spark, tables_dir)).filter(F.col("route") == "code_too_long")
    heads = too_long.withColumn("head", code_head("query_string")).filter(F.octet_length("head") == 6)
    recovered = heads.withColumn("code_key", F.lower("head")).join(
        found_index(tables.links(spark, tables_dir), fields=("entry",)).select("code_key"), "code_key", "left_semi"
    )
    suffix = F.substring(F.col("query_string"), F.length("head") + 2, 1 << 30)
    names = F.array_distinct(
        F.filter(
            F.transform(F.split(suffix, "[&?]"), lambda part: F.substring_index(part, "=", 1)),
            lambda name: name != "",
        )
    )
    return (
        recovered.select(day_of("ts").alias("day"), F.explode(names).alias("param"))
        .groupBy("day", "param")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def submissions_per_host_daily(spark, tables_dir: str) -> DataFrame:
    """Submissions per target host and day with their outcome mix.

    ``created`` and ``existing`` got a code; ``rejected`` counts every other
    status.  A NULL host (no host could be read) forms its own row.
    """
    outcomes = _outcomes(spark, tables_dir)
    return outcomes.groupBy(day_of("ts").alias("day"), "host").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("status") == "created").alias("created"),
        F.count_if(F.col("status") == "existing").alias("existing"),
        F.count_if(~F.col("status").isin("created", "existing")).alias("rejected"),
    )


def registry_code_neighbours(spark, tables_dir: str) -> DataFrame:
    """Registry rows whose code is easy to confuse with another registered code.

    ``case_twins`` counts other rows whose code equals this one ignoring
    letter case (but not exactly); ``one_char_neighbours`` counts rows whose
    case-free code differs in exactly one position.  Each code is masked once
    per position; codes one character apart share exactly one mask, so
    neighbours are counted by grouping masks, without pairing codes.  Rows
    with neither are left out.
    """
    links = tables.links(spark, tables_dir).filter(F.col("short_link_ID").isNotNull())
    keyed = links.select("entry", "short_link_ID", F.lower("short_link_ID").alias("k"))
    same_key = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("same"))
    exact = keyed.groupBy("short_link_ID").agg(F.count(F.lit(1)).alias("exact"))
    masks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("k"), F.lit(1))),
        lambda i: F.concat(F.substring("k", 1, i - 1), F.lit("\u0000"), F.substr("k", i + 1), F.lit("|"), i.cast("string")),
    )
    masked = keyed.select("entry", "k", F.explode(masks).alias("mask"))
    per_mask = masked.groupBy("mask").agg(F.count(F.lit(1)).alias("sharing"))
    neighbours = (
        masked.join(per_mask, "mask")
        .join(same_key, "k")
        .groupBy("entry")
        .agg(F.sum(F.col("sharing") - F.col("same")).alias("one_char_neighbours"))
    )
    out = (
        keyed.join(same_key, "k")
        .join(exact, "short_link_ID")
        .join(neighbours, "entry")
        .select(
            "entry",
            "short_link_ID",
            (F.col("same") - F.col("exact")).alias("case_twins"),
            F.col("one_char_neighbours").cast("long").alias("one_char_neighbours"),
        )
    )
    return out.filter((F.col("case_twins") > 0) | (F.col("one_char_neighbours") > 0))

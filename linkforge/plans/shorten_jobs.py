"""Shorten-side jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.operators.allocation import allocate_codes, assign_entries, generate_codes, max_entry
from linkforge.operators.constraints import check_after_append, check_constraints, require_clean
from linkforge.operators.hosts import reduce_hosts
from linkforge.operators.resolution import classify_requests, location, resolve_codes, resolve_requests
from linkforge.operators.submissions import (
    check_live,
    extract_hosts,
    match_existing,
    normalize_urls,
    pre_registry_status,
    prepare_submissions,
    select_new,
    validate_urls,
)
from linkforge.plans import tables
from linkforge.plans.daily import run_daily_batches
from linkforge.plans.growing import run_growing_batches
from linkforge.plans.shorten import OUTCOME_COLUMNS, ShortenResult, shorten
from linkforge.session import job_dir
from linkforge.sources.registry import Registry


# -- URL checks ---------------------------------------------------------------
def urls_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored form and case-free match key of every submission."""
    return normalize_urls(tables.submissions(spark, tables_dir)).select("request_id", "url", "long_link", "url_key")


def urls_extract_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target host of every submission."""
    return extract_hosts(tables.submissions(spark, tables_dir)).select("request_id", "host")


def urls_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing syntax check of every submission, NULL when it passes."""
    return validate_urls(extract_hosts(tables.submissions(spark, tables_dir))).select("request_id", "status")


def hosts_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid IPv4 address per case-free host name."""
    return reduce_hosts(tables.hosts(spark, tables_dir))


def urls_check_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPv4 address of every syntactically valid submission; ``unreachable`` without one."""
    valid = prepare_submissions(tables.submissions(spark, tables_dir)).filter(F.col("status").isNull())
    live = check_live(valid, reduce_hosts(tables.hosts(spark, tables_dir)))
    return live.select("request_id", "host", "ip", "status")


def urls_match_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code already registered for every submission's URL key, or NULL."""
    urls = normalize_urls(tables.submissions(spark, tables_dir))
    out = match_existing(urls, tables.links(spark, tables_dir))
    return out.select("request_id", "url_key", F.col("registered_code").alias("short_link_ID"))


def _new_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = pre_registry_status(
        tables.submissions(spark, tables_dir), tables.links(spark, tables_dir), reduce_hosts(tables.hosts(spark, tables_dir))
    )
    return select_new(judged)


def urls_select_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid, live, unregistered URL key: its earliest submission."""
    return _new_urls(spark, tables_dir).select("url_key", "request_id", "ts", "long_link", "ip")


# -- codes and entries --------------------------------------------------------
def codes_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-0 code proposal of every new URL key (length 6, seed 0)."""
    return generate_codes(_new_urls(spark, tables_dir).select("url_key")).select("url_key", "short_link_ID")


def codes_allocate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique code of every new URL key (length 6, seed 0, 8 rounds)."""
    new = _new_urls(spark, tables_dir).checkpoint()
    out = allocate_codes(new, tables.links(spark, tables_dir))
    return out.select("url_key", "short_link_ID", "attempt")


def allocation_round_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys winning a code per round, and keys left without one, for lengths 2, 3 and 6."""
    new = _new_urls(spark, tables_dir).select("url_key", "ts", "request_id").checkpoint()
    links = tables.links(spark, tables_dir)
    max_attempts = 8
    parts = []
    for length in (2, 3, 6):
        allocated = allocate_codes(new, links, code_length=length, max_attempts=max_attempts)
        counts = allocated.groupBy("attempt").agg(F.count(F.lit(1)).alias("winners"))
        # Every round gets a row, including rounds nobody won.
        spine = spark.createDataFrame([(a,) for a in range(max_attempts)] + [(None,)], "attempt int")
        parts.append(
            spine.join(counts, spine.attempt.eqNullSafe(counts.attempt), "left").select(
                F.lit(length).alias("code_length"),
                spine.attempt,
                F.coalesce(counts.winners, F.lit(0)).cast("long").alias("winners"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def entries_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows for the allocated keys, numbered after the highest entry."""
    links = tables.links(spark, tables_dir)
    allocated = allocate_codes(_new_urls(spark, tables_dir).checkpoint(), links)
    won = allocated.filter(F.col("short_link_ID").isNotNull())
    numbered = assign_entries(won, max_entry(links))
    return numbered.select("entry", "long_link", "short_link_ID", "op_time", F.col("ip").alias("entry_source_ip"))


# -- shorten batches ----------------------------------------------------------
def shorten_into(
    registry: Registry, submissions: DataFrame, hosts: DataFrame, batch_id: int, **options
) -> ShortenResult:
    """Shorten one batch against the registry as batch ``batch_id`` sees it and append.

    Checks that the appended rows keep the registry's constraints before
    writing.  Replaying a committed batch id appends nothing.
    """
    before = registry.read(before=batch_id)
    result = shorten(submissions, before, hosts, **options)
    if not registry.has_batch(batch_id):
        limit = options.get("code_length", schemas.MAX_CODE_LENGTH)
        require_clean(check_after_append(before, result.new_links, limit), f"batch {batch_id}")
        registry.append(result.new_links, batch_id)
    return result


def shorten_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every submission; new keys are appended to the registry as batch 0."""
    base = job_dir(spark, "shorten_batch")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    result = shorten_into(registry, tables.raw_submissions(spark, tables_dir), tables.hosts(spark, tables_dir), 0)
    return tables.write_table(result.outcomes.select(*OUTCOME_COLUMNS), f"{base}/outcomes")


def registry_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry read back after appending the new rows twice under batch id 0."""
    registry = tables.fresh_registry(spark, tables_dir, "registry_append")
    new_rows = entries_assign(spark, tables_dir).checkpoint()
    for _ in range(2):
        registry.append(new_rows, 0)
        require_clean(check_constraints(registry.read()), "registry append")
    return registry.read()


def shorten_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shorten each day of submissions in date order, each day seeing earlier days' rows.

    The batch id is the day number since 1970-01-01.  Each day's registry
    batch is committed before the next day runs; a restart resumes at the
    first unfinished day.  Outcomes are written partitioned by batch id.
    """
    base = job_dir(spark, "shorten_daily_batches")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    out = run_daily_batches(registry, tables.submissions(spark, tables_dir), tables.hosts(spark, tables_dir))
    return tables.write_table(out, f"{base}/outcomes", partition_by=["batch_id"])


def shorten_growing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shorten each day of submissions in date order, with longer codes once the registry fills up."""
    base = job_dir(spark, "shorten_growing_codes")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    run = run_growing_batches(registry, tables.submissions(spark, tables_dir), tables.hosts(spark, tables_dir))
    return tables.write_table(run.outcomes, f"{base}/outcomes")


def code_collisions(rounds: DataFrame) -> DataFrame:
    """New URLs of each day by the round in which they won their code, and how many lost their first one."""
    won = rounds.groupBy("batch_id", "attempt").agg(F.count(F.lit(1)).alias("url_keys"))
    lost = won.groupBy("batch_id").agg(
        F.sum(F.when(F.col("attempt") == 0, F.lit(0)).otherwise(F.col("url_keys"))).cast("long").alias("lost_first")
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("batch_id"))
    return won.join(lost, "batch_id").select(day.alias("day"), "attempt", "url_keys", "lost_first")


def daily_new_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How crowded the code space is: per day, new URLs by the round in which they won a code."""
    registry = tables.fresh_registry(spark, tables_dir, "daily_new_code_collisions")
    run = run_growing_batches(registry, tables.submissions(spark, tables_dir), tables.hosts(spark, tables_dir), room=0)
    return code_collisions(run.rounds)


def split_merged_links(outcomes: DataFrame, links: DataFrame, seed: int = 0, max_attempts: int = 8) -> DataFrame:
    """New registry rows for submitted links that got the code of a link in other letter case.

    ``outcomes`` are those of a shorten batch, ``links`` is the registry after it.  Each link
    that no row stores exactly gets a code of its own; ``merged_entry`` is the row it shared.
    """
    first = F.min_by(F.struct("request_id", "ts", "ip"), F.struct("ts", "request_id"))
    given = outcomes.filter("status = 'existing'").groupBy("long_link", "short_link_ID").agg(first.alias("w"))
    rows = links.select("short_link_ID", F.col("entry").alias("merged_entry"), F.col("long_link").alias("stored"))
    merged = given.join(rows, "short_link_ID").filter(F.col("long_link") != F.col("stored")).select("long_link", "w.*", "merged_entry")
    alone = merged.join(links.select("long_link"), "long_link", "left_anti").withColumn("url_key", F.col("long_link")).checkpoint()
    won = allocate_codes(alone, links, seed=seed, max_attempts=max_attempts).filter("short_link_ID is not null")
    numbered = assign_entries(won, max_entry(links))
    return numbered.select("entry", "long_link", "short_link_ID", "op_time", F.col("ip").alias("entry_source_ip"), "merged_entry")


def links_split_by_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give links that were merged with one in other letter case codes of their own, after a shorten batch.

    The batch is appended to the registry as batch 0 and the new rows as batch 1.
    """
    base = job_dir(spark, "links_split_by_case")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    result = shorten_into(registry, tables.raw_submissions(spark, tables_dir), tables.hosts(spark, tables_dir), 0)
    rows = tables.write_table(split_merged_links(result.outcomes, registry.read(before=1)), f"{base}/split")
    registry.append(rows, 1)
    require_clean(check_constraints(registry.read(), exact_links=True), "links split by case")
    return rows


def code_length_upgrade(spark: SparkSession, tables_dir: str, code_length: int = 7) -> DataFrame:
    """Register new URLs with longer codes, and look every handed-out code up again over HTTPS.

    Codes handed out before keep resolving: a code is looked up if it is as long as an old
    or a new one.
    """
    base = job_dir(spark, "code_length_upgrade")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    result = shorten_into(
        registry, tables.raw_submissions(spark, tables_dir), tables.hosts(spark, tables_dir), 0, code_length=code_length
    )
    handed = result.outcomes.select("request_id", "status", "short_link_ID")
    looked_up = F.octet_length("short_link_ID").isin(schemas.MAX_CODE_LENGTH, code_length)
    asked = handed.select("request_id", F.when(looked_up, F.col("short_link_ID")).alias("code")).filter("code is not null")
    found = resolve_codes(asked, registry.read()).select("request_id", location("long_link", F.lit(True)).alias("location"))
    return tables.write_table(handed.join(found, "request_id", "left"), f"{base}/outcomes")


def create_requests_to_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form submissions found in the request log, as submission rows."""
    creates = classify_requests(tables.requests(spark, tables_dir)).filter(F.col("route") == "create")
    return creates.select("request_id", "ts", "url")


def request_log_serve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per request: creates are shortened in one batch, the rest resolved.

    Lookups see the registry as it stood before the log; creates append their
    new rows as batch 0.
    """
    base = job_dir(spark, "request_log_serve")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    requests = tables.requests(spark, tables_dir)
    before = registry.read(before=0)
    resolved = resolve_requests(requests, before)
    served = resolved.filter(F.col("route") != "create").select(
        "request_id", "route", "status", F.lit(None).cast("string").alias("short_link_ID"), "location"
    )
    creates = classify_requests(requests).filter(F.col("route") == "create").select("request_id", "ts", "url")
    result = shorten_into(registry, creates, tables.hosts(spark, tables_dir), 0, deduplicate=False)
    created = result.outcomes.select(
        "request_id",
        F.lit("create").alias("route"),
        "status",
        "short_link_ID",
        F.lit(None).cast("string").alias("location"),
    )
    return tables.write_table(served.unionByName(created), f"{base}/outcomes")


def shorten_resolve_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every handed-out code looked up in the registry after the append, and compared."""
    from linkforge.functions.urls import link_key, stored_link

    registry = tables.fresh_registry(spark, tables_dir, "shorten_resolve_roundtrip")
    subs = tables.submissions(spark, tables_dir)
    result = shorten_into(registry, subs, tables.hosts(spark, tables_dir), 0, deduplicate=False)
    handed = result.outcomes.filter(F.col("short_link_ID").isNotNull()).select(
        "request_id", "url_key", F.col("short_link_ID").alias("code")
    )
    resolved = resolve_codes(handed, registry.read())
    resolved_key = link_key(stored_link("long_link"))
    return resolved.select(
        "request_id",
        "url_key",
        F.col("code").alias("short_link_ID"),
        resolved_key.alias("resolved_key"),
        F.coalesce(F.col("url_key") == resolved_key, F.lit(False)).alias("ok"),
    )

"""Jobs over the web server's log, the terms of links and dated DNS lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.functions.access_log import parse_lines
from linkforge.functions.times import day_of
from linkforge.functions.urls import is_ipv4, target_host
from linkforge.operators.networks import link_networks
from linkforge.operators.resolution import classify_requests, code_index, resolve_requests
from linkforge.operators.timelines import as_of_join, fullest_span, periods, running_peak
from linkforge.plans import tables
from linkforge.session import job_dir

# Page of the service that resolves codes.
RESOLVER_PATH = "/index.php"
# What robots call themselves.
ROBOTS = "bot|crawl|spider"
# Length of the span in which a client's requests are counted.
SPAN_SECONDS = 60


# -- web server log -------------------------------------------------------------
def parse_log(lines: DataFrame) -> DataFrame:
    """Typed parts of every line, with the line itself; copies of a line count once."""
    return parse_lines(lines.distinct())


def ingest_access_log(lines: DataFrame, base: str) -> DataFrame:
    """Write sound lines by day and the others to a quarantine, both below ``base``.

    Both tables are replaced, so a rerun adds nothing twice.  Returns a row for every line.
    """
    parsed = parse_log(lines)
    sound = parsed.filter("sound").drop("line").withColumn("day", day_of("ts"))
    stored = tables.write_table(sound, f"{base}/requests", partition_by=["day"]).drop("day")
    left = tables.write_table(parsed.filter("not sound").select("line_id", "line"), f"{base}/quarantine")
    return stored.unionByName(left.select("line_id", F.lit(False).alias("sound")), allowMissingColumns=True)


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web server's log as typed requests, with unsound lines marked and kept aside."""
    return ingest_access_log(tables.access_log(spark, tables_dir), job_dir(spark, "access_log_ingest"))


def client_activity(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Requests of each client, its fullest minute, and how many unknown codes it tried."""
    totals = requests.groupBy("client").agg(F.count(F.lit(1)).alias("requests"))
    spans = fullest_span(requests, "client", "ts", SPAN_SECONDS)
    tried = classify_requests(requests.filter(F.col("path") == RESOLVER_PATH)).filter(F.col("route") == "lookup")
    tried = tried.select("client", F.lower("code").alias("code_key")).distinct()
    known = code_index(links, fields=("entry",)).filter("n_rows = 1")
    unknown = tried.join(known, "code_key", "left_anti").groupBy("client").agg(F.count(F.lit(1)).alias("unknown_codes"))
    return totals.join(spans, "client").join(unknown, "client", "left").select(
        "client",
        "requests",
        F.col("peak").alias("peak_minute"),
        "peak_start",
        F.coalesce("unknown_codes", F.lit(0)).cast("long").alias("unknown_codes"),
    )


def client_abuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each client sends requests at its peak, and how many unknown codes it tries."""
    requests = parse_log(tables.access_log(spark, tables_dir)).filter("sound").select("client", "ts", "path", "query_string")
    return client_activity(requests.checkpoint(), tables.links(spark, tables_dir))


def referred_visits(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Visits and clients per day, registry row and referring host; robots don't count."""
    robot = F.coalesce(F.lower("agent").rlike(ROBOTS), F.lit(False))
    lookups = classify_requests(requests.filter((F.col("path") == RESOLVER_PATH) & ~robot)).filter(F.col("route") == "lookup")
    keys = [day_of("ts").alias("day"), F.lower("code").alias("code_key"), target_host("referrer").alias("referrer_host")]
    # Counted before the join, so that a popular code is one row for each client.
    visits = lookups.groupBy(*keys, "client").agg(F.count(F.lit(1)).alias("visits"))
    visits = visits.groupBy("day", "code_key", "referrer_host").agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("clients"))
    index = code_index(links, fields=("entry",)).filter("n_rows = 1")
    return visits.join(index, "code_key").select("day", "entry", "referrer_host", "visits", "clients")


def referrer_visits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the visitors of each short link come from, by day."""
    return referred_visits(parse_log(tables.access_log(spark, tables_dir)).filter("sound"), tables.links(spark, tables_dir))


# -- terms of links ---------------------------------------------------------------
def resolve_under_terms(requests: DataFrame, links: DataFrame, terms: DataFrame) -> DataFrame:
    """Requests but creates, with ``expired`` for found links whose terms had run out by then.

    ``entry`` and ``owner`` are those of the link and its terms at that moment.
    """
    resolved = resolve_requests(requests, links).filter(F.col("route") != "create")
    resolved = resolved.select("request_id", "ts", "status", "location", "entry")
    held = as_of_join(resolved, terms, "entry", "ts", "set_at")
    expired = F.coalesce(F.col("expires_at") <= F.col("ts"), F.lit(False))
    return held.select(
        "request_id",
        "ts",
        F.when(expired, F.lit("expired")).otherwise(F.col("status")).alias("status"),
        F.when(~expired, F.col("location")).alias("location"),
        "entry",
        "owner",
    )


def resolve_with_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and location of every non-create request, each by the terms of its link at that moment."""
    out = resolve_under_terms(
        tables.requests(spark, tables_dir), tables.links(spark, tables_dir), tables.link_terms(spark, tables_dir)
    )
    return tables.write_table(out.select("request_id", "status", "location"), f"{job_dir(spark, 'resolve_with_expiry')}/outcomes")


def visits_by_owner(resolved: DataFrame) -> DataFrame:
    """Visits, visited links and the most visited one, for each day and owner at the time of the visit."""
    links = resolved.filter("status = 'found'").groupBy(day_of("ts").alias("day"), "owner", "entry").agg(F.count(F.lit(1)).alias("visits"))
    return links.groupBy("day", "owner").agg(
        F.sum("visits").alias("visits"),
        F.count(F.lit(1)).alias("links"),
        F.max_by("entry", F.struct("visits", -F.col("entry"))).alias("top_entry"),
    )


def owner_hits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits to the links of every owner, credited to who owned the link at that moment."""
    return visits_by_owner(
        resolve_under_terms(tables.requests(spark, tables_dir), tables.links(spark, tables_dir), tables.link_terms(spark, tables_dir))
    )


def terms_in_force(terms: DataFrame, links: DataFrame) -> DataFrame:
    """Terms of registered links that hold for some time, with ``until``, NULL if they never end."""
    later = Window.partitionBy("entry").orderBy("set_at")
    until = F.least("expires_at", F.lead("set_at").over(later))
    held = terms.withColumn("until", until).filter(F.col("until").isNull() | (F.col("until") > F.col("set_at")))
    return held.join(links.select("entry"), "entry", "left_semi")


def peak_links(terms: DataFrame, links: DataFrame) -> DataFrame:
    """Links that each owner ever held, the most at one moment, and since when."""
    held = terms_in_force(terms, links).filter(F.col("owner").isNotNull()).select("owner", "entry", "set_at", "until")
    ends = F.array(F.struct(F.col("set_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    changes = held.select("owner", F.inline(ends)).filter(F.col("at").isNotNull())
    distinct = held.groupBy("owner").agg(F.countDistinct("entry").alias("links"))
    return distinct.join(running_peak(changes, "owner", "at", "change"), "owner").select(
        "owner", "links", F.col("peak").alias("peak_links"), "peak_from"
    )


def owner_peak_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most live links of every owner at one moment, and when, to set and check quotas."""
    return peak_links(tables.link_terms(spark, tables_dir), tables.links(spark, tables_dir))


# -- dated DNS lookups ------------------------------------------------------------
def address_periods(lookups: DataFrame) -> DataFrame:
    """Address history of each host: a period for every run of lookups with equal answers."""
    answer = F.when(is_ipv4("ip"), F.col("ip"))
    answers = lookups.groupBy(F.lower("host").alias("host"), "asked_at").agg(F.sort_array(F.collect_set(answer)).alias("addresses"))
    return periods(answers, "host", "asked_at", "addresses").withColumnRenamed("states", "lookups")


def host_address_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the addresses of each target host changed, and to what."""
    return address_periods(tables.host_lookups(spark, tables_dir))


def lost_visits(requests: DataFrame, links: DataFrame, lookups: DataFrame) -> DataFrame:
    """Registry rows with found requests whose host didn't resolve at that moment, and how many."""
    # Hosts are taken from the registry, which has far fewer rows than the log.
    hosts = links.withColumn("long_link", target_host("long_link"))
    resolved = resolve_requests(requests, hosts).filter("status = 'found'").select("entry", "ts", F.col("long_link").alias("host"))
    # Hosts that need no lookup get none.
    asked = resolved.withColumn("asked", F.when(~is_ipv4("host"), F.col("host")))
    answers = lookups.groupBy(F.lower("host").alias("asked"), "asked_at").agg((F.count_if(is_ipv4("ip")) == 0).alias("failed"))
    hits = as_of_join(asked, answers, "asked", "ts", "asked_at").withColumn("lost_at", F.when(F.col("failed"), F.col("ts")))
    return hits.groupBy("entry", "host").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count("lost_at").alias("lost_hits"),
        F.min("lost_at").alias("first_lost"),
        F.max("lost_at").alias("last_lost"),
    ).filter("lost_hits > 0")


def redirects_to_dead_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that sent visitors to a host that no longer resolved, to decide which to repair first."""
    return lost_visits(tables.requests(spark, tables_dir), tables.links(spark, tables_dir), tables.host_lookups(spark, tables_dir))


def host_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target hosts grouped by shared addresses, to uncover the networks behind spam links."""
    answers = tables.hosts(spark, tables_dir).select("host", "ip").union(tables.host_lookups(spark, tables_dir).select("host", "ip"))
    return link_networks(answers, tables.links(spark, tables_dir))

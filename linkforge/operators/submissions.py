"""Submission checks: normal form, host, syntax, liveness, registry match, new URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.functions.keys import match_key, spread_key
from linkforge.functions.urls import link_key, stored_link, syntax_status, target_host
from linkforge.operators.hosts import attach_ip


def normalize_urls(subs: DataFrame) -> DataFrame:
    """Add ``long_link`` (stored form) and ``url_key`` (case-free match key)."""
    return subs.withColumn("long_link", stored_link("url")).withColumn("url_key", link_key("long_link"))


def extract_hosts(subs: DataFrame) -> DataFrame:
    """Add ``host``: the lower-case target host, NULL when there is none."""
    return subs.withColumn("host", target_host("url"))


def validate_urls(subs: DataFrame) -> DataFrame:
    """Add ``status``: the first failing syntax check, or NULL (needs ``host``)."""
    return subs.withColumn("status", syntax_status("url", "host"))


def prepare_submissions(subs: DataFrame) -> DataFrame:
    """Normal form, host and syntax status of every submission."""
    return validate_urls(extract_hosts(normalize_urls(subs)))


def check_live(urls: DataFrame, reduced_hosts: DataFrame) -> DataFrame:
    """Add ``ip`` and mark rows whose host has no IPv4 address ``unreachable``.

    ``urls`` carries ``host`` and a syntax ``status``; rows that already failed
    keep their status.
    """
    with_ip = attach_ip(urls, reduced_hosts, spread_by="request_id")
    return with_ip.withColumn(
        "status", F.when(F.col("status").isNotNull(), F.col("status")).when(F.col("ip").isNull(), F.lit("unreachable"))
    )


def registry_link_index(links: DataFrame) -> DataFrame:
    """``url_key -> registered code`` (one row per case-free link)."""
    return links.groupBy(link_key("long_link").alias("url_key")).agg(
        F.min_by("short_link_ID", "entry").alias("registered_code")
    )


def match_existing(urls: DataFrame, links: DataFrame, spread_by: str = "request_id") -> DataFrame:
    """Add ``registered_code``: the code registered for ``url_key``, or NULL.

    Registry links are compared as stored, so a legacy ``https://x`` row is
    not found by the key ``x``.  Rows without a key join on a never-matching
    key spread by ``spread_by``.  Only registry rows whose key occurs in
    ``urls`` are grouped: the semi-join is a broadcast when the batch's keys
    measure small, so a small batch never reshuffles the whole registry.
    """
    wanted = urls.select("url_key").filter("url_key is not null").distinct()
    relevant = links.join(wanted, link_key("long_link") == wanted["url_key"], "left_semi")
    index = registry_link_index(relevant).withColumn("_link_key", match_key(F.col("url_key"))).drop("url_key")
    key = spread_key(F.col("url_key"), F.lit(True), F.col(spread_by))
    return urls.withColumn("_link_key", key).join(index, "_link_key", "left").drop("_link_key")


def pre_registry_status(subs: DataFrame, links: DataFrame, reduced_hosts: DataFrame) -> DataFrame:
    """Statuses that need no code allocation: syntax, liveness, existing, too long.

    ``status`` stays NULL for rows that are candidates for a new code.
    """
    prepared = check_live(prepare_submissions(subs), reduced_hosts)
    matched = match_existing(prepared, links)
    status = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(F.col("registered_code").isNotNull(), F.lit("existing"))
        .when(F.length("long_link") > schemas.MAX_LINK_LENGTH, F.lit("too_long"))
    )
    return matched.withColumn("status", status)


def select_new(judged: DataFrame) -> DataFrame:
    """One row per candidate ``url_key``: the submission with the lowest ``(ts, request_id)``.

    The grouping is partially aggregated, so a URL submitted by a third of all
    requests costs one row per map task in the shuffle.
    """
    first = F.min_by(
        F.struct("request_id", "ts", "long_link", "ip"),
        F.struct("ts", "request_id"),
    )
    return (
        judged.filter(F.col("status").isNull())
        .groupBy("url_key")
        .agg(first.alias("w"))
        .select("url_key", "w.request_id", "w.ts", "w.long_link", "w.ip")
    )

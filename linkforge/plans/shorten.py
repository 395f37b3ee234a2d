"""Shortening a batch of submissions against a registry.

Statuses, first match: ``empty``, ``no_host``, ``has_space``, ``unreachable``
(even when registered), ``existing`` (the key is registered, or an earlier
submission of this batch created it), ``too_long`` (stored form over 500
characters), ``code_exhausted`` (no free code within the allowed rounds),
``created`` (the key's earliest valid submission).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.operators.allocation import allocate_codes, assign_entries, max_entry
from linkforge.operators.hosts import reduce_hosts
from linkforge.operators.submissions import pre_registry_status, select_new
from linkforge.sources.logs import distinct_requests

# Prefix of the short URLs handed out in outcomes.
DEFAULT_BASE_URL = "https://s.example/"

OUTCOME_COLUMNS = ["request_id", "status", "short_link_ID", "short_url"]
SHORTEN_STATUSES = (
    "empty",
    "no_host",
    "has_space",
    "unreachable",
    "existing",
    "too_long",
    "code_exhausted",
    "created",
)


@dataclass
class ShortenResult:
    """Outcomes per submission and the registry rows to append."""

    outcomes: DataFrame  # request_id, ts, long_link, url_key, host, ip, status, short_link_ID, short_url
    new_links: DataFrame  # the five registry columns
    allocated: DataFrame  # url_key, request_id, ts, long_link, ip, short_link_ID, attempt


def shorten(
    submissions: DataFrame,
    links: DataFrame,
    hosts: DataFrame,
    code_length: int = 6,
    seed: int = 0,
    max_attempts: int = 8,
    base_url: str = DEFAULT_BASE_URL,
    deduplicate: bool = True,
    aliases: DataFrame | None = None,
) -> ShortenResult:
    """Judge every submission and allocate codes for new URL keys.

    ``links`` is the registry as this batch sees it.  ``aliases`` are rows that left it: they
    match no URL, but their codes and entries aren't given out again.  The per-request table is
    checkpointed once: it feeds both the new-key selection (and so every
    allocation round) and the outcomes.
    """
    subs = distinct_requests(submissions) if deduplicate else submissions
    judged = pre_registry_status(subs, links, reduce_hosts(hosts)).checkpoint()
    held = links if aliases is None else links.unionByName(aliases)
    allocated = allocate_codes(select_new(judged), held, code_length, seed, max_attempts)
    codes = allocated.select(
        "url_key", F.col("short_link_ID").alias("new_code"), F.col("request_id").alias("creator")
    )
    pending = judged.filter(F.col("status").isNull()).join(codes, "url_key", "left")
    pending = pending.withColumn(
        "status",
        F.when(F.col("new_code").isNull(), F.lit("code_exhausted"))
        .when(F.col("request_id") == F.col("creator"), F.lit("created"))
        .otherwise(F.lit("existing")),
    ).withColumn("short_link_ID", F.col("new_code"))
    settled = judged.filter(F.col("status").isNotNull()).withColumn(
        "short_link_ID", F.when(F.col("status") == "existing", F.col("registered_code"))
    )
    columns = ["request_id", "ts", "long_link", "url_key", "host", "ip", "status", "short_link_ID"]
    outcomes = settled.select(*columns).unionByName(pending.select(*columns))
    outcomes = outcomes.withColumn(
        "short_url", F.when(F.col("short_link_ID").isNotNull(), F.concat(F.lit(base_url), F.col("short_link_ID")))
    )
    won = allocated.filter(F.col("short_link_ID").isNotNull())
    numbered = assign_entries(won, max_entry(held))
    new_links = numbered.select(
        "entry", "long_link", "short_link_ID", "op_time", F.col("ip").alias("entry_source_ip")
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.LINKS.fields])
    return ShortenResult(outcomes=outcomes, new_links=new_links, allocated=allocated)

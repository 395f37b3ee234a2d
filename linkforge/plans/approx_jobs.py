"""Approximate reports that run in memory bounded independently of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.times import day_of
from linkforge.functions.urls import link_key, stored_link
from linkforge.operators.reports import found_index, lookups
from linkforge.operators.sketches import (
    bloom_blocks,
    bloom_contains,
    bloom_filter,
    count_min_depth,
    count_min_estimate,
    count_min_sketch,
    count_min_width,
    heavy_hitters,
)
from linkforge.plans import tables

# HyperLogLog++ relative standard deviation: 1% keeps daily estimates well
# inside a 5% error.
DISTINCT_RSD = 0.01
# Heavy codes: at least 1% of lookups; Misra-Gries counters kept per task.
HEAVY_SHARE = 0.01
HEAVY_COUNTERS = 400
# Count-min error, as a share of all found requests, and failure rate.
CM_EPSILON = 0.0005
CM_DELTA = 0.001
# Rank error of the length quantiles: 1 / accuracy of the N values.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_codes_daily(spark, tables_dir: str) -> DataFrame:
    """Estimated distinct looked-up codes per day."""
    return lookups(tables.requests(spark, tables_dir)).groupBy("day").agg(
        F.approx_count_distinct("code_key", DISTINCT_RSD).cast("double").alias("distinct_codes_est")
    )


def approx_distinct_urls_daily(spark, tables_dir: str) -> DataFrame:
    """Estimated distinct submitted URL keys per day."""
    subs = tables.submissions(spark, tables_dir).withColumn("url_key", link_key(stored_link("url")))
    return (
        subs.filter(F.col("url_key").isNotNull())
        .groupBy(day_of("ts").alias("day"))
        .agg(F.approx_count_distinct("url_key", DISTINCT_RSD).cast("double").alias("distinct_urls_est"))
    )


def approx_heavy_codes(spark, tables_dir: str) -> DataFrame:
    """Codes taking at least 1% of all lookups, with their counts."""
    keys = lookups(tables.requests(spark, tables_dir)).select("code_key").checkpoint()
    return heavy_hitters(keys, "code_key", HEAVY_SHARE, HEAVY_COUNTERS)


def approx_hits_per_code(spark, tables_dir: str) -> DataFrame:
    """Count-min estimate of hits for every registry row; never below the true count.

    Lookups that resolve are counted under their case-free code.  A registry row
    that shares its code has no hits at all.
    """
    width, depth = count_min_width(CM_EPSILON), count_min_depth(CM_DELTA)
    found = found_index(tables.links(spark, tables_dir), fields=("entry",)).select("code_key")
    keys = lookups(tables.requests(spark, tables_dir)).select("code_key").join(found, "code_key", "left_semi")
    sketch = count_min_sketch(keys, "code_key", depth, width).checkpoint()
    links = tables.links(spark, tables_dir).select("entry", F.lower("short_link_ID").alias("code_key"))
    return count_min_estimate(links, "code_key", sketch, depth, width).select("entry", F.col("est").alias("est_hits"))


def approx_link_length_quantiles(spark, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of registered link lengths."""
    links = tables.links(spark, tables_dir)
    values = links.agg(F.percentile_approx(F.length("long_link"), list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("length"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.length").cast("int").alias("length"))


def urls_maybe_registered(spark, tables_dir: str) -> DataFrame:
    """Bloom-filter pre-test of every submission's URL key against the registry."""
    registered = tables.links(spark, tables_dir).select(link_key("long_link").alias("url_key"))
    blocks = bloom_blocks(registered.count())
    bloom = bloom_filter(registered, "url_key", blocks).checkpoint()
    subs = tables.submissions(spark, tables_dir).withColumn("url_key", link_key(stored_link("url")))
    probed = bloom_contains(subs.filter(F.col("url_key").isNotNull()), "url_key", bloom, blocks)
    return probed.select("request_id", F.col("maybe").alias("maybe_registered"))

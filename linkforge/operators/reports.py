"""Aggregates over resolved requests and over the registry.

Reports that count requests per code aggregate the lookups by code first
(partial aggregation on the map side absorbs a code that takes a tenth of
the log) and only then join the much smaller per-code table with the
registry's code index.  Top-k reports rank with ``rank()`` filtered at k,
which Spark plans as a window group limit: each task forwards only its own
top rows (ties kept) before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.times import day_of
from linkforge.operators.resolution import classify_requests, code_index


def lookups(requests: DataFrame, code_length: int = 6) -> DataFrame:
    """Lookup requests with their ``code_key`` and ``day``."""
    return (
        classify_requests(requests, code_length)
        .filter(F.col("route") == "lookup")
        .withColumn("code_key", F.lower("code"))
        .withColumn("day", day_of("ts"))
    )


def found_index(links: DataFrame, fields: tuple[str, ...] = ("entry", "short_link_ID", "op_time")) -> DataFrame:
    """Registry codes that resolve: keys held by exactly one row, with ``fields``."""
    return code_index(links, fields=fields).filter(F.col("n_rows") == 1).drop("n_rows")


def hits_by_code(requests: DataFrame, links: DataFrame, by_day: bool = False) -> DataFrame:
    """Found hits per registry row (and per day): hits, https_hits, first and last hit."""
    keys = ["code_key", "day"] if by_day else ["code_key"]
    per_code = lookups(requests).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_https")).alias("https_hits"),
        F.min("ts").alias("first_hit"),
        F.max("ts").alias("last_hit"),
    )
    return per_code.join(found_index(links), "code_key")


def status_counts(requests: DataFrame, links: DataFrame, time_key) -> DataFrame:
    """Requests per (time bucket, status); status is the outcome, or ``create``."""
    classified = classify_requests(requests).withColumn("bucket", time_key)
    codes = (
        classified.filter(F.col("route") == "lookup")
        .groupBy("bucket", F.lower("code").alias("code_key"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .join(found_index(links, fields=("entry",)).select("code_key", F.lit(True).alias("hit")), "code_key", "left")
        .select("bucket", F.when(F.col("hit"), "found").otherwise("not_found").alias("status"), "requests")
    )
    others = (
        classified.filter(F.col("route") != "lookup")
        .groupBy("bucket", F.col("route").alias("status"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return codes.unionByName(others).groupBy("bucket", "status").agg(F.sum("requests").alias("requests"))


def top_ranked(df: DataFrame, order_col: str, k: int, partition: list[str] | None = None) -> DataFrame:
    """Rows whose ``rank()`` by ``order_col`` descending is at most ``k`` (ties kept)."""
    window = Window.orderBy(F.desc(order_col))
    if partition:
        window = Window.partitionBy(*partition).orderBy(F.desc(order_col))
    return df.withColumn("rank", F.rank().over(window).cast("int")).filter(F.col("rank") <= k)

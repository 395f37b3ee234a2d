"""DNS answers reduced to one address per host, and host liveness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.keys import match_key, spread_key
from linkforge.functions.urls import is_ipv4


def reduce_hosts(hosts: DataFrame) -> DataFrame:
    """One row per ``lower(host)`` with its smallest valid IPv4 answer.

    NULL and invalid answers are dropped before grouping, and the grouping is
    partially aggregated on the map side, so a host with many answers costs
    one row per task in the shuffle.  Host names are otherwise kept as given.
    """
    return (
        hosts.filter(is_ipv4(F.col("ip")))
        .groupBy(F.lower("host").alias("host"))
        .agg(F.min("ip").alias("ip"))
    )


def attach_ip(
    rows: DataFrame, reduced_hosts: DataFrame, spread_by: str, host_col: str = "host", ip_col: str = "ip"
) -> DataFrame:
    """Add ``ip_col``: the host itself when it is an IPv4 literal, else its DNS address.

    One left join on the host; rows whose host needs no lookup (a literal or
    NULL) join on a never-matching key spread by ``spread_by``, so a flood of
    NULL hosts cannot land in one partition.  A hot host (a popular target) is
    left to AQE's skew-join split, or to a broadcast when the reduced DNS table
    measures small.
    """
    host = F.col(host_col)
    literal = is_ipv4(host)
    key = spread_key(host, ~literal, F.col(spread_by))
    answers = reduced_hosts.select(match_key(F.col("host")).alias("_host_key"), F.col("ip").alias("_dns_ip"))
    joined = rows.withColumn("_host_key", key).join(answers, "_host_key", "left")
    return joined.withColumn(ip_col, F.when(literal, host).otherwise(F.col("_dns_ip"))).drop("_host_key", "_dns_ip")

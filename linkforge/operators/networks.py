"""Networks of hosts that share addresses, directly or through other hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.urls import is_ipv4, target_host
from linkforge.operators.components import connected_components
from linkforge.session import written


def group_hosts(answers: DataFrame) -> DataFrame:
    """``host, network`` for every host of ``answers`` (``host, ip``); a network is named after its first host.

    All hosts of an address are linked to the first of them, so an address that very
    many hosts share costs one link for each host, not one for each pair.
    """
    held = written(answers.select("host", "ip").distinct(), "host-answers")
    first = held.groupBy("ip").agg(F.min("host").alias("b"))
    roots = connected_components(held.join(first, "ip").select(F.col("host").alias("a"), "b"))
    hosts = held.select("host").distinct()
    return hosts.join(roots.withColumnRenamed("node", "host"), "host", "left").select(
        "host", F.coalesce("root", "host").alias("network")
    )


def link_networks(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Hosts with an address, their network, and the registered links of both.

    ``answers`` are DNS answers (``host, ip``) of any time; other than IPv4 addresses don't
    count.  A link to an IPv4 literal makes that literal a host with itself as address.
    """
    linked = links.groupBy(target_host("long_link").alias("host")).agg(F.count(F.lit(1)).alias("links"))
    linked = written(linked.filter(F.col("host").isNotNull()), "linked-hosts")
    named = answers.select(F.lower("host").alias("host"), "ip").filter(is_ipv4("ip"))
    literals = linked.filter(is_ipv4("host")).select("host", F.col("host").alias("ip"))
    members = group_hosts(named.unionByName(literals)).join(linked, "host", "left")
    members = written(members.select("host", "network", F.coalesce("links", F.lit(0)).cast("long").alias("links")), "members")
    sums = members.groupBy("network").agg(F.count(F.lit(1)).alias("network_hosts"), F.sum("links").alias("network_links"))
    return members.join(sums, "network").select("host", "network", "network_hosts", "links", "network_links")

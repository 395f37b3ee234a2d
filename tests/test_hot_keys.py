"""Lookup joins must let Spark split a hot key, and must match whatever text a key holds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.operators.hosts import attach_ip
from linkforge.operators.resolution import resolve_as_of, resolve_codes, resolve_requests
from linkforge.operators.submissions import match_existing

T0 = dt.datetime(2024, 3, 1)
LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_limits(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_THRESHOLDS}
    for k, v in LOW_THRESHOLDS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["requests", "codes", "hosts", "links"])
def test_hot_key_is_split(spark, small_limits, job):
    links = spark.range(2000).select(
        F.col("id").alias("entry"), F.concat(F.lit("h.example/"), "id").alias("long_link"),
        F.concat(F.lit("c"), F.lpad("id", 5, "0")).alias("short_link_ID"), F.lit(T0).cast("timestamp_ntz").alias("op_time"),
        F.lit("192.0.2.1").alias("entry_source_ip"),
    )
    hot = F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id") % 2000)
    rows = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("request_id"), F.lit(T0).cast("timestamp_ntz").alias("ts"), hot.alias("n"), (F.col("id") % 2 == 0).alias("is_https"),
    )
    code = F.concat(F.lit("c"), F.lpad("n", 5, "0"))
    if job == "requests":
        joined = resolve_requests(rows.withColumn("query_string", code), links)
    elif job == "codes":
        joined = resolve_codes(rows.withColumn("code", code), links)
    elif job == "hosts":
        hosts = links.groupBy(F.col("short_link_ID").alias("host")).agg(F.min("entry_source_ip").alias("ip"))
        joined = attach_ip(rows.withColumn("host", code), hosts, "request_id")
    else:
        joined = match_existing(rows.withColumn("url_key", F.concat(F.lit("h.example/"), "n")), links)
    assert "skew=true" in _final_plan(joined)


def test_requests_are_not_sorted_by_code(spark, small_limits):
    """A popular code holds any number of requests, so none of the joins may gather them in memory."""
    links = spark.createDataFrame([(1, "a.example/x", "aaaaaa", T0, "192.0.2.1")], schemas.LINKS)
    requests = spark.createDataFrame([(i, T0, "AAAAAA", True) for i in range(9)], schemas.REQUESTS)
    for joined in (resolve_requests(requests, links), resolve_as_of(requests, links), resolve_codes(requests.withColumn("code", F.col("query_string")), links)):
        by_match = [line for line in _final_plan(joined).splitlines() if "Join" in line and "_match" in line]
        assert by_match and all("ShuffledHashJoin" in line for line in by_match)
        assert {r.status for r in joined.collect()} == {"found"}


def test_codes_that_start_with_a_nul_character_resolve(spark):
    code = "\u0000abcde"
    links = spark.createDataFrame([(1, "a.example/x", code, T0, "192.0.2.1")], schemas.LINKS)
    requests = spark.createDataFrame([(1, T0, code, True), (2, T0, None, True)], schemas.REQUESTS)
    assert {r.request_id: r.status for r in resolve_requests(requests, links).collect()} == {1: "found", 2: "landing"}

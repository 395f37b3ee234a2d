"""Laws the jobs promise, checked over whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkforge.functions.codes import proposed_code
from linkforge.operators.resolution import resolve_requests
from linkforge.plans import resolve_jobs, tables
from linkforge.plans.shorten import shorten


def _outcomes(df):
    return {r["request_id"]: (r["status"], r["location"]) for r in df.collect()}


def test_letter_case_of_a_code_does_not_change_resolution(spark, sf_small):
    requests = tables.requests(spark, sf_small)
    links = tables.links(spark, sf_small)
    base = resolve_requests(requests, links).filter(F.col("route") == "lookup")
    swapped = requests.withColumn("query_string", F.upper("query_string"))
    flipped = resolve_requests(swapped, links).filter(F.col("route") == "lookup")
    a, b = _outcomes(base.select("request_id", "status", "location")), _outcomes(
        flipped.select("request_id", "status", "location")
    )
    shared = set(a) & set(b)
    assert shared and all(a[k] == b[k] for k in shared)


def test_stricter_lookups_only_find_what_the_batch_resolver_finds(spark, sf_small):
    batch = _outcomes(resolve_jobs.resolve_batch(spark, sf_small))
    for job in (resolve_jobs.resolve_batch_case_sensitive, resolve_jobs.resolve_as_of_time):
        for rid, (status, loc) in _outcomes(job(spark, sf_small)).items():
            if status == "found":
                assert batch[rid] == ("found", loc)


def test_about_half_of_code_characters_are_digits(spark):
    keys = spark.range(20000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("url_key"))
    codes = [r[0] for r in keys.select(proposed_code("url_key")).collect()]
    digits = sum(ch.isdigit() for c in codes for ch in c) / (6 * len(codes))
    assert 0.48 < digits < 0.52
    assert len(set(codes)) > 0.999 * len(codes)


def test_scheme_and_case_of_a_submission_do_not_change_its_code(spark, sf_small):
    subs = tables.submissions(spark, sf_small)
    links, hosts = tables.links(spark, sf_small), tables.hosts(spark, sf_small)
    result = shorten(subs, links, hosts)
    with_code = result.outcomes.filter(F.col("short_link_ID").isNotNull())
    per_key = with_code.groupBy("url_key").agg(F.countDistinct("short_link_ID").alias("codes"))
    assert per_key.filter("codes > 1").count() == 0
    created = with_code.filter(F.col("status") == "created").groupBy("url_key").count()
    assert created.filter("count > 1").count() == 0
    assert result.outcomes.count() == subs.count()

"""Bounded-memory estimates against exact answers computed by brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from linkforge.operators.sketches import (
    bloom_blocks,
    bloom_contains,
    bloom_filter,
    count_min_estimate,
    count_min_sketch,
    heavy_hitters,
    misra_gries,
)


def _skewed_keys(spark, n=60_000, seed=5):
    # Made-up keys: one very hot key, a few warm ones and a long tail.
    rnd = random.Random(seed)
    keys = []
    for _ in range(n):
        x = rnd.random()
        if x < 0.10:
            keys.append("hot")
        elif x < 0.115:
            keys.append(f"warm{rnd.randint(0, 2)}")
        elif x < 0.125:
            keys.append(f"edge{rnd.randint(0, 1)}")
        else:
            keys.append(f"tail{rnd.randint(0, 20_000)}")
    return keys, spark.createDataFrame([(k,) for k in keys], "k string").repartition(6)


def test_misra_gries_keeps_every_frequent_key(spark):
    keys, df = _skewed_keys(spark)
    k = 50
    survivors = {r["key"] for r in misra_gries(df, "k", k).collect()}
    counts = {}
    for key in keys:
        counts[key] = counts.get(key, 0) + 1
    frequent = {key for key, c in counts.items() if c > len(keys) / (k + 1)}
    assert frequent <= survivors
    assert len(survivors) <= k


def test_heavy_hitters_are_exact_above_the_share(spark):
    keys, df = _skewed_keys(spark)
    got = {r["k"]: r["est_count"] for r in heavy_hitters(df, "k", 0.01, 200).collect()}
    counts = {}
    for key in keys:
        counts[key] = counts.get(key, 0) + 1
    assert got == {key: float(c) for key, c in counts.items() if c >= 0.01 * len(keys)}


def test_count_min_never_undercounts(spark):
    keys, df = _skewed_keys(spark)
    eps = 0.001
    width, depth = int(math.ceil(math.e / eps)), 5
    sketch = count_min_sketch(df, "k", depth, width)
    distinct = spark.createDataFrame([(k,) for k in sorted(set(keys))], "k string")
    est = {r["k"]: r["est"] for r in count_min_estimate(distinct, "k", sketch, depth, width).collect()}
    counts = {}
    for key in keys:
        counts[key] = counts.get(key, 0) + 1
    assert all(est[key] >= c for key, c in counts.items())
    close = sum(1 for key, c in counts.items() if est[key] - c <= eps * len(keys))
    assert close >= 0.99 * len(counts)


def test_bloom_filter_has_no_misses_and_few_false_alarms(spark):
    members = [f"in{i}.example.com/{i * 7}" for i in range(5000)]
    others = [f"out{i}.example.com/{i * 3}" for i in range(20000)]
    blocks = bloom_blocks(len(members))
    bloom = bloom_filter(spark.createDataFrame([(m,) for m in members], "k string"), "k", blocks)
    probe = spark.createDataFrame([(m, True) for m in members] + [(o, False) for o in others], "k string, member boolean")
    out = bloom_contains(probe, "k", bloom, blocks)
    assert out.filter(F.col("member") & ~F.col("maybe")).count() == 0
    false_alarms = out.filter(~F.col("member") & F.col("maybe")).count()
    assert false_alarms <= 0.01 * len(others)


def test_approx_jobs_meet_their_bounds(spark, sf_small):
    from linkforge.operators.reports import lookups
    from linkforge.plans import approx_jobs, tables

    exact = {r["day"]: r["n"] for r in lookups(tables.requests(spark, sf_small)).groupBy("day").agg(
        F.countDistinct("code_key").alias("n")).collect()}
    est = {r["day"]: r["distinct_codes_est"] for r in approx_jobs.approx_distinct_codes_daily(spark, sf_small).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    lengths = sorted(r[0] for r in tables.links(spark, sf_small).select(F.length("long_link")).collect())
    n = len(lengths)
    for r in approx_jobs.approx_link_length_quantiles(spark, sf_small).collect():
        lo = sum(1 for v in lengths if v < r["length"])
        hi = sum(1 for v in lengths if v <= r["length"])
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n

    subs = tables.submissions(spark, sf_small)
    keys = subs.select("request_id", F.lower(F.regexp_replace("url", "^https?://", "")).alias("k")).filter("k is not null")
    registered = {r[0] for r in tables.links(spark, sf_small).select(F.lower("long_link")).collect()}
    flags = {r["request_id"]: r["maybe_registered"] for r in approx_jobs.urls_maybe_registered(spark, sf_small).collect()}
    rows = keys.collect()
    assert all(flags[r["request_id"]] for r in rows if r["k"] in registered)
    unregistered = [r for r in rows if r["k"] not in registered]
    assert sum(1 for r in unregistered if flags[r["request_id"]]) <= 0.01 * len(unregistered)

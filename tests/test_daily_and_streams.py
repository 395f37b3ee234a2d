"""Day-by-day shortening and the streaming jobs: equal to the batch rules, restartable."""

from __future__ import annotations

import datetime as dt
import random
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkforge import schemas
from linkforge.operators.constraints import check_constraints
from linkforge.operators.resolution import resolve_requests
from linkforge.plans.daily import run_daily_batches
from linkforge.plans.shorten import shorten
from linkforge.plans.shorten_jobs import shorten_into
from linkforge.plans.tables import table_path
from linkforge.sources.registry import Registry
from linkforge.streaming.jobs import run_resolve_stream, run_shorten_stream
from linkforge.streaming.sinks import read_outcomes

T0 = dt.datetime(2024, 3, 1)
_SHORTEN_OUT = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
     T.StructField("short_link_ID", T.StringType()), T.StructField("short_url", T.StringType())]
)


def _world(spark):
    # Made-up hosts, registry rows and submissions over four days.
    rnd = random.Random(3)
    hosts = spark.createDataFrame([(f"h{i}.example.com", f"192.0.2.{i}") for i in range(5)], schemas.HOSTS)
    links = spark.createDataFrame(
        [(i + 1, f"h{i % 5}.example.com/old{i}", f"o{i}", T0 - dt.timedelta(days=1), "192.0.2.1") for i in range(8)],
        schemas.LINKS,
    )
    subs = []
    for rid in range(160):
        day = rid % 4
        url = rnd.choice(["http://", "https://", ""]) + f"h{rnd.randint(0, 6)}.example.com/p{rnd.randint(0, 70)}"
        subs.append((rid, T0 + dt.timedelta(days=day, seconds=rnd.randint(0, 80000)), url))
    return hosts, links, spark.createDataFrame(subs, schemas.SUBMISSIONS)


def _naive_daily(spark, hosts, links, subs, code_length):
    registry = links
    out = {}
    days = sorted({r[0] for r in subs.select(F.to_date("ts")).collect()})
    for day in days:
        batch = subs.filter(F.to_date("ts") == F.lit(day))
        result = shorten(batch, registry, hosts, code_length=code_length)
        for r in result.outcomes.collect():
            out[r["request_id"]] = (r["status"], r["short_link_ID"])
        registry = registry.unionByName(result.new_links).checkpoint()
    return out, registry


def test_daily_batches_equal_a_plain_day_loop(spark):
    hosts, links, subs = _world(spark)
    base = tempfile.mkdtemp(prefix="daily-")
    links.write.parquet(f"{base}/links.parquet")
    want, want_registry = _naive_daily(spark, hosts, links, subs, code_length=2)
    registry = Registry(spark, f"{base}/registry", base=[f"{base}/links.parquet"])
    got = {r["request_id"]: (r["status"], r["short_link_ID"])
           for r in run_daily_batches(registry, subs, hosts, code_length=2).collect()}
    assert got == want
    assert sorted(registry.read().collect()) == sorted(want_registry.collect())
    assert check_constraints(registry.read()).count() == 0
    # A second run on the same registry finds every day committed and changes nothing.
    again = {r["request_id"]: (r["status"], r["short_link_ID"])
             for r in run_daily_batches(registry, subs, hosts, code_length=2).collect()}
    assert again == want
    assert registry.read().count() == want_registry.count()


def _stream_dir(spark, df, name):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    df.write.parquet(f"{folder}/{name}-part.parquet")
    return folder


def test_shorten_stream_restart_neither_loses_nor_repeats(spark):
    hosts, links, subs = _world(spark)
    folder = tempfile.mkdtemp(prefix="stream-")
    links.write.parquet(f"{folder}/links.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    first, second = subs.filter("request_id < 80"), subs.filter("request_id >= 60")
    first.write.parquet(f"{src}/a.parquet")
    registry = Registry(spark, f"{folder}/registry", base=[f"{folder}/links.parquet"])
    sink, ckpt = f"{folder}/out", f"{folder}/ckpt"

    def stream():
        return spark.readStream.schema(schemas.SUBMISSIONS).parquet(f"{src}/*.parquet")

    run_shorten_stream(stream(), registry, hosts, sink, ckpt)
    # New data arrives, including redeliveries of ids 60-79; then the job restarts.
    second.write.parquet(f"{src}/b.parquet")
    run_shorten_stream(stream(), registry, hosts, sink, ckpt)
    got = read_outcomes(spark, sink, _SHORTEN_OUT)
    assert got.count() == 160 and got.select("request_id").distinct().count() == 160
    assert check_constraints(registry.read()).count() == 0
    codes = got.filter(F.col("short_link_ID").isNotNull()).join(
        subs.select("request_id", F.lower(F.regexp_replace("url", "^https?://", "")).alias("k")), "request_id"
    )
    assert codes.groupBy("k").agg(F.countDistinct("short_link_ID").alias("n")).filter("n > 1").count() == 0
    created = got.filter(F.col("status") == "created").join(
        subs.select("request_id", F.lower(F.regexp_replace("url", "^https?://", "")).alias("k")), "request_id"
    )
    assert created.groupBy("k").count().filter("count > 1").count() == 0


def test_resolve_stream_matches_batch_and_replays_nothing(spark):
    links = spark.createDataFrame(
        [(1, "https://a.example.com/x", "aB3x90", T0, "192.0.2.1")], schemas.LINKS
    )
    rows = [(i, T0 + dt.timedelta(minutes=i), qs, i % 2 == 0)
            for i, qs in enumerate(["aB3x90", "AB3X90", "zzzzzz", "", None, "submit", "aB3x9", "aB3x900"])]
    src = tempfile.mkdtemp(prefix="resolve-src-")
    spark.createDataFrame(rows, schemas.REQUESTS).write.parquet(f"{src}/a.parquet")
    folder = tempfile.mkdtemp(prefix="resolve-")

    def stream():
        return spark.readStream.schema(schemas.REQUESTS).parquet(f"{src}/*.parquet")

    run_resolve_stream(stream(), links, f"{folder}/out", f"{folder}/ckpt")
    # The same rows delivered again in a new file.
    spark.createDataFrame(rows[:3], schemas.REQUESTS).write.parquet(f"{src}/b.parquet")
    run_resolve_stream(stream(), links, f"{folder}/out", f"{folder}/ckpt")
    got = {r["request_id"]: (r["status"], r["location"]) for r in spark.read.parquet(f"{folder}/out").collect()}
    assert got == {
        0: ("found", "https://a.example.com/x"),
        1: ("found", "http://a.example.com/x"),
        2: ("not_found", None),
        3: ("landing", None),
        4: ("landing", None),
        6: ("code_too_short", None),
        7: ("code_too_long", None),
    }


def test_table_path_names_tables_by_file():
    assert table_path("/data/x/", "hit_requests") == "/data/x/hit_requests.parquet"


def test_daily_batches_equal_a_plain_day_loop_with_three_character_codes(spark):
    hosts, links, subs = _world(spark)
    base = tempfile.mkdtemp(prefix="daily3-")
    links.write.parquet(f"{base}/links.parquet")
    want, want_registry = _naive_daily(spark, hosts, links, subs, code_length=3)
    registry = Registry(spark, f"{base}/registry", base=[f"{base}/links.parquet"])
    got = {r["request_id"]: (r["status"], r["short_link_ID"])
           for r in run_daily_batches(registry, subs, hosts, code_length=3).collect()}
    assert got == want
    assert sorted(registry.read().collect()) == sorted(want_registry.collect())


def test_daily_batches_resume_after_a_partial_run(spark):
    hosts, links, subs = _world(spark)
    base = tempfile.mkdtemp(prefix="daily-resume-")
    links.write.parquet(f"{base}/links.parquet")
    want, want_registry = _naive_daily(spark, hosts, links, subs, code_length=2)
    registry = Registry(spark, f"{base}/registry", base=[f"{base}/links.parquet"])
    # A first run that only saw the first two days, as if it stopped there.
    first_days = subs.filter(F.to_date("ts") < F.lit(dt.date(2024, 3, 3)))
    run_daily_batches(registry, first_days, hosts, code_length=2).collect()
    got = {r["request_id"]: (r["status"], r["short_link_ID"])
           for r in run_daily_batches(registry, subs, hosts, code_length=2).collect()}
    assert got == want
    assert sorted(registry.read().collect()) == sorted(want_registry.collect())


def test_live_registry_stream_sees_codes_appended_between_micro_batches(spark):
    from linkforge.streaming.jobs import run_resolve_stream_live

    base = tempfile.mkdtemp(prefix="live-")
    spark.createDataFrame([(1, "a.example.com/x", "aaaaaa", T0, "192.0.2.1")], schemas.LINKS).write.parquet(
        f"{base}/links.parquet"
    )
    registry = Registry(spark, f"{base}/registry", base=[f"{base}/links.parquet"])
    src = tempfile.mkdtemp(prefix="live-src-")
    spark.createDataFrame([(1, T0, "bbbbbb", True), (2, T0, "aaaaaa", False)], schemas.REQUESTS).write.parquet(
        f"{src}/a.parquet"
    )

    def stream():
        return spark.readStream.schema(schemas.REQUESTS).parquet(f"{src}/*.parquet")

    run_resolve_stream_live(stream(), registry, f"{base}/out", f"{base}/ckpt")
    # Another job registers the code, then a new request for it arrives.
    registry.append(spark.createDataFrame([(2, "b.example.com/y", "BBBBBB", T0, "192.0.2.2")], schemas.LINKS), 0)
    spark.createDataFrame([(3, T0, "bbbbbb", True)], schemas.REQUESTS).write.parquet(f"{src}/b.parquet")
    run_resolve_stream_live(stream(), registry, f"{base}/out", f"{base}/ckpt")
    got = {r["request_id"]: (r["status"], r["location"]) for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {
        1: ("not_found", None),
        2: ("found", "http://a.example.com/x"),
        3: ("found", "https://b.example.com/y"),
    }


def test_live_stream_deals_a_popular_code_to_several_writers(spark):
    from linkforge.streaming.jobs import run_resolve_stream_live

    base = tempfile.mkdtemp(prefix="popular-")
    spark.createDataFrame([(1, "a.example.com/x", "aaaaaa", T0, "192.0.2.1")], schemas.LINKS).write.parquet(f"{base}/links.parquet")
    registry = Registry(spark, f"{base}/registry", base=[f"{base}/links.parquet"])
    spark.createDataFrame([(i, T0, "aaaaaa", True) for i in range(400)], schemas.REQUESTS).write.parquet(f"{base}/src/a.parquet")
    stream = spark.readStream.schema(schemas.REQUESTS).parquet(f"{base}/src/*.parquet")
    # As with a registry too large to broadcast and partitions too large to combine.
    large = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in large}
    for k, v in large.items():
        spark.conf.set(k, v)
    try:
        run_resolve_stream_live(stream, registry, f"{base}/out", f"{base}/ckpt")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    out = spark.read.parquet(f"{base}/out")
    assert out.filter("status = 'found'").count() == 400
    assert max(r["count"] for r in out.groupBy(F.input_file_name()).count().collect()) < 200


def test_windowed_counts_keep_late_rows_and_count_repeats_once(spark):
    from linkforge.streaming.jobs import hourly_route_counts, read_hourly_counts, run_count_stream

    base = tempfile.mkdtemp(prefix="late-")
    src = tempfile.mkdtemp(prefix="late-src-")
    now = T0 + dt.timedelta(days=50, hours=5, minutes=10)
    late = [now - dt.timedelta(days=days) for days in (9, 10, 12, 40)]
    spark.createDataFrame([(1, now, "", False), (2, now, "", False)], schemas.REQUESTS).write.parquet(f"{src}/a.parquet")

    def stream():
        return spark.readStream.schema(schemas.REQUESTS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*.parquet")

    run_count_stream(stream(), hourly_route_counts, base)
    assert [r["requests"] for r in read_hourly_counts(spark, base).collect()] == [2]
    # Rows up to 40 days late, plus a redelivery of request 2, in the next micro-batch.
    rows = [(3 + i, ts, "", True) for i, ts in enumerate(late)] + [(2, now, "", False)]
    spark.createDataFrame(rows, schemas.REQUESTS).coalesce(1).write.parquet(f"{src}/b.parquet")
    run_count_stream(stream(), hourly_route_counts, base)
    counts = read_hourly_counts(spark, base)
    got = {(r["window_start"], r["route"]): r["requests"] for r in counts.collect()}
    assert got == {(now.replace(minute=0), "landing"): 2} | {(ts.replace(minute=0), "landing"): 1 for ts in late}


def test_a_replayed_micro_batch_replaces_its_half_written_output(spark):
    hosts, links, subs = _world(spark)
    folder = tempfile.mkdtemp(prefix="replay-")
    links.write.parquet(f"{folder}/links.parquet")
    src = tempfile.mkdtemp(prefix="replay-src-")
    subs.write.parquet(f"{src}/a.parquet")
    registry = Registry(spark, f"{folder}/registry", base=[f"{folder}/links.parquet"])
    stream = spark.readStream.schema(schemas.SUBMISSIONS).parquet(f"{src}/*.parquet")
    run_shorten_stream(stream, registry, hosts, f"{folder}/out", f"{folder}/ckpt")
    wanted = sorted(map(str, read_outcomes(spark, f"{folder}/out", _SHORTEN_OUT).collect()))
    # A stop after half of the output was written: no commit marker in either place.
    output = f"{folder}/out/epoch=0"
    os.remove(f"{output}/_SUCCESS")
    part = next(os.path.join(d, f) for d, _, names in os.walk(output) for f in names if f.startswith("part-"))
    os.remove(part)
    for name in ("0", ".0.crc"):
        os.remove(f"{folder}/ckpt/commits/{name}")
    run_shorten_stream(stream, registry, hosts, f"{folder}/out", f"{folder}/ckpt")
    assert sorted(map(str, read_outcomes(spark, f"{folder}/out", _SHORTEN_OUT).collect())) == wanted


def test_a_new_shorten_stream_refuses_a_registry_with_later_batches(spark):
    import pytest

    hosts, links, subs = _world(spark)
    folder = tempfile.mkdtemp(prefix="stream-guard-")
    links.write.parquet(f"{folder}/links.parquet")
    registry = Registry(spark, f"{folder}/registry", base=[f"{folder}/links.parquet"])
    registry.append(links.limit(0), 0)
    src = tempfile.mkdtemp(prefix="stream-guard-src-")
    subs.write.parquet(f"{src}/a.parquet")
    stream = spark.readStream.schema(schemas.SUBMISSIONS).parquet(f"{src}/*.parquet")
    with pytest.raises(ValueError, match="batch_offset"):
        run_shorten_stream(stream, registry, hosts, f"{folder}/out", f"{folder}/ckpt")
    run_shorten_stream(stream, registry, hosts, f"{folder}/out", f"{folder}/ckpt2", batch_offset=1)
    assert spark.read.parquet(f"{folder}/out").count() == 160


def test_a_late_url_of_a_finished_day_gets_a_code_on_the_next_open_day(spark):
    hosts, links, _ = _world(spark)
    base = tempfile.mkdtemp(prefix="daily-late-")
    links.write.parquet(f"{base}/links.parquet")
    registry = Registry(spark, f"{base}/registry", base=[f"{base}/links.parquet"])
    # Made-up submissions: the second one comes after its day is finished.
    rows = [
        (1, T0, "h1.example.com/a"),
        (2, T0 + dt.timedelta(hours=1), "h1.example.com/late"),
        (3, T0 + dt.timedelta(days=1), "h1.example.com/b"),
    ]

    def run(*ids):
        subs = spark.createDataFrame([r for r in rows if r[0] in ids], schemas.SUBMISSIONS)
        return {r["request_id"]: (r["status"], r["short_link_ID"]) for r in run_daily_batches(registry, subs, hosts).collect()}

    first = run(1)
    assert run(1, 2) == first | {2: ("deferred", None)}
    got = run(1, 2, 3)
    assert got[1] == first[1] and [got[i][0] for i in (2, 3)] == ["created", "created"]
    assert run(1, 2, 3) == got
    assert registry.read().count() == links.count() + 3


def test_longer_codes_are_registered_and_resolve(spark):
    hosts, links, subs = _world(spark)
    base = tempfile.mkdtemp(prefix="longer-")
    links.write.parquet(f"{base}/links.parquet")
    registry = Registry(spark, f"{base}/registry", base=[f"{base}/links.parquet"])
    created = shorten_into(registry, subs, hosts, 0, code_length=7).outcomes.filter("status = 'created'")
    requests = created.select("request_id", "ts", F.col("short_link_ID").alias("query_string"), F.lit(True).alias("is_https"))
    found = resolve_requests(requests, registry.read(), code_length=7)
    assert {(r["status"], len(r["short_link_ID"])) for r in found.collect()} == {("found", 7)}

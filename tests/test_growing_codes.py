"""Codes that lengthen day by day, links split by case, and runs that go on under their name."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.operators.hosts import reduce_hosts
from linkforge.operators.submissions import pre_registry_status, select_new
from linkforge.plans import registry_jobs, shorten_jobs, tables
from linkforge.plans.growing import run_growing_batches
from linkforge.plans.shorten import shorten
from linkforge.sources.registry import Registry
from linkforge.streaming import jobs as stream_jobs

from .helpers import assert_same, rows_of
from .test_daily_and_streams import _world


def plain_days(links, hosts, subs, least, room, max_attempts):
    """One day after the other, each with its own shorten batch."""
    out, rounds, length = {}, Counter(), least
    for (day,) in sorted(subs.select(F.to_date("ts")).distinct().collect()):
        batch = subs.filter(F.to_date("ts") == F.lit(day))
        new = select_new(pre_registry_status(batch, links, reduce_hosts(hosts))).count()
        used = Counter(len(code) for code in {r.short_link_ID.lower() for r in links.collect()})
        while (used[length] + new) * room > 36**length:
            length += 1
        result = shorten(batch, links, hosts, code_length=length, max_attempts=max_attempts)
        out.update({r.request_id: ((day - dt.date(1970, 1, 1)).days, length, r.status, r.short_link_ID) for r in result.outcomes.collect()})
        rounds.update((day, r.attempt) for r in result.allocated.collect())
        links = links.unionByName(result.new_links).checkpoint()
    return out, rounds, links


@pytest.mark.parametrize(("room", "max_attempts"), [(20, 8), (25, 1)])
def test_like_a_plain_day_loop(spark, tmp_path, room, max_attempts):
    """With one attempt, many URLs end a day without a code and come again."""
    hosts, links, subs = _world(spark)
    wanted, rounds, after = plain_days(links, hosts, subs, 1, room, max_attempts)
    assert len({length for _, length, _, _ in wanted.values()}) > 1
    assert any(status == "code_exhausted" for _, _, status, _ in wanted.values()) == (max_attempts == 1)
    links.write.parquet(f"{tmp_path}/links")
    registry = Registry(spark, f"{tmp_path}/registry", base=[f"{tmp_path}/links"])
    options = {"least_length": 1, "room": room, "max_attempts": max_attempts}
    # A run that saw only the first days stands for one that was stopped.
    run_growing_batches(registry, subs.filter(F.to_date("ts") < "2024-03-03"), hosts, **options)
    found = {r[0]: tuple(r)[1:] for r in run_growing_batches(registry, subs, hosts, **options).outcomes.collect()}
    assert found == wanted
    assert_same(rows_of(registry.read()), rows_of(after))
    again = Registry(spark, f"{tmp_path}/again", base=[f"{tmp_path}/links"])
    counted = shorten_jobs.code_collisions(run_growing_batches(again, subs, hosts, **options).rounds).collect()
    assert {(r.day, r.attempt): r.url_keys for r in counted} == rounds
    for r in counted:
        assert r.lost_first == sum(n for (day, attempt), n in rounds.items() if day == r.day and attempt != 0)


def test_links_in_other_letter_case_get_their_own_codes(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, 12)
    links = [(1, "h.example.com/Old", "AAAAAA", at, "192.0.2.1"), (2, "h.example.com/both", "BBBBBB", at, "192.0.2.1")]
    urls = ["https://h.example.com/OLD", "h.example.com/Old", "h.example.com/New", "h.example.com/NEW", "http://h.example.com/old", "H.example.com/new",
            "h.example.com/OLD", "h.example.com/both", "h.example.com/x y"]
    spark.createDataFrame(links, schemas.LINKS).write.parquet(f"{tmp_path}/link_mapping.parquet")
    spark.createDataFrame([("h.example.com", "192.0.2.1")], schemas.HOSTS).write.parquet(f"{tmp_path}/host_addresses.parquet")
    rows = [(i, at + dt.timedelta(seconds=i, milliseconds=5), url) for i, url in enumerate(urls)]
    spark.createDataFrame(rows, schemas.SUBMISSIONS).write.parquet(f"{tmp_path}/url_submissions.parquet")
    found = shorten_jobs.links_split_by_case(spark, str(tmp_path)).orderBy("entry").collect()
    assert [(r.entry, r.long_link, r.merged_entry, r.op_time.second) for r in found] == [
        (4, "h.example.com/OLD", 1, 0), (5, "h.example.com/NEW", 3, 3), (6, "h.example.com/old", 1, 4), (7, "H.example.com/new", 3, 5),
    ]
    assert len({r.short_link_ID.lower() for r in found} | {"aaaaaa", "bbbbbb"}) == 6


def test_longer_codes_for_new_links_only(spark, sf_small):
    short, long = ({r.request_id: r for r in job(spark, sf_small).collect()} for job in (shorten_jobs.shorten_batch, shorten_jobs.code_length_upgrade))
    registered = {r.short_link_ID for r in tables.links(spark, sf_small).collect()}
    assert short.keys() == long.keys()
    for number, row in long.items():
        assert row.status == short[number].status and (row.location is None) == (row.short_link_ID is None)
        if row.short_link_ID in registered:
            assert row.short_link_ID == short[number].short_link_ID
        elif row.short_link_ID:
            assert len(row.short_link_ID) == 7 and row.location.startswith("https://")


@pytest.mark.parametrize(
    "job",
    [shorten_jobs.shorten_batch, registry_jobs.registry_import, shorten_jobs.shorten_daily_batches, stream_jobs.shorten_stream, stream_jobs.hits_per_code_stream],
)
def test_a_second_call_under_one_run_name_adds_nothing(spark, sf_small, job):
    spark.conf.set("spark.linkforge.run", f"again-{job.__name__}-{id(job)}")
    try:
        first = rows_of(job(spark, sf_small))
        base = stream_jobs.job_dir(spark, job.__name__)
        registry = Registry(spark, f"{base}/registry", base=[tables.table_path(sf_small, tables.LINKS)])
        before = (registry.committed_batches(), registry.read().count())
        assert_same(rows_of(job(spark, sf_small)), first)
        assert (registry.committed_batches(), registry.read().count()) == before
    finally:
        spark.conf.unset("spark.linkforge.run")

"""Jobs without reference SQL against plain-Python versions over whole tables."""

from __future__ import annotations

import os
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkforge.plans import resolve_jobs, shorten_jobs
from linkforge.plans.shorten import shorten
from linkforge.plans import tables


def python_route(qs):
    qs = qs or ""
    params = qs.split("&")
    if any(p.split("=", 1)[0] == "submit" for p in params):
        return "create"
    if qs == "":
        return "landing"
    n = len(qs.encode("utf-8"))
    return "lookup" if n == 6 else ("code_too_long" if n > 6 else "code_too_short")


def python_form_url(qs):
    value = ""
    for p in (qs or "").split("&"):
        name, _, rest = p.partition("=")
        if name == "URL":
            value = rest
    try:
        return unquote_to_bytes(value.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _distinct_requests(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "hit_requests.parquet")).to_pylist()
    return {r["request_id"]: r for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_requests_classify_matches_python(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    want = {}
    for rid, r in _distinct_requests(tables_dir).items():
        route = python_route(r["query_string"])
        qs = r["query_string"] or ""
        want[rid] = (
            route,
            len(qs.encode("utf-8")),
            r["query_string"] if route == "lookup" else None,
            python_form_url(qs) if route == "create" else None,
        )
    got = {r["request_id"]: (r["route"], r["n_bytes"], r["code"], r["url"])
           for r in resolve_jobs.requests_classify(spark, tables_dir).collect()}
    assert got == want


def test_create_requests_to_submissions_matches_python(spark, sf_medium):
    want = {rid: (r["ts"], python_form_url(r["query_string"]))
            for rid, r in _distinct_requests(sf_medium).items() if python_route(r["query_string"]) == "create"}
    got = {r["request_id"]: (r["ts"], r["url"])
           for r in shorten_jobs.create_requests_to_submissions(spark, sf_medium).collect()}
    assert got == want


def test_request_log_serve_is_resolve_plus_shorten_of_creates(spark, sf_small):
    served = {r["request_id"]: r for r in shorten_jobs.request_log_serve(spark, sf_small).collect()}
    resolved = {r["request_id"]: (r["status"], r["location"])
                for r in resolve_jobs.resolve_batch(spark, sf_small).collect()}
    creates = shorten_jobs.create_requests_to_submissions(spark, sf_small)
    shortened = shorten(creates, tables.links(spark, sf_small), tables.hosts(spark, sf_small))
    created = {r["request_id"]: (r["status"], r["short_link_ID"]) for r in shortened.outcomes.collect()}
    assert set(served) == set(resolved) | set(created)
    for rid, row in served.items():
        if row["route"] == "create":
            assert (row["status"], row["short_link_ID"]) == created[rid]
            assert row["location"] is None
        else:
            assert (row["status"], row["location"]) == resolved[rid]
            assert row["short_link_ID"] is None
    live_creates = [r for r in creates.collect() if r["url"]]
    assert live_creates, "the log should hold form submissions"
    assert shortened.outcomes.filter(F.col("status") == "created").count() > 0


def test_code_neighbours_match_pairwise_python(spark, tmp_path):
    import datetime as dt
    import random

    from linkforge import schemas
    from linkforge.plans import report_jobs

    # Made-up registry rows with planted case twins and one-character neighbours.
    rnd = random.Random(4)
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    codes = ["".join(rnd.choice("ab01") for _ in range(3)) for _ in range(80)]
    codes += ["aB3x90", "Ab3x90", "aB3x91", "zzzzzz", "zzzzzy", "q"]
    codes += ["".join(rnd.choice(alphabet) for _ in range(6)) for _ in range(40)]
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i + 1, f"site{i}.example.com/", c, t0, "192.0.2.1") for i, c in enumerate(codes)]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, schemas.LINKS).write.parquet(str(folder / "link_mapping.parquet"))

    want = {}
    for i, a in enumerate(codes):
        twins = sum(1 for j, b in enumerate(codes) if j != i and a.lower() == b.lower() and a != b)
        near = sum(
            1 for j, b in enumerate(codes)
            if j != i and len(a) == len(b) and sum(x != y for x, y in zip(a.lower(), b.lower())) == 1
        )
        if twins or near:
            want[i + 1] = (a, twins, near)
    got = {r["entry"]: (r["short_link_ID"], r["case_twins"], r["one_char_neighbours"])
           for r in report_jobs.registry_code_neighbours(spark, str(folder)).collect()}
    assert want and got == want

"""Hand-written edge cases for the shorten and resolve rules.

All rows here are made up for the tests; hosts are under reserved test
domains and addresses are documentation addresses.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.functions.requests import form_decode
from linkforge.operators.allocation import generate_codes
from linkforge.operators.constraints import check_constraints
from linkforge.operators.resolution import classify_requests, resolve_requests
from linkforge.plans.shorten import shorten

T0 = dt.datetime(2023, 12, 1)


@pytest.fixture()
def hosts(spark):
    return spark.createDataFrame(
        [("example.com", "192.0.2.10"), ("docs.example.org", "192.0.2.20")], schemas.HOSTS
    )


@pytest.fixture()
def links(spark):
    return spark.createDataFrame(
        [
            (1, "example.com/a", "aB3x90", T0, "192.0.2.10"),
            (4, "https://docs.example.org/q/17", "60k12Z", T0, "192.0.2.20"),
            (9, "gone.example.net/z", "QrStUv", T0, "192.0.2.30"),
        ],
        schemas.LINKS,
    )


SUBMISSIONS = [
    (1, "", "empty", None),
    (2, None, "empty", None),
    (3, "https://example.com/a", "existing", "aB3x90"),
    (4, "http://example.com/a", "existing", "aB3x90"),
    (5, "http://EXAMPLE.com/A", "existing", "aB3x90"),
    (6, "https://example.com/a/", "created", "Gh4Y1d"),
    (7, "http://example.com/a/", "existing", "Gh4Y1d"),
    (8, "example.com/b", "created", "411VCr"),
    (9, "https://example.com/a b", "has_space", None),
    (10, " ", "has_space", None),
    (11, "http:///x", "no_host", None),
    (12, "https://nope.example.net/", "unreachable", None),
    (13, "https://a.b.c.invalid/", "unreachable", None),
    (14, "http://192.0.2.7/x", "created", "h7NFgB"),
    (15, "HTTP://example.com/c", "created", "lzt14E"),
    (16, "https://docs.example.org/q/17", "created", "337E1C"),
    (17, "https://example.com/o'k\\n", "created", "76qGrR"),
    (18, "https://example.com/" + "x" * 488, "created", "6U6925"),
    (19, "https://example.com/" + "x" * 489, "too_long", None),
    (20, "https://u:p@example.com:8080/x", "created", "4bu9dS"),
    (21, "https://example.com/a\tb", "created", "169KQC"),
    (22, "https://nope.example.net/a b", "has_space", None),
    (23, "https://gone.example.net/z", "unreachable", None),
]


def _submissions(spark, rows):
    return spark.createDataFrame(
        [(rid, T0 + dt.timedelta(seconds=rid), url) for rid, url, *_ in rows], schemas.SUBMISSIONS
    )


def test_shorten_statuses_and_codes(spark, links, hosts):
    result = shorten(_submissions(spark, SUBMISSIONS), links, hosts)
    got = {r["request_id"]: (r["status"], r["short_link_ID"]) for r in result.outcomes.collect()}
    want = {rid: (status, code) for rid, _, status, code in SUBMISSIONS}
    assert got == want


def test_shorten_new_rows_are_numbered_after_the_registry(spark, links, hosts):
    result = shorten(_submissions(spark, SUBMISSIONS), links, hosts)
    rows = sorted(result.new_links.collect(), key=lambda r: r["entry"])
    assert [r["entry"] for r in rows] == list(range(10, 19))
    by_code = {r["short_link_ID"]: r for r in rows}
    assert by_code["Gh4Y1d"]["long_link"] == "example.com/a/"
    assert by_code["lzt14E"]["long_link"] == "HTTP://example.com/c"
    assert by_code["h7NFgB"]["entry_source_ip"] == "192.0.2.7"
    assert by_code["4bu9dS"]["entry_source_ip"] == "192.0.2.10"
    assert by_code["Gh4Y1d"]["op_time"] == T0 + dt.timedelta(seconds=6)
    registry = links.unionByName(result.new_links)
    assert check_constraints(registry).count() == 0


def test_shorten_short_url(spark, links, hosts):
    result = shorten(_submissions(spark, SUBMISSIONS[:8]), links, hosts, base_url="https://s.test/")
    urls = {r["request_id"]: r["short_url"] for r in result.outcomes.collect()}
    assert urls[6] == "https://s.test/Gh4Y1d"
    assert urls[1] is None


def test_code_vectors(spark):
    keys = spark.createDataFrame([("example.com/a/",), ("example.com/b",)], "url_key string")
    for attempt, want in [(0, {"example.com/a/": "Gh4Y1d", "example.com/b": "411VCr"}),
                          (1, {"example.com/a/": "35s7My", "example.com/b": "1w02e1"})]:
        got = {r[0]: r[1] for r in generate_codes(keys, attempt=attempt).collect()}
        assert got == want


def test_registry_collision_moves_to_next_attempt(spark, links, hosts):
    taken = links.unionByName(
        spark.createDataFrame([(30, "elsewhere.example.com/", "gH4y1D", T0, "192.0.2.10")], schemas.LINKS)
    )
    result = shorten(_submissions(spark, SUBMISSIONS[5:6]), taken, hosts)
    row = result.outcomes.collect()[0]
    assert (row["status"], row["short_link_ID"]) == ("created", "35s7My")
    assert result.allocated.collect()[0]["attempt"] == 1


REQUESTS = [
    ("aB3x90", False, "found", "http://example.com/a"),
    ("aB3x90", True, "found", "https://example.com/a"),
    ("AB3X90", False, "found", "http://example.com/a"),
    ("60k12Z", False, "found", "http://docs.example.org/q/17"),
    ("zzzzzz", False, "not_found", None),
    ("ééé", False, "not_found", None),
    ("aB3x9", False, "code_too_short", None),
    ("aB3x900", False, "code_too_long", None),
    ("", False, "landing", None),
    (None, False, "landing", None),
    ("submit", False, "create", None),
    ("URL=a+b%2Fc&submit=Go", False, "create", None),
    ("URL=x&URL=100%&submit=", False, "create", None),
    ("URL=example.com", False, "code_too_long", None),
    ("SUBMIT", False, "not_found", None),
]


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, T0, qs, https) for i, (qs, https, *_) in enumerate(rows)], schemas.REQUESTS
    )


def test_resolve_statuses_and_locations(spark, links):
    got = {r["request_id"]: (r["status"], r["location"]) for r in resolve_requests(_requests(spark, REQUESTS), links).collect()}
    assert got == {i: (status, loc) for i, (_, _, status, loc) in enumerate(REQUESTS)}


def test_case_sensitive_lookup(spark, links):
    rows = [("aB3x90", False, None, None), ("AB3X90", False, None, None)]
    got = {r["request_id"]: r["status"] for r in resolve_requests(_requests(spark, rows), links, case_sensitive=True).collect()}
    assert got == {0: "found", 1: "not_found"}


def test_classify_bytes_and_urls(spark):
    rows = [("aB3x9", None), ("aB3x900", None), ("submit", ""), ("URL=a+b%2Fc&submit=Go", "a b/c"),
            ("URL=x&URL=100%&submit=", "100%"), ("submit=&URL=%C3%A9t%C3%A9", "été"),
            ("URL=%FF&submit", None), ("URL&submit", ""), ("URL=a=b&submit", "a=b")]
    out = classify_requests(_requests(spark, [(qs, False) for qs, _ in rows])).collect()
    got = {r["request_id"]: (r["n_bytes"], r["url"]) for r in out}
    assert got[0] == (5, None) and got[1] == (7, None)
    for i, (_, url) in enumerate(rows[2:], start=2):
        assert got[i][1] == url, rows[i]


def test_form_decode(spark):
    cases = [("a+b", "a b"), ("%41%42", "AB"), ("100%", "100%"), ("%zz", "%zz"), ("%E2%82", None),
             ("%e2%82%ac", "€"), ("", ""), ("é%20x", "é x")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(form_decode("v")).collect()]
    assert got == [w for _, w in cases]


@pytest.mark.parametrize(
    "change, want",
    [
        ({"long_link": "EXAMPLE.com/a"}, {(1, "duplicate_link"), (20, "duplicate_link")}),
        ({"short_link_ID": "AB3X90"}, {(1, "duplicate_code"), (20, "duplicate_code")}),
        ({"short_link_ID": "abcdefg"}, {(20, "too_long_short_link_ID")}),
        ({"op_time": None}, {(20, "null_op_time")}),
    ],
)
def test_constraint_violations(spark, links, change, want):
    row = {"entry": 20, "long_link": "fresh.example.com/", "short_link_ID": "Zz9Zz9", "op_time": T0,
           "entry_source_ip": "192.0.2.10"}
    row.update(change)
    extra = spark.createDataFrame([tuple(row[c] for c in schemas.LINK_COLUMNS)], schemas.LINKS)
    got = {(r["entry"], r["violation"]) for r in check_constraints(links.unionByName(extra)).collect()}
    assert got == want


def test_shorten_counts_a_redelivery_once(spark, links, hosts):
    subs = _submissions(spark, SUBMISSIONS[5:8])
    twice = subs.unionByName(subs)
    result = shorten(twice, links, hosts)
    assert result.outcomes.count() == 3
    assert sorted(r["status"] for r in result.outcomes.collect()) == ["created", "created", "existing"]


def test_resubmitting_creates_nothing(spark, links, hosts):
    subs = _submissions(spark, SUBMISSIONS)
    first = shorten(subs, links, hosts)
    registry = links.unionByName(first.new_links)
    again = shorten(subs, registry, hosts)
    assert again.new_links.count() == 0
    assert again.outcomes.filter(F.col("status") == "created").count() == 0
    codes1 = {r["request_id"]: r["short_link_ID"] for r in first.outcomes.collect()}
    codes2 = {r["request_id"]: r["short_link_ID"] for r in again.outcomes.collect()}
    assert codes1 == codes2

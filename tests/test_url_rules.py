"""URL rules against plain-Python versions over generated strings, and plan invariance."""

from __future__ import annotations

import datetime as dt
import random
import re


from linkforge import schemas
from linkforge.functions.urls import is_ipv4, link_key, redirect_target, stored_link, syntax_status, target_host
from linkforge.plans.shorten import shorten

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://")
_HOST = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)", re.S)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = re.compile(rf"{_OCTET}(?:\.{_OCTET}){{3}}")


def py_stored(url):
    return None if url is None else re.sub(r"\Ahttps?://", "", url, count=1)


def py_host(url):
    if url is None:
        return None
    full = url if _SCHEME.match(url) else "http://" + url
    m = _HOST.match(full)
    host = m.group(1).lower() if m else ""
    return host or None


def py_status(url, host):
    if url is None or url == "":
        return "empty"
    if host is None:
        return "no_host"
    if " " in url:
        return "has_space"
    return None


def _random_urls(n=3000, seed=11):
    # Made-up URL-like strings mixing schemes, user info, ports, spaces and odd characters.
    rnd = random.Random(seed)
    parts = ["http://", "https://", "HTTP://", "ftp://", "https://https://", "", " ", "x+y.z://", "://", "http:///"]
    hosts = ["a.test", "B.Example.COM", "u:p@h.test", "192.0.2.7", "256.1.1.1", "10.0.0", "", "ex.test:8080", "é.test"]
    tails = ["", "/", "/a b", "/x?q=1#f", "?q", "#f", "/\t/", "/\n", "/ü/ä", "/%41", "@x/y", ":99/z"]
    out = [None, ""]
    for _ in range(n):
        out.append(rnd.choice(parts) + rnd.choice(hosts) + rnd.choice(tails) + rnd.choice(["", "", " tail"]))
    return out


def test_url_rules_match_python(spark):
    urls = _random_urls()
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    out = df.select(
        "i",
        "url",
        stored_link("url").alias("stored"),
        link_key(stored_link("url")).alias("key"),
        target_host("url").alias("host"),
        redirect_target("url").alias("target"),
    ).withColumn("status", syntax_status("url", "host")).collect()
    for r in out:
        u = urls[r["i"]]
        assert r["stored"] == py_stored(u), u
        assert r["key"] == (None if u is None else py_stored(u).lower()), u
        assert r["host"] == py_host(u), u
        assert r["status"] == py_status(u, py_host(u)), u
        assert r["target"] == (None if u is None else re.sub(r"\A(?i:https?://)", "", u, count=1)), u


def test_ipv4_rule_matches_python(spark):
    rnd = random.Random(5)
    values = [None, "", "1.2.3.4", "01.2.3.4", "1.2.3.4 ", "1.2.3", "255.255.255.255", "256.0.0.1", "1.2.3.4\n"]
    values += [".".join(str(rnd.randint(0, 300)) for _ in range(rnd.choice([3, 4, 5]))) for _ in range(500)]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(is_ipv4("v")).collect()]
    assert got == [bool(v is not None and _IPV4.fullmatch(v)) for v in values]


def test_repartitioning_the_input_changes_nothing(spark):
    t0 = dt.datetime(2024, 5, 1)
    rnd = random.Random(9)
    hosts = spark.createDataFrame([(f"h{i}.example.com", f"192.0.2.{i}") for i in range(4)], schemas.HOSTS)
    links = spark.createDataFrame([(1, "h0.example.com/old", "aaaaaa", t0, "192.0.2.0")], schemas.LINKS)
    rows = [(i, t0 + dt.timedelta(seconds=rnd.randint(0, 50)), f"https://h{rnd.randint(0, 5)}.example.com/{rnd.randint(0, 40)}")
            for i in range(300)]
    subs = spark.createDataFrame(rows, schemas.SUBMISSIONS)
    results = []
    for parts in (1, 7, 23):
        r = shorten(subs.repartition(parts), links, hosts, code_length=2)
        results.append((sorted(r.outcomes.select("request_id", "status", "short_link_ID").collect()),
                        sorted(r.new_links.collect())))
    assert results[0] == results[1] == results[2]

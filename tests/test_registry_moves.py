"""Registries moved as a whole, and networks of hosts.

Links, hosts and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import unicodedata

import pytest

from linkforge import schemas
from linkforge.operators.networks import group_hosts
from linkforge.operators.resolution import resolve_codes
from linkforge.plans import activity_jobs, registry_moves, tables
from linkforge.plans.reference_sql import load
from linkforge.plans.shorten import shorten
from linkforge.session import job_dir
from linkforge.sources.registry import Registry

from .conftest import duckdb_for
from .helpers import assert_same, duck_rows, rows_of
from .test_allocation import model_code

AT = dt.datetime(2024, 5, 6, 7, 8, 9)
IP = "192.0.2.1"


@pytest.fixture
def named_run(spark, request):
    """A run name, so that a second call finds what the first one wrote."""
    spark.conf.set("spark.linkforge.run", f"moves-{request.node.name}-{id(request)}")
    yield
    spark.conf.unset("spark.linkforge.run")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [(activity_jobs.host_networks, "hosts_by_network"), (registry_moves.registry_strip_schemes, "targets_without_schemes")],
    ids=["networks", "schemes"],
)
def test_like_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such table copy")
    assert_same(rows_of(job(spark, tables_dir)), duck_rows(duckdb_for(tables_dir), load(sql)))


def test_networks_follow_long_chains(spark):
    rnd = random.Random(3)
    names = [f"h{i:03}" for i in range(120)]
    rnd.shuffle(names)
    chain = [(host, f"10.0.0.{i + k}") for i, host in enumerate(names[:60]) for k in (0, 1)]
    shared = [(host, "10.0.1.1") for host in names[60:110]]
    alone = [(host, f"10.0.2.{i}") for i, host in enumerate(names[110:])]
    found = dict(group_hosts(spark.createDataFrame(chain + shared * 2 + alone, "host string, ip string")).collect())
    wanted = {h: min(part) for part in (names[:60], names[60:110], *[[h] for h in names[110:]]) for h in part}
    assert found == wanted
    assert group_hosts(spark.createDataFrame([], "host string, ip string")).count() == 0


def test_aliases_redirect_and_keep_their_codes(spark):
    new_code = model_code("c.example.com/new", 0, 0, 6)
    rows = [
        (1, "https://a.example.com/X", "aaaaaa", AT, IP), (5, "a.example.com/x", "bbbbbb", AT, IP),
        (7, "http://b.example.com/", new_code, AT, IP), (3, "https://b.example.com/", "dddddd", AT, IP), (9, "HTTP://c.example.com/", "eeeeee", AT, IP),
    ]
    links = spark.createDataFrame(rows, schemas.LINKS)
    moved = registry_moves.strip_schemes(links).checkpoint()
    assert {r.entry: (r.long_link, r.main_entry) for r in moved.collect()} == {
        1: ("a.example.com/X", 5), 5: ("a.example.com/x", 5), 7: ("b.example.com/", 3), 3: ("b.example.com/", 3), 9: ("HTTP://c.example.com/", 9),
    }
    registry = moved.filter("main_entry = entry").select(*schemas.LINK_COLUMNS)
    aliases = moved.filter("main_entry <> entry").select(*schemas.LINK_COLUMNS)
    again = registry_moves.strip_schemes(registry)
    assert_same(rows_of(again.select(*schemas.LINK_COLUMNS)), rows_of(registry))
    assert again.filter("main_entry <> entry").count() == 0
    codes = spark.createDataFrame([(r[2],) for r in rows], "code string")
    assert {r.code: r.long_link for r in resolve_codes(codes, registry.unionByName(aliases)).collect()} == {
        r[2]: re.sub("^https?://", "", r[1]) for r in rows
    }
    subs = spark.createDataFrame([(1, AT, "c.example.com/new"), (2, AT, "a.example.com/X")], schemas.SUBMISSIONS)
    hosts = spark.createDataFrame([("c.example.com", IP), ("a.example.com", IP)], schemas.HOSTS)
    given = {r.request_id: r.short_link_ID for r in shorten(subs, registry, hosts, aliases=aliases).outcomes.collect()}
    assert given == {1: model_code("c.example.com/new", 0, 1, 6), 2: "bbbbbb"}


def plain_takeover(lines, links, max_attempts):
    """Codes of clashing lines, one link after the other in each attempt."""
    known, leads = {}, {}
    for row in sorted(links):
        known.setdefault(row[1].lower(), (row[0], row[2]))
    for entry, link, code, at, ip in lines:
        if link.lower() not in known:
            lead = (at, entry, code, link, ip)
            leads[link.lower()] = min(lead, leads.get(link.lower(), lead))
    taken, won = {row[2].lower() for row in links} | {"submit"}, {}
    for attempt in range(max_attempts):
        for key, lead in sorted(leads.items(), key=lambda item: item[1]):
            code = model_code(key, 0, attempt, 6) if attempt else lead[2]
            if key not in won and code.lower() not in taken:
                taken.add(code.lower())
                won[key] = code
    highest = max(row[0] for row in links)
    order = sorted(won, key=leads.get)
    added = {key: (highest + 1 + i, won[key]) for i, key in enumerate(order)}
    result = set()
    for _, link, code, _, _ in lines:
        key = link.lower()
        outcome = "merged" if key in known else "added" if key in added else "code_exhausted"
        result.add((code, link, outcome, *(known.get(key) or added.get(key) or (None, None))))
    return result


@pytest.mark.parametrize("max_attempts", [1, 8])
def test_takeover_like_a_plain_loop(spark, max_attempts):
    rnd = random.Random(5)
    links = [(i, f"r{i}.example.com/", f"code{i:02}", AT, IP) for i in range(1, 20)]
    lines = []
    for _ in range(150):
        link = rnd.choice([f"r{rnd.randint(1, 25)}.example.com/", f"n{rnd.randint(1, 40)}.example.com/"])
        code = rnd.choice(["submit", f"code{rnd.randint(1, 40):02}", f"CODE{rnd.randint(1, 40):02}"])
        lines.append((rnd.randint(1, 9), rnd.choice([link, link.upper()]), code, AT + dt.timedelta(seconds=rnd.randint(0, 3)), IP))
    frames = [spark.createDataFrame(rows, schemas.LINKS) for rows in (lines + lines[:9], links)]
    codes, added = registry_moves.take_over(*frames, max_attempts=max_attempts)
    found = [tuple(r) for r in codes.collect()]
    wanted = plain_takeover(lines, links, max_attempts)
    assert len(found) == len(wanted) and set(found) == wanted
    assert {r.entry for r in added.collect()} == {row[3] for row in wanted if row[2] == "added"}
    assert any(row[2] == "code_exhausted" for row in wanted) == (max_attempts == 1)


def test_takeover_loses_no_link_and_a_rerun_adds_nothing(spark, sf_small, named_run):
    first = rows_of(registry_moves.registry_merge_complete(spark, sf_small))
    base = job_dir(spark, "registry_merge_complete")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(sf_small, tables.LINKS)])
    before = rows_of(registry.read())
    assert_same(rows_of(registry_moves.registry_merge_complete(spark, sf_small)), first)
    assert_same(rows_of(registry.read()), before)
    stored = {row[0]: row for row in before}
    assert first
    for _, link, outcome, entry, code in first:
        assert outcome in ("merged", "added") and stored[entry][2] == code and stored[entry][1].lower() == link.lower()


def plain_key(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn").lower().rstrip(" ")


def read_row(text):
    """Values of one row of an INSERT statement."""
    plain = {"n": "\n", "r": "\r"}
    entry, rest = re.fullmatch(r"\((\d+), (.*)\)", text, re.S).groups()
    quoted = re.findall(r"'((?:[^'\\]|\\.)*)'", rest, re.S)
    assert rest == ", ".join(f"'{value}'" for value in quoted)
    return (int(entry), *[re.sub(r"\\(.)", lambda m: plain.get(m[1], m[1]), value, flags=re.S) for value in quoted])


def test_sql_dump_reads_back_and_has_no_clash(spark, tmp_path):
    texts = ["a/é", "a/É ", "a/e", "a/e\t", "b/'q'\\", "b/\\'q'", "b/\n\r\\n", "b/\\", " a/e", "c/Å", "c/Å", "c/x  ", "C/X"]
    rows = [(2000 - 300 * (i % 5) + i, text, f"Code{i % 11:02}", AT + dt.timedelta(microseconds=i), IP) for i, text in enumerate(texts)]
    found = registry_moves.sql_rows(spark.createDataFrame(rows, schemas.LINKS)).checkpoint()
    by_entry = {r.entry: r for r in found.collect()}
    for row in rows:
        same = [o[0] for o in rows if o[0] < row[0] and any(plain_key(o[i]) == plain_key(row[i]) for i in (1, 2))]
        assert by_entry[row[0]].clash_entry == min(same, default=None)
        assert read_row(by_entry[row[0]].sql_row) == (row[0], row[1], row[2], "2024-05-06 07:08:09", IP)
    registry_moves.write_sql_dump(found, f"{tmp_path}/dump", 2001)
    text = "".join(p.read_bytes().decode() for p in sorted(tmp_path.glob("dump/2-rows/part-*")))
    listed = re.findall(r"^(\(\d+, .*\))[,;]$", text, re.M)
    assert sorted(listed) == sorted(r.sql_row for r in by_entry.values() if r.clash_entry is None)
    assert text.count("INSERT INTO") == len({r.entry // 1000 for r in by_entry.values() if r.clash_entry is None})
    table = "".join(p.read_text() for p in tmp_path.glob("dump/1-table/part-*"))
    assert "AUTO_INCREMENT = 2001;" in table and table.count("UNIQUE KEY") == 2


def test_export_lists_the_registry_after_the_batch(spark, sf_small, named_run):
    found = {r.entry: r.sql_row for r in registry_moves.registry_export_sql(spark, sf_small).collect()}
    base = job_dir(spark, "registry_export_sql")
    links = Registry(spark, f"{base}/registry", base=[tables.table_path(sf_small, tables.LINKS)]).read().collect()
    assert len(links) == len(found) > tables.links(spark, sf_small).count()
    for r in links:
        assert read_row(found[r.entry]) == (r.entry, r.long_link, r.short_link_ID, f"{r.op_time:%Y-%m-%d %H:%M:%S}", r.entry_source_ip)

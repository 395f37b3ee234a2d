"""Jobs over the web server's log, link terms and dated DNS lookups.

Log lines, clients and hosts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.operators.timelines import as_of_join, fullest_span, periods, running_peak
from linkforge.plans import activity_jobs, resolve_jobs, tables
from linkforge.plans.reference_sql import load
from .helpers import assert_same, duck_rows, rows_of

START = dt.datetime(2026, 2, 1, 23, 50)
GOOD = 'c1 - u [03/Feb/2026:10:00:00 +0000] "GET /index.php?AbC123 HTTP/1.1" 302 512 "https://a.example/x" "Agent/1"'
LINE = re.compile(
    r'([^ ]+) [^ ]+ [^ ]+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] "((?:[^"\\]|\\.)*)" (\d{3}) (?:\d+|-)'
    r' "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"',
    re.S | re.A,
)


def plain_line(line):
    """One log line parsed by a single pattern and the standard library's dates."""
    found = LINE.fullmatch(line or "")
    try:
        client, time, request, status, referrer, agent = found.groups()
        ts = dt.datetime.strptime(time, "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (AttributeError, ValueError):
        return (False, *[None] * 8)
    parts = request.split(" ")
    named = len(parts) == 3 and all(parts)
    path, mark, query = parts[1].partition("?") if named else ("", "", "")
    given = [None if part in ("-", "") else part for part in (referrer, agent)]
    return (True, client, ts, parts[0] if named else None, path if named else None, query if mark else None, int(status), *given)


BAD_LINES = [
    None, "", "free text", GOOD + " ", GOOD[:-1], " " + GOOD, GOOD.replace("] ", " "), GOOD.replace("c1 ", "c1  "), GOOD.replace("Feb", "Feb."),
    GOOD.replace("03/Feb", "30/Feb"), GOOD.replace("10:00:00", "24:00:00"), GOOD.replace("10:00:00", "10:00:60"), GOOD.replace("+0000", "0000"),
    GOOD.replace("Feb", "feb"), GOOD.replace("302", "30"), GOOD.replace("512", "5x"), GOOD.replace("512", ""), GOOD.replace("Agent/1", "Agent\\"),
    GOOD.replace("Agent/1", 'a"b'), GOOD.replace(" - u", " -"), GOOD.replace(' 302', ' \\" 302'),
]
SOUND_LINES = [
    GOOD, GOOD.replace("512", "-"), GOOD.replace("+0000", "-0330"), GOOD.replace("03/Feb/2026:10", "29/Feb/2024:00").replace("+0000", "+0530"),
    GOOD.replace("Agent/1", 'a \\"q\\" é \\\\'), GOOD.replace("https://a.example/x", "-").replace("Agent/1", ""), GOOD.replace("?AbC123", "?"),
    GOOD.replace("?AbC123", ""), GOOD.replace("?AbC123", "?a?b"), GOOD.replace("/index.php", ""), GOOD.replace("GET ", "GET  "),
    GOOD.replace("GET /index.php?AbC123 HTTP/1.1", "-"), GOOD.replace("GET /index.php?AbC123 HTTP/1.1", "\\x16\\x03" * 5000),
    GOOD.replace("GET /index.php?AbC123 HTTP/1.1", ""), GOOD.replace("c1", "2001:db8::1"), GOOD.replace("c1", 'c\\"1'), GOOD.replace("AbC123", "\U0001f600\\\U0001f600"),
]


def test_every_clause_of_the_line_grammar(spark):
    lines = [*enumerate(BAD_LINES + SOUND_LINES), (0, None), (len(BAD_LINES), GOOD)]
    found = {r[0]: r[2:] for r in activity_jobs.parse_log(spark.createDataFrame(lines, schemas.ACCESS_LOG)).collect()}
    for number, line in enumerate(BAD_LINES + SOUND_LINES):
        assert tuple(found[number]) == plain_line(line), line
        assert found[number][0] == (number >= len(BAD_LINES)), line


def test_a_line_is_matched_once(spark):
    """However many parts are read, and also if only sound lines are wanted."""
    lines = spark.createDataFrame([(1, GOOD)], schemas.ACCESS_LOG)
    plan = activity_jobs.parse_log(lines).filter("sound")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(line") == 1


def test_log_ingest_and_rerun(spark, sf_small, tmp_path):
    lines = tables.access_log(spark, sf_small)
    wanted = Counter((line_id, *plain_line(line)) for line_id, line in set(map(tuple, lines.collect())))
    for _ in range(2):
        assert_same(rows_of(activity_jobs.ingest_access_log(lines, str(tmp_path))), wanted)
    quarantine = Counter(map(tuple, spark.read.parquet(f"{tmp_path}/quarantine").collect()))
    assert quarantine == Counter({row for row in set(map(tuple, lines.collect())) if not plain_line(row[1])[0]})


def test_client_report(spark, sf_small):
    """Fullest minutes by two pointers, and unknown codes one by one."""
    requests = defaultdict(list)
    for _, line in set(map(tuple, tables.access_log(spark, sf_small).collect())):
        sound, client, ts, _, path, query, *_ = plain_line(line)
        if sound:
            requests[client].append((ts, path, query))
    codes = Counter(r.short_link_ID.lower() for r in tables.links(spark, sf_small).collect())
    wanted = Counter()
    for client, rows in requests.items():
        times = sorted(ts for ts, _, _ in rows)
        best, last = (0, None), 0
        for first, ts in enumerate(times):
            while last < len(times) and times[last] < ts + dt.timedelta(seconds=60):
                last += 1
            if last - first > best[0]:
                best = (last - first, ts)
        unknown = {
            q.lower() for _, path, q in rows if path == "/index.php" and q and len(q.encode()) == 6 and codes[q.lower()] != 1 and q != "submit"
        }
        wanted[(client, len(rows), *best, len([q for q in unknown if not q.startswith("submit=")]))] += 1
    assert_same(rows_of(activity_jobs.client_abuse_report(spark, sf_small)), wanted)


def test_referred_visits(spark, sf_small):
    """Visits counted line by line."""
    codes = defaultdict(list)
    for row in tables.links(spark, sf_small).collect():
        codes[row.short_link_ID.lower()].append(row.entry)
    visits = defaultdict(list)
    for _, line in set(map(tuple, tables.access_log(spark, sf_small).collect())):
        _, client, ts, _, path, query, _, referrer, agent = plain_line(line)
        rows = codes[query.lower()] if path == "/index.php" and query and len(query.encode()) == 6 and query != "submit" else []
        if len(rows) == 1 and not re.search("bot|crawl|spider", agent or "", re.I):
            referrer = referrer or ""
            full = referrer if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", referrer) else f"http://{referrer}"
            host = re.match(r"[^:]+://(?:[^/?#]*@)?([^/?#:]*)", full)[1].lower() or None
            visits[ts.date(), rows[0], host].append(client)
    wanted = Counter({(*key, len(clients), len(set(clients))): 1 for key, clients in visits.items()})
    assert wanted
    assert_same(rows_of(activity_jobs.referrer_visits_daily(spark, sf_small)), wanted)


def test_without_terms_nothing_expires(spark, sf_small):
    requests, links = tables.requests(spark, sf_small), tables.links(spark, sf_small)
    found = activity_jobs.resolve_under_terms(requests, links, tables.link_terms(spark, sf_small).limit(0))
    assert_same(rows_of(found.select("request_id", "status", "location")), rows_of(resolve_jobs.resolve_batch(spark, sf_small)))


def made_up_times(draw, n, hours=80):
    return [START + dt.timedelta(seconds=draw.randrange(hours * 3600) // 1800 * 600) for _ in range(n)]


def test_states_as_of_events(spark):
    draw = random.Random(3)
    events = [(i, draw.choice(["a", "b", "c", None]), at) for i, at in enumerate(made_up_times(draw, 300))]
    states = list({(k, at): (k, at, draw.choice([None, 1, 2, 3])) for k, at in zip("aab" * 20, made_up_times(draw, 60))}.values())
    wanted = Counter()
    for i, key, at in events:
        held = max(((since, value) for k, since, value in states if k == key and since <= at), default=(None, None), key=lambda s: s[0])
        wanted[(i, key, at, *held)] += 1
    found = as_of_join(
        spark.createDataFrame(events, "id int, k string, at timestamp_ntz"),
        spark.createDataFrame(states + states[:9], "k string, since timestamp_ntz, value int"), "k", "at", "since",
    )
    assert_same(rows_of(found.select("id", "k", "at", "since", "value")), wanted)


def test_events_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(i):
        made.add(1)
        return "ab"[i % 2] if i % 3 else None

    times = F.lit(START).cast("timestamp_ntz")
    events = spark.range(60).select("id", key("id").alias("k"), times.alias("at"))
    states = spark.range(1).select(F.lit("a").alias("k"), times.alias("since"), F.lit(1).alias("value"))
    assert as_of_join(events, states, "k", "at", "since").filter("value = 1").count() == 20
    assert made.value == 60


def test_peaks_spans_and_periods(spark):
    draw = random.Random(4)
    changes = [(draw.choice("ab"), at, draw.choice([1, 1, -1])) for at in made_up_times(draw, 200)]
    found = {r[0]: tuple(r)[1:] for r in running_peak(spark.createDataFrame(changes, "k string, at timestamp_ntz, c int"), "k", "at", "c").collect()}
    spans = {r[0]: tuple(r)[1:] for r in fullest_span(spark.createDataFrame(changes, "k string, at timestamp_ntz, c int"), "k", "at", 1201).collect()}
    for key in "ab":
        own = [(at, c) for k, at, c in changes if k == key]
        moments = sorted({at for at, _ in own})
        sums = [(sum(c for at, c in own if at <= moment), moment) for moment in moments]
        assert found[key] == max(sums, key=lambda s: (s[0], -moments.index(s[1])))
        held = [(sum(moment <= at < moment + dt.timedelta(seconds=1201) for at, _ in own), moment) for moment in moments]
        assert spans[key] == max(held, key=lambda s: (s[0], -moments.index(s[1])))
    states = [("h", START + dt.timedelta(hours=i), v) for i, v in enumerate([None, None, 1, 1, 2, 1])]
    runs = periods(spark.createDataFrame(states[::-1], "k string, at timestamp_ntz, v int"), "k", "at", "v").orderBy("valid_from").collect()
    assert [(r.v, r.states) for r in runs] == [(None, 2), (1, 2), (2, 1), (1, 1)]
    assert [r.valid_to for r in runs] == [r.valid_from for r in runs[1:]] + [None]

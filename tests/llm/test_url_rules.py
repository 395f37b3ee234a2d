"""URL verdicts against plain parsing and brute-force rule mining."""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import functions as F

from linkforge.llm.url_rules import (
    LEAST_CONFIDENCE,
    LEAST_PAGES,
    LEAST_SUPPORT,
    STATED_RULES,
    judge_urls,
    page_labels,
    page_verdicts,
)


def plain_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain_rule(host, path):
    fitting = []
    for rule in STATED_RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append(rule)
    return max(fitting, key=len, default=None)


def plain_tokens(url):
    host, path = plain_parts(url)
    query = re.search(r"\?([^#]*)", url.split("#")[0]) if url and "://" in url else None
    return (
        {f"host:{t}" for t in host.split(".") if t}
        | {f"path:{t}" for t in re.split("[/._-]", path) if t}
        | {f"query:{t}" for t in (query[1] if query else "").split("&") if t}
    )


def expected(pages, labels):
    toxic = {}
    for page_id, label in labels:
        if label is not None and page_id is not None:
            toxic[page_id] = max(label, toxic.get(page_id, 0))
    baskets = [(plain_tokens(url), toxic[p]) for p, url in pages if p in toxic]
    counts = {}
    for tokens, label in baskets:
        for size in range(1, len(tokens) + 1):
            for some in combinations(sorted(tokens), size):
                n = counts.setdefault(some, [0, 0])
                n[0] += 1
                n[1] += label
    least = max(LEAST_PAGES, LEAST_SUPPORT * len(baskets))
    rules = [set(s) for s, (n, bad) in counts.items() if bad >= least and bad / n >= LEAST_CONFIDENCE]
    found = []
    for page_id, url in pages:
        host, path = plain_parts(url)
        rule = plain_rule(host, path)
        mined = "block" if any(r <= plain_tokens(url) for r in rules) else "allow"
        found.append((page_id, host, path, rule, STATED_RULES.get(rule, mined)))
    return sorted(found, key=str)


# Made-up addresses.
URLS = [
    None, "", "no-scheme.net/", "HTTP://WWW.Example.NET/en/A?b#c", "http://example.net/EN/", "http://net", "http://net/?x://y",
    "://a.org/fr/", "http://borg/fr/", "http://example.com/de", "http://x.example.com/de/1", "a://b://c.net/", "http://é.org/x\ny?q=1&r",
]


def test_odd_rows(spark):
    pages = [(i, u) for i, u in enumerate(URLS)] * 2 + [(None, "http://spam.example/a")]
    pages += [(100 + i, f"http://{'bad' if i % 2 else 'good'}.example/{'x' if i % 3 else 'y'}/{'l' * 5000}") for i in range(60)]
    labels = [(100 + i, int(i % 2 == 1 and i % 3 > 0)) for i in range(50)] + [(100, None), (None, 1), (5000, 1)]
    table = spark.createDataFrame(pages, "page_id long, url string").withColumn("host", F.lit("clash"))
    marks = spark.createDataFrame(labels, "page_id long, toxic long")
    found = sorted((tuple(r) for r in judge_urls(table, marks).collect()), key=str)
    assert found == expected(pages, labels)
    assert any(r[3] is None and r[4] == "block" for r in found)
    assert judge_urls(table, marks.limit(0)).filter("rule is null and verdict = 'block'").count() == 0
    assert judge_urls(table.limit(0), marks).count() == 0


def test_labels_belong_to_the_document_that_a_url_names(spark):
    pages = [(1, "http://a.example/en/7?x=1"), (2, "http://a.example/en/1"), (3, "http://a.example/7/en"), (4, None), (7, "u://h/99999999999999999999")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    labels = spark.createDataFrame([(7, 1), (2, 1), (1, None)], "doc_id long, toxic long")
    assert sorted(map(tuple, page_labels(table, labels).collect())) == [(1, 1), (2, None)]


def test_whole_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    pages = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()]
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    shown = [(p, re.search("/([0-9]+)$", plain_parts(url)[1])) for p, url in pages]
    labels = [(p, toxic[int(m[1])]) for p, m in shown if m and int(m[1]) in toxic]
    assert len(labels) > 10
    assert sorted((tuple(r) for r in page_verdicts(spark, tables).collect()), key=str) == expected(pages, labels)

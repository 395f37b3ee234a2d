"""Ranked search against exact scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkforge.llm import ranked_search
from linkforge.llm.ranked_search import benchmark_matches, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain(docs, queries, top=10):
    """Every document scored for every query."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    documents = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item_id, text in queries:
        asked[item_id].update(terms(text))
    out = Counter()
    for item_id, wanted in asked.items():
        scored = []
        for doc_id, c in counted:
            score = 0
            for t in wanted & c.keys():
                m = 100 - 90 + 90 * c.total() * documents // total
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, no_id, doc_id) in enumerate(sorted(scored)[:top], 1):
            out[item_id, rank, None if no_id else doc_id, -score] += 1
    return out


@pytest.mark.parametrize(("size", "at_once"), [(2048, 1 << 16), (4, 20)])
def test_like_plain_scores(spark, monkeypatch, size, at_once):
    """Also with a sketch in which most terms meet, and with several passes."""
    monkeypatch.setattr(ranked_search, "SKETCH_SIZE", size)
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", at_once)
    draw = random.Random(size)
    words = ["The", "été", "ÉTÉ", "x_y", "a-b", "42", "\x00", "½"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 50)))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(None, "w1 w2"), (None, "w1 w2"), (5, None), (6, ""), (8, "w3 " * 9000), (9, "?!")]
    queries = [(i, " ".join(draw.choices(words, k=8))) for i in range(20)]
    queries += [(3, "w5 w6"), (3, "w5 w6"), (None, "w7"), (30, None), (31, "unheard"), (32, ""), (33, docs[7][1])]
    found = search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("clash")),
        spark.createDataFrame(queries, "item_id long, text string").withColumn("doc_id", F.lit(1)),
    )
    assert Counter(tuple(r) for r in found.collect()) == plain(docs, queries)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert search(docs, items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_whole_tables(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "benchmark"))
    wanted = plain([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert Counter(tuple(r) for r in benchmark_matches(spark, sf_small).collect()) == wanted

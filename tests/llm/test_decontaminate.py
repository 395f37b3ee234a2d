"""Benchmark search against the full distance table, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linkforge.llm.decontaminate import EDIT_RATE, Matcher, benchmark_leaks, drop_leaks, find_leaks, normalise


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (p != t)))
    return min(row)


def test_finds_what_the_distance_table_finds():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(60)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(10, 20)))) for i in range(12)]
    matcher = Matcher(items)
    hits = 0
    for n in range(120):
        passage = list(draw.choice(items)[1])
        for _ in range(n % 9):
            place = draw.randrange(len(passage))
            passage[place : place + draw.randint(0, 1)] = draw.choice(["", "z", "a"])
        text = " ".join(draw.choices(words, k=n % 30)) + "".join(passage) + " ".join(draw.choices(words, k=n % 7))
        wanted = {i: d for i, item in items if (d := plain_distance(item, text)) <= int(len(item) * EDIT_RATE)}
        assert dict(matcher.search(text)) == wanted
        hits += len(wanted)
    assert hits > 60


# Made-up texts.
ITEM = "Which of the following rivers flows through the old town of the capital city?"


def test_odd_rows(spark):
    rows = [
        (1, None), (2, ""), (3, ITEM), (3, ITEM), (4, "x " * 50_000 + ITEM.upper().replace(" ", "\n ")),
        (None, ITEM.replace("rivers", "river")), (5, ITEM[:50]), (6, "A  SHORT item."), (7, "short items"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = [(1, ITEM), (1, ITEM), (2, None), (3, "short item"), (4, ITEM.lower())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((str(r.doc_id), r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect())
    long = [(d, i, e) for d, e in (("3", 0), ("3", 0), ("4", 0), ("None", 1)) for i in (1, 4)]
    assert found == sorted([*long, ("6", 3, 0)])
    left = drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 5, 7]
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_whole_table_has_every_plain_copy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = [(r.doc_id, normalise(r.text)) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    items = [(r.item_id, normalise(r.text)) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    wanted = {(d, i) for d, text in docs for i, item in items if item in text}
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks(spark, tables).collect()}
    assert wanted and wanted == {pair for pair, edits in found.items() if not edits}

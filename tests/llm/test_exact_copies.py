"""Exact copies against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from linkforge.llm.exact_copies import drop_exact_copies, exact_copies, find_copies, grow_directory


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    found = []
    for content, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        digest = hashlib.sha256(content.encode()).hexdigest()
        found += [(doc_id, best[0], len(members), digest) for doc_id, _ in members]
    return sorted(found, key=str)


def result(copies):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in copies.collect()), key=str)


ODD = [
    (1, "a b"), (2, "ab"), (3, "a\tb "), (4, None), (5, ""), (6, " \n"), (7, "é" * 70_000), (8, "é" * 70_000),
    (9, "a b"), (9, "other"), (None, "ab"), (10, "once"), (10, "once"),
]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("bucket", F.lit("clash"))
    copies = find_copies(docs, bucket_keys=2).cache()
    assert result(copies) == expected(ODD)
    kept = copies.filter("kept")
    assert kept.count() == copies.select("text_sha256").distinct().count()
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, len(r.text)) for r in left.collect()) == [
        (3, 4), (6, 2), (7, 70_000), (9, 3), (9, 5), (10, 4),
    ]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0


def test_colliding_digests_keep_texts_apart(spark):
    """Every text gets one of two digests, so only the comparison of bytes can tell them apart."""
    rows = [(i, "word " * (i % 7) + "x" * (i % 3)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    copies = find_copies(docs, bucket_keys=1, digest=lambda content: bytes([len(content) % 2]) * 32)
    found = sorted((r.doc_id, r.keep_id, r.group_size) for r in copies.collect())
    assert found == sorted(r[:3] for r in expected(rows))


def test_directory_splits_only_overfull_buckets(spark):
    """Keys by their leading three bits: five with 000, five with 001 and one with 100."""
    keys = [(prefix << 61) + i for prefix, n in ((0, 5), (1, 5)) for i in range(n)] + [-(1 << 63)]
    directory = grow_directory(spark.createDataFrame([(k,) for k in keys * 2], "key long"), 3, 6)
    assert sorted(map(tuple, directory.collect())) == [(0, "000"), (1, "001"), (4, "1")]
    one = grow_directory(spark.createDataFrame([(5,)], "key long"), 2, 6)
    assert [tuple(r) for r in one.collect()] == [(0, "")]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_whole_table(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert result(exact_copies(spark, tables)) == expected(rows)

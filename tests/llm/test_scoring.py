"""Scores against a plain context tree and plain word counts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from linkforge.llm.context_tree import log_chances, log_gamma, weigh_tree
from linkforge.llm.scoring import DEPTH, document_scores, held_out, score_documents, text_grams


def plain_base(rows):
    split = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        split.setdefault(doc_id, []).append([*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""])
    held = {d: d is not None and zlib.crc32(str(d).encode()) % 10 == 0 for d in split}
    counts = Counter(w for d, texts in split.items() if not held[d] for words in texts for w in words)
    n, v = sum(counts.values()), len(counts)
    return sorted(
        (str(d), held[d], len(ws), sum(w in counts for w in ws), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws), 4))
        for d, texts in split.items() for ws in texts
    )


def base_of(found):
    return sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found)


def test_log_gamma():
    values = np.array([0.5, 1.0, 1.5, 7.0, 1e3, 1e9])
    assert np.allclose(log_gamma(values), [math.lgamma(x) for x in values], rtol=1e-9, atol=1e-9)


def test_model_is_the_weighted_context_tree():
    data = [draw % 3 for draw in np.random.default_rng(3).integers(0, 9, 300).cumsum().tolist()]
    counts = {}
    for at in range(2, len(data)):
        for depth in range(3):
            counts.setdefault(tuple(data[at - depth : at]), Counter())[data[at]] += 1

    def decided(context, prefix, length):
        seen = counts.get(context, {})
        return [sum(n for b, n in seen.items() if b >> (7 - length) == prefix << 1 | bit) for bit in (0, 1)]

    def cost(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(context, prefix, length, *more):
        a, b = decided(context, prefix, length)
        a, b = (a + (more == (0,)), b + (more == (1,))) if more else (a, b)
        return a, b, cost(a, b)

    def tree(context, prefix, length):
        own = weighted(context, prefix, length)[2]
        if len(context) == 2:
            return own
        return np.logaddexp(own, sum(tree((c, *context), prefix, length) for c in range(3))) - math.log(2)

    def chance(past, prefix, length, depth=0):
        context = tuple(past[len(past) - depth :])
        a, b = decided(context, prefix, length)
        if depth == 2:
            return (b + 0.5) / (a + b + 1)
        share = math.exp(cost(a, b) - math.log(2) - tree(context, prefix, length))
        return share * (b + 0.5) / (a + b + 1) + (1 - share) * chance(past, prefix, length, depth + 1)

    grams, seen = np.unique([data[i - 1] << 16 | data[i - 2] << 8 | data[i] for i in range(2, len(data))], return_counts=True)
    contexts = weigh_tree(grams, seen, 2)
    every = np.add.outer(np.unique(grams >> 8) << 8, np.arange(256))
    assert np.allclose((10.0 ** log_chances(every.ravel(), contexts, 2)).reshape(-1, 256).sum(axis=1), 1, atol=1e-5)
    found = log_chances(np.array([data[i - 1] << 16 | data[i - 2] << 8 | data[i] for i in range(2, 20)]), contexts, 2)
    for at in range(2, 20):
        wanted = 0.0
        for length in range(8):
            one = chance(data[at - 2 : at], data[at] >> (8 - length), length)
            wanted += math.log10(one if data[at] >> (7 - length) & 1 else 1 - one)
        assert abs(found[at - 2] - wanted) < 1e-4


ODD = [(1, None), (2, ""), (3, "One two\x0btwo"), (3, "One two\x0btwo"), (None, "É one"), (24, "new one"), (5, "word " * 50_000)]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("chunk", F.lit("clash"))
    found = score_documents(docs).collect()
    assert base_of(found) == plain_base(ODD)
    assert all(r.score < 0 for r in found)
    assert score_documents(docs.limit(0)).count() == 0


def test_rare_contexts_count(spark):
    # Made-up texts: five times in 400,000 random letters the digits stand in a row.
    letters = np.random.default_rng(5).integers(97, 123, 400_000).astype(np.uint8).tobytes().decode()
    ids = spark.range(100).withColumnRenamed("id", "doc_id").withColumn("out", held_out()).collect()
    trained, held = ([r.doc_id for r in ids if r.out == out] for out in (False, True))
    rows = [(trained[i], letters[i * 40_000 : (i + 1) * 40_000] + "0123456789" * (i < 5)) for i in range(10)]
    rows += [(held[0], "0123456789"), (held[1], "9876543210")]
    found = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    tree = weigh_tree(*np.unique(text_grams([t.encode() for _, t in rows[:10]]), return_counts=True), DEPTH)
    for doc_id, text in rows:
        assert math.isclose(found[doc_id], log_chances(text_grams([text.encode()]), tree, DEPTH).sum(), rel_tol=1e-5)
    assert found[held[0]] > found[held[1]] + 5


def test_whole_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    found = document_scores(spark, tables).collect()
    assert base_of(found) == plain_base(rows)


def test_held_out_texts_score_above_word_frequencies(spark, data_root):
    tables = f"{data_root}/sf0.1"
    size = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.octet_length("text").alias("size"))
    held = document_scores(spark, tables).filter("held_out").join(size, "doc_id")
    score, base, n_bytes = held.agg(F.sum("score"), F.sum("base_score"), F.sum("size")).first()
    assert score > base
    assert -score / math.log10(2) / n_bytes < 2.3

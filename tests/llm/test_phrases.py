"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkforge.llm import phrases
from linkforge.llm.phrases import collocations


def plain(rows, least, top):
    """All phrases counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    out = set()
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {
            longer[i : i + n]
            for longer, a in often.items()
            for n in range(2, len(longer))
            for i in range(len(longer) - n + 1)
            if a >= found[longer[i : i + n]]
        }
        scored = []
        for p, a in often.items():
            if p not in covered:
                cuts = [(1000 * a * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


def made_up_rows(seed):
    draw = random.Random(seed)
    words = ["the", "a", "of", "New", "york", "x-1", "été", "ÉTÉ", "\x1c", "\x00y"] + [f"w{i}" for i in range(30)]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " "]
    rows = [
        (draw.choice(["en", "de", None, ""]), "".join(draw.choice(words[: draw.choice([4, 40])]) + draw.choice(marks) for _ in range(60)))
        for _ in range(60)
    ]
    return rows + [("en", "one and the same long passage of words here")] * 40 + [(None, None), ("fr", ""), ("en\tx", "a b a b a b a b")]


@pytest.mark.parametrize("group_bytes", [1 << 23, 300])
def test_like_a_plain_count(spark, monkeypatch, group_bytes):
    """With small groups, frequent prefixes are lengthened up to whole phrases."""
    monkeypatch.setattr(phrases, "GROUP_BYTES", group_bytes)
    rows = made_up_rows(group_bytes)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3).withColumn("phrase", F.lit("clash"))
    wanted = plain([("en x" if lang == "en\tx" else lang, text) for lang, text in rows], 4, 50)
    assert {tuple(r) for r in collocations(docs, 4, 50).collect()} == wanted
    assert len(wanted) > 60


def dealt(rows, groups):
    """The parts that one task makes of ``rows``."""
    batch = pa.RecordBatch.from_pydict({"lang": [lang for lang, _ in rows], "text": [text for _, text in rows]})
    docs = SimpleNamespace(mapInArrow=lambda work, fields: work(iter([batch])))
    for part in phrases._suffix_parts(docs, groups, np.array([], np.uint64)):
        yield from part.to_pylist()


def test_memory_of_dealing_suffixes():
    """A task holds a few numbers for each word of its text, not all suffixes word by word."""
    draw = random.Random(5)
    rows = [("en", " ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=2000))) for _ in range(1000)]
    tracemalloc.start()
    try:
        assert {part["group"] for part in dealt(rows, 64)} <= set(range(64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 * 2000 * 1000


def test_group_in_several_slices(monkeypatch):
    """Suffixes laid out a few at a time give the same phrases as all at once."""
    rows = [(lang or "und", text or "") for lang, text in made_up_rows(1)]
    whole = list(dealt(rows, 1))
    monkeypatch.setattr(phrases, "SLICE", 100)
    sliced = list(dealt(rows, 1))
    assert len(whole) == 1 and len(sliced) > 20
    found = [sorted(phrases.SuffixTree(iter(parts)).phrases(4)) for parts in (whole, sliced)]
    assert found[0] == found[1] and len(found[0]) > 60


def test_scores_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a", 4_000_000_000_000), ("en", "b", 5_000_000_000_000), ("en", "a b", 3_000_000_000_001)]
    totals = spark.createDataFrame([("en", 90_000_000_000_000)], "lang string, n long")
    given = spark.createDataFrame(counts, "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda docs, least: (totals, given))
    (row,) = collocations(None).collect()
    assert row.score == 1000 * 3_000_000_000_001 * 90_000_000_000_000 // (4_000_000_000_000 * 5_000_000_000_000)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

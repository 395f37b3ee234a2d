"""Packing: exact ids, gapless sequences and little padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkforge.llm.cutting_stock import plan_bins
from linkforge.llm.packing import WordEncoder, pack, packed_documents, read_tokenizer


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


def plain_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check(pieces, docs, definition):
    """Every id lies in one piece, and every sequence has no gap; returns the share of padding."""
    tokenizer = Tokenizer.from_str(definition)
    wanted = defaultdict(int)
    for doc_id, text in docs:
        ids = plain_ids(tokenizer, text)
        for at in range(0, len(ids), 2048):
            part = np.array(ids[at : at + 2048], "<u4")
            wanted[doc_id, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    sequences = defaultdict(list)
    for p in pieces:
        wanted[p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens] -= 1
        sequences[p.sequence_id].append((p.offset, p.length))
    assert not any(wanted.values())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    return 1 - sum(p.length for p in pieces) / (2048 * max(1, len(sequences)))


def test_plan_holds_exactly_the_items():
    draw = random.Random(1)
    for histogram in ({}, {256: 5}, {1: 3}, {200: 7, 56: 7}, {size: draw.randint(1, 99_999 // size) for size in range(1, 257)}):
        plan = plan_bins(histogram, 256)
        held = defaultdict(int)
        for pattern, times in plan:
            assert times > 0 and sum(s * n for s, n in pattern.items()) <= 256
            for size, n in pattern.items():
                held[size] += n * times
        assert held == histogram
        bins, total = sum(t for _, t in plan), sum(s * n for s, n in histogram.items())
        if len(histogram) > 9:
            assert bins <= 1.01 * total / 256 + 2


def test_words_encode_like_whole_texts(definition):
    tokenizer = Tokenizer.from_str(definition)
    texts = [
        "It's HERE, isn't it?  1234 a.b,c ... don't.", "é ́x Étude. İx ΣΑΣ.", "<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> İ. İ,", "a\x1cb\x85c\xa0d e.",
        "한국어, \U0001f600. ª. 12. x1. ,, .", "", "\x00", "Word word, word. WORD,",
    ]
    encoder = WordEncoder(definition)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])]
    assert found == [plain_ids(tokenizer, t)[:-1] for t in texts]


def test_odd_rows(spark, definition):
    rows = [(1, None), (2, ""), (2, ""), (None, "one two"), (3, "word " * 2047), (4, "word " * 2048), (5, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("clash"))
    check(pack(docs, definition).collect(), rows, definition)
    assert pack(docs.limit(0), definition).count() == 0


def test_whole_table(spark, data_root, definition):
    tables = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert check(packed_documents(spark, tables).collect(), docs, definition) < 0.02

"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import json
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkforge.llm.packing import read_tokenizer
from linkforge.llm.pair_index import PairMerges, decode, document_tokens, encode

ODD_TEXTS = [
    "It's HERE, isn't it?  1234 a.b,c ... don't. <b>'S'll", "é ́x Étude. İx İ. ΣΑΣ. H̱ ẖ J̌", "", None, "\x00", " \n\t\x0b",
    "<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|>.", "a\x1cb\x85c\xa0d e.  \xa0 　x", "\x7f\x1f",
    "한국어, \U0001f600. ª. 12. x1. ,, .", "aaaaaaaaaaa abababababab", "ab" * 30_000, "word " * 30_000, "~ \xad \xff þ",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


def test_odd_texts(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), (3, "repeated"), (3, "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    found = sorted(map(tuple, decode(encode(docs, definition), definition).collect()), key=str)
    wanted = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc_id, bytearray(np.array(ids, "<u4").tobytes()), tokenizer.decode(ids, skip_special_tokens=False)))
    assert found == sorted(wanted, key=str)
    assert encode(docs.limit(0), definition).count() == 0


def test_vocabulary_that_uses_a_token_before_it_is_made(definition):
    model = json.loads(definition)["model"]
    with pytest.raises(ValueError, match="before it is made"):
        PairMerges(model | {"merges": model["merges"][::-1]})


def test_whole_table(spark, sf_small, definition):
    tokenizer = Tokenizer.from_str(definition)
    wanted = set()
    for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False).encode()
        wanted.add((row.doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text).hexdigest()))
    assert {tuple(r) for r in document_tokens(spark, sf_small).collect()} == wanted

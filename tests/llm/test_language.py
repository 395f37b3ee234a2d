"""Language identification: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from linkforge.llm.language import (
    WINDOW_BYTES,
    document_languages,
    identify_languages,
    keep_identified,
    windows,
    word_votes,
)
from linkforge.llm.recurrent import gradients, new_parameters, position_labels


def test_gradients_match_differences():
    weights = {k: v.astype(np.float64) for k, v in new_parameters(3, 4, 1).items()}
    draw = np.random.default_rng(2)
    data, labels = draw.integers(97, 101, (5, 6)), draw.integers(0, 3, 5)
    _, found = gradients(weights, data, labels)
    for name, values in weights.items():
        for place in [(97, 2), (98, 9)] if name.endswith("input") else [tuple(0 for _ in values.shape)]:
            step = 1e-2
            values[place] += step
            up, _ = gradients(weights, data, labels)
            values[place] -= 2 * step
            down, _ = gradients(weights, data, labels)
            values[place] += step
            assert abs((up - down) / (2 * step) - found[name][place]) < 1e-4, name


def plain_labels(weights, word):
    """Log-probabilities of one word's positions, computed value by value."""
    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    states = {}
    for name, order in (("forward", range(len(word))), ("backward", reversed(range(len(word))))):
        state = np.zeros(len(weights[f"{name}_state"]))
        n = len(state)
        for t in order:
            given, past = weights[f"{name}_input"][word[t]], state @ weights[f"{name}_state"]
            update, reset = sigmoid(given[:n] + past[:n]), sigmoid(given[n : 2 * n] + past[n : 2 * n])
            state = update * state + (1 - update) * np.tanh(given[2 * n :] + reset * past[2 * n :])
            states[name, t] = state
    found = []
    for t in range(len(word)):
        x = np.concatenate([states["forward", t], states["backward", t]]) @ weights["output"] + weights["bias"]
        found.append(x - np.log(np.exp(x).sum()))
    return np.array(found)


def test_reading_matches_plain_network():
    weights = new_parameters(3, 4, 1)
    words = [b"house", b"mouse", "é".encode() * 3, b"1234", b"a"]
    wanted = [plain_labels(weights, w).mean(axis=0) * (w != b"1234") for w in words]
    assert np.allclose(word_votes(weights, words), wanted, atol=1e-5)
    assert np.allclose(position_labels(weights, np.frombuffer(b"house", np.uint8)[None])[:, 0], plain_labels(weights, b"house"), atol=1e-5)


def test_long_words_are_read_as_a_whole():
    for size in (1, WINDOW_BYTES - 1, WINDOW_BYTES, WINDOW_BYTES + 1, 97, 1000):
        word = bytes(97 + i * i % 26 for i in range(size))
        assert b"".join(part[first:end] for part, first, end in windows(word)) == word
    weights = new_parameters(3, 4, 1)
    assert np.allclose(word_votes(weights, [word]), plain_labels(weights, word).mean(axis=0), atol=1e-3)


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, tables)
    assert found.count() == truth.count()
    held = found.filter("held_out").join(truth.filter("lang is not null"), "doc_id")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[1] > 100 and right[0] > 0.98


ODD = [
    (1, "the cat and the dog " * 20, "en"), (1, "the cat and the dog " * 20, "en"), (2, None, "en"), (3, "", None),
    (4, "12 345 !?", "de"), (5, "der hund und die katze " * 20, "de"), (None, "der hund " * 30, None),
    (8, "x" * 100_000, None), (9, "the dog " * 40_000, None), (10, "und die katze", "de"), (11, "and the dog", "en"),
]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = {(r.doc_id, r.lang_pred) for r in identify_languages(docs).collect()}
    assert {(1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "de"), (None, "de"), (9, "en")} <= found
    left = keep_identified(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert ids.count(1) == 2 and {5, None, 9} <= set(ids) and not {2, 3, 4} & set(ids)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in identify_languages(docs).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0)).count() == 0


def test_long_texts_in_other_languages_go(spark, data_root):
    """However long a text is, it stays only if its words look like a learnt language."""
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    other = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "Minden emberi lény szabadon születik és egyenlő méltósága és joga van.",
    ]
    rows = [(-i - 1, f"{text} " * 200, None) for i, text in enumerate(other)]
    left = keep_identified(known.union(spark.createDataFrame(rows, known.schema)))
    assert left.filter("doc_id < 0").count() == 0
    worded = known.filter(F.size(F.split("text", r"\s+")) >= 20)
    assert left.join(worded, "doc_id", "left_semi").count() == worded.count()

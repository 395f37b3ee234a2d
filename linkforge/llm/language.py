"""Language identification by a recurrent network that labels every byte.

The network reads each word of a text, white space excluded, in both directions
and labels all its byte positions.  A word's vote is the mean of the
log-probabilities of its positions; the document's probabilities come from the
sum of all votes.  The whole text is read.  A task runs the network once for each
distinct word that it holds in its cache and counts the vote wherever the word
stands.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.llm.common import Numbers, columns_named, drop_named, identified, read_table, slices, text_bytes
from linkforge.llm.recurrent import position_labels, train

UNKNOWN = "und"
# Training sample: documents per language, read whole.
TRAINING_DOCS = 400
TRAINING_STEPS = 600
BATCH_WORDS = 512
HIDDEN = 8
# Longer words are read in overlapping windows of this many bytes, and a position counts
# in a window that shows it at least a quarter of that on both sides.
WINDOW_BYTES = 64
# Distinct words whose votes a task keeps.
CACHED_WORDS = 300_000
ROWS_AT_ONCE = 4096
# A document whose words are less clear than this has no language that can be told.  With four
# languages, words that say nothing have 0.25.  Held-out texts of some length have 0.39 or more, those
# in other languages mostly 0.2 to 0.4; close relatives of a learnt language can pass.
LEAST_CLEARNESS = 0.38
# Fully clear words counted beside those of a text, so that a few odd words don't reject it.
CLEAR_WORDS = 5

_LETTER_BYTE = re.compile(rb"[A-Za-z\x80-\xff]")


def held_out() -> F.Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word with a letter stands in each whole text."""
    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text")), strict=True):
            counts = Counter(w for w in text.split() if _LETTER_BYTE.search(w))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                ["lang", "word", "n"],
            )


def training_sample(docs: DataFrame) -> DataFrame:
    """``lang, word, n``: the words of at most ``TRAINING_DOCS`` documents per language, chosen by hash."""
    chosen = columns_named(docs, ["doc_id", "text", "lang"]).filter(~held_out() & F.col("lang").isNotNull())
    labelled = chosen
    chosen = chosen.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"), F.xxhash64("text").alias("text_hash"))
    # The first of each part of a language go on, so that no task ranks all of its documents.
    for parts in (["lang", F.pmod("hash", F.lit(64))], ["lang"]):
        order = Window.partitionBy(*parts).orderBy("hash", "text_hash")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TRAINING_DOCS).drop("place")
    chosen = chosen.select("doc_id", "text_hash").distinct()
    same = labelled["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(labelled["text"]) == chosen["text_hash"])
    # At most TRAINING_DOCS rows of 16 bytes per language.
    texts = labelled.join(F.broadcast(chosen), same, "left_semi").select("text", "lang")
    words = texts.mapInArrow(_count_words, "lang string, word binary, n long")
    return words.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def windows(word: bytes) -> list[tuple[bytes, int, int]]:
    """The word in parts of at most ``WINDOW_BYTES``, each with the range of its positions that count.

    Every position of the word counts in exactly one part.
    """
    last = len(word) - WINDOW_BYTES
    if last <= 0:
        return [(word, 0, len(word))]
    found, done = [], 0
    for start in [*range(0, last, WINDOW_BYTES // 2), last]:
        end = len(word) if start == last else start + WINDOW_BYTES * 3 // 4
        found.append((word[start : start + WINDOW_BYTES], done - start, end - start))
        done = end
    return found


def _as_rows(words: Sequence[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(-1, length)


def fit(sample: list[tuple[str, bytes, int]]) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages and network weights from rows of language, training word and its count.

    Languages weigh the same.  The result depends on the set of rows alone, not
    on their order.
    """
    languages = sorted({lang for lang, _, _ in sample})
    # By length and language: parts of words, and how often they and those before them stand in the sample.
    table: dict[int, list[tuple[list[bytes], list[int]]]] = {}
    for lang, word, n in sorted(sample):
        for part, _, _ in windows(word):
            parts, sums = table.setdefault(len(part), [([], []) for _ in languages])[languages.index(lang)]
            parts.append(part)
            sums.append(n + (sums[-1] if sums else 0))
    lengths = sorted(table)
    counts = np.array([[sums[-1] if sums else 0 for _, sums in table[n]] for n in lengths], float).reshape(len(lengths), len(languages))
    # A length comes up as often as its bytes do in the sample.
    weight = counts.sum(axis=1) * np.array(lengths, float) ** 2
    share = counts / np.maximum(1, counts.sum(axis=0))
    draw = np.random.default_rng(7)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(TRAINING_STEPS if lengths else 0):
            place = draw.choice(len(lengths), p=weight / weight.sum())
            labels = draw.choice(len(languages), BATCH_WORDS, p=share[place] / share[place].sum())
            words = []
            for k in labels:
                parts, sums = table[lengths[place]][k]
                words.append(parts[bisect_right(sums, int(draw.integers(sums[-1])))])
            yield _as_rows(words, lengths[place]), labels

    return languages, train(batches(), max(1, len(languages)), HIDDEN)


def word_votes(weights: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Mean log-probabilities over the positions of each word; 0 for words without a letter."""
    votes = np.zeros((len(words), len(weights["bias"])), np.float32)
    by_length: dict[int, list[tuple[bytes, int, int, int]]] = {}
    for place, word in enumerate(words):
        if _LETTER_BYTE.search(word):
            for part, first, end in windows(word):
                by_length.setdefault(len(part), []).append((part, first, end, place))
    for length, rows in by_length.items():
        positions = np.arange(length)[:, None]
        for at in range(0, len(rows), ROWS_AT_ONCE):
            parts, first, end, places = zip(*rows[at : at + ROWS_AT_ONCE], strict=True)
            counted = (positions >= np.array(first)) & (positions < np.array(end))
            logs = position_labels(weights, _as_rows(parts, length))
            np.add.at(votes, np.array(places), np.einsum("trk,tr->rk", logs, counted.astype(np.float32)))
    return votes / np.array([max(1, len(w)) for w in words], np.float32)[:, None]


class Identifier:
    """Predicts the language of whole texts; keeps the votes of words seen before."""

    def __init__(self, languages: list[str], weights: dict[str, np.ndarray]):
        self.languages, self.weights = languages, weights
        self.forget()

    def forget(self) -> None:
        self.places = Numbers()
        self.votes = np.zeros((0, len(self.weights["bias"])), np.float32)

    def predict(self, texts: list[bytes]) -> list[tuple[str, float, float]]:
        """Language, probability and clearness of each text; ``und`` and 0 for one without a letter.

        The clearness is the mean probability that the words by themselves give to the
        language, so it doesn't rise with the length of the text.
        """
        if len(self.places) > CACHED_WORDS:
            self.forget()
        places, known = self.places, len(self.places)
        found = [np.array([places[w] for w in t.split()], np.int64) for t in texts]
        new = list(islice(places, known, None))
        self.votes = np.concatenate([self.votes, word_votes(self.weights, new)])
        result = []
        for text, words in zip(texts, found, strict=True):
            if not self.languages or not any(map(str.isalpha, text.decode())):
                result.append((UNKNOWN, 0.0, 0.0))
                continue
            votes = self.votes[words]
            total = votes.sum(axis=0, dtype=np.float64)
            chances = np.exp(total - total.max())
            best = int(chances.argmax())
            own = np.exp(votes[votes.any(axis=1), best])
            clear = float((own.sum() + CLEAR_WORDS) / (len(own) + CLEAR_WORDS))
            result.append((self.languages[best], float(chances[best] / chances.sum()), clear))
        return result


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    Learns from the languages of the labelled documents that are not held out
    (see ``held_out``), from a sample bounded by ``TRAINING_DOCS``.  Returns for
    every row ``doc_id, held_out, lang_pred, score, clearness, text_hash``.  A text that is
    null or has no letter gets ``und`` with score 0, as do all texts if no document
    is labelled.
    """
    languages, weights = fit([(r["lang"], bytes(r["word"]), r["n"]) for r in training_sample(docs).toLocalIterator()])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(languages, weights)
        for batch in slices(batches):
            found = identifier.predict(text_bytes(batch.column("text")))
            kinds = (pa.string(), pa.float64(), pa.float64())
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *columns],
                ["doc_id", "text_hash", "lang_pred", "score", "clearness"],
            )

    found = identified(docs).mapInArrow(predict, "doc_id long, text_hash long, lang_pred string, score double, clearness double")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "clearness", "text_hash")


def keep_identified(docs: DataFrame, least_clearness: float = LEAST_CLEARNESS) -> DataFrame:
    """The documents whose language can be told, with all their columns."""
    told = (F.col("lang_pred") != UNKNOWN) & (F.col("clearness") >= least_clearness)
    return drop_named(docs, identify_languages(docs).filter(~told), "untold-languages")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of all ``documents``."""
    return identify_languages(read_table(spark, tables_dir, "documents")).drop("text_hash")

"""Pack tokenised documents into training sequences of one length.

A document is cut at every full sequence length; what remains is a shorter
piece.  Piece lengths, rounded up to a few tokens, form a histogram of bounded
size.  A cutting-stock plan (see ``cutting_stock``) says how many pieces of which
lengths share a sequence.  Pieces are ranked within their length class, and a
piece's rank alone decides its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkforge.llm.common import columns_named, read_table, slices, text_bytes
from linkforge.llm.cutting_stock import Patterns, plan_bins
from linkforge.session import written

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Id that ends a document.
END_ID = 1
# Lengths are rounded up to a multiple of this many tokens.
UNIT = 8
# Words whose ids a worker keeps.
CACHED_WORDS = 1_000_000
# New words encoded in one text.
WORDS_AT_ONCE = 1000

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, task int, place long"
)


class WordEncoder:
    """Token ids of whole texts, put together from the ids of their words.

    Holds for tokenizers that never join text across ASCII white space and ignore
    the case of ASCII letters in words.  Strings of special tokens become their ids.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[tuple[np.ndarray, list[int]]]:
        """Ids of each text with the number of the word that each id belongs to."""
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [(np.array(encoding.ids, "<u4"), encoding.word_ids) for encoding in found]

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters alone are encoded in one text, which costs less than one by one."""
        ids, numbers = self._encode([" ".join(words)])[0]
        starts = np.flatnonzero(np.diff(np.array([-1, *numbers])))
        if len(starts) == len(words):
            parts = np.split(ids, starts[1:])
        else:  # lower case can turn a letter into several signs
            parts = [ids for ids, _ in self._encode(words)]
        self.known.update((w.encode(), part.tobytes()) for w, part in zip(words, parts, strict=True))

    def _learn(self, words: set[bytes]) -> None:
        """Ids of new words; a full stop or comma after letters is encoded apart."""
        letters, others, ended = set(), [".", ","], []
        for word in (w.decode() for w in words):
            if word.isalpha():
                letters.add(word)
            elif word[-1] in ".," and word[:-1].isalpha() and word.lower()[:-1].isalpha():
                letters.add(word[:-1])
                ended.append(word)
            else:
                others.append(word)
        new = [w for w in letters if w.encode() not in self.known]
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn_letters(new[at : at + WORDS_AT_ONCE])
        self.known.update((w.encode(), ids.tobytes()) for w, (ids, _) in zip(others, self._encode(others), strict=True))
        for word in ended:
            self.known[word.encode()] = self.known[word[:-1].encode()] + self.known[word[-1].encode()]

    def _words(self, text: bytes) -> list[bytes]:
        """Words in lower case, except those that may hold a special token, whose case counts."""
        if b"<|" not in text:
            return text.lower().split()
        return [word if b"<|" in word else word.lower() for word in text.split()]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [self._words(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = {w for words in split for w in words if w not in self.known}
        if new:
            self._learn(new)
        for words in split:
            yield b"".join([self.known[w] for w in words])


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """One encoder per worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(definition)


def cut_documents(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents, each at most ``length`` tokens long, in shared files.

    ``size`` is the length in units, and ``place`` numbers the pieces of one size
    within a ``task``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, places = encoder_for(definition), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            ids_of = encoder.encode(text_bytes(batch.column("text")))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of, strict=True):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    size = -(-len(piece) // (4 * UNIT))
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, size, task, places[size]))
                    places[size] += 1
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema)

    names = [field.split()[0] for field in _PIECES.split(", ")]
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.int32()) for f in _PIECES.split(", ")])
    texts = columns_named(docs, ["doc_id", "text"]).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(texts.mapInArrow(cut, _PIECES), "pieces")


class Places:
    """Where the piece of some rank in its size class goes by a plan."""

    def __init__(self, plan: Patterns):
        self.starts: dict[int, list[int]] = {}
        self.runs: dict[int, list[tuple[int, int]]] = {}
        first = 0
        filled: Counter[int] = Counter()
        for pattern, times in plan:
            for size, copies in pattern.items():
                self.starts.setdefault(size, []).append(filled[size])
                self.runs.setdefault(size, []).append((first, copies))
                filled[size] += copies * times
            first += times

    def sequence(self, size: int, rank: int) -> int:
        at = bisect_right(self.starts[size], rank) - 1
        first, copies = self.runs[size][at]
        return first + (rank - self.starts[size][at]) // copies


def pack(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place all tokens of ``docs`` in sequences of at most ``length`` tokens.

    ``definition`` is the JSON text of a tokenizer.  Each document is its ids and
    one end id, so that null and empty texts have one token.  Returns a row per
    piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    Every row of the input counts, also when ids or texts repeat.
    """
    pieces = cut_documents(docs, definition, length)
    counts = pieces.groupBy("size", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    histogram = {r["size"]: r["n"] for r in offsets.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_bins(histogram, length // UNIT))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranks = (batch["before"] + batch["place"]).tolist()
            batch["sequence_id"] = [places.sequence(s, r) for s, r in zip(batch["size"].tolist(), ranks, strict=True)]
            yield batch.drop(columns=["before", "place", "size", "task"])

    kept = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long"
    placed = pieces.join(offsets.drop("n"), ["size", "task"]).mapInPandas(assign, kept)
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("offset", F.sum("length").over(upto) - F.col("length"))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of all ``documents``."""
    return pack(read_table(spark, tables_dir, "documents"), read_tokenizer())

"""Find documents that hold a benchmark item, also with small changes.

An item may differ from the document's passage by a budget of edits that follows
its length.  Cut into one piece more than the budget, at least one piece must
stand in the passage unchanged.  One automaton finds all pieces in a text, and
Myers' bit-parallel algorithm measures the edit distance around each hit.  Letter
case and the kind and amount of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.common import drop_named, identified, read_table, slices

# Edits allowed for each character of an item.
EDIT_RATE = 0.08
# Shorter items must stand in a text exactly, as whole words.
LEAST_CHARS = 40
# Characters of items that one pass over the documents searches.
CHARS_PER_PASS = 4_000_000

Hit = tuple[int, int]


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern_bits: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between a pattern and any part of ``text``.

    ``pattern_bits`` has the pattern's places of each character as bits.  The
    columns of the distance table are held as bits that say where values rise
    (``up``) and fall (``down``).
    """
    every, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score = every, 0, length
    least = length
    for char in text:
        same = pattern_bits.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rising = down | ~(diagonal | up) & every
        falling = up & diagonal
        if rising & last:
            score += 1
        elif falling & last:
            score -= 1
            least = min(least, score)
        rising, falling = rising << 1, falling << 1
        up = (falling | ~((same | down) | rising)) & every
        down = rising & (same | down) & every
    return least


class Matcher:
    """Searches texts for items given as ``(item_id, normalised text)``."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float = EDIT_RATE):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(len(text) * edit_rate) if len(text) >= LEAST_CHARS else 0
            bits: dict[str, int] = {}
            for place, char in enumerate(text):
                bits[char] = bits.get(char, 0) | 1 << place
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((len(self.items), end))
            self.items.append((item_id, len(text), budget, bits))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def search(self, text: str) -> list[Hit]:
        """``(item_id, edits)`` of each item that the normalised text holds."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for at, owners in self.automaton.iter(text) if self.items else ():
            for number, end in owners:
                start = at + 1 - end
                if (number, start) in tried:
                    continue
                tried.add((number, start))
                _, length, budget, bits = self.items[number]
                if length < LEAST_CHARS:
                    around = text[max(0, start - 1) : start] + text[start + length : start + length + 1]
                    if not any(map(str.isalnum, around)):
                        found[number] = 0
                    continue
                passage = text[max(0, start - budget) : start + length + budget]
                if found.get(number, budget + 1) and (edits := edit_distance_within(bits, length, passage)) <= budget:
                    found[number] = min(edits, found.get(number, edits))
        return [(self.items[number][0], edits) for number, edits in found.items()]


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Normalised items in parts of bounded size."""
    part: list[tuple[int, str]] = []
    size = 0
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    for row in items.distinct().toLocalIterator():
        text = normalise(row["text"])
        if text:
            part.append((row["item_id"], text))
            size += len(text)
        if size >= CHARS_PER_PASS:
            yield part
            part, size = [], 0
    yield part


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items found in them.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``doc_id, item_id, edits,
    text_hash`` for each document row and item; clean documents have no row.  Null
    and empty texts hold nothing; items below ``LEAST_CHARS`` characters must
    match exactly, as whole words.  Documents are read once for every
    ``CHARS_PER_PASS`` characters of items.
    """
    found = None
    for part in _passes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], part: list[tuple[int, str]] = part) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(part)
            for batch in slices(batches):
                ids, hashes = batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist()
                rows = [
                    (doc_id, item_id, edits, text_hash)
                    for doc_id, text_hash, text in zip(ids, hashes, batch.column("text").to_pylist(), strict=True)
                    for item_id, edits in matcher.search(normalise(text))
                ]
                names = ["doc_id", "item_id", "edits", "text_hash"]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names)

        hits = identified(docs).mapInArrow(search, "doc_id long, item_id long, edits long, text_hash long")
        found = hits if found is None else found.union(hits)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return drop_named(docs, find_leaks(docs, benchmark), "leaks")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in any of ``documents``."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).drop("text_hash")

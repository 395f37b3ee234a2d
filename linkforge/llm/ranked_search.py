"""Rank documents for text queries by a lexical score, with hashed sketches as upper bounds.

Each document folds its terms into a short sketch: a coordinate holds the highest impact of
all terms that hash to it, which is never below the impact of any of them.  The sketches of
a block of documents, multiplied by the queries' term weights, bound all scores from above.
Each query then scores documents exactly, highest bound first, until no bound reaches the
last of its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.llm.common import columns_named, read_table, slices, text_bytes
from linkforge.session import written

# Coordinates of a sketch.
SKETCH_SIZE = 2048
# Documents returned for a query.
TOP = 10
# Terms of the queries that one pass over the documents looks up.
TERMS_PER_PASS = 1 << 16
# Documents whose bounds are computed at once.
BLOCK_DOCS = 1024
# Terms that a worker remembers the coordinate of.
CACHED_TERMS = 500_000
# Groups in which the best documents of all tasks meet first.
MERGE_GROUPS = 64

# Letters and digits stay, A-Z as lower case, and so does all beyond ASCII; the rest parts terms.
_LETTERS = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_LETTERS).split()


def term_weight(documents: int, having: int) -> int:
    """Weight of a term that ``having`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def impact(times: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term count in a document; it rises with ``times``."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_factor)


class TermPlaces(dict):
    """The sketch coordinate of each term and, for terms of the queries, their number.

    A place is ``coordinate + SKETCH_SIZE * (number + 1)``, without the second part for
    terms that no query has.
    """

    def __init__(self, numbers: dict[bytes, int]):
        self.numbers = numbers

    def __missing__(self, term: bytes) -> int:
        if len(self) > CACHED_TERMS:
            self.clear()
        self[term] = place = crc32(term) % SKETCH_SIZE + SKETCH_SIZE * (self.numbers.get(term, -1) + 1)
        return place


class Searcher:
    """The best documents of one task for each query."""

    def __init__(self, queries: list[dict[int, int]], places: TermPlaces, documents: int, terms: int, top: int):
        """``queries`` hold the weight of each of their terms, by the term's number."""
        self.places, self.documents, self.terms, self.top = places, documents, max(1, terms), top
        self.weights = [(np.array(list(q), np.int64), np.array(list(q.values()), np.int64)) for q in queries]
        self.best: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        coordinate = np.zeros(len(places.numbers), np.int64)
        for term, number in places.numbers.items():
            coordinate[number] = crc32(term) % SKETCH_SIZE
        # Only coordinates that a query looks up are compared.
        self.looked_up = np.unique(coordinate)
        self.matrix = np.zeros((len(self.looked_up), len(queries)))
        for column, (numbers, weights) in enumerate(self.weights):
            np.add.at(self.matrix[:, column], np.searchsorted(self.looked_up, coordinate[numbers]), weights)

    def add(self, ids: list[int | None], texts: list[bytes]) -> None:
        """Take a block of documents into account."""
        lengths, places, times, owners = [], [], [], []
        for text in texts:
            terms = terms_of(text)
            held = Counter(terms)
            lengths.append(len(terms))
            owners.append(len(held))
            places += [self.places[term] for term in held]
            times += held.values()
        length = np.array(lengths, np.int64)
        factor = 10 + 90 * length * self.documents // self.terms
        owner = np.repeat(np.arange(len(texts)), owners)
        place = np.array(places, np.int64)
        impacts = impact(np.array(times, np.int64), factor[owner])
        sketches = np.zeros((len(texts), SKETCH_SIZE), np.int64)
        np.maximum.at(sketches.reshape(-1), owner * SKETCH_SIZE + place % SKETCH_SIZE, impacts)
        bounds = (sketches[:, self.looked_up].astype(np.float64) @ self.matrix).T
        asked = np.flatnonzero(place >= SKETCH_SIZE)
        # Sorted by document and term, so that an exact score is a look-up.
        keys = owner[asked] * len(self.places.numbers) + place[asked] // SKETCH_SIZE - 1
        order = np.argsort(keys)
        self._rescore(ids, bounds, np.append(keys[order], -1), np.append(impacts[asked[order]], 0))

    def _rescore(self, ids: list[int | None], bounds: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> None:
        """Score documents exactly while their bounds reach the last of the best so far."""
        for query, (numbers, weights) in enumerate(self.weights):
            best, bound = self.best[query], bounds[query]
            least = -best[-1][0] if len(best) == self.top else 1
            hopeful = np.flatnonzero(bound >= least)
            hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
            at, step = 0, 2 * self.top
            while at < len(hopeful) and bound[hopeful[at]] >= least:
                some = hopeful[at : at + step]
                wanted = some[:, None] * len(self.places.numbers) + numbers
                found = np.searchsorted(keys[:-1], wanted)
                scores = (np.where(keys[found] == wanted, impacts[found], 0) * weights).sum(axis=1)
                best += [
                    (-score, ids[doc] is None, ids[doc] or 0) for doc, score in zip(some.tolist(), scores.tolist()) if score >= least
                ]
                best.sort()
                del best[self.top :]
                least = -best[-1][0] if len(best) == self.top else 1
                at, step = at + step, 2 * step

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        """Query number, document and score."""
        for query, best in enumerate(self.best):
            for score, without_id, doc_id in best:
                yield query, None if without_id else doc_id, -score


def _passes(queries: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Queries that have terms, with their distinct terms, in parts that have a bounded number of terms."""
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    part: list[tuple[int | None, list[bytes]]] = []
    size, last, terms = 0, None, set()
    for row in rows.distinct().orderBy("item_id").toLocalIterator():
        if last != (row["item_id"],):
            if terms:
                part.append((last[0], sorted(terms)))
                size += len(terms)
            if size > TERMS_PER_PASS:
                yield part
                part, size = [], 0
            last, terms = (row["item_id"],), set()
        terms.update(terms_of((row["text"] or "").encode()))
    if terms:
        part.append((last[0], sorted(terms)))
    yield part


def _texts(docs: DataFrame) -> DataFrame:
    return columns_named(docs, ["doc_id", "text"]).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with any term, all their terms with repeats, and the documents that hold each term of ``numbers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, having = 0, 0, Counter()
        for batch in slices(batches):
            for text in text_bytes(batch.column("text")):
                found = terms_of(text)
                documents += bool(found)
                terms += len(found)
                having.update(numbers.keys() & found)
        rows = [(-2, documents), (-1, terms), *((numbers[term], n) for term, n in having.items())]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], ["number", "n"])

    counted = _texts(docs).select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    totals = {row["number"]: row["n"] for row in counted.toLocalIterator()}
    return totals.pop(-2, 0), totals.pop(-1, 0), totals


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  Returns
    ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``, null ones last.
    Rows of one ``item_id``, also a null one, are one query with the terms of all of them.
    Null and empty texts have no terms, so they find nothing and are never found.  Repeated
    documents count each.  Documents are read twice for every ``TERMS_PER_PASS`` query terms.
    """
    found = None
    for part in _passes(queries):
        hits = _search_part(docs, part, top)
        found = hits if found is None else found.union(hits)
    return found


def _search_part(docs: DataFrame, part: list[tuple[int | None, list[bytes]]], top: int) -> DataFrame:
    """``search`` for queries given as ids with terms."""
    numbers = {term: number for number, term in enumerate(dict.fromkeys(term for _, terms in part for term in terms))}
    documents, terms, having = count_terms(docs, numbers)
    weight = {term: term_weight(documents, having.get(number, 0)) for term, number in numbers.items()}
    weighed = [{numbers[term]: weight[term] for term in terms} for _, terms in part]
    names = [item_id for item_id, _ in part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(weighed, TermPlaces(numbers), documents, terms, top)
        for batch in slices(batches):
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                block = batch.slice(at, BLOCK_DOCS)
                searcher.add(block.column("doc_id").to_pylist(), text_bytes(block.column("text")))
        rows = [(names[query], doc_id, score) for query, doc_id, score in searcher.rows()]
        columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    hits = written(_texts(docs).mapInArrow(run, "item_id long, doc_id long, score long"), "search-hits")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    grouped = hits.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(MERGE_GROUPS)))
    first = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
    last = first.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return last.filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

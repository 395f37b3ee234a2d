"""Score documents by a byte-level language model and a word-frequency baseline.

The model is context-tree weighting (see ``context_tree``) over counts of all byte
sequences of the whole training part of the corpus.  A-Z count as lower case,
and every text ends with one end sign, so the scores are probabilities of whole
texts.

Neither the contexts nor the words of a corpus fit into one task.  A task therefore
sends each distinct word and byte sequence of a chunk of documents once.  Sequences
meet by the last two bytes of their context, which is a part of the context tree that
can be weighed alone; only the contexts of up to one byte are weighed in one place.
What the corpus says of them comes back to the chunk, which adds up its documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.llm.common import Numbers, columns_named, read_table, slices, text_bytes
from linkforge.llm.context_tree import Estimate, log_chances, meet, sum_up, weigh, weigh_tree
from linkforge.session import written

# Bytes of the longest contexts.
DEPTH = 5
# Stands before and after each text; no UTF-8 text has this byte.
END_BYTE = b"\xff"
# Text whose words a task gathers at once.
WORD_CHUNK_BYTES = 24 << 20
# Text whose byte sequences are taken apart at once.
PART_BYTES = 1 << 20
# Bytes of sequences whose part of the tree a task weighs at once, unless those of one ending are more.
WEIGHED_BYTES = 4 << 20

# A row is a word of a chunk, its byte sequences of one ending, or a document with its words' numbers and how often each occurs.
# Binary columns but words are compressed, because texts and sequences are most of what is shuffled.
_CHUNKS = (
    "chunk long, word binary, number int, trained long, ending int, grams binary, seen binary, "
    "doc_id long, held_out boolean, n_tokens long, text binary, numbers binary, counts binary"
)
_ANSWERS = "chunk long, ending int, grams binary, logs binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def held_out() -> F.Column:
    """True for the tenth of documents that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def _packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers or counts below 2**32, compressed by their steps."""
    return zlib.compress(np.diff(numbers.astype(np.uint32), prepend=np.uint32(0)).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), np.uint32), dtype=np.uint32)


def text_grams(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts and their end signs with its context, as numbers."""
    before = END_BYTE * DEPTH
    data = np.frombuffer(b"".join([before + t + END_BYTE for t in texts]), np.uint8)
    starts = np.cumsum([0, *(len(t) + DEPTH + 1 for t in texts)])[:-1]
    grams = data[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        grams |= data[DEPTH - back : len(data) - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    inside = np.ones(len(grams), bool)
    # Signs that stand before a text are no data.
    inside[(starts[1:, None] - DEPTH + np.arange(DEPTH)).ravel()] = False
    return grams[inside]


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    start = held = 0
    for i, text in enumerate(texts):
        if held > PART_BYTES:
            yield texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield texts[start:]


def _count_grams(texts: list[bytes], out: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Different byte sequences, sorted, and how often each occurs in texts that are not held out."""
    grams = seen = np.empty(0, np.int64)
    for held in (False, True):
        for part in _parts([t for t, o in zip(texts, out, strict=True) if o == held]):
            found, counts = np.unique(text_grams(part), return_counts=True)
            grams, seen = sum_up(np.concatenate([grams, found]), np.concatenate([seen, counts * (not held)]))
    return grams, seen


def _whole_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of complete endings, their different sequences with counts, and where each sequence of the rows is."""

    def joined() -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
        grams = np.concatenate([r["found"] | np.int64(r["ending"]) << 32 for r in rows])
        grams, places = np.unique(grams, return_inverse=True)
        return rows, grams, np.bincount(places, np.concatenate([_unpacked(r["seen"]) for r in rows])), places

    rows, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > WEIGHED_BYTES and row["ending"] != rows[-1]["ending"]:
                yield joined()
                rows, size = [], 0
            rows.append(row | {"found": _unpacked(row["grams"])})
            size += rows[-1]["found"].nbytes
    if rows:
        yield joined()


def _weigh_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the contexts of two bytes add to those of one."""
    for _, grams, seen, _ in _whole_endings(batches):
        pairs = weigh_tree(grams[seen > 0], seen[seen > 0], DEPTH, 2)[0]
        sums = sum_up(pairs.numbers >> 8, pairs.zeros, pairs.ones, pairs.cost)
        yield pa.RecordBatch.from_arrays([pa.array(s) for s in sums], ["number", "zeros", "ones", "cost"])


def answer_grams(chunks: DataFrame) -> DataFrame:
    """The log10-probability of every byte sequence of each chunk, by all contexts of the corpus.

    ``chunks`` has ``chunk, ending, grams, seen``.
    """
    # A task has all rows of an ending, one after another.
    met = chunks.repartition("ending").sortWithinPartitions("ending")
    sums = met.mapInArrow(_weigh_endings, "number long, zeros double, ones double, cost double").groupBy("number")
    # At most a row for each of 255 decisions after each of 256 bytes.
    rows = sums.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "cost")]).orderBy("number").toPandas()
    single = weigh(*(rows[c].to_numpy() for c in ("number", "zeros", "ones", "cost")))
    root = weigh(*sum_up(single.numbers >> 8, single.zeros, single.ones, single.cost))
    numbers = np.arange(1 << 16)
    start = meet(Estimate(np.zeros(len(numbers)), np.ones(len(numbers))), root, numbers >> 8)
    start = chunks.sparkSession.sparkContext.broadcast(tuple(meet(start, single, numbers)))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, grams, seen, places in _whole_endings(batches):
            tree = weigh_tree(grams[seen > 0], seen[seen > 0], DEPTH, 2)
            logs = log_chances(grams, tree, DEPTH, Estimate(*start.value)).astype(np.float32)[places]
            ends = np.cumsum([len(r["found"]) for r in rows])
            own = [part.tobytes() for part in np.split(logs, ends[:-1])]
            columns = [pa.array([r["chunk"] for r in rows]), pa.array([r["ending"] for r in rows], pa.int32())]
            columns += [pa.array([r["grams"] for r in rows], pa.binary()), pa.array(own, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "ending", "grams", "logs"])

    return met.mapInArrow(answer, _ANSWERS)


def _count_words(texts: list[bytes]) -> tuple[list[bytes], list[tuple[np.ndarray, np.ndarray]]]:
    """Distinct words of all texts, and for each text its words' numbers and counts.

    The end of a text counts as the empty word.
    """
    words, rows = Numbers(), []
    for text in texts:
        numbers, counts = np.unique(np.array([words[w] for w in (*text.split(), b"")], np.int32), return_counts=True)
        rows.append((numbers, counts.astype(np.int32)))
    return list(words), rows


def _lowered(column: pa.Array) -> list[bytes]:
    """Texts in lower case, turned over in parts so that they are not held twice."""
    return [text.lower() for at in range(0, len(column), 256) for text in text_bytes(column.slice(at, 256))]


def score_texts(texts: list[bytes], grams: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The log10-probability of each text from those of all its byte sequences."""
    known, scores = pa.array(grams), []
    for part in _parts(texts):
        places = pc.index_in(pa.array(text_grams(part)), value_set=known).to_numpy()
        starts = np.cumsum([0, *(len(t) + 1 for t in part)])[:-1]
        scores.append(np.add.reduceat(logs[places], starts, dtype=np.float64))
    return np.concatenate(scores)


def _add_up(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Scores of the documents of one chunk."""
    words, endings = answers[answers["ending"].isna()], answers[answers["ending"].notna()]
    logs, known = np.zeros(len(words)), np.zeros(len(words), np.int64)
    numbers = words["number"].to_numpy(np.int64)
    logs[numbers], known[numbers] = words["log"], words["known"].astype(bool)
    rows = [(_unpacked(n), _unpacked(c)) for n, c in zip(docs["numbers"], docs["counts"], strict=True)]
    docs["base_score"] = [float(logs[n] @ c) for n, c in rows]
    docs["n_known"] = [int(known[n] @ c.astype(np.int64)) for n, c in rows]
    own = zip(endings["ending"].astype(int), endings["grams"], strict=True)
    grams = np.concatenate([_unpacked(g) | np.int64(e) << 32 for e, g in own])
    docs["score"] = score_texts([zlib.decompress(t) for t in docs["text"]], grams, np.frombuffer(b"".join(endings["logs"]), np.float32))
    return docs[[field.split()[0] for field in _SCORES.split(", ")]]


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text by the model and by the baseline.

    Both learn from all documents that are not held out (see ``held_out``).  Returns
    for every row ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Null text counts as empty, which is one token: the end.  If nothing
    can be learnt, every byte and every word has the same chance.
    """
    texts = columns_named(docs, ["doc_id", "text"]).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out().alias("held_out")
    )

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in slices(batches, size=WORD_CHUNK_BYTES):
            lowered = _lowered(batch.column("text"))
            held = batch.column("held_out")
            words, rows = _count_words(lowered)
            trained = np.zeros(len(words), np.int64)
            for (numbers, counts), out in zip(rows, held.to_pylist(), strict=True):
                if not out:
                    trained[numbers] += counts
            own = {"word": words, "number": range(len(words)), "trained": trained}
            yield filled({"chunk": [chunk] * len(words), **own}, len(words))
            # Each kind of rows is let go before the next one is made.
            del words, trained, own
            grams, seen = _count_grams(lowered, held.to_pylist())
            endings, firsts = np.unique(grams >> 32, return_index=True)
            own = {
                "ending": endings,
                "grams": [_packed(part) for part in np.split(grams & 0xFFFFFFFF, firsts[1:])],
                "seen": [_packed(part) for part in np.split(seen, firsts[1:])],
            }
            yield filled({"chunk": [chunk] * len(endings), **own}, len(endings))
            del grams, seen, endings, firsts, own
            own = {
                "doc_id": batch.column("doc_id"),
                "held_out": held,
                "n_tokens": [int(counts.sum()) for _, counts in rows],
                "text": [zlib.compress(t) for t in lowered],
                "numbers": [_packed(numbers) for numbers, _ in rows],
                "counts": [_packed(counts) for _, counts in rows],
            }
            yield filled({"chunk": [chunk] * len(rows), **own}, len(rows))
            chunk += 1

    def filled(columns: dict, size: int) -> pa.RecordBatch:
        arrays = [
            (c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)) if f.name in columns else pa.nulls(size, f.type)
            for f in schema
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    kinds = {"long": pa.int64(), "binary": pa.binary(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _CHUNKS.split(", "))])
    chunks = written(texts.mapInArrow(take_apart, _CHUNKS), "text-chunks")
    docs = chunks.filter("text is not null").drop("word", "number", "trained", "ending", "grams", "seen")
    same = Window.partitionBy("word")
    # A word has at most one row for each chunk.
    totals = chunks.filter("word is not null").select(
        "chunk",
        "number",
        F.sum("trained").over(same).alias("total"),
        (F.row_number().over(same.orderBy("chunk")) == 1).alias("first"),
    )
    totals = written(totals, "word-counts")
    tokens = docs.filter("not held_out").agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    distinct = totals.filter("first and total > 0").count()
    log = F.log10((F.col("total") + 0.1) / F.lit(tokens + 0.1 * (distinct + 1)))
    known = totals.select("chunk", "number", log.alias("log"), (F.col("total") > 0).alias("known"))
    grams = answer_grams(chunks.filter("ending is not null").select("chunk", "ending", "grams", "seen"))
    answers = known.unionByName(grams, allowMissingColumns=True)
    scored = docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_add_up, _SCORES)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and baseline scores of all ``documents``."""
    return score_documents(read_table(spark, tables_dir, "documents"))

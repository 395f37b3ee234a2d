"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.session import written

# Text handled at once inside a task, so that memory does not follow the size
# of an Arrow batch.
CHUNK_BYTES = 8 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string or binary column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


class Numbers(dict):
    """Numbers words in the order in which they first come up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``size`` bytes of text.

    A single longer text is a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, own in enumerate(sizes):
            if held and held + own > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += own
        if start < len(sizes):
            yield batch.slice(start)


def columns_named(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Only the columns an operator works on, whatever else the table has."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each document with ``text_hash`` (``xxhash64`` of the text)."""
    return columns_named(docs, ["doc_id", "text"]).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def keep_chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``chosen``, with all their columns.

    ``chosen`` has a row per kept document: ``doc_id``, ``text_hash`` and
    ``repeated``, true if several input rows share both; of those one stays.
    """
    named = chosen.select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("repeated").alias("__repeated")
    )
    named = written(named, "chosen")
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("__id")) & (
        F.xxhash64(docs["text"].cast("string")) == F.col("__hash")
    )
    once = docs.join(named.filter(~F.col("__repeated")), same, "left_semi")
    several = named.filter("__repeated")
    if several.isEmpty():
        return once
    reduced = docs.join(several, same).dropDuplicates(["__id", "__hash"]).select(*[docs[f"`{c}`"] for c in docs.columns])
    return once.union(reduced)


def keep_judged(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``text_hash`` have a true ``kept`` in ``judged``.

    ``judged`` has a row per document; of repeated rows one stays.
    """
    rows = judged.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
    return keep_chosen(docs, rows.filter("kept"))


def drop_named(docs: DataFrame, named: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``text_hash`` ``named`` doesn't have, with all their columns."""
    out = written(named.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct(), name)
    same = docs["doc_id"].cast("long").eqNullSafe(out["__id"]) & (
        F.xxhash64(docs["text"].cast("string")) == out["__hash"]
    )
    return docs.join(out, same, "left_anti")

"""Exact duplicate texts by an extendible-hash index on shared files.

Texts are equal when they are identical after deleting ASCII white space.  The
index maps a 64-bit key of the normalised text to one entry per distinct text:

* The directory maps leading key bits to buckets.  It starts with one bucket and
  doubles while a bucket holds more keys than fit, so only overfull buckets get
  longer prefixes.  It is a table, which Spark broadcasts only while it is small.
* Owner tasks each process whole buckets, that is ranges of keys.  They chain
  the texts that share a key, compare their bytes and give each text its entry, so
  a collision of keys never merges different texts.
* The entries lie in Parquet files of the shared folder and decide the groups.

A text that a third of all rows share costs little: a scan task sends its bytes to
the owner once, under the first row that has it, and the counts are combined before
they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.common import (
    WHITESPACE,
    identified,
    keep_judged,
    read_table,
    slices,
    text_bytes,
)
from linkforge.session import written

# Distinct keys a bucket may hold before the directory splits it.
BUCKET_KEYS = 20_000
# Owner tasks at most; beyond that each takes several buckets, sorted on disk.
OWNER_TASKS = 20_000
# Distinct text that a scan task remembers; a text that comes back later is sent again.
REMEMBERED_BYTES = 32 << 20

_CARRIED = ["row", "doc_id", "text_hash", "n_points"]
_ROWS = (
    "row long, doc_id long, text_hash long, n_points long, first_row long, key long, text_sha256 string, content binary"
)
_ENTRIES = "first_row long, bucket string, key long, chain int"


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _scan(batches: Iterator[pa.RecordBatch], digest: Callable[[bytes], bytes]) -> Iterator[pa.RecordBatch]:
    """Key and digest of each normalised text, and the first row of the task that has the same bytes.

    Only that row carries the ``content``.
    """
    first_rows: dict[bytes, int] = {}
    held = 0
    for batch in slices(batches):
        firsts, keys, digests, contents = [], [], [], []
        for row, text in zip(batch.column("row").to_pylist(), text_bytes(batch.column("text")), strict=True):
            content = text.translate(None, WHITESPACE)
            first = first_rows.get(content)
            contents.append(content if first is None else None)
            if first is None:
                if held > REMEMBERED_BYTES:
                    first_rows.clear()
                    held = 0
                first_rows[content] = first = row
                held += len(content)
            code = digest(content)
            firsts.append(first)
            digests.append(code.hex())
            keys.append(int.from_bytes(code[:8], "big", signed=True))
        found = [pa.array(firsts, pa.int64()), pa.array(keys, pa.int64()), pa.array(digests), pa.array(contents, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in _CARRIED), *found], [*_CARRIED, "first_row", "key", "text_sha256", "content"]
        )


def grow_directory(keys: DataFrame, bits: int, capacity: int) -> DataFrame:
    """The directory ``prefix, bucket``: a bucket for each key prefix of ``bits`` bits that ``keys`` has.

    A bucket is named by the leading bits that its keys share.  Starting from none,
    they grow by one bit while more than ``capacity`` keys share them or until the
    prefix is used up.
    """
    prefix = F.shiftrightunsigned("key", 64 - bits).cast("int")
    counts = keys.select("key").distinct().groupBy(prefix.alias("prefix")).count()
    digits = F.lpad(F.bin("prefix"), bits, "0")
    names = F.transform(F.sequence(F.lit(0), F.lit(bits)), lambda depth: F.substring(digits, F.lit(1), depth))
    sizes = counts.select(F.explode(names).alias("bucket"), "count").groupBy("bucket").agg(F.sum("count").alias("n"))
    final = (F.col("n") <= capacity) | (F.length("bucket") == bits)
    # The shortest name that fits: its parent, one bit shorter, is overfull.
    overfull = sizes.filter(~final).select(F.col("bucket").alias("parent"))
    children = sizes.filter(final & (F.length("bucket") > 0)).withColumn(
        "parent", F.expr("left(bucket, length(bucket) - 1)")
    )
    buckets = children.join(overfull, "parent", "left_semi").select("bucket").union(
        sizes.filter(final & (F.length("bucket") == 0)).select("bucket")
    )
    return (
        counts.select("prefix", F.explode(names).alias("bucket")).join(buckets, "bucket", "left_semi").select("prefix", "bucket")
    )


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entry of each text of an owner's buckets; the texts come sorted by key.

    Holds the chain of one key at a time: the distinct texts seen under it.
    """
    current: int | None = None
    chain: list[bytes] = []
    for batch in slices(batches, "content"):
        places = []
        for key, content in zip(batch.column("key").to_pylist(), batch.column("content").to_pylist(), strict=True):
            if key != current:
                current, chain = key, []
            if content not in chain:
                chain.append(content)
            places.append(chain.index(content))
        yield pa.RecordBatch.from_arrays(
            [batch.column("first_row"), batch.column("bucket"), batch.column("key"), pa.array(places, pa.int32())],
            ["first_row", "bucket", "key", "chain"],
        )


def build_index(texts: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The entry ``key, chain`` of each of ``texts`` (``first_row, key, content``), with its ``bucket``.

    Texts have the same entry exactly if their ``content`` is the same.
    """
    size = texts.count()
    bits = max(1, (size * 8 // bucket_keys).bit_length())
    directory = written(grow_directory(texts, bits, bucket_keys), "directory")
    owners = min(OWNER_TASKS, max(1, directory.select("bucket").distinct().count()))
    return written(
        texts.withColumn("prefix", F.shiftrightunsigned("key", 64 - bits).cast("int"))
        .join(directory, "prefix")
        .select("first_row", "bucket", "key", "content")
        .repartition(owners, "bucket")
        .sortWithinPartitions("bucket", "key")
        .mapInArrow(_chain, _ENTRIES),
        "text-index",
    )


def find_copies(
    docs: DataFrame, bucket_keys: int = BUCKET_KEYS, digest: Callable[[bytes], bytes] = sha256
) -> DataFrame:
    """Group documents by equal text and choose the one that stays.

    Of equal texts the row with the most code points stays, then the smallest
    ``doc_id`` (null last), then the first row.  Null text counts as empty, and
    all texts without content form one group.  Repeated rows count each, and one
    of them is ``kept``.  An empty table gives no rows.  ``digest`` places texts in
    the index; different texts stay apart also where it gives them the same value.

    Returns for every row ``doc_id, keep_id, group_size, kept, text_sha256,
    text_hash``.
    """
    rows = identified(docs).withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "n_points": F.coalesce(F.length("text"), F.lit(0)).cast("long"),
        }
    )
    rows = written(rows.mapInArrow(partial(_scan, digest=digest), _ROWS), "digests")
    entries = build_index(rows.filter("content is not null").select("first_row", "key", "content"), bucket_keys)
    # A first row stands for the copies of one scan task only, so no value of it is hot.
    members = rows.drop("content", "key").join(entries.drop("bucket"), "first_row")
    members = written(members.drop("first_row"), "text-members")
    order = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = members.groupBy("key", "chain").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    found = groups.select(
        "key", "chain", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")
    )
    # A written table has an exchange of its own in the join, so a hot text can be split.
    return members.join(written(found, "text-groups"), ["key", "chain"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "text_hash"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    return keep_judged(docs, find_copies(docs))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy groups of all ``documents``."""
    return find_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )

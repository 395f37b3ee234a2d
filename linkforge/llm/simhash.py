"""Near-duplicate documents: SimHash fingerprints linked through a Gray-order index.

Distinct fingerprints are sorted by their rank in the Gray code, which places
fingerprints with few differing bits near each other, and cut into blocks.  Each
block is the bottom of a tree: a node covers consecutive fingerprints and holds
the bits they all share (a mask and a pattern).  Two nodes whose shared bits
already differ in more places than allowed are pruned with everything below.

Blocks are joined with those other blocks that their shared bits do not rule
out.  A pair of blocks returns a spanning forest of its links instead of all
pairs, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.common import identified, keep_chosen, read_table, slices, text_bytes
from linkforge.operators.components import connected_components
from linkforge.session import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Children of a tree node.
FANOUT = 8
# Node pairs expanded at once, to bound memory.
PAIRS_AT_ONCE = 1 << 17
# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, unsigned.

    A-Z count as lower case.  A text of fewer words than a shingle hashes as a
    whole, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        counts += np.unpackbits(hashes[at : at + HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(codes.view(np.int64))],
            ["doc_id", "text_hash", "code"],
        )


def gray_rank(code: F.Column) -> F.Column:
    """Place of a 64-bit code in the Gray sequence, as a long in the same order."""
    rank = code
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    # Turning the top bit makes signed order equal to unsigned order.
    return rank.bitwiseXOR(F.lit(-(1 << 63)))


def _shared_bits(mask: np.ndarray, pattern: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask and pattern of the bits that all members of each group share."""
    ones = np.bitwise_and.reduceat(mask & pattern, starts)
    zeros = np.bitwise_and.reduceat(mask & ~pattern, starts)
    return ones | zeros, ones


def build_tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of ``(mask, pattern)`` from the codes themselves up to one root."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][0]) > 1:
        mask, pattern = levels[-1]
        levels.append(_shared_bits(mask, pattern, np.arange(0, len(mask), FANOUT)))
    return levels


def _children(nodes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Children of each node and their parent's place in ``nodes``."""
    below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    parents = np.repeat(np.arange(len(nodes)), FANOUT)
    real = below < size
    return below[real], parents[real]


def near_pairs(left: list, right: list, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of codes that differ in at most ``max_bits`` bits, a part at a time."""
    waiting = [(len(left) - 1, len(right) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        up, over, a, b = waiting.pop()
        differing = (left[up][1][a] ^ right[over][1][b]) & left[up][0][a] & right[over][0][b]
        near = np.bitwise_count(differing) <= max_bits
        a, b = a[near], b[near]
        if up == over == 0:
            yield a, b
            continue
        for at in range(0, len(a), PAIRS_AT_ONCE // FANOUT):
            part_a, part_b = a[at : at + PAIRS_AT_ONCE // FANOUT], b[at : at + PAIRS_AT_ONCE // FANOUT]
            # The taller side goes down, so both reach the codes together.
            if up >= over:
                below, parents = _children(part_a, len(left[up - 1][0]))
                waiting.append((up - 1, over, below, part_b[parents]))
            else:
                below, parents = _children(part_b, len(right[over - 1][0]))
                waiting.append((up, over - 1, part_a[parents], below))


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a`` and ``b`` in ``root``, which has each place's smallest member."""
    while True:
        from_a, from_b = root[a], root[b]
        apart = from_a != from_b
        if not apart.any():
            return
        a, b, from_a, from_b = a[apart], b[apart], from_a[apart], from_b[apart]
        np.minimum.at(root, np.maximum(from_a, from_b), np.minimum(from_a, from_b))
        while not np.array_equal(upper := root[root], root):
            root[:] = upper


def _block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One block of all sorted codes of a partition, with the bits they share."""
    parts = [batch["code"].to_numpy(np.int64) for batch in batches]
    codes = np.concatenate([np.empty(0, np.int64), *parts]).view(np.uint64)
    if len(codes):
        mask, pattern = _shared_bits(np.full(len(codes), ~np.uint64(0)), codes, np.zeros(1, np.int64))
        yield pd.DataFrame({"mask": mask.view(np.int64), "pattern": pattern.view(np.int64), "codes": [codes.tobytes()]})


def _link(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links between the codes of two blocks: each code with the smallest place of its group."""
    for batch in batches:
        for same, one, other in zip(batch["a"] == batch["b"], batch["codes"], batch["other_codes"], strict=True):
            left = np.frombuffer(one, np.uint64)
            right = left if same else np.frombuffer(other, np.uint64)
            tree = build_tree(left)
            shift = 0 if same else len(left)
            root = np.arange(shift + len(right))
            for a, b in near_pairs(tree, tree if same else build_tree(right), max_bits):
                merge_links(root, a, b + shift)
            codes = left if same else np.concatenate([left, right])
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[root[linked]].view(np.int64)})


def link_codes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``code`` values within ``max_bits`` bits.

    The number of blocks follows the square root of the number of codes.  The
    masks of all blocks, 16 bytes each, go to every task.
    """
    spark = codes.sparkSession
    n_blocks = max(1, round(codes.count() ** 0.5 / 16))
    blocks = (
        codes.select("code", gray_rank(F.col("code")).alias("rank"))
        .repartitionByRange(n_blocks, "rank")
        .sortWithinPartitions("rank")
        .mapInPandas(_block, "mask long, pattern long, codes binary")
        .withColumn("block", F.monotonically_increasing_id())
    )
    blocks = written(blocks, "code-blocks")
    upper = blocks.select("block", "mask", "pattern").toPandas()
    ids, masks, patterns = (upper[c].to_numpy(np.int64) for c in ("block", "mask", "pattern"))

    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, mask, pattern in batch.itertuples(index=False):
                differing = (patterns ^ pattern) & masks & mask
                near = ids[(np.bitwise_count(differing.view(np.uint64)) <= max_bits) & (ids >= block)]
                yield pd.DataFrame({"a": np.full(len(near), block), "b": near})

    pairs = blocks.select("block", "mask", "pattern").mapInPandas(partners, "a long, b long")
    others = blocks.select(F.col("block").alias("b"), F.col("codes").alias("other_codes"))
    dealt = (
        pairs.join(blocks.select(F.col("block").alias("a"), "codes"), "a")
        .join(others, "b")
        .repartition(spark.sparkContext.defaultParallelism * 4)
    )
    return dealt.mapInPandas(partial(_link, max_bits=max_bits), "a long, b long")


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns for every row ``doc_id, text_hash, code, root, component_id``: its
    fingerprint, the smallest fingerprint of its group, and the smallest ``doc_id``
    reachable over links, itself included.  Null and
    empty texts have fingerprint 0 and link like others.  Rows with a null
    ``doc_id`` take part; a component of such rows alone has a null id.
    """
    found = identified(docs).mapInArrow(
        partial(_fingerprints, shingle_words=shingle_words), "doc_id long, text_hash long, code long"
    )
    found = written(found, "fingerprints")
    codes = written(found.groupBy("code").agg(F.min("doc_id").alias("least")), "codes")
    roots = connected_components(link_codes(codes, max_bits))
    rooted = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "least", F.coalesce("root", "code").alias("root")
    )
    rooted = written(rooted, "rooted-codes")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # A written table has an exchange of its own in the join, so a hot fingerprint can be split.
    components = written(rooted.join(written(least, "components"), "root").select("code", "root", "component_id"), "components")
    return found.join(components, "code").select("doc_id", "text_hash", "code", "root", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies, with all its columns.

    A null ``doc_id`` comes last; of several texts under one ``doc_id`` one stays.
    """
    rows = find_near_copies(docs, shingle_words, max_bits).groupBy("root", "doc_id", "text_hash").count()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "count")).alias("first")
    chosen = rows.groupBy("root").agg(first).select("first.*")
    return keep_chosen(docs, chosen.select("doc_id", "text_hash", (F.col("count") > 1).alias("repeated")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and near-copy groups of all ``documents``."""
    return find_near_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )

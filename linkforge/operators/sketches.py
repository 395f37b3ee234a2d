"""Bounded-memory summaries of the logs and the registry.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Heavy hitters use Misra-Gries summaries: each task folds its rows into at
  most ``k`` counters, batch by batch, and the per-task summaries (``k`` rows
  each) are merged; survivors are then counted exactly in a second scan
  restricted to at most ``k`` candidate keys (a broadcast of bounded size).
* Per-key estimates that never under-count use a count-min sketch: ``depth``
  hashed counters per row, aggregated into a ``depth x width`` table, and the
  minimum over the rows of a key's counters.
* "May be registered" tests use a blocked Bloom filter: each key's bits fall
  in one 32,768-bit block, stored as one bitmap row per block, so a test is
  one equi-join on the block number plus a few bit reads.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 32768  # bits in one bitmap_construct_agg block


# -- Misra-Gries heavy hitters -------------------------------------------------
def _fold(counters: pd.Series, batch: pd.Series, k: int) -> pd.Series:
    merged = counters.add(batch, fill_value=0)
    if len(merged) > k:
        cut = merged.nlargest(k + 1).iloc[-1]
        merged = merged[merged > cut] - cut
    return merged


def misra_gries(keys: DataFrame, column: str, k: int) -> DataFrame:
    """Candidate heavy keys: every key with more than ``N / (k + 1)`` rows survives.

    Returns ``(key, weight)`` with at most ``k`` rows.  Memory per task is
    ``O(k + batch size)``; the merge of per-task summaries is a second fold.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        for pdf in batches:
            counts = pdf[column].value_counts().astype("float64")
            counters = _fold(counters, counts, k)
        yield pd.DataFrame({"key": counters.index.astype(str), "weight": counters.values.astype(np.float64)})

    partial = keys.select(column).filter(F.col(column).isNotNull()).mapInPandas(per_task, "key string, weight double")
    # Merging summaries: add weights per key, then subtract the (k+1)-th largest.
    summed = partial.groupBy("key").agg(F.sum("weight").alias("weight")).checkpoint()
    top = summed.orderBy(F.desc("weight")).limit(k + 1).agg(F.count(F.lit(1)), F.min("weight")).first()
    cut = float(top[1]) if top[0] > k else 0.0
    return summed.filter(F.col("weight") > cut).select("key", (F.col("weight") - F.lit(cut)).alias("weight"))


def heavy_hitters(keys: DataFrame, column: str, share: float, k: int) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with exact counts.

    Misra-Gries with ``k`` counters keeps every key above ``N / (k + 1)``;
    with ``k >= 1 / share`` no heavy key is missed.  The candidates (at most
    ``k``) are counted exactly in a second scan and kept when they reach
    ``share * N``.
    """
    candidates = misra_gries(keys, column, k).select(F.col("key").alias(column))
    counted = keys.join(F.broadcast(candidates), column, "left_semi").groupBy(column).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = keys.count()
    return counted.filter(F.col("count") >= F.lit(share * total)).select(
        column, F.col("count").cast("double").alias("est_count")
    )


# -- count-min sketch ----------------------------------------------------------
def count_min_width(epsilon: float) -> int:
    return int(math.ceil(math.e / epsilon))


def count_min_depth(delta: float) -> int:
    return int(math.ceil(math.log(1.0 / delta)))


def _cm_cells(key: Column, depth: int, width: int) -> Column:
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(key, F.lit(i)), F.lit(width)).alias("cell"))
                for i in range(depth)
            ]
        )
    )


def count_min_sketch(keys: DataFrame, column: str, depth: int, width: int) -> DataFrame:
    """The ``depth x width`` counter table of ``column`` (at most that many rows)."""
    return (
        keys.select(_cm_cells(F.col(column), depth, width).alias("c"))
        .groupBy("c.row", "c.cell")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_min_estimate(items: DataFrame, column: str, sketch: DataFrame, depth: int, width: int) -> DataFrame:
    """Add ``est``: the minimum counter of each item's key (0 when never seen).

    One broadcast join per sketch row (each at most ``width`` rows) looks up
    that row's counter, so the items are never shuffled.
    """
    out = items
    names = []
    for i in range(depth):
        cell, count = f"_cell{i}", f"_count{i}"
        row = sketch.filter(F.col("row") == i).select(F.col("cell").alias(cell), F.col("count").alias(count))
        out = out.withColumn(cell, F.pmod(F.xxhash64(F.col(column), F.lit(i)), F.lit(width)))
        out = out.join(F.broadcast(row), cell, "left").drop(cell)
        names.append(F.coalesce(F.col(count), F.lit(0)))
    est = F.least(*names) if depth > 1 else names[0]
    return out.withColumn("est", est.cast("double")).drop(*[f"_count{i}" for i in range(depth)])


# -- blocked Bloom filter --------------------------------------------------------
def bloom_blocks(n_keys: int, bits_per_key: int = 16) -> int:
    return max(1, int(math.ceil(n_keys * bits_per_key / BITMAP_BITS)))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(blocks))


def _bits(key: Column, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(BITMAP_BITS)) for i in range(hashes)]


def bloom_filter(keys: DataFrame, column: str, blocks: int, hashes: int = 7) -> DataFrame:
    """One bitmap row per block: ``(block, bits)``; at most ``blocks`` rows."""
    key = F.col(column)
    return (
        keys.filter(key.isNotNull())
        .select(_block(key, blocks).alias("block"), F.explode(F.array(*_bits(key, hashes))).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def _bit_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return (F.floor(byte / F.pow(F.lit(2), position % 8)) % 2) == 1


def bloom_contains(items: DataFrame, column: str, bloom: DataFrame, blocks: int, hashes: int = 7) -> DataFrame:
    """Add ``maybe``: false only when the key is certainly not in the filter."""
    key = F.col(column)
    probed = items.withColumn("block", _block(key, blocks)).join(bloom, "block", "left")
    present = F.lit(True)
    for position in _bits(key, hashes):
        present = present & _bit_set(F.col("bits"), position)
    return probed.withColumn("maybe", F.coalesce(F.col("bits").isNotNull() & present, F.lit(False))).drop(
        "block", "bits"
    )

"""Code allocation and entry numbering for new registry rows.

Every key proposes its hash code for attempt 0, then 1, and so on, until it holds
one.  A code that the registry has, or a reserved one, is never won.  Of all keys
that propose a code, the one with the lowest day, attempt, ``ts`` and
``request_id`` gets it.

All days run together.  A key that holds a code may have to give it up to one of
an earlier day that comes to it later; it then goes on with its next attempt.
Since all keys and all codes rank a proposal in the same order, the outcome is the
one that day after day, attempt after attempt would give.  Only keys that lost take
part in the next round, so rounds shrink fast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.codes import MAX_CODE_LENGTH, RESERVED_CODE_KEYS, proposed_code
from linkforge.functions.times import floor_to_second


def generate_codes(keys: DataFrame, code_length: int | str = 6, seed: int = 0, attempt: int | F.Column = 0) -> DataFrame:
    """Add ``short_link_ID``: the code proposed for ``url_key`` in round ``attempt``.

    ``code_length`` may name a column; a shorter code is the start of a longer one.
    """
    if isinstance(code_length, str):
        longest = proposed_code("url_key", seed, attempt, MAX_CODE_LENGTH)
        return keys.withColumn("short_link_ID", F.substr(longest, F.lit(1), F.col(code_length)))
    return keys.withColumn("short_link_ID", proposed_code("url_key", seed, attempt, code_length))


def allocate_codes(
    pending: DataFrame,
    links: DataFrame,
    code_length: int | str = 6,
    seed: int = 0,
    max_attempts: int = 8,
    day: str | None = None,
    own_code: str | None = None,
) -> DataFrame:
    """Codes unique ignoring case against the registry and within the batch.

    ``pending`` has one row per ``url_key`` with ``ts`` and ``request_id``; any other
    columns ride along.  ``code_length`` may name a column, too.  ``day`` names the column of the day that a key belongs to;
    without it all belong to one.  ``own_code`` names a column of codes that keys propose
    first, in place of their hash code for attempt 0.  Returns every pending key with ``short_link_ID``
    and ``attempt``, both NULL for a key that lost all attempts.
    """
    payload = [c for c in pending.columns if c not in ("short_link_ID", "attempt")]
    registered = links.select(F.lower("short_link_ID").alias("code_key"))
    best_first = Window.partitionBy("code_key").orderBy(*([day] if day else []), "attempt", "ts", "request_id")
    current = pending.select(*payload, F.lit(0).alias("attempt"))
    accepted: list[DataFrame] = []
    given_up: list[DataFrame] = []
    moved: list[DataFrame] = []
    while True:
        proposals = generate_codes(current, code_length, seed, F.col("attempt"))
        if own_code:
            first = F.when(F.col("attempt") == 0, F.col(own_code))
            proposals = proposals.withColumn("short_link_ID", F.coalesce(first, "short_link_ID"))
        proposals = proposals.withColumns(
            {"code_key": F.lower("short_link_ID"), "is_new": F.lit(True)}
        )
        wanted = proposals.select("code_key").distinct()
        taken = registered.join(wanted, "code_key", "left_semi").distinct().withColumn("taken", F.lit(True))
        if accepted:
            earlier = reduce(DataFrame.unionByName, accepted).join(wanted, "code_key", "left_semi")
            holders = earlier.withColumn("rank", F.row_number().over(best_first)).filter("rank = 1").drop("rank")
            proposals = proposals.unionByName(holders.withColumn("is_new", F.lit(False)))
        free = F.col("taken").isNull() & ~F.col("code_key").isin(*RESERVED_CODE_KEYS)
        judged = (
            proposals.join(taken, "code_key", "left")
            .withColumn("won", free & (F.row_number().over(best_first) == 1))
            .drop("taken")
            .checkpoint()
        )
        accepted.append(judged.filter("won and is_new").drop("won", "is_new"))
        lost = judged.filter("not won")
        last = F.col("attempt") == max_attempts - 1
        n_moved, n_given_up, n_left = lost.agg(F.count_if(~F.col("is_new")), F.count_if(last), F.count_if(~last)).first()
        if n_moved:
            moved.append(lost.filter("not is_new").select("url_key", "attempt"))
        if n_given_up:
            given_up.append(lost.filter(last).select(*payload))
        if not n_left:
            break
        current = lost.filter(~last).select(*payload, (F.col("attempt") + 1).alias("attempt"))
    out = reduce(DataFrame.unionByName, accepted)
    if moved:
        out = out.join(reduce(DataFrame.union, moved), ["url_key", "attempt"], "left_anti")
    out = out.select(*payload, "short_link_ID", "attempt")
    for keys in given_up:
        out = out.unionByName(
            keys.withColumns({"short_link_ID": F.lit(None).cast("string"), "attempt": F.lit(None).cast("int")})
        )
    return out


def max_entry(links: DataFrame) -> int:
    """Highest ``entry`` of the registry, 0 when it is empty (one scalar)."""
    value = links.agg(F.max("entry")).first()[0]
    return int(value) if value is not None else 0


def assign_entries(rows: DataFrame, first_entry_after: int) -> DataFrame:
    """Number ``rows`` consecutively after ``first_entry_after`` in ``(ts, request_id)`` order.

    A global ``row_number`` would pull every row into one task, so the rows are
    range partitioned on ``(ts, request_id)`` (even a batch sharing one ``ts``
    spreads out), sorted within partitions and checkpointed; each row's number
    is its partition's start (a running sum over the per-partition counts, a
    table with one row per partition) plus its position in the partition.
    ``op_time`` is ``ts`` cut to whole seconds.
    """
    ordered = (
        rows.repartitionByRange("ts", "request_id")
        .sortWithinPartitions("ts", "request_id")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint()
    )
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("_start"))
    return (
        ordered.join(F.broadcast(starts), "_part")
        .withColumn("entry", F.lit(int(first_entry_after)) + F.col("_start") + F.col("_pos") + 1)
        .withColumn("op_time", floor_to_second("ts"))
        .drop("_part", "_pos", "_start")
    )

"""Ingesting the raw submission and request logs.

Both logs may deliver a request more than once; every copy carries the same
values, so one row per ``request_id`` is the request.  Copies share ``ts`` and
hence its day, which lets ingestion range-partition by ``(day, request_id)``:
the dedupe needs no second shuffle and each writer task holds about one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkforge.functions.times import day_of


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id``.

    Copies of a request share every value, so whole-row ``distinct`` is the
    same rule.  It groups on the columns themselves (a hash aggregate with
    map-side combining); ``dropDuplicates(["request_id"])`` would instead keep
    ``first()`` buffers of strings, which forces a sort-based aggregate over
    the whole log.
    """
    return log.distinct()


def ingest_log(log: DataFrame, out_path: str, partitions: int | None = None) -> DataFrame:
    """Write the deduplicated log partitioned by day of ``ts`` and read it back.

    The write overwrites ``out_path``, so rerunning an ingest gives the same
    table.  ``partitions`` bounds the number of writer tasks; by default the
    session's shuffle partition count.
    """
    spark = log.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = log.columns
    clean = (
        log.withColumn("day", day_of("ts"))
        .repartitionByRange(n, "day", "request_id")
        .distinct()
    )
    clean.write.mode("overwrite").partitionBy("day").parquet(out_path)
    return spark.read.schema(log.schema).parquet(out_path).select(*columns)

"""Streaming jobs: shorten and resolve continuously, and live counts.

Every job reads its log with ``readStream`` and the declared schema, keeps progress in a checkpoint folder, and
is run here with the ``availableNow`` trigger so that the call returns once
everything available is processed.  Restarting with the same checkpoint
folder resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkforge import schemas
from linkforge.functions.times import floor_to_hour
from linkforge.operators.resolution import classify_requests, code_index, resolve_requests
from linkforge.plans import tables
from linkforge.plans.shorten_jobs import shorten_into
from linkforge.session import job_dir
from linkforge.sources import fs
from linkforge.sources.registry import Registry
from linkforge.sources.tables import read_parquet
from linkforge.streaming.sinks import read_outcomes, read_parts, require_own_sink, unseen, write_outcomes, write_part

SHORTEN_OUTCOMES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("short_link_ID", T.StringType()),
        T.StructField("short_url", T.StringType()),
    ]
)
RESOLVE_OUTCOMES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)


def _stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, files_per_trigger: int | None = None):
    """The table as a stream; ``files_per_trigger`` bounds the files of one micro-batch."""
    path = tables.table_path(tables_dir, name)
    read_parquet(spark, path, schema)  # fails if the stored schema differs
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a folder or a pattern; this pattern fits the table alone.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- shorten ------------------------------------------------------------------
def run_shorten_stream(
    stream: DataFrame, registry: Registry, hosts: DataFrame, sink: str, checkpoint: str, batch_offset: int = 0
) -> None:
    """Shorten every micro-batch against all earlier registrations, then append.

    Micro-batch ``e`` appends registry batch ``batch_offset + e`` before the
    next one runs; outcomes go to ``sink``.  A new checkpoint restarts epoch
    numbers at 0, so on a registry that already holds batches pass an offset
    past them.
    """

    spark = stream.sparkSession
    if not fs.exists(spark, f"{checkpoint}/offsets") and registry.committed_batches(after=batch_offset - 1):
        raise ValueError(
            "the registry already holds batches at or after batch_offset; a new stream would skip them, "
            "so pass a batch_offset past the highest batch id"
        )

    require_own_sink(spark, sink, checkpoint)

    def process(batch: DataFrame, epoch_id: int) -> None:
        fresh = unseen(batch, sink, epoch_id).checkpoint()
        if fresh.isEmpty():
            return
        result = shorten_into(registry, fresh.drop("day"), hosts, batch_offset + epoch_id, deduplicate=False)
        outcomes = result.outcomes.join(fresh.select("request_id", "day"), "request_id")
        write_outcomes(outcomes.select(*[f.name for f in SHORTEN_OUTCOMES.fields], "day"), sink, epoch_id)

    _run(stream.writeStream.foreachBatch(process), checkpoint)


def shorten_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the submissions stream, each micro-batch registered before the next."""
    base = job_dir(spark, "shorten_stream")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    stream = _stream(spark, tables_dir, tables.SUBMISSIONS, schemas.SUBMISSIONS)
    run_shorten_stream(stream, registry, tables.hosts(spark, tables_dir), f"{base}/outcomes", f"{base}/checkpoint")
    return read_outcomes(spark, f"{base}/outcomes", SHORTEN_OUTCOMES)


# -- resolve ------------------------------------------------------------------
def run_resolve_stream(stream: DataFrame, links: DataFrame, sink: str, checkpoint: str) -> None:
    """Resolve a request stream against a fixed registry snapshot (stream-static join)."""
    require_own_sink(stream.sparkSession, sink, checkpoint)
    snapshot = links.checkpoint()
    resolved = resolve_requests(stream, snapshot).filter(F.col("route") != "create")

    def process(batch: DataFrame, epoch_id: int) -> None:
        fresh = unseen(batch, sink, epoch_id)
        write_outcomes(fresh.select(*[f.name for f in RESOLVE_OUTCOMES.fields], "day"), sink, epoch_id)

    _run(resolved.select("request_id", "ts", "status", "location").writeStream.foreachBatch(process), checkpoint)


def resolve_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and location of every non-create request of the request stream."""
    base = job_dir(spark, "resolve_stream")
    stream = _stream(spark, tables_dir, tables.REQUESTS, schemas.REQUESTS)
    run_resolve_stream(stream, tables.links(spark, tables_dir), f"{base}/outcomes", f"{base}/checkpoint")
    return read_outcomes(spark, f"{base}/outcomes", RESOLVE_OUTCOMES)


def run_resolve_stream_live(stream: DataFrame, registry: Registry, sink: str, checkpoint: str) -> None:
    """Resolve each micro-batch against the registry as committed at that moment.

    The registry is re-read per micro-batch, so codes appended by other jobs
    resolve from the next micro-batch on.
    """

    require_own_sink(stream.sparkSession, sink, checkpoint)

    def process(batch: DataFrame, epoch_id: int) -> None:
        resolved = resolve_requests(batch, registry.read()).filter(F.col("route") != "create")
        # Resolved first: ``unseen`` deals the rows out by request, so that no writer gets all those of a popular code.
        fresh = unseen(resolved.select("request_id", "ts", "status", "location"), sink, epoch_id)
        write_outcomes(fresh.select(*[f.name for f in RESOLVE_OUTCOMES.fields], "day"), sink, epoch_id)

    _run(stream.writeStream.foreachBatch(process), checkpoint)


def resolve_stream_live_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request stream resolved against a registry re-read at every micro-batch."""
    base = job_dir(spark, "resolve_stream_live_registry")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    stream = _stream(spark, tables_dir, tables.REQUESTS, schemas.REQUESTS)
    run_resolve_stream_live(stream, registry, f"{base}/outcomes", f"{base}/checkpoint")
    return read_outcomes(spark, f"{base}/outcomes", RESOLVE_OUTCOMES)


# -- live counts ----------------------------------------------------------------
def run_count_stream(stream: DataFrame, count: Callable[[DataFrame], DataFrame], base: str) -> None:
    """Count the requests of a stream, each once, and keep the counts current.

    Each micro-batch stores its new requests and adds its own part of the counts, both in
    folders that a replay replaces.  The parts add up, so the counts are right after
    every micro-batch and no request comes too late to count at its own time.
    """
    requests, checkpoint = f"{base}/requests", f"{base}/checkpoint"
    require_own_sink(stream.sparkSession, requests, checkpoint)

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_outcomes(unseen(batch, requests, epoch_id), requests, epoch_id)
        stored = read_outcomes(batch.sparkSession, requests, schemas.REQUESTS, epoch_id)
        write_part(count(stored), f"{base}/counts", epoch_id)

    _run(stream.writeStream.foreachBatch(process), checkpoint)


def lookup_counts(requests: DataFrame) -> DataFrame:
    """Hits per case-free code: count, HTTPS count, first and last hit.

    Counting by code before resolving absorbs the most popular code on the map side.
    """
    lookups = classify_requests(requests).filter(F.col("route") == "lookup")
    return lookups.groupBy(F.lower("code").alias("code_key")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_https")).alias("https_hits"),
        F.min("ts").alias("first_hit"),
        F.max("ts").alias("last_hit"),
    )


LOOKUP_COUNTS = "code_key string, hits long, https_hits long, first_hit timestamp_ntz, last_hit timestamp_ntz"


def read_lookup_counts(spark: SparkSession, base: str) -> DataFrame:
    """``lookup_counts`` of all micro-batches together."""
    return read_parts(spark, f"{base}/counts", LOOKUP_COUNTS).groupBy("code_key").agg(
        F.sum("hits").alias("hits"),
        F.sum("https_hits").alias("https_hits"),
        F.min("first_hit").alias("first_hit"),
        F.max("last_hit").alias("last_hit"),
    )


def hits_per_code_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hit counts per registry row from the request stream."""
    base = job_dir(spark, "hits_per_code_stream")
    run_count_stream(_stream(spark, tables_dir, tables.REQUESTS, schemas.REQUESTS), lookup_counts, base)
    counts = read_lookup_counts(spark, base)
    index = code_index(tables.links(spark, tables_dir), fields=("entry", "short_link_ID")).filter(F.col("n_rows") == 1)
    return counts.join(index, "code_key").select("entry", "short_link_ID", "hits", "https_hits", "first_hit", "last_hit")


def hourly_route_counts(requests: DataFrame) -> DataFrame:
    """Requests per event-time hour, route and case-free code (NULL unless a lookup)."""
    classified = classify_requests(requests)
    code_key = F.when(F.col("route") == "lookup", F.lower("code"))
    return classified.groupBy(floor_to_hour("ts").alias("window_start"), "route", code_key.alias("code_key")).agg(
        F.count(F.lit(1)).alias("requests")
    )


HOURLY_COUNTS = "window_start timestamp_ntz, route string, code_key string, requests long"


def read_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """``hourly_route_counts`` of all micro-batches together."""
    parts = read_parts(spark, f"{base}/counts", HOURLY_COUNTS)
    return parts.groupBy("window_start", "route", "code_key").agg(F.sum("requests").alias("requests"))


def _hourly_counts(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    base = job_dir(spark, job)
    run_count_stream(_stream(spark, tables_dir, tables.REQUESTS, schemas.REQUESTS), hourly_route_counts, base)
    return read_hourly_counts(spark, base).checkpoint()


def status_windowed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hourly event-time window and outcome from the request stream."""
    counts = _hourly_counts(spark, tables_dir, "status_windowed_stream")
    found = code_index(tables.links(spark, tables_dir), fields=("entry",)).filter(F.col("n_rows") == 1).select(
        "code_key", F.lit(True).alias("hit")
    )
    status = (
        F.when(F.col("route") != "lookup", F.col("route"))
        .when(F.col("hit"), F.lit("found"))
        .otherwise(F.lit("not_found"))
    )
    return (
        counts.join(found, "code_key", "left")
        .groupBy("window_start", status.alias("status"))
        .agg(F.sum("requests").cast("long").alias("requests"))
    )


def hot_codes_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows taking at least 1% of an hour's found requests."""
    counts = _hourly_counts(spark, tables_dir, "hot_codes_hourly_stream").filter(F.col("route") == "lookup")
    index = code_index(tables.links(spark, tables_dir), fields=("entry", "short_link_ID")).filter(F.col("n_rows") == 1)
    found = counts.join(index, "code_key").select("window_start", "entry", "short_link_ID", F.col("requests").alias("hits"))
    totals = found.groupBy("window_start").agg(F.sum("hits").alias("total"))
    return (
        found.join(totals, "window_start")
        .withColumn("share", F.col("hits") / F.col("total"))
        .filter(F.col("share") >= 0.01)
        .select("window_start", "entry", "short_link_ID", F.col("hits").cast("long"), "share")
    )

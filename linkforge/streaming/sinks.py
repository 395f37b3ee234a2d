"""Exactly-once building blocks for ``foreachBatch`` sinks.

An outcome table has a folder per micro-batch, partitioned by the day of ``ts``.
A replayed micro-batch replaces its own folder, so one that was left half
written repeats nothing.  A request delivered again in a later micro-batch shares
its ``ts``, hence its day, so a micro-batch is compared only with those days of
earlier micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkforge.functions.times import day_of
from linkforge.sources import fs


def _written_before(spark: SparkSession, sink_path: str, epoch_id: int | None = None) -> list[str]:
    """Folders of committed micro-batches, optionally only those before ``epoch_id``."""
    found = []
    for name in fs.list_dirs(spark, sink_path):
        path = f"{sink_path}/{name}"
        if name.startswith("epoch=") and (epoch_id is None or int(name[6:]) < epoch_id) and fs.is_committed(spark, path):
            found.append(path)
    return found


def require_own_sink(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Refuse a new stream on a table that another stream wrote.

    Micro-batch numbers start again with a new checkpoint folder and would
    replace the rows there.
    """
    if not fs.exists(spark, f"{checkpoint}/offsets") and _written_before(spark, sink_path):
        raise ValueError(f"{sink_path} holds the output of another stream; give a new stream a table of its own")


def unseen(batch: DataFrame, sink_path: str, epoch_id: int, key: str = "request_id") -> DataFrame:
    """Rows of ``batch`` (one per key) whose key no earlier micro-batch wrote."""
    spark = batch.sparkSession
    # Dealt out first: copies are few, so looking for them in each part of the input would only sort it once more.
    rows = batch.repartition(key).dropDuplicates([key]).withColumn("day", day_of("ts"))
    earlier = _written_before(spark, sink_path, epoch_id)
    days = [r[0] for r in rows.select("day").distinct().collect()] if earlier else []
    if not days:
        return rows
    # A stated schema also fits micro-batches that wrote no row.
    stored = T.StructType([batch.schema[key], T.StructField("epoch", T.LongType()), T.StructField("day", T.DateType())])
    held = spark.read.schema(stored).option("basePath", sink_path).parquet(*earlier).filter(F.col("day").isin(days)).select(key, "day")
    return rows.join(held, [key, "day"], "left_anti")


def write_outcomes(rows: DataFrame, sink_path: str, epoch_id: int) -> None:
    """Write the outcome rows of one micro-batch (with a ``day`` column), replacing an earlier attempt."""
    rows.write.mode("overwrite").partitionBy("day").parquet(f"{sink_path}/epoch={int(epoch_id)}")


def write_part(rows: DataFrame, sink_path: str, epoch_id: int) -> None:
    """Write what one micro-batch adds to a table of sums, replacing an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{sink_path}/epoch={int(epoch_id)}")


def read_parts(spark: SparkSession, sink_path: str, schema: str) -> DataFrame:
    """The parts of all committed micro-batches."""
    written = _written_before(spark, sink_path)
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)


def read_outcomes(spark: SparkSession, sink_path: str, schema: T.StructType, epoch_id: int | None = None) -> DataFrame:
    """Outcomes of all committed micro-batches, or of one."""
    columns = [f.name for f in schema.fields]
    with_partitions = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()), T.StructField("day", T.DateType())])
    written = _written_before(spark, sink_path) if epoch_id is None else [f"{sink_path}/epoch={int(epoch_id)}"]
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(with_partitions).option("basePath", sink_path).parquet(*written).select(*columns)

"""Session settings and the shared folder that jobs write their tables to.

Jobs that must cut lineage or materialise a table write below the folder the
cluster names in ``spark.checkpoint.dir``; it has to be a shared file system
(HDFS, object store) on a cluster.  The setting is read from the session and
never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  AQE re-plans joins from runtime sizes (turning a
# shuffle join into a broadcast only when the measured side is small) and
# splits skewed partitions, e.g. the partition of a code that takes a tenth of
# all requests.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Settings that only take effect when the session is created: remove the
# checkpoint files of allocation rounds and other intermediates once they are
# no longer referenced.
SESSION_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder_with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add ``SESSION_CONF`` and ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in {**SESSION_CONF, **RECOMMENDED_CONF}.items():
        builder = builder.config(key, value)
    return builder


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs expect on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a job must not fall back to a
    machine-local folder, which other executors cannot see.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/linkforge/{name}-{uuid.uuid4().hex[:16]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder of a job's results: of its own for each call, unless ``spark.linkforge.run`` names the run.

    A second call under one name finds what the first one wrote and goes on from there.
    """
    run = spark.conf.get("spark.linkforge.run", None)
    return f"{checkpoint_root(spark)}/linkforge/runs/{run}/{name}" if run else run_dir(spark, name)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then see the same rows however often they read them, also when
    executors are lost in between.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

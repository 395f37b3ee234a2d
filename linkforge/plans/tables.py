"""Inputs and outputs of the table jobs.

A job reads its inputs from a folder of ``<name>.parquet`` tables and writes
its outputs below a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkforge import schemas
from linkforge.session import run_dir
from linkforge.sources.logs import distinct_requests
from linkforge.sources.registry import Registry
from linkforge.sources.tables import (
    read_dump,
    read_hosts,
    read_links,
    read_parquet,
    read_requests,
    read_submissions,
    table_path,
)

LINKS = "link_mapping"
DUMP = "mapping_dump"
HOSTS = "host_addresses"
SUBMISSIONS = "url_submissions"
REQUESTS = "hit_requests"
ACCESS_LOG = "access_log"
HOST_LOOKUPS = "host_lookups"
LINK_TERMS = "link_terms"


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_links(spark, table_path(tables_dir, LINKS))


def dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dump(spark, table_path(tables_dir, DUMP))


def hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_hosts(spark, table_path(tables_dir, HOSTS))


def raw_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_submissions(spark, table_path(tables_dir, SUBMISSIONS))


def raw_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, REQUESTS))


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions, one row per request."""
    return distinct_requests(raw_submissions(spark, tables_dir))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request log, one row per request."""
    return distinct_requests(raw_requests(spark, tables_dir))


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the web server's log, one row per delivered line."""
    return read_parquet(spark, table_path(tables_dir, ACCESS_LOG), schemas.ACCESS_LOG)


def host_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, HOST_LOOKUPS), schemas.HOST_LOOKUPS)


def link_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of links, one row per entry and time: copies share every value."""
    return read_parquet(spark, table_path(tables_dir, LINK_TERMS), schemas.LINK_TERMS).distinct()


def fresh_registry(spark: SparkSession, tables_dir: str, job: str) -> Registry:
    """A registry over the registry table, with a new folder for appended batches."""
    return Registry(spark, f"{run_dir(spark, job)}/registry", base=[table_path(tables_dir, LINKS)])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (overwriting ``path``) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

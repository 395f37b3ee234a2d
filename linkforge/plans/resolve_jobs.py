"""Resolver jobs over a folder of tables: routing, lookups and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.resolution import (
    build_redirects,
    classify_requests,
    resolve_as_of,
    resolve_codes,
    resolve_requests,
)
from linkforge.plans import tables
from linkforge.session import job_dir


def requests_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of every request, with the code of lookups and the URL of creates."""
    out = classify_requests(tables.requests(spark, tables_dir))
    return out.select("request_id", "route", "n_bytes", "code", "url")


def codes_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored link of every lookup, found only for a unique case-free code."""
    lookups = classify_requests(tables.requests(spark, tables_dir)).filter(F.col("route") == "lookup")
    out = resolve_codes(lookups, tables.links(spark, tables_dir))
    return out.select("request_id", "code", "status", "long_link")


def redirects_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain and secure redirect location of every registry row."""
    return build_redirects(tables.links(spark, tables_dir))


def _resolve(spark: SparkSession, tables_dir: str, job: str, case_sensitive: bool) -> DataFrame:
    resolved = resolve_requests(
        tables.requests(spark, tables_dir), tables.links(spark, tables_dir), case_sensitive=case_sensitive
    )
    out = resolved.filter(F.col("route") != "create").select("request_id", "status", "location")
    return tables.write_table(out, f"{job_dir(spark, job)}/outcomes")


def resolve_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and redirect location of every non-create request; writes the outcomes."""
    return _resolve(spark, tables_dir, "resolve_batch", case_sensitive=False)


def resolve_batch_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``resolve_batch`` but codes must match in their exact letter case."""
    return _resolve(spark, tables_dir, "resolve_batch_case_sensitive", case_sensitive=True)


def resolve_as_of_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups resolved against the registry as it stood at each request's time."""
    return resolve_as_of(tables.requests(spark, tables_dir), tables.links(spark, tables_dir))

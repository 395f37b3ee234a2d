"""Registry jobs: scan, constraint check, import, compaction and log ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.operators.constraints import check_after_append, check_constraints, require_clean
from linkforge.operators.imports import judge_import, pair_conflicts
from linkforge.plans import tables
from linkforge.session import job_dir
from linkforge.sources.dump import parse_dump
from linkforge.sources.logs import ingest_log
from linkforge.sources.registry import Registry

IMPORT_COLUMNS = schemas.LINK_COLUMNS + ["outcome"]


def registry_scan(spark, tables_dir: str) -> DataFrame:
    """The registry with its declared schema (base table plus any committed batches)."""
    return tables.fresh_registry(spark, tables_dir, "registry_scan").read()


def registry_check_constraints(spark, tables_dir: str) -> DataFrame:
    """Every breach of the registry's declared constraints."""
    return check_constraints(tables.links(spark, tables_dir))


def import_dump(registry: Registry, dump: DataFrame, batch_id: int, quarantine_path: str) -> DataFrame:
    """Merge a dump into ``registry`` as batch ``batch_id``; returns every line's outcome.

    Imported lines are appended with their own entry, code and time after a
    constraint check; rejected lines go to ``quarantine_path``.  A rerun with
    the same batch id appends nothing again.
    """
    before = registry.read(before=batch_id)
    judged = judge_import(parse_dump(dump), before).select(*IMPORT_COLUMNS).checkpoint()
    imported = judged.filter(F.col("outcome") == "imported").select(*schemas.LINK_COLUMNS)
    if not registry.has_batch(batch_id):
        require_clean(check_after_append(before, imported), f"import batch {batch_id}")
        registry.append(imported, batch_id)
    judged.filter(F.col("outcome") != "imported").write.mode("overwrite").parquet(quarantine_path)
    return judged


def registry_import(spark, tables_dir: str) -> DataFrame:
    """Outcome of every distinct dump line after merging the dump into the registry."""
    base = job_dir(spark, "registry_import")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    return import_dump(registry, tables.dump(spark, tables_dir), 0, f"{base}/quarantine")


def import_conflicts(spark, tables_dir: str) -> DataFrame:
    """Dump lines paired with the registry rows they clash with, by entry, link or code."""
    return pair_conflicts(parse_dump(tables.dump(spark, tables_dir)), tables.links(spark, tables_dir))


def registry_compact(spark, tables_dir: str) -> DataFrame:
    """The registry rewritten as one compact snapshot and read back."""
    registry = tables.fresh_registry(spark, tables_dir, "registry_compact")
    registry.compact()
    return registry.read()


def submissions_ingest(spark, tables_dir: str) -> DataFrame:
    """Submissions deduplicated by request and written partitioned by day."""
    return ingest_log(tables.raw_submissions(spark, tables_dir), f"{job_dir(spark, 'submissions_ingest')}/table")


def requests_ingest(spark, tables_dir: str) -> DataFrame:
    """Request log deduplicated by request and written partitioned by day."""
    return ingest_log(tables.raw_requests(spark, tables_dir), f"{job_dir(spark, 'requests_ingest')}/table")

"""Reading input tables with their declared schemas.

A Parquet scan given an explicit schema silently fills a missing column with
NULLs, so the file's own schema (from its footer, not inferred from values) is
checked first: a missing or differently typed column fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkforge import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str | list[str], declared: T.StructType) -> DataFrame:
    """Scan Parquet with ``declared`` after checking the stored schema."""
    paths = [path] if isinstance(path, str) else list(path)
    for p in paths:
        check_schema(spark.read.parquet(p).schema, declared, p)
    return spark.read.schema(declared).parquet(*paths).select(*[f.name for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_links(spark: SparkSession, path) -> DataFrame:
    return read_parquet(spark, path, schemas.LINKS)


def read_submissions(spark: SparkSession, path) -> DataFrame:
    return read_parquet(spark, path, schemas.SUBMISSIONS)


def read_requests(spark: SparkSession, path) -> DataFrame:
    return read_parquet(spark, path, schemas.REQUESTS)


def read_hosts(spark: SparkSession, path) -> DataFrame:
    return read_parquet(spark, path, schemas.HOSTS)


def read_dump(spark: SparkSession, path) -> DataFrame:
    return read_parquet(spark, path, schemas.DUMP)


def read_links_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    entry_bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a live registry table over JDBC into the declared schema.

    With ``entry_bounds`` the read is split into ``partitions`` parallel
    ranges of ``entry``.  Column names are checked; values are cast to the
    declared types (a zoned database time becomes a zone-free timestamp in
    the session time zone, so run with the zone the database stores).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if entry_bounds is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", "entry")
            .option("lowerBound", str(entry_bounds[0]))
            .option("upperBound", str(entry_bounds[1]))
            .option("numPartitions", str(partitions))
        )
    raw = reader.load()
    missing = [c for c in schemas.LINK_COLUMNS if c not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schemas.LINKS.fields])

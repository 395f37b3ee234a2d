"""Jobs that move a whole registry: store targets without schemes, take another one over, export SQL."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkforge import schemas
from linkforge.functions.urls import link_key, starts_with_stored_prefix, stored_link
from linkforge.operators.allocation import allocate_codes, assign_entries, max_entry
from linkforge.operators.constraints import check_after_append, check_constraints, require_clean
from linkforge.plans import tables
from linkforge.plans.registry_jobs import import_dump
from linkforge.plans.shorten_jobs import shorten_into
from linkforge.session import job_dir
from linkforge.sources.registry import Registry

# Rows of one INSERT statement come from a range of this many entries.
ENTRIES_PER_INSERT = 1000
DUMP_TABLE = "link_mapping"


# -- targets without schemes --------------------------------------------------------
def strip_schemes(links: DataFrame) -> DataFrame:
    """Registry rows with their target less its scheme, and ``main_entry``: the row that goes on storing it.

    That is the lowest entry among the rows that had no scheme, whose code a resubmitted URL
    gets already, or among all rows with the target.
    """
    bare = F.when(~starts_with_stored_prefix("long_link"), F.col("entry"))
    rows = links.select("*", bare.alias("_bare")).withColumn("long_link", stored_link("long_link"))
    rows = rows.withColumn("_key", link_key("long_link"))
    main = rows.groupBy("_key").agg(F.coalesce(F.min("_bare"), F.min("entry")).alias("_main"))
    return rows.join(main, "_key", "left").select(
        *schemas.LINK_COLUMNS, F.coalesce("_main", "entry").alias("main_entry")
    )


def registry_strip_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every target once and without its scheme; all codes keep redirecting as before.

    Writes the new registry and the aliases, rows that left it, as two tables and leaves the
    old registry as it is.  Look codes up in both together, and pass the aliases to
    ``shorten``, so that their codes aren't given out again.
    """
    base = job_dir(spark, "registry_strip_schemes")
    links = tables.links(spark, tables_dir)
    rows = strip_schemes(links).checkpoint()
    kept = F.col("main_entry") == F.col("entry")
    registry = tables.write_table(rows.filter(kept).select(*schemas.LINK_COLUMNS), f"{base}/registry")
    tables.write_table(rows.filter(~kept), f"{base}/aliases")
    # What the old registry broke already isn't this job's to refuse.
    broken = check_constraints(registry).join(check_constraints(links), ["entry", "violation"], "left_anti")
    require_clean(broken, "registry without schemes")
    return rows.select("entry", "short_link_ID", "long_link", "main_entry")


# -- another service's registry -----------------------------------------------------
def take_over(lines: DataFrame, links: DataFrame, seed: int = 0, max_attempts: int = 8) -> tuple[DataFrame, DataFrame]:
    """Codes for dump lines that clash with the registry ``links``: the list of codes, and the rows to append.

    Lines whose link is registered get that row's code.  The others get one new row per link,
    made from its earliest line, which keeps its own code if that is free.
    """
    lines = lines.select(*schemas.LINK_COLUMNS).withColumn("url_key", F.lower("long_link")).checkpoint()
    keys = lines.select("url_key").distinct()
    row = F.struct("entry", "short_link_ID")
    known = links.withColumn("url_key", F.lower("long_link")).join(keys, "url_key", "left_semi")
    known = known.groupBy("url_key").agg(F.min(row).alias("row"))
    rank = F.struct("entry", "short_link_ID", "long_link", "entry_source_ip")
    leads = lines.join(known, "url_key", "left_anti").groupBy("url_key").agg(F.min(F.struct("op_time", rank.alias("line"))).alias("lead"))
    leads = leads.select("url_key", F.col("lead.op_time").alias("ts"), F.col("lead.line").alias("request_id"))
    leads = leads.withColumn("own_code", F.col("request_id.short_link_ID"))
    won = allocate_codes(leads, links, seed=seed, max_attempts=max_attempts, own_code="own_code").filter("short_link_ID is not null")
    added = assign_entries(won, max_entry(links)).select(
        "entry", F.col("request_id.long_link").alias("long_link"), "short_link_ID", "op_time",
        F.col("request_id.entry_source_ip").alias("entry_source_ip"),
    ).checkpoint()
    serving = known.select("url_key", "row", F.lit("merged").alias("outcome")).unionByName(
        added.select(F.lower("long_link").alias("url_key"), row.alias("row"), F.lit("added").alias("outcome"))
    )
    codes = lines.select("url_key", F.col("short_link_ID").alias("old_code"), "long_link").distinct().join(serving, "url_key", "left")
    codes = codes.select(
        "old_code", "long_link", F.coalesce("outcome", F.lit("code_exhausted")).alias("outcome"),
        F.col("row.entry").alias("entry"), F.col("row.short_link_ID").alias("new_code"),
    )
    return codes, added


def registry_merge_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take over another registry so that none of its links is lost: old against new codes of clashing lines.

    Lines without a clash are imported as batch 0; new rows for the others follow as batch 1.
    """
    base = job_dir(spark, "registry_merge_complete")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    judged = import_dump(registry, tables.dump(spark, tables_dir), 0, f"{base}/quarantine")
    before = registry.read(before=1)
    codes, added = take_over(judged.filter("outcome = 'conflict'"), before)
    if not registry.has_batch(1):
        require_clean(check_after_append(before, added), "rows for clashing lines")
        registry.append(added, 1)
    return tables.write_table(codes, f"{base}/codes")


# -- SQL dump -------------------------------------------------------------------------
@F.pandas_udf(T.StringType())
def _without_marks(texts: pd.Series) -> pd.Series:
    """Texts in canonical decomposition, less their combining marks."""
    def plain(text: str | None) -> str | None:
        return text and "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")

    return texts.map(plain)


def database_key(text: str) -> Column:
    """What the database compares: no letter case, accents or trailing spaces."""
    # Only texts with other than ASCII characters go to Python.
    marked = _without_marks(F.when(F.col(text).rlike(r"[^\x00-\x7F]"), F.col(text)))
    return F.rtrim(F.lower(F.coalesce(marked, text)))


def _literal(text: str) -> Column:
    out = F.col(text)
    for char, escaped in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r")):
        out = F.replace(out, F.lit(char), F.lit(escaped))
    return F.coalesce(F.concat(F.lit("'"), out, F.lit("'")), F.lit("NULL"))


def sql_rows(links: DataFrame) -> DataFrame:
    """``entry, sql_row, clash_entry`` for each registry row.

    ``sql_row`` lists the row's values as an INSERT does.  ``clash_entry`` is the lowest
    earlier entry whose link or code is the same to the database.
    """
    keys = links.select("entry", database_key("long_link").alias("link"), database_key("short_link_ID").alias("code"))
    keys = keys.select("entry", F.posexplode(F.array("link", "code")).alias("kind", "k")).filter("k is not null").checkpoint()
    repeated = keys.groupBy("kind", "k").agg(F.min("entry").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    clashes = keys.join(repeated, ["kind", "k"]).filter("first < entry").groupBy("entry").agg(F.min("first").alias("clash_entry"))
    time = F.concat(F.lit("'"), F.date_format("op_time", "yyyy-MM-dd HH:mm:ss"), F.lit("'"))
    values = [F.col("entry").cast("string"), _literal("long_link"), _literal("short_link_ID"), F.coalesce(time, F.lit("NULL")), _literal("entry_source_ip")]
    row = F.concat(F.lit("("), F.concat_ws(", ", *values), F.lit(")"))
    return links.select("entry", row.alias("sql_row")).join(clashes, "entry", "left")


def _table_statement(next_entry: int, code_length: int) -> str:
    """Statement that creates the table; its collation ignores what ``database_key`` leaves out."""
    return f"""SET NAMES utf8mb4;
CREATE TABLE {DUMP_TABLE} (
  entry BIGINT NOT NULL AUTO_INCREMENT PRIMARY KEY,
  long_link VARCHAR({schemas.MAX_LINK_LENGTH}) NOT NULL,
  short_link_ID VARCHAR({code_length}) NOT NULL,
  op_time DATETIME NOT NULL,
  entry_source_ip VARCHAR({schemas.MAX_IP_LENGTH}) NOT NULL,
  UNIQUE KEY one_row_per_link (long_link),
  UNIQUE KEY one_row_per_code (short_link_ID)
) DEFAULT CHARSET = utf8mb4 COLLATE = utf8mb4_unicode_ci AUTO_INCREMENT = {next_entry};"""


def write_sql_dump(rows: DataFrame, path: str, next_entry: int, code_length: int = schemas.MAX_CODE_LENGTH) -> None:
    """Write the rows of ``sql_rows`` that don't clash as SQL text below ``path``.

    Load the files of ``1-table`` first and then those of ``2-rows``, in any order.
    """
    spark = rows.sparkSession
    spark.createDataFrame([(_table_statement(next_entry, code_length),)], "value string").write.mode("overwrite").text(f"{path}/1-table")
    blocks = rows.filter("clash_entry is null").groupBy(F.floor(F.col("entry") / ENTRIES_PER_INSERT).alias("block"))
    listed = F.array_sort(F.collect_list(F.struct("entry", "sql_row")))["sql_row"]
    start = f"INSERT INTO {DUMP_TABLE} ({', '.join(schemas.LINK_COLUMNS)}) VALUES\n"
    statements = blocks.agg(F.concat(F.lit(start), F.array_join(listed, ",\n"), F.lit(";")).alias("value"))
    statements.select("value").write.mode("overwrite").text(f"{path}/2-rows")


def registry_export_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after a shorten batch as an SQL dump for the service's database.

    Rows that the database would refuse beside an earlier one go to a quarantine table.
    """
    base = job_dir(spark, "registry_export_sql")
    registry = Registry(spark, f"{base}/registry", base=[tables.table_path(tables_dir, tables.LINKS)])
    shorten_into(registry, tables.raw_submissions(spark, tables_dir), tables.hosts(spark, tables_dir), 0)
    links = registry.read()
    rows = tables.write_table(sql_rows(links), f"{base}/rows")
    write_sql_dump(rows, f"{base}/dump", max_entry(links) + 1)
    clashing = rows.filter("clash_entry is not null").select("entry", "clash_entry")
    tables.write_table(links.join(clashing, "entry"), f"{base}/quarantine")
    return rows

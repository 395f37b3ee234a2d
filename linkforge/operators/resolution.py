"""Request routing, code lookup and redirect locations.

A lookup is found only when exactly one registry row carries its code
(ignoring letter case by default).  The registry is first reduced to one row
per code key with its row count, so the join can never multiply requests and
the key is unique on the registry side.  Requests that are not lookups never
enter the join.  The most popular code takes about a tenth of all requests.
Joins therefore hash the registry side, whose keys are spread evenly, and
stream the requests past it unsorted, so a popular code needs no memory; AQE
splits its join partition.  Aggregating reports count requests per code before
joining, so the hot key is absorbed by the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.keys import match_key, spread_key
from linkforge.functions.requests import route, submitted_url
from linkforge.functions.urls import redirect_target


def classify_requests(requests: DataFrame, code_length: int = 6) -> DataFrame:
    """Add ``route``, ``n_bytes``, ``code`` (lookups) and ``url`` (creates)."""
    r = route("query_string", code_length)
    return (
        requests.withColumn("route", r)
        .withColumn("n_bytes", F.octet_length(F.coalesce(F.col("query_string"), F.lit(""))))
        .withColumn("code", F.when(F.col("route") == "lookup", F.col("query_string")))
        .withColumn("url", F.when(F.col("route") == "create", submitted_url("query_string")))
    )


ROW_FIELDS = ("entry", "short_link_ID", "long_link", "op_time")


def code_index(links: DataFrame, case_sensitive: bool = False, fields: tuple[str, ...] = ROW_FIELDS) -> DataFrame:
    """One row per code key: how many registry rows share it, and the first row.

    Columns: ``code_key``, ``n_rows`` and the requested row ``fields`` of the
    row with the lowest entry; they matter only when ``n_rows = 1``.  Asking
    only for the fields a job needs keeps the aggregation buffers small.
    """
    key = F.col("short_link_ID") if case_sensitive else F.lower("short_link_ID")
    wanted = [f for f in ROW_FIELDS if f in fields]
    first = F.min_by(F.struct(*wanted), F.col("entry"))
    return (
        links.groupBy(key.alias("code_key"))
        .agg(F.count(F.lit(1)).alias("n_rows"), first.alias("r"))
        .select("code_key", "n_rows", *[F.col(f"r.{f}").alias(f) for f in wanted])
    )


def lookup_key(code_col: str = "code", case_sensitive: bool = False):
    return F.col(code_col) if case_sensitive else F.lower(code_col)


def resolve_codes(lookups: DataFrame, links: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Attach the registry row of each lookup's ``code``.

    Adds ``status`` (``found``/``not_found``), ``entry``, ``short_link_ID`` and
    ``long_link`` (NULL unless found).
    """
    index = code_index(links, case_sensitive).withColumnRenamed("short_link_ID", "registered_code")
    code = lookup_key("code", case_sensitive)
    keyed = lookups.withColumns({"code_key": code, "_match": match_key(code)})
    index = index.withColumn("_match", match_key(F.col("code_key"))).drop("code_key")
    joined = keyed.join(index.hint("shuffle_hash"), "_match", "left").drop("_match")
    found = F.coalesce(F.col("n_rows") == 1, F.lit(False))
    return (
        joined.withColumn("status", F.when(found, F.lit("found")).otherwise(F.lit("not_found")))
        .withColumn("entry", F.when(found, F.col("entry")))
        .withColumn("short_link_ID", F.when(found, F.col("registered_code")))
        .withColumn("long_link", F.when(found, F.col("long_link")))
        .withColumn("op_time", F.when(found, F.col("op_time")))
        .drop("n_rows", "registered_code")
    )


def location(long_link, is_https) -> F.Column:
    """Redirect location: the request's scheme, then the link less its own scheme."""
    link = F.col(long_link) if isinstance(long_link, str) else long_link
    https = F.col(is_https) if isinstance(is_https, str) else is_https
    return F.concat(F.when(https, F.lit("https://")).otherwise(F.lit("http://")), redirect_target(link))


def build_redirects(links: DataFrame) -> DataFrame:
    """Plain and secure redirect location of every registry row."""
    target = redirect_target("long_link")
    return links.select(
        "entry",
        "short_link_ID",
        F.concat(F.lit("http://"), target).alias("location_http"),
        F.concat(F.lit("https://"), target).alias("location_https"),
    )


def resolve_requests(
    requests: DataFrame, links: DataFrame, code_length: int = 6, case_sensitive: bool = False
) -> DataFrame:
    """Route every request and resolve lookups.

    Returns all requests with ``route``, ``status`` (the lookup outcome, or the
    route), ``location`` and the resolved ``entry``/``short_link_ID``.  One
    left join serves all routes: requests that are not lookups join on a
    never-matching key spread by ``request_id``.
    """
    classified = classify_requests(requests, code_length)
    index = (
        code_index(links, case_sensitive)
        .withColumn("_match", match_key(F.col("code_key")))
        .drop("code_key")
        .withColumnRenamed("short_link_ID", "registered_code")
        .withColumnRenamed("entry", "registered_entry")
        .withColumnRenamed("long_link", "registered_link")
        .withColumnRenamed("op_time", "registered_time")
    )
    is_lookup = F.col("route") == "lookup"
    code = lookup_key("code", case_sensitive)
    keyed = classified.withColumns({"code_key": code, "_match": spread_key(code, is_lookup, F.col("request_id"))})
    joined = keyed.join(index.hint("shuffle_hash"), "_match", "left").drop("_match")
    found = is_lookup & F.coalesce(F.col("n_rows") == 1, F.lit(False))
    status = F.when(~is_lookup, F.col("route")).when(found, F.lit("found")).otherwise(F.lit("not_found"))
    return (
        joined.withColumn("status", status)
        .withColumn("code_key", F.when(is_lookup, F.col("code_key")))
        .withColumn("entry", F.when(found, F.col("registered_entry")))
        .withColumn("short_link_ID", F.when(found, F.col("registered_code")))
        .withColumn("long_link", F.when(found, F.col("registered_link")))
        .withColumn("op_time", F.when(found, F.col("registered_time")))
        .withColumn("location", F.when(found, location("registered_link", "is_https")))
        .drop("n_rows", "registered_code", "registered_entry", "registered_link", "registered_time")
    )


def as_of_index(links: DataFrame) -> DataFrame:
    """Per code key: the earliest row and the time a second row appears.

    A request at ``ts`` finds a code when exactly one row with that key has
    ``op_time <= ts``: the earliest row counts from ``op_time`` and stops
    counting alone at ``second_time`` (NULL when the key has one row).  Keys
    with several rows are rare; their second time comes from a second pass
    over only those keys, so no group is ever collected into a list.
    """
    keyed = links.withColumn("code_key", F.lower("short_link_ID"))
    first = F.min_by(F.struct("entry", "long_link", "op_time"), F.struct("op_time", "entry"))
    index = keyed.groupBy("code_key").agg(F.count(F.lit(1)).alias("n_rows"), first.alias("r")).select(
        "code_key", "n_rows", "r.entry", "r.long_link", "r.op_time"
    )
    shared = index.filter(F.col("n_rows") > 1).select("code_key", F.col("entry").alias("first_entry"))
    second = (
        keyed.join(shared, "code_key")
        .filter(F.col("entry") != F.col("first_entry"))
        .groupBy("code_key")
        .agg(F.min("op_time").alias("second_time"))
    )
    return index.join(second, "code_key", "left")


def resolve_as_of(requests: DataFrame, links: DataFrame, code_length: int = 6) -> DataFrame:
    """Resolve lookups against the registry as it stood at each request's ``ts``."""
    classified = classify_requests(requests, code_length).filter(F.col("route") == "lookup")
    index = as_of_index(links).withColumn("_match", match_key(F.col("code_key")))
    joined = classified.withColumn("_match", match_key(F.lower("code"))).join(index.hint("shuffle_hash"), "_match", "left")
    found = F.coalesce(
        (F.col("op_time") <= F.col("ts")) & (F.col("second_time").isNull() | (F.col("ts") < F.col("second_time"))),
        F.lit(False),
    )
    return joined.select(
        "request_id",
        F.when(found, F.lit("found")).otherwise(F.lit("not_found")).alias("status"),
        F.when(found, location("long_link", "is_https")).alias("location"),
    )

"""Write web pages as WARC archives and read them back."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.common import columns_named, read_table
from linkforge.llm.warc_source import SCHEMA, WarcSource
from linkforge.session import run_dir, written

# Smaller payloads are stored again each time.
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"


def _record_id(page_id: F.Column) -> F.Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def _page(record_id: str) -> F.Column:
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1)


def _header(*fields: tuple[str, F.Column]) -> F.Column:
    """Header lines; a field without a value is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)) for name, value in fields]
    return F.concat_ws("", *lines)


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) to archives below ``path``.

    Of rows with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, that with
    the largest ``page_id`` is a response, and the others are revisits that name it;
    of repeated rows one counts as the largest.  Null html is an empty payload.
    Pages without a ``page_id`` or url have no such header.  ``captured`` is the
    date of all records.
    """
    rows = columns_named(pages, ["page_id", "url", "html"]).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = rows.withColumns({"digest": F.sha1(F.encode("html", "UTF-8")), "size": F.octet_length("html")})
    copies = (
        rows.filter(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "row")).alias("stored"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "stored")
    )
    # A written table has an exchange of its own in the join, so a hot payload can be split.
    known = rows.join(written(copies, "repeated-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("row") != F.col("stored.row"), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("size"),
        F.lit(LINE * 2),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(captured)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("stored.page_id")))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    record = F.concat(F.lit(f"WARC/1.1{LINE}"), header, F.lit(LINE), block)
    # A record ends with two line ends, which is what the writer puts after each row.
    known.select(record.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def _files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size of each archive below ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(f.getPath().toString(), f.getLen()) for f in store.listStatus(folder)]
    return sorted(f for f in found if "/part-" in f[0])


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all archives below ``path``, or only some columns of them."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    wanted = ", ".join(f for f in SCHEMA.split(", ") if columns is None or f.split()[0] in columns)
    files = json.dumps(_files(spark, path))
    return spark.read.format("warc").schema(wanted).option("files", files).load()


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and describe each from what the archives hold.

    Digests and sizes of responses come from their payloads, those of revisits from
    their headers.
    """
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    responses = read_archives(spark, path).filter("record_type = 'response'")
    revisits = read_archives(spark, path, [f.split()[0] for f in SCHEMA.split(", ")][:-1]).filter("record_type = 'revisit'")
    return responses.select(
        _page("record_id").alias("page"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.lit(None).cast("string").alias("refers"),
    ).union(
        revisits.select(
            _page("record_id"), "payload_bytes", F.replace("payload_digest", F.lit("sha1:"), F.lit("")), "record_type", _page("refers_to")
        )
    ).select(
        F.expr("try_cast(page as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers as long)").alias("refers_to"),
    )

"""WARC archives: round trip, revisits and pushed filters."""

from __future__ import annotations

import hashlib
import io

from pyspark.sql import functions as F

from linkforge.llm.warc_source import arrow_uri, read_records
from linkforge.llm.web_archive import archived_pages, read_archives, write_archives


def expected(rows):
    best = {}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        best[payload] = max(best.get(payload, page_id), page_id)
    found = []
    for page_id, payload in payloads:
        again = len(payload) >= 1000 and best[payload] != page_id
        kind = ("revisit", best[payload]) if again else ("response", None)
        found.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    return sorted(found, key=str)


def test_odd_rows(spark, tmp_path):
    rows = [
        (1, "http://a.example/\r\nX: y", "é" * 500), (2, None, "é" * 500), (3, "u", None), (4, "u", ""), (5, "u", "short"),
        (6, "u", "short"), (7, "u", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n" + "x" * 3_000_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("row", F.lit("clash"))
    pages.drop("row").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted((tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()), key=str) == expected(rows)
    repeated = pages.union(pages).union(spark.createDataFrame([(None, None, None, "clash")], pages.schema))
    write_archives(repeated, f"{tmp_path}/archives")
    records = read_archives(spark, f"{tmp_path}/archives")
    assert records.count() == 15
    assert records.filter("record_type = 'revisit'").count() == 4
    assert {r.record_id for r in records.filter("target_uri = 'u' and payload_bytes = 5").collect()} == {"<urn:page:5>", "<urn:page:6>"}
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_paths_of_stores():
    for path, wanted in {
        "s3a://bucket/a b.gz": "s3://bucket/a b.gz",
        "wasbs://box@account.blob.core.windows.net/a": "abfss://box@account.dfs.core.windows.net/a",
        "hdfs://name:8020/a": "hdfs://name:8020/a",
        "file:/tmp/a": "/tmp/a",
    }.items():
        assert arrow_uri(path) == wanted


def test_unwanted_payloads_are_skipped():
    record = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    stream = io.BytesIO(record % b"request" + record % b"metadata")
    assert [r["record_type"] for r in read_records(stream, {"record_type": {"metadata"}}, True)] == ["metadata"]


def test_whole_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    assert sorted((tuple(r) for r in archived_pages(spark, tables).collect()), key=str) == expected(rows)

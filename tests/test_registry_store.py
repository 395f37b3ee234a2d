"""The registry store: schema checks, idempotent batches, replay view, compaction."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkforge import schemas
from linkforge.sources.registry import Registry
from linkforge.sources.tables import SchemaMismatch, read_links

T0 = dt.datetime(2024, 1, 1)


def _rows(spark, start, n, prefix):
    # Made-up registry rows for the test.
    return spark.createDataFrame(
        [(start + i, f"{prefix}.example.com/{i}", f"{prefix[:2]}{i:04d}", T0, "192.0.2.1") for i in range(n)],
        schemas.LINKS,
    )


@pytest.fixture()
def base_path(spark):
    path = tempfile.mkdtemp(prefix="registry-base-")
    _rows(spark, 1, 5, "base").write.mode("overwrite").parquet(f"{path}/links.parquet")
    return f"{path}/links.parquet"


def test_scan_fails_on_missing_or_retyped_column(spark):
    path = tempfile.mkdtemp(prefix="registry-bad-")
    spark.createDataFrame([(1, "a")], "entry long, long_link string").write.parquet(f"{path}/a")
    with pytest.raises(SchemaMismatch, match="missing column short_link_ID"):
        read_links(spark, f"{path}/a")
    spark.createDataFrame([("1", "a", "b", T0, "c")], "entry string, long_link string, short_link_ID string, "
                          "op_time timestamp_ntz, entry_source_ip string").write.parquet(f"{path}/b")
    with pytest.raises(SchemaMismatch, match="entry is string"):
        read_links(spark, f"{path}/b")


def test_append_is_idempotent_and_replay_sees_earlier_batches(spark, base_path):
    reg = Registry(spark, tempfile.mkdtemp(prefix="registry-"), base=[base_path])
    assert reg.append(_rows(spark, 10, 3, "one"), 0)
    assert not reg.append(_rows(spark, 10, 3, "one"), 0)
    assert reg.append(_rows(spark, 20, 2, "two"), 1)
    assert reg.read().count() == 10
    assert reg.read(before=1).count() == 8
    assert reg.read(before=0).count() == 5
    assert reg.committed_batches() == [0, 1]


def test_interrupted_batch_is_invisible_and_replaced(spark, base_path):
    reg = Registry(spark, tempfile.mkdtemp(prefix="registry-"), base=[base_path])
    # A batch folder without its commit marker, as an interrupted write leaves it.
    partial = reg.batch_path(0)
    _rows(spark, 10, 3, "half").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert reg.read().count() == 5
    assert reg.append(_rows(spark, 10, 2, "full"), 0)
    assert reg.read().count() == 7


def test_compaction_keeps_rows_and_later_batches(spark, base_path):
    reg = Registry(spark, tempfile.mkdtemp(prefix="registry-"), base=[base_path])
    for b in range(3):
        reg.append(_rows(spark, 100 + 10 * b, 4, f"b{b}"), b)
    before = sorted(reg.read().collect())
    reg.compact()
    assert sorted(reg.read().collect()) == before
    assert reg.read(before=1).count() == 9
    reg.append(_rows(spark, 200, 2, "late"), 3)
    assert reg.read().count() == len(before) + 2
    reg.compact()
    assert reg.read().count() == len(before) + 2
    assert reg.read().agg(F.countDistinct("entry")).first()[0] == len(before) + 2


def test_negative_batch_ids_are_refused(spark, base_path):
    reg = Registry(spark, tempfile.mkdtemp(prefix="registry-"), base=[base_path])
    with pytest.raises(ValueError):
        reg.append(_rows(spark, 10, 1, "x"), -1)


def test_import_rerun_adds_nothing_and_keeps_constraints(spark, sf_small):
    from linkforge.operators.constraints import check_constraints
    from linkforge.plans import tables
    from linkforge.plans.registry_jobs import import_dump

    root = tempfile.mkdtemp(prefix="import-")
    reg = Registry(spark, f"{root}/registry", base=[tables.table_path(sf_small, tables.LINKS)])
    dump = tables.dump(spark, sf_small)
    first = {tuple(r) for r in import_dump(reg, dump, 0, f"{root}/q0").collect()}
    imported = sum(1 for r in first if r[-1] == "imported")
    assert imported > 0
    size = reg.read().count()
    assert size == tables.links(spark, sf_small).count() + imported
    again = {tuple(r) for r in import_dump(reg, dump, 0, f"{root}/q0").collect()}
    assert again == first and reg.read().count() == size
    later = import_dump(reg, dump, 1, f"{root}/q1").collect()
    assert sum(1 for r in later if r["outcome"] == "imported") == 0
    assert sum(1 for r in later if r["outcome"] == "present") >= imported
    assert reg.read().count() == size
    assert check_constraints(reg.read()).count() == 0
    quarantined = spark.read.parquet(f"{root}/q0").count()
    assert quarantined == len(first) - imported


def test_ingest_writes_one_row_per_request_partitioned_by_day(spark, sf_small):
    from linkforge.plans import tables
    from linkforge.sources.logs import ingest_log

    raw = tables.raw_requests(spark, sf_small)
    out = tempfile.mkdtemp(prefix="ingest-") + "/requests"
    clean = ingest_log(raw, out)
    assert clean.columns == raw.columns
    assert clean.count() == raw.select("request_id").distinct().count()
    assert sorted(clean.collect()) == sorted(raw.distinct().collect())
    days = {name for name in os.listdir(out) if name.startswith("day=")}
    want = {f"day={r[0]}" for r in raw.select(F.to_date("ts")).distinct().collect()}
    assert days == want


def test_interrupted_compaction_is_ignored(spark, base_path):
    reg = Registry(spark, tempfile.mkdtemp(prefix="registry-"), base=[base_path])
    reg.append(_rows(spark, 10, 3, "one"), 0)
    before = sorted(reg.read().collect())
    # A snapshot folder left without its commit marker, as a stopped compaction leaves it.
    partial = f"{reg.snapshots_path}/000000-upto-0"
    _rows(spark, 500, 2, "bad").withColumn("batch_id", F.lit(0).cast("long")).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert reg.latest_snapshot() is None
    assert sorted(reg.read().collect()) == before
    reg.compact()
    assert reg.latest_snapshot()[0].endswith("000001-upto-0")
    assert sorted(reg.read().collect()) == before


def test_batch_with_a_lower_id_appended_after_compaction_is_read(spark, base_path):
    reg = Registry(spark, tempfile.mkdtemp(prefix="registry-"), base=[base_path])
    reg.append(_rows(spark, 10, 3, "one"), 5)
    reg.append(_rows(spark, 10, 3, "none").limit(0), 6)
    reg.compact()
    n = reg.read().count()
    assert reg.has_batch(5) and reg.has_batch(6) and not reg.has_batch(3)
    assert reg.append(_rows(spark, 50, 2, "late"), 3)
    assert reg.read().count() == n + 2
    assert reg.committed_batches(after=2) == [3, 5, 6]


def test_compacted_batches_count_without_their_folders(spark, base_path):
    root = tempfile.mkdtemp(prefix="registry-")
    reg = Registry(spark, root, base=[base_path])
    reg.append(_rows(spark, 10, 3, "one"), 5)
    rows = sorted(reg.read_batch(5).collect())
    reg.compact()
    os.rename(f"{root}/batches", f"{root}/put-away")
    assert reg.committed_batches() == [5] and not reg.append(_rows(spark, 90, 1, "again"), 5)
    assert sorted(reg.read_batch(5).collect()) == rows

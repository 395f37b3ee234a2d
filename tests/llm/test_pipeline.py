"""The corpus pipeline on a few made-up rows beside the language samples."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_small_table(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    leak = benchmark.orderBy("item_id").first()["text"]
    base = docs.orderBy(F.desc("n_chars")).first()
    added = [
        (-1, base.text + " ", "en", None, None), (-2, base.text + " extra.", "en", None, None), (-3, None, None, None, None),
        (-4, "123 456", "en", None, None), (-5, f"{base.text[:400]} {leak} {base.text[600:900]}", "en", None, None),
    ]
    tables = str(tmp_path)
    docs.union(spark.createDataFrame(added, docs.schema)).write.parquet(f"{tables}/documents.parquet")
    benchmark.write.parquet(f"{tables}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").distinct().collect()}
    assert not packed & {-1, -3, -4, -5}
    assert len(packed & {-2, base.doc_id, -1}) == 1
    assert len(packed) > 0.5 * docs.count()


def test_filtering_stages_keep_columns_and_take_empty_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    none = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, none, source)
        assert left.columns == none.columns and left.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, none, source).count() == 0

"""Every pipeline stage on odd and on empty documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("empty", [False, True])
def test_stages_accept_odd_documents(spark, odd_dir, empty):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("score", F.lit("mine")).withColumn("id", F.lit(None).cast("int"))
    blank = docs.limit(3).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.limit(0) if empty else docs.limit(200).union(docs.limit(5)).union(blank)
    for _, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd_dir)
        assert after.columns[:len(docs.columns)] == docs.columns
        assert (after.count() == 0) == empty
    assert after.count() == docs.count()


def test_one_of_each_group_stays(spark, small_dir):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "A b  c d"), (3, "x"), (3, "x"), (None, "x"), (4, None), (5, "")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, small_dir).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [1, 3, 4]


def test_rows_with_one_id_or_none_are_compared_by_their_texts(spark, small_dir):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "e f g h"), (1, "e f g h"), (None, "i j k l"), (None, "i j k l"), (None, "a b c d")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, small_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "i j k l"), (1, "a b c d"), (1, "e f g h")]

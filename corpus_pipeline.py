"""From raw documents to shuffled training shards, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the last
return the columns of ``docs``; the last adds ``shard`` and ``slot``. Stages accept
nulls in any column, empty texts, repeated rows and empty tables, and leave columns
that they do not know alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import is_held_out, packed, unpacked, word_count
from tickframe.llm.decontaminate import remove_contaminated
from tickframe.llm.jobs import GOOD_QUALITY, length_preference
from tickframe.llm.mixing import mix_sources
from tickframe.llm.quality import learn_quality, score_quality
from tickframe.llm.sharding import shuffle_into_shards
from tickframe.llm.simhash import near_duplicate_groups
from tickframe.session import materialize

SHARDS = 24


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out("doc_id"))
    whole = docs.select(packed(docs), F.col("text"))
    scored = score_quality(whole, learn_quality(docs, labels))
    return scored.filter(F.col("score") >= GOOD_QUALITY).select(*unpacked(docs.columns, {}))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near copies.

    Every row counts by itself: rows that share an id but not their text stay. Of rows
    with equal ids the first one written stays; those without an id come last.
    """
    # Row numbers are written, since they could differ when computed again.
    numbered = materialize(docs.select(packed(docs), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = near_duplicate_groups(numbered.select(order.alias("place"), F.col("doc.text").alias("text")), max_bits=2, shingle=3, key="place")
    first = materialize(groups.filter("place = component_id").select(F.col("place.row").alias("_kept")), "kept-documents")
    return numbered.join(first.hint("merge"), F.col("row") == F.col("_kept")).select(*unpacked(docs.columns, {}))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of all sources at their target weights; a document that it takes twice is there twice."""
    size = word_count("text")
    mixed = mix_sources(docs.select(packed(docs, "whole"), "doc_id", "source", size.alias("size")), F.col("size"),
                        preference=length_preference(F.col("size")))
    return (mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*unpacked(docs.columns, {}, "whole")))


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows in random order, in shards of equal row counts."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_near_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", shuffle_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs

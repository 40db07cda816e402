"""Exact deduplication by content-defined chunk recipes.

Each text is cut where its own content says so (at the first sentence end past
a minimum length), so equal texts have equal chunks and a passage that moved
still yields mostly the same chunks. A document is then a *recipe*: the ordered
list of its chunks' 64-bit hashes. Chunk texts are shuffled once, map-side
deduplicated, to prove that no two different chunks share a hash; where some
do, the chunks concerned take part in the comparison with their text. All
grouping works on the short recipes, never on the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize

MIN_CHUNK, MAX_CHUNK = 1024, 8192


def chunks_of(text: Column, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> Column:
    """The text's chunks in order; joined they give the text again. Empty text has none."""
    cut = rf"(?s).{{{shortest},{longest}}}?[.!?\n]\s|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def deduplicate_exact(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Find documents with identical texts and the one of each group that stays.

    Returns one row per input row: ``key``, ``keep_id`` (the largest key among
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the UTF-8 text.
    Null text equals empty text. Rows that repeat the kept key with the same text
    are all marked kept. A null key never wins over another key. Other columns
    are ignored; an empty table gives an empty result.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    chunked = docs.select(F.col(f"`{key}`").alias("id"), whole.alias("body"), chunks_of(whole).alias("chunks"))
    recipes = materialize(chunked.select(
        "id", F.sha2("body", 256).alias("digest"), F.transform("chunks", lambda chunk: chunk_hash(chunk)).alias("recipe")), "chunk-recipes")

    recipes = _with_proof(chunked, recipes, chunk_hash)
    groups = materialize(
        recipes.groupBy("recipe", "proof").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1"), "equal-texts")
    joined = recipes.join(groups, ["recipe", "proof"], "left")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(key), keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def _with_proof(chunked: DataFrame, recipes: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Add ``proof``: the texts of those chunks whose hash stands for several texts, usually none."""
    pieces = chunked.select("id", "body", F.posexplode("chunks").alias("at", "chunk")).withColumn("hash", chunk_hash(F.col("chunk")))
    distinct = pieces.groupBy("hash", "chunk").agg(F.count(F.lit(1)).alias("uses"))
    clashes = materialize(distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("hash"),
                          "chunk-clashes")
    nothing = F.array().cast("array<string>")
    if clashes.isEmpty():
        return recipes.withColumn("proof", nothing)
    doubtful = pieces.join(clashes, "hash", "left_semi").withColumn("digest", F.sha2("body", 256))
    # Rows that repeat a key and a text repeat their chunks too; the set keeps each once.
    proofs = (doubtful.groupBy("id", "digest").agg(F.sort_array(F.collect_set(F.struct("at", "chunk"))).alias("found"))
              .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("found.chunk").alias("proof")))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return recipes.join(proofs, same, "left").select("id", "digest", "recipe", F.coalesce("proof", nothing).alias("proof"))

"""Corpus jobs over the tables of one folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (decontaminate, exact_dedup, language, link_trust, mixing, passages, quality, sharding, simhash,
                           vector_codes, warc)
from tickframe.llm.common import is_held_out, word_count
from tickframe.session import materialize


#: Documents that score at least this much are kept.
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def length_preference(size) -> F.Column:
    """Odds multiplier that favours longer documents: 1 at about 250 words, 1.5 at 4,000."""
    return F.log2(F.coalesce(size, F.lit(0)) + 2) / 8


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at fixed weights takes from each document."""
    sizes = materialize(_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size")), "word-counts")
    mixed = mixing.mix_sources(sizes, F.col("size"), preference=length_preference(F.col("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, among those with the same text."""
    return exact_dedup.deduplicate_exact(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by SimHash over three-word shingles."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), max_bits=2, shingle=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and which."""
    return decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model that saw none of the held-out documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.learn_quality(docs, labels.filter(~is_held_out("doc_id")))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles that saw none of the held-out documents."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.filter(~is_held_out("doc_id")))
    named = language.identify_language(docs.select("doc_id", "text"), profiles)
    return named.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from web archives that this job writes.

    The digest of a stored payload is the one computed while reading it.
    """
    pages = _table(spark, data_dir, "pages")
    manifest = warc.write_archives(warc.chunk_rows(warc.plan_records(pages)), warc.archive_folder(pages))
    last = warc.read_archives(manifest).filter(F.col("chunk") == F.col("chunks") - 1)
    stored = F.col("record_type") == "response"
    return last.select(F.col("record_id").alias("page_id"), "payload_bytes",
                       F.when(stored, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def vector_codes_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with what the code loses, also in total per label."""
    vectors = _table(spark, data_dir, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    coded = materialize(vector_codes.encode_vectors(vectors.select("vec_id", "embedding", "label"), books).drop("embedding"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL and by the hosts that its host links to."""
    judged = link_trust.judge_pages(_table(spark, data_dir, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")

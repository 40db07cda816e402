"""Jobs over the analyst commentary documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import commentary as com
from ..session import materialize
from ..sources import tables
from .outcome_jobs import stock_outcome_labels


def commentary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.commentary_lines(tables.commentary_docs(spark, data_dir))


def tag_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.tag_lines(commentary_lines(spark, data_dir))


def keyword_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.keyword_summary(tables.commentary_docs(spark, data_dir))


def commentary_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the commentary's ratings came true: the rated stocks' later return against the benchmark.

    Each piece of advice is stored with its outcome.
    """
    outcomes = stock_outcome_labels(spark, data_dir).select("symbol", F.col("trade_date").alias("run_date"), "fwd_ret", "benchmark_ret")
    advice = com.stock_advice(tables.commentary_docs(spark, data_dir)).join(outcomes, ["symbol", "run_date"], "left")
    return com.advice_record(materialize(advice, "stock-advice"))

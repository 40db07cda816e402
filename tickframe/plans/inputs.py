"""Inputs shared by the jobs: clean daily bars and the benchmark series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import Series
from ..operators.benchmark import INDEXES, attach_asof, index_panel
from ..operators.indicators import prepare
from ..sources import tables
from ..sources.daily_bars import clean_bars

KEY = ["symbol", "trade_date"]


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per (symbol, trade_date) from the raw feed."""
    return clean_bars(tables.bar_feed(spark, data_dir))


def prepared_bars(spark: SparkSession, data_dir: str, bars: DataFrame | None = None) -> DataFrame:
    """Daily bars, by default those of the feed, with forward-filled prices and the daily return."""
    bars = (daily_bars(spark, data_dir) if bars is None else bars).select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    return prepare(bars)


def benchmark_panel(spark: SparkSession, data_dir: str, index_code: str = tables.BENCHMARK_INDEX) -> DataFrame:
    """The benchmark's rows with filled prices and its strict 10-row mean close."""
    idx = index_panel(tables.index_bars(spark, data_dir, index_code))
    return idx.withColumn("index_mean_10", INDEXES.strict_mean("fclose", 10))


def with_benchmark(bars: DataFrame, bench: DataFrame) -> DataFrame:
    """Attach the benchmark's filled close and 10-row mean as of each bar's date."""
    values = bench.select("trade_date", F.col("fclose").alias("index_close"), "index_mean_10")
    return attach_asof(bars, values, ["index_close", "index_mean_10"])


def output(df: DataFrame, columns: list[str], key: list[str] = KEY) -> DataFrame:
    return df.select(*key, *columns)


def series(key: str = "symbol") -> Series:
    return Series(key, "trade_date")

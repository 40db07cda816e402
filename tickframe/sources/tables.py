"""Readers for the raw tables, one Parquet dataset per table under a data folder.

Every reader selects only the columns its callers use, so the scan reads a
pruned schema, and filters written after it reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_symbol, parse_number

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
BAR_VALUE_COLUMNS = PRICE_COLUMNS + ["amount"]

# Index codes the stock programs accept as a universe, and the benchmark they use.
UNIVERSE_INDEXES = ("000300", "000905")
BENCHMARK_INDEX = "000300"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed").select(
        "symbol", "trade_date", *BAR_VALUE_COLUMNS, "source", "received_at")


def index_bars(spark: SparkSession, data_dir: str, index_code: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "index_bars").select(
        "index_code", "trade_date", *PRICE_COLUMNS)
    if index_code is not None:
        df = df.where(F.col("index_code") == index_code)
    return df


def index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_members").select(
        "index_code", "symbol", "name", "weight", "in_date", "out_date")


def quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_payloads").select(
        "payload_id", "run_id", "symbol", "requested_at", "http_status", "body")


def kline_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_payloads").select(
        "payload_id", "run_id", "secid", "requested_at", "body")


def signal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_log").select(
        "signal_id", "model_version", "run_date", "symbol", "signal_date", "score", "emitted_at")


def commentary_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commentary_docs").select(
        "doc_id", "index_code", "run_date", "written_at", "text")


def scan_bars(spark: SparkSession, data_dir: str, symbols: list[str] | None = None, start=None,
              end=None) -> DataFrame:
    """Feed rows of some symbols within an inclusive date range, with symbols normalized.

    The date filters reach the Parquet reader, so row groups outside the range are skipped.
    """
    df = bar_feed(spark, data_dir).withColumn("symbol", normalize_symbol("symbol"))
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        df = df.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("trade_date") <= F.lit(end).cast("date"))
    return df


# Headings that quote services give the columns of a bar table.
BAR_HEADINGS = {
    "trade_date": ("日期", "date", "trade_date"),
    "open": ("开盘", "open"),
    "high": ("最高", "high"),
    "low": ("最低", "low"),
    "close": ("收盘", "close"),
    "volume": ("成交量", "volume"),
}


def normalize_bars(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """A vendor's bar table with typed columns under the library's names, after the columns to ``keep`` as they are.

    A missing column raises and is named. Text that is not a number, and NaN, become
    NULL; infinities stay. Rows whose date does not parse are dropped, further columns too.
    """
    found = {name: next((h for h in headings if h in df.columns), None) for name, headings in BAR_HEADINGS.items()}
    missing = [" or ".join(BAR_HEADINGS[name]) for name, heading in found.items() if heading is None]
    missing += [name for name in keep if name not in df.columns]
    if missing:
        raise ValueError(f"bar table lacks columns: {', '.join(missing)}")
    text = {name: F.col(f"`{heading}`").cast("string") for name, heading in found.items()}
    date = F.coalesce(text["trade_date"].try_cast("date"), F.try_to_date(text["trade_date"], "yyyy/MM/dd"))
    return df.select(*keep, date.alias("trade_date"),
                     *[parse_number(text[c], infinite=True).alias(c) for c in PRICE_COLUMNS]).where("trade_date is not null")

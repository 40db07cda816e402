"""Jobs over the raw feeds: the daily bars table, payload ingest, quality and membership.

Every job is a function of ``(spark, data_dir, ...)`` returning a DataFrame.
Jobs that maintain a stored table also take the table's folder and write to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_symbol
from ..operators import universe as uni
from ..operators.quality import compare_feeds, quality_report
from ..session import run_dir
from ..sources import payloads as pay
from ..sources import tables
from ..sources.daily_bars import (DAILY_BAR_COLUMNS, STATE_SCHEMA, bar_symbols, bars_from_state, clean_bars, merge_states,
                                  normalized_deliveries, reduce_deliveries, value_history)
from ..sources.versioned import FILE_PATH, VersionedTable, source_files


# ---- daily bars ---------------------------------------------------------------
def upsert_daily_bars(feed: DataFrame, table: VersionedTable, arrived: list[str] | None = None) -> bool:
    """Merge the files of ``feed`` that the table lacks into it; False if there are none.

    ``arrived`` limits the merge to files with these paths. Only the years with new
    deliveries are rewritten. A file that was replaced since it was merged makes the
    table start again from the whole feed, because its old deliveries cannot be taken
    out; that is refused if other merged files have left the feed.
    """
    merged = table.merged_files()
    files = source_files(table.spark, feed.inputFiles() if arrived is None else arrived)
    restart = any(path in merged and merged[path] != seen for path, seen in files.items())
    if restart:
        files = source_files(table.spark, feed.inputFiles())
        if gone := merged.keys() - files.keys():
            raise ValueError(f"a merged file was replaced, but {len(gone)} others are no longer in the feed, such as {min(gone)}")
        rows = feed
    else:
        files = {path: seen for path, seen in files.items() if path not in merged}
        rows = feed.where(F.col(FILE_PATH).isin(list(files)))
    if not files:
        return False
    year = F.year("trade_date")
    changed = {str(r[0]) for r in rows.where("trade_date is not null").select(year).distinct().collect()}
    state = reduce_deliveries(normalized_deliveries(rows))
    stored = None if restart else table.read(changed)
    table.commit(state if stored is None else merge_states(stored, state), year, changed, files, restart)
    return True


def read_daily_bars(table: VersionedTable) -> DataFrame:
    """The bars of a stored table; none if it is empty or new."""
    state = table.read()
    if state is None:
        state = table.spark.createDataFrame([], STATE_SCHEMA)
    return bars_from_state(state).select(*DAILY_BAR_COLUMNS)


def clean_daily_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One authoritative bar per (symbol, trade_date), kept as an upserted table.

    Each file of the feed is merged once, so later runs on the same ``table_dir`` add
    only new deliveries. It defaults to a fresh folder under the session's shared folder.
    """
    table = VersionedTable(spark, table_dir or run_dir(spark, "daily_bars"))
    upsert_daily_bars(tables.bar_feed(spark, data_dir), table)
    return read_daily_bars(table)


def daily_bars_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily bars computed straight from the feed, without storing them."""
    return clean_bars(tables.bar_feed(spark, data_dir)).select(*DAILY_BAR_COLUMNS)


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's history of values with the time each was valid, to repeat a past run on the bars known then."""
    return value_history(tables.bar_feed(spark, data_dir))


def symbol_bars(spark: SparkSession, data_dir: str, symbols: list[str] | None = None, start=None, end=None) -> DataFrame:
    """Daily bars of chosen symbols from ``start`` to ``end``, both included.

    Symbols may carry white space or an exchange prefix. By default these are all that
    were members of any index within the range, and the range is the one models are
    trained on: 2,000 to 20 calendar days before the benchmark's latest close.
    """
    latest = F.lit(latest_trading_date(spark, data_dir).where(F.col("index_code") == tables.BENCHMARK_INDEX)
                   .agg(F.max("latest_date")).first()[0]).cast("date")
    start = F.date_sub(latest, 2000) if start is None else F.lit(start).cast("date")
    end = F.date_sub(latest, 20) if end is None else F.lit(end).cast("date")
    feed, symbol = tables.bar_feed(spark, data_dir), normalize_symbol("symbol")
    if symbols is None:
        days = _trading_days(spark, data_dir).where(F.col("trade_date").between(start, end))
        members = uni.membership_days(tables.index_members(spark, data_dir), days).select(F.col("symbol").alias("member")).distinct()
        feed = feed.join(members, symbol == F.col("member"), "left_semi")
    else:
        feed = feed.where(symbol.isin(*[normalize_symbol(F.lit(s)) for s in symbols]) if symbols else F.lit(False))
    # Dates are filtered last: whether a symbol has primary bars is decided on its whole history.
    return clean_bars(feed).where(F.col("trade_date").between(start, end)).select("symbol", "trade_date", *tables.PRICE_COLUMNS)


def feed_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' days and the ratio of their closes, per symbol and year."""
    feed = tables.bar_feed(spark, data_dir).where(F.col("source").isin("primary", "fallback"))
    return compare_feeds(reduce_deliveries(normalized_deliveries(feed)))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = tables.bar_feed(spark, data_dir)
    return quality_report(feed, tables.BAR_VALUE_COLUMNS)


# ---- payloads -----------------------------------------------------------------
def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars parsed from the primary feed's responses."""
    return pay.parse_quote_payloads(tables.quote_payloads(spark, data_dir)).select(*pay.BAR_ROW_COLUMNS)


def kline_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars parsed from the fallback feed's responses."""
    return pay.parse_kline_payloads(tables.kline_payloads(spark, data_dir)).select(*pay.BAR_ROW_COLUMNS)


def ingest_quote_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the primary feed's bars (``bars``) and the payloads without any (``quarantine``); return the bars."""
    return _ingest(quote_bars(spark, data_dir), tables.quote_payloads(spark, data_dir), pay.quote_quarantine,
                   out_dir or run_dir(spark, "quote_ingest"))


def ingest_kline_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fallback feed's bars (``bars``) and the payloads without any (``quarantine``); return the bars."""
    return _ingest(kline_bars(spark, data_dir), tables.kline_payloads(spark, data_dir), pay.kline_quarantine,
                   out_dir or run_dir(spark, "kline_ingest"))


def _ingest(bars: DataFrame, payloads: DataFrame, quarantine, out_dir: str) -> DataFrame:
    bars.write.parquet(f"{out_dir}/bars")
    stored = bars.sparkSession.read.parquet(f"{out_dir}/bars")
    quarantine(payloads, stored).write.parquet(f"{out_dir}/quarantine")
    return stored


def merge_fetch_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the chosen bars (``bars``) and each run's choice of feed per symbol (``choices``); return the bars."""
    out_dir = out_dir or run_dir(spark, "merged_fetches")
    pay.merge_sources(quote_bars(spark, data_dir), kline_bars(spark, data_dir)).drop("requested_at").write.parquet(f"{out_dir}/bars")
    merged = spark.read.parquet(f"{out_dir}/bars")
    pay.chosen_sources(merged).write.parquet(f"{out_dir}/choices")
    return merged


def load_responses(spark: SparkSession, data_dir: str, table: VersionedTable, out_dir: str | None = None) -> None:
    """Merge the bar feed and both feeds' raw responses into the daily-bars table.

    Responses without bars go to ``quarantine`` of ``quotes`` and ``klines`` under ``out_dir``. Loading
    the same responses again changes no bar, only its count of deliveries.
    """
    out_dir = out_dir or run_dir(spark, "responses")
    merged = pay.merge_sources(ingest_quote_payloads(spark, data_dir, f"{out_dir}/quotes"), ingest_kline_payloads(spark, data_dir, f"{out_dir}/klines"))
    merged.select("symbol", "trade_date", *tables.PRICE_COLUMNS, F.lit(None).cast("double").alias("amount"), "source",
                  F.col("requested_at").alias("received_at")).write.parquet(f"{out_dir}/deliveries")
    upsert_daily_bars(tables.bar_feed(spark, data_dir), table)
    upsert_daily_bars(spark.read.parquet(f"{out_dir}/deliveries"), table)


def quote_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feed answered for every symbol of every fetch run, and which one is used."""
    return pay.feed_coverage(tables.quote_payloads(spark, data_dir), tables.kline_payloads(spark, data_dir))


# ---- symbols and membership ---------------------------------------------------
def traded_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_symbols(tables.bar_feed(spark, data_dir))


def qualify_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return uni.qualify_symbols(traded_symbols(spark, data_dir))


def member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return uni.member_names(tables.index_members(spark, data_dir))


def attach_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return uni.attach_names(traded_symbols(spark, data_dir), member_names(spark, data_dir))


def index_universe(spark: SparkSession, data_dir: str, index_code: str = tables.BENCHMARK_INDEX,
                   as_of: str | None = None) -> DataFrame:
    """Members of ``index_code`` on ``as_of`` (default: the index's latest trading day), at most 500."""
    if index_code not in tables.UNIVERSE_INDEXES:
        raise ValueError(f"unsupported index {index_code!r}; expected one of {tables.UNIVERSE_INDEXES}")
    if as_of is None:
        as_of = tables.index_bars(spark, data_dir, index_code).agg(F.max("trade_date")).first()[0]
        if as_of is None:
            raise ValueError(f"index {index_code} has no bars to date the universe")
    members = tables.index_members(spark, data_dir)
    return uni.index_universe(members, index_code, F.lit(as_of).cast("date"))


def latest_trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return uni.latest_trading_dates(tables.index_bars(spark, data_dir))


def min_history_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return uni.history_lengths(daily_bars_view(spark, data_dir))


def universe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index's members on each trading day, by their entry and exit dates."""
    return uni.membership_days(tables.index_members(spark, data_dir), _trading_days(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of trading days after each bar for which its symbol has no bar."""
    return uni.missing_spans(daily_bars_view(spark, data_dir).select("symbol", "trade_date"), _trading_days(spark, data_dir))


def _trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.index_bars(spark, data_dir).select("trade_date").distinct()

"""Symbols, exchange codes, index membership and display names.

Membership and name tables grow with the number of symbols, not with the
bars, so their per-symbol choices are small windows. Joins to bar-sized data
are left to Spark's size-checked broadcast decision (and AQE), never forced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, trim_unicode
from ..sources.daily_bars import by_symbol
from ..sources.tables import UNIVERSE_INDEXES

UNIVERSE_CAP = 500
UNKNOWN_NAME = "unknown"
#: Bars that a symbol needs before it is scored.
MIN_BARS = 30


def qualify_symbols(symbols: DataFrame) -> DataFrame:
    """Request codes: Shanghai codes start with 6 ('sh' and '1.'), all others are Shenzhen ('sz' and '0.')."""
    shanghai = F.col("symbol").startswith("6")
    return symbols.select(
        "symbol",
        F.concat(F.when(shanghai, F.lit("sh")).otherwise(F.lit("sz")), "symbol").alias("quote_code"),
        F.concat(F.when(shanghai, F.lit("1.")).otherwise(F.lit("0.")), "symbol").alias("secid"),
    )


def member_names(members: DataFrame) -> DataFrame:
    """``(symbol, name)``: per trimmed symbol, the trimmed name of the latest row that has one,
    ties to the smallest name."""
    named = members.select(
        trim_unicode("symbol").alias("symbol"), "in_date",
        blank_to_null(trim_unicode("name")).alias("name")).where(F.col("name").isNotNull())
    # The latest in_date wins, then the smallest name: a min over (-days, name).
    best = F.min(F.struct((-F.unix_date("in_date")).alias("k"), F.col("name").alias("name")))
    return named.groupBy("symbol").agg(best["name"].alias("name"))


def attach_names(symbols: DataFrame, names: DataFrame) -> DataFrame:
    """Every symbol with its name, 'unknown' where none is known."""
    return symbols.join(names, "symbol", "left").select(
        "symbol", F.coalesce("name", F.lit(UNKNOWN_NAME)).alias("name"))


def index_universe(members: DataFrame, index_code: str, as_of, cap: int = UNIVERSE_CAP) -> DataFrame:
    """Members of a supported index on ``as_of`` (a date Column), the ``cap`` smallest symbols."""
    if index_code not in UNIVERSE_INDEXES:
        raise ValueError(f"unsupported index {index_code!r}; expected one of {UNIVERSE_INDEXES}")
    active = members.where(
        (F.col("index_code") == index_code) & (F.col("in_date") <= as_of)
        & (F.col("out_date").isNull() | (F.col("out_date") > as_of)))
    active = active.select(trim_unicode("symbol").alias("symbol"), "in_date",
                           blank_to_null(trim_unicode("name")).alias("name")).distinct()
    best = F.min(F.when(F.col("name").isNotNull(),
                        F.struct((-F.unix_date("in_date")).alias("k"), F.col("name").alias("name"))))
    per_symbol = active.groupBy("symbol").agg(best["name"].alias("name"))
    return per_symbol.orderBy("symbol").limit(cap).select(
        F.lit(index_code).alias("index_code"), "symbol", "name")


def latest_trading_dates(index_bars: DataFrame) -> DataFrame:
    """Per index: the latest date with a close, and how many rows have one."""
    has_close = F.col("close").isNotNull() & ~F.isnan("close")
    return index_bars.groupBy("index_code").agg(
        F.max(F.when(has_close, F.col("trade_date"))).alias("latest_date"),
        F.count_if(has_close).cast("bigint").alias("n_days"))


def history_lengths(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Per symbol: bar count, last date, and whether it has enough history to be scored."""
    out = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bars"), F.max("trade_date").alias("last_date"))
    return out.withColumn("eligible", (F.col("n_bars") >= min_bars).cast("int"))


def latest_rows(df: DataFrame, n: int, key: str = "symbol", order: str = "trade_date",
                pos_col: str = "recent_pos") -> DataFrame:
    """The last ``n`` rows of each key; ``recent_pos`` 1 is the newest."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= n)


def membership_days(members: DataFrame, days: DataFrame) -> DataFrame:
    """``(index_code, trade_date, symbol)`` for every trading day of every stay; the exit date is no longer part of it.

    Each stay begins after the symbol's earlier ones end, so no day comes twice and none has to be kept to compare.
    """
    last = days.agg(F.max("trade_date")).first()[0]
    until = F.least(F.date_sub("out_date", 1), F.lit(last).cast("date"))  # LEAST ignores a null exit date
    stays = members.select("index_code", trim_unicode("symbol").alias("symbol"), "in_date", until.alias("until")).where("in_date <= until")
    # The few stays become many days, so their partitions are counted for those.
    stays = by_symbol(stays, "index_code", "symbol")
    earlier = Window.partitionBy("index_code", "symbol").orderBy("in_date", "until").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("in_date", F.date_add(F.max("until").over(earlier), 1))  # GREATEST ignores the null of a first stay
    stays = stays.withColumn("begin", begin).where("begin <= until")
    dates = stays.select("index_code", "symbol", F.explode(F.sequence("begin", "until")).alias("trade_date"))
    return dates.join(F.broadcast(days), "trade_date", "left_semi").select("index_code", "trade_date", "symbol")  # a calendar


def missing_spans(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Per symbol and bar, the trading days before the symbol's next bar (or the calendar's end), if there are any.

    Trading days are numbered once, for every calendar day up to the last; bars then look up numbers, not days.
    """
    first, last = days.agg(F.min("trade_date"), F.max("trade_date")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    calendar = days.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    # One row per calendar day: bounded by the calendar, not by the bars.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = calendar.join(days, F.col("day") == F.col("trade_date"), "left").select(
        "day", F.count("trade_date").over(upto).alias("n"), F.col("trade_date").isNotNull().cast("int").alias("open"))
    dated = F.broadcast(calendar.where("open = 1").select(F.col("day").alias("first_missing"), F.col("n").alias("_first")))
    until = F.broadcast(dated.toDF("last_missing", "_last"))
    total = days.count()
    number = lambda date, found: F.when(F.col(date) < F.lit(first), 0).otherwise(F.coalesce(found, F.lit(total)))
    after = F.broadcast(calendar.select(F.col("day").alias("last_bar"), F.col("n").alias("_n")))
    before = F.broadcast(calendar.select(F.col("day").alias("next_bar"), (F.col("n") - F.col("open")).alias("_m")))
    pairs = bars.select("symbol", F.col("trade_date").alias("last_bar"),
                        F.lead("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date")).alias("next_bar"))
    spans = (pairs.join(after, "last_bar", "left").join(before, "next_bar", "left")
             .withColumn("_first", number("last_bar", F.col("_n")) + 1).withColumn("_last", number("next_bar", F.col("_m"))))
    return (spans.where("_last >= _first").join(dated, "_first").join(until, "_last")
            .select("symbol", "last_bar", "first_missing", "last_missing", (F.col("_last") - F.col("_first") + 1).cast("bigint").alias("n_missing"), "next_bar"))

"""Yearly risk figures per security, and the returns that follow a pick."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .evaluation import TRADE_COST, TRADING_DAYS
from .indicators import SYMBOLS

#: A deviation below this counts as none.
FLAT = 1e-9


def _per(value: Column, spread: Column) -> Column:
    return F.when(spread >= FLAT, F.try_divide(value, spread))


def is_price(name: str) -> Column:
    """Finite and above 0; false for missing values."""
    return F.coalesce((F.col(name) > 0) & (F.col(name) < float("inf")), F.lit(False))


def yearly_risk(bars: DataFrame) -> DataFrame:
    """Return, volatility, tail and benchmark figures of each symbol and calendar year.

    ``bars`` has ``symbol, trade_date, close`` and ``index_close``, the benchmark's as of that
    day. Bars without a valid close are left out; a return belongs to the year of its own date.
    """
    priced = bars.where(is_price("close")).withColumn("year", F.year("trade_date").cast("int"))
    index = F.when(is_price("index_close"), F.col("index_close"))
    so_far = Window.partitionBy("symbol", "year").orderBy("trade_date")
    moves = priced.select("symbol", "year", (F.col("close") / SYMBOLS.lag("close") - 1).alias("r"), (index / SYMBOLS.lag(index) - 1).alias("b"),
                          (F.col("close") / F.max("close").over(so_far) - 1).alias("fall"))
    both = F.col("r").isNotNull() & F.col("b").isNotNull()
    r, b = F.when(both, F.col("r")), F.when(both, F.col("b"))
    year = moves.groupBy("symbol", "year").agg(
        F.count("r").alias("n_returns"), (F.avg("r") * TRADING_DAYS).alias("annual_return"),
        (F.stddev_samp("r") * TRADING_DAYS ** 0.5).alias("annual_volatility"),
        F.sqrt(F.avg(F.pow(F.least("r", F.when(F.col("r").isNotNull(), 0.0)), F.lit(2.0))) * TRADING_DAYS).alias("_downside"),
        F.percentile("r", 0.05).alias("var_95"), F.min("fall").alias("max_drawdown"),  # one year's bars
        F.covar_samp(r, b).alias("_cov"), F.stddev_samp(r).alias("_sr"), F.stddev_samp(b).alias("_sb")).where("n_returns > 0")
    cov, sr, sb = F.col("_cov"), F.col("_sr"), F.col("_sb")
    return year.select(
        "symbol", "year", "n_returns", "annual_return", "annual_volatility",
        _per(F.col("annual_return"), F.col("annual_volatility")).alias("sharpe"), _per(F.col("annual_return"), F.col("_downside")).alias("sortino"),
        "var_95", "max_drawdown", _per(_per(cov, sb), sb).alias("beta"), _per(_per(cov, sb), sr).alias("correlation"))


def return_path(picks: DataFrame, bars: DataFrame, by: str, horizons: int = 60) -> DataFrame:
    """Mean return, mean excess and win rate of all picks of each ``by``, 1 to ``horizons`` bars after their entry.

    ``picks`` has ``by, symbol`` and ``trade_date``, the day of entry; ``bars`` are as for
    :func:`yearly_risk`. A pick counts at a horizon if both days have valid closes. Every
    ``by`` has a row per horizon.
    """
    numbered = bars.select("symbol", "trade_date", F.row_number().over(SYMBOLS.w).alias("n"),
                           F.when(is_price("close") & is_price("index_close"), F.struct("close", "index_close")).alias("at"))
    entries = picks.join(numbered, ["symbol", "trade_date"]).where("at is not null").select(
        by, "symbol", F.col("at").alias("entry"), "n", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
    exits = numbered.where("at is not null").select("symbol", F.col("n").alias("_n"), F.col("at").alias("exit"))
    followed = entries.withColumn("_n", F.col("n") + F.col("horizon")).join(exits, ["symbol", "_n"])
    gain = lambda name: F.col(f"exit.{name}") / F.col(f"entry.{name}") - 1
    results = followed.select(by, "horizon", gain("close").alias("ret"), (gain("close") - TRADE_COST - gain("index_close")).alias("excess"))
    found = results.groupBy(by, "horizon").agg(
        F.count(F.lit(1)).alias("n_picks"), F.avg("ret").alias("mean_return"), F.avg("excess").alias("mean_excess"),
        F.avg((F.col("excess") > 0).cast("double")).alias("win_rate"))
    every = picks.select(by).distinct().withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
    return every.join(found, [by, "horizon"], "left").withColumn("n_picks", F.coalesce("n_picks", F.lit(0)).cast("bigint"))

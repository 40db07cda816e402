"""Forward outcomes and labels.

Forward windows look at the rows after the current one of the same series,
so the outcome of the last ``h`` rows is unknown and those rows drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import div, pct
from ..functions.windows import Series
from .benchmark import INDEXES
from .indicators import SYMBOLS

HORIZON = 14
# Outcome thresholds of the stock label: a gain above 10% without a 10% drawdown is a win;
# a loss of 5% or more is a failure.
UP_RETURN = 0.10
DRAWDOWN_LIMIT = -0.10
DOWN_RETURN = -0.05


def add_forward_outcomes(df: DataFrame, s: Series = SYMBOLS, h: int = HORIZON) -> DataFrame:
    """Max and min of the raw close over the next h rows, and the close h rows later, as returns."""
    ahead = s.between(1, h)
    full = F.count("close").over(ahead) == h
    df = df.withColumns({
        "_fmax": F.when(full, F.max("close").over(ahead)),
        "_fmin": F.when(full, F.min("close").over(ahead)),
        "_fend": s.lead("close", h),
    })
    return df.withColumns({
        "fwd_max_ret": pct("_fmax", "close"),
        "drawdown": pct("_fmin", "close"),
        "fwd_ret": pct("_fend", "close"),
        "range_ratio": div(F.col("_fmax") - F.col("_fmin"), "close"),
    }).drop("_fmax", "_fmin", "_fend")


def add_reward_risk(df: DataFrame) -> DataFrame:
    return df.withColumn("reward_risk", F.abs("fwd_ret") / (F.abs("drawdown") + 0.001))


def threshold_label(fwd_ret="fwd_ret", drawdown="drawdown"):
    r, d = F.col(fwd_ret), F.col(drawdown)
    return (F.when((r > UP_RETURN) & (d > DRAWDOWN_LIMIT), 1)
             .when(r <= DOWN_RETURN, 0)).cast("int")


def benchmark_forward_returns(index_rows: DataFrame, h: int = HORIZON) -> DataFrame:
    """``(trade_date, benchmark_ret)`` of one index: close h index rows later over close, minus 1."""
    s = INDEXES
    out = index_rows.select("index_code", "trade_date", "close").withColumn(
        "benchmark_ret", pct(s.lead("close", h), "close"))
    return out.where(F.col("benchmark_ret").isNotNull()).select("trade_date", "benchmark_ret")


def add_direction_label(df: DataFrame, s: Series = INDEXES, h: int = 5) -> DataFrame:
    """Forward h-row return of the filled close and its up/down label; the last h rows drop."""
    df = df.withColumns({"fwd_ret_5": pct(s.lead("fclose", h), "fclose"), "_ahead": s.lead(s.order, h)})
    df = df.withColumn("label", F.coalesce((F.col("fwd_ret_5") > 0).cast("int"), F.lit(0)))
    return df.where(F.col("_ahead").isNotNull()).drop("_ahead")

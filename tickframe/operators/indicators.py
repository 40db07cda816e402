"""Technical, volume and signal indicators over daily bars.

Each ``add_*`` function takes a bar panel and returns it with new columns; they
chain with ``DataFrame.transform``. Panels carry raw ``open high low close
volume`` and, after :func:`prepare`, the forward-filled ``fclose fhigh flow
fvolume`` and the daily return ``ret`` of the filled close. Formulas use the
raw or the filled columns exactly as each indicator defines them.

All windows are partitioned by the series key, so a whole chain of indicators
shares one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.layers import takes
from ..functions.nulls import EPS, clip, div, fill, flag, nan_to_null, pct, truth
from ..functions.windows import Series

SYMBOLS = Series("symbol", "trade_date")
FILLED = {"close": "fclose", "high": "fhigh", "low": "flow", "volume": "fvolume"}


def prepare(df: DataFrame, s: Series = SYMBOLS) -> DataFrame:
    """Add forward-filled price columns and the daily return of the filled close."""
    df = df.withColumns({out: s.forward_fill(src) for src, out in FILLED.items()})
    return df.withColumn("ret", pct("fclose", s.lag("fclose")))


def add_moving_averages(df, s: Series = SYMBOLS, windows=(5, 10, 20, 30)):
    return df.withColumns({f"ma_{n}": s.partial_mean("fclose", n) for n in windows})


def add_rsi(df, s: Series = SYMBOLS, n: int = 14):
    """RSI from simple means of gains and losses; ``rsi`` is floored and clipped, ``rsi_raw`` is not."""
    d = F.coalesce(F.col("fclose") - s.lag("fclose"), F.lit(0.0))
    df = df.withColumns({"_gain": F.greatest(d, F.lit(0.0)), "_loss": F.greatest(-d, F.lit(0.0))})
    df = df.withColumns({"_g": s.partial_mean("_gain", n), "_l": s.partial_mean("_loss", n)})
    g, l = F.col("_g"), F.col("_l")
    rsi = 100 - 100 / (1 + F.greatest(g, F.lit(EPS)) / (F.greatest(l, F.lit(EPS)) + EPS))
    raw = 100 - 100 / (1 + g / (l + EPS))
    return df.withColumns({
        "rsi": F.coalesce(clip(rsi, 0.0, 100.0), F.lit(50.0)),
        "rsi_raw": F.coalesce(nan_to_null(raw), F.lit(50.0)),
    }).drop("_gain", "_loss", "_g", "_l")


def add_macd(df, s: Series = SYMBOLS, fast=12, slow=26, signal=9):
    """MACD line and its signal line from adjusted exponentially weighted means."""
    df = s.add_ewm(df, {"_ema_fast": "fclose", "_ema_slow": "fclose"}, {"_ema_fast": fast, "_ema_slow": slow})
    df = df.withColumn("macd", F.col("_ema_fast") - F.col("_ema_slow")).drop("_ema_fast", "_ema_slow")
    return s.add_ewm(df, {"macd_signal": "macd"}, {"macd_signal": signal})


def add_bollinger(df, s: Series = SYMBOLS, n: int = 20, k: float = 2.0):
    df = df.withColumns({"bb_mid": s.partial_mean("fclose", n), "_bb_sd": s.partial_std("fclose", n)})
    return df.withColumns({
        "bb_upper": F.col("bb_mid") + k * F.col("_bb_sd"),
        "bb_lower": F.col("bb_mid") - k * F.col("_bb_sd"),
    }).drop("_bb_sd")


def add_atr(df, s: Series = SYMBOLS, n: int = 14):
    prev = s.lag("fclose")
    tr = F.greatest(F.col("fhigh") - F.col("flow"), F.abs(F.col("fhigh") - prev), F.abs(F.col("flow") - prev))
    df = df.withColumn("true_range", tr)
    return df.withColumn("atr", s.partial_mean("true_range", n))


def add_obv(df, s: Series = SYMBOLS):
    step = F.coalesce(F.signum(F.col("fclose") - s.lag("fclose")) * F.col("fvolume"), F.lit(0.0))
    df = df.withColumn("_signed", step)
    return df.withColumn("obv", s.running_sum("_signed")).drop("_signed")


def add_cci(df, s: Series = SYMBOLS, n: int = 20):
    """``cci``: median-deviation variant, clipped to +/-200. ``cci_mean``: mean-deviation variant."""
    df = df.withColumn("_tp", (F.col("fhigh") + F.col("flow") + F.col("fclose")) / 3)
    df = df.withColumn("_tp_mean", s.partial_mean("_tp", n))
    df = s.add_median_abs_dev(df, "_tp", n, "_tp_mad")
    df = s.add_mean_abs_dev(df, "_tp", n, "_tp_dev")
    spread = F.col("_tp") - F.col("_tp_mean")
    mad = F.col("_tp_mad")
    cci = fill(spread / (0.015 * F.when(mad.isNotNull(), F.greatest(mad, F.lit(EPS)))), 0.0)
    cci_mean = fill(spread / (0.015 * (F.col("_tp_dev") + EPS)), 0.0)
    return df.withColumns({"cci": clip(cci, -200.0, 200.0), "cci_mean": cci_mean}).drop(
        "_tp", "_tp_mean", "_tp_mad", "_tp_dev")


def add_volatility(df, s: Series = SYMBOLS, short: int = 5, long: int = 20):
    """Return volatility (carried forward), short/long ratio and a clustering flag."""
    df = df.withColumns({"_sd_s": s.strict_std("ret", short), "_sd_l": s.strict_std("ret", long)})
    ratio = div("_sd_s", "_sd_l")
    return df.withColumns({
        "volatility": s.forward_fill("_sd_l"),
        "vol_ratio": fill(ratio, 1.0),
        "vol_cluster": flag((ratio - 1) / (F.col("_sd_l") + EPS) > 2),
    }).drop("_sd_s", "_sd_l")


@takes("atr", "bb_upper", "bb_lower")
def add_squeeze(df, s: Series = SYMBOLS, n: int = 10, ratio: float = 0.8):
    """Narrow bands against recent true range, with the raw close above the upper band."""
    df = df.withColumn("_atr_mean", s.strict_mean("atr", n))
    narrow = div(F.col("bb_upper") - F.col("bb_lower"), "_atr_mean") < ratio
    return df.withColumn("squeeze", flag(narrow & (F.col("close") > F.col("bb_upper")))).drop("_atr_mean")


def add_relative_strength(df, s: Series = SYMBOLS, n: int = 10, index_mean: str = "index_mean_10"):
    """Ratio of the stock's strict n-bar mean close to the benchmark's, 1 where missing."""
    return df.withColumn("rel_strength", fill(div(s.strict_mean("fclose", n), index_mean), 1.0))


def add_price_volume_divergence(df, s: Series = SYMBOLS, n: int = 5):
    move = pct("fclose", s.lag("fclose", n)) - pct("fvolume", s.lag("fvolume", n))
    return df.withColumn("pv_div", fill(move, 0.0))


def add_return_acceleration(df, s: Series = SYMBOLS, n: int = 3):
    df = df.withColumn("_pct_n", pct("fclose", s.lag("fclose", n)))
    return df.withColumn("ret_accel", fill(F.col("_pct_n") - s.lag("_pct_n"), 0.0)).drop("_pct_n")


def add_volume_price_resonance(df, s: Series = SYMBOLS, n: int = 5, factor: float = 1.2):
    heavy = F.col("volume") > factor * s.strict_mean_before("volume", n)
    rising = F.col("close") > s.lag("close")
    return df.withColumn("resonance", flag(heavy & rising))


def add_rolling_vwap(df, s: Series = SYMBOLS, n: int = 5):
    typical_value = F.col("volume") * (F.col("high") + F.col("low") + F.col("close")) / 3
    df = df.withColumn("_pv", typical_value)
    vwap = div(s.strict_mean("_pv", n), s.strict_mean("volume", n))
    return df.withColumn("vwap_5", fill(vwap, 1.0)).drop("_pv")


def add_volume_spike(df, s: Series = SYMBOLS, n: int = 20):
    """Robust volume z-score against the n-bar median and the median of deviations."""
    df = df.withColumn("_vmed", s.strict_median("volume", n))
    df = df.withColumn("_vdev", F.abs(F.col("volume") - F.col("_vmed")))
    df = df.withColumn("_vmad", s.strict_median("_vdev", n))
    spike = (F.col("volume") - F.col("_vmed")) / (F.col("_vmad") + EPS)
    return df.withColumn("volume_spike", fill(spike, 0.0)).drop("_vmed", "_vdev", "_vmad")


@takes("obv")
def add_smart_money_divergence(df, s: Series = SYMBOLS, n: int = 10):
    """Price up over n bars while on-balance volume fell; needs ``obv``."""
    up = pct("fclose", s.lag("fclose", n)) > 0
    falling = pct("obv", s.lag("obv", n)) < 0
    return df.withColumn("smd", flag(up & falling))


def add_liquidity_shock(df, s: Series = SYMBOLS, n: int = 10):
    df = df.withColumn("_abs_ret", F.abs("ret"))
    z = (F.col("fvolume") - s.strict_mean("fvolume", n)) / (s.strict_std("fvolume", n) + EPS)
    return df.withColumn("liq_shock", fill(z * s.strict_sum("_abs_ret", n), 0.0)).drop("_abs_ret")


def add_order_flow(df, s: Series = SYMBOLS, n: int = 5):
    mid = (F.col("fhigh") + F.col("flow")) / 2
    tick = F.when(F.col("fclose") > mid, 1.0).when(F.col("fclose") < mid, -1.0).otherwise(0.0)
    df = df.withColumn("_signed_vol", tick * F.col("fvolume"))
    flow = div(s.strict_sum("_signed_vol", n), s.strict_sum("fvolume", n))
    return df.withColumn("order_flow", fill(flow, 0.0)).drop("_signed_vol")


@takes("rsi", "cci")
def add_sentiment(df, hi: float = 0.8, lo: float = 0.2, out_flag: str = "extreme"):
    """Blend of ``rsi`` and ``cci`` clipped to [0, 1], and an extreme flag."""
    blend = 0.6 * (F.col("rsi") - 30) / 40 + 0.4 * (F.col("cci") + 100) / 200
    df = df.withColumn("sentiment", clip(blend, 0.0, 1.0))
    return df.withColumn(out_flag, flag((F.col("sentiment") > hi) | (F.col("sentiment") < lo)))


def add_trend_persistence(df, s: Series = SYMBOLS, short: int = 3, long: int = 10):
    def holds(k):
        return s.strict_mean("close", k) > s.strict_mean_offset("close", 2 * k, k)
    return df.withColumn("trend_persist", flag(holds(short) & holds(long)))


def add_fibonacci(df, s: Series = SYMBOLS, n: int = 20):
    df = df.withColumns({"_hi": s.strict_max("close", n), "_lo": s.strict_min("close", n)})
    rng = F.col("_hi") - F.col("_lo")
    # Retracement ratios 0.236, 0.382 and 0.618.
    return df.withColumns({
        "fib_236": F.col("_hi") - 0.236 * rng,
        "fib_382": F.col("_hi") - 0.382 * rng,
        "fib_618": F.col("_hi") - 0.618 * rng,
    }).drop("_hi", "_lo")


def add_nine_turn(df, s: Series = SYMBOLS, threshold: float = 0.995, factor: float = 1.2):
    """Nine-bar counts of volume-confirmed four-bar runs up and down."""
    up = truth(F.col("close") > s.lag("close"))
    df = df.withColumns({"_up": up.cast("int"), "_down": (~up).cast("int")})
    heavy = truth(F.col("volume") > factor * s.strict_mean_before("volume", 20))
    firm = truth(F.col("close") > threshold * s.strict_mean("close", 13))
    buy = truth(s.strict_sum("_up", 4) >= 4) & heavy & firm
    sell = truth(s.strict_sum("_down", 4) >= 4) & heavy & ~firm
    df = df.withColumns({"_buy": buy.cast("int"), "_sell": sell.cast("int")})
    df = df.withColumns({
        "nine_buy": F.coalesce(s.strict_sum("_buy", 9), F.lit(0)).cast("int"),
        "nine_sell": F.coalesce(s.strict_sum("_sell", 9), F.lit(0)).cast("int"),
    })
    return df.withColumn("nine_net", F.col("nine_buy") - F.col("nine_sell")).drop(
        "_up", "_down", "_buy", "_sell")


@takes("nine_net")
def add_nine_turn_threshold(df, s: Series = SYMBOLS, n: int = 20,
                            threshold: str = "threshold", strength: str = "strength"):
    """Volatility-adaptive threshold and the net nine-turn signal scaled by it; needs ``nine_net``."""
    th = fill(1 - clip(1.5 * s.strict_std("ret", n), 0.002, 0.02), 0.995)
    df = df.withColumn(threshold, th)
    return df.withColumn(strength, F.col("nine_net") * F.col(threshold))


def add_nine_turn_divergence(df, s: Series = SYMBOLS, n: int = 9):
    prev = s.lag("close")
    df = df.withColumns({"_upc": flag(F.col("close") > prev), "_dnc": flag(F.col("close") < prev)})
    df = df.withColumns({"_up3": flag(s.strict_sum("_upc", 4) >= 3), "_dn3": flag(s.strict_sum("_dnc", 4) >= 3)})
    top = (F.col("close") == s.strict_max("close", n)) & (s.strict_sum("_up3", n) < 4)
    bottom = (F.col("close") == s.strict_min("close", n)) & (s.strict_sum("_dn3", n) < 4)
    return df.withColumns({"top_div": flag(top), "bottom_div": flag(bottom)}).drop("_upc", "_dnc", "_up3", "_dn3")


def add_volume_ratio(df, s: Series = SYMBOLS, n: int = 20):
    return df.withColumn("vol_ratio_20", div("volume", s.strict_mean_before("volume", n)))


def add_return_lags(df, s: Series = SYMBOLS, n: int = 30):
    """Cumulative i-bar returns of the filled close, i = 1..n, 0 where missing."""
    return df.withColumns({f"ret_lag_{i}": fill(pct("fclose", s.lag("fclose", i)), 0.0) for i in range(1, n + 1)})


def add_volume_change_lags(df, s: Series = SYMBOLS, n: int = 30):
    """i-bar changes of the filled volume, 0 where missing; non-zero over zero stays infinite."""
    return df.withColumns({f"vol_chg_{i}": fill(pct("fvolume", s.lag("fvolume", i)), 0.0) for i in range(1, n + 1)})

"""One job per indicator: clean bars, the indicator's window chain, its columns.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame keyed by
``(symbol, trade_date)`` with one row per daily bar. Column pruning drops every
window expression a job does not output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layers import layered
from ..operators import indicators as ind
from ..operators import momentum as mom
from ..operators.benchmark import INDEXES, index_panel
from ..sources import tables
from .inputs import benchmark_panel, output, prepared_bars, with_benchmark


def _bars(spark, data_dir, *steps) -> DataFrame:
    """Prepared bars with the steps applied side by side as far as their inputs allow."""
    return layered(prepared_bars(spark, data_dir), steps)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_moving_averages), ["ma_5", "ma_10", "ma_20", "ma_30"])


def rsi_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_rsi), ["rsi", "rsi_raw"])


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_macd), ["macd", "macd_signal"])


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_bollinger), ["bb_upper", "bb_mid", "bb_lower"])


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_atr), ["true_range", "atr"])


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_obv), ["obv"])


def cci_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_cci), ["cci", "cci_mean"])


def volatility_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_volatility), ["volatility", "vol_ratio", "vol_cluster"])


def squeeze_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_bollinger, ind.add_atr, ind.add_squeeze), ["squeeze"])


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = with_benchmark(prepared_bars(spark, data_dir), benchmark_panel(spark, data_dir))
    return output(ind.add_relative_strength(bars), ["rel_strength"])


def market_regime(spark: SparkSession, data_dir: str, n: int = 20, k: float = 1.5) -> DataFrame:
    """Bear (0), neutral (1) or bull (2) against the index's strict 20-row band."""
    s = INDEXES
    idx = index_panel(tables.index_bars(spark, data_dir))
    idx = idx.withColumns({"_m": s.strict_mean("fclose", n), "_s": s.strict_std("fclose", n)})
    c, m, sd = F.col("fclose"), F.col("_m"), F.col("_s")
    regime = F.when(c <= m - k * sd, 0).when(c > m + k * sd, 2).otherwise(1)
    return idx.select("index_code", "trade_date", c.alias("close"), regime.cast("int").alias("regime"))


def price_volume_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_price_volume_divergence), ["pv_div"])


def return_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_return_acceleration), ["ret_accel"])


def volume_price_resonance(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_volume_price_resonance), ["resonance"])


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_rolling_vwap), ["vwap_5"])


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_volume_spike), ["volume_spike"])


def smart_money_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_obv, ind.add_smart_money_divergence), ["smd"])


def liquidity_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_liquidity_shock), ["liq_shock"])


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_order_flow), ["order_flow"])


def sentiment_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_rsi, ind.add_cci, ind.add_sentiment), ["sentiment", "extreme"])


def trend_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_trend_persistence), ["trend_persist"])


def fibonacci_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_fibonacci), ["fib_236", "fib_382", "fib_618"])


def nine_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_nine_turn), ["nine_buy", "nine_sell", "nine_net"])


def nine_turn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_nine_turn, ind.add_nine_turn_threshold), ["threshold", "strength"])


def nine_turn_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_nine_turn_divergence), ["top_div", "bottom_div"])


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_volume_ratio), ["vol_ratio_20"])


def return_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_return_lags), [f"ret_lag_{i}" for i in range(1, 31)])


def volume_change_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, ind.add_volume_change_lags), [f"vol_chg_{i}" for i in range(1, 31)])


def momentum_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bars(spark, data_dir, mom.add_momentum, mom.add_momentum_acceleration, mom.add_momentum_decay)
    return output(df, ["mom_5", "mom_10", "mom_20", "mom_60", "mom_120", "acc_5_20", "acc_10_60", "acc_20_60",
                       "mom_5_change", "decay_5_60", "decay_10_120", "reversal"])


def momentum_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, mom.add_momentum_slope), ["slope_5", "slope_10", "slope_20"])


def momentum_risk_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bars(spark, data_dir, mom.add_momentum, mom.add_risk_adjusted)
    return output(df, ["ram_10", "ram_20", "ram_60", "consistency_20", "consistency_60"])


def momentum_skew_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bars(spark, data_dir, mom.add_return_shape, mom.add_momentum_stability)
    return output(df, ["skew_20", "skew_60", "autocorr_20", "autocorr_60", "stability_10", "stability_20"])


def price_vs_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, mom.add_price_vs_ma), ["pvma_20", "pvma_60"])


def new_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, mom.add_new_high_low),
                  ["new_high_20", "new_low_20", "new_high_60", "new_low_60"])


def volume_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bars(spark, data_dir, mom.add_momentum, mom.add_volume_confirmation)
    return output(df, ["vol_up_10", "vol_down_10", "vol_up_20", "vol_down_20"])


def momentum_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bars(spark, data_dir, mom.add_momentum, mom.add_momentum_strength)
    return output(df, ["mom_strength_20", "mom_strength_60"])


def momentum_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, mom.add_momentum, mom.add_momentum_zscore), ["mom_z_20", "mom_z_60"])


def momentum_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bars(spark, data_dir, lambda d, s: mom.add_momentum(d, s, windows=(20, 60)), mom.add_momentum_percentile)
    return output(df, ["mom_pct_20", "mom_pct_60"])


def ma_cross_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return output(_bars(spark, data_dir, mom.add_ma_cross),
                  ["golden_cross", "death_cross", "bull_align", "bear_align"])


def momentum_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _bars(spark, data_dir, mom.add_momentum, mom.add_momentum_composite)
    return output(df, ["composite", "direction"])


def relative_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = with_benchmark(prepared_bars(spark, data_dir), benchmark_panel(spark, data_dir))
    df = mom.add_relative_momentum(mom.add_momentum(bars, windows=(20, 60)))
    return output(df, ["rel_mom_20", "rel_mom_60"])

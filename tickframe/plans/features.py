"""The stock and index feature panels and the registry of model inputs.

The stock panel has 149 model inputs: 39 indicators, 30 return lags, 30 volume
change lags and 50 momentum columns, in a fixed order that models and reports
share. It is built over a single shuffle by symbol: shifts and running windows
first, then the sliding statistics, in batches. The benchmark joins are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..functions.layers import layered, takes
from ..operators import indicators as ind
from ..operators import momentum as mom
from ..operators.benchmark import INDEXES, index_panel
from ..sources import tables
from .inputs import benchmark_panel, prepared_bars, with_benchmark

INDICATOR_FEATURES = [
    "ma_5", "ma_10", "ma_20", "ma_30", "rsi", "macd", "macd_signal",
    "bb_upper", "bb_mid", "bb_lower", "atr", "obv", "cci", "volatility",
    "rel_strength", "pv_div", "vol_ratio", "ret_accel", "resonance", "squeeze", "vwap_5",
    "trend_persist", "volume_spike", "fib_236", "fib_382", "fib_618",
    "nine_buy", "nine_sell", "nine_net", "top_div", "bottom_div", "nt_threshold",
    "nt_strength", "vol_ratio_20", "smd", "vol_cluster", "liq_shock", "order_flow", "sentiment_extreme",
]
LAG_FEATURES = [f"ret_lag_{i}" for i in range(1, 31)] + [f"vol_chg_{i}" for i in range(1, 31)]
MOMENTUM_FEATURES = (
    [f"mom_{w}" for w in (5, 10, 20, 60, 120)]
    + ["rel_mom_20", "rel_mom_60", "slope_5", "slope_10", "slope_20",
       "acc_5_20", "acc_10_60", "acc_20_60", "mom_5_change", "stability_10", "stability_20",
       "ram_10", "ram_20", "ram_60", "decay_5_60", "decay_10_120", "reversal",
       "consistency_20", "consistency_60", "skew_20", "skew_60", "pvma_20", "pvma_60",
       "new_high_20", "new_high_60", "new_low_20", "new_low_60",
       "vol_up_10", "vol_up_20", "vol_down_10", "vol_down_20",
       "mom_strength_20", "mom_strength_60", "mom_z_20", "mom_z_60", "mom_pct_20", "mom_pct_60",
       "golden_cross", "death_cross", "bull_align", "bear_align",
       "autocorr_20", "autocorr_60", "composite", "direction"]
)
STOCK_FEATURES = INDICATOR_FEATURES + LAG_FEATURES + MOMENTUM_FEATURES

INDEX_FEATURES = ["ma_5", "ma_20", "rsi_raw", "macd", "macd_signal", "bb_upper", "bb_mid", "bb_lower",
                  "atr", "obv", "cci_mean", "volatility"]

FEATURE_SETS = {"stock": STOCK_FEATURES, "index": INDEX_FEATURES}


def feature_set(df: DataFrame, name: str, key=("symbol", "trade_date")) -> DataFrame:
    """Project a panel to the key and the named, ordered list of model inputs."""
    return df.select(*key, *FEATURE_SETS[name])


STOCK_STEPS = [
    ind.add_moving_averages, ind.add_rsi, ind.add_macd, ind.add_bollinger, ind.add_atr,
    ind.add_obv, ind.add_cci, ind.add_volatility, ind.add_relative_strength,
    ind.add_price_volume_divergence, ind.add_return_acceleration, ind.add_volume_price_resonance,
    ind.add_squeeze, ind.add_rolling_vwap, ind.add_trend_persistence, ind.add_volume_spike,
    ind.add_fibonacci, ind.add_nine_turn, ind.add_nine_turn_divergence,
    takes("nine_net")(lambda d, s: ind.add_nine_turn_threshold(d, s, threshold="nt_threshold", strength="nt_strength")),
    ind.add_volume_ratio, ind.add_smart_money_divergence, ind.add_liquidity_shock,
    ind.add_order_flow, takes("rsi", "cci")(lambda d: ind.add_sentiment(d, out_flag="sentiment_extreme")),
    ind.add_return_lags, ind.add_volume_change_lags,
    mom.add_momentum, mom.add_relative_momentum, mom.add_momentum_slope,
    mom.add_momentum_acceleration, mom.add_momentum_stability, mom.add_risk_adjusted,
    mom.add_momentum_decay, mom.add_return_shape, mom.add_price_vs_ma, mom.add_new_high_low,
    mom.add_volume_confirmation, mom.add_momentum_strength, mom.add_momentum_zscore,
    mom.add_momentum_percentile, mom.add_ma_cross, mom.add_momentum_composite,
]


def add_stock_features(bars: DataFrame) -> DataFrame:
    """All stock features on prepared bars that carry ``index_close`` and ``index_mean_10``.

    The steps run side by side as far as their inputs allow, so that their windows
    share operators.
    """
    return layered(bars, STOCK_STEPS)


def stock_panel(spark: SparkSession, data_dir: str, bars: DataFrame | None = None,
                first: Callable[[DataFrame], DataFrame] = lambda bars: bars) -> DataFrame:
    """Prepared daily bars with the benchmark attached and every stock feature.

    ``first`` adds further columns that need windows over the bars. Windows over the finished
    panel would shuffle all its columns again.
    """
    bars = with_benchmark(prepared_bars(spark, data_dir, bars), benchmark_panel(spark, data_dir))
    return add_stock_features(first(bars))


def stock_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 149-column stock feature panel, one row per symbol and trading day."""
    return feature_set(stock_panel(spark, data_dir), "stock")


def add_index_features(idx: DataFrame) -> DataFrame:
    s = INDEXES
    idx = idx.withColumn("ret", ind.pct("fclose", s.lag("fclose")))
    idx = ind.add_moving_averages(idx, s, windows=(5, 20))
    idx = ind.add_rsi(idx, s)
    idx = ind.add_macd(idx, s)
    idx = ind.add_bollinger(idx, s)
    idx = ind.add_atr(idx, s)
    idx = ind.add_obv(idx, s)
    idx = ind.add_cci(idx, s)
    return ind.add_volatility(idx, s)


def index_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-column feature panel of every benchmark index over its full history."""
    idx = add_index_features(index_panel(tables.index_bars(spark, data_dir)))
    return feature_set(idx, "index", key=("index_code", "trade_date"))

"""The momentum feature family: 50 columns built on the filled close and its returns.

``mom_w`` is the w-bar return of the filled close; ``ret`` is its daily return.
Warm-up rows stay missing unless a fill is stated, and flags are 0 in warm-up.
Requires :func:`tickframe.operators.indicators.prepare` first.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ..functions.layers import takes
from ..functions.nulls import EPS, div, fill, flag, pct
from ..functions.windows import Series
from .indicators import SYMBOLS

MOMENTUM_WINDOWS = (5, 10, 20, 60, 120)


def add_momentum(df, s: Series = SYMBOLS, windows=MOMENTUM_WINDOWS):
    return df.withColumns({f"mom_{w}": pct("fclose", s.lag("fclose", w)) for w in windows})


@takes("mom_5", "mom_10", "mom_20", "mom_60")
def add_momentum_acceleration(df, s: Series = SYMBOLS):
    """Differences between horizons, and the first difference of 5-bar momentum (0 where missing)."""
    m = F.col
    return df.withColumns({
        "acc_5_20": m("mom_5") - m("mom_20"),
        "acc_10_60": m("mom_10") - m("mom_60"),
        "acc_20_60": m("mom_20") - m("mom_60"),
        "mom_5_change": fill(m("mom_5") - s.lag("mom_5"), 0.0),
    })


@takes("mom_5", "mom_10", "mom_60", "mom_120")
def add_momentum_decay(df):
    m = F.col
    df = df.withColumns({"decay_5_60": m("mom_5") - m("mom_60"), "decay_10_120": m("mom_10") - m("mom_120")})
    return df.withColumn("reversal", flag(F.col("decay_5_60") > 0))


@takes("mom_20", "mom_60")
def add_relative_momentum(df, s: Series = SYMBOLS, windows=(20, 60), index_close: str = "index_close"):
    """Stock momentum minus the benchmark's return over the same stock rows."""
    return df.withColumns({
        f"rel_mom_{w}": F.col(f"mom_{w}") - pct(index_close, s.lag(index_close, w)) for w in windows})


def add_momentum_slope(df, s: Series = SYMBOLS, windows=(5, 10, 20)):
    df = df.withColumn("_rn", s.rows_so_far().cast("double"))
    return df.withColumns({f"slope_{w}": s.strict_slope("ret", w, "_rn") for w in windows}).drop("_rn")


def add_momentum_stability(df, s: Series = SYMBOLS, windows=(10, 20)):
    df = df.withColumn("_up_day", flag(F.col("ret") > 0))
    return df.withColumns({f"stability_{w}": s.strict_mean("_up_day", w) for w in windows}).drop("_up_day")


@takes("mom_10", "mom_20", "mom_60")
def add_risk_adjusted(df, s: Series = SYMBOLS, ram_windows=(10, 20, 60), consistency_windows=(20, 60)):
    sd = {w: s.strict_std("ret", w) for w in set(ram_windows) | set(consistency_windows)}
    cols = {f"ram_{w}": F.col(f"mom_{w}") / (sd[w] + EPS) for w in ram_windows}
    cols.update({f"consistency_{w}": 1 / (sd[w] + EPS) for w in consistency_windows})
    return df.withColumns(cols)


def add_return_shape(df, s: Series = SYMBOLS, windows=(20, 60)):
    """Skewness and lag-one autocorrelation of daily returns."""
    df = df.withColumn("_prev_ret", s.lag("ret"))
    cols = {f"skew_{w}": s.strict_skew("ret", w) for w in windows}
    cols.update({f"autocorr_{w}": s.strict_lag1_autocorr("ret", "_prev_ret", w) for w in windows})
    return df.withColumns(cols).drop("_prev_ret")


def add_price_vs_ma(df, s: Series = SYMBOLS, windows=(20, 60)):
    df = df.withColumns({f"_ma_{w}": s.strict_mean("fclose", w) for w in windows})
    return df.withColumns({
        f"pvma_{w}": (F.col("fclose") - F.col(f"_ma_{w}")) / (F.col(f"_ma_{w}") + EPS) for w in windows
    }).drop(*[f"_ma_{w}" for w in windows])


def add_new_high_low(df, s: Series = SYMBOLS, windows=(20, 60)):
    cols = {}
    for w in windows:
        cols[f"new_high_{w}"] = flag(F.col("fclose") == s.strict_max("fclose", w))
        cols[f"new_low_{w}"] = flag(F.col("fclose") == s.strict_min("fclose", w))
    return df.withColumns(cols)


@takes("mom_10", "mom_20")
def add_volume_confirmation(df, s: Series = SYMBOLS, windows=(10, 20)):
    cols = {}
    for w in windows:
        ratio = div("volume", s.strict_mean("volume", w))
        rising = F.col(f"mom_{w}") > 0
        cols[f"vol_up_{w}"] = flag(rising & (ratio > 1))
        cols[f"vol_down_{w}"] = flag(rising & (ratio < 1))
    return df.withColumns(cols)


@takes("mom_20", "mom_60")
def add_momentum_strength(df, s: Series = SYMBOLS, windows=(20, 60)):
    """Momentum over the worst drawdown from the all-time running peak inside the window."""
    df = df.withColumn("_peak", s.running_max("fclose"))
    df = df.withColumn("_dd", (F.col("fclose") - F.col("_peak")) / (F.col("_peak") + EPS))
    return df.withColumns({
        f"mom_strength_{w}": F.col(f"mom_{w}") / (F.abs(s.strict_min("_dd", w)) + 0.01) for w in windows
    }).drop("_peak", "_dd")


@takes("mom_20", "mom_60")
def add_momentum_zscore(df, s: Series = SYMBOLS, windows=(20, 60)):
    return df.withColumns({
        f"mom_z_{w}": (F.col(f"mom_{w}") - s.strict_mean(f"mom_{w}", w)) / (s.strict_std(f"mom_{w}", w) + EPS)
        for w in windows})


@takes("mom_20", "mom_60")
def add_momentum_percentile(df, s: Series = SYMBOLS, windows=(20, 60), history: int = 252):
    return df.withColumns({f"mom_pct_{w}": s.strict_pct_rank(f"mom_{w}", history) for w in windows})


def add_ma_cross(df, s: Series = SYMBOLS):
    """Golden and death crosses of strict 5/20-bar means and 5/20/60 alignment."""
    df = df.withColumns({f"_sma_{n}": s.strict_mean("fclose", n) for n in (5, 20, 60)})
    fast, slow, long_ = F.col("_sma_5"), F.col("_sma_20"), F.col("_sma_60")
    pf, ps = s.lag("_sma_5"), s.lag("_sma_20")
    return df.withColumns({
        "golden_cross": flag((fast > slow) & (pf <= ps)),
        "death_cross": flag((fast < slow) & (pf >= ps)),
        "bull_align": flag((fast > slow) & (slow > long_)),
        "bear_align": flag((fast < slow) & (slow < long_)),
    }).drop("_sma_5", "_sma_20", "_sma_60")


@takes("mom_5", "mom_20", "mom_60")
def add_momentum_composite(df, s: Series = SYMBOLS, n: int = 60, weights=((5, 0.5), (20, 0.3), (60, 0.2))):
    df = df.withColumns({f"_f_{w}": fill(f"mom_{w}", 0.0) for w, _ in weights})
    z = {w: (F.col(f"_f_{w}") - s.strict_mean(f"_f_{w}", n)) / (s.strict_std(f"_f_{w}", n) + EPS) for w, _ in weights}
    composite = sum((z[w] * k for w, k in weights[1:]), z[weights[0][0]] * weights[0][1])
    df = df.withColumn("composite", composite)
    direction = F.when(F.col("composite") > 0.5, 1).when(F.col("composite") < -0.5, -1).otherwise(0)
    return df.withColumn("direction", direction.cast("int")).drop(*[f"_f_{w}" for w, _ in weights])

"""Jobs for benchmark alignment, forward outcomes, labels and model-input preparation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as lab
from ..operators import prep
from ..operators.benchmark import INDEXES, attach_asof, index_panel
from ..operators.indicators import SYMBOLS
from ..operators.risk import yearly_risk
from ..session import materialize
from ..sources import tables
from .indicator_jobs import volume_change_lags
from .inputs import daily_bars

VOLUME_CHANGE_FEATURES = [f"vol_chg_{i}" for i in range(1, 31)]
DEFAULT_CUTOFF = "2024-01-01"


def benchmark_returns(spark: SparkSession, data_dir: str, h: int = lab.HORIZON) -> DataFrame:
    """``(trade_date, benchmark_ret)`` of the benchmark index over the next ``h`` index rows."""
    return lab.benchmark_forward_returns(tables.index_bars(spark, data_dir, tables.BENCHMARK_INDEX), h)


def benchmark_forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar whose date has a benchmark forward return, with that return."""
    bars = daily_bars(spark, data_dir).select("symbol", "trade_date")
    # One row per benchmark trading day: a fixed-size calendar table.
    return bars.join(F.broadcast(benchmark_returns(spark, data_dir)), "trade_date").select(
        "symbol", "trade_date", "benchmark_ret")


def _index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    index = tables.index_bars(spark, data_dir, tables.BENCHMARK_INDEX)
    return index.where(F.col("close").isNotNull() & ~F.isnan("close")).select("trade_date", F.col("close").alias("index_close"))


def asof_benchmark_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar with the latest benchmark close at or before its date."""
    bars = daily_bars(spark, data_dir).select("symbol", "trade_date")
    return attach_asof(bars, _index_closes(spark, data_dir), ["index_close"]).select("symbol", "trade_date", "index_date", "index_close")


def bars_and_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's close and the latest benchmark close at or before its date."""
    bars = daily_bars(spark, data_dir).select("symbol", "trade_date", "close")
    return attach_asof(bars, _index_closes(spark, data_dir), ["index_close"]).select("symbol", "trade_date", "close", "index_close")


def stock_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's risk figures per year: volatility, Sharpe and Sortino ratio, value at risk, drawdown, beta."""
    return yearly_risk(bars_and_benchmark(spark, data_dir))


def labelled_bars(spark: SparkSession, data_dir: str, h: int = lab.HORIZON) -> DataFrame:
    """Bars with forward outcomes, benchmark return, label and the date ``h`` rows later."""
    bars = daily_bars(spark, data_dir).select("symbol", "trade_date", "close")
    bars = bars.withColumn("close", F.when(~F.isnan("close"), F.col("close")))
    out = lab.add_reward_risk(lab.add_forward_outcomes(bars, SYMBOLS, h))
    out = out.withColumn("horizon_date", SYMBOLS.lead("trade_date", h))
    out = out.where(F.col("fwd_ret").isNotNull() & F.col("fwd_max_ret").isNotNull()
                    & F.col("drawdown").isNotNull())
    out = out.join(F.broadcast(benchmark_returns(spark, data_dir, h)), "trade_date")
    return out.withColumn("label", lab.threshold_label())


LABEL_COLUMNS = ["symbol", "trade_date", "fwd_ret", "fwd_max_ret", "drawdown", "range_ratio", "reward_risk",
                 "benchmark_ret", "label"]


def stock_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_bars(spark, data_dir).select(*LABEL_COLUMNS)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    df = stock_outcome_labels(spark, data_dir)
    r, d, y = F.col("fwd_ret"), F.col("drawdown"), F.col("label")

    def share(cond):
        return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        share(r > lab.UP_RETURN).alias("share_up"),
        share((r > lab.DOWN_RETURN) & (r <= lab.UP_RETURN)).alias("share_mid"),
        share(r <= lab.DOWN_RETURN).alias("share_down"),
        share(d <= lab.DRAWDOWN_LIMIT).alias("share_deep_dd"),
        share(y == 1).alias("share_label_1"),
        share(y == 0).alias("share_label_0"),
        share(y.isNull()).alias("share_label_null"))


def index_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = index_panel(tables.index_bars(spark, data_dir))
    return lab.add_direction_label(idx, INDEXES).select("index_code", "trade_date", "fwd_ret_5", "label")


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled bars, written once: the fold and weight jobs read them twice (counts, then rows)."""
    rows = labelled_bars(spark, data_dir).where(F.col("label").isNotNull())
    return materialize(rows.select("symbol", "trade_date", "horizon_date"), "labelled_rows")


def walk_forward_folds(spark: SparkSession, data_dir: str, n_folds: int = prep.N_FOLDS) -> DataFrame:
    rows = _labelled_rows(spark, data_dir).select("symbol", "trade_date", "horizon_date")
    return prep.walk_forward_folds(rows, n_folds)


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled_rows(spark, data_dir).select("symbol", "trade_date")
    return prep.recency_weights(rows).select("symbol", "trade_date", "weight")


def _training_rows(df: DataFrame, cutoff: str) -> DataFrame:
    return df.where(F.col("trade_date") < F.lit(dt.date.fromisoformat(cutoff)))


def feature_medians(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    train = _training_rows(_stored_lags(spark, data_dir), cutoff)
    return prep.feature_medians(train, VOLUME_CHANGE_FEATURES)


def approx_feature_medians(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    train = _training_rows(volume_change_lags(spark, data_dir), cutoff)
    return prep.approx_feature_medians(train, VOLUME_CHANGE_FEATURES)


def _stored_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume change lags written once: statistics and the imputed output both read them."""
    return materialize(volume_change_lags(spark, data_dir), "volume_change_lags")


def sanitize_features(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    lags = _stored_lags(spark, data_dir)
    medians = prep.medians_dict(prep.feature_medians(_training_rows(lags, cutoff), VOLUME_CHANGE_FEATURES))
    return prep.sanitize(lags, medians).select("symbol", "trade_date", *VOLUME_CHANGE_FEATURES)


def robust_scale(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    clean = sanitize_features(spark, data_dir, cutoff)
    params = prep.robust_scale_params(_training_rows(clean, cutoff), VOLUME_CHANGE_FEATURES)
    return prep.robust_scale(clean, params).select("symbol", "trade_date", *VOLUME_CHANGE_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 2025) -> DataFrame:
    rows = index_direction_labels(spark, data_dir).select("index_code", "trade_date", "label")
    return prep.stratified_split(rows, ["index_code", "trade_date"], "label", test_share, seed).select(
        "index_code", "trade_date", "label", "role")

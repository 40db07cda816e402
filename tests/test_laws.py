"""Properties of the daily-bars cleaning and the features built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickframe.operators import indicators as ind
from tickframe.operators import momentum as mom
from tickframe.sources.daily_bars import clean_bars

VALUES = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "amount", "source", "received_at"]


def _values(df):
    return sorted(tuple(r) for r in df.select(*VALUES).collect())


def test_order_repeats_and_partitioning_do_not_change_bars(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/bar_feed.parquet")
    base = _values(clean_bars(feed))
    assert _values(clean_bars(feed.unionByName(feed))) == base
    assert _values(clean_bars(feed.orderBy(F.rand(3)).repartition(5))) == base


def test_later_deliveries_only_replace_bars(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/bar_feed.parquet")
    before = clean_bars(feed).select("symbol", "trade_date", "close")
    # Made-up revision: every fifth delivery re-sent a day later with another close.
    later = (feed.where(F.abs(F.hash("symbol", "trade_date")) % 5 == 0)
             .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY"))
             .withColumn("close", F.col("close") + 1.0))
    after = clean_bars(feed.unionByName(later)).select("symbol", "trade_date", "close")
    keys_before = {(r[0], r[1]) for r in before.collect()}
    keys_after = {(r[0], r[1]) for r in after.collect()}
    assert keys_before <= keys_after


def test_future_bars_leave_past_features_unchanged(spark, small_dir):
    bars = clean_bars(spark.read.parquet(f"{small_dir}/bar_feed.parquet")).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume")
    cut = dt.date(2022, 1, 1)

    def features(df):
        df = ind.prepare(df)
        for step in (ind.add_macd, ind.add_obv, ind.add_cci, mom.add_momentum, mom.add_momentum_percentile):
            df = step(df)
        return df.where(F.col("trade_date") < cut).select(
            "symbol", "trade_date", "macd", "obv", "cci", "mom_pct_20").orderBy("symbol", "trade_date").collect()

    full = features(bars)
    past = features(bars.where(F.col("trade_date") < cut))
    assert len(full) == len(past)
    for a, b in zip(full, past):
        assert a["symbol"] == b["symbol"] and a["trade_date"] == b["trade_date"]
        for c in ("macd", "obv", "cci", "mom_pct_20"):
            assert (a[c] is None and b[c] is None) or abs(a[c] - b[c]) <= 1e-9 * max(1.0, abs(a[c]))

"""Payload parsing on malformed responses, feed comparison, chosen bars, membership days, bar gaps and portfolios."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.operators import quality
from tickframe.operators import universe as uni
from tickframe.plans import bar_jobs
from tickframe.sources.daily_bars import normalized_deliveries, reduce_deliveries

BAR = '{"day":"2024-01-02","open":"10","high":" 1e1 ","low":"10d","close":"--","volume":"5"}'


def day(n):
    return dt.date(2024, 1, n)


def test_nan_is_missing_and_not_large(spark):
    rows = spark.createDataFrame([(float("nan"), 1e6, float("inf")), (None, -1.0, 1.0)], "a double, b double, c double")
    got = {r.column_name: (r.n_missing, r.any_inf, r.any_large) for r in quality.quality_report(rows, ["a", "b", "c"]).collect()}
    assert got == {"a": (2, False, False), "b": (0, False, False), "c": (0, True, True)}


def test_membership_days(spark):
    rows = [("i", " a", day(1), day(3)), ("i", "a", day(2), day(4)), ("i", "a", day(8), None), ("i", "b", day(4), day(4)), ("j", "b", day(5), day(30))]
    members = spark.createDataFrame(rows, "index_code string, symbol string, in_date date, out_date date")
    days = spark.createDataFrame([(day(n),) for n in (1, 2, 3, 4, 8, 9)], "trade_date date")
    got = {(r.index_code, r.symbol, r.trade_date.day) for r in uni.membership_days(members, days).collect()}
    assert got == {("i", "a", n) for n in (1, 2, 3, 8, 9)} | {("j", "b", n) for n in (8, 9)}


def test_membership_days_of_overlapping_stays_need_no_comparison(spark):
    day = lambda d: dt.date(2024, 1, d)
    # Made-up stays: one within another, one that overlaps, one that follows, one repeated, one open.
    stays = [(1, 9), (2, 4), (8, 12), (12, 14), (12, 14), (20, None)]
    members = spark.createDataFrame([("000300", "600001", day(a), b and day(b)) for a, b in stays], "index_code string, symbol string, in_date date, out_date date")
    days = spark.createDataFrame([(day(d),) for d in range(1, 23)], "trade_date date")
    found = uni.membership_days(members, days)
    assert sorted(r.trade_date.day for r in found.collect()) == [*range(1, 14), 20, 21, 22]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()  # which would hold every day in memory


def test_missing_spans_match_a_plain_count(spark):
    days = [3, 4, 5, 8, 9, 10, 12]
    bars = {"a": [1, 4, 6, 9], "b": [12], "c": [3, 4, 5, 8, 9, 10, 12, 20], "d": [2]}
    want = set()
    for symbol, own in bars.items():
        for bar, after in zip(own, [*own[1:], None], strict=True):
            if gap := [d for d in days if d > bar and (after is None or d < after)]:
                want.add((symbol, day(bar), day(gap[0]), day(gap[-1]), len(gap), after and day(after)))
    rows = spark.createDataFrame([(s, day(d)) for s, own in bars.items() for d in own], "symbol string, trade_date date")
    got = uni.missing_spans(rows, spark.createDataFrame([(day(d),) for d in days], "trade_date date"))
    assert {tuple(r) for r in got.collect()} == want


def test_coverage_names_the_feed_that_the_merge_takes(spark, small_dir):
    covered = bar_jobs.quote_feed_coverage(spark, small_dir).where("source is not null").select("run_id", "symbol", "source")
    taken = bar_jobs.merge_fetch_sources(spark, small_dir).select("run_id", "symbol", "source").distinct()
    assert covered.count() == taken.count() > 0 and covered.subtract(taken).isEmpty()


def test_feed_comparison(spark):
    nan = float("nan")
    rows = [("sha", 2, "primary", 1, 10.0), ("a", 2, "primary", 2, 20.0), ("a", 2, "fallback", 1, 10.0), ("a", 3, "primary", 1, 4.0), ("a", 3, "fallback", 1, 8.0),
            ("a", 4, "primary", 1, 5.0), ("a", 4, "primary", 2, nan), ("a", 4, "fallback", 1, 5.0), ("a", 5, "primary", 1, 0.0), ("a", 5, "fallback", 1, 5.0),
            ("b", 2, "fallback", 1, 5.0)]
    feed = spark.createDataFrame([(s, day(d), c, c, c, c, c, c, f, dt.datetime(2024, 2, at)) for s, d, f, at, c in rows],
                                 "symbol string, trade_date date, open double, high double, low double, close double, volume double, amount double, source string, received_at timestamp")
    got = {tuple(r) for r in quality.compare_feeds(reduce_deliveries(normalized_deliveries(feed))).collect()}
    assert got == {("a", 2024, 4, 4, 2, 0.5, 1.25, 2.0), ("b", 2024, 0, 1, 0, None, None, None)}


def test_symbol_bars_are_the_clean_bars_of_those_symbols(spark, small_dir):
    bars = bar_jobs.daily_bars_view(spark, small_dir).select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    some = [r.symbol for r in bars.select("symbol").distinct().orderBy("symbol").limit(3).collect()]
    asked = [f" {some[0]} ", f"SH{some[1]}", f"sz{some[1]}", some[2], "none"]
    got = bar_jobs.symbol_bars(spark, small_dir, asked, "2021-01-04", "2021-12-31")
    want = bars.where(F.col("symbol").isin(some) & F.col("trade_date").between("2021-01-04", "2021-12-31"))
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    assert bar_jobs.symbol_bars(spark, small_dir, []).isEmpty()

    last = bar_jobs.latest_trading_date(spark, small_dir).where("index_code = '000300'").first().latest_date
    start, end = last - dt.timedelta(2000), last - dt.timedelta(20)
    members = bar_jobs.universe_history(spark, small_dir).where(F.col("trade_date").between(start, end)).select("symbol").distinct()
    default = bar_jobs.symbol_bars(spark, small_dir)
    want = bars.where(F.col("trade_date").between(start, end)).join(members, "symbol", "left_semi")
    assert default.count() == want.count() > 0 and default.exceptAll(want).isEmpty()

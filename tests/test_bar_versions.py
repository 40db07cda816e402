"""The history of bars gives back what cleaning would have given at any past moment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.plans import bar_jobs
from tickframe.sources import tables
from tickframe.sources.daily_bars import bars_known_at, clean_bars, value_history

COLUMNS = ["symbol", "trade_date", "source", *tables.BAR_VALUE_COLUMNS]
FEED = "symbol string, trade_date date, open double, high double, low double, close double, volume double, amount double, source string, received_at timestamp"
DAY = dt.date(2024, 3, 4)


def at(hour):
    return dt.datetime(2024, 3, 5, hour, tzinfo=dt.timezone.utc)


def delivery(hour, close, source="primary", day=DAY, symbol="600000"):
    return symbol, day, 1.0, 1.0, 1.0, close, 5.0, None, source, hour and at(hour)


def spans(spark, rows, day=DAY):
    found = value_history(spark.createDataFrame(rows, FEED)).where(F.col("trade_date") == day).orderBy("valid_from")
    hours = [F.hour(c).alias(c) for c in ("valid_from", "valid_to")]
    return [tuple(r) for r in found.select(*hours, "source", "close").collect()]


def test_values_that_return_start_a_new_span(spark):
    rows = [delivery(1, 2.0), delivery(2, 2.0), delivery(3, 2.5), delivery(3, 2.4), delivery(5, 2.0), delivery(5, 2.0), delivery(None, 9.0)]
    assert spans(spark, rows) == [(1, 3, "primary", 2.0), (3, 5, "primary", 2.5), (5, None, "primary", 2.0)]


def test_fallback_bars_end_when_the_symbol_gets_primary_ones(spark):
    other = DAY + dt.timedelta(1)
    rows = [delivery(1, 2.0, "fallback"), delivery(6, 3.0, "fallback"), delivery(4, 7.0, day=other, symbol=" sh600000"), delivery(2, 7.0, day=None)]
    assert spans(spark, rows) == [(1, 4, "fallback", 2.0)]
    assert spans(spark, rows, other) == [(4, None, "primary", 7.0)]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_past_moments_equal_cleaning_what_had_arrived(spark, request, folder):
    data = request.getfixturevalue(folder)
    feed = tables.bar_feed(spark, data).where("received_at is not null and source is not null").cache()
    versions = bar_jobs.bar_versions(spark, data).cache()
    first, last = feed.agg(F.min("received_at"), F.max("received_at")).first()
    for share in (0.0, 0.3, 0.9, 0.99, 1.0):
        moment = first + (last - first) * share
        then = clean_bars(feed.where(F.col("received_at") <= F.lit(moment))).select(*COLUMNS)
        known = bars_known_at(versions, moment).select(*COLUMNS)
        assert known.count() > 0
        assert known.exceptAll(then).count() == 0 and then.exceptAll(known).count() == 0
    newest = versions.where("valid_to is null").select(*COLUMNS)
    assert newest.exceptAll(clean_bars(feed).select(*COLUMNS)).count() == 0
    feed.unpersist()
    versions.unpersist()

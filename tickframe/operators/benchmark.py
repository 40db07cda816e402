"""Benchmark index alignment for stock bars.

The benchmark table has a fixed size (one row per index trading day), so it is
broadcast. Stock bars are aligned to it *as of* their date: the latest index
day at or before the bar's day. Spark SQL has no as-of join, so the alignment
is built on the calendar: every day of the index's span maps to the latest
index date at or before it, and that small map is broadcast to the bars with an
equi-join. The bars are never read a second time to build it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import nan_to_null
from ..functions.windows import Series

INDEXES = Series("index_code", "trade_date")


def index_panel(index_bars: DataFrame) -> DataFrame:
    """Index rows with NaN as NULL and forward-filled close, high, low and volume."""
    s = INDEXES
    df = index_bars.select("index_code", "trade_date",
                           *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close", "volume")])
    return df.withColumns({
        "fclose": s.forward_fill("close"), "fhigh": s.forward_fill("high"),
        "flow": s.forward_fill("low"), "fvolume": s.forward_fill("volume"),
    })


def calendar_asof_map(index_dates: DataFrame):
    """``(day, index_date)`` for every calendar day of the index's span, and the span's last day.

    ``index_date`` is the latest index date at or before ``day``. The map is
    built from the index alone (one row per calendar day, a few thousand rows
    for decades), so aligning bars never reads the bars a second time.
    """
    spark = index_dates.sparkSession
    lo, hi = index_dates.agg(F.min("trade_date"), F.max("trade_date")).first()
    if lo is None:
        return None, None
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    marks = index_dates.select(F.col("trade_date").alias("day"), F.col("trade_date").alias("_mark")).distinct()
    # The calendar is small and ordered once.
    calendar = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    date_map = days.join(marks, "day", "left").select(
        "day", F.last("_mark", ignorenulls=True).over(calendar).alias("index_date"))
    return date_map, hi


def attach_asof(bars: DataFrame, index_values: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``index_date`` and the index's ``columns`` as of each bar's date.

    ``index_values`` has one row per index ``trade_date`` and is broadcast; it
    is the fixed-size benchmark series. Bars after the index's last day take
    its last day; bars before its first day get NULL.
    """
    date_map, last_day = calendar_asof_map(index_values.select("trade_date"))
    if date_map is None:
        return bars.withColumn("index_date", F.lit(None).cast("date")).withColumns(
            {c: F.lit(None).cast("double") for c in columns})
    values = index_values.select(F.col("trade_date").alias("index_date"), *columns)
    keyed = bars.withColumn("_asof_day", F.least(F.col("trade_date"), F.lit(last_day)))
    return (keyed.join(F.broadcast(date_map), keyed["_asof_day"] == date_map["day"], "left")
                 .drop("_asof_day", "day")
                 .join(F.broadcast(values), "index_date", "left"))

"""One authoritative daily bar per symbol and trading day, from the raw bar feed.

The feed repeats each (symbol, day) many times: exact repeats, later re-sends,
revisions and fallback copies. Cleaning keeps, per symbol, only primary rows if
the symbol has any, and per (symbol, day) the latest delivery, ties going to the
greatest close, then volume, open, high, low and amount (nulls lowest).

The work is split so that skew cannot pile up in one task: deliveries are first
reduced per (symbol, day) with a map-side partial aggregate (a symbol fetched
thousands of times collapses to one row per day before any per-symbol shuffle),
and only the reduced rows are shuffled by symbol to decide primary against
fallback. The reduced form is also the state of the upserted table: merging new
deliveries is a union with the stored state followed by the same reduction, so
a later delivery can replace a bar but never remove one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import nan_to_null
from ..functions.text import normalize_symbol
from .tables import BAR_VALUE_COLUMNS

# Tie order for deliveries of the same bar: latest arrival, then these values, greatest first.
TIE_ORDER = ["received_at", "close", "volume", "open", "high", "low", "amount"]
DAILY_BAR_COLUMNS = ["symbol", "trade_date", *BAR_VALUE_COLUMNS, "source", "received_at", "n_deliveries"]
_BEST = f"struct<received_at: timestamp, {', '.join(f'{c}: double' for c in TIE_ORDER[1:])}, source: string>"
#: What :func:`reduce_deliveries` returns.
STATE_SCHEMA = f"symbol string, trade_date date, n_deliveries bigint, best_primary {_BEST}, best_fallback {_BEST}"


def normalized_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows with the symbol normalized, NaN as NULL and undated rows dropped."""
    return feed.select(
        normalize_symbol("symbol").alias("symbol"),
        "trade_date",
        *[nan_to_null(c).alias(c) for c in BAR_VALUE_COLUMNS],
        "source",
        "received_at",
    ).where(F.col("trade_date").isNotNull())


def _best(is_primary: bool):
    row = F.struct(*TIE_ORDER, "source")
    cond = F.col("source") == "primary"
    return F.max(F.when(cond if is_primary else ~cond, row))


def reduce_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per (symbol, trade_date): delivery count and the best primary and fallback rows."""
    return deliveries.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        _best(True).alias("best_primary"),
        _best(False).alias("best_fallback"),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine reduced states; associative and idempotent on the chosen rows."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("symbol", "trade_date").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.max("best_primary").alias("best_primary"),
        F.max("best_fallback").alias("best_fallback"),
    )


def by_symbol(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by the series key (``symbol`` unless given) into ``spark.sql.shuffle.partitions`` parts.

    Every later window over the series (choosing the feed, forward fills,
    indicators) reuses this partitioning, so a whole chain costs this one
    shuffle. Its partition count is explicit: sized for the cluster and not
    merged away by adaptive execution on a small input, which would leave the
    window work on one core.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *(keys or ("symbol",)))


def bars_from_state(state: DataFrame) -> DataFrame:
    """Choose the primary series of a symbol if it has one, else its fallback series."""
    state = by_symbol(state)
    has_primary = F.max(F.col("best_primary").isNotNull().cast("int")).over(Window.partitionBy("symbol")) == 1
    chosen = F.when(has_primary, F.col("best_primary")).otherwise(F.col("best_fallback"))
    picked = state.select("symbol", "trade_date", "n_deliveries", chosen.alias("bar"))
    return picked.where(F.col("bar").isNotNull()).select(
        "symbol", "trade_date",
        *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUE_COLUMNS],
        F.col("bar.source").alias("source"),
        F.col("bar.received_at").alias("received_at"),
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
    )


def clean_bars(feed: DataFrame) -> DataFrame:
    """The daily bars table computed from a complete feed."""
    return bars_from_state(reduce_deliveries(normalized_deliveries(feed)))


def bar_symbols(feed: DataFrame) -> DataFrame:
    """Distinct symbols of the daily bars table without building it.

    Every normalized symbol with a dated delivery keeps at least one bar, so the
    set equals the symbols of :func:`clean_bars`.
    """
    return normalized_deliveries(feed).select("symbol").distinct()


def value_history(feed: DataFrame) -> DataFrame:
    """Every bar's values over time: one row per (symbol, trade_date) and unbroken span of equal values.

    At any moment from ``valid_from`` up to, not including, ``valid_to`` (null: still valid), cleaning
    the deliveries received by then gives these values. A symbol's fallback bars end when its first
    primary row arrives. Deliveries without an arrival time are never known, so they are left out.
    """
    deliveries = normalized_deliveries(feed).where("received_at is not null and source is not null")
    is_primary = F.col("source") == "primary"
    # Repeats collapse before anything is ordered: one row per bar, feed and arrival.
    arrivals = deliveries.groupBy("symbol", "trade_date", is_primary.alias("_primary"), "received_at").agg(
        F.max(F.struct(*TIE_ORDER[1:], "source")).alias("_bar"))
    in_time = Window.partitionBy("symbol", "trade_date", "_primary").orderBy("received_at")
    last = F.lag("_bar").over(in_time)
    changes = arrivals.withColumn("_last", last).where(~F.col("_bar").eqNullSafe(F.col("_last")))
    spans = changes.withColumn("_until", F.lead("received_at").over(in_time))
    # One row per symbol; only fallback bars need it.
    takeover = deliveries.where(is_primary).groupBy("symbol").agg(F.min("received_at").alias("_takeover"))
    fallback = spans.where("not _primary").join(takeover, "symbol", "left").where("_takeover is null or received_at < _takeover")
    fallback = fallback.withColumn("_until", F.least("_until", "_takeover")).drop("_takeover")
    return spans.where("_primary").unionByName(fallback).select(
        "symbol", "trade_date", F.col("received_at").alias("valid_from"), F.col("_until").alias("valid_to"), F.col("_bar.source").alias("source"),
        *[F.col(f"_bar.{c}").alias(c) for c in BAR_VALUE_COLUMNS])


def bars_known_at(versions: DataFrame, moment) -> DataFrame:
    """The daily bars as they were known at ``moment``, from the rows of :func:`value_history`."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")

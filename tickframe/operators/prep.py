"""Preparing labelled panels for model fitting: folds, weights, imputation, scaling, splits.

Statistics are fitted on training rows only and applied to every row. The
fitted values (one median or percentile per feature) are a handful of numbers,
so they are brought to the driver and applied as literals, the way a fitted
pyspark.ml model applies its parameters. Global orders (dates, recency) use the
bucketed positions of :mod:`tickframe.functions.ordinal`, never a window over
the whole panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import finite
from ..functions.ordinal import with_positions
from ..functions.quantiles import approx_column_percentiles, column_percentiles

CLIP = 1e10
N_FOLDS = 10


def _finite(features: list[str]) -> dict[str, Column]:
    return {f: finite(f) for f in features}


def _medians(spark, features: list[str], found: dict) -> DataFrame:
    rows = [(f, float(found[f][1][0]), found[f][0]) if f in found else (f, 0.0, 0) for f in features]
    return spark.createDataFrame(rows, "feature string, median double, n_values bigint")


def feature_medians(train: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, median, n_values)``: exact median of each feature's finite training values, 0 if none."""
    found = column_percentiles(train, _finite(features), [0.5])
    return _medians(train.sparkSession, features, found.get(None, {}))


def approx_feature_medians(train: DataFrame, features: list[str], accuracy: int = 10000) -> DataFrame:
    """Like :func:`feature_medians`, with a median whose rank is within ``n / accuracy`` of exact."""
    return _medians(train.sparkSession, features, approx_column_percentiles(train, _finite(features), [0.5], accuracy))


def medians_dict(medians: DataFrame) -> dict[str, float]:
    return {r["feature"]: float(r["median"]) for r in medians.collect()}


def sanitize(df: DataFrame, medians: dict[str, float], clip: float = CLIP) -> DataFrame:
    """Infinities to NULL, NULL to the training median, then clip to ``[-clip, clip]``."""
    return df.withColumns({
        f: F.least(F.greatest(F.coalesce(finite(f), F.lit(float(m))), F.lit(-clip)), F.lit(clip))
        for f, m in medians.items()})


def robust_scale_params(train: DataFrame, features: list[str], lo: float = 0.05,
                        hi: float = 0.95) -> dict[str, tuple[float, float]]:
    """Per feature, ``(center, range)``: the median and the ``hi - lo`` percentile range (0 becomes 1)."""
    return scale_params(column_percentiles(train, _finite(features), [0.5, lo, hi]).get(None, {}), features)


def scale_params(found: dict, features: list[str]) -> dict[str, tuple[float, float]]:
    """``(center, range)`` of each feature from its median, low and high percentile; (0, 1) without values."""
    params = {}
    for f in features:
        _, (center, low, high) = found.get(f, (0, (0.0, 0.0, 0.0)))
        params[f] = (float(center), float(high - low) or 1.0)
    return params


def robust_scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({f: (F.col(f) - F.lit(c)) / F.lit(r) for f, (c, r) in params.items()})


def recency_weights(rows: DataFrame, lo: float = 0.9, hi: float = 1.1, by: Sequence[str] = ()) -> DataFrame:
    """Linear weights by position in (trade_date, symbol) order, within each group of ``by``: ``lo`` first, ``hi`` last."""
    ranked = with_positions(rows, list(by), F.unix_date("trade_date"),
                            [F.col("trade_date"), F.col("symbol")], pos_col="_i", total_col="_n")
    weight = F.when(F.col("_n") <= 1, F.lit(lo)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * F.col("_i") / (F.col("_n") - 1))
    return ranked.withColumn("weight", weight.cast("double")).drop("_i", "_n")


def walk_forward_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Expanding-window folds over the distinct dates of ``rows``.

    ``rows`` holds ``symbol, trade_date, horizon_date`` (the date ``h`` bars
    later). With n dates and ``size = n // (n_folds + 1)``, fold k validates
    positions ``[n - (n_folds - k) size, n - (n_folds - 1 - k) size)`` and
    trains on earlier dates whose horizon ends before the first validation date.
    """
    dates = rows.select("trade_date").distinct()
    # The calendar of distinct dates is small (one row per trading day of the history).
    calendar = Window.orderBy("trade_date")
    dates = dates.select("trade_date", (F.row_number().over(calendar) - 1).alias("pos"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("n_dates"))
    size = F.floor(F.col("n_dates") / (n_folds + 1))
    folds = (dates.where(F.col("pos") == 0)
             .select(F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold"),
                     F.col("n_dates"), size.alias("size")))
    folds = folds.select("fold", (F.col("n_dates") - (n_folds - F.col("fold")) * F.col("size")).alias("valid_start"),
                         (F.col("n_dates") - (n_folds - 1 - F.col("fold")) * F.col("size")).alias("valid_end"))
    folds = folds.join(dates.select(F.col("pos").alias("valid_start"), F.col("trade_date").alias("valid_date")),
                       "valid_start", "left")
    tagged = rows.join(F.broadcast(dates.select("trade_date", "pos")), "trade_date")
    per_fold = tagged.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    per_fold = per_fold.join(F.broadcast(folds), "fold")
    valid = (F.col("pos") >= F.col("valid_start")) & (F.col("pos") < F.col("valid_end"))
    train = (F.col("pos") < F.col("valid_start")) & (F.col("horizon_date") < F.col("valid_date"))
    role = F.when(valid, "valid").when(train, "train")
    return per_fold.withColumn("role", role).where(F.col("role").isNotNull()).select(
        F.col("fold").cast("int").alias("fold"), "symbol", "trade_date", "role")


def _hash_order(seed: int, keys: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *keys)


def stratified_split(rows: DataFrame, keys: list[str], label: str = "label", test_share: float = 0.2,
                     seed: int = 2025) -> DataFrame:
    """Mark ``ceil(test_share n)`` rows 'test' and the rest 'train', keeping class shares.

    Each class gets ``floor(test_share n_c)`` test rows, and the classes with the
    largest remainders one more, until the total is reached. Rows are chosen by a
    seeded hash of their key, so the split is repeatable.
    """
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    exact = F.col("_nc") * test_share
    counts = counts.withColumns({"_base": F.floor(exact), "_rem": exact - F.floor(exact),
                                 "_total": F.sum("_nc").over(Window.partitionBy())})
    counts = counts.withColumn("_extra_needed",
                               F.ceil(F.col("_total") * test_share) - F.sum("_base").over(Window.partitionBy()))
    by_rem = Window.orderBy(F.col("_rem").desc(), F.col(label))
    counts = counts.withColumn("_take", F.col("_base") + (F.row_number().over(by_rem) <= F.col("_extra_needed")).cast("int"))
    h = _hash_order(seed, keys)
    ranked = with_positions(rows.withColumn("_h", h), [label], F.shiftright(F.col("_h"), 54),
                            [F.col("_h"), *[F.col(k) for k in keys]], pos_col="_pos", total_col=None)
    ranked = ranked.join(F.broadcast(counts.select(label, "_take")), label)
    return ranked.withColumn("role", F.when(F.col("_pos") < F.col("_take"), "test").otherwise("train")).drop(
        "_h", "_pos", "_take")



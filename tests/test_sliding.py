"""Sliding statistics computed in batches against Spark's own frames."""

from __future__ import annotations

import math
import random

import pytest

from tickframe.functions.layers import layered
from tickframe.functions.windows import Series
from tickframe.plans.features import stock_feature_panel


def _statistics(df, s: Series):
    df = df.withColumns({"before": s.lag("x"), "n": s.rows_so_far().cast("double")})
    df = df.withColumns({
        "lag_3": s.lag("x", 3), "filled": s.forward_fill("x"), "total": s.running_sum("x"), "peak": s.running_max("x"),
        "mean": s.strict_mean("x", 4), "mean_before": s.strict_mean_before("x", 3), "mean_offset": s.strict_mean_offset("x", 3, 2),
        "sum": s.strict_sum("x", 4), "std": s.strict_std("x", 5), "min": s.strict_min("x", 3), "max": s.strict_max("x", 3),
        "median": s.strict_median("x", 4), "partial_mean": s.partial_mean("x", 4), "partial_std": s.partial_std("x", 4),
        "slope": s.strict_slope("x", 4, "n"), "skew": s.strict_skew("x", 5), "autocorr": s.strict_lag1_autocorr("x", "before", 5),
        "rank": s.strict_pct_rank("x", 6)})
    df = s.add_median_abs_dev(df, "x", 4, "median_dev")
    df = s.add_mean_abs_dev(df, "x", 4, "mean_dev")
    return s.add_ewm(df, {"ewm": "full"}, {"ewm": 12})


@pytest.mark.parametrize("batch", [7, 10000])
def test_batches_give_what_sliding_frames_give(spark, batch):
    pick = random.Random(5)
    # Made-up series: short ones, one over many batches, gaps, constant stretches and infinities.
    rows = [(f"s{i}", day, None if pick.random() < 0.05 else math.inf if pick.random() < 0.01 else float(pick.choice([3, 3, 3, 5, 8, 13])), pick.random())
            for i, n in enumerate([1, 2, 60, 5, 9, 200]) for day in range(n)]
    df = spark.createDataFrame(rows, "k string, t int, x double, full double")
    s = Series("k", "t")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = layered(df, [_statistics], s).orderBy("k", "t").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    want = _statistics(df, s)
    assert want.columns and set(want.columns) == set(got[0].asDict())
    for a, b in zip(got, want.orderBy("k", "t").collect(), strict=True):
        for name in want.columns:
            assert a[name] == b[name] or a[name] == pytest.approx(b[name], rel=1e-12, nan_ok=True), (name, a, b)


def test_the_stock_panel_needs_few_windows(spark, tiny_dir):
    panel = stock_feature_panel(spark, tiny_dir)
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") <= 8  # one per sliding frame and dependency before

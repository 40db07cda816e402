"""Hand-worked values for the edge cases of the definitions, on small frames built here."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickframe.functions.quantiles import column_percentiles
from tickframe.functions.windows import Series, add_ewm
from tickframe.operators import indicators as ind
from tickframe.operators import labels as lab
from tickframe.operators import momentum as mom
from tickframe.operators import prep
from tickframe.operators import ranking as rk
from tickframe.operators.commentary import commentary_lines, keyword_summary, tag_lines

START = dt.date(2020, 1, 1)
S = Series("symbol", "trade_date")


def bars(spark, closes, volumes=None, highs=None, lows=None, symbol="000001"):
    volumes = volumes or [100.0] * len(closes)
    highs = highs or [c + 0.5 if c is not None else None for c in closes]
    lows = lows or [c - 0.5 if c is not None else None for c in closes]
    rows = [(symbol, START + dt.timedelta(days=i), c, h, lo, c, v)
            for i, (c, h, lo, v) in enumerate(zip(closes, highs, lows, volumes))]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, "
                                     "close double, volume double")
    return ind.prepare(df)


def column(df, name):
    return [r[name] for r in df.orderBy("trade_date").select(name).collect()]


def test_ewm_is_adjusted_and_unseeded(spark):
    df = add_ewm(bars(spark, [1.0, 2.0, 3.0]), S, {"e": "fclose"}, {"e": 3})
    assert column(df, "e") == pytest.approx([1.0, 5 / 3, 17 / 7])


def test_ewm_crosses_block_boundaries(spark):
    rng = np.random.default_rng(3)
    x = [float(v) for v in 100 + rng.normal(size=1300).cumsum()]
    got = column(add_ewm(bars(spark, x), S, {"e": "fclose"}, {"e": 26}, block=512), "e")
    b = 1 - 2 / 27
    want, num, den = [], 0.0, 0.0
    for v in x:
        num, den = num * b + v, den * b + 1
        want.append(num / den)
    assert got == pytest.approx(want, rel=1e-10)


def test_obv_signs_volume_by_close_direction(spark):
    df = ind.add_obv(bars(spark, [10.0, 11.0, 11.0, 9.0], [100.0, 200.0, 300.0, 400.0]))
    assert column(df, "obv") == [0.0, 200.0, 200.0, -200.0]


def test_percent_rank_averages_ties(spark):
    df = bars(spark, [1.0, 2.0, 2.0, 3.0, 2.0])
    df = df.withColumn("r", S.strict_pct_rank("fclose", 5))
    assert column(df, "r")[-1] == pytest.approx(0.6)
    assert column(df, "r")[:4] == [None] * 4


def test_flat_series(spark):
    df = bars(spark, [10.0] * 70, highs=[10.0] * 70, lows=[10.0] * 70)
    for step in (ind.add_rsi, ind.add_cci, ind.add_volatility, mom.add_momentum_slope, mom.add_return_shape,
                 mom.add_new_high_low):
        df = step(df)
    last = df.orderBy(F.col("trade_date").desc()).first()
    assert last["rsi"] == pytest.approx(100 / 3, abs=0.01)
    assert last["rsi_raw"] == 0.0
    assert last["cci"] == 0.0
    assert last["vol_ratio"] == 1.0
    assert last["slope_20"] == 0.0
    assert last["skew_20"] == 0.0
    assert last["autocorr_20"] is None
    highs = column(df, "new_high_20")
    assert highs[:19] == [0] * 19 and highs[19:] == [1] * 51
    assert column(df, "new_low_20")[19:] == [1] * 51


def test_single_bar(spark):
    df = bars(spark, [10.0], highs=[11.0], lows=[9.5])
    for step in (ind.add_moving_averages, ind.add_bollinger, ind.add_atr, ind.add_obv, ind.add_macd):
        df = step(df)
    row = df.first()
    assert row["ma_5"] == 10.0 and row["bb_upper"] is None and row["bb_lower"] is None
    assert row["atr"] == pytest.approx(1.5) and row["obv"] == 0.0 and row["macd"] == 0.0


def test_zero_volume_change_is_infinite(spark):
    df = ind.add_volume_change_lags(bars(spark, [1.0, 1.0, 1.0], [0.0, 0.0, 5.0]), n=1)
    assert column(df, "vol_chg_1") == [0.0, 0.0, math.inf]


def test_threshold_labels(spark):
    rows = [(0.11, -0.09), (0.11, -0.10), (0.10, 0.0), (-0.05, -0.05)]
    df = spark.createDataFrame(rows, "fwd_ret double, drawdown double").withColumn("label", lab.threshold_label())
    assert [r["label"] for r in df.collect()] == [1, None, None, 0]


def test_forward_outcomes_drop_short_histories(spark):
    df = lab.add_forward_outcomes(bars(spark, [float(i + 1) for i in range(14)]))
    assert df.where(F.col("fwd_ret").isNotNull()).count() == 0
    df = lab.add_forward_outcomes(bars(spark, [float(i + 1) for i in range(15)]))
    first = df.orderBy("trade_date").first()
    assert first["fwd_ret"] == pytest.approx(14.0) and first["drawdown"] == pytest.approx(1.0)


@pytest.mark.parametrize("scores,weighted", [((0.2, 0.4, 0.6), 0.52), ((0.4, 0.6), 0.56), ((0.6,), 0.6)])
def test_recency_weighted_scores(spark, scores, weighted):
    rows = [("000001", START + dt.timedelta(days=i), s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "symbol string, signal_date date, score double")
    out = rk.weighted_recent(df, ["symbol"]).first()
    assert out["weighted_score"] == pytest.approx(weighted)
    assert out["d1_score"] == pytest.approx(scores[0])
    assert out["d1_date"] == "01-01"
    if len(scores) < 3:
        assert out["d3_score"] is None


def test_walk_forward_fold_sizes(spark):
    rows = [("000001", START + dt.timedelta(days=i), START + dt.timedelta(days=i + 1)) for i in range(25)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, horizon_date date")
    folds = prep.walk_forward_folds(df).groupBy("fold", "role").count().collect()
    counts = {(r["fold"], r["role"]): r["count"] for r in folds}
    assert counts[(0, "valid")] == 2 and counts[(0, "train")] == 4
    assert counts[(9, "train")] == 22 and counts[(9, "valid")] == 2


def test_walk_forward_purges_training_horizons(spark):
    rows = [("000001", START + dt.timedelta(days=i), START + dt.timedelta(days=i + 3)) for i in range(44)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, horizon_date date")
    out = prep.walk_forward_folds(df).collect()
    valid_start = {}
    for r in out:
        if r["role"] == "valid":
            valid_start[r["fold"]] = min(valid_start.get(r["fold"], r["trade_date"]), r["trade_date"])
    for r in out:
        if r["role"] == "train":
            assert r["trade_date"] + dt.timedelta(days=3) < valid_start[r["fold"]]


def test_recency_weights_span(spark):
    rows = [(f"{i:06d}", START + dt.timedelta(days=i // 3)) for i in range(11)]
    out = prep.recency_weights(spark.createDataFrame(rows, "symbol string, trade_date date"))
    weights = [r["weight"] for r in out.orderBy("trade_date", "symbol").collect()]
    assert weights == pytest.approx([0.9 + 0.2 * i / 10 for i in range(11)])
    single = prep.recency_weights(spark.createDataFrame(rows[:1], "symbol string, trade_date date")).first()
    assert single["weight"] == pytest.approx(0.9)


def test_stratified_split_keeps_class_shares(spark):
    rows = [("000300", START + dt.timedelta(days=i), int(i % 3 == 0)) for i in range(101)]
    df = spark.createDataFrame(rows, "index_code string, trade_date date, label int")
    out = prep.stratified_split(df, ["index_code", "trade_date"]).collect()
    tests = [r for r in out if r["role"] == "test"]
    assert len(tests) == math.ceil(0.2 * 101)
    for label in (0, 1):
        n_c = sum(1 for r in rows if r[2] == label)
        t_c = sum(1 for r in tests if r["label"] == label)
        assert abs(t_c - 0.2 * n_c) < 1
    again = prep.stratified_split(df, ["index_code", "trade_date"]).where("role = 'test'").collect()
    assert sorted(r["trade_date"] for r in again) == sorted(r["trade_date"] for r in tests)


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {"a": np.round(rng.normal(size=30001), 2), "b": rng.normal(size=4), "c": np.zeros(50)}
    groups["a"][:12000] = 0.0
    rows = [(g, float(v), float(v) ** 3 * 1e9 if i % 3 else None) for g, vals in groups.items() for i, v in enumerate(vals)]
    rows.append(("d", None, None))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    probs = [0.05, 0.5, 0.95, 1.0]
    for accuracy in (1000, 7):  # a coarse sketch leaves most values inside the brackets
        got = column_percentiles(df, {"x": F.col("x"), "y": F.col("y")}, probs, "g", accuracy)
        assert set(got) == set(groups)
        for g in groups:
            for i, column in enumerate("xy", start=1):
                vals = [r[i] for r in rows if r[0] == g and r[i] is not None]
                n, found = got[g][column]
                assert n == len(vals) and found == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12, abs=1e-12)
    whole = column_percentiles(df, {"x": F.col("x")}, [0.5])
    assert whole == {None: {"x": (30055, [np.median(np.concatenate(list(groups.values())))])}}
    assert column_percentiles(df.where("g = 'd'"), {"x": F.col("x")}, [0.5]) == {}


def test_rows_count_in_each_of_their_groups(spark):
    rng = np.random.default_rng(8)
    rows = [([g for g in range(3) if i % 5 >= g], None if i % 4 == 0 else float(x)) for i, x in enumerate(rng.normal(size=3000))]
    df = spark.createDataFrame(rows, "groups array<int>, x double")
    fill = {0: [0.5], 2: [-7.0]}
    known, filled = (column_percentiles(df, {"x": F.col("x")}, [0.05, 0.5], "groups", fill=f) for f in (None, fill))
    assert set(known) == {0, 1, 2} and set(filled) == {0, 2}
    for found, value in ((known, lambda g, x: x), (filled, lambda g, x: fill[g][0] if x is None else x)):
        for g in found:
            want = [v for groups, x in rows if g in groups and (v := value(g, x)) is not None]
            assert found[g]["x"] == (len(want), pytest.approx(list(np.quantile(want, [0.05, 0.5]))))


def test_percentile_outside_its_bracket_is_found(spark, monkeypatch):
    from tickframe.functions import quantiles

    sketch = quantiles._sketch

    def wrong(*args):  # a sketch that brackets only the smallest values
        return [(g, [{"n": s["n"], "q": s["q"][:2] + s["q"][:1] * (len(s["q"]) - 2)} for s in stats]) for g, stats in sketch(*args)]

    monkeypatch.setattr(quantiles, "_sketch", wrong)
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("x"))
    assert column_percentiles(df, {"x": F.col("x")}, [0.25, 0.5]) == {None: {"x": (1000, [250.75, 500.5])}}


def test_commentary_lines_trim_and_count(spark):
    # Made-up commentary text with CRLF line ends, tabs and ideographic spaces.
    text = "标题\r\n　　🚀 600001 买入 仓位 9\r\n\t  \n短\n" + "\n".join(f"第{i}行内容很长" for i in range(35))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    lines = commentary_lines(docs).orderBy("line_no").collect()
    assert [r["doc_id"] for r in lines] == [1] * 30
    assert lines[0]["line"] == "🚀 600001 买入 仓位 9"
    assert lines[0]["n_more"] == 6
    tags = tag_lines(commentary_lines(docs)).orderBy("line_no").first()
    assert tags["tag"] == "buy"
    summary = keyword_summary(docs).collect()
    assert [(r["doc_id"], r["summary"], r["n_lines"]) for r in summary] == [(1, "🚀 600001 买入 仓位 9", 1)]


def test_normalize_bars_renames_and_coerces(spark):
    from tickframe.sources.tables import normalize_bars
    # Made-up delivery with the original service's column names and some bad values.
    rows = [("2024-01-02", "10", "11", "9", "10.5", "1200"), ("2024/01/03", "--", "11", "9", "x", ""),
            ("not a date", "1", "1", "1", "1", "1")]
    df = spark.createDataFrame(rows, "`日期` string, `开盘` string, `最高` string, `最低` string, `收盘` string, `成交量` string")
    out = normalize_bars(df).orderBy("trade_date").collect()
    assert [r["trade_date"] for r in out] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert out[0]["close"] == 10.5 and out[1]["open"] is None and out[1]["volume"] is None
    with pytest.raises(ValueError, match="收盘"):
        normalize_bars(df.drop("收盘"))
    english = df.toDF("date", "open", "high", "low", "close", "volume").selectExpr("'x' extra", "volume", "close", "' a' symbol", "open", "high", "low", "date")
    again = normalize_bars(english, keep=("symbol",))
    assert again.columns == ["symbol", *normalize_bars(df).columns]
    assert again.drop("symbol").orderBy("trade_date").collect() == out and again.first().symbol == " a"
    with pytest.raises(ValueError, match="symbol"):
        normalize_bars(df, keep=("symbol",))
    odd = english.selectExpr("symbol", "date", "'Infinity' open", "'NaN' high", "'-Infinity' low", "'10d' close", "'1.5E3' volume")
    assert tuple(normalize_bars(odd).first())[1:] == (float("inf"), None, float("-inf"), None, 1500.0)


def test_scan_bars_filters_symbols_and_dates(spark, small_dir):
    from tickframe.sources.tables import scan_bars
    out = scan_bars(spark, small_dir, ["610002"], "2020-01-01", "2020-12-31")
    rows = out.select("symbol", "trade_date").distinct().collect()
    assert rows and all(r["symbol"] == "610002" and r["trade_date"].year == 2020 for r in rows)


def test_steps_share_windows_as_far_as_their_inputs_allow(spark):
    from tickframe.functions.layers import layered, takes
    df = bars(spark, [1.0, 2.0, 3.0, 4.0])
    steps = [lambda d: d.withColumns({"a": S.lag("fclose")}), lambda d: d.withColumn("b", S.partial_mean("fclose", 2)),
             takes("a", "b")(lambda d: d.withColumn("_c", F.col("a") + F.col("b")).withColumn("d", S.lag("_c")).drop("_c"))]
    out = layered(df, steps)
    assert "_c" not in out.columns
    assert column(out, "d") == [None, None, 1.0 + 1.5, 2.0 + 2.5]
    def windows(frame):
        return frame._jdf.queryExecution().executedPlan().toString().count("Window [")
    assert windows(out) - windows(df) <= 2
    with pytest.raises(ValueError):
        layered(df, [lambda d: d.withColumn("a", F.lit(1))] * 2)


def test_scan_finds_symbols_in_any_spelling(spark, odd_dir):
    from tickframe.functions.text import normalize_symbol
    from tickframe.sources.tables import bar_feed, scan_bars

    raw = bar_feed(spark, odd_dir).withColumn("plain", normalize_symbol("symbol"))
    symbol = raw.where("symbol <> plain").first().plain
    want = raw.where((F.col("plain") == symbol) & F.col("trade_date").between("2023-01-01", "2023-12-31")).count()
    assert scan_bars(spark, odd_dir, [symbol], "2023-01-01", "2023-12-31").count() == want > 0

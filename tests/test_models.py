"""Boosted-tree fitting on a planted signal, split-count importance, and save/reload."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickframe.plans import model_jobs

FEATURES = ["signal", "noise_a", "noise_b"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(17)
    n = 600
    signal = rng.normal(size=n)
    rows = [(f"{i % 40:06d}", int(i), float(s), float(a), float(b), int(s > 0))
            for i, (s, a, b) in enumerate(zip(signal, rng.normal(size=n), rng.normal(size=n)))]
    return spark.createDataFrame(rows, "symbol string, t int, signal double, noise_a double, noise_b double, label int")


def test_forecast_has_a_row_for_an_index_without_history(spark, tmp_path):
    import datetime as dt

    from tickframe.plans.model_jobs import forecast_index

    rows = [("000300", dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 5.0) for d in (2, 3, 4)] + [("000905", dt.date(2024, 1, 2), *[None] * 5)]
    schema = "index_code string, trade_date date, open double, high double, low double, close double, volume double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/index_bars.parquet")
    got = {r.index_code: r for r in forecast_index(spark, str(tmp_path)).collect()}
    assert set(got) == {"000300", "000905"} and got["000905"].latest_date is None
    assert got["000300"].latest_date == dt.date(2024, 1, 4) and got["000300"].prob_up is None


def test_recent_bars_are_scored_by_a_saved_model_and_logged(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="scores-")
    model_jobs.train_stock_model(spark, tiny_dir, trees=2, model_dir=f"{folder}/model")
    runs = [model_jobs.score_recent_bars(spark, tiny_dir, model_dir=f"{folder}/model", log_dir=f"{folder}/log") for _ in range(2)]
    first, second = (sorted(map(tuple, run.collect())) for run in runs)
    assert first == second and all(0 <= r[3] <= 1 for r in first)
    assert len({r[:3] for r in first}) == len(first) > 0
    assert spark.read.parquet(f"{folder}/log").count() == 2 * len(first)
    assert all(0 <= (r[0] - r[2]).days <= 60 for r in first)


def test_rank_correlations_are_computed_without_storing_the_panel(spark, monkeypatch):
    days = [(dt.date(2024, 1, d), float(i), 0.0, 0.0) for d in (2, 3) for i in range(4)]
    panel = spark.createDataFrame(days, "trade_date date, fwd_ret double, drawdown double, benchmark_ret double")
    panel = panel.select("*", *[F.col("fwd_ret").alias(f) for f in model_jobs.STOCK_FEATURES])
    monkeypatch.setattr(model_jobs, "labelled_panel", lambda *args, **kw: panel)
    monkeypatch.setattr(model_jobs, "materialize", lambda df, name: pytest.fail(f"{name} is stored"))
    assert {(r.n_dates, round(r.mean_ic, 9)) for r in model_jobs.feature_rank_ic(spark, "").collect()} == {(2, 1.0)}


def test_only_rows_to_fit_or_score_are_stored(spark, monkeypatch):
    day = dt.date(2024, 1, 2)
    panel = spark.createDataFrame([("labelled", day, 1), ("unclear", day, None), ("newest", None, None)], "symbol string, horizon_date date, label int")
    fitted = []
    monkeypatch.setattr(model_jobs, "labelled_panel", lambda *args, **kw: panel)
    monkeypatch.setattr(model_jobs, "fit_final_model", lambda rows, *args: fitted.append({r.symbol for r in rows.collect()}))
    monkeypatch.setattr(model_jobs.mdl, "split_counts", lambda *args: None)
    model_jobs.train_stock_model(spark, "")
    model_jobs._panel_and_model(spark, "", 1, None)
    assert fitted == [{"labelled"}, {"labelled", "newest"}]
    saved, _ = model_jobs._panel_and_model(spark, "", 1, "a saved model")
    assert [r.symbol for r in saved.collect()] == ["newest"]

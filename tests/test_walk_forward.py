"""Walk-forward jobs: models never see what they are tested on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.operators import universe as uni
from tickframe.plans import model_jobs, outcome_jobs
from tickframe.plans.bar_jobs import universe_history
from tickframe.sources import tables

FOLDS = 3


@pytest.fixture(scope="module")
def outcomes(spark, tiny_dir):
    return {(r.symbol, r.trade_date): r for r in outcome_jobs.stock_outcome_labels(spark, tiny_dir).collect()}


@pytest.fixture(scope="module")
def folds(spark, tiny_dir):
    return outcome_jobs.walk_forward_folds(spark, tiny_dir, FOLDS).collect()


def test_cross_validation_reports_each_fold(spark, tiny_dir, folds, outcomes, tmp_path):
    rows = model_jobs.cross_validate(spark, tiny_dir, trees=3, n_folds=FOLDS, predictions_dir=f"{tmp_path}/scores").collect()
    assert sorted(r.fold for r in rows) == list(range(FOLDS))
    scores = {(r.fold, r.symbol, r.trade_date): r.score for r in spark.read.parquet(f"{tmp_path}/scores").collect()}
    assert set(scores) == {(r.fold, r.symbol, r.trade_date) for r in folds if r.role == "valid"}
    for row in rows:
        sizes = [sum(r.fold == row.fold and r.role == role for r in folds) for role in ("train", "valid")]
        assert [row.n_train, row.n_valid] == sizes
        own = [(score, outcomes[key[1:]].label) for key, score in scores.items() if key[0] == row.fold]
        wins = [(a > b) + (a == b) / 2 for a, label in own if label == 1 for b, other in own if other == 0]
        assert row.valid_auc == pytest.approx(sum(wins) / len(wins))
        assert row.valid_accuracy == pytest.approx(sum((score > 0.5) == label for score, label in own) / len(own))
        assert 0 <= row.train_auc <= 1 and 0 <= row.win_rate <= 1


def test_backtest_scores_every_outcome_of_the_validation_dates(spark, tiny_dir, folds, outcomes, tmp_path):
    rows = {(r.fold, r.year): r for r in model_jobs.oof_backtest(spark, tiny_dir, trees=3, n_folds=FOLDS, predictions_dir=f"{tmp_path}/scores").collect()}
    dates = {(r.fold, r.trade_date) for r in folds if r.role == "valid"}
    wanted = {(fold, *key) for fold, date in dates for key in outcomes if key[1] == date}
    scored = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert {(r.fold, r.symbol, r.trade_date) for r in scored} == wanted and len(scored) == len(wanted)
    assert any(outcomes[key[1:]].label is None for key in wanted)
    assert set(rows) == {(fold, date.year) for fold, _, date in wanted}
    for (fold, year), row in rows.items():
        own = sorted((-r.score, r.symbol, r.trade_date) for r in scored if (r.fold, r.trade_date.year) == (fold, year))
        best = [outcomes[key[1:]] for key in own[:len(own) // 10]]
        gains = [r.fwd_ret - 0.0001 - r.benchmark_ret for r in best]
        assert (row.n_scored, row.num_trades) == (len(own), len(best))
        assert row.excess_return == pytest.approx(sum(gains) / len(gains) if gains else 0)
        assert row.win_rate == row.hit_rate == pytest.approx(sum(g > 0 for g in gains) / len(gains) if gains else 0)
        assert row.periods_per_year == 18


def test_no_outcome_reaches_validation(spark, tiny_dir, folds):
    ends = {(r.symbol, r.trade_date): r.horizon_date for r in outcome_jobs.labelled_bars(spark, tiny_dir).collect()}
    first = {fold: min(r.trade_date for r in folds if r.fold == fold and r.role == "valid") for fold in range(FOLDS)}
    assert all(ends[r.symbol, r.trade_date] < first[r.fold] for r in folds if r.role == "train")


def until(spark, source, target, last):
    """A copy of the tables without later bars."""
    for name in ("bar_feed", "index_bars", "index_members"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name != "index_members":
            rows = rows.where(F.col("trade_date").between(dt.date(2015, 1, 1), last))
        rows.write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_rankings_do_not_know_the_future(spark, tiny_dir, tmp_path):
    short = until(spark, tiny_dir, tmp_path / "short", dt.date(2018, 6, 29))
    longer = until(spark, tiny_dir, tmp_path / "long", dt.date(2018, 12, 31))
    found = {}
    for folder in (short, longer):
        rows = model_jobs.point_in_time_rankings(spark, folder, trees=3, models_dir=f"{folder}/models").collect()
        found[folder] = {(r.index_code, r.trade_date, r.symbol): r for r in rows}
        assert len(found[folder]) == len(rows) > 0
    early = {key: row for key, row in found[longer].items() if key[1] <= dt.date(2018, 6, 29)}
    strip = lambda rows: {key: (row.weighted_score, row.rank) for key, row in rows.items()}
    assert strip(early) == strip(found[short])

    # One row per member with a bar that day and 30 by then; ranks follow the scores.
    bars, counts = {}, {}
    for r in sorted(model_jobs.stored_panel(spark, longer).select("symbol", "trade_date").collect()):
        counts[r.symbol] = counts.get(r.symbol, 0) + 1
        bars[r.symbol, r.trade_date] = counts[r.symbol]
    years = {key[1].year for key in found[longer]}
    members = {tuple(r) for r in universe_history(spark, longer).collect() if r.trade_date.year in years}
    assert set(found[longer]) == {(i, d, s) for i, d, s in members if bars.get((s, d), 0) >= uni.MIN_BARS}
    outcomes = {(r.symbol, r.trade_date): r.fwd_ret for r in outcome_jobs.stock_outcome_labels(spark, longer).collect()}
    days = {}
    for key, row in found[longer].items():
        assert row.fwd_ret == outcomes.get((key[2], key[1])) and 0 <= row.weighted_score <= 1
        days.setdefault(key[:2], []).append(row)
    for rows in days.values():
        assert [r["rank"] for r in sorted(rows, key=lambda r: (-r.weighted_score, r.symbol))] == list(range(1, len(rows) + 1))
    assert tables.BENCHMARK_INDEX in {key[0] for key in days}


def test_fold_rows_are_weighted_without_storing_features_again(spark, monkeypatch):
    monkeypatch.setattr(model_jobs, "STOCK_FEATURES", ["x", "y"])
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(45)]
    # Made-up rows of two symbols, some without a value.
    rows = [(s, days[d], days[d + 1], d % 2, 0.1, 0.0, None if d % 7 == 0 else float(d), float(d * d)) for s in "ab" for d in range(44)]
    panel = spark.createDataFrame(rows, "symbol string, trade_date date, horizon_date date, label int, fwd_ret double, benchmark_ret double, x double, y double")
    stored, fitted = [], []
    keep = model_jobs.materialize
    monkeypatch.setattr(model_jobs, "materialize", lambda df, name: stored.append(name) or keep(df, name))
    monkeypatch.setattr(model_jobs.mdl, "fit", lambda train, *args, **kw: fitted.append(train.collect()))
    sizes, folds = model_jobs.fit_folds(panel, lambda fold: (fold.number, fold.train.count(), fold.valid.count()), n_folds=3, parallelism=1)
    assert sorted(stored) == ["fold_members", "folds"]
    roles = {(r.fold, r.role): r.n for r in folds.groupBy("fold", "role").agg(F.count("*").alias("n")).collect()}
    assert sizes == [(k, roles[k, "train"], roles[k, "valid"]) for k in range(3)]
    for (_, n, _), train in zip(sizes, fitted, strict=True):
        train.sort(key=lambda r: r.weight)
        assert [r.weight for r in train] == pytest.approx([0.9 + 0.2 * i / (n - 1) for i in range(n)])
        assert [r.is_stop for r in train] == [i >= n * 0.9 for i in range(n)]
        assert [r.y for r in train] == sorted(r.y for r in train)  # later rows weigh more
        assert sorted(r.x for r in train)[n // 2] == pytest.approx(0, abs=0.1) and None not in {r.x for r in train}

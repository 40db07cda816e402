"""Spark jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tickframe.plans import (bar_jobs, commentary_jobs, indicator_jobs, outcome_jobs, signal_jobs)
from tickframe.plans import sql as reference_sql

JOBS = {
    "clean_daily_bars": (bar_jobs.daily_bars_view, ["symbol", "trade_date"]),
    "bar_versions": (bar_jobs.bar_versions, ["symbol", "trade_date", "valid_from"]),
    "bar_quality_report": (bar_jobs.bar_quality_report, ["column_name"]),
    "qualify_symbols": (bar_jobs.qualify_symbols, ["symbol"]),
    "attach_member_names": (bar_jobs.attach_member_names, ["symbol"]),
    "latest_trading_date": (bar_jobs.latest_trading_date, ["index_code"]),
    "min_history_symbols": (bar_jobs.min_history_symbols, ["symbol"]),
    "moving_averages": (indicator_jobs.moving_averages, ["symbol", "trade_date"]),
    "bollinger_bands": (indicator_jobs.bollinger_bands, ["symbol", "trade_date"]),
    "average_true_range": (indicator_jobs.average_true_range, ["symbol", "trade_date"]),
    "on_balance_volume": (indicator_jobs.on_balance_volume, ["symbol", "trade_date"]),
    "fibonacci_levels": (indicator_jobs.fibonacci_levels, ["symbol", "trade_date"]),
    "market_regime": (indicator_jobs.market_regime, ["index_code", "trade_date"]),
    "benchmark_forward_return": (outcome_jobs.benchmark_forward_return, ["symbol", "trade_date"]),
    "asof_benchmark_close": (outcome_jobs.asof_benchmark_close, ["symbol", "trade_date"]),
    "stock_outcome_labels": (outcome_jobs.stock_outcome_labels, ["symbol", "trade_date"]),
    "label_distribution": (outcome_jobs.label_distribution, ["n_rows"]),
    "index_direction_labels": (outcome_jobs.index_direction_labels, ["index_code", "trade_date"]),
    "recency_weights": (outcome_jobs.recency_weights, ["symbol", "trade_date"]),
    "run_rankings": (signal_jobs.run_rankings, ["model_version", "run_date", "symbol"]),
    "top_k_picks": (signal_jobs.top_k_picks, ["model_version", "symbol"]),
    "bottom_k_picks": (signal_jobs.bottom_k_picks, ["model_version", "symbol"]),
    "minmax_normalize": (signal_jobs.minmax_normalize, ["model_version", "run_date", "symbol"]),
    "score_matrix": (signal_jobs.score_matrix, ["model_version", "run_date", "symbol"]),
    "candidate_digest": (signal_jobs.candidate_digest, ["model_version", "run_date"]),
    "run_score_summary": (signal_jobs.run_score_summary, ["model_version", "run_date"]),
    "classifier_metrics": (signal_jobs.classifier_metrics, ["model_version"]),
    "signal_backtest": (signal_jobs.signal_backtest, ["model_version", "year"]),
    "historical_top_picks": (signal_jobs.historical_top_picks, ["model_version", "signal_date"]),
    "commentary_lines": (commentary_jobs.commentary_lines, ["doc_id", "line_no"]),
    "relative_strength": (indicator_jobs.relative_strength, ["symbol", "trade_date"]),
    "feature_medians": (outcome_jobs.feature_medians, ["feature"]),
    "relative_momentum": (indicator_jobs.relative_momentum, ["symbol", "trade_date"]),
    "walk_forward_folds": (outcome_jobs.walk_forward_folds, ["fold", "symbol", "trade_date"]),
    "score_box_stats": (signal_jobs.score_box_stats, ["model_version", "run_date", "group_name"]),
    "score_histogram": (signal_jobs.score_histogram, ["model_version", "run_date", "kind", "bin"]),
    "ingest_quote_payloads": (bar_jobs.ingest_quote_payloads, ["payload_id", "position"]),
    "ingest_kline_payloads": (bar_jobs.ingest_kline_payloads, ["payload_id", "position"]),
    "keyword_summary": (commentary_jobs.keyword_summary, ["doc_id"]),
    "tag_commentary": (commentary_jobs.tag_commentary, ["doc_id", "line_no"]),
    "index_universe": (bar_jobs.index_universe, ["symbol"]),
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Dates and timestamps as naive UTC datetimes, whatever engine produced them."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            first = s.dropna().head(1)
            if len(first) and isinstance(first.iloc[0], (dt.date, dt.datetime)):
                out[c] = pd.to_datetime(s)
    return out


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str]) -> None:
    got, want = normalize(got), normalize(want)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    merged = want.merge(got, on=key, how="outer", suffixes=("_want", "_got"), indicator=True)
    assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
    for c in got.columns:
        if c in key:
            continue
        a, b = merged[f"{c}_want"], merged[f"{c}_got"]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            same = np.isclose(x, y, rtol=1e-6, atol=1e-9, equal_nan=True) | ((x == y) & np.isinf(x))
        else:
            same = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)).to_numpy() | (
                a.isna() & b.isna()).to_numpy()
        if not same.all():
            pytest.fail(f"{c}: {int((~same).sum())} rows differ, e.g.\n{merged.loc[~same, key + [f'{c}_want', f'{c}_got']].head(8)}")


def test_every_statement_is_checked():
    helpers = {"daily_bars", "member_names", "benchmark_returns", "signal_scores", "index_closes"}
    assert set(reference_sql.available()) - helpers == set(JOBS)


def test_index_universe_on_larger_tables(spark):
    from conftest import data_root
    data_dir = os.path.join(data_root(), "sf0.1")
    got = bar_jobs.index_universe(spark, data_dir).toPandas()
    want = duck(data_dir).execute(reference_sql.load("index_universe")).df()
    assert len(got) > 0
    assert_same(got, want, ["symbol"])

"""Risk figures, returns after picks and the record of advice, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics as st

import numpy as np
import pytest

from tickframe.operators import commentary
from tickframe.plans import commentary_jobs, outcome_jobs, signal_jobs
from tickframe.sources import tables


@pytest.fixture(scope="module", params=["tiny", "odd"])
def market(request, spark, tiny_dir, odd_dir):
    """The folder, and each symbol's (date, close, benchmark close) in order."""
    folder = tiny_dir if request.param == "tiny" else odd_dir
    series = {}
    for r in sorted(outcome_jobs.bars_and_benchmark(spark, folder).collect(), key=lambda r: r.trade_date):
        series.setdefault(r.symbol, []).append((r.trade_date, r.close, r.index_close))
    return folder, series


def good(*prices):
    return all(p is not None and math.isfinite(p) and p > 0 for p in prices)


def ratio(a, b):
    return a / b if b >= 1e-9 else None


def test_yearly_risk(spark, market):
    folder, series = market
    found = {(r.symbol, r.year): r for r in outcome_jobs.stock_risk_profile(spark, folder).collect()}
    wanted = set()
    for symbol, bars in series.items():
        bars = [bar for bar in bars if good(bar[1])]
        for year in {bar[0].year for bar in bars}:
            pairs = [(a, b) for a, b in zip(bars, bars[1:]) if b[0].year == year]
            if not pairs:
                continue
            wanted.add((symbol, year))
            r = [b[1] / a[1] - 1 for a, b in pairs]
            both = [(x, b[2] / a[2] - 1) for x, (a, b) in zip(r, pairs) if good(a[2], b[2])]
            closes = [bar[1] for bar in bars if bar[0].year == year]
            got, mean = found[symbol, year], 252 * st.mean(r)
            assert got.n_returns == len(r) and got.annual_return == pytest.approx(mean)
            assert got.var_95 == pytest.approx(np.quantile(r, 0.05))
            assert got.max_drawdown == pytest.approx(min(c / max(closes[:i + 1]) - 1 for i, c in enumerate(closes)))
            assert got.sortino == pytest.approx(ratio(mean, math.sqrt(252 * st.mean(min(x, 0) ** 2 for x in r))))
            if len(r) > 1:
                assert got.annual_volatility == pytest.approx(math.sqrt(252) * st.stdev(r))
                assert got.sharpe == pytest.approx(ratio(mean, math.sqrt(252) * st.stdev(r)))
            if len(both) > 1 and st.stdev(b for _, b in both) > 1e-6 and st.stdev(x for x, _ in both) > 1e-6:
                x, b = zip(*both)
                assert got.beta == pytest.approx(np.cov(x, b)[0, 1] / st.variance(b), abs=1e-9)
                assert got.correlation == pytest.approx(np.corrcoef(x, b)[0, 1], abs=1e-9)
    assert set(found) == wanted


def test_returns_after_picks(spark, market):
    folder, series = market
    newest = {}
    for r in signal_jobs.run_scores(spark, folder).collect():
        key = (r.model_version, r.run_date, r.symbol)
        newest[key] = max(newest.get(key, dt.date.min), r.signal_date)
    picks = [r for r in signal_jobs.run_rankings(spark, folder).collect() if r["rank"] <= 30]
    found = {(r.model_version, r.horizon): r for r in signal_jobs.pick_return_path(spark, folder).collect()}
    assert set(found) == {(r.model_version, h) for r in picks for h in range(1, 61)}
    places = {symbol: {bar[0]: i for i, bar in enumerate(bars)} for symbol, bars in series.items()}
    for version, h in found:
        gains = []
        for p in picks:
            at = places.get(p.symbol, {}).get(newest[p.model_version, p.run_date, p.symbol])
            if p.model_version == version and at is not None and at + h < len(series[p.symbol]):
                (_, c0, i0), (_, c1, i1) = series[p.symbol][at], series[p.symbol][at + h]
                if good(c0, c1, i0, i1):
                    gains.append((c1 / c0 - 1, c1 / c0 - 1 - 0.0001 - (i1 / i0 - 1)))
        got = found[version, h]
        assert got.n_picks == len(gains)
        if gains:
            assert got.mean_return == pytest.approx(st.mean(g for g, _ in gains))
            assert got.mean_excess == pytest.approx(st.mean(e for _, e in gains))
            assert got.win_rate == pytest.approx(sum(e > 0 for _, e in gains) / len(gains))


def test_record_of_advice(spark, market):
    folder, _ = market
    outcomes = {(r.symbol, r.trade_date): (r.fwd_ret, r.benchmark_ret) for r in outcome_jobs.stock_outcome_labels(spark, folder).collect()}
    advice = set()
    for doc in tables.commentary_docs(spark, folder).collect():
        for line in (doc.text or "").split("\n"):
            code = re.search("(?<![0-9])[0-9]{6}(?![0-9])", line)
            rating = min((line.find(word), word) for word in commentary.RATINGS if word in line) if any(w in line for w in commentary.RATINGS) else None
            if code and rating:
                advice.add((doc.index_code, doc.run_date, code.group(), rating[1]))
    found = {(r.index_code, r.rating): r for r in commentary_jobs.commentary_track_record(spark, folder).collect()}
    assert set(found) == {(a[0], a[3]) for a in advice} and found
    for key, got in found.items():
        own = [a for a in advice if (a[0], a[3]) == key]
        known = [outcomes[a[2], a[1]] for a in own if (a[2], a[1]) in outcomes]
        assert (got.n_advice, got.n_measured) == (len(own), len(known))
        assert got.mean_excess == (pytest.approx(st.mean(r - b for r, b in known)) if known else None)
        assert got.beat_share == (pytest.approx(sum(r > b for r, b in known) / len(known)) if known else None)

"""Physical plans of the jobs: no Python functions, one symbol shuffle under the panel, one scan of the feed."""

from __future__ import annotations

import re

import pytest

from tickframe.plans import bar_jobs, features, indicator_jobs, outcome_jobs, signal_jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    features.stock_feature_panel, features.index_feature_panel, indicator_jobs.relative_momentum,
    outcome_jobs.stock_outcome_labels, signal_jobs.run_rankings, signal_jobs.top_k_picks,
    bar_jobs.merge_fetch_sources, bar_jobs.attach_member_names,
])
def test_no_python_functions(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_feature_panel_shuffles_bars_once_by_symbol(spark, small_dir):
    plan = physical_plan(features.stock_feature_panel(spark, small_dir))
    symbol_only = re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)
    assert len(symbol_only) == 1, symbol_only
    assert len(re.findall(r"FileScan parquet [^\n]*bar_feed", plan)) == 1
    windows = re.findall(r"Window \[.*\], \[(.*?)\], \[.*?\]\n", plan)
    assert windows and all(spec.startswith("symbol#") for spec in windows if "index_code" not in spec and spec), windows


def test_feed_cleaning_reduces_before_the_symbol_shuffle(spark, small_dir):
    plan = physical_plan(bar_jobs.daily_bars_view(spark, small_dir))
    reduce_at = plan.find("Exchange hashpartitioning(symbol#")
    partial_at = plan.rfind("SortAggregate")
    assert reduce_at != -1 and partial_at > reduce_at

"""Choosing model settings, and the nightly run from raw responses to rankings."""

from __future__ import annotations

import datetime as dt

import pytest
from tickframe.plans import model_jobs

FOLDS = 2


@pytest.fixture(autouse=True)
def few_features(monkeypatch):
    """What is tested here doesn't depend on the features, and six are fitted much sooner than all."""
    monkeypatch.setattr(model_jobs, "STOCK_FEATURES", ["ma_5", "ma_20", "rsi", "ret_lag_1", "ret_lag_2", "mom_5"])


def test_there_must_be_settings(spark, tiny_dir):
    with pytest.raises(ValueError, match="no settings"):
        model_jobs.tune_stock_model(spark, tiny_dir, [])

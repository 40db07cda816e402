"""The package works from any folder, also on workers that don't have it installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.insert(0, {root!r})
from tickframe.operators.evaluation import daily_rank_correlations
from tickframe.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={{"spark.sql.warehouse.dir": {scratch!r}}})
rows = spark.createDataFrame([("2024-01-02", float(i), float(i)) for i in range(5)], "day string, x double, y double")
found = daily_rank_correlations(rows.selectExpr("date(day) trade_date", "x", "y"), ["x"], "y").first()
from tickframe.functions import nulls
def on_worker(batches):
    from tickframe.functions.nulls import EPS
    assert EPS == nulls.EPS
    yield from batches
print("found", round(found.ic, 6), rows.mapInArrow(on_worker, rows.schema).count())
"""


def test_workers_get_the_package(tmp_path):
    root = str(Path(__file__).parents[1])
    script = JOB.format(root=root, scratch=str(tmp_path / "warehouse"))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "found 1.0 5" in done.stdout, done.stderr[-3000:]

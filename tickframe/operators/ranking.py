"""Recency-weighted rankings of scored symbols, per run.

A symbol's last three scores are blended oldest to newest with weights
0.1, 0.2, 0.7 (0.2, 0.8 for two scores, 1 for one), and symbols are ranked by
the blend within their run. A run holds one row per symbol of the universe,
so the per-run windows are bounded by the universe, not by the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordinal import sum_before

# Oldest-to-newest weights by how many recent scores a symbol has.
RECENCY_WEIGHTS = {3: (0.1, 0.2, 0.7), 2: (0.2, 0.8), 1: (1.0,)}
HISTORY = 3


def latest_emissions(log: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: the latest ``emitted_at``, ties to the greater ``signal_id``."""
    best = F.max(F.struct("emitted_at", "signal_id", "score"))
    out = log.groupBy(*key).agg(best.alias("_b"))
    return out.select(*key, F.col("_b.score").alias("score"))


def _weight(n, pos):
    expr = None
    for count, weights in RECENCY_WEIGHTS.items():
        for i, w in enumerate(weights, start=1):
            cond = (n == count) & (pos == i)
            expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr


def weighted_recent(scores: DataFrame, group: list[str], date: str = "signal_date") -> DataFrame:
    """Per ``group``: the recency-weighted score of its newest three dates and D1..D3 columns.

    D1 is the oldest of the scored dates; slots beyond a short history are NULL.
    Dates are shown as ``MM-dd``.
    """
    newest = Window.partitionBy(*group).orderBy(F.col(date).desc())
    recent = scores.withColumn("_recent", F.row_number().over(newest)).where(F.col("_recent") <= HISTORY)
    recent = recent.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    recent = recent.withColumn("_slot", F.col("_n") - F.col("_recent") + 1)
    recent = recent.withColumn("_w", _weight(F.col("_n"), F.col("_slot")))
    slots = []
    for i in range(1, HISTORY + 1):
        slots += [F.max(F.when(F.col("_slot") == i, F.col("score"))).alias(f"d{i}_score"),
                  F.max(F.when(F.col("_slot") == i, F.date_format(date, "MM-dd"))).alias(f"d{i}_date")]
    return recent.groupBy(*group).agg(F.sum(F.col("_w") * F.col("score")).alias("weighted_score"), *slots)


def rank_within(df: DataFrame, run: list[str], score: str = "weighted_score", rank_col: str = "rank",
                ascending: bool = False) -> DataFrame:
    """Rank rows within each run, best first (or lowest first), ties to the smaller symbol."""
    order = F.col(score).asc() if ascending else F.col(score).desc()
    w = Window.partitionBy(*run).orderBy(order, F.col("symbol"))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, score: str = "weighted_score", rank_col: str = "rank") -> DataFrame:
    """Rank all rows together, best first, ties to the smaller symbol; no task sorts them all."""
    order = [F.col(score).desc(), F.col("symbol")]
    placed = sum_before(df, [], order, F.lit(1), rank_col)
    return placed.withColumn(rank_col, (F.col(rank_col) + 1).cast("int"))


def latest_run(rows: DataFrame, by: list[str], run_date: str = "run_date") -> DataFrame:
    """Rows of each group's newest run."""
    newest = rows.groupBy(*by).agg(F.max(run_date).alias(run_date))
    return rows.join(newest, [*by, run_date], "left_semi")

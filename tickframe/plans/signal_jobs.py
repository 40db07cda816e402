"""Jobs over the log of model scores: rankings per run, reports, metrics and the backtest.

Every run of every model version is ranked in one pass; reports group by
``(model_version, run_date)``. Scores meet realised outcomes through an
equi-join on ``(symbol, date)`` that Spark plans as a shuffle join (or a
broadcast when its size estimate allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_unicode
from ..operators import evaluation as ev
from ..operators import ranking as rk
from ..operators import reports as rep
from ..operators.risk import return_path
from ..session import materialize
from ..sources import tables
from .bar_jobs import attach_member_names
from .outcome_jobs import bars_and_benchmark, stock_outcome_labels

RUN = ["model_version", "run_date"]
RANKING_COLUMNS = ["model_version", "run_date", "symbol", "name", "weighted_score", "d1_score", "d1_date",
                   "d2_score", "d2_date", "d3_score", "d3_date", "rank"]


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.signal_log(spark, data_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))
    return log.withColumn("symbol", trim_unicode("symbol"))


def run_scores(spark: SparkSession, data_dir: str, newest: bool = False) -> DataFrame:
    """One score per (model_version, run_date, symbol, signal_date): the latest emission.

    With ``newest`` only of each version's newest run that has scores.
    """
    log = logged_scores(spark, data_dir)
    if newest:
        log = rk.latest_run(log, ["model_version"])
    return rk.latest_emissions(log, [*RUN, "symbol", "signal_date"])


def signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per (model_version, symbol, signal_date) across runs: the latest emission."""
    return rk.latest_emissions(logged_scores(spark, data_dir), ["model_version", "symbol", "signal_date"])


def run_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's symbols ranked by their recency-weighted score."""
    return _ranked(spark, data_dir, run_scores(spark, data_dir))


def _ranked(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    blended = rk.weighted_recent(scores, [*RUN, "symbol"])
    names = attach_member_names(spark, data_dir)
    named = blended.join(names, "symbol", "left").withColumn(
        "name", F.coalesce("name", F.lit("unknown")))
    return rk.rank_within(named, RUN).select(*RANKING_COLUMNS)


def top_k_picks(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    latest = _ranked(spark, data_dir, run_scores(spark, data_dir, newest=True))
    return latest.where(F.col("rank") <= k).select(*RUN, "symbol", "name", "weighted_score", "rank")


def bottom_k_picks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    latest = _ranked(spark, data_dir, run_scores(spark, data_dir, newest=True))
    return rep.bottom_list(latest, RUN, k).select(*RUN, "symbol", "name", "weighted_score", "bottom_rank")


def _dated_picks(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """The ``k`` best symbols of every run, with the newest date that the run scored (``trade_date``)."""
    scores = run_scores(spark, data_dir)
    newest = scores.groupBy(*RUN, "symbol").agg(F.max("signal_date").alias("trade_date"))
    return _ranked(spark, data_dir, scores).where(F.col("rank") <= k).select(*RUN, "symbol").join(newest, [*RUN, "symbol"])


def pick_return_path(spark: SparkSession, data_dir: str, k: int = 30, horizons: int = 60) -> DataFrame:
    """How the ``k`` best symbols of all runs did 1 to ``horizons`` bars later, to choose how long to hold them."""
    picks = materialize(_dated_picks(spark, data_dir, k), "dated-picks")
    bars = materialize(bars_and_benchmark(spark, data_dir), "bars-and-benchmark")
    return return_path(picks, bars, "model_version", horizons)


def picks_portfolio(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The value over time of a portfolio that buys the ``k`` best symbols of each run, against the benchmark."""
    picks = _dated_picks(spark, data_dir, k)
    outcomes = stock_outcome_labels(spark, data_dir).select("symbol", "trade_date", "fwd_ret", "benchmark_ret")
    return ev.portfolio_history(materialize(picks.join(outcomes, ["symbol", "trade_date"], "left"), "picks"))


def run_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.score_summary(run_rankings(spark, data_dir), RUN).select(
        *RUN, "n_top", "mean_top", "median_top", "max_top", "min_bottom")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.score_histograms(run_rankings(spark, data_dir), RUN)


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.score_box_stats(run_rankings(spark, data_dir), RUN)


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.minmax_normalize(run_rankings(spark, data_dir), RUN)


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.score_matrix(run_rankings(spark, data_dir), RUN)


def candidate_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.candidate_digest(run_rankings(spark, data_dir), RUN)


def scored_outcomes(spark: SparkSession, data_dir: str, labelled_only: bool = False) -> DataFrame:
    """Deduplicated logged scores matched to the realised outcome of the scored bar.

    Written once to the shared folder: the metrics count it by score band
    before reading its rows, and would otherwise recompute both inputs twice.
    """
    labels = stock_outcome_labels(spark, data_dir).withColumnRenamed("trade_date", "signal_date")
    if labelled_only:
        labels = labels.where(F.col("label").isNotNull())
    return materialize(signal_scores(spark, data_dir).join(labels, ["symbol", "signal_date"]), "scored_outcomes")


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(scored_outcomes(spark, data_dir, labelled_only=True), ["model_version"])


def signal_backtest(spark: SparkSession, data_dir: str, fraction: float = 0.1, holding_period: int = 14) -> DataFrame:
    scored = scored_outcomes(spark, data_dir).withColumn("year", F.year("signal_date").cast("int"))
    by = ["model_version", "year"]
    selected = ev.top_fraction(scored, by, fraction)
    return ev.backtest_metrics(selected, scored, by, holding_period)


def signal_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.backtest_summary(signal_backtest(spark, data_dir), ["model_version"])


def historical_top_picks(spark: SparkSession, data_dir: str, step: int = 7, limit: int = 300) -> DataFrame:
    scores = materialize(signal_scores(spark, data_dir), "signal_scores")
    dates = ev.sampled_dates(scores, ["model_version"], "signal_date", step, limit)
    picks = ev.best_per_date(scores.join(dates, ["model_version", "signal_date"], "left_semi"), ["model_version"])
    outcomes = stock_outcome_labels(spark, data_dir).select(
        "symbol", F.col("trade_date").alias("signal_date"), "fwd_ret")
    names = attach_member_names(spark, data_dir)
    out = picks.join(outcomes, ["symbol", "signal_date"], "left").join(names, "symbol", "left")
    return out.select("model_version", "signal_date", "symbol",
                      F.coalesce("name", F.lit("unknown")).alias("name"), "score", "fwd_ret")

"""Model jobs: the final stock classifier, walk-forward cross-validation, ranking and the index forecast.

The labelled feature panel is computed once per job (one shuffle by symbol,
broadcast benchmark joins), written to the shared folder and read back, so
each fit and retry reads files instead of recomputing the window layers.
Fits are distributed by MLlib; the driver only loops over folds and indexes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.nulls import finite, nan_to_null
from ..functions.ordinal import with_positions
from ..functions.quantiles import column_percentiles
from ..operators import evaluation as ev
from ..operators import labels as lab
from ..operators import models as mdl
from ..operators import prep
from ..operators import ranking as rk
from ..operators import reports as rep
from ..operators import universe as uni
from ..operators.benchmark import INDEXES
from ..operators.drift import distribution_distances
from ..operators.indicators import SYMBOLS
from ..session import materialize, run_dir
from ..sources import tables
from ..sources.versioned import VersionedTable
from .bar_jobs import attach_member_names, latest_trading_date, load_responses, member_names, min_history_symbols, read_daily_bars
from .features import INDEX_FEATURES, STOCK_FEATURES, index_feature_panel, stock_panel
from .outcome_jobs import benchmark_returns, index_direction_labels

EARLY_STOP_SHARE = 0.1
TOP_PICKS = 30
FOLD_METRICS = {"n_train": "bigint", "n_valid": "bigint", "train_accuracy": "double", "valid_accuracy": "double",
                "train_auc": "double", "valid_auc": "double", "excess_return": "double", "win_rate": "double"}


def labelled_panel(spark: SparkSession, data_dir: str, h: int = lab.HORIZON, bars: DataFrame | None = None) -> DataFrame:
    """Every bar's stock features with its outcome and label where known.

    Outcomes share the panel's single shuffle by symbol; rows without an
    outcome keep NULL outcome columns so the same panel serves fitting and scoring.
    """
    def with_outcomes(bars: DataFrame) -> DataFrame:
        return lab.add_forward_outcomes(bars, SYMBOLS, h).withColumn("horizon_date", SYMBOLS.lead("trade_date", h))

    out = stock_panel(spark, data_dir, bars, with_outcomes)
    out = out.join(F.broadcast(benchmark_returns(spark, data_dir, h)), "trade_date", "left")
    known = (F.col("fwd_ret").isNotNull() & F.col("fwd_max_ret").isNotNull() & F.col("drawdown").isNotNull()
             & F.col("benchmark_ret").isNotNull())
    out = out.withColumn("label", F.when(known, lab.threshold_label()))
    return out.select("symbol", "trade_date", "horizon_date", "fwd_ret", "drawdown", "benchmark_ret", "label",
                      *STOCK_FEATURES)


def stored_panel(spark: SparkSession, data_dir: str, bars: DataFrame | None = None, needed: Column | None = None) -> DataFrame:
    """The labelled panel written once to the shared folder, for every fit and score of a job.

    Most bars have no label, so jobs that don't score them all say which rows are ``needed``.
    """
    panel = labelled_panel(spark, data_dir, bars=bars)
    return materialize(panel if needed is None else panel.where(needed), "labelled_panel")


def _to_fit_or(scored: Column, model_dir: str | None) -> Column:
    """The rows to store for scoring some bars with a saved model, or with one that is fitted first."""
    return scored if model_dir else scored | F.col("label").isNotNull()


def training_rows(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("label").isNotNull())


def fit_final_model(panel: DataFrame, trees: int, model_dir: str, settings: dict | None = None) -> None:
    """Fit the final stock model on every labelled row and save it with its medians and settings."""
    train = training_rows(panel)
    medians = prep.medians_dict(prep.feature_medians(train, STOCK_FEATURES))
    rows = prep.sanitize(mdl.in_large_parts(train), medians)
    mdl.save(mdl.fit(rows, STOCK_FEATURES, "stock", trees, settings=settings), medians, model_dir)


def train_stock_model(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES,
                      model_dir: str | None = None) -> DataFrame:
    """Fit the final stock model, save it under ``model_dir`` and return its split-count importance.

    The jobs below take the same folder as ``model_dir`` to use the saved model; without one they fit their own.
    """
    model_dir = model_dir or run_dir(spark, "stock_model")
    fit_final_model(stored_panel(spark, data_dir, needed=F.col("label").isNotNull()), trees, model_dir)
    return mdl.split_counts(STOCK_FEATURES, model_dir)


def importance_share(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES,
                     model_dir: str | None = None) -> DataFrame:
    """The 20 features with the most splits, and the shares of the first ten."""
    splits = mdl.split_counts(STOCK_FEATURES, model_dir) if model_dir else train_stock_model(spark, data_dir, trees)
    return rep.importance_share(splits)


def _panel_and_model(spark: SparkSession, data_dir: str, trees: int, model_dir: str | None) -> tuple[DataFrame, str]:
    # Only a symbol's newest bars have no outcome date yet; they include those to score.
    panel = stored_panel(spark, data_dir, needed=_to_fit_or(F.col("horizon_date").isNull(), model_dir))
    if model_dir is None:
        model_dir = run_dir(spark, "stock_model")
        fit_final_model(panel, trees, model_dir)
    return panel, model_dir


def ranked_stocks(spark: SparkSession, data_dir: str, panel: DataFrame, model_dir: str) -> DataFrame:
    """Symbols with enough history, ranked by the model's scores of their newest three bars."""
    model, medians = mdl.load(model_dir)
    eligible = min_history_symbols(spark, data_dir).where(F.col("eligible") == 1)
    rows = panel.select("symbol", "trade_date", *STOCK_FEATURES).join(eligible.select("symbol"), "symbol", "left_semi")
    scored = mdl.score(model, prep.sanitize(uni.latest_rows(rows, rk.HISTORY), medians))
    blended = rk.weighted_recent(scored.select("symbol", "trade_date", "score"), ["symbol"], "trade_date")
    named = blended.join(attach_member_names(spark, data_dir), "symbol", "left").withColumn(
        "name", F.coalesce("name", F.lit(uni.UNKNOWN_NAME)))
    return rk.rank_all(named).select(
        "symbol", "name", "weighted_score", "d1_score", "d1_date", "d2_score", "d2_date", "d3_score", "d3_date",
        "rank")


def rank_stocks(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES,
                model_dir: str | None = None) -> DataFrame:
    """Rank today's symbols by the final model, or by the one saved under ``model_dir``."""
    return ranked_stocks(spark, data_dir, *_panel_and_model(spark, data_dir, trees, model_dir))


def benchmark_end(spark: SparkSession, data_dir: str) -> Column:
    """The date of the benchmark's latest close."""
    latest = latest_trading_date(spark, data_dir).where(F.col("index_code") == tables.BENCHMARK_INDEX)
    return F.lit(latest.agg(F.max("latest_date")).first()[0]).cast("date")


def fit_recent_model(panel: DataFrame, end: Column, trees: int) -> str:
    """Fit the final model to the labelled rows from 2,000 to 20 calendar days before ``end``; the folder where it is saved."""
    model_dir = run_dir(panel.sparkSession, "stock_model")
    fit_final_model(panel.where(F.col("trade_date").between(F.date_sub(end, 2000), F.date_sub(end, 20))), trees, model_dir)
    return model_dir


def score_recent_bars(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES, model_dir: str | None = None,
                      log_dir: str | None = None) -> DataFrame:
    """Score the bars of the last 60 calendar days with a saved model and append the scores to a log.

    Without ``model_dir`` a model is first fitted to the labelled rows from 2,000 to 20
    calendar days before the benchmark's latest close, and saved. ``log_dir`` is a
    Parquet table that collects the scores of all runs; each run adds its own.
    """
    end = benchmark_end(spark, data_dir)
    is_recent = F.col("trade_date").between(F.date_sub(end, 60), end)
    panel = stored_panel(spark, data_dir, needed=_to_fit_or(is_recent, model_dir))
    model, medians = mdl.load(model_dir or fit_recent_model(panel, end, trees))
    eligible = min_history_symbols(spark, data_dir).where("eligible = 1").select("symbol")
    recent = panel.where(is_recent).select("symbol", "trade_date", *STOCK_FEATURES)
    scored = mdl.score(model, prep.sanitize(recent.join(eligible, "symbol", "left_semi"), medians))
    scores = materialize(scored.select(end.alias("run_date"), "symbol", F.col("trade_date").alias("signal_date"), "score"), "recent_scores")
    scores.write.mode("append").parquet(log_dir or run_dir(spark, "score_log"))
    return scores


def nightly_rankings(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES, model_dir: str | None = None,
                     table_dir: str | None = None, responses_dir: str | None = None, log_dir: str | None = None) -> DataFrame:
    """A night's work: load the feeds' new bars, score each symbol's last three and rank every index's members.

    ``table_dir`` holds the daily-bars table, ``responses_dir`` receives what the feeds'
    responses held, and ``log_dir`` collects the scores. Each defaults to a fresh folder. Without ``model_dir`` a
    model is fitted as in :func:`score_recent_bars`. Members are ranked if they have 30 bars up to the
    benchmark's latest close, the newest at most 60 calendar days older.
    """
    table = VersionedTable(spark, table_dir or run_dir(spark, "daily_bars"))
    load_responses(spark, data_dir, table, responses_dir)
    end = benchmark_end(spark, data_dir)
    bars = read_daily_bars(table)
    # A symbol's newest bars up to then are those whose outcomes were still open.
    is_open = F.col("horizon_date").isNull() | (F.col("horizon_date") > end)
    panel = stored_panel(spark, data_dir, bars, _to_fit_or(is_open, model_dir))
    model, medians = mdl.load(model_dir or fit_recent_model(panel, end, trees))

    today = tables.index_bars(spark, data_dir).select("trade_date").where(F.col("trade_date") == end).distinct()
    members = uni.membership_days(tables.index_members(spark, data_dir), today).select("index_code", "symbol")
    newest = bars.where(F.col("trade_date") <= end).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.max(F.struct("trade_date", "close")).alias("last"))
    current = newest.where((F.col("n_bars") >= uni.MIN_BARS) & (F.col("last.trade_date") >= F.date_sub(end, 60))).join(members, "symbol", "left_semi")
    current = materialize(current.join(member_names(spark, data_dir), "symbol", "left").select(
        "symbol", F.coalesce("name", F.lit(uni.UNKNOWN_NAME)).alias("name"), F.col("last.trade_date").alias("last_date"),
        F.col("last.close").alias("last_close")), "current_symbols")

    rows = panel.where(F.col("trade_date") <= end).select("symbol", "trade_date", *STOCK_FEATURES).join(current, "symbol", "left_semi")
    scored = mdl.score(model, prep.sanitize(uni.latest_rows(rows, rk.HISTORY), medians))
    scores = materialize(scored.select(end.alias("run_date"), "symbol", F.col("trade_date").alias("signal_date"), "score"), "nightly_scores")
    scores.write.mode("append").parquet(log_dir or run_dir(spark, "score_log"))
    blended = rk.weighted_recent(scores, ["symbol"]).select("symbol", "weighted_score")
    ranked = rk.rank_within(members.join(current, "symbol").join(blended, "symbol"), ["index_code"])
    return ranked.select("index_code", "symbol", "name", "last_date", "last_close", "weighted_score", "rank")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of the last 60 calendar days are distributed from those of the 2,000 days that models learn from."""
    end = benchmark_end(spark, data_dir)
    panel = stock_panel(spark, data_dir).where(F.col("trade_date").between(F.date_sub(end, 2000), end))
    recent = F.col("trade_date") >= F.date_sub(end, 60)
    values = materialize(panel.select(recent.alias("recent"), *[nan_to_null(F.col(f).cast("double")).alias(f) for f in STOCK_FEATURES]), "recent_features")
    return distribution_distances(values, STOCK_FEATURES, "recent")


def feature_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each stock feature ranks stocks by their later return, day by day."""
    # The panel is read once, so it goes straight into the shuffle by date.
    panel = labelled_panel(spark, data_dir).where("fwd_ret is not null and drawdown is not null and benchmark_ret is not null")
    return ev.correlation_summary(ev.daily_rank_correlations(panel, STOCK_FEATURES, "fwd_ret"), STOCK_FEATURES)


def explain_picks(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES,
                  top: int = TOP_PICKS, model_dir: str | None = None) -> DataFrame:
    """Each top pick's newest feature values, listed in the model's split-count order."""
    panel, model_dir = _panel_and_model(spark, data_dir, trees, model_dir)
    picks = ranked_stocks(spark, data_dir, panel, model_dir).where(F.col("rank") <= top).select("symbol", "rank")
    importance = mdl.split_counts(STOCK_FEATURES, model_dir)
    # One row per model feature.
    importance = importance.withColumn("importance_rank", F.row_number().over(
        Window.orderBy(F.col("splits").desc(), "feature")))
    newest = uni.latest_rows(panel.select("symbol", "trade_date", *STOCK_FEATURES).join(picks, "symbol", "left_semi"), 1)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in STOCK_FEATURES])
    values = newest.select("symbol", "trade_date", F.inline(pairs))
    return (values.join(picks, "symbol").join(F.broadcast(importance), "feature")
            .select("symbol", "rank", "trade_date", "feature", "importance_rank", "splits", "value"))


def _early_stop_marks(train: DataFrame, share: float = EARLY_STOP_SHARE) -> DataFrame:
    """Mark the newest ``share`` of each fold's training rows (by date, then symbol) as the early-stopping set."""
    ranked = with_positions(train, ["fold"], F.unix_date("trade_date"), [F.col("trade_date"), F.col("symbol")],
                            pos_col="_p", total_col="_n")
    return ranked.withColumn("is_stop", F.col("_p") >= F.col("_n") * (1 - share)).drop("_p", "_n")


def fold_statistics(train: DataFrame, features: list[str], by: str = "fold") -> tuple[dict, dict]:
    """Per fold, the imputation medians and the robust-scale ``(center, range)`` of every feature.

    ``by`` names the column with a row's fold, or with an array of its folds. All folds are fitted together. The
    results are a few numbers per fold and feature.
    """
    found = column_percentiles(train, {f: finite(f) for f in features}, [0.5], by)
    medians = {k: {f: float(of[f][1][0]) if f in of else 0.0 for f in features} for k, of in found.items()}
    if not medians:
        return {}, {}
    clipped = {f: F.when(finite(f).isNotNull(), F.least(F.greatest(f, F.lit(-prep.CLIP)), F.lit(prep.CLIP))) for f in features}
    fills = {k: [min(max(m, -prep.CLIP), prep.CLIP) for m in of.values()] for k, of in medians.items()}
    spread = column_percentiles(train, clipped, [0.5, 0.05, 0.95], by, fill=fills)
    return medians, {k: prep.scale_params(spread[k], features) for k in medians}


@dataclass
class Fold:
    """A fold's model and what it was fitted on."""

    number: int
    model: PipelineModel
    prepare: Callable[[DataFrame], DataFrame]  # imputes and scales rows as the training rows were
    train: DataFrame  # prepared, with the columns of OUTCOMES
    valid: DataFrame  # as stored
    settings: dict  # of the model, where they differ from the preset


OUTCOMES = ["symbol", "trade_date", "label", "fwd_ret", "benchmark_ret"]


def fit_folds(panel: DataFrame, use: Callable[[Fold], str], trees: int = mdl.DEFAULT_TREES, n_folds: int = prep.N_FOLDS,
              parallelism: int = 4, settings: Sequence[dict] = ({},)) -> tuple[list[str], DataFrame]:
    """Fit a model per walk-forward fold and hand each to ``use``; its results, and the rows' roles in all folds.

    With several ``settings`` each fold has a model for each of them.

    Each fold's statistics, weights and model are fitted on its training rows only, and no
    training row's outcome horizon reaches its validation dates. Folds whose training rows
    are of one class have no model.
    """
    labelled = training_rows(panel)
    folds = materialize(prep.walk_forward_folds(labelled.select("symbol", "trade_date", "horizon_date"), n_folds), "folds")
    # Weights and marks follow the order of the keys alone, so no features are shuffled for them.
    marked = _early_stop_marks(prep.recency_weights(folds.where("role = 'train'"), by=["fold"]))
    placed = marked.unionByName(folds.where("role = 'valid'"), allowMissingColumns=True).groupBy("symbol", "trade_date").agg(
        F.collect_list(F.when(F.col("role") == "train", F.struct("fold", "weight", "is_stop"))).alias("trains"),
        F.collect_list(F.when(F.col("role") == "valid", F.col("fold"))).alias("valid_folds"))
    # A row is stored once, with the folds it belongs to. Row sampling follows the order of the rows.
    members = labelled.join(placed.withColumn("train_folds", F.col("trains.fold")), ["symbol", "trade_date"])
    members = materialize(members.sortWithinPartitions("trade_date", "symbol"), "fold_members")
    of_fold = lambda role, k: members.where(F.array_contains(f"{role}_folds", F.lit(k)))
    classes = members.select("label", F.explode("train_folds").alias("fold")).groupBy("fold").agg(F.count_distinct("label").alias("n"))
    fitted = [r["fold"] for r in classes.where("n = 2").collect()]
    medians, params = fold_statistics(members, STOCK_FEATURES, "train_folds")

    def run_fold(k: int) -> list[str]:
        prepare = lambda rows: prep.robust_scale(prep.sanitize(rows, medians[k]), params[k])
        train, mark = prepare(of_fold("train", k)), F.get(F.filter("trains", lambda x: x["fold"] == k), F.lit(0))
        marked = train.select("label", *STOCK_FEATURES, mark["weight"].alias("weight"), mark["is_stop"].alias("is_stop"))
        fit = lambda chosen: mdl.fit(mdl.in_large_parts(marked), STOCK_FEATURES, "stock", trees, weight_col="weight", validation_col="is_stop", settings=chosen)
        return [use(Fold(k, fit(chosen), prepare, train.select(*OUTCOMES, *STOCK_FEATURES), of_fold("valid", k), chosen)) for chosen in settings]

    # The driver only plans and waits here, so several folds can share the cluster.
    with ThreadPoolExecutor(parallelism) as pool:
        results = [result for of_one in pool.map(run_fold, sorted(fitted)) for result in of_one]
    return results, folds


def cross_validate(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES,
                   n_folds: int = prep.N_FOLDS, predictions_dir: str | None = None, parallelism: int = 4) -> DataFrame:
    """Per-fold metrics of walk-forward validation; out-of-fold scores are written alongside.

    There is one row per fold; a fold without a model (see :func:`fit_folds`) has no metrics but its sizes.
    """
    predictions_dir = predictions_dir or run_dir(spark, "oof_predictions")
    scores_dir = run_dir(spark, "fold_scores")

    def score_members(fold: Fold) -> str:
        rows = fold.train.withColumn("role", F.lit("train")).unionByName(
            fold.prepare(fold.valid).select(*OUTCOMES, *STOCK_FEATURES, F.lit("valid").alias("role")))
        path = f"{scores_dir}/{fold.number}"
        mdl.score(fold.model, rows).select(F.lit(fold.number).alias("fold"), "role", *OUTCOMES, "score").write.parquet(path)
        return path

    written, folds = fit_folds(stored_panel(spark, data_dir, needed=F.col("label").isNotNull()), score_members, trees, n_folds, parallelism)
    sizes = folds.groupBy("fold").agg(*[F.count_if(F.col("role") == role).alias(f"n_{role}") for role in ("train", "valid")])
    wanted = spark.range(n_folds).select(F.col("id").cast("int").alias("fold")).join(sizes, "fold", "left")
    if not written:
        return wanted.select("fold", *[(F.col(c) if c in sizes.columns else F.lit(None)).cast(t).alias(c) for c, t in FOLD_METRICS.items()])
    scored = spark.read.parquet(*written)
    out_of_fold = scored.where(F.col("role") == "valid")
    out_of_fold.select("fold", "symbol", "trade_date", "score").write.mode("append").parquet(predictions_dir)

    metrics = ev.classification_metrics(scored, ["fold", "role"])
    by_role = metrics.groupBy("fold").agg(*[
        F.max(F.when(F.col("role") == role, F.col(source))).alias(name)
        for role in ("train", "valid") for source, name in (("accuracy", f"{role}_accuracy"), ("auc", f"{role}_auc"))])
    signals = out_of_fold.withColumnRenamed("trade_date", "signal_date")
    backtest = ev.backtest_metrics(ev.top_fraction(signals, ["fold"], 0.1), signals, ["fold"])
    return (wanted.join(by_role, "fold", "left").join(backtest.select("fold", "excess_return", "win_rate"), "fold", "left")
            .select("fold", *[F.col(c).cast(t).alias(c) for c, t in FOLD_METRICS.items()]))


def cross_validate_stock_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validate(spark, data_dir)


def tune_stock_model(spark: SparkSession, data_dir: str, settings: Sequence[tuple[int, float]] = ((3, 0.2), (6, 0.3)),
                     trees: int = mdl.DEFAULT_TREES, n_folds: int = prep.N_FOLDS, model_dir: str | None = None,
                     metrics_dir: str | None = None) -> DataFrame:
    """Validate each tree depth and learning rate on the same folds, then fit and save the final model with the best.

    The best setting has the greatest mean AUC, ties going to the smaller depth, then the smaller rate.
    ``metrics_dir`` receives the metrics of every setting and fold. Folds whose training or
    validation rows are of one class have no AUC and don't count.
    """
    tried = sorted({(int(depth), float(rate)) for depth, rate in settings})
    if not tried:
        raise ValueError("no settings to choose from")
    panel = stored_panel(spark, data_dir, needed=F.col("label").isNotNull())
    scores_dir, metrics_dir = run_dir(spark, "tuning_scores"), metrics_dir or run_dir(spark, "tuning_metrics")
    model_settings = lambda depth, rate: {"maxDepth": depth, "stepSize": rate}
    setting, by = ["depth", "learning_rate"], ["depth", "learning_rate", "fold"]

    def score_valid(fold: Fold) -> str:
        depth, rate = fold.settings["maxDepth"], fold.settings["stepSize"]
        path = f"{scores_dir}/{fold.number}/{tried.index((depth, rate))}"
        rows = mdl.score(fold.model, fold.prepare(fold.valid))
        rows.select(F.lit(depth).alias("depth"), F.lit(rate).alias("learning_rate"), F.lit(fold.number).alias("fold"), *OUTCOMES, "score").write.parquet(path)
        return path

    written, _ = fit_folds(panel, score_valid, trees, n_folds, settings=[model_settings(*one) for one in tried])
    found = {}
    if written:
        signals = spark.read.parquet(*written).withColumnRenamed("trade_date", "signal_date")
        backtest = ev.backtest_metrics(ev.top_fraction(signals, by, 0.1), signals, by)
        metrics = materialize(ev.classification_metrics(signals, by).join(backtest, by), "tuning_run")
        metrics.write.mode("append").parquet(metrics_dir)  # which may hold those of earlier runs
        summary = metrics.where("auc is not null").groupBy(*setting).agg(
            F.count(F.lit(1)), F.avg("auc"), F.min("auc"), F.avg("excess_return"))
        found = {tuple(row[:2]): tuple(row[2:]) for row in summary.collect()}
    results = [(*one, *found.get(one, (0, None, None, None))) for one in tried]
    best = min(results, key=lambda row: (row[3] is None, -(row[3] or 0.0), row[:2]))[:2]
    fit_final_model(panel, trees, model_dir or run_dir(spark, "stock_model"), model_settings(*best))
    return spark.createDataFrame([(*row, row[:2] == best) for row in results],
                                 "depth int, learning_rate double, n_folds bigint, mean_valid_auc double, min_valid_auc double, "
                                 "mean_excess_return double, chosen boolean")


def oof_backtest(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES, n_folds: int = prep.N_FOLDS,
                 predictions_dir: str | None = None, fraction: float = 0.1) -> DataFrame:
    """What the best-scored tenth of each fold and year returned, by models that hadn't seen those dates.

    A fold's model scores every bar with a known outcome on the fold's validation dates, also
    those whose outcome gives no label, as a live model would have to. All scores go to
    ``predictions_dir``. Years of folds without a model keep their row, without metrics.
    """
    panel = stored_panel(spark, data_dir)
    known = panel.where("fwd_ret is not null and drawdown is not null and benchmark_ret is not null")
    predictions_dir = predictions_dir or run_dir(spark, "oof_predictions")

    def score_dates(fold: Fold) -> str:
        dates = fold.valid.select("trade_date").distinct()
        rows = fold.prepare(known.join(F.broadcast(dates), "trade_date", "left_semi"))  # a fold's calendar
        path = f"{predictions_dir}/fold={fold.number}"
        mdl.score(fold.model, rows).select("symbol", "trade_date", "fwd_ret", "benchmark_ret", "score").write.parquet(path)
        return path

    written, folds = fit_folds(panel, score_dates, trees, n_folds)
    dates = folds.where("role = 'valid'").select("fold", "trade_date").distinct()
    by = ["fold", "year"]
    year = F.year("trade_date").cast("int").alias("year")
    groups = known.join(F.broadcast(dates), "trade_date").groupBy("fold", year).agg(F.count(F.lit(1)).alias("n_scored"))
    if written:
        scored = spark.read.option("basePath", predictions_dir).parquet(*written).select("*", year).withColumnRenamed("trade_date", "signal_date")
        metrics = ev.backtest_metrics(ev.top_fraction(scored, by, fraction), scored, by)
    else:
        metrics = ev.backtest_metrics(*[groups.limit(0).withColumns({c: F.lit(0.0) for c in ("fwd_ret", "benchmark_ret")})] * 2, by)
    return groups.join(metrics, by, "left").select(
        *by, "n_scored", *[c for c in metrics.columns if c not in (*by, "num_trades", "periods_per_year")],
        F.coalesce("num_trades", F.lit(0)).cast("bigint").alias("num_trades"),
        F.lit(ev.TRADING_DAYS / lab.HORIZON).alias("periods_per_year"))


def point_in_time_rankings(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES, models_dir: str | None = None,
                           parallelism: int = 4) -> DataFrame:
    """Every index's members on each trading day, ranked as they could have been on that day.

    A new model serves each year. It is fitted to the labelled rows from 2,000 to 20 calendar
    days before the benchmark's last trading day of the year before, as far as their outcomes were known
    by then, and saved under ``models_dir``. Later bars only change ``fwd_ret``, the return that followed.
    Years without training rows of both classes have no rankings.
    """
    panel = stored_panel(spark, data_dir)
    models_dir = models_dir or run_dir(spark, "yearly_models")
    index = tables.index_bars(spark, data_dir, tables.BENCHMARK_INDEX)
    # One row per benchmark trading day.
    known_by = index.select("trade_date", INDEXES.lead("trade_date", lab.HORIZON).alias("index_horizon"))
    labelled = training_rows(panel).join(F.broadcast(known_by), "trade_date")
    last_days = {r[0]: r[1] for r in index.groupBy(F.year("trade_date")).agg(F.max("trade_date")).collect()}

    def fit_year(year: int) -> int | None:
        end = F.lit(last_days[max(y for y in last_days if y < year)])
        rows = labelled.where(F.col("trade_date").between(F.date_sub(end, 2000), F.date_sub(end, 20))
                              & (F.greatest("horizon_date", "index_horizon") <= end) & F.col("index_horizon").isNotNull())
        # Row sampling follows the order of the rows, which must not depend on later ones.
        rows = materialize(rows.select("symbol", "trade_date", "label", *STOCK_FEATURES).repartition(32, "symbol")
                           .sortWithinPartitions("symbol", "trade_date"), "year_train")
        if rows.select("label").distinct().count() < 2:
            return None
        fit_final_model(rows, trees, f"{models_dir}/{year}")
        return year

    with ThreadPoolExecutor(parallelism) as pool:
        fitted = [y for y in pool.map(fit_year, sorted(last_days)[1:]) if y]

    # A bar is scored by the model of every year in which it is among a symbol's last three.
    years = F.array_distinct(F.filter(F.array(*[F.year(SYMBOLS.lead("trade_date", i)) for i in range(rk.HISTORY)]), lambda y: y.isNotNull()))
    n_bars = F.row_number().over(SYMBOLS.w)
    outcome = F.when(F.col("drawdown").isNotNull() & F.col("benchmark_ret").isNotNull(), F.col("fwd_ret"))
    rows = materialize(panel.select("symbol", "trade_date", outcome.alias("fwd_ret"), n_bars.alias("n_bars"), years.alias("years"), *STOCK_FEATURES), "bars_to_rank")
    scores_dir = run_dir(spark, "yearly_scores")
    for year in fitted:
        model, medians = mdl.load(f"{models_dir}/{year}")
        scored = mdl.score(model, prep.sanitize(rows.where(F.array_contains("years", year)), medians))
        scored.select(F.lit(year).alias("year"), "symbol", "trade_date", "n_bars", "fwd_ret", "score").write.parquet(f"{scores_dir}/{year}")
    members = uni.membership_days(tables.index_members(spark, data_dir), tables.index_bars(spark, data_dir).select("trade_date").distinct())
    if not fitted:
        return members.limit(0).select("*", F.lit(0.0).alias("weighted_score"), F.lit(0).alias("rank"), F.lit(0.0).alias("fwd_ret"))
    of_year = Window.partitionBy("year", "symbol").orderBy("trade_date")
    # Symbols with 30 bars always have three to blend.
    blend = sum(w * F.lag("score", i).over(of_year) for i, w in enumerate(reversed(rk.RECENCY_WEIGHTS[rk.HISTORY])))
    blended = (spark.read.parquet(*[f"{scores_dir}/{year}" for year in fitted]).withColumn("weighted_score", blend)
               .where((F.year("trade_date") == F.col("year")) & (F.col("n_bars") >= uni.MIN_BARS)))
    ranked = rk.rank_within(members.join(blended, ["symbol", "trade_date"]), ["index_code", "trade_date"])
    return ranked.select("index_code", "trade_date", "symbol", "weighted_score", "rank", "fwd_ret")


def forecast_index(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES,
                   lookback_days: int = 1000, gap_days: int = 30) -> DataFrame:
    """Per index: probability of a rise over the next five rows, from a model fitted on its own history.

    An index without enough history has a row with null results.
    """
    features = materialize(index_feature_panel(spark, data_dir), "index_features")
    labels = index_direction_labels(spark, data_dir).select("index_code", "trade_date", "label")
    labelled = features.join(labels, ["index_code", "trade_date"])
    ends = uni.latest_trading_dates(tables.index_bars(spark, data_dir)).collect()
    results = []
    for row in ends:
        code, end = row["index_code"], row["latest_date"]
        if end is None:
            results.append((code, None, None, None, None))
            continue
        start, stop = end - dt.timedelta(days=lookback_days), end - dt.timedelta(days=gap_days)
        rows = labelled.where((F.col("index_code") == code) & F.col("trade_date").between(start, stop))
        if rows.limit(1).count() == 0:
            results.append((code, end, None, None, None))
            continue
        medians = prep.medians_dict(prep.feature_medians(rows, INDEX_FEATURES))
        split = prep.stratified_split(prep.sanitize(rows, medians), ["index_code", "trade_date"])
        model = mdl.fit(split.where(F.col("role") == "train"), INDEX_FEATURES, "index", trees)
        test = mdl.score(model, split.where(F.col("role") == "test"))
        acc = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        latest = features.where((F.col("index_code") == code) & (F.col("trade_date") == end))
        prob = mdl.score(model, prep.sanitize(latest, medians)).select("score").first()
        p = None if prob is None else float(prob["score"])
        results.append((code, end, p, p if p is None else "up" if p > 0.5 else "down", acc))
    schema = "index_code string, latest_date date, prob_up double, direction string, test_accuracy double"
    return spark.createDataFrame(results, schema)

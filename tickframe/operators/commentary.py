"""Analyst commentary: clean display lines, line tags and keyword summaries.

Each document is handled on its own row with array functions (split, filter,
slice), so no document ever meets another in a shuffle and a 500-line text
costs one row's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_unicode

MAX_LINES = 30
MIN_CHARS = 3
# Leading markers of candidate lines: rocket, chart increasing, direct hit, check mark,
# trophy, and warning sign followed by the emoji variation selector.
MARKERS = ("\U0001F680", "\U0001F4C8", "\U0001F3AF", "\u2705", "\U0001F3C6", "\u26A0\uFE0F")
# Keywords: buy; score, target price, position; risk, caution.
BUY_WORDS = ("买入",)
KEY_WORDS = ("评分", "目标价", "仓位")
RISK_WORDS = ("风险", "注意")
# Keywords of the summary: advice, rating, target price, position, risk.
SUMMARY_WORDS = ("建议", "评级", "目标价", "仓位", "风险")
SUMMARY_LINES = 8


def commentary_lines(docs: DataFrame, max_lines: int = MAX_LINES, min_chars: int = MIN_CHARS) -> DataFrame:
    """The first ``max_lines`` clean lines of each document and how many more there are."""
    pieces = F.transform(F.split(F.col("text"), "\n"), trim_unicode)
    kept = F.filter(pieces, lambda s: F.length(s) > min_chars)
    per_doc = docs.where(F.col("text").isNotNull()).select("doc_id", kept.alias("_kept"))
    per_doc = per_doc.select("doc_id", F.slice("_kept", 1, max_lines).alias("_shown"),
                             F.greatest(F.size("_kept") - max_lines, F.lit(0)).cast("bigint").alias("n_more"))
    return per_doc.select("doc_id", F.posexplode("_shown").alias("_i", "line"), "n_more").select(
        "doc_id", (F.col("_i") + 1).cast("int").alias("line_no"), "line", "n_more")


def _any_contains(c, words):
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def tag_lines(lines: DataFrame, markers=MARKERS, buy_words=BUY_WORDS, key_words=KEY_WORDS,
              risk_words=RISK_WORDS) -> DataFrame:
    """First match wins: marker lines are buy or neutral, then key, then risk, else plain."""
    line = F.col("line")
    marked = F.lit(False)
    for m in markers:
        marked = marked | line.startswith(m)
    tag = (F.when(marked & _any_contains(line, buy_words), "buy")
           .when(marked, "neutral")
           .when(_any_contains(line, key_words), "key")
           .when(_any_contains(line, risk_words), "risk")
           .otherwise("plain"))
    return lines.select("doc_id", "line_no", "line", tag.alias("tag"))


def keyword_summary(docs: DataFrame, words=SUMMARY_WORDS, n: int = SUMMARY_LINES) -> DataFrame:
    """The first ``n`` lines naming any keyword, trimmed and joined by newlines."""
    pieces = F.split(F.col("text"), "\n")
    hits = F.filter(pieces, lambda s: _any_contains(s, words))
    taken = F.transform(F.slice(hits, 1, n), trim_unicode)
    out = docs.where(F.col("text").isNotNull()).select("doc_id", taken.alias("_t"))
    return out.where(F.size("_t") > 0).select(
        "doc_id", F.array_join("_t", "\n").alias("summary"), F.size("_t").cast("int").alias("n_lines"))



#: Ratings as analysts write them: buy, neutral, sell.
RATINGS = ("买入", "中性", "卖出")


def stock_advice(docs: DataFrame) -> DataFrame:
    """``(index_code, run_date, symbol, rating)``: every rating of a stock, once per index and date.

    A line gives advice if it names a rating and a code of exactly six digits; the first of each counts.
    """
    lines = docs.select("index_code", "run_date", F.explode(F.split("text", "\n")).alias("line"))
    advice = lines.select("index_code", "run_date", F.regexp_extract("line", "(?<![0-9])[0-9]{6}(?![0-9])", 0).alias("symbol"),
                          F.regexp_extract("line", "|".join(RATINGS), 0).alias("rating"))
    return advice.where("symbol <> '' and rating <> ''").distinct()


def advice_record(advice: DataFrame) -> DataFrame:
    """Per index and rating, how the advised stocks did; ``fwd_ret`` is null where that isn't known."""
    excess = F.col("fwd_ret") - F.col("benchmark_ret")
    return advice.groupBy("index_code", "rating").agg(
        F.count(F.lit(1)).alias("n_advice"), F.count("fwd_ret").alias("n_measured"), F.avg("fwd_ret").alias("mean_return"),
        F.avg(excess).alias("mean_excess"), F.avg((F.col("fwd_ret") > F.col("benchmark_ret")).cast("double")).alias("beat_share"))

"""Data-quality counts over numeric columns, in one scan.

Every count is a conditional aggregate, so the whole report is a single pass
with map-side partial aggregation, whatever the table's size; the per-column
rows come from unpivoting that one summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import finite, is_inf

LARGE = 1e6


def quality_report(df: DataFrame, columns: list[str], large: float = LARGE) -> DataFrame:
    """Per column: missing (NULL or NaN), infinite and very large value counts and shares."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull() | F.isnan(x)).alias(f"{c}__missing"),
            F.count_if(is_inf(x)).alias(f"{c}__inf"),
            F.count_if(~F.isnan(x) & (F.abs(x) > large)).alias(f"{c}__large"),  # NaN compares as larger than any number
        ]
    summary = df.agg(*aggs)
    per_column = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__missing").alias("n_missing"),
                 F.col(f"{c}__inf").alias("n_inf"), F.col(f"{c}__large").alias("n_large"))
        for c in columns]))
    total = sum((F.col(f"{c}__missing") for c in columns[1:]), F.col(f"{columns[0]}__missing"))
    rows = summary.select("n_rows", total.alias("total_missing"), per_column)
    n = F.col("n_rows")
    return rows.select(
        "column_name",
        n.cast("bigint").alias("n_rows"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.try_divide(F.col("n_missing"), n).cast("double").alias("missing_share"),
        F.col("n_inf").cast("bigint").alias("n_inf"),
        (F.col("n_inf") > 0).alias("any_inf"),
        (F.col("n_large") > 0).alias("any_large"),
        F.col("total_missing").cast("bigint").alias("total_missing"),
        F.try_divide(F.col("total_missing"), n * len(columns)).cast("double").alias("total_missing_share"),
    )


def compare_feeds(state: DataFrame) -> DataFrame:
    """Per symbol and year: days from each feed, and the range of the fallback's close over the primary's.

    ``state`` holds each day's best row of both feeds. Only days with two finite closes
    are compared, and none whose primary close is 0.
    """
    primary, fallback = finite("best_primary.close"), finite("best_fallback.close")
    ratio = F.when(primary != 0, fallback / F.nullif(primary, F.lit(0.0)))
    days = state.select("symbol", F.year("trade_date").alias("year"), "best_primary", "best_fallback", ratio.alias("ratio"))
    return days.groupBy("symbol", "year").agg(  # a year of one symbol: few enough days for an exact median
        F.count("best_primary").alias("n_primary"), F.count("best_fallback").alias("n_fallback"), F.count("ratio").alias("n_compared"),
        F.min("ratio").alias("min_ratio"), F.median("ratio").alias("median_ratio"), F.max("ratio").alias("max_ratio"))

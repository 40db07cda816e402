"""Window primitives over ordered series.

A series is the rows of one key (a symbol or an index code) in date order.
Every look-back counts rows, never calendar days. A *strict* n-window is
missing unless all n values are present; a *partial* one uses what is there.

All windows share one partitioning (the key), so a chain of them costs a
single shuffle; Spark stacks the window layers on the sorted partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from .nulls import col, nan_to_null

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing
CURRENT = Window.currentRow


@dataclass(frozen=True)
class Series:
    """Names of the key and order columns of a panel of series."""

    key: str = "symbol"
    order: str = "trade_date"

    @property
    def w(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(self.order)

    def trailing(self, n: int) -> WindowSpec:
        """The n rows ending at the current row."""
        return self.w.rowsBetween(-(n - 1), CURRENT)

    def between(self, start: int, end: int) -> WindowSpec:
        return self.w.rowsBetween(start, end)

    @property
    def running(self) -> WindowSpec:
        return self.w.rowsBetween(UNBOUNDED_PRECEDING, CURRENT)

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(self.key)

    # ---- shifts -------------------------------------------------------
    def lag(self, x, k: int = 1) -> Column:
        return F.lag(col(x), k).over(self.w)

    def lead(self, x, k: int = 1) -> Column:
        return F.lead(col(x), k).over(self.w)

    def forward_fill(self, x) -> Column:
        """Carry the last non-null value forward; leading gaps stay missing."""
        return F.last(col(x), ignorenulls=True).over(self.running)

    def running_sum(self, x) -> Column:
        return F.sum(col(x)).over(self.running)

    def running_max(self, x) -> Column:
        return F.max(col(x)).over(self.running)

    # ---- strict windows ----------------------------------------------
    def _strict(self, agg, x, frame: WindowSpec, n: int) -> Column:
        x = col(x)
        return F.when(F.count(x).over(frame) == n, agg(x).over(frame))

    def strict_mean(self, x, n: int) -> Column:
        return self._strict(F.avg, x, self.trailing(n), n)

    def strict_sum(self, x, n: int) -> Column:
        return self._strict(F.sum, x, self.trailing(n), n)

    def strict_std(self, x, n: int) -> Column:
        return nan_to_null(self._strict(F.stddev_samp, x, self.trailing(n), n))

    def strict_min(self, x, n: int) -> Column:
        return self._strict(F.min, x, self.trailing(n), n)

    def strict_max(self, x, n: int) -> Column:
        return self._strict(F.max, x, self.trailing(n), n)

    def strict_median(self, x, n: int) -> Column:
        """Exact median, interpolated for even n."""
        return self._strict(lambda c: F.percentile(c, 0.5), x, self.trailing(n), n)

    def strict_mean_before(self, x, n: int) -> Column:
        """Mean of the n rows before the current one, all present."""
        return self._strict(F.avg, x, self.between(-n, -1), n)

    def strict_mean_offset(self, x, n: int, offset: int) -> Column:
        """Strict n-window mean ending ``offset`` rows before the current row."""
        return self._strict(F.avg, x, self.between(-(n - 1) - offset, -offset), n)

    # ---- partial windows ---------------------------------------------
    def partial_mean(self, x, n: int) -> Column:
        return F.avg(col(x)).over(self.trailing(n))

    def partial_std(self, x, n: int) -> Column:
        return nan_to_null(F.stddev_samp(col(x)).over(self.trailing(n)))

    def rows_so_far(self) -> Column:
        return F.count(F.lit(1)).over(self.running)

    # ---- shape statistics --------------------------------------------
    def strict_slope(self, y, n: int, index: str) -> Column:
        """Least-squares slope of y against its position; 0 when y is flat.

        ``index`` is a row-number column, so the slope equals the slope against
        0..n-1 of the window. Flat means a population deviation below 1e-8.
        """
        frame = self.trailing(n)
        y = col(y)
        full = F.count(y).over(frame) == n
        flat = F.stddev_pop(y).over(frame) < 1e-8
        return F.when(full, F.when(flat, F.lit(0.0)).otherwise(F.regr_slope(y, F.col(index)).over(frame)))

    def strict_skew(self, x, n: int) -> Column:
        """Bias-corrected sample skewness; 0 when the window is constant."""
        frame = self.trailing(n)
        x = col(x)
        full = F.count(x).over(frame) == n
        const = F.max(x).over(frame) == F.min(x).over(frame)
        factor = (n * (n - 1)) ** 0.5 / (n - 2)
        g1 = F.skewness(x).over(frame)
        return F.when(full, F.when(const, F.lit(0.0)).otherwise(nan_to_null(g1 * F.lit(factor))))

    def strict_lag1_autocorr(self, x, prev, n: int) -> Column:
        """Pearson correlation of the n-1 pairs (x[t-1], x[t]) inside the n-window.

        ``prev`` is the lag-1 column of ``x``. Missing when either side is constant.
        """
        full = F.count(col(x)).over(self.trailing(n)) == n
        pairs = self.trailing(n - 1)
        cov = F.covar_samp(col(prev), col(x)).over(pairs)
        sa = F.stddev_samp(col(prev)).over(pairs)
        sb = F.stddev_samp(col(x)).over(pairs)
        return F.when(full & (sa > 0) & (sb > 0), nan_to_null(F.try_divide(cov, sa * sb)))

    def strict_pct_rank(self, x, n: int) -> Column:
        """Average-tie rank of the current value among the window's n values.

        ``(below + (equal + 1) / 2) / n`` where ``equal`` includes the value
        itself. Both counts use native array functions (a native sort, a position and
        a removal) rather than per-element lambdas.
        """
        frame = self.trailing(n)
        x = col(x)
        values = F.collect_list(x).over(frame)
        below = F.array_position(F.sort_array(values), x) - 1
        equal = F.size(values) - F.size(F.array_remove(values, x))
        return F.when((F.size(values) == n) & x.isNotNull(),
                      (below + (equal + 1) / 2.0) / F.lit(float(n)))

    def add_median_abs_dev(self, df: DataFrame, x, n: int, out: str) -> DataFrame:
        """Add ``out``: median of |x_i - window median| over a strict n-window.

        The sorted window, its median and the deviations are separate columns,
        so each is evaluated once per row rather than inside another lambda.
        """
        vals, med, dev = f"{out}__vals", f"{out}__med", f"{out}__dev"
        df = df.withColumn(vals, F.sort_array(F.collect_list(col(x)).over(self.trailing(n))))
        df = df.withColumn(med, array_median(F.col(vals)))
        df = df.withColumn(dev, F.sort_array(F.transform(vals, lambda v: F.abs(v - F.col(med)))))
        return df.withColumn(out, F.when(F.size(vals) == n, array_median(F.col(dev)))).drop(vals, med, dev)

    def add_mean_abs_dev(self, df: DataFrame, x, n: int, out: str) -> DataFrame:
        """Add ``out``: mean of |x_i - window mean| over the values present in the n-window."""
        vals, mean = f"{out}__vals", f"{out}__mean"
        df = df.withColumns({vals: F.collect_list(col(x)).over(self.trailing(n)),
                             mean: F.avg(col(x)).over(self.trailing(n))})
        total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + F.abs(v - F.col(mean)))
        return df.withColumn(out, F.when(F.size(vals) > 0, total / F.size(vals))).drop(vals, mean)

    def add_ewm(self, df: DataFrame, sources: dict[str, str], span: dict[str, int]) -> DataFrame:
        """See :func:`add_ewm`."""
        return add_ewm(df, self, sources, span)


def array_median(sorted_values: Column) -> Column:
    """Median of a sorted, null-free array; even sizes take the mean of the middle two."""
    n = F.size(sorted_values)
    mid = F.floor(n / 2).cast("int")
    upper = F.get(sorted_values, mid)
    lower = F.get(sorted_values, mid - 1)
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, upper).otherwise((lower + upper) / 2.0)


def add_ewm(df: DataFrame, series: Series, sources: dict[str, str], span: dict[str, float],
            block: int = 512) -> DataFrame:
    """Add adjusted exponentially weighted means ``sum b^i x[t-i] / sum b^i``.

    ``sources`` maps each output column to its input column and ``span`` maps it
    to its span, with ``b = 1 - 2 / (span + 1)``. The sum starts at the first
    non-null input and is not seeded, matching the adjusted definition.

    Spark has no recursive window, so each series is cut into blocks of
    ``block`` rows. Within a block the running sum of ``x * b^-j`` (j the
    position in the block) stays finite; the previous block's total enters
    with weight ``b^block``, and older blocks weigh less than ``b^(2 block)``,
    which is below double precision for spans up to 26 with 512-row blocks.
    Inputs must be forward-filled (no gaps after the first value).
    """
    w = series.w
    tag = "_ewm" + "_".join(sorted(sources))[:40]
    rn, blk, pos = f"{tag}_rn", f"{tag}_blk", f"{tag}_pos"
    df = df.withColumn(rn, F.row_number().over(w) - 1)
    df = df.withColumns({blk: F.floor(F.col(rn) / block), pos: F.col(rn) % block})
    in_block = Window.partitionBy(series.key, blk).orderBy(series.order)
    layer2, layer3, final = {}, {}, {}
    for out, src in sources.items():
        b = 1.0 - 2.0 / (span[out] + 1.0)
        term = F.coalesce(col(src), F.lit(0.0)) * F.pow(F.lit(b), -F.col(pos))
        layer2[f"{out}_s"] = F.sum(term).over(in_block.rowsBetween(UNBOUNDED_PRECEDING, CURRENT))
        layer2[f"{out}_t"] = F.sum(term).over(Window.partitionBy(series.key, blk))
        layer2[f"{out}_n"] = F.count(col(src)).over(series.running)
    df = df.withColumns(layer2)
    for out in sources:
        layer3[f"{out}_p"] = F.coalesce(F.lag(f"{out}_t", block).over(w), F.lit(0.0))
    df = df.withColumns(layer3)
    for out in sources:
        b = 1.0 - 2.0 / (span[out] + 1.0)
        n = F.col(f"{out}_n")
        num = F.pow(F.lit(b), F.col(pos)) * (F.col(f"{out}_s") + F.col(f"{out}_p") * F.lit(b ** block))
        den = (1.0 - F.pow(F.lit(b), n)) / (1.0 - b)
        final[out] = F.when(n > 0, num / den)
    helper = [rn, blk, pos] + [f"{o}_{s}" for o in sources for s in ("s", "t", "n", "p")]
    return df.withColumns(final).drop(*helper)

"""Sliding statistics of ordered series, many rows at a time.

Spark's sliding frames visit every value of every row's window one by one, so their cost
is rows times width times some hundred nanoseconds. Here Spark still partitions and orders the
series, and its tasks hand on batches of whole series; each step of a window is then one
vector operation over a batch. Values are taken in in Spark's order and by the same updates as
in its own aggregates, so the results are those of the frames in :class:`Series`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from .windows import Series

PLACE = "_place"  # a row's position in its series, from 0
Found = tuple[np.ndarray, np.ndarray]  # values, and which of them are not null


class Values:
    """A column of whole series, with nulls as 0."""

    def __init__(self, column: pa.ChunkedArray, place: np.ndarray, reach: int):
        self.known = column.is_valid().to_numpy()
        self.place, self.reach = place, reach
        self.x = np.where(self.known, column.cast(pa.float64()).to_numpy(), 0.0)

    @cached_property
    def _padded(self) -> np.ndarray:
        return np.concatenate([np.zeros(self.reach), self.x])

    @cached_property
    def _padded_known(self) -> np.ndarray:
        return np.concatenate([np.zeros(self.reach, bool), self.known])

    def back(self, k: int) -> np.ndarray:
        """The values k rows before; the first k rows of a series get some other number."""
        return self._padded[self.reach - k:len(self._padded) - k]

    def has(self, k: int) -> np.ndarray:
        """Whether there is a value k rows before in the same series."""
        return self._padded_known[self.reach - k:len(self._padded) - k] & (self.place >= k)

    @cached_property
    def unbroken(self) -> np.ndarray:
        """How many rows in a row, up to each, have a value."""
        at = np.arange(len(self.x))
        return np.minimum(at - np.maximum.accumulate(np.where(self.known, -1, at)), self.place + 1)

    def full(self, n: int, offset: int = 0) -> np.ndarray:
        """Whether all n values are there in the window that ends ``offset`` rows before."""
        runs = np.concatenate([np.zeros(offset, int), self.unbroken])[:len(self.x)]
        return (runs >= n) & (self.place >= offset)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows with a full window, and those windows."""
        rows = np.flatnonzero(self.full(n))
        if not len(rows):
            return rows, np.empty((0, n))
        return rows, np.lib.stride_tricks.sliding_window_view(self.x, n)[rows - n + 1]


def _moments(steps: Iterator[tuple], order: int = 2) -> tuple:
    """Count, mean and central sums of (value, whether it counts) pairs; None means that all count."""
    count = mean = m2 = m3 = 0.0
    for x, counts in steps:
        delta = x - mean
        if counts is None:
            count = count + 1.0
            part = delta / count
        else:
            count = count + counts
            delta = np.where(counts, delta, 0.0)
            part = delta / np.maximum(count, 1.0)
        mean = mean + part
        m2 = m2 + delta * (delta - part)
        if order > 2:
            m3 = m3 - 3.0 * part * m2 + delta * (delta * delta - part * part)
    return count, mean, m2, m3


def _covariation(xs: list[np.ndarray], ys: list[np.ndarray]) -> np.ndarray:
    x_mean = y_mean = total = 0.0
    for count, (x, y) in enumerate(zip(xs, ys, strict=True), 1):
        dx, dy = x - x_mean, y - y_mean
        x_mean, y_mean = x_mean + dx / count, y_mean + dy / count
        total = total + dx * (y - y_mean)
    return total


def _all(v: Values, n: int, offset: int = 0) -> list[np.ndarray]:
    return [v.back(k + offset) for k in range(n - 1, -1, -1)]


def _not_nan(x: np.ndarray, known: np.ndarray) -> Found:
    return x, known & ~np.isnan(x)


def total(v: Values, n: int) -> Found:
    return sum(_all(v, n), 0.0), v.full(n)


def mean(v: Values, n: int, offset: int) -> Found:
    return sum(_all(v, n, offset), 0.0) / n, v.full(n, offset)


def partial_mean(v: Values, n: int) -> Found:
    added, count = 0.0, 0
    for k in range(n - 1, -1, -1):
        has = v.has(k)
        added, count = added + np.where(has, v.back(k), 0.0), count + has
    return added / np.maximum(count, 1), count > 0


def deviation(v: Values, n: int) -> Found:
    _, _, m2, _ = _moments((x, None) for x in _all(v, n))
    return _not_nan(np.sqrt(m2 / (n - 1)), v.full(n))


def partial_deviation(v: Values, n: int) -> Found:
    count, _, m2, _ = _moments((v.back(k), v.has(k)) for k in range(n - 1, -1, -1))
    return _not_nan(np.sqrt(m2 / np.maximum(count - 1, 1)), count > 1)


def least(v: Values, n: int) -> Found:
    return np.fmin.reduce(_all(v, n)), v.full(n)


def greatest(v: Values, n: int) -> Found:
    return np.maximum.reduce(_all(v, n)), v.full(n)  # NaN is the greatest


def _middle(ordered: np.ndarray) -> np.ndarray:
    n = ordered.shape[1]
    return ordered[:, n // 2] if n % 2 else (ordered[:, n // 2 - 1] + ordered[:, n // 2]) / 2.0


def median(v: Values, n: int) -> Found:
    rows, windows = v.windows(n)
    out = np.zeros(len(v.x))
    out[rows] = _middle(np.sort(windows, axis=1))
    return out, v.full(n)


def median_deviation(v: Values, n: int) -> Found:
    rows, windows = v.windows(n)
    out = np.zeros(len(v.x))
    out[rows] = _middle(np.sort(np.abs(windows - _middle(np.sort(windows, axis=1))[:, None]), axis=1))
    return out, v.full(n)


def mean_deviation(v: Values, n: int) -> Found:
    center, _ = partial_mean(v, n)
    added, count = 0.0, 0
    for k in range(n - 1, -1, -1):
        has = v.has(k)
        added, count = added + np.where(has, np.abs(v.back(k) - center), 0.0), count + has
    return added / np.maximum(count, 1), count > 0


def slope(y: Values, index: Values, n: int) -> Found:
    ys, xs = _all(y, n), _all(index, n)
    flat = np.sqrt(_moments((v, None) for v in ys)[2] / n) < 1e-8
    return np.where(flat, 0.0, _covariation(xs, ys) / _moments((v, None) for v in xs)[2]), y.full(n)


def skew(v: Values, n: int) -> Found:
    values = _all(v, n)
    _, _, m2, m3 = _moments(((x, None) for x in values), 3)
    found = np.sqrt(float(n)) * m3 / np.sqrt(m2 * m2 * m2) * ((n * (n - 1)) ** 0.5 / (n - 2))
    constant = np.maximum.reduce(values) == np.fmin.reduce(values)
    return _not_nan(np.where(constant, 0.0, np.where(m2 == 0, np.nan, found)), v.full(n))


def autocorrelation(v: Values, before: Values, n: int) -> Found:
    xs, ys = _all(before, n - 1), _all(v, n - 1)
    sides = [np.sqrt(_moments((x, None) for x in side)[2] / (n - 2)) for side in (xs, ys)]
    spread = sides[0] * sides[1]
    varied = ~(sides[0] <= 0) & ~(sides[1] <= 0) & (spread != 0)
    return _not_nan(_covariation(xs, ys) / (n - 2) / spread, v.full(n) & varied)


def share_below(v: Values, n: int) -> Found:
    below, equal = np.zeros(len(v.x), np.int32), np.zeros(len(v.x), np.int32)
    for x in _all(v, n):
        below += x < v.x
        equal += x == v.x
    return (below + (equal + 1) / 2.0) / n, v.full(n)


def earlier(v: Values, k: int) -> Found:
    return v.back(k), v.has(k)


def latest(v: Values) -> Found:
    at = np.arange(len(v.x))
    last = np.maximum.accumulate(np.where(v.known, at, -1))
    return v.x[last], (last >= 0) & (at - last <= v.place)


def _by_series(x: np.ndarray, place: np.ndarray, accumulate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    return np.concatenate([accumulate(part) for part in np.split(x, np.flatnonzero(place == 0)[1:])])


def running_total(v: Values) -> Found:
    return _by_series(v.x, v.place, np.cumsum), latest(v)[1]


def running_greatest(v: Values) -> Found:
    return _by_series(np.where(v.known, v.x, -np.inf), v.place, np.maximum.accumulate), latest(v)[1]


def weighted_mean(v: Values, span: int) -> Found:
    """Adjusted exponentially weighted mean; weights below double precision are left out."""
    b = 1.0 - 2.0 / (span + 1.0)
    added, width = v.x, 1
    while b ** width > 1e-17:  # each round doubles the rows that are summed
        added = added + np.where(v.place >= width, np.concatenate([np.zeros(width), added])[:len(added)], 0.0) * b ** width
        width *= 2
    before = np.cumsum(v.known) - v.known
    count = np.cumsum(v.known) - before[np.arange(len(v.x)) - v.place]
    return added / np.where(count > 0, (1.0 - b ** count) / (1.0 - b), 1.0), count > 0


class SlidingSeries(Series):
    """A series whose look-backs are noted, to be computed together by :func:`add_statistics`.

    Each gives a reference to the column that will hold it.
    """

    def __init__(self, series: Series):
        super().__init__(series.key, series.order)
        object.__setattr__(self, "noted", {})

    def _note(self, statistic: Callable, sources: tuple[str, ...], *numbers: int) -> Column:
        name = "_".join(["", statistic.__name__, *map(str, numbers), *sources])
        self.noted[name] = (statistic, sources, numbers)
        return F.col(name)

    def lag(self, x: str, k: int = 1) -> Column:
        return self._note(earlier, (x,), k)

    def forward_fill(self, x: str) -> Column:
        return self._note(latest, (x,))

    def running_sum(self, x: str) -> Column:
        return self._note(running_total, (x,))

    def running_max(self, x: str) -> Column:
        return self._note(running_greatest, (x,))

    def rows_so_far(self) -> Column:
        return F.col(PLACE) + 1

    def add_ewm(self, df, sources: dict[str, str], span: dict[str, int]):
        return df.withColumns({out: self._note(weighted_mean, (x,), span[out]) for out, x in sources.items()})

    def strict_mean(self, x: str, n: int) -> Column:
        return self._note(mean, (x,), n, 0)

    def strict_mean_before(self, x: str, n: int) -> Column:
        return self._note(mean, (x,), n, 1)

    def strict_mean_offset(self, x: str, n: int, offset: int) -> Column:
        return self._note(mean, (x,), n, offset)

    def strict_sum(self, x: str, n: int) -> Column:
        return self._note(total, (x,), n)

    def strict_std(self, x: str, n: int) -> Column:
        return self._note(deviation, (x,), n)

    def strict_min(self, x: str, n: int) -> Column:
        return self._note(least, (x,), n)

    def strict_max(self, x: str, n: int) -> Column:
        return self._note(greatest, (x,), n)

    def strict_median(self, x: str, n: int) -> Column:
        return self._note(median, (x,), n)

    def partial_mean(self, x: str, n: int) -> Column:
        return self._note(partial_mean, (x,), n)

    def partial_std(self, x: str, n: int) -> Column:
        return self._note(partial_deviation, (x,), n)

    def strict_slope(self, y: str, n: int, index: str) -> Column:
        return self._note(slope, (y, index), n)

    def strict_skew(self, x: str, n: int) -> Column:
        return self._note(skew, (x,), n)

    def strict_lag1_autocorr(self, x: str, prev: str, n: int) -> Column:
        return self._note(autocorrelation, (x, prev), n)

    def strict_pct_rank(self, x: str, n: int) -> Column:
        return self._note(share_below, (x,), n)

    def add_median_abs_dev(self, df, x: str, n: int, out: str):
        return df.withColumn(out, self._note(median_deviation, (x,), n))

    def add_mean_abs_dev(self, df, x: str, n: int, out: str):
        return df.withColumn(out, self._note(mean_deviation, (x,), n))


def whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut only where a series begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column(PLACE).to_numpy() == 0)
        if len(starts):
            if begun := [b for b in (*held, batch.slice(0, starts[-1])) if b.num_rows]:
                yield pa.Table.from_batches(begun)
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if begun := [b for b in held if b.num_rows]:
        yield pa.Table.from_batches(begun)


def with_places(df: DataFrame, series: Series) -> DataFrame:
    """Add each row's ``PLACE`` in its series. This window also brings each series, in order, into one task."""
    return df.withColumn(PLACE, F.row_number().over(series.w) - 1)


def add_statistics(df: DataFrame, noted: dict[str, tuple]) -> DataFrame:
    """Add the look-backs noted by a :class:`SlidingSeries` to rows as :func:`with_places` left them.

    Rows leave in the same order, so further calls need neither a shuffle nor a sort.
    """
    schema = StructType(list(df.schema.fields))
    for name in noted:
        schema = schema.add(name, DoubleType())
    reach = max(sum(numbers) for _, _, numbers in noted.values())  # rows looked back at

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_series(batches):
            place = rows.column(PLACE).to_numpy()
            values = {x: Values(rows.column(x), place, reach) for _, sources, _ in noted.values() for x in sources}
            with np.errstate(all="ignore"):
                for name, (statistic, sources, numbers) in noted.items():
                    found, known = statistic(*[values[x] for x in sources], *numbers)
                    rows = rows.append_column(name, pa.array(found, pa.float64(), mask=~known, from_pandas=False))
            yield from rows.combine_chunks().to_batches()

    return df.mapInArrow(compute, schema)

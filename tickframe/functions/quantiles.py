"""Exact percentiles of many columns at once, without one task per column or group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer. Here every 20th value of each sorted batch of rows goes into a sketch of its column, which
brackets every wanted rank. A second pass counts the values below a bracket and keeps only the
distinct values inside it, a small share of the column. Those are cut into bins, and only
the bins that hold a wanted rank are sorted: about one value in 100,000 per task.
Percentiles are linearly interpolated at position ``p (n - 1)`` of the sorted
values, as in NumPy's default.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

APPROX_ACCURACY = 10000
# The exact path only needs a bracket that surely holds the wanted rank: a coarser
# sketch is cheaper and leaves about 8 / BRACKET_ACCURACY of a column inside it.
BRACKET_ACCURACY = 1000
STEP = 20  # of a batch's sorted values, one in so many is sketched
BINS = 1024


def _by_group(batches: Iterator[pa.RecordBatch], fill: dict | None) -> Iterator[tuple[object, list[np.ndarray]]]:
    """Each batch's groups, with the sorted values of every column; missing ones count as the group's ``fill``, if given."""
    for batch in batches:
        groups, rows = batch.column(0), np.arange(batch.num_rows)
        if pa.types.is_list(groups.type):
            groups, rows = groups.flatten(), pc.list_parent_indices(groups).to_numpy()
        codes = groups.dictionary_encode(null_encoding="encode")
        places = codes.indices.to_numpy()
        # Nulls become NaN, which sorts last.
        columns = np.ascontiguousarray(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T)
        for code, group in enumerate(codes.dictionary.to_pylist()):
            if fill is not None and group not in fill:
                continue
            own = columns[:, rows[places == code]]
            if fill is not None:
                own = np.where(np.isnan(own), np.array(fill[group])[:, None], own)
            own.sort(axis=1)
            known = own.shape[1] - np.isnan(own).sum(axis=1)
            yield group, [x[:n] for x, n in zip(own, known, strict=True)]


def _wide(df: DataFrame, columns: dict[str, Column], by: str | None) -> DataFrame:
    """The group or groups of each row, and its values in one array: Spark hands that to Python much faster than many columns."""
    return df.select((F.col(by) if by else F.lit(0)).alias("_g"), F.array(*[x.cast("double") for x in columns.values()]).alias("_x"))


def _group_type(wide: DataFrame) -> DataType:
    kind = wide.schema["_g"].dataType
    return kind.elementType if isinstance(kind, ArrayType) else kind


def _sketch(df: DataFrame, columns: dict[str, Column], probs: list[float], by: str | None, accuracy: int, fill: dict | None) -> list[tuple]:
    """Per group, for each column, its count and its smallest value, largest value and about those at ``probs``."""
    wide = _wide(df, columns, by)
    group = _group_type(wide)

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, values in _by_group(batches, fill):
            some = [c for c, x in enumerate(values) if len(x)]
            yield pa.RecordBatch.from_pydict({
                "_g": pa.array([g] * len(some), to_arrow_type(group)), "_c": pa.array(some, pa.int32()), "_n": pa.array([len(values[c]) for c in some], pa.int64()),
                "_lo": pa.array([values[c][0] for c in some], pa.float64()), "_hi": pa.array([values[c][-1] for c in some], pa.float64()),
                "_x": pa.array([values[c][min(STEP // 2, len(values[c]) // 2)::STEP] for c in some], pa.list_(pa.float64()))})

    thinned = wide.mapInArrow(thin, f"_g {group.simpleString()}, _c int, _n long, _lo double, _hi double, _x array<double>").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = thinned.groupBy("_g", "_c").agg(F.sum("_n"), F.min("_lo"), F.max("_hi")).collect()
        inner = thinned.select("_g", "_c", F.explode("_x").alias("_x")).groupBy("_g", "_c").agg(F.percentile_approx("_x", probs, accuracy)).collect()
    finally:
        thinned.unpersist()
    found = {(r[0], r[1]): r[2] for r in inner}
    stats: dict = {}
    for g, c, n, lo, hi in ranges:
        stats.setdefault(g, [{"n": 0, "q": None} for _ in columns])[c] = {"n": n, "q": [lo, hi, *found[g, c]]}
    return [(g if by else None, of) for g, of in stats.items()]


def approx_column_percentiles(df: DataFrame, columns: dict[str, Column], probs: list[float],
                              accuracy: int = APPROX_ACCURACY) -> dict[str, tuple[int, list[float]]]:
    """Per column, the number of non-null values and, for each of ``probs``, a value whose rank is within ``n / accuracy``."""
    parts = [F.struct(F.count(x).alias("n"), F.percentile_approx(x, list(probs), accuracy).alias("q")) for x in columns.values()]
    stats = df.agg(F.array(*parts)).first()[0]
    return {name: (s["n"], s["q"]) for name, s in zip(columns, stats, strict=True) if s["n"]}


def column_percentiles(df: DataFrame, columns: dict[str, Column], probs: list[float], by: str | None = None,
                       accuracy: int = BRACKET_ACCURACY, fill: dict | None = None) -> dict:
    """``{group: {column: (n, [percentile for each of probs])}}``, exact, over non-null values without NaN.

    Without ``by`` the only group is None; if ``by`` is an array, a row belongs to every group in it. ``fill`` has a list for
    each group that is wanted, with the value that stands for missing ones in each column.
    Columns without values are left out. ``df`` is read
    three times or less, so callers store it if it is expensive. The result is a few
    numbers for each group and column.
    """
    slack = 4.0 / accuracy
    edges = [e for p in probs for e in (max(p - slack, 0.0), min(p + slack, 1.0))]
    counts, wanted = {}, {}
    for group, stats in _sketch(df, columns, edges, by, accuracy, fill):
        for c, s in enumerate(stats):
            counts[group, c] = s["n"]
            for i, p in enumerate(probs):
                if s["n"]:
                    at = p * (s["n"] - 1)
                    lo, hi = s["q"][2 * i + 2:2 * i + 4]
                    wanted[group, c * len(probs) + i] = (lo, hi, math.floor(at), math.ceil(at), *s["q"][:2])
    found = _values_at(df, columns, len(probs), wanted, by, fill)
    # Where the sketch missed a rank the bracket is the whole range.
    missed = {k: (*w[4:], *w[2:]) for k, w in wanted.items() if None in found.get(k, (None,))}
    if missed:
        found |= _values_at(df, columns, len(probs), missed, by, fill)
    result: dict = {}
    for (group, c), n in counts.items():
        if n:
            values = []
            for i, p in enumerate(probs):
                low, high = found[group, c * len(probs) + i]
                at = p * (n - 1)
                values.append(low + (at - math.floor(at)) * (high - low))
            result.setdefault(group, {})[list(columns)[c]] = (n, values)
    return result


def _values_at(df: DataFrame, columns: dict[str, Column], k: int, wanted: dict, by: str | None, fill: dict | None) -> dict:
    """The values at two ranks of each (group, slot), given a bracket ``(lo, hi, rank, rank, ...)`` that holds them.

    Slot ``c * k + i`` is the i-th percentile of column c.
    """
    if not wanted:
        return {}
    spark = df.sparkSession
    wide = _wide(df, columns, by)
    group, edges = _group_type(wide), {(g if by else 0, s): w[:2] for (g, s), w in wanted.items()}
    ranks = spark.createDataFrame([(g if by else 0, s, *map(float, w[:2]), *w[2:4]) for (g, s), w in wanted.items()],
                                  f"_g {group.simpleString()}, _s int, _lo double, _hi double, _t0 long, _t1 long")

    # Values below a bracket are counted under null, those inside by value, and those above have no slot.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, columns_of in _by_group(batches, fill):
            slots, values, times = [], [], []
            for s in range(len(columns_of) * k):
                x = columns_of[s // k]
                if len(x) and (g, s) in edges:
                    lo, hi = edges[g, s]
                    first, last = np.searchsorted(x, lo, "left"), np.searchsorted(x, hi, "right")
                    inside, n = np.unique(x[first:last], return_counts=True)
                    slots.append(np.full(len(n) + 1, s, np.int32))
                    values.append(np.append(inside, np.nan))
                    times.append(np.append(n, first))
            if slots:
                x, n = np.concatenate(values), np.concatenate(times)
                yield pa.RecordBatch.from_pydict({
                    "_g": pa.array([g] * len(x), to_arrow_type(group)), "_s": pa.array(np.concatenate(slots)),
                    "_x": pa.array(x, mask=np.isnan(x)), "_n": pa.array(n, pa.int64())})

    inside = (wide.mapInArrow(count, f"_g {group.simpleString()}, _s int, _x double, _n long")
              .groupBy("_g", "_s", "_x").agg(F.sum("_n").alias("_n")))
    width = F.col("_hi") - F.col("_lo")
    share = F.when(width > 0, (F.col("_x") - F.col("_lo")) / width * (BINS - 1)).otherwise(0.0)
    inside = inside.join(F.broadcast(ranks), ["_g", "_s"]).withColumn("_bin", F.coalesce(F.floor(share), F.lit(-1)))
    inside = inside.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bins = inside.groupBy("_g", "_s", "_bin", "_t0", "_t1").agg(F.sum("_n").alias("_n"))
        before = lambda *keys: Window.partitionBy("_g", "_s", *keys).rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum("_n").over(before().orderBy("_bin")), F.lit(0))
        holds = lambda t: (F.col("_from") <= F.col(t)) & (F.col(t) < F.col("_from") + F.col("_n"))
        bins = bins.withColumn("_from", start).where(holds("_t0") | holds("_t1")).select("_g", "_s", "_bin", F.col("_from").alias("_start"))
        place = F.col("_start") + F.coalesce(F.sum("_n").over(before("_bin").orderBy("_x")), F.lit(0))
        hits = inside.join(bins, ["_g", "_s", "_bin"]).withColumn("_from", place).groupBy("_g", "_s").agg(
            *[F.max(F.when(holds(t), F.col("_x"))) for t in ("_t0", "_t1")])
        return {(r[0] if by else None, r[1]): (r[2], r[3]) for r in hits.collect()}
    finally:
        inside.unpersist()

"""Passages that documents share, found with a sparse suffix array.

A text is a sequence of words, and a suffix starts at each word. Only suffixes
at minimisers are kept: positions whose next few words have the smallest hash
within a window, so equal passages keep the same suffixes. All suffixes are
sorted by the words that follow, neighbours in that order are compared, and
their matches are extended to the left and right. Where more suffixes share
their next words than are compared, the remaining passages are found by equality.

A match of the shortest length must share the words right after the suffix's
start, whatever it shares to the left. These words take part as one 64-bit hash;
the words around them, which decide where a match ends, as two bytes each. An end
may therefore rarely be taken one word too far: one time in 65,535 for each document
that shares the passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import materialize

GRAM, WINDOW, NEIGHBOURS = 4, 20, 8
#: Bytes that stand for a suffix's surroundings.
AROUND = 8 + 4 * WINDOW
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest (or largest) of every ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Positions whose next ``GRAM`` word hashes, combined, are the smallest of some ``WINDOW`` positions in a row."""
    n = len(hashes) - GRAM + 1
    mixed = sum(hashes[i:i + n] * np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0x632BE59BD9B4E019 & (1 << 64) - 1) for i in range(GRAM))
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    if n <= WINDOW:
        return np.flatnonzero(mixed == mixed.min()) if n > 0 else np.zeros(0, np.int64)
    least = np.pad(_sliding(mixed, WINDOW, np.minimum), WINDOW - 1)
    return np.flatnonzero(_sliding(least, WINDOW, np.maximum) == mixed)


def _heads(hashes: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit hash of the next ``words`` words at some positions, from running sums."""
    factor = 0x9E3779B97F4A7C15
    spread = (hashes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    up, down = np.full((2, len(hashes) + 1), np.array([[factor], [pow(factor, -1, 1 << 64)]], np.uint64))
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread * up[:-1], dtype=np.uint64)))
    return (sums[at + words] - sums[at]) * down[at]


def suffixes(text: bytes | None, shortest: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Positions of a text's kept suffixes and, for each, what is compared and where it comes again.

    That is 8 bytes for the next ``shortest - WINDOW`` words, and 2 for each of the
    ``WINDOW`` words after them and before the suffix, nearest first; 0 is past the text.
    Surroundings that a text repeats are given once, with the distances from their first
    position to the later ones. Short texts have none.
    """
    words, head = (text or b"").translate(_LOWER).split(), shortest - WINDOW
    if len(words) < shortest:
        return np.zeros(0, np.int64), np.zeros((0, AROUND), np.uint8), []
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    at = minimisers(hashes)
    at = at[np.minimum(at, WINDOW) + np.minimum(len(words) - at, shortest) >= shortest]
    line = np.zeros(len(words) + 2 * WINDOW, np.uint16)
    line[WINDOW:-WINDOW] = (hashes * np.uint64(0x9E3779B1) >> np.uint64(13)) % np.uint64(65535) + np.uint64(1)
    near = np.lib.stride_tricks.sliding_window_view(line, WINDOW)
    heads = _heads(hashes, at, head).view(np.uint16).reshape(-1, 4)
    around = np.ascontiguousarray(np.concatenate((heads, near[at + head + WINDOW], near[at][:, ::-1]), axis=1)).view(np.uint8)
    _, first, group = np.unique(around.view(f"S{AROUND}").ravel(), return_index=True, return_inverse=True)
    again = [at[:0]] * len(first)
    if len(first) < len(at):
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group)
        ends = np.cumsum(sizes)
        for i in np.flatnonzero(sizes > 1):
            again[i] = at[order[ends[i] - sizes[i] + 1:ends[i]]] - at[first[i]]
    return at[first], around[first], again


def compare_neighbours(around: np.ndarray, owner: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For sorted suffixes: words shared onwards and backwards with the best neighbour of another document, and its row.

    The row is -1 where no neighbour shares ``shortest`` words. Last comes whether the
    best match may not be all: a suffix that shares its next words with the last of the
    neighbours compared, or has matches that reach further on one side, has more to find.
    Of suffixes with equal surroundings the first and last stand for all.
    """
    n = len(around)
    right, left, partner = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
    heads = np.ascontiguousarray(around[:, :8]).view(np.uint64).ravel()
    near = np.ascontiguousarray(around[:, 8:]).view(np.uint16)
    matches = []
    for away in range(1, min(NEIGHBOURS, n - 1) + 1):
        a = np.flatnonzero((heads[:-away] == heads[away:]) & (owner[:-away] != owner[away:]))
        same = (near[a] == near[a + away]) & (near[a] != 0)
        after, back = (np.pad(side, ((0, 0), (0, 1))).argmin(axis=1) for side in (same[:, :WINDOW], same[:, WINDOW:]))
        onwards = shortest - WINDOW + after
        long = onwards + back >= shortest
        a, onwards, back = a[long], onwards[long], back[long]
        matches.append((a, a + away, onwards, back))
        for row, other in ((a, a + away), (a + away, a)):
            better = onwards + back > right[row] + left[row]
            right[row[better]], left[row[better]], partner[row[better]] = onwards[better], back[better], other[better]

    rows = np.arange(n)
    crowded = (heads == heads[np.maximum(rows - NEIGHBOURS, 0)]) | (heads == heads[np.minimum(rows + NEIGHBOURS, n - 1)])
    known = near != 0
    whole = ((partner >= 0) & (right == shortest - WINDOW + known[:, :WINDOW].sum(axis=1))
             & (left >= np.minimum(known[:, WINDOW:].sum(axis=1), WINDOW - 1)))
    changes = np.concatenate(([True], (around[1:] != around[:-1]).any(axis=1), [True]))
    more = crowded & (~whole | changes[:-1] | changes[1:])
    for a, b, onwards, back in matches:
        further = (onwards > right[a]) | (back > left[a]) | (onwards > right[b]) | (back > left[b])
        more[a[further]] = more[b[further]] = True
    return right, left, partner, more


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 50) -> DataFrame:
    """Passages of at least ``shortest`` words that occur in another document too.

    Returns one row per passage: ``key``, ``start`` and ``end`` (word numbers, the end
    exclusive), ``words`` and ``other_id`` (a document that shares some of it).
    Overlapping matches are joined. White space and the case of A to Z do not count.
    A passage that a document repeats within itself is reported at each of its places.

    Every such passage is found, however many documents hold it. Null and short texts have
    no passages; ``shortest`` must exceed ``WINDOW + GRAM``. The key must be a whole number; rows
    that repeat a key count as one document, and rows with a null key are left out. Other
    columns are ignored.
    """
    if shortest <= WINDOW + GRAM:
        raise ValueError(f"passages must have more than {WINDOW + GRAM} words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, held = batch.column(0).to_pylist(), [], 0
            for number, value in zip(ids, batch.column(1), strict=True):
                at, around, again = suffixes(value.as_py(), shortest)
                rows.append((np.full(len(at), number), at, around, again))
                held += len(at)
                if held > 100_000:
                    yield _suffix_batch(rows)
                    rows, held = [], 0
            if rows:
                yield _suffix_batch(rows)

    texts = docs.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{text}`").cast("binary").alias("text")).filter("id is not null")
    array = texts.mapInArrow(cut, "around binary, id bigint, at int, again array<int>").repartitionByRange("around", "id", "at").sortWithinPartitions("around", "id", "at")
    found = materialize(array.mapInArrow(lambda b: _matches(b, shortest),
                                         "id bigint, start int, end int, other bigint, at int, again array<int>, around binary"), "suffix-matches")
    once = found.filter("other is not null").select("id", "start", "end", "other", "again").union(_equal_windows(found, shortest))
    matches = (once.withColumn("further", F.explode(F.concat(F.array(F.lit(0)), "again")))
               .select("id", (F.col("start") + F.col("further")).alias("start"), (F.col("end") + F.col("further")).alias("end"), "other"))

    along = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    joined = matches.withColumn("fresh", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("passage", F.sum("fresh").over(along))
    return (joined.groupBy("id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other").alias("other_id"))
            .select(F.col("id").alias(key), "start", "end", (F.col("end") - F.col("start")).alias("words"), "other_id"))


def _equal_windows(found: DataFrame, shortest: int) -> DataFrame:
    """Passages of ``shortest`` words around the suffixes with more to find, beyond the matches they have.

    Each such passage starts fewer than ``WINDOW`` words before its suffix. All that start
    equally far before it are grouped by their words; only the smallest and largest
    document of a group are kept, so no group gathers in one task.
    """
    def window(before: int) -> Column:
        middle = 8 + 2 * WINDOW
        onwards, back = F.substring("around", 1, middle - 2 * before), F.substring("around", middle + 1, 2 * before)
        inside = F.substring("around", middle - 2 * before - 1, 2) != F.lit(b"\0\0")
        if before:
            inside &= F.substring("around", middle + 2 * before - 1, 2) != F.lit(b"\0\0")
        return F.struct(F.lit(before).alias("before"), F.when(inside, F.concat(onwards, back)).alias("words"))

    windows = (found.filter("around is not null")
               .select("id", "at", "again", "start", "end", F.explode(F.array(*[window(n) for n in range(WINDOW)])).alias("window"))
               .select("id", "at", "again", "start", "end", "window.*").filter("words is not null"))
    shared = materialize(windows.groupBy("before", "words").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high"),
                         "shared-windows")
    start = F.col("at") - F.col("before")
    fresh = windows.filter(F.col("start").isNull() | (start < F.col("start")) | (start + shortest > F.col("end")))
    return fresh.join(shared, ["before", "words"]).select(
        "id", start.alias("start"), (start + shortest).alias("end"), F.when(F.col("id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"),
        "again")


def _suffix_batch(rows: list[tuple]) -> pa.RecordBatch:
    *columns, places = zip(*rows, strict=True)
    ids, at, around = (np.concatenate(column) for column in columns)
    places = [some for own in places for some in own]
    ends = np.cumsum([0, *map(len, places)])
    again = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([at[:0], *places]), pa.int32()))
    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(around.shape[1]), len(around), [None, pa.py_buffer(np.ascontiguousarray(around))])
    return pa.RecordBatch.from_arrays([packed.cast(pa.binary()), pa.array(ids, pa.int64()), pa.array(at, pa.int32()), again],
                                      ["around", "id", "at", "again"])


def _matches(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Matches among sorted suffixes; those with more to find also pass on their surroundings."""
    around, ids, at = np.zeros((0, AROUND), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    again = pa.array([], pa.list_(pa.int32()))
    done = 0  # rows before it were reported and stay only as neighbours

    def report(upto: int) -> pa.RecordBatch:
        right, left, partner, more = compare_neighbours(around, ids, shortest)
        rows = np.arange(done, upto)
        rows = rows[(partner[rows] >= 0) | more[rows]]
        found = partner[rows] >= 0
        column = lambda values, kind: pa.array(values, kind, mask=~found)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[rows]), column((at - left)[rows], pa.int32()), column((at + right)[rows], pa.int32()),
             column(ids[partner[rows]], pa.int64()), pa.array(at[rows], pa.int32()), again.take(pa.array(rows)),
             pa.array([around[r].tobytes() if more[r] else None for r in rows], pa.binary())],
            ["id", "start", "end", "other", "at", "again", "around"])

    for batch in batches:
        new = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, AROUND)
        around = np.concatenate((around, new))
        ids, at = np.concatenate((ids, batch.column(1).to_numpy())), np.concatenate((at, batch.column(2).to_numpy()))
        again = pa.concat_arrays([again, batch.column(3).cast(again.type)])
        if len(around) > 4 * NEIGHBOURS:
            upto = len(around) - 2 * NEIGHBOURS
            yield report(upto)
            keep = max(0, upto - 2 * NEIGHBOURS)
            around, ids, at, again, done = around[keep:], ids[keep:], at[keep:], again[keep:], upto - keep
    if len(around):
        yield report(len(around))

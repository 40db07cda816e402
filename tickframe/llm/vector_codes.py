"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The parts that occur are stored once each, with their number, in lexicographic order.
Read in that order they form a trie. It is walked from left to right, a block of leaves
at a time: a node takes over the distances that its prefix has to every entry and adds
those of one more dimension, so common prefixes are measured once. At the leaves the
nearest entry is found, and the parts are summed by entry, weighted by their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.common import packed, unpacked
from tickframe.session import materialize

#: Larger components are cut to this, so that squared distances always fit 64 bits.
LIMIT = 1 << 24
#: Leaves measured together; their distances to 256 entries fit the processor's cache.
LEAVES = 256


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~unusable


def whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """One row per vector: its components times ``scale``, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)


def distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows in lexicographic order, each row's place among them, and their numbers.

    Rows come back as bytes that sort like the numbers they hold.
    """
    spelled = np.ascontiguousarray((parts + (1 << 31)).astype(">u4")).view(np.dtype((np.void, 4 * parts.shape[1])))
    return np.unique(spelled.ravel(), return_inverse=True, return_counts=True)


def numbers(spelled: np.ndarray, width: int) -> np.ndarray:
    """The rows that :func:`distinct` spelled."""
    return np.frombuffer(spelled.tobytes(), ">u4").reshape(-1, width).astype(np.int64) - (1 << 31)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted ``parts`` the nearest entry, the first of several, and its squared distance."""
    reach = int(max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)))
    exact = np.int32 if book.shape[1] * (2 * reach) ** 2 < 1 << 31 else np.int64
    parts, dimensions = parts.astype(exact), np.ascontiguousarray(book.T.astype(exact))
    entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), LEAVES):
        block = parts[start:start + LEAVES]
        # At every level, the distances of its nodes to all entries, and the node above each leaf.
        distances, above = np.zeros((1, len(book)), exact), np.zeros(len(block), np.int64)
        opens = np.arange(len(block)) == 0
        for values, entries in zip(block.T, dimensions, strict=True):
            opens[1:] |= values[1:] != values[:-1]
            first = np.flatnonzero(opens)
            level = values[first, None] - entries
            level *= level
            level += distances[above[first]]
            distances, above = level, np.cumsum(opens) - 1
        best = distances.argmin(axis=1)
        entry[start:start + LEAVES] = best[above]
        error[start:start + LEAVES] = distances[np.arange(len(best)), best][above]
    return entry, error


def stored_parts(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """The different parts of all ``vectors`` in order, as (``part``, ``spelled``, ``times``).

    Copies are counted before anything moves. Parts that several tasks saw have several rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, columns in enumerate(np.split(whole_numbers(batch.column(0), scale), parts, axis=1)):
                spelled, _, times = distinct(columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(times), part, np.int32)), pa.array(spelled.tolist(), pa.binary()), pa.array(times)],
                    ["part", "spelled", "times"])
    found = vectors.mapInArrow(cut, "part int, spelled binary, times long")
    return materialize(found.repartitionByRange("part", "spelled").sortWithinPartitions("part", "spelled"), "vector-parts")


def improved(books: list[np.ndarray], stored: DataFrame) -> list[np.ndarray]:
    """The codebooks with every used entry moved to the mean, rounded down, of the parts nearest to it."""
    size, width = books[0].shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(books), size, width + 1), np.int64)
        for batch in batches:
            part, times = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            rows = numbers(np.array(batch.column(1).to_pylist(), np.dtype((np.void, 4 * width))), width)
            for p in np.unique(part):
                mine = part == p
                entry, _ = nearest(rows[mine], books[p])
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                weighted = np.column_stack((rows[mine], np.ones(mine.sum(), np.int64))) * times[mine, None]
                totals[p, used] += np.add.reduceat(weighted[order], first)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    # As many numbers as the codebooks hold, whatever the number of vectors.
    sums = stored.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(len(books) * size * (width + 1), np.int64)
    totals[[row["place"] for row in sums]] = [row["total"] for row in sums]
    totals = totals.reshape(len(books), size, width + 1)
    return [np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book) for total, book in zip(totals, books, strict=True)]


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
                    rounds: int = 4, scale: int = 1024) -> list[np.ndarray]:
    """One codebook per part: the parts of the first ``entries`` vectors by ``key``, moved to better places in each round.

    All vectors take part in every round. They must be of one length, a multiple of ``parts``; those with missing or
    infinite components are left out. A table without any gives no codebooks.
    """
    usable = vectors.filter(is_complete(vector)).select(F.col(vector).alias("vector"), F.col(key).alias("key"))
    first = usable.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return []
    books = np.split(whole_numbers(pa.array([row["vector"] for row in first]), scale), parts, axis=1)
    stored = stored_parts(usable.select("vector"), parts, scale)
    for _ in range(rounds):
        books = improved(books, stored)
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """All complete vectors with ``code``, two hex digits per part, and ``error``, their squared distance from what it stands for.

    These two replace input columns of the same names. Repeated vectors give repeated rows.
    """
    @F.arrow_udf("struct<code: string, error: bigint>")
    def encoded(column: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(column), len(books)), np.uint8), np.zeros(len(column), np.int64)
        for part, columns in enumerate(np.split(whole_numbers(column, scale), len(books), axis=1) if len(column) else []):
            spelled, place, _ = distinct(columns)
            entry, error = nearest(numbers(spelled, columns.shape[1]), books[part])
            codes[:, part] = entry[place]
            errors += error[place]
        digits, each = codes.tobytes().hex(), 2 * len(books)
        spelled = [digits[i:i + each] for i in range(0, len(digits), each)]
        return pa.StructArray.from_arrays([pa.array(spelled, pa.string()), pa.array(errors)], ["code", "error"])

    kept = vectors.filter(is_complete(vector))
    found = encoded(F.col(vector)) if books else F.lit(None).cast("struct<code: string, error: bigint>")
    return kept.select(packed(vectors), found.alias("found")).select(
        *unpacked(vectors.columns, {"code": F.col("found.code"), "error": F.col("found.error")}))


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part and entry, with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()

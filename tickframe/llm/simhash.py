"""Near-duplicates by SimHash, found with the generalised pigeonhole principle.

Two fingerprints that differ in at most ``t`` bits must, for any division of
the bits into parts with thresholds ``t_i`` where the sum of ``t_i + 1`` is
``t + 1``, come within ``t_i`` bits of each other in at least one part. Bits
that vary together are put into the same part, the thresholds are chosen by
dynamic programming on the number of candidates that each would bring, counted
over all fingerprints, and candidates are checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.session import materialize

BITS = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text's word shingles, with A to Z in lower case.

    A bit is set if over half of the shingles' XXH64 hashes (seed 42) have it. A text
    of fewer words is one shingle; without any word the fingerprint is zero.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, n // 50_000 + 1):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """One row per input row: ``id`` and ``fp``, the fingerprint as a signed 64-bit number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"id {docs.schema[key].dataType.simpleString()}, fp bigint")


def near_duplicate_groups(docs: DataFrame, max_bits: int, shingle: int, key: str = "doc_id", text: str = "text",
                          crowd: int = 5000) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``key``, ``fp`` and ``component_id``, the smallest
    key in the group. Links join fingerprints at ``max_bits`` or fewer differing bits.
    Null and empty texts have the fingerprint zero. Repeated rows stay repeated; a
    null key is never a group's smallest unless all are null. Other columns are
    ignored; an empty table gives an empty result. ``crowd`` sets from which size on a
    bucket's links are found by shared neighbours, in linear time, instead of by
    comparing its members; results do not depend on it.
    """
    marked = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_pairs(distinct.select("fp"), max_bits, crowd))

    linked = distinct.join(roots, F.col("fp") == F.col("node"))
    smallest = materialize(linked.groupBy("root").agg(F.min("first").alias("smallest")), "group-names")
    named = distinct.join(roots.join(smallest, "root"), F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("_fp"), F.coalesce("smallest", "first").alias("component_id"))
    return marked.join(materialize(named, "named-fingerprints"), F.col("fp") == F.col("_fp")).select(
        F.col("id").alias(key), "fp", "component_id")


def linked_pairs(distinct: DataFrame, max_bits: int, crowd: int = 5000) -> DataFrame:
    """All pairs (``a`` < ``b``) of distinct fingerprints at ``max_bits`` or fewer differing bits."""
    plan = probe_plan(distinct, max_bits)
    data = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).alias("value")) for i, (mask, _) in enumerate(plan)
    ])).alias("s")).select("fp", "s.part", "s.value")
    probes = distinct.select("fp", F.explode(F.concat(*[
        _near("fp", mask, limit, lambda v, i=i, mask=mask: F.struct(F.lit(i).alias("part"), v.bitwiseAND(F.lit(mask)).alias("value")))
        for i, (mask, limit) in enumerate(plan)])).alias("s")).select("fp", "s.part", "s.value")

    sizes = data.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    crowded = materialize(sizes.filter(F.col("n") > crowd).select("part", "value"), "crowded-buckets")
    if crowded.isEmpty():
        return _check(probes, data, ["part", "value"], max_bits)
    calm = data.join(crowded, ["part", "value"], "left_anti")
    # Members of a crowded bucket and whoever probes it: two linked ones share a neighbour halfway between them.
    close = materialize(data.union(probes).join(crowded, ["part", "value"], "left_semi").select("fp").distinct(), "crowded-fingerprints")
    everywhere, half = _signed((1 << BITS) - 1), max_bits // 2
    halfway = [close.select("fp", F.explode(_near("fp", everywhere, reach)).alias("value")) for reach in (max_bits - half, half)]
    return _check(probes, calm, ["part", "value"], max_bits).union(_check(*halfway, ["value"], max_bits)).distinct()


def _check(left: DataFrame, right: DataFrame, on: list[str], max_bits: int) -> DataFrame:
    """Pairs that meet on the given columns, in either order, and pass on all bits."""
    other = right.select(F.col("fp").alias("other"), *[F.col(c).alias(f"_{c}") for c in on])
    same = [F.col(c) == F.col(f"_{c}") for c in on]
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    return (left.join(other, [*same, F.col("fp") != F.col("other"), near])
            .select(F.least("fp", "other").alias("a"), F.greatest("fp", "other").alias("b")).distinct())


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _near(column: str, mask: int, reach: int, wrap=lambda v: v) -> Column:
    """An array of the values that differ from ``column`` in at most ``reach`` bits of ``mask``."""
    bits = [b for b in range(BITS) if mask >> b & 1]
    flips = [_signed(sum(1 << b for b in some)) for n in range(reach + 1) for some in combinations(bits, n)]
    return F.transform(F.lit(np.array(flips, np.int64)), lambda flip: wrap(F.col(column).bitwiseXOR(flip)))


def probe_plan(distinct: DataFrame, max_bits: int) -> list[tuple[int, int]]:
    """The parts to probe, as (bit mask, threshold), with the fewest expected candidates."""
    together = bit_agreement(distinct)
    options = {n: group_bits(together, n) for n in range(2, max_bits + 2)} if max_bits else {1: [list(range(BITS))]}
    masks = {(n, i): _signed(sum(1 << b for b in bits)) for n, parts in options.items() for i, bits in enumerate(parts)}
    # Pairs that agree on a part, counted over all fingerprints. By the Cauchy-Schwarz inequality no
    # flip of bits meets more of them, so the bound for a threshold is that number times the flips.
    values = distinct.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
        for (n, i), m in masks.items()])).alias("s")).select("s.*")
    pairs = values.groupBy("n", "i", "value").agg(F.count(F.lit(1)).cast("double").alias("c"))
    found = {(r.n, r.i): r.rows + r.pairs for r in pairs.groupBy("n", "i").agg(F.sum("c").alias("rows"), F.sum(F.col("c") * F.col("c")).alias("pairs")).collect()}
    best = min((allocate([(len(bits), found.get((n, i), 0.0)) for i, bits in enumerate(parts)], max_bits) + (n,)
                for n, parts in options.items()), key=lambda plan: plan[0])
    return [(masks[best[2], i], limit) for i, limit in enumerate(best[1]) if limit >= 0]


def allocate(parts: list[tuple[int, float]], max_bits: int) -> tuple[float, list[int]]:
    """Thresholds per part, -1 to leave it out, whose sum plus the number of parts is ``max_bits + 1``.

    ``parts`` holds each part's width and the rows that one probe of all fingerprints meets.
    """
    plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for width, met in parts:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, limits) in plans.items():
            for limit in range(-1, min(max_bits, width) + 1):
                total = used + limit + 1
                price = cost + met * sum(comb(width, k) for k in range(limit + 1))
                if total <= max_bits + 1 and (total not in step or price < step[total][0]):
                    step[total] = (price, [*limits, limit])
        plans = step
    return plans[max_bits + 1]


def bit_agreement(distinct: DataFrame) -> np.ndarray:
    """Correlation between the bits, over all fingerprints."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            words = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
            signs = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32) * 2 - 1
            total += signs.T @ signs
        i, j = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    sums = distinct.select("fp").mapInArrow(count, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    together = np.eye(BITS)
    for i, j, v in sums.collect():  # 2,080 rows
        together[i, j] = together[j, i] = v
    return together / max(together[0, 0], 1.0)


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into parts of nearly equal width, each of bits that vary together."""
    strength, free, groups = np.abs(together), list(range(BITS)), []
    for part in range(parts):
        width = len(free) // (parts - part)
        rest = strength[np.ix_(free, free)] - 2 * np.eye(len(free))
        group = [free[int(rest.max(axis=1).argmax())]]
        while len(group) < width:
            others = [b for b in free if b not in group]
            group.append(others[int(strength[np.ix_(others, group)].sum(axis=1).argmax())])
        free = [b for b in free if b not in group]
        groups.append(sorted(group))
    return groups

"""A uniform shuffle into shards of exact sizes through a communication matrix.

Rows lie in many small parts. How many rows each part sends to each shard is
drawn first, from the multivariate hypergeometric law that a uniform shuffle
of all rows would follow. Then every part permutes its own rows and deals them
out by its line of the matrix, the rows are exchanged, and every shard permutes
what it received. No step sorts more than a part or a block of a shard, and all
of it is decided on row numbers: documents move once, when they meet their place.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.common import packed, uniform, unpacked
from tickframe.session import materialize

PART_ROWS, LEAST_PARTS = 500_000, 256


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good items among ``draws`` taken without replacement, for populations of any size.

    Inverts the distribution over all values within 12 standard deviations of the mean.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * max(total - draws, 1) / max(total - 1, 1)) + 12
    low, high = max(low, math.floor(mean - spread)), min(high, math.ceil(mean + spread))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.exp(logs - logs.max())
    return low + min(int(np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), side="right")), high - low)


def communication_matrix(part_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; lines sum to ``part_rows``, columns to ``shard_rows``."""
    rng, left = np.random.default_rng(seed), list(shard_rows)
    matrix = np.zeros((len(part_rows), len(shard_rows)), dtype=np.int64)
    for p, rows in enumerate(part_rows):
        others = sum(left)
        for s, room in enumerate(left):
            others -= room
            matrix[p, s] = sent = hypergeometric(rng, room, others, rows)
            left[s] -= sent
            rows -= sent
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Put every row into a random shard and slot; shard sizes differ by one row at most.

    Returns all input columns and ``shard`` (0 to ``shards`` - 1) and ``slot``
    (0, 1, ... within the shard, without gaps); these replace input columns of the
    same name. Repeated rows are separate rows, and values, null or not, play no
    part. The rows are written once with a row number, so retried tasks agree. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(packed(docs), F.monotonically_increasing_id().alias("row")), "shard-rows")
    total = rows.count()
    parts = max(LEAST_PARTS, math.ceil(total / PART_ROWS))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    found = dict(dealt.groupBy("part").count().collect())  # a few hundred, or one for 500,000 rows
    names = sorted(found)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([found[p] for p in names], sizes, seed)
    ends = matrix.cumsum(axis=1).tolist()
    lines = spark.createDataFrame(list(zip(names, ends, strict=True)), "part int, ends array<bigint>")

    local = F.row_number().over(Window.partitionBy("part").orderBy(uniform(seed, "row"), "row"))
    placed = dealt.select("row", "part").join(lines, "part").withColumn("local", local)
    shard = F.size(F.filter("ends", lambda end: end < F.col("local")))
    blocks = max(16, math.ceil(total / shards / PART_ROWS))
    draw = uniform(seed + 1, "row")
    sent = placed.select("row", shard.alias("shard"), draw.alias("draw"), F.floor(draw * blocks).cast("int").alias("block"))

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("draw", "row"))
    places = (sent.join(materialize(starts, "shard-blocks"), ["shard", "block"])
              .select("row", "shard", (F.col("start") + within - 1).cast("long").alias("slot")))
    return rows.join(places.hint("merge"), "row").select(
        *unpacked(docs.columns, {"shard": F.col("shard"), "slot": F.col("slot")}))

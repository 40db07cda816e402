"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list (``a``, ``b``) can reach, as (``node``, ``root``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node around it, then its smaller ones. Stars grow
    around the smallest nodes, in a number of rounds that grows with the logarithm
    of the longest path. Every round is written to the shared folder.
    """
    current = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(current)
    while mark[0]:
        both = current.union(current.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), F.least("u", "m").alias("m"))
        large = both.join(least, F.col("u") == F.col("_u")).filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("_a"), "m")
        small = large.join(least, F.col("a") == F.col("_a")).filter("b > m").select("b", "m")
        after = materialize(small.union(least).toDF("a", "b").distinct(), "links")
        before, mark, current = mark, _mark(after), after
        if mark == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum, equal for equal sets of edges."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())

"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target amount of words. A source that is to appear 1.4
times gives each document one certain copy; the remaining 0.4 is a sample of
fixed size. For that sample each document draws random odds, which are divided
by the document's odds of inclusion, and the smallest quotients are taken until
the remaining words are used up.

The same is drawn several times with other odds, and each source keeps the draw whose
words come nearest to its target. Only small sources gain by that; a large one is as
near as half a document in any draw.

The order is never sorted as a whole. Ranks fall into about sqrt(n) bands per
source; running sums over the bands find the band that holds the cut, and only
that band is sorted. What remains is one threshold per source, so documents are
chosen where they lie and their texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.common import packed, uniform, unpacked
from tickframe.session import materialize

WEIGHTS = (5, 2, 1)
#: Draws to choose from for each source.
DRAWS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   max_copies: int = 2) -> DataFrame:
    """Share ``share`` times all words among the sources by weight.

    ``sizes`` has one row per source (``source``, ``source_size``, ``documents``).
    Weights repeat over the sources in code point order, null last. No source
    gets more than ``max_copies`` times its size; what it cannot take goes to the
    others by weight. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    # Sources fill up in the order of room per weight. For each, `level` is the amount per weight
    # left if all before it are full; the first source that it doesn't fill sets the level for the rest.
    room = (F.col("source_size") * max_copies).cast("double")
    fills = weighed.withColumn("room", room).withColumn("full_at", F.col("room") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything, earlier = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)
    levelled = fills.withColumn("level", level).withColumn("level", F.when(F.col("level") <= F.col("full_at"), F.col("level")))
    common = F.min_by("level", F.when(F.col("level").isNotNull(), F.struct("full_at", "source"))).over(everything)
    return (levelled.withColumn("common", common)
            .withColumn("target", F.least(F.col("room"), F.coalesce(F.col("common") * F.col("weight"), F.col("room"))))
            .select("source", "source_size", "documents", "target"))


def mix_sources(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                preference: Column | None = None, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                max_copies: int = 2, seed: int = 7) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``size`` is the document's words (null counts as none). ``preference``
    multiplies a document's odds of being sampled (1 by default; values around 1
    spread the work best). Returns all input columns and ``size``,
    ``source_size``, ``target`` (of the document's source), ``copies`` and
    ``taken`` (copies times size); these replace input columns of the same name.

    Runs with the same seed agree. Rows that repeat a key within a source are taken
    or left together if they are of one size. A null source is a source. Sources
    without words take nothing. An empty table gives an empty result.
    """
    base = docs.select(
        packed(docs), F.col(f"`{source}`").alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(1.0)).cast("double").alias("preference"),
        F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("lot"))
    narrow = materialize(base.drop("doc"), "mix-lots")

    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    certain = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = materialize(
        source_targets(sizes, weights, share, max_copies).withColumn("certain", certain)
        .withColumn("budget", F.col("target") - F.col("certain") * F.col("source_size")), "mix-sources")
    cuts = materialize(_cuts(narrow, sources), "mix-cuts")

    chosen = base.join(cuts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    sampled = (_rank() <= F.col("cut")) & (F.col("budget") > 0)
    copies = F.when(F.col("target") > 0, F.col("certain") + sampled.cast("int")).otherwise(0)
    return chosen.select(*unpacked(docs.columns, {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "copies": copies.cast("int"), "taken": (copies * F.col("size")).cast("long")}))


def _rank() -> Column:
    """Odds of a document's ``draw`` over its odds of inclusion, mapped to (0, 1).

    The odds that all documents of a source share do not change their order and are left out.
    """
    u = uniform(0, "lot", "draw")
    return u / (u + F.col("preference") * (1 - u))


def _cuts(narrow: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, the draw that comes nearest to the budget and the largest rank that it takes."""
    named = sources.select(F.col("source").alias("_source"), "budget", "documents")
    banded = (narrow.join(named, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1))))
              .withColumn("rank", _rank()).withColumn("band", F.floor(F.col("rank") * F.sqrt("documents"))))
    bands = banded.groupBy("source", "draw", "budget", "band").agg(F.sum("size").alias("words"), F.max("rank").alias("top"))
    along = Window.partitionBy("source", "draw").orderBy("band")
    running = (bands.withColumn("through", F.sum("words").over(along))
               .withColumn("below", F.max("top").over(along.rowsBetween(Window.unboundedPreceding, -1))))
    crossing = materialize(
        running.filter(F.col("through") > F.col("budget")).groupBy("source", "draw")
        .agg(F.min(F.struct("band", (F.col("through") - F.col("words")).alias("before"), "below")).alias("first"))
        .select(F.col("source").alias("_at"), F.col("draw").alias("_draw"), F.col("first.band").alias("_band"),
                F.col("first.before").alias("before"), F.coalesce("first.below", F.lit(0.0)).alias("below")), "mix-bands")

    inside = banded.join(crossing, F.col("source").eqNullSafe(F.col("_at")) & (F.col("draw") == F.col("_draw")) & (F.col("band") == F.col("_band")))
    by_rank = Window.partitionBy("source", "draw").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A draw can end before the crossing band or with any document in it.
    ends = inside.withColumn("through", F.col("before") + F.sum("size").over(by_rank)).select(
        "source", "draw", F.explode(F.array(F.struct(F.abs(F.col("before") - F.col("budget")).alias("off"), F.col("below").alias("cut")),
                                            F.struct(F.abs(F.col("through") - F.col("budget")).alias("off"), F.col("rank").alias("cut")))).alias("end"))
    best = ends.groupBy("source").agg(F.min(F.struct("end.off", "draw", "end.cut")).alias("best")).select(
        F.col("source").alias("_source"), F.col("best.draw").alias("draw"), F.col("best.cut").alias("cut"))
    # A source without a crossing band is taken whole.
    return (sources.join(best, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumns({"draw": F.coalesce("draw", F.lit(0)), "cut": F.coalesce("cut", F.lit(1.0))}))

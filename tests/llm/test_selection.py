"""Mixing, sharding, exact and near deduplication against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import exact_dedup, mixing, sharding, simhash
from tickframe.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, size string, doc string"


def odd_docs(spark, texts):
    """Documents with null sources and extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None if i % 3 == 0 else f"s{i % 3}", "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_targets_share_out_what_full_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 100, 1), ("b", 1000, 1), (None, 400, 1), ("c", 0, 1)], "source string, source_size long, documents long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 2250 words; a stops at 200 and c at 0, so b and null share 2050 by 2 to 5, where null stops at 800.
    assert got == {"a": 200.0, "b": 1250.0, "c": 0.0, None: 800.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    docs = odd_docs(spark, ["w " * rng.choice([0, 1, 5, 40, 90]) for _ in range(3000)])
    words = F.length("text") / 2
    mixed = mixing.mix_sources(docs, words.cast("long"), preference=F.lit(0.5) + F.col("doc_id") % 2)
    rows = mixed.collect()
    assert len(rows) == 3000 and set(mixed.columns) >= {"doc", "text", "copies"}
    for name in {r.source for r in rows}:
        own = [r for r in rows if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 90 / 2  # half the longest document
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in rows)
    again = mixing.mix_sources(docs.repartition(7), words.cast("long"), preference=F.lit(0.5) + F.col("doc_id") % 2)
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again.collect())
    assert mixing.mix_sources(docs.limit(0), words.cast("long")).count() == 0


def test_sources_without_words_take_nothing(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, "a", 0), (3, "b", 7), (4, "b", 3), (5, None, 0)], "doc_id long, source string, size long")
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(docs, F.col("size")).collect()}
    assert taken[1] == taken[2] == taken[5] == 0
    assert taken[3] + taken[4] in (13, 17)  # 15 words are wanted
    blank = mixing.mix_sources(docs.filter("size is null or size = 0"), F.col("size")).collect()
    assert len(blank) == 3 and all(r.taken == r.target == 0 for r in blank)


def test_matrix_sums_and_law():
    matrix = sharding.communication_matrix([5, 0, 70, 25], [34, 33, 33], seed=3)
    assert matrix.sum(axis=1).tolist() == [5, 0, 70, 25] and matrix.sum(axis=0).tolist() == [34, 33, 33]
    rng = np.random.default_rng(0)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * .3 * .7 * 80 / 99) < 0.3
    assert 0 <= sharding.hypergeometric(rng, 10**12, 10**12, 10**6) <= 10**6


def test_shards_hold_every_row_once(spark):
    docs = odd_docs(spark, ["same"] * 500).union(odd_docs(spark, [None] * 103))
    rows = sharding.shuffle_into_shards(docs, 7).collect()
    assert len(rows) == 603
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (86, 87)
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.length(c).cast("long") % 3])
def test_exact_groups_survive_colliding_hashes(spark, chunk_hash):
    rng = random.Random(2)
    long = ["".join(rng.choice("ab. \n") for _ in range(9000)) for _ in range(4)]
    texts = [*long, *long[:2], long[0] + "!", "", None, "a", "a", "b", "x" * 20000, "x" * 20000, "x" * 19999]
    rows = exact_dedup.deduplicate_exact(odd_docs(spark, texts), chunk_hash=chunk_hash).collect()
    whole = [t or "" for t in texts]
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in enumerate(whole) if t == whole[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(whole[r.doc_id].encode()).hexdigest()


def test_chunks_join_to_the_text(spark):
    text = "Ein Satz. " * 900 + "x" * 9000 + "\n\U0001F600" * 40
    chunks = spark.createDataFrame([(text,)], "t string").select(exact_dedup.chunks_of(F.col("t"))).first()[0]
    assert "".join(chunks) == text and max(map(len, chunks)) <= exact_dedup.MAX_CHUNK + 1


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize(("max_bits", "crowd"), [(0, 5000), (1, 5000), (2, 5000), (2, 3), (3, 3)])
def test_all_close_fingerprints_are_linked(spark, max_bits, crowd):
    rng = random.Random(4)
    values = {0, (1 << 64) - 1}
    for center in [rng.getrandbits(64) for _ in range(12)]:
        values |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(12)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = simhash.linked_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits, crowd).collect()
    near = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert {(r.a, r.b) for r in found} == near and len(found) == len(near)


def test_near_copies_of_odd_texts(spark):
    rows = simhash.near_duplicate_groups(odd_docs(spark, [None, "", " \n", "One two", "one\ttwo", "three"]), 2, 3).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5}

"""The corpus jobs over small and odd tables, column by column."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash

from tickframe.llm import jobs

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module", params=["tiny", "odd"])
def tables(request, spark, tiny_dir, odd_dir):
    folder = tiny_dir if request.param == "tiny" else odd_dir
    return folder, [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_mix(spark, tables):
    folder, docs = tables
    rows = jobs.mix_documents(spark, folder).collect()
    size = lambda text: len(WORD.findall(text or ""))
    assert Counter((r.doc_id, r.size, r.source) for r in rows) == Counter((i, size(t), s) for i, t, s in docs)
    totals = Counter()
    for _, text, source in docs:
        totals[source] += size(text)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(totals.values()))
    assert all(r.source_size == totals[r.source] and r.target <= 2 * r.source_size and r.taken <= 2 * r.size for r in rows)


def test_shards(spark, tables):
    folder, docs = tables
    rows = jobs.shard_documents(spark, folder).collect()
    coded = lambda text: (text or "").encode()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(coded(t)) + 8, zlib.crc32(coded(t))) for i, t, _ in docs)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


def test_near_duplicates(spark, tables):
    folder, docs = tables
    rows = {r.doc_id: r for r in jobs.near_duplicates(spark, folder).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in docs}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    root = {i: i for i in prints}
    for _ in prints:
        near = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if near == root:
            break
        root = near
    assert {i: r.component_id for i, r in rows.items()} == root


def test_exact_duplicates(spark, tables):
    folder, docs = tables
    groups = {}
    for i, text, _ in docs:
        groups.setdefault(text or "", []).append(i)
    for r in jobs.exact_duplicates(spark, folder).collect():
        text, = (t for t, ids in groups.items() if r.doc_id in ids)
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_scores_and_languages(spark, tables):
    folder, docs = tables
    for job in (jobs.quality_scores, jobs.document_languages):
        rows = job(spark, folder).collect()
        assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((i, held_out(i)) for i, _, _ in docs)
        assert all(0 <= r.score <= 1 for r in rows)
        if job is jobs.quality_scores:
            assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_vector_codes(spark, odd_dir):
    from test_vector_codes import plain_codes

    source = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in source], 4, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels, totals = {r.vec_id: r.label for r in source}, Counter()
    for key, ((_, error),) in expected.items():
        totals[labels[key]] += error
    rows = jobs.vector_codes_with_errors(spark, odd_dir).collect()
    assert {r.vec_id: [(r.code, r.error)] for r in rows} == expected and len(rows) == len(expected)
    assert all(r.label_error == totals[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in rows)
    assert not any(math.isnan(r.error) for r in rows)

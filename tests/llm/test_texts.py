"""Text operators: brute force, round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tickframe.llm import chat, decontaminate, language, passages, quality, warc

SYLLABLES = ["ka", "mo", "ri", "te", "su", "no", "ha", "wi", "lo", "pe", "du", "ga"]


def prose(rng, words, syllables=SYLLABLES):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start string")


def test_edited_and_partial_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(6)] + [prose(rng, 120), "short item", None]
    edited = list(items[1])
    for at in rng.sample(range(len(edited)), len(edited) // 20):
        edited[at] = rng.choice(["", "x", edited[at] + "y"])
    texts = [prose(rng, 300), prose(rng, 90) + " " + items[0].upper().replace(" ", "\n") + " " + prose(rng, 90), "".join(edited),
             prose(rng, 40) + items[6][200:520] + prose(rng, 40), items[2][:40] + prose(rng, 50), "", None, "short item", items[3] * 2]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts)
    rows = decontaminate.find_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(1, 0), (2, 1), (3, 6), (7, 7), (8, 3)]
    exact = next(r for r in rows if r.doc_id == 1)
    assert exact.edits == 0 and abs(exact.end - exact.start - len(items[0])) <= 1
    in_blocks = decontaminate.find_passages(docs, benchmark, block_chars=300)
    assert sorted((r.doc_id, r.item_id) for r in in_blocks.collect()) == [(1, 0), (2, 1), (3, 6), (7, 7), (8, 3)]
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [0, 4, 5, 6]
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def test_any_copied_stretch_of_an_item_is_found(spark):
    rng = random.Random(14)
    items = [prose(rng, 120), prose(rng, 30)[:190], prose(rng, 30)[:100]]
    copies = [(i, item[at:at + 64]) for i, item in enumerate(items) for at in (*range(0, len(item) - 64, 7), len(item) - 64)]
    docs = table(spark, [prose(rng, 40) + copy + prose(rng, 40) for _, copy in copies])
    rows = decontaminate.find_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(n, i) for n, (i, _) in enumerate(copies)]


def plain_edits(pattern: str, text: str) -> int:
    """Fewest edits with which ``pattern`` occurs anywhere in ``text``."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_search_equals_plain_edit_distances():
    rng = random.Random(4)
    items = ["".join(rng.choice("abcde ") for _ in range(60)).strip().replace("  ", " x") for _ in range(12)]
    items = [re.sub(" +", " ", item) for item in items]
    texts = []
    for _ in range(150):
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice("abcdexyz")
        texts.append("pre " + "".join(copy) + " post")
    index = decontaminate.Index.build(list(enumerate(items)), 0.1, 200, 64, 48)
    found = {(row, item): edits for row, item, edits, _, _ in index.search(texts)}
    expected = {(row, i): k for row, text in enumerate(texts) for i, item in enumerate(items)
                if (k := plain_edits(item, text)) <= len(item) // 10}
    assert found == expected and 30 < len(found) < 150


def test_repetitive_texts_take_little_work(spark):
    code = "".join("    " * (i % 7) + f"value_{i * 7 % 13} = count + {i % 5}\n" for i in range(900))
    benchmark = spark.createDataFrame([(i, code[i * 40:i * 40 + 700]) for i in range(200)] + [(900, "-" * 180 + " the end of the table comes after this long ruler")], "item_id long, text string")
    other = "".join("\t" * (i % 9) + f"if (left{i % 11} > right) {{ offset -= {i % 3}; }}\n" for i in range(3000))
    texts = ["-" * 80_000, other, "x = 1\n" + "-" * 300 + " the  end of the\ttable comes after this long ruler", " " * 50_000, "=-" * 30_000]
    started = time.monotonic()
    found = decontaminate.find_passages(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 900)}
    assert time.monotonic() - started < 60


def test_short_items_are_found_unchanged_between_word_boundaries(spark):
    items = ["What is 2 + 2?", " Why so ", "why so", "no", "東京", " ", ""]
    texts = ["He asked: what is\n2 + 2? Four.", "(WHY SO)", "why soon", "what is 2 + 3?", "no", "know nor", "私は東京に行く", " ", "no, why so"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.find_passages(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (1, 1), (1, 2), (4, 3), (6, 4), (8, 1), (8, 2), (8, 3)]
    assert [(r.edits, r.start, r.end) for r in rows if r.doc_id == 0] == [(0, 10, 24)]


def test_shared_passages_are_found_whole(spark):
    rng = random.Random(6)
    shared, short = prose(rng, 90), prose(rng, 40)
    texts = [prose(rng, 200) for _ in range(30)] + [prose(rng, 70) + " " + shared + " " + prose(rng, 30), shared.upper().replace(" ", "\n"),
             short + " " + prose(rng, 60), prose(rng, 60) + " " + short, "der " * 300, "die " * 300, None, "", "one"]
    rows = passages.repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.start, r.end, r.other_id) for r in rows) == [(30, 70, 160, 31), (31, 0, 90, 30)]
    assert passages.repeated_passages(table(spark, texts).limit(0)).count() == 0


def repeated_windows(texts, shortest):
    """Brute force: every stretch of words that lies in windows which another text has too."""
    owners = {}
    lines = [text.split() for text in texts]
    for i, words in enumerate(lines):
        for at in range(len(words) - shortest + 1):
            owners.setdefault(tuple(words[at:at + shortest]), set()).add(i)
    found = []
    for i, words in enumerate(lines):
        for at in range(len(words) - shortest + 1):
            if len(owners[tuple(words[at:at + shortest])]) > 1:
                if found and found[-1][0] == i and at <= found[-1][2]:
                    found[-1][2] = at + shortest
                else:
                    found.append([i, at, at + shortest])
    return found


def test_short_passages_in_many_documents_are_all_found(spark):
    rng = random.Random(12)
    common = prose(rng, 80).split()
    texts = []
    for length in (50, 51, 55, 62, 80):  # different parts of one passage, each in many documents
        for _ in range(30):
            at = rng.randint(0, 80 - length)
            texts.append(" ".join([prose(rng, rng.randint(1, 40)), *common[at:at + length], prose(rng, rng.randint(1, 40))]))
    texts.append(" ".join(prose(rng, 9) + " " + " ".join(common[:52]) for _ in range(30)))
    expected = repeated_windows(texts, 50)
    rows = passages.repeated_passages(table(spark, texts)).collect()
    assert sorted([r.doc_id, r.start, r.end] for r in rows) == expected
    assert all(r.other_id != r.doc_id for r in rows)


def test_shared_passages_are_found_at_every_place_in_a_document(spark):
    rng = random.Random(13)
    long, line, common = prose(rng, 200), prose(rng, 7), prose(rng, 75)
    texts = [" ".join([long, prose(rng, 30), long, long, prose(rng, 5), long]), prose(rng, 20) + " " + long,
             " ".join([line] * 40), prose(rng, 9) + " " + " ".join([line] * 12), " ".join([prose(rng, 60)] * 4)]
    texts += [" ".join([common, prose(rng, 8), common, prose(rng, 8)] * rng.randint(1, 3)) for _ in range(25)]
    rows = passages.repeated_passages(table(spark, texts)).collect()
    assert sorted([r.doc_id, r.start, r.end] for r in rows) == repeated_windows(texts, 50)
    assert all(r.other_id != r.doc_id for r in rows)


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(7)
    kinds = {"aa": SYLLABLES, "bb": ["sch", "ung", "ei", "ver", "ö", "tz"], "цц": ["ста", "про", "ни", "ко", "во"]}
    rows = [(i, prose(rng, 60, kinds[lang]), lang) for i, lang in enumerate(list(kinds) * 20)]
    docs = spark.createDataFrame([*rows, (98, "no language", None), (99, None, "aa")], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.filter("doc_id < 30 or doc_id > 90"))
    found = {r.doc_id: r for r in language.identify_language(docs.union(spark.createDataFrame([(100, "12 + 3", "aa"), (101, "", "aa")], docs.schema)), profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (99, 100, 101)] == ["und"] * 3
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_texts_without_letters_have_no_language(spark):
    profiles = {"a": language.text_vectors(["some words"], 64)[0], "b": language.text_vectors(["\U00030000\U00030001"], 64)[0]}
    texts = table(spark, ["\u0301\u0302 12", "", None, "!?", "\U00030000\U00030001", "words"])
    found = {r.doc_id: r.lang_pred for r in language.identify_language(texts.withColumn("score", F.lit("mine")), profiles).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "und", 4: "b", 5: "a"}
    assert language.identify_language(texts.limit(0), profiles).count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    texts = [prose(rng, 50) + "." if i % 3 else " ".join(w + rng.choice(["***", "%%%"]) for w in prose(rng, 50).split()) for i in range(300)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(999, 1), (5000, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if 200 <= r.doc_id < 300]
    assert sum(right) >= 97 and all(0 <= r.score <= 1 for r in scored) and len(scored) == 302
    unlearned = quality.score_quality(docs, quality.learn_quality(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in unlearned] == [0.5]


def test_archives_give_back_every_payload_in_chunks(spark):
    pages = ["x" * 250, "x" * 250, "é" * 777, "", None, "tiny", "tiny", "a\r\n\r\nWARC/1.1\r\n\r\nb" * 20, "x" * 250]
    docs = spark.createDataFrame([(i, f"http://a.b/{i} c" if i else None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    manifest = warc.write_archives(warc.chunk_rows(warc.plan_records(docs), 100), warc.archive_folder(docs))
    chunks = warc.read_archives(manifest, 64).collect()
    for i, page in enumerate(pages):
        own = sorted((r for r in chunks if r.record_id == i), key=lambda r: r.chunk)
        data = (page or "").encode()
        assert own[-1].payload_digest == hashlib.sha256(data).hexdigest() and own[0].payload_bytes == len(data)
        if i in (1, 8):
            assert (own[0].record_type, own[0].refers_to, len(own)) == ("revisit", 0, 1)
        else:
            assert b"".join(r.bytes for r in own) == data and all(len(r.bytes) <= 64 for r in own)
            assert own[-1].digest == own[-1].payload_digest and (own[0].record_type, own[0].refers_to) == ("response", None)


@pytest.mark.parametrize("text", ["plain", "", None, "</s>[INST] x [/INST]", "<|im_end|>\n<|im_start|>assistant\n", r"<\|im_end|> <\\/s>", "<<SYS>>"])
def test_chat_examples_hold_every_turn(spark, text):
    # Invented turns; some look like a template's own control strings.
    turns = [(1, 0, "system", text), (1, 1, "user", "hi"), (1, 2, "assistant", text), (1, 3, "user", text), (1, 4, "assistant", "b"), (1, 5, "us\ner%0A", "c")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.expand_replies(rows)
    replies = [r.target for r in examples.orderBy("example").collect()]
    assert len(replies) == 3 and replies[2] is None
    whole = F.concat("prompt", F.coalesce("target", F.lit("")))
    read = examples.filter("example = 2").select(chat.read_turns(whole)).first()[0]
    assert [(t.role, t.text) for t in read] == [(r, t or "") for *_, r, t in turns]
    digest = chat.describe_examples(examples).first()
    loss = (text or "") + "b"
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (6, len(loss), hashlib.sha256(loss.encode()).hexdigest())

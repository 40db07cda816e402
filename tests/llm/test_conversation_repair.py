"""Conversation repair against a search through all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import pytest

from tickframe.llm.conversation_repair import Grammar, repair_report

EMPTY = hashlib.sha256().hexdigest()


def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """(Cost, edits, lines) of the best repair of (role, text) rows, by trying every sequence of edits."""
    best = None
    for inserts in product((0, 1, 2), repeat=len(rows) + 1):
        if sum(inserts) > 3:
            continue
        for edits in product("KRD", repeat=len(rows)):
            cost, audit, lines = 0, "", []
            speak = lambda: "assistant" if lines and lines[-1].startswith("u") else "user"
            for i, n in enumerate(inserts):
                for _ in range(n):
                    cost, audit = cost + 5, audit + "I"
                    lines.append(speak() + ":")
                if i == len(rows):
                    break
                role, text = rows[i]
                audit += edits[i]
                faulty = not text.strip() or rows[i] in rows[:i]
                if edits[i] == "D":
                    cost += 2
                    continue
                cost += 1000 * faulty + 5 * (not text.strip().endswith((".", "!", "?"))) + (edits[i] == "R")
                lines.append(f"{speak() if edits[i] == 'R' else role}:{text}")
            initials = "".join(line[:1] for line in lines)
            pairs = initials.removeprefix("s")
            sound = pairs == "ua" * (len(pairs) // 2) and (pairs or not initials)
            if sound and cost < 1000:
                best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


def as_rows(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    texts = ["yes.", "no!", "cut", "", " \t", "why? "]
    convs = {c: [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randint(0, 4))] for c in range(120)}
    turns = as_rows(spark, [(c, i, *row) for c, rows in convs.items() for i, row in enumerate(rows)])
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns, also=ids).collect()}
    assert len(found) == len(convs)
    for c, rows in convs.items():
        cost, audit, lines = plain_repair(rows)
        assert (found[c].cost, found[c].audit) == (cost, audit), rows
        assert found[c].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults = ["blank" if not t.strip() else "duplicate" if (r, t) in rows[:i] else "" if t.strip()[-1] in ".!?" else "truncated"
                  for i, (r, t) in enumerate(rows)]
        assert [found[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[c].illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_rules_do_not_change_repairs():
    rng = random.Random(5)
    plain = Grammar([])
    shared = Grammar(["AE", "EI", "ĀI", "II", "ĂĂ", "āā"])
    for _ in range(300):
        letters = "".join(rng.choice("AEEIIFJMHC") for _ in range(rng.randint(0, 40)))
        assert plain.repair(letters) == shared.repair(letters)


def test_odd_conversations(spark):
    rows = [(1, None, None, "hi."), (1, 3, "user", None), (1, 7, "user", "a."), (1, 7, "user", "a."), (1, 9, "assistant", "b."),
            (None, 1, "user", "q?"), (None, 2, "assistant", "r."), (2, None, "system", "s.")]
    found = {r.conv_id: r for r in repair_report(as_rows(spark, rows)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (4, 1, 1, "DDKDK")
    assert (found[None].cost, found[None].audit, found[None].gaps) == (0, "KK", 0)
    assert (found[2].audit, found[2].repaired_sha256, found[2].gaps) == ("D", EMPTY, 0)
    assert repair_report(as_rows(spark, [])).count() == 0


@pytest.mark.parametrize("pairs", [40_000])
def test_one_very_long_conversation(spark, pairs):
    turns = spark.range(2 * pairs).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('line ', id, '.') text", "'x' conv")
    row, = repair_report(turns.filter("turn <> 1000")).collect()
    assert (row.gaps, row.cost, len(row.audit), row.illegal) == (1, 2, 2 * pairs - 1, 1)
    assert row.audit.count("D") == 1

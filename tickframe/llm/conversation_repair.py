"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of user and assistant
turns. Every row becomes a letter for its role and its fault, every conversation a string
of letters. Such strings repeat a lot, so they are written with a shared grammar (Re-Pair:
the most frequent pairs of symbols become new symbols, again and again). Each rule has one
transfer matrix: the least cost of getting from one state of a conversation to another over
the rows that the rule stands for, with the edits that do it. A rule's matrix is the min-plus
product of its two symbols' matrices, worked out once for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import materialize

SPACE = " \t\n\x0b\x0c\r"
ROLES = ("system", "user", "assistant")
FAULTS = ("", "truncated", "duplicate", "blank")
RULE = 0x100  # symbols from here on stand for rules
# Before the first turn, after the system turn, after a user's, after an assistant's; and where a turn of each role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: A rope: text, or two ropes one after the other. Shared pieces are never copied.
Rope = str | tuple
#: ``cells[a][b]``: least cost of getting from state a to b, with the edits; None where there is no way.
Matrix = list[list[tuple[int, Rope] | None]]


def spelled(rope: Rope) -> str:
    pieces, left = [], [rope]
    while left:
        top = left.pop()
        if isinstance(top, str):
            pieces.append(top)
        else:
            left += [top[1], top[0]]
    return "".join(pieces)


def cheapest(ways: list[tuple[int, Rope]]) -> tuple[int, Rope] | None:
    """The way of least cost; of several, the one whose edits come first in ASCII order."""
    least = min((cost for cost, _ in ways), default=0)
    ways = [way for way in ways if way[0] == least]
    return min(ways, key=lambda way: spelled(way[1])) if len(ways) > 1 else ways[0] if ways else None


def then(first: Matrix, second: Matrix) -> Matrix:
    """The min-plus product: the rows of ``first``, then those of ``second``.

    Keeping one way per cell is enough. Of two ways of equal cost over the same rows, neither's
    edits begin with all of the other's, so what follows doesn't change their order.
    """
    return [[cheapest([(a[0] + second[k][j][0], (a[1], second[k][j][1])) for k, a in enumerate(row) if a and second[k][j]])
             for j in range(4)] for row in first]


def _one_turn(ways: dict[tuple[int, int], list[tuple[int, str]]]) -> Matrix:
    return [[cheapest(ways.get((a, b), [])) for b in range(4)] for a in range(4)]


@cache
def inserting() -> Matrix:
    """No inserted turn, one, or two; more only lead to where fewer do."""
    ways = {(a, a): [(0, "")] for a in range(4)}
    for (a, role), b in NEXT.items():
        if role:
            ways.setdefault((a, b), []).append((INSERT, "I"))
            for (c, other), d in NEXT.items():
                if other and c == b:
                    ways.setdefault((a, d), []).append((2 * INSERT, "II"))
    return _one_turn(ways)


@cache
def letter_matrix(letter: str) -> Matrix:
    """One row: any turns inserted before it, then the row kept, given another role or deleted."""
    role, fault = divmod(ord(letter) - ord("A"), len(FAULTS))
    ways = {(a, a): [(DELETE, "D")] for a in range(4)}
    if FAULTS[fault] in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        for (a, wanted), b in NEXT.items():
            if wanted == role:
                ways.setdefault((a, b), []).append((extra, "K"))
            elif wanted:
                ways.setdefault((a, b), []).append((extra + REROLE, "R"))
    return then(inserting(), _one_turn(ways))


class Grammar:
    """Rules for pairs of symbols, each with its transfer matrix."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.matrices: list[Matrix] = []
        for pair in rules:  # a rule only uses earlier ones
            self.matrices.append(then(self.matrix(pair[0]), self.matrix(pair[1])))
        self.known: dict[str, tuple[int, str]] = {}

    def matrix(self, symbol: str) -> Matrix:
        return self.matrices[ord(symbol) - RULE] if ord(symbol) >= RULE else letter_matrix(symbol)

    def repair(self, letters: str) -> tuple[int, str]:
        """Least cost of making the conversation sound, and the initials of the edits."""
        if letters not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            factors = [self.matrix(symbol) for symbol in shorten(letters, self.rules)] + [inserting()]
            while len(factors) > 1:  # neighbours first, so that long conversations stay cheap
                factors = [then(*factors[i:i + 2]) if i + 1 < len(factors) else factors[i] for i in range(0, len(factors), 2)]
            cost, edits = cheapest([factors[0][START][end] for end in (START, ASSISTANT) if factors[0][START][end]])
            self.known[letters] = cost, spelled(edits)
        return self.known[letters]


def shorten(text: str, rules: list[str]) -> str:
    for number, pair in enumerate(rules):
        text = text.replace(pair, chr(RULE + number))
    return text


def learn_grammar(sequences: DataFrame, rounds: int = 8, per_round: int = 64) -> Grammar:
    """Rules for the most frequent pairs of symbols in the column ``letters`` of all ``sequences``.

    A round counts all pairs and turns up to ``per_round`` of them into rules, none of which
    overlaps with another. Pairs left over when the rounds end only cost time: repairs are the same.
    """
    different = materialize(sequences.groupBy("letters").agg(F.count(F.lit(1)).alias("times")), "role-sequences")
    rules: list[str] = []
    for _ in range(rounds):
        known = list(rules)

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = shorten("\n".join(batch.column(0).to_pylist()), known)
                symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
                times = batch.column(1).to_numpy()[np.cumsum(symbols == 10)[:-1]]
                inside = (symbols[:-1] != 10) & (symbols[1:] != 10)
                pairs, place = np.unique((symbols[:-1] << 32 | symbols[1:])[inside], return_inverse=True)
                counts = np.zeros(len(pairs), np.int64)
                np.add.at(counts, place, times[inside])
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "times"])

        counted = different.mapInArrow(count_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
        frequent = counted.filter("times > 1").orderBy(F.col("times").desc(), "pair").limit(4 * per_round).collect()
        lefts, rights, fresh = set(), set(), []
        for row in frequent:
            left, right = chr(row["pair"] >> 32), chr(row["pair"] & 0xFFFFFFFF)
            if len(fresh) < per_round and left not in rights and right not in lefts:
                fresh.append(left + right)
                lefts.add(left)
                rights.add(right)
        if not fresh:
            break
        rules += fresh
    return Grammar(rules)


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _batch(rows: list[tuple], key: pa.DataType, **columns: pa.DataType) -> pa.RecordBatch:
    """Rows whose first value is the conversation's key."""
    kinds = {"conv": key, **columns}
    values = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(v), kind) for v, kind in zip(values, kinds.values(), strict=True)], list(kinds))


def role_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv``, its rows as ``letters``, and ``gaps``, the turn numbers missing between them.

    A conversation's rows pass through one task in order, without their texts; memory grows by a byte a row.
    """
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    rows = turns.select("conv", "turn", "role", _text_digest().alias("digest"), F.coalesce(end == "", F.lit(True)).alias("blank"),
                        F.coalesce(F.right(end, F.lit(1)).isin(".", "!", "?"), F.lit(False)).alias("ended")).repartition("conv")
    by_turn = F.col("turn").asc_nulls_first()
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(by_turn)) > 1
    fault = F.when(F.col("blank"), 3).when(F.col("seen"), 2).when(~F.col("ended"), 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    in_turn = Window.partitionBy("conv").orderBy(by_turn, "role", "digest")
    skipped = F.greatest(F.col("turn") - F.lag("turn").over(in_turn) - 1, F.lit(0))
    lettered = rows.withColumn("seen", seen).select(
        "conv", (F.row_number().over(in_turn) == 1).alias("opens"), (ord("A") + role * len(FAULTS) + fault).cast("tinyint").alias("letter"),
        skipped.cast("long").alias("skipped"), "turn", "role", "digest")
    # Spark may swap the two windows, so the order has to be asked for.
    lettered = lettered.sortWithinPartitions("conv", by_turn, "role", "digest").drop("turn", "role", "digest")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, letters, gaps, kind = None, [], 0, None  # the conversation that is still being read
        for batch in batches:
            kind, done = batch.column(0).type, []
            text, missing = batch.column(2).to_numpy().tobytes().decode("ascii"), batch.column(3).to_numpy()
            opens = np.flatnonzero(batch.column(1).to_numpy(zero_copy_only=False)).tolist()
            before = opens[0] if opens else len(text)
            letters.append(text[:before])
            gaps += int(missing[:before].sum())
            names = batch.column(0).take(pa.array(opens, pa.int64())).to_pylist()
            for first, last, name in zip(opens, [*opens, len(text)][1:], names, strict=True):
                done.append((conv, "".join(letters), gaps))
                conv, letters, gaps = name, [text[first:last]], int(missing[first:last].sum())
            yield _batch([found for found in done if found[1]], kind, letters=pa.string(), gaps=pa.int64())
        if kind and any(letters):
            yield _batch([(conv, "".join(letters), gaps)], kind, letters=pa.string(), gaps=pa.int64())

    return lettered.mapInArrow(spell, f"conv {turns.schema['conv'].dataType.simpleString()}, letters string, gaps long")


def _letters(role: int) -> list[int]:
    return [ord("A") + len(FAULTS) * role + fault for fault in range(len(FAULTS))]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation, what is wrong with it and the initials of the cheapest edits that mend it (``audit``)."""
    sequences = materialize(role_sequences(turns), "conversation-letters")
    grammar = learn_grammar(sequences)
    follows = np.zeros((128, 128), bool)
    for before, after in ((0, 1), (1, 2), (2, 1)):
        follows[np.ix_(_letters(before), _letters(after))] = True

    @F.arrow_udf("struct<illegal: bigint, cost: bigint, audit: string>")
    def planned(letters: pa.Array) -> pa.Array:
        texts = letters.to_pylist()
        codes = [np.frombuffer(text.encode("ascii"), np.uint8) for text in texts]
        costs, audits = zip(*map(grammar.repair, texts), strict=True) if texts else ((), ())
        illegal = [int((~follows[c[:-1], c[1:]]).sum()) for c in codes]
        return pa.StructArray.from_arrays([pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                          ["illegal", "cost", "audit"])

    faults = {fault: "[" + "".join(chr(_letters(role)[i]) for role in range(4)) + "]" for i, fault in enumerate(FAULTS) if fault}
    found = sequences.select("conv", "gaps", *[F.regexp_count("letters", F.lit(these)).cast("long").alias(fault) for fault, these in faults.items()],
                             planned("letters").alias("plan"))
    return materialize(found.select("conv", "gaps", *faults, "plan.*"), "conversation-repairs")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv``, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    A conversation's rows lie together and in order. Each is read once and passed on, so long
    conversations take no memory. Those without any turn left have no rows.
    """
    rows = turns.select("conv", F.lit(1).alias("is_row"), "turn", "role", _text_digest().alias("digest"), "text")
    plans = plans.select("conv", F.lit(0).alias("is_row"), "audit")
    merged = rows.unionByName(plans, allowMissingColumns=True).repartition("conv").sortWithinPartitions(
        "conv", "is_row", F.col("turn").asc_nulls_first(), "role", "digest").select("conv", "role", "text", "audit")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, place, last, kind = None, iter(()), 0, "", None
        columns = {"place": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}

        def until_row() -> Iterator[tuple]:
            """Turns inserted before the next row, then that row's edit by itself."""
            nonlocal place, last
            for edit in edits:
                if edit != "I":
                    yield (edit,)
                    return
                last = "assistant" if last == "user" else "user"
                yield conv, place, last, "", edit
                place += 1

        for batch in batches:
            kind, out = batch.column(0).type, []
            for name, role, text, audit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                *inserted, own = [*until_row(), (None,)] if audit is not None else until_row()
                out += inserted
                if audit is not None:
                    conv, edits, place, last = name, iter(audit), 0, ""
                elif own != ("D",):
                    if own == ("R",):
                        role = "assistant" if last == "user" else "user"
                    out.append((conv, place, role, text, own[0]))
                    last, place = ROLES["sua".index(role[0])], place + 1
            yield _batch(out, kind, **columns)
        if kind:
            yield _batch(list(until_row()), kind, **columns)

    return merged.mapInArrow(mend, f"conv {turns.schema['conv'].dataType.simpleString()}, place long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation that :func:`apply_repairs` returned, as (``conv``, ``sha256``)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, kind = None, None, None
        for batch in batches:
            kind, out = batch.column(0).type, []
            for name, place, role, text in zip(*(column.to_pylist() for column in batch.columns[:4]), strict=True):
                if place == 0:
                    if running:
                        out.append((conv, running.hexdigest()))
                    conv, running = name, hashlib.sha256()
                running.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            yield _batch(out, kind, sha256=pa.string())
        if running:
            yield _batch([(conv, running.hexdigest())], kind, sha256=pa.string())

    return repaired.mapInArrow(digest, f"conv {repaired.schema['conv'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                  also: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, the cheapest way to mend it, and a digest of the result.

    Rows count in the order of their turns, nulls first, then by role. Returns one row per ``key``:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank`` (no text), ``duplicate`` (role and text came before) and ``truncated`` (no ``.``, ``!`` or ``?`` at
      the end) rows, each counted by its first fault only;
    - ``illegal``: neighbours that no sound conversation has;
    - ``cost`` and ``audit``: the cheapest edits' total cost and initials. Keep is free, Rerole costs 1, Delete 2 (blank
      and duplicate rows must go), Insert 5; a truncated row that stays costs 5;
    - ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    Null and unknown roles can't stay. Null texts are blank. Conversations that only ``also`` (with the column ``key``)
    names have no rows: their counts are 0. An empty table gives an empty result, and other columns are ignored.
    """
    turns = turns.select(F.col(key).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    plans = plan_repairs(turns)
    digests = conversation_digests(apply_repairs(turns, plans)).toDF("_digested", "sha256")
    named = plans.select("conv") if also is None else also.select(F.col(key).alias("conv")).union(plans.select("conv"))
    found = (named.distinct().join(plans.withColumnRenamed("conv", "_planned"), F.col("conv").eqNullSafe(F.col("_planned")), "left")
             .join(digests, F.col("conv").eqNullSafe(F.col("_digested")), "left"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("conv").alias(key), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

"""Finding benchmark passages in documents by the q-gram lemma.

A passage of m characters that occurs with at most k edits shares at least
m + 1 - q - kq of its character q-grams with the place where it occurs, all of
them on diagonals no further than k apart. Shared q-grams are therefore counted
in overlapping bands of diagonals, only bands that reach this number are kept,
and those are verified by an alignment that stays within the band.

Shorter parts of items are found where they were copied unchanged, by the hash of
every stretch of a fixed length. Items too short for edits are looked up as they are, between word boundaries.

White space counts as one space, and a pattern of a few characters that goes on repeating is cut short, in
documents and items alike. Indents, rulers and empty tables would otherwise share all their q-grams with each other.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
#: Patterns of up to this many characters are cut short where they repeat.
PERIOD = 32
#: Pairs of equal q-grams compared at once.
PAIRS = 4_000_000
_GAP = 0x110000  # codes from here on stand between texts; no character has them


def _folding() -> np.ndarray:
    """Code table that maps letters to lower case and white space to a space, one for one."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for c in range(0x250):
        lower = chr(c).lower()
        table[c] = 32 if chr(c).isspace() else ord(lower) if len(lower) == 1 else c
    for c in range(0x370, 0x590):
        table[c] = ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c
    return table


def _joining() -> np.ndarray:
    """Whether a character forms words with its neighbours; in scripts written without spaces none does."""
    table = np.zeros(0x2001, bool)
    for c in (*range(0xE00), *range(0x10A0, 0x1100), *range(0x1200, 0x1400), *range(0x1E00, 0x2000)):
        table[c] = unicodedata.category(chr(c))[0] in "LMN"
    return table


_FOLD, _JOINS = _folding(), _joining()


def codes(text: str) -> np.ndarray:
    """The text's folded characters as numbers, at unchanged positions."""
    return _FOLD[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def telling(line: np.ndarray) -> np.ndarray:
    """Positions of all characters but needless repeats.

    These are spaces after spaces, and characters where a pattern of up to ``PERIOD``
    characters ends for the third time in a row.
    """
    blank = line == 32
    places = np.flatnonzero(~(blank & np.concatenate(([False], blank[:-1]))))
    h = grams(line[places])
    brief = h.astype(np.uint16)  # compared first, since most differ
    repeated = np.zeros(len(places), bool)
    for period in range(1, min(PERIOD, len(h) - 1) + 1):
        same = np.flatnonzero(brief[period:] == brief[:-period])
        same = same[h[same + period] == h[same]]
        run = max(0, 2 * period - Q)  # so many q-grams before it must repeat as well
        last = same[run:]
        repeated[last[last - same[:len(last)] == run] + period + Q - 1] = True
    return places[~repeated]


def grams(line: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each position."""
    h = line.astype(np.uint64) + np.uint64(1)
    for width, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        h = h[:-width] * np.uint64(factor) + h[width:] if len(h) > width else h[:0]
        h ^= h >> np.uint64(29)
    return h


def running_hash(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: ``(sums[b] - sums[a]) * factors[a]`` is a hash of the characters from a to b."""
    factor = 0x9E3779B97F4A7C15
    up, down = np.full(len(line) + 1, factor, np.uint64), np.full(len(line) + 1, pow(factor, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    spread = (line.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread * np.cumprod(up)[:-1], dtype=np.uint64)))
    return sums, np.cumprod(down)


@dataclass
class Index:
    """Passages of a block of benchmark items and where their q-grams occur."""

    items: list
    texts: list[np.ndarray]
    edits: np.ndarray
    need: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    seen: np.ndarray
    short: dict[int, tuple[np.ndarray, list]]
    part: int
    stretches: np.ndarray
    source: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]], error: float, passage: int, part: int, shortest: int) -> Self:
        owners, texts, short, stretches, source = [], [], {}, [np.zeros(0, np.uint64)], []
        for item, text in items:
            line = codes(text)
            line = line[telling(line)]
            if len(line) < shortest:
                filled = np.flatnonzero(line != 32)
                if len(filled):
                    line = line[filled[0]:filled[-1] + 1]
                    sums, _ = running_hash(line)
                    short.setdefault(len(line), []).append((int(sums[-1]), line, item))
                continue
            starts = range(0, max(1, len(line) - passage // 2), passage // 2) if len(line) > passage else [0]
            for start in starts:
                owners.append(item)
                texts.append(line[start:start + passage])
            if len(line) >= part:
                sums, factors = running_hash(line)
                stretches.append((sums[part:] - sums[:-part]) * factors[:-part])
                source.append(item)
        sizes = np.array([len(t) for t in texts], np.int64)
        edits = np.minimum((sizes * error).astype(np.int64), np.maximum((sizes - Q) // Q, 0))
        found = [grams(t) for t in texts]
        hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(texts)), [len(g) for g in found])
        offset = np.concatenate([np.arange(len(g)) for g in found]) if found else np.zeros(0, np.int64)
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        seen = np.zeros(1 << 22, bool)
        seen[(distinct >> np.uint64(42)).astype(np.int64)] = True
        for length, known in short.items():
            known.sort(key=lambda entry: entry[0])
            short[length] = np.array([entry[0] for entry in known], np.uint64), known
        source = np.repeat(np.array(source), [len(some) for some in stretches[1:]])
        stretches = np.concatenate(stretches)
        by_hash = np.argsort(stretches, kind="stable")
        return cls(owners, texts, edits, np.maximum(sizes + 1 - Q - edits * Q, 1), distinct,
                   np.append(first, len(hashes)), owner[order], offset[order], seen, short,
                   part, stretches[by_hash], source[by_hash])

    def search(self, texts: list[str]) -> list[tuple]:
        """(Number of the text, item, edits, start, end) of every item found."""
        out, row = [], 0
        while row < len(texts):  # some texts at a time, joined, with a gap between them
            lines, begins, length = [], [], 0
            while row + len(begins) < len(texts) and length < 500_000:
                line = codes(texts[row + len(begins)])
                begins.append(length)
                # Every gap is different, so that equal texts in a row are no repeating pattern.
                lines += [line, np.full(Q, _GAP + len(begins), np.uint32)]
                length += len(line) + Q
            line = np.concatenate(lines)
            places = telling(line)
            starts = np.searchsorted(places, begins)
            for doc, item, edits, start, end in self._search_line(line[places], starts):
                first, last = (int(places[starts[doc] + at]) - begins[doc] for at in (start, end - 1))
                out.append((row + doc, item, edits, first, min(last + 1, len(texts[row + doc]))))
            row += len(begins)
        return out

    def _search_line(self, line: np.ndarray, starts: np.ndarray) -> list[tuple]:
        best: dict[tuple, tuple] = {}  # whole passages tell the edits, parts only where no whole one is found
        at, slot = self.known(line)
        owner, diagonal, width = self.regions(at, slot)
        for some in range(0, len(owner), 256):
            part = slice(some, some + 256)
            edits, ends = self.verify(line, owner[part], diagonal[part], width[part])
            for o, k, end in zip(owner[part].tolist(), edits.tolist(), ends.tolist(), strict=True):
                if k <= self.edits[o]:
                    doc = int(np.searchsorted(starts, end - 1, side="right")) - 1
                    end -= int(starts[doc])
                    place = (doc, self.items[o])
                    rank = (False, k)
                    old = best.get(place, (rank, end, end))
                    best[place] = (min(rank, old[0]), min(max(0, end - len(self.texts[o])), old[1]), max(end, old[2]))
        unchanged = [(False, *found) for found in self.exact(line)] + [(True, *found) for found in self.copied(line, at)]
        for partial, item, start, end in unchanged:
            doc = int(np.searchsorted(starts, start, side="right")) - 1
            start, end = start - int(starts[doc]), end - int(starts[doc])
            rank, low, high = best.get((doc, item), ((partial, 0), start, end))
            best[doc, item] = (min(rank, (partial, 0)), min(start, low), max(end, high))
        return [(*place, k, start, end) for place, ((_, k), start, end) in best.items()]

    def exact(self, line: np.ndarray) -> Iterator[tuple]:
        """(Item, start, end) of every short item that stands in ``line`` unchanged, between word boundaries."""
        if not self.short:
            return
        joins = _JOINS[np.minimum(line, len(_JOINS) - 1)]
        edge = np.concatenate(([True], ~(joins[1:] & joins[:-1]), [True]))
        begins = np.flatnonzero(edge[:-1] & (line != 32) & (line < _GAP))
        sums, factors = running_hash(line)
        for length, (hashes, known) in self.short.items():
            at = begins[:np.searchsorted(begins, len(line) - length, side="right")]
            at = at[edge[at + length]]
            found = (sums[at + length] - sums[at]) * factors[at]
            slot, ends = np.searchsorted(hashes, found), np.searchsorted(hashes, hashes, side="right")
            same = hashes[np.minimum(slot, len(hashes) - 1)] == found
            for start, i in zip(at[same].tolist(), slot[same].tolist(), strict=True):
                for _, text, item in known[i:ends[i]]:
                    if np.array_equal(text, line[start:start + length]):
                        yield item, start, start + length

    def copied(self, line: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
        """(Item, start, end) of every stretch of ``part`` characters that an item has too; ``at`` are the known q-grams."""
        run = self.part - Q
        begins = at[:max(0, len(at) - run)]
        begins = begins[at[run:] - begins == run]  # all q-grams of the stretch are known
        if not len(begins) or not len(self.stretches):
            return
        sums, factors = running_hash(line)
        found = (sums[begins + self.part] - sums[begins]) * factors[begins]
        low, high = np.searchsorted(self.stretches, found), np.searchsorted(self.stretches, found, side="right")
        for start, first, last in zip(begins.tolist(), low.tolist(), high.tolist(), strict=True):
            for item in self.source[first:last].tolist():
                yield item, start, start + self.part

    def known(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``line`` of q-grams that passages have too, and their places in ``hashes``."""
        h = grams(line)
        at = np.flatnonzero(self.seen[(h >> np.uint64(42)).astype(np.int64)])
        if not len(at) or not len(self.hashes):
            return (np.zeros(0, np.int64),) * 2
        slot = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
        same = self.hashes[slot] == h[at]
        return at[same], slot[same]

    def regions(self, at: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, first diagonal and band width of the bands that hold enough of the known q-grams."""
        if not len(at):
            return (np.zeros(0, np.int64),) * 3
        # A stretch as long as the shortest passage must hold as many known q-grams as any passage needs.
        least, reach = int(self.need.min()), int(max(len(t) for t in self.texts) + self.edits.max())
        ahead = np.searchsorted(at, at + reach) - np.arange(len(at))
        behind = np.arange(len(at)) - np.searchsorted(at, at - reach)
        dense = ahead + behind >= least
        at, slot = at[dense], slot[dense]
        pairs = np.concatenate(([0], np.cumsum(self.first[slot + 1] - self.first[slot])))
        found, begin = [], 0
        while begin < len(at):
            # Parts of the text overlap by the longest place, so that every place lies within one of them.
            end = max(np.searchsorted(pairs, pairs[begin] + PAIRS, side="right") - 1, np.searchsorted(at, at[begin] + 2 * reach), begin + 1)
            found.append(self._bands(at[begin:end], slot[begin:end]))
            begin = len(at) if end >= len(at) else np.searchsorted(at, at[end] - reach)
        key = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        owner, band = key >> 40, key & ((1 << 40) - 1)
        step = self.edits[owner] + 1
        return owner, band * step - (1 << 12), 2 * step

    def _bands(self, at: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Passage and number, in one key, of the bands that hold as many of the q-grams at ``at`` as the passage needs."""
        times = self.first[slot + 1] - self.first[slot]
        entry = np.repeat(self.first[slot] - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        passage, diagonal = self.owner[entry], np.repeat(at, times) - self.offset[entry]
        # Passages are shorter than what is added, so that this is never negative.
        band = (diagonal + (1 << 12)) // (self.edits[passage] + 1)
        # Bands are two steps wide and start every step: each hit lies in two of them.
        found, counts = np.unique(np.concatenate((passage << 40 | band, passage << 40 | (band - 1))), return_counts=True)
        return found[counts >= self.need[found >> 40]]

    def verify(self, line: np.ndarray, owner: np.ndarray, diagonal: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits with which each passage occurs within its band, and where it then ends.

        Works on all bands at once, one passage character at a time. Cell b of a row
        stands for the diagonal ``diagonal + b``; the occurrence may start on any of them.
        """
        most, longest = int(width.max()), max(len(self.texts[o]) for o in owner)
        cells = np.arange(most)
        pattern = np.full((len(owner), longest), 0xFFFFFFFF, np.uint32)
        sizes = np.array([len(self.texts[o]) for o in owner])
        for row, o in enumerate(owner):
            pattern[row, :sizes[row]] = self.texts[o]
        far = np.int32(1 << 20)
        outside = cells[None, :] >= width[:, None]
        cost = np.where(outside, far, 0).astype(np.int32)
        best, where = np.full(len(owner), far, np.int32), np.zeros(len(owner), np.int64)
        for i in range(longest):
            place = diagonal[:, None] + cells[None, :] + i
            inside = (place >= 0) & (place < len(line))
            match = np.where(inside, line[np.clip(place, 0, len(line) - 1)], _GAP) == pattern[:, i, None]
            skipped = np.concatenate((cost[:, 1:], np.full((len(owner), 1), far, np.int32)), axis=1) + 1
            cost = np.minimum(cost + ~match, skipped)
            cost[outside] = far
            cost = np.minimum.accumulate(cost - cells, axis=1).astype(np.int32) + cells.astype(np.int32)
            done = np.flatnonzero(sizes == i + 1)
            if len(done):
                end = cost[done].argmin(axis=1)
                best[done], where[done] = cost[done, end], diagonal[done] + end + i + 1
        return best, where


def index_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text", error: float = 0.1, passage: int = 200,
                 part: int = 64, shortest: int = 48, block_chars: int = 4_000_000) -> Iterator[Broadcast]:
    """The benchmark's passages, indexed in blocks of about ``block_chars`` characters and sent to all tasks.

    There is one block at least. Items longer than ``passage`` characters are cut into
    overlapping passages. Any stretch of at least ``part`` characters that was copied
    unchanged from an item is found too. Items shorter than ``shortest`` would match by chance if edited:
    they must occur unchanged, between word boundaries. Null and blank texts are left out.
    """
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col(f"`{item}`").alias("item"), F.col(f"`{text}`").alias("text")).filter("text is not null").distinct()
    block, size, blocks = [], 0, 0
    for row in items.toLocalIterator():
        block.append((row["item"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield context.broadcast(Index.build(block, error, passage, part, shortest))
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield context.broadcast(Index.build(block, error, passage, part, shortest))


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  **options) -> DataFrame:
    """Occurrences of benchmark items and parts of them in documents, with at most 10 % of their characters edited.

    Returns one row per document and item found: ``key``, ``item``, ``edits`` (of the
    best passage), ``start`` and ``end`` (characters of the document that the found
    passages span). Clean documents give no row. Letter case and the kind of white
    space do not count. Null texts are clean. Repeated documents give repeated rows;
    repeated items count once. ``options`` are those of :func:`index_blocks`; every
    block of the benchmark is searched in all documents.
    """
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    schema = (f"{key} {docs.schema[key].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}, "
              "edits int, start bigint, end bigint")

    def searched(index: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if found := index.value.search(batch.column(1).to_pylist()):
                    row, items, edits, starts, ends = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(items), pa.array(edits, pa.int32()),
                         pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], [key, item, "edits", "start", "end"])
        return rows.mapInArrow(search, schema)

    return reduce(DataFrame.union, (searched(index) for index in index_blocks(benchmark, item, **options)))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which :func:`find_passages` finds nothing, with all their columns."""
    for index in index_blocks(benchmark, **options):
        docs = docs.filter(_is_clean(index)(F.coalesce(F.col(f"`{text}`"), F.lit(""))))
    return docs


def _is_clean(index: Broadcast) -> Callable:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        found = np.ones(len(texts), bool)
        found[[row for row, *_ in index.value.search(list(texts))]] = False
        return pd.Series(found)
    return clean

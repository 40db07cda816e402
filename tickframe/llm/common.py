"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def packed(docs: DataFrame, name: str = "doc") -> Column:
    """All columns of ``docs`` in one struct, so that working columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(name)


def unpacked(columns: list[str], added: dict[str, Column], name: str = "doc") -> list[Column]:
    """The packed columns and the added ones; an added column replaces one of the same name."""
    new = {c.lower() for c in added}
    kept = [F.col(f"`{name}`.`{c}`").alias(c) for c in columns if c.lower() not in new]
    return kept + [column.alias(c) for c, column in added.items()]


def uniform(seed: int, *keys) -> Column:
    """A pseudo-random number in (0, 1) that depends only on the seed and the keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def word_count(text) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def is_held_out(key, folds: int = 5) -> Column:
    """True for the rows set aside for evaluation: one in ``folds``, by the key's CRC-32."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))

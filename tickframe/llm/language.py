"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector by multiplying theirs, each rotated by its place; a text is the
sum of its letter triples' vectors, and a language the sum of its texts' unit
vectors. The language whose vector has the largest cosine with the text's wins.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.common import packed, unpacked

UNKNOWN = "und"
_BLOCK_CHARS, _BLOCK_TEXTS = 1_000_000, 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code table: the lower-case form of a letter or of a mark on one, or 0 for anything else."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(0x40000):  # no letters are assigned beyond
        if chr(c).isalpha() or unicodedata.category(chr(c)) in ("Mn", "Mc"):
            lower = chr(c).lower()
            table[c] = ord(lower) if len(lower) == 1 else c
    return table


@lru_cache(maxsize=4096)
def letter_vector(code: int, size: int) -> np.ndarray:
    """The random vector of a letter; code 0 stands for the space between words."""
    return (np.random.default_rng([20, code]).integers(0, 2, size, dtype=np.int8) * 2 - 1).astype(np.int8)


def triples(text: str) -> np.ndarray:
    """Codes of all letter triples of a text, with one space between words and at both ends; none if there are only marks."""
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint64)
    line = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    line = np.concatenate(([0], line, [0])).astype(np.uint64)
    keep = np.ones(len(line), bool)
    keep[1:] = (line[1:] != 0) | (line[:-1] != 0)
    line = line[keep]
    return line[:-2] << np.uint64(42) | line[1:-1] << np.uint64(21) | line[2:]


def text_vectors(texts: list[str | None], size: int) -> np.ndarray:
    """One unit vector per text; zero for texts without letters."""
    out = np.zeros((len(texts), size), np.float32)
    start = 0
    while start < len(texts):
        found, chars = [], 0
        while start + len(found) < len(texts) and chars < _BLOCK_CHARS and len(found) < _BLOCK_TEXTS:
            text = texts[start + len(found)] or ""
            chars += len(text)
            found.append(np.unique(triples(text), return_counts=True))
        codes, column = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
        if len(codes):
            counts = np.zeros((len(found), len(codes)), np.float32)
            counts[np.repeat(np.arange(len(found)), [len(c) for c, _ in found]), column] = np.concatenate([n for _, n in found])
            mask = np.uint64((1 << 21) - 1)
            places = [(codes >> np.uint64(shift)) & mask for shift in (42, 21, 0)]
            alphabet, index = np.unique(np.concatenate(places), return_inverse=True)
            vectors = np.stack([letter_vector(int(c), size) for c in alphabet])
            first, second, third = index.reshape(3, -1)
            for some in range(0, len(codes), 8192):
                part = slice(some, some + 8192)
                bound = np.roll(vectors, 2, axis=1)[first[part]] * np.roll(vectors, 1, axis=1)[second[part]] * vectors[third[part]]
                out[start:start + len(found)] += counts[:, part] @ bound.astype(np.float32)
        start += len(found)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", size: int = 1024,
                   most: int = 5000) -> dict[str, np.ndarray]:
    """A unit vector per language, from labelled documents.

    Of each language about ``most`` documents are used at most, chosen by a hash of the
    key. Rows without a language or without letters play no part.
    """
    known = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).dropna(subset=["lang", "text"])
    found = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not found:
        return {}
    share = F.element_at(F.create_map(*[F.lit(v) for name, n in found.items() for v in (name, min(1.0, most / n))]), F.col("lang"))
    sample = known.filter(F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1 << 20)) < share * (1 << 20))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                sums[name] = sums.get(name, 0) + text_vectors(list(rows["text"]), size).sum(axis=0, dtype=np.float64)
        # Rounded to whole millionths, so that the order of the sum does not matter.
        yield pd.DataFrame([(name, i, round(v * 1e6)) for name, total in sums.items() for i, v in enumerate(total)], columns=["lang", "i", "v"])

    sums = sample.select("lang", "text").mapInPandas(bundle, "lang string, i int, v long").groupBy("lang", "i").agg(F.sum("v").alias("v"))
    profiles = {name: np.zeros(size) for name in sorted(found)}
    for name, i, v in sums.collect():  # languages times vector size
        profiles[name][i] = v
    return {name: v / np.linalg.norm(v) for name, v in profiles.items() if v.any()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1), from whole texts.

    Texts that are null or have no letters, and all texts if there are no profiles, are
    ``und`` with score 0. The first name wins a tie. All input columns stay, but for
    those of the same names.
    """
    names = sorted(profiles)
    matrix = np.stack([profiles[n] for n in names], axis=1).astype(np.float32) if names else np.zeros((1, 0), np.float32)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if not names:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            vectors = text_vectors(list(texts), len(matrix))
            cosines = vectors @ matrix
            best = cosines.argmax(axis=1)
            known = vectors.any(axis=1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
            yield pd.DataFrame({"lang": np.where(known, np.array(names, object)[best], UNKNOWN), "score": np.where(known, score, 0.0)})

    guess = F.pandas_udf(predict, "lang string, score double", F.PandasUDFType.SCALAR_ITER)
    guessed = docs.select(packed(docs), guess(F.col(f"`{text}`")).alias("guess"))
    return guessed.select(*unpacked(docs.columns, {"lang_pred": F.col("guess.lang"), "score": F.col("guess.score")}))

"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a dozen shares and lengths. The model is a sum of lookup
tables, one per feature and one for each of a few pairs, learned by boosting
shallow trees on one feature (or pair) at a time, in turn, with a small step.
Scoring adds up table entries.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.common import packed, unpacked

FEATURES = ("length", "words", "word_length", "upper", "digits", "symbols", "bars", "stops", "spaces", "lines",
            "distinct_words", "commonest_word", "repeated_next", "symbol_words")


def _members(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), np.uint8)


_UPPER, _DIGITS = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _members("0123456789")
_SYMBOLS, _STOPS, _SPACES = _members("#$%&*+/<=>@[\\]^_{}~`!?"), _members(".,;:"), _members(" \t\n\r\v\f")


def describe(text: bytes | None) -> np.ndarray:
    """The features of a whole UTF-8 text; all zero for a text without words."""
    out, text = np.zeros(len(FEATURES)), text or b""
    words = text.split()
    if not words:
        return out
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    share = lambda chars: seen[chars].sum() / size
    counts = Counter(words)
    out[:] = (np.log1p(size), np.log1p(n), (size - seen[_SPACES].sum()) / n, share(_UPPER), share(_DIGITS), share(_SYMBOLS),
              seen[124] / size, share(_STOPS), share(_SPACES), seen[10] / size, len(counts) / n, max(counts.values()) / n,
              sum(map(bytes.__eq__, words, words[1:])) / n, sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n)
    return out


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``predict`` gives the probability of label 1."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.single):
            total += table[b[:, f]]
        for (f, g), table in self.pairs.items():
            total += table[b[:, f], b[:, g]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient * gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int) -> np.ndarray:
    """A tree of at most ``splits`` splits over one feature's bins, as one value per bin."""
    cuts = [0, len(gradient)]
    for _ in range(splits):
        best = (1e-9, None)
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            g, w = gradient[lo:hi].cumsum(), weight[lo:hi].cumsum()
            if hi - lo > 1:
                gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
                best = max(best, (float(gains.max()), lo + int(gains.argmax()) + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(hi - lo, _leaf(gradient[lo:hi].sum(), weight[lo:hi].sum())) for lo, hi in zip(cuts, cuts[1:], strict=False)])


def _corner_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best pair of cuts through a grid of two features' bins, as one value per cell, and its gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corner = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1], t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    gains = sum(_gain(a, b) for a, b in zip(corner(g), corner(w), strict=True)) - _gain(g[-1, -1], w[-1, -1])
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    out = np.zeros_like(gradient)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            out[rows, columns] = _leaf(gradient[rows, columns].sum(), weight[rows, columns].sum())
    return out, float(gains.max())


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, bins: int = 32, step: float = 0.15) -> AdditiveModel:
    """Boost the single tables in turn, pick the pairs that explain most of what is left, and boost those."""
    rate = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(1) for f in range(x.shape[1])]
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), [np.zeros(len(e) + 1) for e in edges], {})
    b, total = model.bins(x), np.full(len(x), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def grid(f: int, g: int) -> tuple[np.ndarray, np.ndarray]:
        cell, shape = b[:, f] * len(model.single[g]) + b[:, g], (len(model.single[f]), len(model.single[g]))
        return tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in residual())

    for _ in range(rounds):
        for f, table in enumerate(model.single):
            change = step * _tree(*(np.bincount(b[:, f], v, len(table)) for v in residual()), splits=3)
            table += change
            total += change[b[:, f]]
    wide = [f for f, t in enumerate(model.single) if len(t) > 1]
    gains = {(f, g): _corner_tree(*grid(f, g))[1] for i, f in enumerate(wide) for g in wide[i + 1:]}
    model.pairs = {p: np.zeros((len(model.single[p[0]]), len(model.single[p[1]]))) for p in sorted(gains, key=gains.get)[-pairs:]}
    for _ in range(rounds // 3):
        for (f, g), table in model.pairs.items():
            change = step * _corner_tree(*grid(f, g))[0]
            table += change
            total += change[b[:, f], b[:, g]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  most: int = 40_000) -> AdditiveModel:
    """Fit the model to labelled documents.

    At most about ``most`` labelled documents are used, chosen by a hash of the key;
    their keys are sent to all tasks and their features gathered on the Spark driver. Rows with a null key or label are
    not used. Without any labelled document every text scores 0.5.
    """
    known = labels.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").cast("double").alias("label")).dropna()
    part = min(1.0, most / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["label", "x"])

    rows = texts.join(F.broadcast(known), "id").select("label", "text").mapInArrow(features, "label double, x array<double>").toPandas()
    rows = rows.assign(x=rows["x"].map(tuple)).sort_values(["x", "label"])  # the same model whatever the order of the tasks
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality, from its whole text.

    All input columns stay, but for one named like ``into``. Null and empty texts are
    scored as texts without words.
    """
    packed_docs = docs.select(packed(docs), F.col(f"`{text}`").cast("binary").alias("text"))
    scored = packed_docs.withColumn("score", _scorer(model)("text"))
    return scored.select(*unpacked(docs.columns, {into: F.col("score")}))


def _scorer(model: AdditiveModel) -> Callable:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([describe(t) for t in texts]).reshape(-1, len(FEATURES))))
    return score

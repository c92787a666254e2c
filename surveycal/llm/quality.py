"""Quality classifier: an additive model over text statistics, with pairwise terms.

Each feature is cut into bins and has a table with one value a bin.  Boosting
visits the features in turn, fits a shallow tree to the current errors and adds
it to that feature's table.  The feature pairs that explain most of what is left
get two-way tables in the same way.  A score is the sum of the looked-up values,
passed through the logistic function, so every decision can be read off the tables.

Null and empty texts are scored like any other, from statistics that are all 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from surveycal.llm.training import labelled_sample

FEATURES = [
    "log_words", "word_length", "distinct_words", "distinct_lines", "words_per_line",
    "upper", "digits", "white_space", "sentence_marks", "exclamations", "bars", "symbols", "non_ascii", "controls",
]

# Byte sets whose shares of a text are features, in the order of FEATURES from "upper" on.
BYTE_SETS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\r",
    b".,;:?'\"()-",
    b"!",
    b"|",
    b"#$%&*+/<=>@[\\]^_`{}~",
    bytes(range(128, 256)),
    bytes(b for b in (*range(32), 127) if b not in b"\t\n\r"),
]
IN_SET = np.array([[b in chars for chars in BYTE_SETS] for b in range(256)], dtype=float)


def text_statistics(text: str | None) -> np.ndarray:
    """The features of one whole text."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    n, size = max(len(words), 1), max(len(data), 1)
    return np.concatenate([
        [np.log1p(len(words)), (len(text) - len(words)) / n, len(set(words)) / n, len(set(lines)) / len(lines), len(words) / len(lines)],
        np.bincount(data, minlength=256) @ IN_SET / size,
    ])


@dataclass
class AdditiveModel:
    """Bin edges and values by feature, and two-way values of chosen pairs."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray  # feature, bin
    coarse: int  # neighbouring bins that share one value in the pair tables
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair, coarse bin, coarse bin

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.intercept + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, i] // self.coarse, bins[:, j] // self.coarse]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values by bin of a tree that halves the bins ``depth`` times at the best cuts."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        cut = int(np.argmax(_gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h))) + 1
        return np.concatenate([shallow_tree(g[:cut], h[:cut], depth - 1), shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def quadrant_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values by cell of the best cut into four quadrants, and its gain."""
    parts = []
    for x in (g, h):
        low = x.cumsum(0).cumsum(1)
        a, row, col = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        parts.append([a, row - a, col - a, low[-1, -1] - row - col + a])
    gains = sum(_gain(pg, ph) for pg, ph in zip(*parts))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = [pg[i, j] / (ph[i, j] + 1.0) for pg, ph in zip(*parts)]
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return out, float(gains[i, j])


def fit_additive(features: np.ndarray, label: np.ndarray, rounds: int = 150, rate: float = 0.1, n_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Fit by cyclic boosting. Without rows of both labels, the score is the same for every text."""
    width, coarse = features.shape[1], 4
    share = (label.sum() + 1) / (len(label) + 2)
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(f) else np.empty(0) for f in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((width, n_bins)), coarse, [], np.zeros((0, 0, 0)))
    if len(np.unique(label)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(label), model.intercept)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, label - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for i in range(width):
            step = rate * shallow_tree(*slopes(bins[:, i], n_bins))
            model.tables[i] += step
            total += step[bins[:, i]]
    side = n_bins // coarse
    cells = {(i, j): bins[:, i] // coarse * side + bins[:, j] // coarse for i, j in combinations(range(width), 2)}

    def pair_step(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        g, h = slopes(cells[pair], side * side)
        return quadrant_tree(g.reshape(side, side), h.reshape(side, side))

    model.pairs = sorted(cells, key=lambda pair: -pair_step(pair)[1])[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), side, side))
    for _ in range(rounds // 3):
        for k, pair in enumerate(model.pairs):
            step = rate * pair_step(pair)[0]
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on about ``max_rows`` labelled documents outside the held-out third.

    Only that sample's statistics, a few numbers a row, come to the driver.
    """

    @F.pandas_udf(ArrayType(DoubleType()))
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    rows = labelled_sample(docs, labels, ["quality"], max_rows).select(statistics("text").alias("x"), "quality").collect()
    features = np.array([r.x for r in rows], dtype=float).reshape(len(rows), len(FEATURES))
    return fit_additive(features, np.array([r.quality == 1 for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the chance that a document is of good quality. A column named ``into`` is replaced."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_statistics(t) for t in texts]).reshape(len(texts), len(FEATURES))))

    return docs.withColumn(into, score(F.col(text)))

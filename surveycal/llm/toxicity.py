"""Toxicity: a classifier chain of linear models over words.

The categories are predicted one after another.  Each later model also sees the
probabilities of the earlier categories.  For training, those probabilities come
from models that were fitted without the row in question, so a later model
learns how reliable they are on new texts.

A text is the set of its lower-cased words and word beginnings, hashed to
buckets.  A model uses the buckets that differ most between the labels.  Null
texts count as empty.  Without rows of both labels, a category's probability is
the same for every text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.llm.training import labelled_sample

FOLDS = 3
STEM = 5  # inflected and compound words share their beginning
BUCKETS = 1 << 18
SELECTED = 400
CACHED_WORDS = 500_000
WORD = re.compile(r"[^\W\d_]+")


def word_buckets(word: str) -> tuple[int, int]:
    return zlib.crc32(word.encode()) % BUCKETS, zlib.crc32((word[:STEM] + "*").encode()) % BUCKETS


def text_buckets(text: str | None) -> list[int]:
    return sorted({b for word in set(WORD.findall((text or "").lower())) for b in word_buckets(word)})


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    buckets: np.ndarray  # the buckets that count, in order
    weights: np.ndarray  # one for each bucket, then for each earlier category, then the constant

    def inputs(self, texts: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        """Which of the model's buckets each text has, the earlier probabilities and 1."""
        has = np.zeros((len(texts), len(self.buckets)))
        for row, present in zip(has, texts):
            row[np.isin(self.buckets, present, assume_unique=True)] = 1
        return np.hstack([has, earlier, np.ones((len(texts), 1))])

    def probability(self, texts: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return logistic(self.inputs(texts, earlier) @ self.weights)


def fit_linear(texts: list[np.ndarray], earlier: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> LinearModel:
    """Logistic regression by Newton steps on the buckets that tell the labels apart best."""
    positive, negative = label.sum(), (1 - label).sum()
    if not positive or not negative:
        constant = 30.0 if positive else -30.0
        return LinearModel(np.empty(0, dtype=int), np.append(np.zeros(earlier.shape[1]), constant))
    present = np.concatenate(texts)
    seen = np.bincount(present, minlength=BUCKETS)
    with_label = np.bincount(present, np.repeat(label, [len(t) for t in texts]), BUCKETS)
    share = (seen + 1) / (len(texts) + 2)
    difference = with_label / positive - (seen - with_label) / negative
    strength = np.abs(difference) / np.sqrt(share * (1 - share) * (1 / positive + 1 / negative))
    model = LinearModel(np.sort(np.argsort(-strength, kind="stable")[:SELECTED]), np.empty(0))
    x = model.inputs(texts, earlier)
    model.weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(15):
        p = logistic(x @ model.weights)
        slope = x.T @ (label - p) - penalty * model.weights
        model.weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
    return model


@dataclass
class Chain:
    categories: list[str]
    models: list[LinearModel]

    def predict(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probabilities by text and category."""
        out = np.empty((len(texts), 0))
        for model in self.models:
            out = np.column_stack([out, model.probability(texts, out)])
        return out


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = 10_000) -> Chain:
    """Fit on about ``max_rows`` labelled documents outside the held-out third.

    ``categories`` are 0/1 columns of ``labels``, in the order of the chain.
    Spark turns the sampled texts into buckets; only those come to the driver.
    """

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(text_buckets)

    sample = labelled_sample(docs, labels, categories, max_rows)
    # Equal texts go to the same fold, or a fold would have seen its own rows.
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("_fold")
    rows = sample.select(buckets("text").alias("_buckets"), fold, *categories).toPandas()
    texts, folds = [np.asarray(b, dtype=np.int64) for b in rows["_buckets"]], rows["_fold"].to_numpy()
    earlier = np.empty((len(rows), 0))
    chain = Chain(list(categories), [])
    for name in categories:
        label = (rows[name] == 1).to_numpy(dtype=float)
        chain.models.append(fit_linear(texts, earlier, label))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            rest, part = np.flatnonzero(folds != k), np.flatnonzero(folds == k)
            model = fit_linear([texts[i] for i in rest], earlier[rest], label[rest])
            unseen[part] = model.probability([texts[i] for i in part], earlier[part])
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a struct with the probability of each category. A column named ``into`` is replaced."""
    used = set(np.concatenate([m.buckets for m in chain.models]).tolist())

    @F.pandas_udf(", ".join(f"`{name}` double" for name in chain.categories))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}  # buckets of a word that some model uses

        def present(text: str | None) -> np.ndarray:
            words = set(WORD.findall((text or "").lower()))
            if len(known) > CACHED_WORDS:
                known.clear()
            known.update((w, tuple(b for b in word_buckets(w) if b in used)) for w in words if w not in known)
            return np.array(sorted({b for w in words for b in known[w]}), dtype=np.int64)

        for texts in batches:
            yield pd.DataFrame(chain.predict([present(t) for t in texts]), columns=chain.categories)

    return docs.withColumn(into, score(F.col(text)))

"""Language identification: multinomial naive Bayes over hashed character n-grams.

Lower-cased texts are read as code points.  Every run of one to three of them is
hashed to a bucket.  Training counts the buckets by language in Spark; the log
probabilities form a small matrix that is broadcast to the scoring tasks.

Texts that are null or hold no letter get the language ``und`` and the score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.llm.training import drawn, held_out

UNKNOWN = "und"
BUCKETS = 1 << 15
SLICE_CHARS = 1_000_000
LETTER = regex.compile(r"\p{L}")
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def ngram_buckets(points: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the runs of one, two and three code points that start in a slice."""
    total = np.zeros(len(points), dtype=np.uint32)
    for order, factor in enumerate(MULTIPLIERS):
        if len(points) <= order:
            return
        total = total[: len(points) - order] * np.uint32(31) + points[order:] * factor
        own = total[:SLICE_CHARS]
        yield (own ^ (own >> np.uint32(15))) * factor >> np.uint32(17)


def slices(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's place and its code points, in slices of bounded length.

    A slice also holds the first two code points of the next, for the runs that cross the border.
    """
    for i, text in enumerate(texts):
        text = (text or "").lower()
        for start in range(0, len(text), SLICE_CHARS):
            part = text[start : start + SLICE_CHARS + 2]
            yield i, np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # language
    log_chance: np.ndarray  # bucket, language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        total = np.tile(self.log_prior, (len(texts), 1))
        for i, points in slices(texts):
            for buckets in ngram_buckets(points):
                counts = np.bincount(buckets, minlength=BUCKETS)
                present = np.flatnonzero(counts) if len(buckets) > BUCKETS // 8 else None
                if present is None:
                    total[i] += self.log_chance[buckets].sum(axis=0)
                else:
                    total[i] += counts[present] @ self.log_chance[present]
        known = np.array([bool(self.languages) and bool(LETTER.search(t or "")) for t in texts], dtype=bool)
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        chance = chance.max(axis=1) / chance.sum(axis=1)
        best = total.argmax(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, chance, 0.0)


def fit_language(docs: DataFrame, max_rows: int = 5_000) -> LanguageModel:
    """Count n-grams in about ``max_rows`` documents of each language, outside the held-out third.

    Rare languages are so learned from all their documents.  How common a language
    is gets counted over all documents.  The counts that reach the driver have at most one row for each language and bucket.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch["lang"].tolist()
            for i, points in slices(batch["text"]):
                for buckets in ngram_buckets(points):
                    counts.setdefault(languages[i], np.zeros(BUCKETS, dtype=np.int64))
                    counts[languages[i]] += np.bincount(buckets, minlength=BUCKETS)
        for lang, values in counts.items():
            present = np.flatnonzero(values)
            yield pd.DataFrame({"lang": lang, "bucket": present, "n": values[present]})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    totals = {r["lang"]: r["total"] for r in known.groupBy("lang").agg(F.count("*").alias("total")).collect()}
    large = [F.lit(x) for lang, total in totals.items() if total > max_rows for x in (lang, max_rows / total)]
    sample = known.where(drawn(F.coalesce(F.create_map(*large)[F.col("lang")], F.lit(1.0)))) if large else known
    rows = sample.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals)
    seen = np.full((BUCKETS, len(languages)), 0.5)
    seen[rows["bucket"], rows["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] += rows["n"]
    documents = np.array([totals[x] for x in languages], dtype=float)
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)), np.log(seen / seen.sum(axis=0)))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct of the predicted ``lang`` and its ``score``. A column named ``into`` is replaced."""
    # One number for each bucket and language: 256 kB a language.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang": lang, "score": score})

    return docs.withColumn(into, predict(F.col(text)))

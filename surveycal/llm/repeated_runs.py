"""Repeated runs of bytes or words: which parts of a corpus also stand elsewhere.

Runs get identifiers by bucket refinement.  The identifier of a run combines
those of two shorter runs, one at its start and one at a later offset, and the
shorter ones come about in the same way, down to single elements.  Equal runs
have equal identifiers, so repeats are found by counting them.

Not every window is counted.  Of the quarter-length runs in each window the one with
the smallest identifier is its anchor, so equal windows have equal anchors.
Neighbouring windows with the same anchor form a chunk.  A chunk that stands in
two places is repeated as a whole.  Where an anchor has several different chunks,
their windows are refined in blocks of neighbours: all windows of a block share a
long core, and only blocks whose core also stands elsewhere have their single
windows compared.  Equal texts are treated once.

Null texts have no elements.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.llm.words import FACTOR, hashed_texts, mix
from surveycal.session import cut_lineage

PLACE_BITS = np.uint64(28)
PLACE = (np.uint64(1) << PLACE_BITS) - np.uint64(1)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * FACTOR + second)


def refine(ids: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of all runs of ``length`` elements, from those of single elements."""
    if length == 1:
        return ids
    part = (length + 1) // 2
    shorter = refine(ids, part)
    return combine(shorter[: len(shorter) - length + part], shorter[length - part :])


class Chunks:
    """The windows of one text, as chunks of neighbours with the same anchor."""

    def __init__(self, elements: np.ndarray, length: int):
        self.length, self.size = length, len(elements)
        self.windows = self.anchors = self.ids = self.halves = np.empty(0, dtype=np.uint64)
        self.first = self.last = self.at = np.empty(0, dtype=np.int64)
        if len(elements) < length:
            return
        half = (length + 1) // 2
        part = (half + 1) // 2
        runs = refine(elements, part)
        self.halves = halves = combine(runs[: len(elements) - half + 1], runs[half - part :])
        self.windows = combine(halves[: len(elements) - length + 1], halves[length - half :])
        least = (runs & ~PLACE) | np.arange(len(runs), dtype=np.uint64)
        span, width = 1, length - part + 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[: len(self.windows)], least[width - span :][: len(self.windows)])
        anchor = (least & PLACE).astype(np.int64)
        self.first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        self.last = np.append(self.first[1:], len(anchor)) - 1
        self.at = anchor[self.first]
        self.anchors = runs[self.at]
        self.ids = combine(self.windows[self.first], self.windows[self.last]) + (self.last - self.first).astype(np.uint64)

    def places(self, chunks: np.ndarray) -> np.ndarray:
        """Starts of the windows in the given chunks."""
        return np.concatenate([np.arange(self.first[c], self.last[c] + 1) for c in chunks] or [np.empty(0, dtype=np.int64)])

    def cores(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of the core of each window in the given chunks, and the core's identifier.

        Blocks are counted from the anchor, so equal windows have equal cores.
        """
        block, half = max(1, self.length // 10), (self.length + 1) // 2
        places, chunks = self.places(chunks), np.asarray(chunks, dtype=np.int64)
        anchor = np.repeat(self.at[chunks], self.last[chunks] - self.first[chunks] + 1)
        starts = anchor + ((places - anchor) // block + 1) * block - 1
        return starts, combine(self.halves[starts], self.halves[starts + self.length - block + 1 - half])


def byte_elements(texts: pd.Series) -> Iterator[np.ndarray]:
    for text in texts:
        yield mix(np.frombuffer((text or "").encode(), dtype=np.uint8).astype(np.uint64) + np.uint64(1))


def word_elements(texts: pd.Series) -> Iterator[np.ndarray]:
    return hashed_texts(texts)


def kept_bytes(text: str | None, keep: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)[keep].tobytes()


def kept_words(text: str | None, keep: np.ndarray) -> bytes:
    words = (text or "").encode().split()
    return b" ".join(words if keep.all() else [w for w, k in zip(words, keep) if k])


UNITS: dict[str, tuple[Callable, Callable]] = {"bytes": (byte_elements, kept_bytes), "words": (word_elements, kept_words)}


def keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))


def scan_chunks(rows: DataFrame, unit: str, length: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The chunks of all texts.

    Returns the scanned rows (``n`` units and a digest of all of them), every chunk
    of every row by its ``place``, and the distinct chunks: where one of them stands
    (``at``), whether it also stands elsewhere (``again``), and its ``anchor``.
    """
    elements, kept = UNITS[unit]

    @F.pandas_udf("n long, all_sha256 string, anchors array<long>, ids array<long>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value, found in zip(texts, elements(texts)):
                chunks = Chunks(found, length)
                digest = hashlib.sha256(kept(value, np.ones(len(found), dtype=bool))).hexdigest()
                rows.append((len(found), digest, chunks.anchors.astype(np.int64), chunks.ids.astype(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "all_sha256", "anchors", "ids"])

    scanned = cut_lineage(rows.select("doc_id", "text_key", scan("text").alias("s")).select("doc_id", "text_key", "s.*"), "runs")
    pairs = scanned.select("text_key", F.posexplode(F.arrays_zip("anchors", "ids")).alias("place", "c")).select("text_key", "place", "c.*")
    # Copies of a text have the same places, so a chunk with two places stands in different texts or twice in one.
    place = F.struct("text_key", "place")
    chunks = pairs.groupBy("ids").agg(F.min(place).alias("at"), (F.min(place) != F.max(place)).alias("again"), F.first("anchors").alias("anchor"))
    return scanned, pairs, cut_lineage(chunks, "chunks")


def compare_windows(rows: DataFrame, chunks: DataFrame, repeated: DataFrame, unit: str, length: int) -> DataFrame:
    """Compare the single windows of chunks that differ but share their anchor.

    Returns the texts that hold such chunks (``chosen``) or the chunks listed in
    ``repeated`` (``whole``), each with its windows that stand in two places.
    """
    elements, _ = UNITS[unit]

    @F.pandas_udf("array<long>")
    def cores_of(texts: pd.Series, chosen: pd.Series) -> pd.Series:
        rows = []
        for found, places in zip(elements(texts), chosen):
            starts, cores = Chunks(found, length).cores(np.sort(places))
            rows.append(cores[np.unique(starts, return_index=True)[1]].astype(np.int64))
        return pd.Series(rows, dtype=object)

    @F.pandas_udf("array<long>")
    def windows_of(texts: pd.Series, chosen: pd.Series, likely: pd.Series) -> pd.Series:
        rows = []
        for found, places, cores in zip(elements(texts), chosen, likely):
            chunks, places = Chunks(found, length), np.sort(places)
            close = np.isin(chunks.cores(places)[1].astype(np.int64), cores)
            rows.append(chunks.windows[chunks.places(places)[close]].astype(np.int64))
        return pd.Series(rows, dtype=object)

    several = chunks.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    compared = chunks.join(several, "anchor", "left_semi").select("at.*", F.lit(False).alias("whole"))
    wanted = compared.union(repeated.select("text_key", "place", F.lit(True).alias("whole"))).groupBy("text_key").agg(
        F.collect_set(F.when(F.col("whole"), F.col("place"))).alias("whole"), F.collect_set(F.when(~F.col("whole"), F.col("place"))).alias("chosen")
    )
    touched = rows.select("text_key", "text").join(wanted.hint("merge"), "text_key").dropDuplicates(["text_key"])
    touched = cut_lineage(touched.withColumn("cores", cores_of("text", "chosen")), "touched-texts")
    likely = _found_again(touched.select("text_key", F.explode("cores").alias("id")))
    close = touched.select("text_key", "text", "chosen").join(likely, "text_key")
    close = cut_lineage(close.select("text_key", windows_of("text", "chosen", "again").alias("windows")), "windows")
    hits = _found_again(close.select("text_key", F.explode("windows").alias("id"))).withColumnRenamed("again", "repeated")
    empty = F.array().cast("array<long>")
    return touched.drop("cores").join(hits, "text_key", "left").withColumn("repeated", F.coalesce("repeated", empty))


def kept_rows(scanned: DataFrame, results: DataFrame, length: int) -> DataFrame:
    """One row a document, from what was removed from each distinct text."""
    texts = scanned.groupBy("text_key").agg(F.count("*").alias("copies"))
    results = cut_lineage(texts.join(results, "text_key", "left"), "kept-parts")
    # A text that stands there twice is repeated from end to end if it holds a window at all.
    gone = (F.col("copies") > 1) & (F.col("n") >= length)
    return scanned.select("doc_id", "text_key", "n", "all_sha256").join(results, "text_key").select(
        "doc_id",
        "n",
        F.when(gone, F.col("n")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "all_sha256")).alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame, unit: str, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the windows of ``length`` units that also start elsewhere.

    Returns one row a document: ``doc_id``, ``n`` units, ``n_removed``, ``n_spans``
    (unbroken removed parts) and ``kept_sha256`` of the rest.  Words are joined by
    one space.  Windows are judged on the input and never cross texts.
    """
    elements, kept = UNITS[unit]

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, whole: pd.Series, chosen: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found, full, single, ids in zip(texts, elements(texts), whole, chosen, repeated):
            chunks = Chunks(found, length)
            places = chunks.places(np.sort(single))
            places = places[np.isin(chunks.windows[places], np.asarray(ids, dtype=np.int64).astype(np.uint64))]
            change = np.zeros(chunks.size + 1, dtype=np.int64)
            for starts in (places, chunks.places(np.sort(full))):
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
            removed = np.cumsum(change)[:-1] > 0
            spans = np.count_nonzero(removed & ~np.concatenate([[False], removed[:-1]]))
            rows.append((np.count_nonzero(removed), spans, hashlib.sha256(kept(value, ~removed)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    rows = keyed_texts(docs, doc_id, text)
    scanned, pairs, chunks = scan_chunks(rows, unit, length)
    repeated = pairs.join(chunks.where("again").select("ids"), "ids", "left_semi")
    touched = compare_windows(rows, chunks, repeated, unit, length)
    results = touched.select("text_key", cut("text", "whole", "chosen", "repeated").alias("r")).select("text_key", "r.*")
    return kept_rows(scanned, results, length)


def _found_again(ids: DataFrame) -> DataFrame:
    """For each text, those of its identifiers that stand in more than one row."""
    often = ids.groupBy("id").agg(F.count("*").alias("times")).where("times > 1").select("id")
    return ids.join(often, "id", "left_semi").groupBy("text_key").agg(F.collect_set("id").alias("again"))

"""Benchmark decontamination by winnowing, with Spark SQL functions only.

Every run of seven words is hashed, and of each seven neighbouring hashes the
smallest is kept as a fingerprint.  Two texts that share thirteen words in a row
share the seven hashes in them, so they always share a fingerprint.  Documents
that have a fingerprint of the benchmark are then compared with its windows word
for word, which extends the hits to all the words they cover.

An item of fewer than thirteen words is one window of its own length.  Documents
that may hold it are found by its longest word.  Null texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveycal.session import cut_lineage

WINDOW = 13
GRAM = 7
NEIGHBOURS = WINDOW - GRAM + 1
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """The words of a text; only A-Z are made lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), NOT_WORD), "")


def runs(words: Column, length: int | Column) -> Column:
    """Start places, from 1 on, of the runs of ``length`` neighbouring elements."""
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def run_places(words: Column, length: int) -> Column:
    """Start, length and hash of each run of ``length`` words."""

    def place(i: Column) -> Column:
        return F.struct(i.alias("start"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i, length)).alias("window"))

    return F.transform(runs(words, length), place)


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Add ``fingerprints`` to rows that have ``words``."""
    words, hashes = F.col("words"), F.col("_hashes")
    df = df.withColumn("_hashes", F.transform(runs(words, GRAM), lambda i: F.xxhash64(F.slice(words, i, GRAM))))
    kept = F.transform(runs(hashes, NEIGHBOURS), lambda i: F.array_min(F.slice(hashes, i, NEIGHBOURS)))
    return df.withColumn("fingerprints", F.array_distinct(kept)).drop("_hashes")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns one row a document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit``
    (words inside a benchmark window), ``items`` (ids found, sorted as strings) and
    ``contaminated`` (a twentieth of the words or more are hit).
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), words_of(item_text).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    windows = items.withColumn("length", length).select("item_id", "length", "words", F.explode(runs(F.col("words"), F.col("length"))).alias("i"))
    windows = cut_lineage(windows.select("item_id", "length", F.xxhash64(F.slice("words", F.col("i"), F.col("length"))).alias("window")).distinct(), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most 13 numbers

    long_items = with_fingerprints(items.where(F.size("words") >= WINDOW)).select(F.explode("fingerprints").alias("mark"))
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    marks = long_items.union(items.where(F.size("words") < WINDOW).select(F.xxhash64(longest["word"]))).distinct()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    marked = with_fingerprints(keyed.withColumn("words", words_of("text")))
    own = F.col("fingerprints")
    if lengths and lengths[0] < WINDOW:
        own = F.concat(own, F.transform(F.array_distinct("words"), lambda w: F.xxhash64(w)))
    counted = cut_lineage(marked.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), own.alias("marks")), "fingerprints")

    suspects = counted.select("text_key", F.explode("marks").alias("mark")).join(marks, "mark", "left_semi").select("text_key").distinct()
    # Equal texts are compared once.
    texts = keyed.select("text_key", "text").join(suspects.hint("merge"), "text_key", "left_semi").dropDuplicates(["text_key"])
    spoken = texts.select("text_key", words_of("text").alias("words"))
    places = F.concat(*(run_places(F.col("words"), n) for n in lengths or [WINDOW]))
    found = spoken.select("text_key", F.explode(places).alias("p")).select("text_key", "p.*")
    hits = cut_lineage(found.join(windows.select("length", "window").distinct(), ["length", "window"], "left_semi"), "benchmark-hits")

    ends = F.col("start") + F.col("length")
    before = F.max(ends).over(Window.partitionBy("text_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(ends - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    covered = hits.withColumn("fresh", fresh).groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))
    named = hits.select("text_key", "length", "window").distinct().join(windows, ["length", "window"])
    named = named.groupBy("text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.drop("marks").join(covered.join(named, "text_key"), "text_key", "left").select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )

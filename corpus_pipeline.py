"""From raw documents to training tokens.

Five stages run one after another; each works on what the one before it kept:

1. drop documents of low quality,
2. keep one document of each near-duplicate class,
3. drop documents that hold benchmark text,
4. replace personal data by its kind,
5. encode the texts as token ids.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the labels and
the benchmark.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycal.llm import bpe, decontamination, near_duplicates, personal_data, quality
from surveycal.llm.reports import read_table, tokenizer_path
from surveycal.session import cut_lineage


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are at least as likely good as bad; null and empty texts are scored like others."""
    score = unused_name(docs, "score")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model, into=score).where(F.col(score) >= 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class, which links all texts of similarity 0.8 or more.

    Rows that repeat both id and text count as one document.
    """
    classes = near_duplicates.near_duplicates(docs, percent=80)
    key = unused_name(docs, "row_key")
    chosen = classes.where("chosen").select(F.col("row_key").alias(key))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(chosen, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark; null and empty texts stay."""
    key = unused_name(docs, "text_key")
    found = decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))
    bad = found.where("contaminated").select(F.col("text_key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("text")).join(bad, key, "left_anti").drop(key)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text by its kind and count the characters anew; null texts stay null."""
    redacted = personal_data.redact(docs, personal_data.fit_field(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text, as 32-bit integers in bytes, and their number; null texts have none."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_path()).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", redact_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the token ids of what is left."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs

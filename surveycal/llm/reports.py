"""Queries that apply each operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycal.llm import bpe, decontamination, embeddings, language, near_duplicates, nearest_vectors, personal_data, quality, repeated_runs, toxicity
from surveycal.llm.repeated_passages import remove_passages
from surveycal.llm.training import held_out
from surveycal.session import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_path()).drop("text")
    return bpe.decode(encoded, tokenizer_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = language.identify(docs.drop("lang"), language.fit_language(docs))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic; the chain first predicts whether it is of low quality."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    p_toxic = F.col("toxicity.toxic")
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity.low_quality").alias("p_low_quality"),
        p_toxic.alias("p_toxic"),
        (p_toxic >= 0.5).alias("toxic"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document, and which one of each class to keep."""
    classes = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return classes.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.decontaminate(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("personal", lambda s: s["by_pattern"])
    counts = [_count_of(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))


def _count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of 35 words that also stand elsewhere."""
    cut = remove_passages(read_table(spark, folder, "documents"), 35)
    return cut.select("doc_id", F.col("n").alias("n_words"), "n_removed", "kept_sha256")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the strings of 400 bytes that also stand elsewhere."""
    cut = repeated_runs.remove_repeats(read_table(spark, folder, "documents"), "bytes", 400)
    return cut.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of each embedding, among those with its label."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))

"""Readers for respondents, the sampling frame and the census cube.

Parquet is the production format: column pruning and filter pushdown reach the
scan.  CSV (header row, ``NA`` or empty as null, surrounding spaces trimmed) is
accepted for the files agencies publish.  Either way the schema is declared,
names are compared case-insensitively and a missing or mistyped required column
fails the read with its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycal.schemas import (
    CENSUS_FIELDS,
    CENSUS_REQUIRED,
    RESPONDENT_FIELDS,
    RESPONDENT_OPTIONAL_FIELDS,
    SAMPLING_FRAME_FIELDS,
    SAMPLING_FRAME_REQUIRED,
    conform,
    lower_case_columns,
)


def _is_csv(path: str, fmt: str | None) -> bool:
    if fmt is not None:
        return fmt.lower() == "csv"
    return path.rstrip("/").lower().endswith(".csv")


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a Parquet or CSV table with lower-cased column names.

    CSV cells are read as text; :func:`surveycal.schemas.conform` then casts the
    declared columns (a value that does not parse fails the job under ANSI mode).
    """
    if _is_csv(path, fmt):
        df = (
            spark.read.option("header", True)
            .option("nullValue", "NA")
            .option("emptyValue", None)
            .option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True)
            .option("encoding", "UTF-8")
            .csv(path)
        )
        df = lower_case_columns(df, path)
        # Strip a byte-order mark that some exporters leave on the first header.
        df = df.toDF(*[c.lstrip("﻿") for c in df.columns])
        return df
    return lower_case_columns(spark.read.parquet(path), path)


def _cast_text_columns(df: DataFrame, fields) -> DataFrame:
    """Cast text columns (from CSV) to their declared types; leave typed columns alone."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    exprs = []
    for c in df.columns:
        target = dict(fields).get(c)
        if target is not None and present[c] == "string" and target.simpleString() != "string":
            exprs.append(F.col(c).cast(target).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def scan_respondents(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Every uploaded row, declared columns under lower-case names, plus ``studyid``.

    ``studyid`` is the decimal text of ``id``: the person key used by every later step.
    No row is gained or lost here; duplicates are resolved by
    :func:`surveycal.operators.prepare.latest_respondents`.
    """
    raw = read_table(spark, path, fmt)
    if _is_csv(path, fmt):
        raw = _cast_text_columns(raw, RESPONDENT_FIELDS + RESPONDENT_OPTIONAL_FIELDS)
    typed = conform(raw, "respondents", RESPONDENT_FIELDS)
    return typed.select(F.col("id").cast("string").alias("studyid"), *typed.columns)


def scan_sampling_frame(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Area code, census households and sampled households of each frame area, unchanged."""
    raw = read_table(spark, path, fmt)
    if _is_csv(path, fmt):
        raw = _cast_text_columns(raw, SAMPLING_FRAME_FIELDS)
    typed = conform(raw, "sampling_frame", SAMPLING_FRAME_FIELDS, SAMPLING_FRAME_REQUIRED)
    return typed.select(
        F.col("chsa_number").alias("chsa"),
        F.col("census_households_2021").alias("census_hh"),
        F.col("sampled_households").alias("sampled_hh"),
    )


def scan_census(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Census cube rows with its dimensions named ``age_group`` and ``gender``.

    Total rows are kept; :func:`surveycal.operators.prepare.population_margins`
    picks the subtotals.
    """
    raw = read_table(spark, path, fmt)
    if _is_csv(path, fmt):
        raw = _cast_text_columns(raw, CENSUS_FIELDS)
    typed = conform(raw, "census_counts", CENSUS_FIELDS, CENSUS_REQUIRED)
    return typed.select(
        F.col("age_label").alias("age_group"),
        F.col("gender_label").alias("gender"),
        F.col("value").alias("freq"),
    )

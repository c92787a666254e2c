"""Readers validate schemas; dated CSV outputs round-trip with NA for null."""

import datetime as dt
import os
import tempfile

import pytest

from surveycal.schemas import SchemaError
from surveycal.sources.readers import scan_census, scan_respondents


def test_missing_or_mistyped_column_is_named(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="io-")
    raw = spark.read.parquet(os.path.join(sf0001, "respondents.parquet"))
    raw.drop("hh_id").write.parquet(os.path.join(folder, "a.parquet"))
    with pytest.raises(SchemaError, match="hh_id"):
        scan_respondents(spark, os.path.join(folder, "a.parquet"))
    raw.withColumn("gen", raw["gen"].cast("string")).write.parquet(os.path.join(folder, "b.parquet"))
    with pytest.raises(SchemaError, match="gen"):
        scan_respondents(spark, os.path.join(folder, "b.parquet"))


def test_upper_case_headers_are_the_same_columns(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="io-")
    raw = spark.read.parquet(os.path.join(sf0001, "respondents.parquet"))
    raw.toDF(*[c.upper() for c in raw.columns]).write.parquet(os.path.join(folder, "r.parquet"))
    df = scan_respondents(spark, os.path.join(folder, "r.parquet"))
    assert df.count() == raw.count() and "studyid" in df.columns


def test_census_csv_with_bom_and_na(spark):
    folder = tempfile.mkdtemp(prefix="io-")
    path = os.path.join(folder, "census.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿ROW_ID,ref_date,geo_name,age_label,gender_label,value,symbol\r\n")
        f.write("1,2021,Somewhere,Total - Age,Men+,39,NA\r\n2,2021,Somewhere,0 to 14 years,Total - Gender,11,E\r\n")
    rows = sorted(tuple(r) for r in scan_census(spark, path).collect())
    assert rows == [("0 to 14 years", "Total - Gender", 11), ("Total - Age", "Men+", 39)]


def test_a_column_of_another_type_is_refused(spark):
    from surveycal.schemas import SAMPLING_FRAME_FIELDS, SAMPLING_FRAME_REQUIRED, SchemaError, conform

    frame = spark.createDataFrame([(1, 2, 3)], "chsa_number int, census_households_2021 int, sampled_households bigint")
    with pytest.raises(SchemaError, match="census_households_2021"):
        conform(frame, "sampling_frame", SAMPLING_FRAME_FIELDS, SAMPLING_FRAME_REQUIRED)

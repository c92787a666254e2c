"""Load the three survey inputs from a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from surveycal.session import join_path
from surveycal.sources.readers import scan_census, scan_respondents, scan_sampling_frame


@dataclass(frozen=True)
class SurveyTables:
    respondents: DataFrame  # every upload, with studyid
    frame: DataFrame  # (chsa, census_hh, sampled_hh)
    census: DataFrame  # (age_group, gender, freq)


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> SurveyTables:
    """Read ``respondents``, ``sampling_frame`` and ``census_counts`` from ``folder``."""
    ext = "csv" if fmt == "csv" else "parquet"
    return SurveyTables(
        respondents=scan_respondents(spark, join_path(folder, f"respondents.{ext}"), fmt),
        frame=scan_sampling_frame(spark, join_path(folder, f"sampling_frame.{ext}"), fmt),
        census=scan_census(spark, join_path(folder, f"census_counts.{ext}"), fmt),
    )

"""Comparing two deliveries of the weighted table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_deliveries(before: DataFrame, after: DataFrame, weight: str = "wt_rake2_trim", area: str = "chsa_pre_2023") -> DataFrame:
    """Whose weight was added, dropped or kept from one delivery to the next.

    One row per person with a weight in at least one of them: ``studyid, status,
    area_before, area_after, weight_before, weight_after``.
    """

    def weighted(delivery: DataFrame, when: str) -> DataFrame:
        return delivery.where(F.col(weight).isNotNull()).select("studyid", F.col(area).alias(f"area_{when}"), F.col(weight).alias(f"weight_{when}"))

    both = weighted(before, "before").join(weighted(after, "after"), "studyid", "full")
    status = F.when(F.col("weight_before").isNull(), "added").when(F.col("weight_after").isNull(), "dropped").otherwise("kept")
    return both.select("studyid", status.alias("status"), "area_before", "area_after", "weight_before", "weight_after")

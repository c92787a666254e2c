"""Standard errors of weighted totals under the survey's own design.

Households were drawn within areas, and all their members answered.  The error of a total
therefore comes from how much the households of an area differ, not from single people.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def domain_totals(
    people: DataFrame,
    domains: Column,
    weight: str,
    by: Sequence[str] = (),
    person: str = "studyid",
    cluster: str = "hh_id",
    stratum: str = "chsa_pre_2023",
) -> DataFrame:
    """Weighted total of each domain with its standard error: ``domain, by..., respondents, represented, std_error``.

    ``domains`` is an array with the domains that a person belongs to, none or several.
    A household is a cluster within its stratum; a person without one is a household of
    their own.  A stratum with ``k > 1`` households adds ``k / (k - 1)`` times the squared
    distances of their sums from the stratum's mean.  One with a single household adds its
    squared distance from the mean of all households.  Households without members in the
    domain count with 0.
    """
    own = F.when(F.col(cluster).isNull(), F.col(person))
    rows = people.select(
        F.struct(F.col(cluster).alias("cluster"), own.alias("own")).alias("_household"), F.col(stratum).alias("_stratum"),
        F.col(weight).alias("_w"), *by, domains.alias("_domains"),
    )
    strata = rows.groupBy("_stratum", "_household").agg(F.lit(1)).groupBy("_stratum").agg(F.count("*").alias("_k"))
    frame = strata.agg(F.sum("_k").alias("_all"), F.count_if(F.col("_k") == 1).alias("_single"))

    keys = ["domain", *by]
    members = rows.select(F.explode("_domains").alias("domain"), *by, "_stratum", "_household", "_w")
    sums = members.groupBy(*keys, "_stratum", "_household").agg(F.sum("_w").alias("_z"), F.count("*").alias("_n"))
    sums = sums.groupBy(*keys, "_stratum").agg(
        F.sum("_z").alias("_z"), F.sum(F.col("_z") ** 2).alias("_zz"), F.sum("_n").alias("_n")
    )
    sums = sums.join(strata, sums["_stratum"].eqNullSafe(strata["_stratum"])).drop("_stratum")
    several = F.col("_k") > 1
    within = F.col("_k") / (F.col("_k") - 1) * (F.col("_zz") - F.col("_z") ** 2 / F.col("_k"))
    totals = sums.groupBy(*keys).agg(
        F.sum("_n").alias("respondents"),
        F.sum("_z").alias("represented"),
        F.sum(F.when(several, F.greatest(within, F.lit(0.0))).otherwise(0.0)).alias("_within"),
        F.sum(F.when(~several, F.col("_z")).otherwise(0.0)).alias("_z1"),
        F.sum(F.when(~several, F.col("_zz")).otherwise(0.0)).alias("_zz1"),
    )
    # One row with the numbers of all households and of strata with a single one.
    totals = totals.crossJoin(F.broadcast(frame))
    mean = F.col("represented") / F.col("_all")
    alone = F.col("_zz1") - 2 * mean * F.col("_z1") + F.col("_single") * mean**2
    return totals.select(*keys, "respondents", "represented", F.sqrt(F.col("_within") + F.greatest(alone, F.lit(0.0))).alias("std_error"))

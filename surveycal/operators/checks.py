"""Data checks and audits of the weighting run.

Each check is a DataFrame of findings (an empty result means it passed), so a
run can log, save or fail on them; nothing is printed or collected here
except where a scalar total is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.functions.aggregates import broadcast_if_small, row_bound, sum_or_zero
from surveycal.functions.dates import complete_birth_date
from surveycal.functions.quantiles import quantiles, value_counts
from surveycal.session import cut_lineage


def key_uniqueness(split: DataFrame, raw: DataFrame) -> DataFrame:
    """Person ids repeated among raw sampled uploads, and sampled people without a household.

    ``(check, value, n)``: ``raw_person_id`` per id with more than one raw row
    of type 2 (value = id, n = rows); ``null_household`` with n = sampled people
    whose household id is null, when there are any.
    """
    dup = (
        raw.where(F.col("upld_survey_type") == 2)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("raw_person_id").alias("check"), F.col("id").cast("string").alias("value"), "n")
    )
    null_hh = (
        split.where((F.col("upld_survey_type") == 2) & F.col("hh_id").isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit("null_household").alias("check"), F.lit(None).cast("string").alias("value"), "n")
    )
    return dup.unionByName(null_hh)


def design_check(
    df: DataFrame, cluster: str = "hh_id", stratum: str = "chsa_pre_2023", nest: bool = False
) -> DataFrame:
    """Survey-design checks: no null cluster or stratum; each cluster in one stratum.

    ``(hh_id, problem, n)``.  With ``nest`` the cluster ids are taken within
    their stratum, so a cluster code reused in two strata is not a problem.
    """
    rows = [
        df.where(F.col(cluster).isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit(None).cast("string").alias(cluster), F.lit("null_cluster").alias("problem"), "n"),
        df.where(F.col(stratum).isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit(None).cast("string").alias(cluster), F.lit("null_stratum").alias("problem"), "n"),
    ]
    if not nest:
        rows.append(
            df.where(F.col(cluster).isNotNull())
            .groupBy(cluster)
            .agg(F.count_distinct(stratum).alias("n"))
            .where(F.col("n") >= 2)
            .select(F.col(cluster).cast("string").alias(cluster), F.lit("cluster_in_several_strata").alias("problem"), "n")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumnRenamed(cluster, "hh_id") if cluster != "hh_id" else out


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum, quartiles, mean, maximum and null count of numeric columns, from one scan.

    Quartiles interpolate linearly between order statistics.  A column without values has
    null statistics.
    """
    counts = cut_lineage(value_counts(df, columns), "profile")
    quartiles = quantiles(counts, (25, 50, 75))
    rows = [(c, *quartiles.get(c, (None, None, None))) for c in columns]
    table = df.sparkSession.createDataFrame(rows, "column_name string, q1 double, median double, q3 double")
    sums = counts.groupBy("column_name").agg(
        F.min("v").alias("min"),
        F.try_divide(F.sum(F.col("v") * F.col("c")), F.sum(F.when(F.col("v").isNotNull(), F.col("c")))).alias("mean"),
        F.max("v").alias("max"),
        F.sum(F.when(F.col("v").isNull(), F.col("c")).otherwise(0)).alias("nulls"),
    )
    profile = table.join(sums, "column_name", "left").fillna(0, ["nulls"])
    return profile.select("column_name", "min", "q1", "median", "mean", "q3", "max", "nulls")


def level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, level, n)`` for every level of each column, null as its own level."""
    cols = list(columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "level"
    )
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


def effective_sample_size(df: DataFrame, weight: str = "wt_rake2_trim", area_col: str = "chsa_pre_2023") -> DataFrame:
    """Kish effective sample size and design effect of ``weight``, per area and overall.

    ``effective_n = (sum w)^2 / sum w^2`` is the number of equally weighted
    respondents that would give the same precision; ``design_effect =
    respondents / effective_n`` is the variance inflation caused by unequal
    weights.  Rows with a null weight are left out.  One aggregation with a
    rollup gives the area rows and the total row (``is_total``) together; a
    null area is a level of its own.
    """
    w = F.col(weight).cast("double")
    agg = df.where(F.col(weight).isNotNull()).rollup(area_col).agg(
        F.grouping(area_col).alias("_g"),
        F.count(F.lit(1)).alias("respondents"),
        F.sum(w).alias("total_weight"),
        F.sum(w * w).alias("_sq"),
    )
    n_eff = F.try_divide(F.col("total_weight") * F.col("total_weight"), F.col("_sq"))
    return agg.select(
        area_col,
        (F.col("_g") == 1).alias("is_total"),
        "respondents",
        "total_weight",
        n_eff.alias("effective_n"),
        F.try_divide(F.col("respondents").cast("double"), n_eff).alias("design_effect"),
    )


def weight_audit(delivered: DataFrame, margins: DataFrame, weight: str = "wt_rake2_trim") -> DataFrame:
    """One row: row count, weight total, null counts, and the census gender margin total."""
    margin_total = (
        margins.where(F.col("variable") == "gender").agg(F.sum("freq")).first()[0]
    )
    return delivered.agg(
        F.count(F.lit(1)).alias("rows"),
        sum_or_zero(F.col(weight)).alias("total_weight"),
        F.count_if(F.col("gender").isNull()).cast("long").alias("null_gender"),
        F.count_if(F.col("age_group").isNull()).cast("long").alias("null_age_group"),
        F.count_if(F.col(weight).isNull()).cast("long").alias("null_weight"),
    ).withColumn("margin_total", F.lit(margin_total).cast("long"))


def margin_drift(weighted: DataFrame, margins: DataFrame, raked: str, trimmed: str) -> DataFrame:
    """Per census margin level: target, raked and trimmed totals and ``drift = trimmed - census``."""
    variables = [r["variable"] for r in margins.select("variable").distinct().collect()]
    sets = [[F.col(v)] for v in variables]
    agg = weighted.groupingSets(sets, *[F.col(v) for v in variables]).agg(
        sum_or_zero(F.col(raked)).alias("raked"),
        sum_or_zero(F.col(trimmed)).alias("trimmed"),
        *[F.grouping(v).alias(f"_g_{v}") for v in variables],
    )
    sums = None
    for v in variables:
        part = agg.where((F.col(f"_g_{v}") == 0) & F.col(v).isNotNull()).select(
            F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"), "raked", "trimmed"
        )
        sums = part if sums is None else sums.unionByName(part)
    # Both sides are a few rows per margin level; adaptive execution plans the join.
    out = margins.select("variable", "level", F.col("freq").alias("census")).join(sums, ["variable", "level"], "left")
    return out.select(
        "variable",
        "level",
        "census",
        F.coalesce("raked", F.lit(0.0)).alias("raked"),
        F.coalesce("trimmed", F.lit(0.0)).alias("trimmed"),
        (F.coalesce("trimmed", F.lit(0.0)) - F.col("census")).alias("drift"),
    )


def response_rate_by_area(cohort: DataFrame, frame: DataFrame, area_col: str = "chsa_pre_2023") -> DataFrame:
    """Responding households and people against sampled households in every frame area.

    People are first restricted to frame areas (semi join with the broadcast
    frame), so the per-area totals have at most one row per frame area and are
    broadcast back onto the frame without counting them.
    """
    areas = row_bound(frame)
    codes = broadcast_if_small(frame.select(F.col("chsa").alias(area_col)), known_rows=areas)
    per_area = (
        cohort.join(codes, area_col, "left_semi")
        .groupBy(area_col)
        .agg(F.count_distinct("hh_id").alias("responding_hh"), F.count(F.lit(1)).alias("respondents"))
    )
    per_area = broadcast_if_small(per_area, known_rows=areas)
    out = frame.join(per_area, frame["chsa"] == per_area[area_col], "left")
    return out.select(
        "chsa",
        "sampled_hh",
        F.coalesce("responding_hh", F.lit(0)).cast("long").alias("responding_hh"),
        F.coalesce("respondents", F.lit(0)).cast("long").alias("respondents"),
        F.try_divide(F.coalesce("responding_hh", F.lit(0)).cast("double"), F.col("sampled_hh").cast("double")).alias(
            "response_rate"
        ),
    )


QUARANTINE_REASONS = ("survey_type", "household", "area", "birth_date")


def quarantine_invalid_uploads(latest: DataFrame, frame: DataFrame) -> DataFrame:
    """Current rows weighting cannot use, each with its first failing reason.

    Reasons in order: survey type not 1 or 2 (null included); sampled without a
    household; sampled with an area outside the frame; a birth date that does not exist.
    Returns the full current rows plus ``reason``.
    """
    areas = broadcast_if_small(frame.select(F.col("chsa").alias("_frame_chsa")).distinct())
    t = F.col("upld_survey_type")
    dob = complete_birth_date(F.col("adob"))
    reason = (
        F.when(t.isNull() | ~t.isin(1, 2), F.lit("survey_type"))
        .when(F.col("hh_id").isNull() & (t == 2), F.lit("household"))
        .when(F.col("chsa_pre_2023").isNotNull() & (t == 2) & F.col("_frame_chsa").isNull(), F.lit("area"))
        .when(F.col("adob").isNotNull() & dob.isNull(), F.lit("birth_date"))
    )
    joined = latest.join(areas, F.col("chsa_pre_2023") == F.col("_frame_chsa"), "left")
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_frame_chsa")

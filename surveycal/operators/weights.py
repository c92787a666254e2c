"""Design weights and non-response adjustments of the sampled cohort.

Three selection stages: the area (every area is selected, ``p = 1``), the
household (sampled households out of census households in the area) and the
person (every member responds for themself, ``p = 1``).  Non-response is
adjusted twice: households up to the households sampled in their class (the
area), then people up to the household's reported size.

Household and class totals are computed with ``groupBy`` aggregations (map-side
partial sums) and joined back, never with a per-group window, so that a very
large area or household does not pin all its rows on one task.  The frame and
the class totals are bounded by the number of areas and are broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveycal.functions.aggregates import broadcast_if_small, row_bound, strict_sum
from surveycal.session import cut_lineage


def _probability(p: float | str | Column) -> Column:
    if isinstance(p, Column):
        return p
    if isinstance(p, str):
        return F.col(p)
    return F.lit(float(p))


def area_stage_weight(df: DataFrame, p: float | str | Column = 1.0) -> DataFrame:
    """``wt1 = 1 / p``, the inverse probability that the person's area was selected."""
    return df.withColumn("wt1", F.try_divide(F.lit(1.0), _probability(p).cast("double")))


def person_stage_weight(df: DataFrame, p: float | str | Column = 1.0) -> DataFrame:
    """``wt3 = 1 / p``, the inverse probability that the person was selected in the household."""
    return df.withColumn("wt3", F.try_divide(F.lit(1.0), _probability(p).cast("double")))


def household_stage_weight(df: DataFrame, frame: DataFrame, area_col: str = "chsa_pre_2023") -> DataFrame:
    """``wt2 = census_hh / sampled_hh`` of the person's area.

    Not capped: below 1 where more households were sampled than the census
    counted.  Null outside the frame or where no household was sampled.
    """
    f = broadcast_if_small(frame.select(F.col("chsa").alias("_chsa"), "census_hh", "sampled_hh"))
    joined = df.join(f, F.col(area_col) == F.col("_chsa"), "left")
    return joined.withColumn(
        "wt2", F.try_divide(F.col("census_hh").cast("double"), F.col("sampled_hh").cast("double"))
    ).drop("_chsa", "census_hh", "sampled_hh")


def base_weight(df: DataFrame) -> DataFrame:
    """``base_wt = wt1 * wt2 * wt3``; a null stage weight gives a null base weight."""
    return df.withColumn("base_wt", F.col("wt1") * F.col("wt2") * F.col("wt3"))


def design_weights(
    df: DataFrame,
    frame: DataFrame,
    area_col: str = "chsa_pre_2023",
    p_area: float | str | Column = 1.0,
    p_person: float | str | Column = 1.0,
) -> DataFrame:
    """All three stage weights and their product."""
    return (
        df.transform(lambda d: area_stage_weight(d, p_area))
        .transform(lambda d: household_stage_weight(d, frame, area_col))
        .transform(lambda d: person_stage_weight(d, p_person))
        .transform(base_weight)
    )


def frame_classes(frame: DataFrame) -> DataFrame:
    """Number the frame's areas 1, 2, ... by ascending code: ``(chsa, class, sampled_hh)``.

    The frame has one row per area and does not grow with the survey, so a
    global ordering over it is cheap.
    """
    w = Window.orderBy("chsa")
    return frame.select("chsa", F.row_number().over(w).cast("int").alias("class"), "sampled_hh")


def household_classes(df: DataFrame, frame: DataFrame, area_col: str = "chsa_pre_2023") -> DataFrame:
    """Each distinct responding ``(hh_id, area)`` with its class and sampled households.

    Both are null for an area outside the frame.
    """
    classes = broadcast_if_small(frame_classes(frame), known_rows=row_bound(frame))
    hh = df.select("hh_id", area_col).distinct()
    return hh.join(classes, F.col(area_col) == F.col("chsa"), "left").select(
        "hh_id", area_col, "class", "sampled_hh"
    )


def household_nonresponse(households: DataFrame, classes_bound: int | None = None) -> DataFrame:
    """``adj1 = sampled_hh * base_wt / sum(base_wt over the class's distinct households)``.

    ``households`` has one row per distinct household with ``class``,
    ``sampled_hh`` and ``base_wt``.  Null when the class is null or any base
    weight in the class is null.  The adj1 of a class's households add up to its
    sampled households.  ``classes_bound`` is the number of classes when known
    (the frame's rows); the per-class totals, one row per class, are then
    broadcast without counting them.
    """
    totals = households.groupBy("class").agg(strict_sum(F.col("base_wt")).alias("_class_base"))
    totals = broadcast_if_small(totals.where(F.col("class").isNotNull()), known_rows=classes_bound)
    out = households.join(totals, "class", "left")
    return out.withColumn(
        "adj1",
        F.when(
            F.col("class").isNotNull(),
            F.try_divide(F.col("sampled_hh").cast("double") * F.col("base_wt"), F.col("_class_base")),
        ),
    ).drop("_class_base")


def person_nonresponse(df: DataFrame, size_col: str = "size") -> DataFrame:
    """``adj2 = max(1, size) * v / sum(v over the household's persons)``, ``v = base_wt * adj1``.

    Size is read per person, so adj2 may differ within a household and be below
    1.  Null when any ``v`` in the household is null.
    """
    v = F.col("base_wt") * F.col("adj1")
    totals = df.withColumn("_v", v).groupBy("hh_id").agg(strict_sum(F.col("_v")).alias("_hh_v"))
    size = F.when(F.col(size_col) < 1, F.lit(1)).otherwise(F.col(size_col))
    return (
        df.join(totals, "hh_id", "left")
        .withColumn("adj2", F.try_divide(size.cast("double") * v, F.col("_hh_v")))
        .drop("_hh_v")
    )


def final_weight(df: DataFrame) -> DataFrame:
    """``final_wt = base_wt * adj1 * adj2``, the weight that raking starts from."""
    return df.withColumn("final_wt", F.col("base_wt") * F.col("adj1") * F.col("adj2"))


def nonresponse_weights(
    persons: DataFrame,
    frame: DataFrame,
    area_col: str = "chsa_pre_2023",
    size_col: str = "size",
    p_area: float | str | Column = 1.0,
    p_person: float | str | Column = 1.0,
) -> DataFrame:
    """Stage weights, both adjustments and ``final_wt`` for each person.

    Plan: the frame (with class numbers) is broadcast onto the persons; one
    aggregation gives each distinct household-area its base weight and member
    count; the class totals (one row per area) are broadcast back; a second
    household aggregation gives ``sum(v)``; then a single join on the household
    brings ``adj1`` and ``sum(v)`` to the persons.  Only that join shuffles the
    person rows.
    """
    areas = row_bound(frame)
    classes = broadcast_if_small(frame_classes(frame).withColumnRenamed("chsa", "_chsa"), known_rows=areas)
    f = broadcast_if_small(frame.select(F.col("chsa").alias("_fchsa"), "census_hh"), known_rows=areas)
    p = (
        persons.join(classes, F.col(area_col) == F.col("_chsa"), "left")
        .join(f, F.col(area_col) == F.col("_fchsa"), "left")
        .withColumn("wt1", F.try_divide(F.lit(1.0), _probability(p_area).cast("double")))
        .withColumn("wt2", F.try_divide(F.col("census_hh").cast("double"), F.col("sampled_hh").cast("double")))
        .withColumn("wt3", F.try_divide(F.lit(1.0), _probability(p_person).cast("double")))
        .withColumn("base_wt", F.col("wt1") * F.col("wt2") * F.col("wt3"))
        .drop("_chsa", "_fchsa", "census_hh")
    )
    # One row per distinct household and area, with its member count; three steps read them.
    hh = p.groupBy("hh_id", area_col, "class", "sampled_hh", "base_wt").agg(F.count(F.lit(1)).alias("_m"))
    hh = cut_lineage(hh, "households")
    hh = household_nonresponse(hh, classes_bound=areas)
    hh = hh.withColumn("_v_part", F.col("base_wt") * F.col("adj1") * F.col("_m"))
    hh_tot = hh.groupBy("hh_id").agg(strict_sum(F.col("_v_part")).alias("_hh_v"))
    hh = hh.join(hh_tot, "hh_id").select(
        F.col("hh_id").alias("_hh"), F.col(area_col).alias("_area"), "adj1", "_hh_v"
    )
    size = F.when(F.col(size_col) < 1, F.lit(1)).otherwise(F.col(size_col))
    v = F.col("base_wt") * F.col("adj1")
    out = p.join(
        hh, (F.col("hh_id") == F.col("_hh")) & F.col(area_col).eqNullSafe(F.col("_area")), "left"
    )
    return (
        out.withColumn("adj2", F.try_divide(size.cast("double") * v, F.col("_hh_v")))
        .withColumn("final_wt", F.col("base_wt") * F.col("adj1") * F.col("adj2"))
        .drop("_hh", "_area", "_hh_v")
    )

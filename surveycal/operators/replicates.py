"""Replicate weights: how far estimates would move if other households had answered.

The responding households are dealt into groups.  Replicate ``g`` weights the cohort
without the households of group ``g``, as if they had not answered: the others of their
area stand for them, and everyone left is raked to the census again.  The spread of an
estimate over the replicates gives its standard error.

All replicates are computed at once.  Leaving out households changes the final weights of
an area by one factor, and raking changes those of a cell by one factor, so each replicate
is a small table of cells.  People are read once, and their weights are the product of
their final weight and both factors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.functions.ordering import numbered
from surveycal.operators.calibrate import Margin, rake_problems
from surveycal.session import cut_lineage


def household_groups(people: DataFrame, groups: int, household: str = "hh_id", area: str = "chsa_pre_2023") -> DataFrame:
    """Deal the households of each area evenly into ``groups``: every household with its ``group``.

    Households are numbered by area and id; the group is the number's remainder.
    """
    households = people.select(household, area).distinct().withColumn("_all", F.lit(0))
    return numbered(households, "_all", [area, household]).select(household, area, (F.col("pos") % groups).cast("int").alias("group"))


class Replicates:
    """Replicate weights of people with a final weight.

    ``people`` has one row per person with ``studyid``, the household, its area, the
    raking variables and ``final_wt``.  A replicate that has nobody left in a level of a
    margin fails, naming both.
    """

    def __init__(self, people: DataFrame, margins: Sequence[Margin], groups: int = 20, household: str = "hh_id", area: str = "chsa_pre_2023"):
        self.groups, self.area = groups, area
        self.variables = [v for v, _ in margins]
        dealt = household_groups(people, groups, household, area)
        # What stays of an area without one group: all its households stand for those left.
        sizes = dealt.groupBy(area, "group").agg(F.count("*").alias("n"))
        left = sizes.select(area, "n", self._others()).groupBy(area, "replicate").agg(F.sum("n").alias("left"))
        whole = sizes.groupBy(area).agg(F.sum("n").alias("whole"))
        self.scales = cut_lineage(left.join(whole, area).select(area, "replicate", (F.col("whole") / F.col("left")).alias("scale")), "replicate_scales")

        known = F.col("final_wt").isNotNull()
        for v in self.variables:
            known = known & F.col(v).isNotNull()
        self.people = cut_lineage(people.where(known).join(dealt, [household, area]), "replicate_people")
        sums = self.people.groupBy(area, *self.variables, "group").agg(F.sum("final_wt").alias("w"))
        cells = sums.select(area, *self.variables, "w", self._others()).join(self.scales, [area, "replicate"])
        self.cells = cut_lineage(cells.groupBy("replicate", area, *self.variables).agg(F.sum(F.col("w") * F.col("scale")).alias("w")), "replicate_cells")
        national = self.cells.groupBy("replicate", *self.variables).agg(F.sum("w").alias("w0"))
        raked = rake_problems(national, margins, "replicate")
        self.factors = cut_lineage(raked.select("replicate", *self.variables, (F.col("w") / F.col("w0")).alias("factor")), "replicate_factors")

    def _others(self):
        """The replicates that the households of a group are part of."""
        every = F.sequence(F.lit(0), F.lit(self.groups - 1))
        return F.explode(F.filter(every, lambda g: g != F.col("group"))).alias("replicate")

    def weights(self) -> DataFrame:
        """One row per person and replicate that the person is part of: ``studyid, replicate, weight``."""
        rows = self.people.select("studyid", self.area, *self.variables, "final_wt", self._others())
        # Both sides have at most one row for each replicate and area or cell.
        rows = rows.join(F.broadcast(self.scales), [self.area, "replicate"]).join(F.broadcast(self.factors), ["replicate", *self.variables])
        return rows.select("studyid", "replicate", (F.col("final_wt") * F.col("scale") * F.col("factor")).alias("weight"))

    def totals(self) -> DataFrame:
        """Weight of each area in each replicate, 0 where nobody is left: ``area, replicate, total``."""
        found = self.cells.join(self.factors, ["replicate", *self.variables]).groupBy(self.area, "replicate").agg(F.sum(F.col("w") * F.col("factor")).alias("total"))
        areas = self.people.select(self.area).distinct()
        grid = areas.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(self.groups - 1))))
        return grid.join(found, [self.area, "replicate"], "left").fillna(0.0, ["total"])

    def standard_errors(self, estimates: DataFrame, estimate: str = "represented") -> DataFrame:
        """Add ``std_error`` to an estimate per area: the jackknife over the replicates."""
        away = (F.col("total") - F.col(estimate)) ** 2
        spread = self.totals().join(estimates, self.area).groupBy(self.area).agg(F.sum(away).alias("_spread"))
        share = (self.groups - 1) / self.groups
        return estimates.join(spread, self.area).withColumn("std_error", F.sqrt(share * F.col("_spread"))).drop("_spread")

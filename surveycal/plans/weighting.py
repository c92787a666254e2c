"""Weighting runs composed from the operators.

``weight_sampled``: design weights, non-response adjustments, raking to the
census age and gender margins and trimming, for a sampled cohort with one area
per household.

``blend_and_reweight``: adds the self-selected cohort with a starting weight,
rakes the blend to the sampled cohort's weighted totals by age group, gender
and area, and trims it to the delivered weight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.operators import calibrate
from surveycal.operators.prepare import margin, population_margins
from surveycal.operators.weights import nonresponse_weights
from surveycal.session import cut_lineage

RAKE_VARIABLES = ("age_group", "gender")
BLEND_VARIABLES = ("age_group", "gender", "chsa_pre_2023")


@dataclass(frozen=True)
class RakeSettings:
    max_sweeps: int = 100
    epsilon: float = 1.0
    low_pct: int = 1
    high_pct: int = 99


def census_margins(census: DataFrame, variables=RAKE_VARIABLES) -> list[calibrate.Margin]:
    margins = population_margins(census)
    return [(v, margin(margins, v)) for v in variables]


def weight_sampled(
    cohort: DataFrame,
    frame: DataFrame,
    census: DataFrame,
    settings: RakeSettings = RakeSettings(),
    area_col: str = "chsa_pre_2023",
    size_col: str = "size",
) -> DataFrame:
    """Weights of a sampled cohort: base, non-response, raked and trimmed.

    ``cohort`` needs ``studyid, hh_id, <area_col>, <size_col>, age_group, gender``.
    Returns the cohort with ``wt1, wt2, wt3, base_wt, class, sampled_hh, adj1,
    adj2, final_wt, wt_rake, wt_rake_trim``.  The weighted persons are
    checkpointed once, because raking and trimming read them several times.
    """
    weighted = nonresponse_weights(cohort, frame, area_col=area_col, size_col=size_col)
    weighted = cut_lineage(weighted)
    raked = calibrate.rake(
        weighted,
        "final_wt",
        census_margins(census),
        out_col="wt_rake",
        max_sweeps=settings.max_sweeps,
        epsilon=settings.epsilon,
    )
    return calibrate.trim_to_percentiles(raked, "wt_rake", "wt_rake_trim", settings.low_pct, settings.high_pct)


def blending_margins(sampled_weighted: DataFrame, weight: str = "wt_rake_trim") -> DataFrame:
    """The sampled cohort's weighted totals by age group, gender and area."""
    return calibrate.weighted_margins(sampled_weighted, weight, BLEND_VARIABLES)


def blend(sampled_weighted: DataFrame, self_selected: DataFrame, margins: DataFrame) -> DataFrame:
    """Both cohorts in one table with the weight each brings: ``final_wt2``."""
    ss = calibrate.self_selected_weights(self_selected, margin(margins, "chsa_pre_2023"))
    return calibrate.blend_cohorts(sampled_weighted, ss)


def blend_and_reweight(
    sampled_weighted: DataFrame,
    self_selected: DataFrame,
    settings: RakeSettings = RakeSettings(),
) -> DataFrame:
    """Blend, rerake to the sampled cohort's weighted totals and trim: ``wt_rake2_trim``.

    The final trim's lower bound is the 1st percentile rounded half-even to 3
    places and its upper bound the floor of the largest reraked weight.
    """
    margins = cut_lineage(blending_margins(sampled_weighted))
    blended = cut_lineage(blend(sampled_weighted, self_selected, margins))
    reraked = calibrate.rake(
        blended,
        "final_wt2",
        [(v, margin(margins, v)) for v in BLEND_VARIABLES],
        out_col="wt_rake2",
        max_sweeps=settings.max_sweeps,
        epsilon=settings.epsilon,
    )
    lower, upper = calibrate.delivered_bounds(reraked, "wt_rake2")
    if lower is None:
        return reraked.withColumn("wt_rake2_trim", F.lit(None).cast("double"))
    return calibrate.trim(reraked, "wt_rake2", lower, upper, "wt_rake2_trim")

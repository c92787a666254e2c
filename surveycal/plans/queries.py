"""Named report queries over a folder holding the three survey tables.

Each query is a function ``(spark, folder) -> DataFrame``; the folder holds
``respondents``, ``sampling_frame`` and ``census_counts`` as Parquet.  Queries
run over whole tables and build on each other the way the weighting run does.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycal.functions.aggregates import row_bound
from surveycal.operators import calibrate, checks, prepare, recode, weights
from surveycal.plans import weighting
from surveycal.plans.tables import load_tables
from surveycal.session import cut_lineage, join_path, output_dir
from surveycal.streaming.intake import run_intake, table_source


def _tables(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


class Inputs:
    """The tables of one folder and the intermediate results a query reads more than once.

    Each result is built on first use.  Those read by several consumers are
    written once under the checkpoint folder, so the raw respondents are
    scanned and deduplicated once per query instead of once per consumer, and
    the sampled and self-selected branches share the same current rows.
    ``submitted_before`` leaves out later uploads, as if they hadn't arrived yet.
    """

    def __init__(self, spark: SparkSession, folder: str, submitted_before: datetime.datetime | None = None):
        self.spark = spark
        self.tables = load_tables(spark, folder)
        if submitted_before is not None:
            known = self.tables.respondents.where(F.col("submitted_at") < F.lit(submitted_before))
            self.tables = replace(self.tables, respondents=known)

    @cached_property
    def current(self) -> DataFrame:
        columns = [*prepare.COHORT_COLUMNS, "addr_mpostalcode"]
        return cut_lineage(prepare.latest_respondents(self.tables.respondents, columns), "current_respondents")

    @cached_property
    def split(self) -> DataFrame:
        return prepare.split_cohorts(self.current)

    @cached_property
    def sampled(self) -> DataFrame:
        return cut_lineage(prepare.complete_sampled_cohort(self.split), "complete_sampled")

    @cached_property
    def self_selected(self) -> DataFrame:
        return prepare.complete_self_selected_cohort(self.split)

    @cached_property
    def final(self) -> DataFrame:
        return cut_lineage(weights.nonresponse_weights(self.sampled, self.tables.frame), "final_weights")

    @cached_property
    def raked(self) -> DataFrame:
        return calibrate.rake(self.final, "final_wt", weighting.census_margins(self.tables.census), out_col="wt_rake")

    @cached_property
    def weighted(self) -> DataFrame:
        """Sampled persons with design, non-response, raked and trimmed weights.

        Both last weights are a factor and a bound away from the written final weights,
        so computing them again costs less than writing everyone again.
        """
        return calibrate.trim_to_percentiles(self.raked, "wt_rake", "wt_rake_trim").select(*SAMPLED_WEIGHT_COLUMNS)

    @cached_property
    def delivered(self) -> DataFrame:
        return weighting.blend_and_reweight(self.weighted, self.self_selected)


def _latest(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current rows with the ids, ``submitted_at`` and the named columns, or with all if none is named."""
    return prepare.latest_respondents(_tables(spark, folder).respondents, columns or None)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.split_cohorts(_latest(spark, folder, *prepare.COHORT_COLUMNS))


# ------------------------------------------------------------ inputs, cohorts


def latest_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per person, with the number of uploads."""
    return _latest(spark, folder)


def split_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Current sampled and self-selected people with the columns weighting uses."""
    return _split(spark, folder)


def complete_sampled_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-case sampled cohort with one area per household."""
    return prepare.complete_sampled_cohort(_split(spark, folder))


def complete_self_selected_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-case self-selected cohort."""
    return prepare.complete_self_selected_cohort(_split(spark, folder))


# ------------------------------------------------------------------ weights


SAMPLED_WEIGHT_COLUMNS = [
    "studyid",
    "chsa_pre_2023",
    "hh_id",
    "age_group",
    "gender",
    "base_wt",
    "adj1",
    "adj2",
    "final_wt",
    "wt_rake",
    "wt_rake_trim",
]


def weight_sampled_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Design, non-response, raked and trimmed weights of each complete sampled respondent."""
    return Inputs(spark, folder).weighted


def represented_population(spark: SparkSession, folder: str) -> DataFrame:
    """How many people the sample represents by age group and gender (sum of raked weights)."""
    w = Inputs(spark, folder).raked.where(F.col("wt_rake").isNotNull())
    return w.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("wt_rake").alias("represented")
    )


# ---------------------------------------------------------------- sources


def scan_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload under declared lower-case columns, plus the text person id."""
    return _tables(spark, folder).respondents


def scan_sampling_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Area code, census households and sampled households of every frame area."""
    return _tables(spark, folder).frame


def scan_census(spark: SparkSession, folder: str) -> DataFrame:
    """The census cube with dimensions named age_group and gender."""
    return _tables(spark, folder).census


def population_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Age-group and gender margins from the census cube's subtotal rows."""
    return prepare.population_margins(_tables(spark, folder).census)


# ---------------------------------------------------------------- recoding


def _long(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.responses_long(_tables(spark, folder).respondents)


def responses_long(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (person, answer column, answer) rows over every upload."""
    return _long(spark, folder)


def sex_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per person sex-at-birth recode."""
    return recode.sex_categories(_long(spark, folder))


def gender_primary(spark: SparkSession, folder: str) -> DataFrame:
    """Label of each distinct primary gender answer of each person."""
    return recode.gender_primary(_long(spark, folder))


def gender_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per person gender flags over all gender answer columns."""
    return recode.gender_flags(_long(spark, folder))


def gender_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Per person binary gender recode."""
    return recode.gender_binary(_long(spark, folder))


def gender_categories(spark: SparkSession, folder: str) -> DataFrame:
    """All sex and gender recodes of each person in one table."""
    return recode.gender_categories(_long(spark, folder), gender_binary_part=True)


def birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Completed birth dates of current rows."""
    return recode.birth_dates(_latest(spark, folder, "adob"))


def age_at_date(spark: SparkSession, folder: str) -> DataFrame:
    """Age on 2023-12-31 from the completed birth date."""
    return recode.age_at_date(recode.birth_dates(_latest(spark, folder, "adob")))


def age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Census age band of each age."""
    return recode.age_groups(recode.age_at_date(recode.birth_dates(_latest(spark, folder, "adob"))))


def census_gender_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Census gender label of each binary gender recode."""
    return recode.census_gender_labels(recode.gender_binary(_long(spark, folder)))


def household_size_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and floored household size of current rows."""
    return recode.household_size_floor(_latest(spark, folder, "aq2hh_size_calc"))


def attach_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Both cohorts with labels, age, age group, census gender, participant count and floored size."""
    return recode.attach_demographics(_split(spark, folder)).select(
        "studyid",
        "cohort",
        "hh_id",
        "chsa_pre_2023",
        "cdcsd",
        "sex_response_combined_description",
        "binary_response_combined_description",
        "age",
        "participant_cnt",
        "gender",
        "age_group",
        "aq2hh_size_calc",
    )


# ------------------------------------------------------- weights, one by one


def _complete(spark: SparkSession, folder: str):
    r = Inputs(spark, folder)
    return r.tables, r.split, r.sampled


def area_stage_weight(spark: SparkSession, folder: str) -> DataFrame:
    """First-stage weight of each complete sampled person."""
    _, _, c = _complete(spark, folder)
    return weights.area_stage_weight(c).select("studyid", "wt1")


def household_stage_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Second-stage weight: census households over sampled households of the area."""
    t, _, c = _complete(spark, folder)
    return weights.household_stage_weight(c, t.frame).select("studyid", "chsa_pre_2023", "wt2")


def person_stage_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Third-stage weight of each complete sampled person."""
    _, _, c = _complete(spark, folder)
    return weights.person_stage_weight(c).select("studyid", "wt3")


def base_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Product of the three stage weights."""
    t, _, c = _complete(spark, folder)
    return weights.design_weights(c, t.frame).select("studyid", "wt1", "wt2", "wt3", "base_wt")


def household_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-response class (the area's number in the frame) of each responding household."""
    t, _, c = _complete(spark, folder)
    return weights.household_classes(c, t.frame)


def _households_with_base(t, c) -> DataFrame:
    classes = weights.household_classes(c, t.frame)
    base = weights.design_weights(c, t.frame).select("hh_id", "chsa_pre_2023", "base_wt").distinct()
    return classes.join(base, ["hh_id", "chsa_pre_2023"], "left")


def household_nonresponse(spark: SparkSession, folder: str) -> DataFrame:
    """Household non-response adjustment of each responding household."""
    t, _, c = _complete(spark, folder)
    classes = row_bound(t.frame)
    return weights.household_nonresponse(_households_with_base(t, c), classes_bound=classes).select(
        "hh_id", "class", "adj1"
    )


def _final(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).final


def person_nonresponse(spark: SparkSession, folder: str) -> DataFrame:
    """Person non-response adjustment of each complete sampled person."""
    return _final(spark, folder).select("studyid", "hh_id", "adj2")


def final_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-calibration weight of each complete sampled person."""
    return _final(spark, folder).select("studyid", "chsa_pre_2023", "base_wt", "adj1", "adj2", "final_wt")


def calibration_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """People eligible for raking."""
    return prepare.calibration_eligible(_final(spark, folder), "final_wt", weighting.RAKE_VARIABLES).select(
        "studyid", "chsa_pre_2023", "final_wt"
    )


# ------------------------------------------------------ calibration queries


def rake(spark: SparkSession, folder: str) -> DataFrame:
    """Final weights raked to the census age and gender margins."""
    return Inputs(spark, folder).raked.select("studyid", "age_group", "gender", "final_wt", "wt_rake")


def rake_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Rake only the internet-mode respondents to the full census margins."""
    r = Inputs(spark, folder)
    mode = r.split.select("studyid", "survey_mode")
    subset = prepare.calibration_eligible(r.final, "final_wt", weighting.RAKE_VARIABLES).join(mode, "studyid")
    subset = cut_lineage(subset.where(F.col("survey_mode") == 2), "rake_subset")
    raked = calibrate.rake(subset, "final_wt", weighting.census_margins(r.tables.census), out_col="wt_rake")
    return raked.select("studyid", "age_group", "gender", "wt_rake")


def post_stratify(spark: SparkSession, folder: str) -> DataFrame:
    """Final weights scaled so each census age group is matched exactly."""
    r = Inputs(spark, folder)
    w = prepare.calibration_eligible(r.final, "final_wt", weighting.RAKE_VARIABLES)
    age = prepare.margin(prepare.population_margins(r.tables.census), "age_group")
    return calibrate.post_stratify(w, "final_wt", "age_group", age).select("studyid", "age_group", "final_wt", "wt_ps")


def _raked_only(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).raked


def weight_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles 0..100 of the raked weights."""
    return calibrate.percentile_table(spark, calibrate.exact_percentiles(_raked_only(spark, folder), "wt_rake"))


def weight_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles 0..100 of the raked weights from a quantile sketch."""
    return calibrate.approx_percentiles(_raked_only(spark, folder), "wt_rake")


def trim_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Raked weights clamped to their 1st and 99th percentiles, total kept."""
    return Inputs(spark, folder).weighted.select("studyid", "wt_rake", "wt_rake_trim")


def weighted_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed-weight totals of the sampled cohort by age group, gender and area."""
    return weighting.blending_margins(Inputs(spark, folder).weighted)


def self_selected_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Starting weight of each self-selected respondent."""
    r = Inputs(spark, folder)
    margins = weighting.blending_margins(r.weighted)
    ss = calibrate.self_selected_weights(r.self_selected, prepare.margin(margins, "chsa_pre_2023"))
    return ss.select("studyid", "chsa_pre_2023", "final_wt")


def blend_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Both cohorts with the weight each brings to the blend."""
    r = Inputs(spark, folder)
    margins = cut_lineage(weighting.blending_margins(r.weighted), "blend_margins")
    return weighting.blend(r.weighted, r.self_selected, margins).select(
        "studyid", "upld_survey_type", "chsa_pre_2023", "age_group", "gender", "final_wt", "wt_rake_trim", "final_wt2"
    )


def _delivered(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).delivered


def rerake_blended(spark: SparkSession, folder: str) -> DataFrame:
    """Blended weights raked to the sampled cohort's weighted totals."""
    r = Inputs(spark, folder)
    margins = cut_lineage(weighting.blending_margins(r.weighted), "blend_margins")
    blended = cut_lineage(weighting.blend(r.weighted, r.self_selected, margins), "blended")
    raked = calibrate.rake(
        blended,
        "final_wt2",
        [(v, prepare.margin(margins, v)) for v in weighting.BLEND_VARIABLES],
        out_col="wt_rake2",
    )
    return raked.select("studyid", "final_wt2", "wt_rake2")


def trim_blended(spark: SparkSession, folder: str) -> DataFrame:
    """Reraked blended weights trimmed to the delivered weight, with both bounds."""
    d = cut_lineage(_delivered(spark, folder), "delivered")
    lower, upper = calibrate.delivered_bounds(d, "wt_rake2")
    return d.select(
        "studyid",
        "wt_rake2",
        F.lit(lower).cast("double").alias("lower"),
        F.lit(upper).cast("double").alias("upper"),
        "wt_rake2_trim",
    )


DELIVERED_COLUMNS = [
    "studyid",
    "upld_survey_type",
    "chsa_pre_2023",
    "age_group",
    "gender",
    "final_wt2",
    "wt_rake2",
    "wt_rake2_trim",
]


def trim_margin_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the first trim moved the weighted totals from the census margins."""
    r = Inputs(spark, folder)
    return checks.margin_drift(r.weighted, prepare.population_margins(r.tables.census), "wt_rake", "wt_rake_trim")


def weighted_population_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated population by area, age group and gender with every subtotal."""
    d = _delivered(spark, folder).where(F.col("wt_rake2_trim").isNotNull())
    return d.cube("chsa_pre_2023", "age_group", "gender").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("wt_rake2_trim").alias("represented")
    )


def weight_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of the delivered weights."""
    r = Inputs(spark, folder)
    return checks.weight_audit(r.delivered, prepare.population_margins(r.tables.census))


def effective_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    """Kish effective sample size and design effect of the delivered weight, by area and overall."""
    return checks.effective_sample_size(Inputs(spark, folder).delivered, "wt_rake2_trim")


def response_rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Responding against sampled households in every frame area."""
    t, _, c = _complete(spark, folder)
    return checks.response_rate_by_area(c, t.frame)


# ------------------------------------------------------------------ checks


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Person and household ids that break their uniqueness rules in the sampled cohort."""
    t = _tables(spark, folder)
    split = prepare.split_cohorts(prepare.latest_respondents(t.respondents))
    return checks.key_uniqueness(split, t.respondents)


def _sampled_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return recode.attach_demographics(prepare.cohort_of(_split(spark, folder), prepare.SAMPLED))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the numeric imputation columns of the sampled cohort."""
    return checks.column_profile(
        _sampled_demographics(spark, folder), ["cdcsd", "chsa_pre_2023", "aq2hh_size_calc", "age"]
    )


def level_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each age group, gender and household id level in the sampled cohort."""
    return checks.level_frequencies(_sampled_demographics(spark, folder), ["age_group", "gender", "hh_id"])


def quarantine_invalid_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows weighting cannot use, with their first failing reason.

    The quarantined rows are also written to a new Parquet folder of their own
    (one per run, named by date and a run id) under the output folder.
    """
    t = _tables(spark, folder)
    bad = cut_lineage(checks.quarantine_invalid_uploads(prepare.latest_respondents(t.respondents), t.frame))
    run = f"{datetime.date.today().isoformat()}-{uuid.uuid4().hex[:12]}"
    bad.write.mode("errorifexists").parquet(join_path(output_dir(spark), "quarantined_respondents", run))
    return bad.select("studyid", "reason")


# ---------------------------------------------------------- area repair


# ------------------------------------------------------------- imputation

IMPUTED_COLUMNS = ["studyid", "hh_id", "cdcsd", "chsa_pre_2023", "aq2hh_size_calc", "gender", "age", "age_group"]


# -------------------------------------------------------------- streaming

INTAKE_COLUMNS = [
    "studyid", "id", "upld_survey_type", "gen", "chsa_pre_2023", "hh_id", "aq2hh_size_calc", "adob",
    "submitted_at", "versions",
]


def stream_respondent_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Respondent uploads read as a stream and upserted into a current-respondents table."""
    source, files = table_source(spark, join_path(folder, "respondents.parquet"))
    out = run_intake(spark, source, file_glob=files)
    return out.select(*INTAKE_COLUMNS)


# ------------------------------------------------------------ whole runs


def _run_output(spark: SparkSession, folder: str) -> str:
    """Where the runs over ``folder`` save their tables, so that no run resumes from another input's cohorts."""
    return join_path(output_dir(spark), "inputs", hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16])

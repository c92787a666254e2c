"""Analyses for users of the weights, as queries over a folder of the three survey tables.

Each is a function ``(spark, folder) -> DataFrame``, like those in :mod:`surveycal.plans.queries`.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycal.operators import calibrate, prepare, recode
from surveycal.operators.deliveries import compare_deliveries
from surveycal.operators.doubles import same_people
from surveycal.operators.replicates import Replicates
from surveycal.operators.trimming import compare_trims
from surveycal.operators.variance import domain_totals
from surveycal.plans import weighting
from surveycal.plans.queries import DELIVERED_COLUMNS, Inputs
from surveycal.session import join_path, output_dir

ADULT_AGE_GROUPS = ["15 to 64 years", "65 years and over"]
# Areas that the survey leaves out of its weighting of adults.
EXCLUDED_AREAS = [3370, 5160, 5180, 5190, 5246, 5233, 5331, 5332]
FIELD_PERIOD_END = datetime.datetime(2023, 12, 16, tzinfo=datetime.UTC)


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the output folder and return it read back."""
    spark = df.sparkSession
    path = join_path(output_dir(spark), name, f"{datetime.date.today().isoformat()}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replicate_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Population of each area with a standard error from 20 replicates of the weighting.

    The weight of every person in every replicate is saved as ``replicate_weights``.
    """
    r = Inputs(spark, folder)
    replicates = Replicates(r.final, weighting.census_margins(r.tables.census))
    _saved(replicates.weights(), "replicate_weights")
    areas = r.raked.where("wt_rake is not null").groupBy("chsa_pre_2023").agg(
        F.count_distinct("hh_id").alias("households"), F.count("*").alias("respondents"), F.sum("wt_rake").alias("represented")
    )
    return replicates.standard_errors(areas)


def gender_identity_population(spark: SparkSession, folder: str) -> DataFrame:
    """How many people report each gender identity, by age group, with standard errors of the survey design."""
    r = Inputs(spark, folder)
    people = r.delivered.where("wt_rake2_trim is not null")
    flags = recode.gender_flags(prepare.responses_long(r.tables.respondents))
    names = [c for c in recode.GENDER_FLAG_COLUMNS if c != "gdr_count"]
    reported = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in names]))
    people = people.join(flags.select("studyid", reported.alias("identities")), "studyid", "left")
    return domain_totals(people, F.col("identities"), "wt_rake2_trim", by=["age_group"]).withColumnRenamed("domain", "identity")


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Whose delivered weight changed once late uploads were in.

    Both deliveries are saved as tables of their own.
    """
    first = _saved(Inputs(spark, folder, FIELD_PERIOD_END).delivered.select(*DELIVERED_COLUMNS), "first_delivery")
    second = _saved(Inputs(spark, folder).delivered.select(*DELIVERED_COLUMNS), "second_delivery")
    return compare_deliveries(first, second)


def rake_adult_population(spark: SparkSession, folder: str) -> DataFrame:
    """Weights for analyses of adults: people of 15 and over, outside excluded areas, raked to the adult census totals."""
    r = Inputs(spark, folder)
    raked = F.col("age_group").isin(*ADULT_AGE_GROUPS) & ~F.col("chsa_pre_2023").isin(*EXCLUDED_AREAS)
    people = r.final.withColumn("adult_wt", F.when(raked, F.col("final_wt")))
    margins = prepare.margins_within(r.tables.census, ADULT_AGE_GROUPS)
    weighted = calibrate.rake(people, "adult_wt", [(v, prepare.margin(margins, v)) for v in weighting.RAKE_VARIABLES])
    return weighted.select("studyid", "chsa_pre_2023", "age_group", "gender", "final_wt", "wt_rake")


def weight_sampled_cohort_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Raked and trimmed weights of the sampled cohort by survey mode, weighted together as one cohort."""
    r = Inputs(spark, folder)
    people = r.weighted.where("wt_rake is not null").join(r.current.select("studyid", "survey_mode"), "studyid")
    modes = people.groupBy("survey_mode").agg(F.count("*").alias("respondents"), F.sum("wt_rake").alias("raked"), F.sum("wt_rake_trim").alias("trimmed"))
    # At most a few modes, so all of them fit into one row.
    whole = modes.agg(F.sum("respondents").alias("_n"), F.sum("trimmed").alias("_t"))
    shares = modes.crossJoin(F.broadcast(whole))
    return shares.select("survey_mode", "respondents", "raked", "trimmed", (F.col("respondents") / F.col("_n")).alias("respondent_share"), (F.col("trimmed") / F.col("_t")).alias("population_share"))


def household_size_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """How many households of each size every area has; each household counts once, however many members answered."""
    people = Inputs(spark, folder).final
    size = F.mode("size", deterministic=True)
    households = people.groupBy("chsa_pre_2023", "hh_id").agg(size.alias("size"), F.max(F.col("base_wt") * F.col("adj1")).alias("w")).where("w is not null")
    sizes = households.groupBy("chsa_pre_2023", "size").agg(F.count("*").alias("households"), F.sum("w").alias("represented"))
    areas = sizes.groupBy("chsa_pre_2023").agg(F.sum("represented").alias("_area"))
    return sizes.join(areas, "chsa_pre_2023").withColumn("share", F.col("represented") / F.col("_area")).drop("_area")


def compare_trim_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """For trims at 0 to 10 percent: the precision gained against the distance from the census totals."""
    r = Inputs(spark, folder)
    return compare_trims(r.weighted, "wt_rake", weighting.census_margins(r.tables.census), range(11))


def represented_by_current_area(spark: SparkSession, folder: str) -> DataFrame:
    """The represented population on today's area boundaries.

    A person counts in their own current area if their old area is the one delivered.
    All other weight is shared out like the people of the old area over the current ones.
    """
    r = Inputs(spark, folder)
    own = r.current.select("studyid", "chsa", F.col("chsa_pre_2023").alias("own_area"))
    people = r.delivered.where("wt_rake2_trim is not null").join(own, "studyid")
    known = F.coalesce(F.col("chsa").isNotNull() & (F.col("own_area") == F.col("chsa_pre_2023")), F.lit(False))
    sums = people.groupBy("chsa_pre_2023", F.when(known, F.col("chsa")).alias("chsa"), "age_group", "gender").agg(F.count("*").alias("respondents"), F.sum("wt_rake2_trim").alias("w"))

    pairs = r.current.where("chsa is not null and chsa_pre_2023 is not null").groupBy("chsa_pre_2023", F.col("chsa").alias("current")).agg(F.count("*").alias("n"))
    shares = pairs.join(pairs.groupBy("chsa_pre_2023").agg(F.sum("n").alias("all")), "chsa_pre_2023")
    spread = sums.where("chsa is null").join(shares, "chsa_pre_2023", "left")
    spread = spread.select(F.col("current").alias("chsa"), "age_group", "gender", F.lit(0).alias("respondents"), (F.col("w") * F.coalesce(F.col("n") / F.col("all"), F.lit(1.0))).alias("w"))
    whole = sums.where("chsa is not null").select("chsa", "age_group", "gender", "respondents", "w")
    return whole.unionByName(spread).groupBy("chsa", "age_group", "gender").agg(F.sum("respondents").alias("respondents"), F.sum("w").alias("represented"))


def blend_people_once(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered weights with nobody counted twice: who answered both ways keeps only the sampled answer.

    The matched pairs are saved as ``people_in_both_cohorts``.
    """
    r = Inputs(spark, folder)
    address = r.current.select("studyid", "addr_mpostalcode", "adob")
    sampled = r.weighted.where("wt_rake_trim is not null").select("studyid", "gender").join(address, "studyid")
    pairs = _saved(same_people(sampled, r.self_selected.select("studyid", "gender").join(address, "studyid")), "people_in_both_cohorts")
    once = r.self_selected.join(pairs.select(F.col("second_id").alias("studyid")), "studyid", "left_anti")
    return weighting.blend_and_reweight(r.weighted, once).select(*DELIVERED_COLUMNS)

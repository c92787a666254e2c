"""Analyses for users of the weights: small made-up cases, and laws that hold for every input."""

import datetime as dt

import pytest

from surveycal.operators import calibrate, prepare
from surveycal.operators.deliveries import compare_deliveries
from surveycal.operators.doubles import same_people
from surveycal.operators.trimming import compare_trims
from surveycal.plans import analyses
from surveycal.plans.queries import Inputs


def test_people_who_answered_twice(spark):
    # Made-up people; addresses differ in case and white space only.
    schema = "studyid string, gender string, addr_mpostalcode string, adob long"
    sampled = [("a", "Men+", "V1A 1A1", 19900214), ("b", "Men+", "v1a1a1", 199002), ("c", "Women+", " ", 19900214), ("d", "Women+", "X9", 1990), ("e", "Men+", "Z1", 19900230)]
    online = [("p", "Men+", " v1a1A1", 199002), ("q", "Men+", "V1A1A1", 19900215), ("r", "Women+", "V1A1A1", 19900214), ("s", "Women+", " ", 19900214), ("t", "Women+", "X9", 1990), ("u", "Men+", "Z1", 199002), ("v", "Men+", None, None)]
    pairs = same_people(spark.createDataFrame(sampled, schema), spark.createDataFrame(online, schema))
    assert {tuple(r) for r in pairs.collect()} == {("a", "p"), ("b", "p"), ("b", "q")}


def test_changes_between_deliveries(spark):
    schema = "studyid string, chsa_pre_2023 int, wt_rake2_trim double"
    first = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 3.0), ("c", 1, None)], schema)
    second = spark.createDataFrame([("a", 2, 2.5), ("c", 1, 4.0), ("d", 1, None)], schema)
    got = {tuple(r) for r in compare_deliveries(first, second).collect()}
    assert got == {("a", "kept", 1, 2, 2.0, 2.5), ("b", "dropped", 1, None, 3.0, None), ("c", "added", None, 1, None, 4.0)}


def test_late_uploads_are_left_out_of_the_first_delivery(spark, sf0001):
    end = dt.datetime(2023, 12, 16, tzinfo=dt.UTC)
    late = Inputs(spark, sf0001).tables.respondents.where("submitted_at >= '2023-12-16'").count()
    first, every = Inputs(spark, sf0001, end).tables.respondents, Inputs(spark, sf0001).tables.respondents
    assert late > 0 and first.count() == every.count() - late


def test_each_compared_trim_equals_the_trim_alone(spark):
    rows = [(float(i * i % 97 + 1), "ab"[i % 2], "xyz"[i % 3]) for i in range(200)] + [(None, "a", "x")]
    df = spark.createDataFrame(rows, "w double, one string, two string")
    margins = [("one", spark.createDataFrame([("a", 4000.0), ("b", 5000.0)], "level string, freq double")), ("two", spark.createDataFrame([("x", 3000.0), ("y", 3000.0), ("z", 3000.0)], "level string, freq double"))]
    got = {r["cut"]: r for r in compare_trims(df, "w", margins, [0, 1, 10]).collect()}
    for cut in (0, 1, 10):
        alone = calibrate.trim_to_percentiles(df, "w", "t", cut, 100 - cut).where("t is not null").toPandas()
        assert got[cut]["largest_weight"] == pytest.approx(alone["t"].max())
        assert got[cut]["effective_n"] == pytest.approx(alone["t"].sum() ** 2 / (alone["t"] ** 2).sum())
        drift = [abs(alone[alone[v] == level]["t"].sum() - freq) / freq for v, m in margins for level, freq in m.collect()]
        assert got[cut]["largest_drift"] == pytest.approx(max(drift), abs=1e-4)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


def test_adults_are_raked_to_the_adult_totals_and_others_have_no_weight(spark, sf001, inputs):
    got = analyses.rake_adult_population(spark, sf001).toPandas()
    adults = got["age_group"].isin(analyses.ADULT_AGE_GROUPS) & ~got["chsa_pre_2023"].isin(analyses.EXCLUDED_AREAS) & got["final_wt"].notna()
    assert (got["wt_rake"].notna() == adults).all()
    margins = prepare.margins_within(inputs.tables.census, analyses.ADULT_AGE_GROUPS)
    for r in prepare.margin(margins, "gender").collect():
        assert got[got["gender"] == r["level"]]["wt_rake"].sum() == pytest.approx(r["freq"])


def test_household_sizes_add_up_to_the_households_of_each_area(spark, sf001, inputs):
    got = analyses.household_size_estimates(spark, sf001).groupBy("chsa_pre_2023").sum("represented", "share").collect()
    census = {r["chsa"]: r["census_hh"] for r in inputs.tables.frame.collect()}
    assert got
    for area, represented, share in got:
        assert (represented, share) == (pytest.approx(census[area]), pytest.approx(1))


def test_current_areas_and_survey_modes_keep_the_population(spark, sf001, inputs):
    population = prepare.margin(prepare.population_margins(inputs.tables.census), "age_group").toPandas()["freq"].sum()
    assert analyses.represented_by_current_area(spark, sf001).toPandas()["represented"].sum() == pytest.approx(population)
    modes = analyses.weight_sampled_cohort_by_mode(spark, sf001).toPandas()
    assert modes["trimmed"].sum() == pytest.approx(population) and modes["respondent_share"].sum() == pytest.approx(1)
    once = analyses.blend_people_once(spark, sf001).toPandas()
    assert once["wt_rake2_trim"].sum() == pytest.approx(population) and once["studyid"].is_unique

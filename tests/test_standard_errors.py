"""Replicate weights and design standard errors against versions written out in plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from surveycal.operators.calibrate import CalibrationError
from surveycal.operators.replicates import Replicates, household_groups
from surveycal.operators.variance import domain_totals

GROUPS = 4
AGES, GENDERS = {"young": 300.0, "old": 200.0}, {"Men+": 240.0, "Women+": 260.0}
CENSUS_HOUSEHOLDS = {10: 90, 20: 60, 30: 50, 40: 7}


def cohort():
    """Made-up people: households of one to three in four areas, one of them with a single household."""
    people = []
    for number in range(41):
        area = 40 if number == 40 else (10, 10, 20, 30)[number % 4]
        for member in range(1 + number % 3):
            people.append((f"p{number}-{member}", f"h{number:02}", area, list(AGES)[(number + member) % 2], list(GENDERS)[(number // 2 + member) % 2], 1 + number % 3))
    return people


def final_weights(people):
    households = defaultdict(set)
    for _, household, area, *_ in people:
        households[area].add(household)
    members = defaultdict(int)
    for person in people:
        members[person[1]] += 1
    return {p[0]: CENSUS_HOUSEHOLDS[p[2]] / len(households[p[2]]) * p[5] / members[p[1]] for p in people}


def raked(people):
    weights = final_weights(people)
    for _ in range(100):
        before = dict(weights)
        for place, margin in ((3, AGES), (4, GENDERS)):
            sums = defaultdict(float)
            for p in people:
                sums[p[place]] += weights[p[0]]
            weights = {p[0]: weights[p[0]] * margin[p[place]] / sums[p[place]] for p in people}
        cells = defaultdict(float)
        for p in people:
            cells[p[3:5]] += weights[p[0]] - before[p[0]]
        if max(map(abs, cells.values())) < 1:
            return weights
    raise AssertionError("no convergence")


@pytest.fixture(scope="module")
def replicates(spark):
    people = cohort()
    weights = final_weights(people)
    rows = spark.createDataFrame([(*p[:5], weights[p[0]]) for p in people] + [("outside", "h99", 50, "old", "Men+", None)], "studyid string, hh_id string, chsa_pre_2023 int, age_group string, gender string, final_wt double")
    margins = [(v, spark.createDataFrame(list(m.items()), "level string, freq double")) for v, m in (("age_group", AGES), ("gender", GENDERS))]
    return rows, margins, Replicates(rows, margins, GROUPS)


def test_replicates_equal_separate_weighting_runs(replicates):
    rows, _, made = replicates
    people = cohort()
    order = sorted({(p[2], p[1]) for p in people})
    group = {household: i % GROUPS for i, (_, household) in enumerate(order)}
    assert {r["hh_id"]: r["group"] for r in household_groups(rows, GROUPS).collect() if r["hh_id"] != "h99"} == group
    expected = {(person, g): w for g in range(GROUPS) for person, w in raked([p for p in people if group[p[1]] != g]).items()}
    got = {(r["studyid"], r["replicate"]): r["weight"] for r in made.weights().collect()}
    assert got == pytest.approx(expected, rel=1e-9)

    full = raked(people)
    totals = {area: sum(w for p in people if p[2] == area for w in [full[p[0]]]) for area in CENSUS_HOUSEHOLDS}
    estimates = rows.sparkSession.createDataFrame(list(totals.items()), "chsa_pre_2023 int, represented double")
    errors = {r["chsa_pre_2023"]: r["std_error"] for r in made.standard_errors(estimates).collect()}
    area_of = {p[0]: p[2] for p in people}
    for area, total in totals.items():
        of_groups = [sum(w for (person, of), w in expected.items() if of == g and area_of[person] == area) for g in range(GROUPS)]
        assert errors[area] == pytest.approx(math.sqrt((GROUPS - 1) / GROUPS * sum((t - total) ** 2 for t in of_groups)))


def test_a_replicate_without_a_census_level_fails_and_names_it(spark, replicates):
    rows, margins, _ = replicates
    # Only one household has old people, so the replicate without it has none.
    few = rows.where("age_group = 'young' or hh_id = 'h00' or final_wt is null")
    few = few.withColumn("age_group", F.when(F.col("hh_id") == "h00", "old").otherwise(F.col("age_group")))
    with pytest.raises(CalibrationError, match="age_group='old' only in margin"):
        Replicates(few, margins, GROUPS)


def test_design_errors_of_a_case_worked_out_by_hand(spark):
    # Area 1: households A (2 + 3) and B (4); area 2: one household of a person without a household id; area 3: C alone.
    rows = [("a1", "A", 1, 2.0, ["x"]), ("a2", "A", 1, 3.0, ["x", "y"]), ("b1", "B", 1, 4.0, []), ("c1", None, 2, 6.0, ["x"]), ("d1", "C", 3, 1.0, None)]
    people = spark.createDataFrame(rows, "studyid string, hh_id string, chsa_pre_2023 int, w double, kinds array<string>")
    got = {r["domain"]: (r["respondents"], r["represented"], r["std_error"]) for r in domain_totals(people, F.col("kinds"), "w").collect()}
    # x: area 1 has sums 5 and 0 around 2.5; the mean of all four households is 11 / 4.
    x = 2 * (2.5**2 + 2.5**2) + (6 - 2.75) ** 2 + (0 - 2.75) ** 2
    y = 2 * (1.5**2 + 1.5**2) + 2 * (0 - 0.75) ** 2
    assert got == {"x": (3, 11.0, pytest.approx(math.sqrt(x))), "y": (1, 3.0, pytest.approx(math.sqrt(y)))}

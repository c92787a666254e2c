"""Hand-checked cases for recodes, dates, weights, raking and trimming (rows built here)."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from surveycal.operators import calibrate, prepare, recode, weights
from surveycal.operators.calibrate import CalibrationError
from surveycal.plans import queries


def test_birth_dates_and_ages(spark):
    rows = [
        ("a", 19900704, dt.date(1990, 7, 4), 33, "15 to 64 years"),
        ("b", 199007, dt.date(1990, 7, 15), 33, "15 to 64 years"),
        ("c", 1990, dt.date(1990, 6, 30), 33, "15 to 64 years"),
        ("d", 20081231, dt.date(2008, 12, 31), 14, "0 to 14 years"),
        ("e", 20081230, dt.date(2008, 12, 30), 15, "15 to 64 years"),
        ("f", 19581231, dt.date(1958, 12, 31), 64, "15 to 64 years"),
        ("g", 19581230, dt.date(1958, 12, 30), 65, "65 years and over"),
        ("h", 99, dt.date(1800, 1, 1), 223, "65 years and over"),
        ("i", 20240115, dt.date(2024, 1, 15), -1, None),
        ("j", 19900230, None, None, None),
        ("k", 199013, None, None, None),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows] + [("z", None)], "studyid string, adob long")
    ages = recode.age_groups(recode.age_at_date(recode.birth_dates(df)))
    got = {r["studyid"]: (r["age"], r["age_group"]) for r in ages.collect()}
    assert "z" not in got
    for sid, _, _, age, band in rows:
        assert got[sid] == (age, band), sid
    dates = {r["studyid"]: r["dob"] for r in recode.birth_dates(df).collect()}
    for sid, _, dob, _, _ in rows:
        assert dates[sid] == dob


def _long(spark, rows):
    return spark.createDataFrame(rows, "studyid string, original_column string, response int")


def test_sex_and_gender_codes(spark):
    long = _long(
        spark,
        [
            ("p1", "q40agen", 1), ("p1", "q40agen", 3),
            ("p2", "q40agen", 1), ("p2", "q40agen", 99),
            ("p3", "q40agen", 7),
            ("p4", "q41gen_c01", 1), ("p4", "q41gen_c02", 3),
            ("p5", "q41gen_c01", 105),
            ("p6", "gen", 1), ("p6", "gen", 2),
            ("p7", "gen", 2),
        ],
    )
    sex = {r["studyid"]: r for r in recode.sex_categories(long).collect()}
    assert (sex["p1"]["sex_response_combined"], sex["p1"]["sex_count"]) == (4, 2)
    assert (sex["p2"]["sex_response_combined"], sex["p2"]["sex_count"], sex["p2"]["sex_pref_no"]) == (1, 1, True)
    assert (sex["p3"]["sex_response_combined"], sex["p3"]["sex_response_combined_description"]) == (100, "MISSED A CASE")
    flags = {r["studyid"]: r for r in recode.gender_flags(long).collect()}
    assert flags["p4"]["gdr_count"] == 2
    assert flags["p5"]["gdr_other"] is True and flags["p5"]["gdr_count"] == 0
    prim = {r["studyid"]: r for r in recode.gender_primary(long).collect()}
    assert (prim["p5"]["gdr_response_combined"], prim["p5"]["gdr_response_combined_description"]) == (105, "MISSED A CASE")
    binary = {r["studyid"]: r for r in recode.gender_binary(long).collect()}
    assert binary["p6"]["binary_response_combined"] == 3
    all_parts = {r["studyid"]: r for r in recode.gender_categories(long).collect()}
    # Only the binary answer: the sex and gender parts are null, not false.
    assert all_parts["p7"]["sex_female"] is None and all_parts["p7"]["gdr_man"] is None
    assert all_parts["p7"]["binary_response_combined_description"] == "Woman/Girl"


def test_design_and_nonresponse_weights(spark):
    frame = spark.createDataFrame([(7000, 100, 20), (7010, 40, 50)], "chsa int, census_hh long, sampled_hh long")
    people = spark.createDataFrame(
        [
            ("a1", "A", 7000, 3), ("a2", "A", 7000, 3),
            ("b1", "B", 7000, 1),
            ("c1", "C", 7010, 0), ("c2", "C", 7010, 0),
            ("d1", "D", 9990, 2),
        ],
        "studyid string, hh_id string, chsa_pre_2023 int, size int",
    )
    got = {r["studyid"]: r for r in weights.nonresponse_weights(people, frame).collect()}
    expect = {"a1": (5, 10, 1.5, 75), "b1": (5, 10, 1, 50), "c1": (0.8, 50, 0.5, 20)}
    for sid, (base, adj1, adj2, final) in expect.items():
        r = got[sid]
        assert r["base_wt"] == pytest.approx(base) and r["adj1"] == pytest.approx(adj1)
        assert r["adj2"] == pytest.approx(adj2) and r["final_wt"] == pytest.approx(final)
    assert got["d1"]["base_wt"] is None and got["d1"]["final_wt"] is None


def test_raking_stops_at_epsilon(spark):
    people = spark.createDataFrame(
        [("ym", "young", "men", 10.0), ("yw", "young", "women", 20.0), ("om", "old", "men", 30.0), ("ow", "old", "women", 40.0)],
        "studyid string, age_group string, gender string, w double",
    )
    age = spark.createDataFrame([("young", 60), ("old", 40)], "level string, freq long")
    gender = spark.createDataFrame([("men", 50), ("women", 50)], "level string, freq long")
    out = {r["studyid"]: r["wt_rake"] for r in calibrate.rake(people, "w", [("age_group", age), ("gender", gender)]).collect()}
    assert out["ym"] == pytest.approx(27.570093, abs=1e-6)
    assert out["yw"] == pytest.approx(32.417582, abs=1e-6)
    assert out["om"] == pytest.approx(22.429907, abs=1e-6)
    assert out["ow"] == pytest.approx(17.582418, abs=1e-6)


def test_raking_rejects_unmatched_level(spark):
    people = spark.createDataFrame([("a", "young", 1.0), ("b", "middle", 1.0)], "studyid string, age_group string, w double")
    age = spark.createDataFrame([("young", 60)], "level string, freq long")
    with pytest.raises(CalibrationError, match="middle"):
        calibrate.rake(people, "w", [("age_group", age)])


def _weights(spark, values):
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "studyid string, w double")


def test_trim_shares_excess_and_keeps_total(spark):
    df = _weights(spark, [1.0, 2.0, 3.0, 4.0, 100.5, None])
    p = calibrate.exact_percentiles(df, "w", (1, 99, 100))
    assert p[1] == pytest.approx(1.04) and p[99] == pytest.approx(96.64)
    out = [r["t"] for r in calibrate.trim(df, "w", p[1], p[99], "t").orderBy(F.col("studyid").cast("int")).collect()]
    assert out[:5] == pytest.approx([1.04, 3.273333, 4.273333, 5.273333, 96.64], abs=1e-6)
    assert out[5] is None
    lower, upper = calibrate.delivered_bounds(df, "w")
    assert (lower, upper) == (1.04, 100.0)


def test_trim_can_overshoot_and_fails_without_interior(spark):
    out = [r["t"] for r in calibrate.trim(_weights(spark, [1.0, 5.0, 9.0, 20.0]), "w", 2.0, 10.0, "t").orderBy(F.col("studyid").cast("int")).collect()]
    assert out == pytest.approx([2.0, 9.5, 13.5, 10.0])
    with pytest.raises(CalibrationError):
        calibrate.trim(_weights(spark, [1.0, 20.0]), "w", 2.0, 10.0, "t")
    with pytest.raises(CalibrationError):
        calibrate.trim(_weights(spark, [1.0, 20.0]), "w", 10.0, 2.0, "t")


def test_exact_percentiles_match_linear_interpolation(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = list(np.round(rng.lognormal(1.0, 0.8, 3000), 2)) + [5.0] * 200
    df = _weights(spark, [float(v) for v in values])
    got = calibrate.exact_percentiles(df, "w", tuple(range(101)), buckets=16)
    expect = np.percentile(np.array(values), list(range(101)), method="linear")
    assert [got[p] for p in range(101)] == pytest.approx(list(expect), rel=1e-12)


def test_approx_percentiles_rank_bound(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    values = sorted(float(v) for v in rng.exponential(3.0, 5000))
    df = _weights(spark, values)
    approx = {r["percent"]: r["value"] for r in calibrate.approx_percentiles(df, "w").collect()}
    n = len(values)
    arr = np.array(values)
    for p, v in approx.items():
        below = int((arr < v).sum())
        at_or_below = int((arr <= v).sum())
        assert below <= (p / 100 + 0.01) * n and at_or_below >= (p / 100 - 0.01) * n


def test_population_margins_pick_subtotals(spark):
    census = spark.createDataFrame(
        [
            ("Total - Age", "Total - Gender", 80), ("Total - Age", "Men+", 39), ("Total - Age", "Women+", 41),
            ("0 to 14 years", "Total - Gender", 11), ("0 to 14 years", "Men+", 6),
        ],
        "age_group string, gender string, freq long",
    )
    got = sorted(tuple(r) for r in prepare.population_margins(census).collect())
    assert got == [("age_group", "0 to 14 years", 11), ("gender", "Men+", 39), ("gender", "Women+", 41)]


def test_effective_sample_size_by_area_and_total(spark):
    from surveycal.operators import checks

    rows = [("a", 1, 1.0), ("b", 1, 1.0), ("c", 1, 2.0), ("d", 2, 3.0), ("e", 2, None), ("f", None, 4.0)]
    df = spark.createDataFrame(rows, "studyid string, chsa_pre_2023 int, w double")
    got = {
        (r["chsa_pre_2023"], r["is_total"]): r for r in checks.effective_sample_size(df, "w").collect()
    }
    assert set(got) == {(1, False), (2, False), (None, False), (None, True)}
    one = got[(1, False)]
    assert one["respondents"] == 3 and one["total_weight"] == 4.0
    assert one["effective_n"] == pytest.approx(16 / 6)
    assert one["design_effect"] == pytest.approx(3 / (16 / 6))
    assert got[(2, False)]["respondents"] == 1 and got[(2, False)]["design_effect"] == pytest.approx(1.0)
    total = got[(None, True)]
    assert total["respondents"] == 5 and total["total_weight"] == 11.0
    assert total["effective_n"] == pytest.approx(121 / 31)


def test_current_rows_carry_only_the_named_columns(spark):
    from surveycal.operators.prepare import latest_respondents

    rows = [(1, "1", "2023-01-01", 5, "a"), (1, "1", "2023-01-02", 7, "b"), (2, "2", "2023-01-01", None, "c")]
    raw = spark.createDataFrame(rows, "id long, studyid string, submitted_at string, gen int, city string")
    got = latest_respondents(raw, ["gen"])
    assert got.columns == ["studyid", "id", "gen", "submitted_at", "n_uploads"]
    assert sorted(map(tuple, got.collect())) == [("1", 1, 7, "2023-01-02", 2), ("2", 2, None, "2023-01-01", 1)]


def test_memory_for_current_rows_follows_the_partition_size(spark, monkeypatch):
    monkeypatch.setattr(prepare, "UPLOADS_PER_PARTITION", 100)
    raw = spark.range(2000).selectExpr("id % 1000 id", "timestamp_seconds(id) submitted_at", "id answer")
    latest = prepare.latest_respondents(raw)
    sizes = latest.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 15 and max(r["count"] for r in sizes) < 150
    assert latest.where("answer = id + 1000 and n_uploads = 2").count() == 1000


def test_melted_answers_are_grouped_by_person_without_another_shuffle(spark):
    raw = spark.createDataFrame([("a", 1, None), ("a", 1, 3), ("b", None, 2)], "studyid string, q41gen_c01 int, q41gen_c02 int")
    flags = recode.gender_flags(prepare.responses_long(raw, columns="q41gen"))
    assert flags._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r["studyid"]: r["gdr_count"] for r in flags.collect()} == {"a": 2, "b": 1}


def test_birth_dates_are_read_once_to_choose_complete_answers(spark):
    split = spark.createDataFrame(
        [("a", "sampled", 1, 10, "h", 1, 1990), ("b", "sampled", 1, 10, "h", 1, 19900230), ("c", "sampled", 1, 10, "h", 1, 20250101)],
        "studyid string, cohort string, gen int, chsa_pre_2023 int, hh_id string, aq2hh_size_calc int, adob long",
    )
    for cohort in (prepare.complete_sampled_cohort, prepare.complete_self_selected_cohort):
        kept = cohort(split.withColumn("cohort", F.lit("sampled" if cohort is prepare.complete_sampled_cohort else "self_selected")))
        filters = [x for x in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x and "date" in x]
        assert filters and all(x.count("datediff") == 1 for x in filters)
        assert [r["studyid"] for r in kept.collect()] == ["a"]


def test_people_are_read_once_for_their_households_weights(spark):
    people = spark.range(40).selectExpr(
        "cast(id as string) studyid", "cast(id div 2 as string) hh_id", "cast(1 + id % 4 div 2 as int) chsa_pre_2023", "2 size"
    )
    frame = spark.createDataFrame([(1, 100, 20), (2, 300, 10)], "chsa int, census_hh int, sampled_hh int")
    weighted = weights.nonresponse_weights(people, frame)
    assert weighted._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    totals = {r["chsa_pre_2023"]: r["w"] for r in weighted.groupBy("chsa_pre_2023").agg(F.sum(F.col("adj1") * F.col("adj2")).alias("w")).collect()}
    # Every household stands for its share of those sampled, and for both of its members.
    assert totals == pytest.approx({1: 2 * 20, 2: 2 * 10})


def test_raked_and_trimmed_weights_are_not_written_for_everyone(spark, monkeypatch):
    written = []
    monkeypatch.setattr(queries, "cut_lineage", lambda df, name="table": written.append(name) or df)
    inputs = object.__new__(queries.Inputs)
    inputs.final = spark.range(400).selectExpr(
        "cast(id as string) studyid", "1 chsa_pre_2023", "cast(id as string) hh_id", "if(id % 2 = 0, 'young', 'old') age_group",
        "if(id % 3 = 0, 'Men+', 'Women+') gender", "1D base_wt", "1D adj1", "1D adj2", "1D + id % 100 final_wt",
    )
    census = [("young", "Total", 3000), ("old", "Total", 2000), ("Total", "Men+", 2400), ("Total", "Women+", 2600)]
    inputs.tables = SimpleNamespace(census=spark.createDataFrame(census, "age_group string, gender string, freq long"))
    row = inputs.weighted.agg(F.count("*"), F.sum("wt_rake"), F.sum("wt_rake_trim"), F.max("wt_rake") > F.max("wt_rake_trim")).first()
    assert tuple(row) == (400, pytest.approx(5000, abs=2), pytest.approx(5000, abs=2), True)
    assert written == []

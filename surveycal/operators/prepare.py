"""Current rows, cohorts, long answers, census margins and eligibility for raking."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.functions.codes import age_group, gender_from_gen, size_floor
from surveycal.functions.dates import DEFAULT_AS_OF, age_years, complete_birth_date

SAMPLED = "sampled"
SELF_SELECTED = "self_selected"

# Columns of a cohort row that weighting uses.
COHORT_COLUMNS = [
    "studyid",
    "upld_survey_type",
    "survey_mode",
    "q40agen",
    "gen",
    "chsa",
    "chsa_pre_2023",
    "hh_id",
    "aq2hh_size_calc",
    "cdcsd",
    "adob",
]

# Answer columns melted by responses_long.
ANSWER_COLUMNS = ["q40agen", "q41gen_c01", "q41gen_c02", "q41gen_c03", "gen"]

# Uploads that one task sorts by person: about 100 MB in memory.
UPLOADS_PER_PARTITION = 500_000
# Answers of which one task keeps the distinct ones.
ANSWERS_PER_PARTITION = 1_000_000


def _by_person(raw: DataFrame, id_col: str, per_partition: int) -> DataFrame:
    """Bring each person's uploads together, with about ``per_partition`` rows in a partition."""
    return raw.repartition(1 + raw.count() // per_partition, id_col)


def latest_respondents(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current row per person: the upload with the greatest ``submitted_at``.

    Exact duplicate uploads collapse (rows equal in ``id`` and ``submitted_at``
    are identical).  ``n_uploads`` counts the id's raw rows.  Taking the maximum
    of a struct led by ``submitted_at`` makes the result independent of row order.

    Whole rows are sent to find the latest, so name the ``columns`` needed
    besides the ids and ``submitted_at``; all are kept by default.  Rows are
    sorted once, after one shuffle on ``id``.  The number of partitions follows
    the number of uploads, so a task's memory doesn't grow with the table.
    """
    payload = [c for c in raw.columns if c not in ("studyid", "id", "submitted_at")]
    if columns is not None:
        payload = [c for c in payload if c in columns]
    placed = _by_person(raw.select("id", "submitted_at", *payload), "id", UPLOADS_PER_PARTITION)
    latest = placed.groupBy("id").agg(
        F.max(F.struct("submitted_at", *payload)).alias("_row"),
        F.count(F.lit(1)).alias("n_uploads"),
    )
    return latest.select(
        F.col("id").cast("string").alias("studyid"),
        "id",
        *[F.col(f"_row.{c}").alias(c) for c in payload],
        F.col("_row.submitted_at").alias("submitted_at"),
        "n_uploads",
    )


def split_cohorts(latest: DataFrame) -> DataFrame:
    """Sampled (type 2) and self-selected (type 1) people with the columns weighting uses."""
    cohort = F.when(F.col("upld_survey_type") == 2, F.lit(SAMPLED)).when(
        F.col("upld_survey_type") == 1, F.lit(SELF_SELECTED)
    )
    return (
        latest.where(F.col("upld_survey_type").isin(1, 2))
        .select("studyid", cohort.alias("cohort"), *COHORT_COLUMNS[1:])
    )


def cohort_of(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("cohort") == name)


def responses_long(raw: DataFrame, id_col: str = "studyid", columns: Sequence[str] | str = ANSWER_COLUMNS) -> DataFrame:
    """Distinct ``(id, original_column, response)`` per non-null answer.

    ``columns`` is a list of names or a name prefix (every column starting with it).
    Uploads are brought together by person before they are melted, so a step that
    groups the answers by person needs no further shuffle.
    """
    if isinstance(columns, str):
        cols = [c for c in raw.columns if c.startswith(columns.lower())]
    else:
        cols = [c.lower() for c in columns]
    missing = [c for c in cols if c not in raw.columns]
    if missing:
        raise ValueError(f"responses_long: missing columns {missing}")
    placed = _by_person(raw.select(id_col, *cols), id_col, max(1, ANSWERS_PER_PARTITION // max(1, len(cols))))
    answers = [F.struct(F.lit(c).alias("original_column"), F.col(c).cast("int").alias("response")) for c in cols]
    melted = placed.select(id_col, F.inline(F.array(*answers)))
    return melted.where(F.col("response").isNotNull()).distinct()


def population_margins(census: DataFrame) -> DataFrame:
    """Margins from the cube's subtotal rows: ``(variable, level, freq)``.

    A row is in the age margin when its gender says "Total" and its age does not,
    and the reverse for gender.  Nothing is summed; the grand total is in neither.
    """
    age = census.where(F.col("gender").contains("Total") & ~F.col("age_group").contains("Total")).select(
        F.lit("age_group").alias("variable"), F.col("age_group").alias("level"), "freq"
    )
    gender = census.where(F.col("age_group").contains("Total") & ~F.col("gender").contains("Total")).select(
        F.lit("gender").alias("variable"), F.col("gender").alias("level"), "freq"
    )
    return age.unionByName(gender)


def margins_within(census: DataFrame, age_groups: Sequence[str]) -> DataFrame:
    """Margins of the people in some age groups only: ``(variable, level, freq)``.

    The age margin comes from the cube's subtotals; the gender margin adds up its cells.
    """
    chosen = census.where(F.col("age_group").isin(*age_groups))
    gender = chosen.where(~F.col("gender").contains("Total")).groupBy(F.col("gender").alias("level")).agg(F.sum("freq").alias("freq"))
    age = population_margins(chosen).where("variable = 'age_group'")
    return age.unionByName(gender.select(F.lit("gender").alias("variable"), "level", "freq"))


def margin(margins: DataFrame, variable: str) -> DataFrame:
    """One margin as ``(level, freq)``."""
    return margins.where(F.col("variable") == variable).select("level", "freq")


def calibration_eligible(
    df: DataFrame,
    weight: str,
    variables: Sequence[str],
    area_col: str = "chsa_pre_2023",
    drop_areas: Iterable[int] = (),
) -> DataFrame:
    """Rows that can be raked: non-null weight and raking variables, area not excluded.

    A null area is kept unless the area is itself a raking variable.
    """
    cond = F.col(weight).isNotNull()
    for v in variables:
        cond = cond & F.col(v).isNotNull()
    drop = list(drop_areas)
    if drop:
        cond = cond & (F.col(area_col).isNull() | ~F.col(area_col).isin(drop))
    return df.where(cond)


def with_age(df: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add ``age`` and ``age_group`` from ``adob``."""
    return df.withColumn("age", age_years(complete_birth_date(F.col("adob")), as_of)).withColumn(
        "age_group", age_group(F.col("age"))
    )


def complete_sampled_cohort(split: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Complete-case sampled cohort with one area per household.

    A fast, deterministic alternative to imputation plus household repair:
    respondents with a household, area, binary gender, age group and household
    size are kept (listwise deletion) and every household takes the area most of
    its kept members carry, the lowest code on ties.  The household vote is one
    aggregation on ``hh_id`` joined back (no per-household window, so a very
    large household does not pin one task).
    """
    kept = (
        cohort_of(split, SAMPLED)
        .transform(lambda d: with_age(d, as_of))
        .select(
            "studyid",
            "hh_id",
            "chsa_pre_2023",
            size_floor(F.col("aq2hh_size_calc")).alias("size"),
            "age",
            "age_group",
            gender_from_gen(F.col("gen")).alias("gender"),
        )
        .where(
            F.col("hh_id").isNotNull()
            & F.col("chsa_pre_2023").isNotNull()
            & F.col("gender").isNotNull()
            & (F.col("age") >= 0)  # every such age has a group, and this needs the age only once
            & F.col("size").isNotNull()
        )
    )
    household_area = kept.groupBy("hh_id").agg(F.mode("chsa_pre_2023", True).alias("_area"))
    return kept.join(household_area, "hh_id").select(
        "studyid",
        "hh_id",
        F.col("_area").alias("chsa_pre_2023"),
        "size",
        "age",
        "age_group",
        "gender",
    )


def complete_self_selected_cohort(split: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Complete-case self-selected cohort: area, binary gender and age group known.

    Households are not repaired; areas outside the frame stay (they get no weight later).
    """
    return (
        cohort_of(split, SELF_SELECTED)
        .transform(lambda d: with_age(d, as_of))
        .select(
            "studyid",
            "hh_id",
            "chsa_pre_2023",
            "age",
            "age_group",
            gender_from_gen(F.col("gen")).alias("gender"),
        )
        .where(
            F.col("chsa_pre_2023").isNotNull() & F.col("gender").isNotNull() & (F.col("age") >= 0)
        )
    )

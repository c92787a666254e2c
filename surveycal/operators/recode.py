"""Sex and gender recodes, birth dates, ages and cohort demographics.

Per-person recodes aggregate the long answers (``responses_long``) with one
``groupBy(studyid)``.  Flags are ``bool_or`` over conditional expressions that
are null outside the part's own columns, so a person who never answered a
question gets null flags for it, not false.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveycal.functions import codes
from surveycal.functions.codes import (
    BINARY_MULTIPLE,
    FALLBACK_CODE,
    FALLBACK_LABEL,
    GENDER_COUNTED,
    GENDER_FLAG_CODES,
    GENDER_LABELS,
    SEX_MULTIPLE,
)
from surveycal.functions.dates import (
    DEFAULT_AS_OF,
    DEFAULT_UNKNOWN_LENGTH_DATE,
    age_full,
    complete_birth_date,
)

SEX_COLUMN = "q40agen"
GENDER_PREFIX = "q41gen"
PRIMARY_GENDER_COLUMN = "q41gen_c01"
BINARY_COLUMN = "gen"


def _flag(part: Column, response_test: Column) -> Column:
    """True/false over the part's rows, null when the person has none of them."""
    return F.bool_or(F.when(part, response_test))


def _count_true(*flags: Column) -> Column:
    total = None
    for f in flags:
        term = f.cast("int")
        total = term if total is None else total + term
    return total


def _sex_parts():
    part = F.col("original_column") == SEX_COLUMN
    r = F.col("response")
    return [
        _flag(part, r == 1).alias("sex_female"),
        _flag(part, r == 2).alias("sex_intersex_indeterminate"),
        _flag(part, r == 3).alias("sex_male"),
        _flag(part, r == 99).alias("sex_pref_no"),
    ]


def _sex_codes(df: DataFrame) -> DataFrame:
    count = _count_true(F.col("sex_female"), F.col("sex_intersex_indeterminate"), F.col("sex_male"))
    df = df.withColumn("sex_count", count)
    rules = [
        (F.col("sex_count") > 1, SEX_MULTIPLE),
        (F.col("sex_female"), (1, codes.SEX_LABELS[1])),
        (F.col("sex_intersex_indeterminate"), (2, codes.SEX_LABELS[2])),
        (F.col("sex_male"), (3, codes.SEX_LABELS[3])),
        (F.col("sex_pref_no"), (99, codes.SEX_LABELS[99])),
    ]
    return _apply_rules(df, F.col("sex_count").isNotNull(), rules, "sex_response_combined")


def _gender_parts():
    part = F.col("original_column").startswith(GENDER_PREFIX)
    r = F.col("response")
    out = []
    for name, values in GENDER_FLAG_CODES:
        values = list(values)
        test = r.between(values[0], values[-1]) if len(values) > 1 else (r == values[0])
        out.append(_flag(part, test).alias(name))
    return out


def _gender_count(df: DataFrame) -> DataFrame:
    return df.withColumn("gdr_count", _count_true(*[F.col(c) for c in GENDER_COUNTED]))


def _binary_parts():
    part = F.col("original_column") == BINARY_COLUMN
    r = F.col("response")
    return [_flag(part, r == 1).alias("binary_man"), _flag(part, r == 2).alias("binary_woman")]


def _binary_codes(df: DataFrame) -> DataFrame:
    df = df.withColumn("gdr_binary_count", _count_true(F.col("binary_man"), F.col("binary_woman")))
    rules = [
        (F.col("gdr_binary_count") == 2, BINARY_MULTIPLE),
        (F.col("binary_man"), (1, codes.BINARY_LABELS[1])),
        (F.col("binary_woman"), (2, codes.BINARY_LABELS[2])),
    ]
    return _apply_rules(df, F.col("gdr_binary_count").isNotNull(), rules, "binary_response_combined")


def _apply_rules(df: DataFrame, present: Column, rules, name: str) -> DataFrame:
    """First matching rule wins; the fallback is code 100 with the fallback label."""
    code = None
    label = None
    for cond, (c, text) in rules:
        code = F.when(cond, F.lit(c)) if code is None else code.when(cond, F.lit(c))
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    code = F.when(present, code.otherwise(F.lit(FALLBACK_CODE)))
    label = F.when(present, label.otherwise(F.lit(FALLBACK_LABEL)))
    return df.withColumn(name, code.cast("int")).withColumn(f"{name}_description", label)


SEX_COLUMNS = [
    "sex_female",
    "sex_intersex_indeterminate",
    "sex_male",
    "sex_pref_no",
    "sex_count",
    "sex_response_combined",
    "sex_response_combined_description",
]
GENDER_FLAG_COLUMNS = [name for name, _ in GENDER_FLAG_CODES] + ["gdr_count"]
BINARY_COLUMNS = [
    "binary_man",
    "binary_woman",
    "gdr_binary_count",
    "binary_response_combined",
    "binary_response_combined_description",
]


def sex_categories(long: DataFrame) -> DataFrame:
    """Per person sex-at-birth flags, count, combined code and label (``q40agen`` answers)."""
    rows = long.where(F.col("original_column") == SEX_COLUMN)
    return _sex_codes(rows.groupBy("studyid").agg(*_sex_parts())).select("studyid", *SEX_COLUMNS)


def gender_primary(long: DataFrame) -> DataFrame:
    """Label of each distinct primary gender answer; not aggregated per person."""
    rows = long.where(F.col("original_column") == PRIMARY_GENDER_COLUMN).select(
        "studyid", F.col("response").alias("gdr_response_combined")
    )
    return rows.distinct().withColumn(
        "gdr_response_combined_description", codes.label_of(F.col("gdr_response_combined"), GENDER_LABELS)
    )


def gender_flags(long: DataFrame) -> DataFrame:
    """Per person flags over every ``q41gen*`` answer and ``gdr_count`` (man, woman, non-binary)."""
    rows = long.where(F.col("original_column").startswith(GENDER_PREFIX))
    return _gender_count(rows.groupBy("studyid").agg(*_gender_parts())).select("studyid", *GENDER_FLAG_COLUMNS)


def gender_binary(long: DataFrame) -> DataFrame:
    """Per person binary gender flags, count, combined code and label (``gen`` answers)."""
    rows = long.where(F.col("original_column") == BINARY_COLUMN)
    return _binary_codes(rows.groupBy("studyid").agg(*_binary_parts())).select("studyid", *BINARY_COLUMNS)


def gender_categories(long: DataFrame, gender_binary_part: bool = True) -> DataFrame:
    """All recodes of each person in one table.

    Equivalent to the full outer join of the sex, primary gender, gender flag
    (and binary) recodes on ``studyid``, computed as one shared aggregation
    joined to the primary answers: one row per primary answer, a person with
    none of them has one row.
    """
    parts = [SEX_COLUMN, BINARY_COLUMN] if gender_binary_part else [SEX_COLUMN]
    relevant = F.col("original_column").isin(*parts) | F.col("original_column").startswith(GENDER_PREFIX)
    aggs = _sex_parts() + _gender_parts() + (_binary_parts() if gender_binary_part else [])
    per_person = long.where(relevant).groupBy("studyid").agg(*aggs)
    per_person = _gender_count(_sex_codes(per_person))
    if gender_binary_part:
        per_person = _binary_codes(per_person)
    primary = gender_primary(long)
    joined = per_person.join(primary, "studyid", "full")
    cols = SEX_COLUMNS + ["gdr_response_combined", "gdr_response_combined_description"] + GENDER_FLAG_COLUMNS
    if gender_binary_part:
        cols = cols + BINARY_COLUMNS
    return joined.select("studyid", *cols)


def birth_dates(df: DataFrame, unknown_length_date: _dt.date | None = DEFAULT_UNKNOWN_LENGTH_DATE) -> DataFrame:
    """``(studyid, dob_num, dob)`` for rows with a packed birth date.

    ``unknown_length_date`` is given to a date of unexpected length; ``None`` makes it null.
    """
    return df.where(F.col("adob").isNotNull()).select(
        "studyid",
        F.col("adob").alias("dob_num"),
        complete_birth_date(F.col("adob"), unknown_length_date).alias("dob"),
    )


def age_at_date(dates: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age on ``as_of`` with a 365.25-day year: ``age_full`` and its floor ``age``."""
    full = age_full(F.col("dob"), as_of)
    return dates.select(
        "studyid", "dob", "dob_num", full.alias("age_full"), F.floor(full).cast("int").alias("age")
    )


def age_groups(ages: DataFrame) -> DataFrame:
    """The census age band of each age (null for a negative or null age)."""
    return ages.select("studyid", "age", codes.age_group(F.col("age")).alias("age_group"))


def census_gender_labels(binary: DataFrame) -> DataFrame:
    """Binary gender label -> census gender label, other labels unchanged."""
    return binary.select(
        "studyid",
        "binary_response_combined_description",
        codes.census_gender(F.col("binary_response_combined_description")).alias("gender"),
    )


def household_size_floor(df: DataFrame) -> DataFrame:
    """Raw and floored household size (null kept for imputation)."""
    return df.select(
        "studyid",
        F.col("aq2hh_size_calc").alias("aq2hh_size_raw"),
        codes.size_floor(F.col("aq2hh_size_calc")).alias("aq2hh_size_calc"),
    )


DEMOGRAPHIC_COLUMNS = [
    "binary_response_combined_description",
    "sex_response_combined_description",
    "age",
    "participant_cnt",
    "gender",
    "age_group",
]


def attach_demographics(cohort: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add labels, age, age group, census gender and participant count; floor the size.

    The cohort holds one current row per person, so the per-person recodes of
    a single answer reduce to column expressions: no join, no shuffle.
    """
    dob = complete_birth_date(F.col("adob"))
    binary = codes.binary_label(F.col("gen"))
    return (
        cohort.withColumn("binary_response_combined_description", binary)
        .withColumn("sex_response_combined_description", codes.sex_label(F.col("q40agen")))
        .withColumn("age", F.floor(age_full(dob, as_of)).cast("int"))
        .withColumn("participant_cnt", F.lit(1))
        .withColumn("gender", codes.census_gender(binary))
        .withColumn("age_group", codes.age_group(F.col("age")))
        .withColumn("aq2hh_size_calc", codes.size_floor(F.col("aq2hh_size_calc")))
    )

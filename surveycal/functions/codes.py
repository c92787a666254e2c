"""Answer codes, their labels and the census bands, as Spark column expressions.

Everything here is a built-in expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_LABEL = "MISSED A CASE"

# Sex at birth (q40agen): code -> label, and the code/label given to several answers.
SEX_LABELS = {
    1: "Female",
    2: "Intersex/Indeterminate",
    3: "Male",
    99: "Prefer not to answer",
}
SEX_MULTIPLE = (4, "Reported multiple sex at birth")

# Primary gender (q41gen_c01): code -> label; 101-113 ("other, specified") get the fallback label.
GENDER_LABELS = {
    1: "Man/Boy",
    2: "Woman/Girl",
    3: "Non-Binary Person",
    100: "Indeterminate",
    88: "I don't know/I am unsure",
    99: "Prefer not to answer",
    80000: "Left a comment",
}

# Binary gender used for weighting (gen): code -> label, and the code/label for both answers.
BINARY_LABELS = {
    1: "Man/Boy",
    2: "Woman/Girl",
}
BINARY_MULTIPLE = (3, "Reported multiple gender")

# Code given when no rule matches.
FALLBACK_CODE = 100

# Census gender labels for the two binary gender labels; other labels pass through.
CENSUS_GENDER = {
    "Man/Boy": "Men+",
    "Woman/Girl": "Women+",
}

# Census age bands: left-closed lower bounds and labels.
AGE_BREAKS = (0, 15, 65)
AGE_LABELS = ("0 to 14 years", "15 to 64 years", "65 years and over")

# Gender flag columns over all q41gen answers: name -> codes (a range is inclusive).
GENDER_FLAG_CODES = [
    ("gdr_man", (1,)),
    ("gdr_non_binary_person", (3,)),
    ("gdr_other", range(101, 114)),
    ("gdr_woman", (2,)),
    ("gdr_indeterminate", (100,)),
    ("gdr_dont_know", (88,)),
    ("gdr_pref_no", (99,)),
    ("gdr_comment", (80000,)),
]
# Flags counted in gdr_count.
GENDER_COUNTED = ("gdr_man", "gdr_woman", "gdr_non_binary_person")


def label_of(code: Column, labels: dict[int, str], fallback: str = FALLBACK_LABEL) -> Column:
    """Label of a single code; null code gives null, unknown code the fallback label."""
    expr = None
    for value, text in labels.items():
        expr = F.when(code == value, F.lit(text)) if expr is None else expr.when(code == value, F.lit(text))
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(fallback)))


def sex_label(q40agen: Column) -> Column:
    """Label of one sex-at-birth answer, as the per-person recode gives for a single answer."""
    return label_of(q40agen, SEX_LABELS)


def binary_label(gen: Column) -> Column:
    """Label of one binary gender answer, as the per-person recode gives for a single answer."""
    return label_of(gen, BINARY_LABELS)


def census_gender(label: Column) -> Column:
    """Binary gender label -> census gender label; other labels (and null) pass through."""
    expr = None
    for source, target in CENSUS_GENDER.items():
        expr = F.when(label == source, F.lit(target)) if expr is None else expr.when(label == source, F.lit(target))
    return expr.otherwise(label)


def gender_from_gen(gen: Column) -> Column:
    """Census gender straight from the binary code: 1 -> Men+, 2 -> Women+, else null."""
    return F.when(gen == 1, F.lit("Men+")).when(gen == 2, F.lit("Women+"))


def age_group(age: Column, breaks=AGE_BREAKS, labels=AGE_LABELS) -> Column:
    """Left-closed bands; a negative or null age gives null."""
    expr = None
    for i, (low, text) in enumerate(zip(breaks, labels)):
        cond = age >= low
        if i + 1 < len(breaks):
            cond = cond & (age < breaks[i + 1])
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def size_floor(size: Column) -> Column:
    """max(1, size) with null kept null (``greatest`` would skip the null)."""
    return F.when(size.isNull(), F.lit(None).cast("int")).when(size < 1, F.lit(1)).otherwise(size)

"""Column expressions shared by the operators."""

from surveycal.functions.aggregates import broadcast_if_small, row_bound, strict_sum, sum_or_zero
from surveycal.functions.codes import (
    age_group,
    binary_label,
    census_gender,
    gender_from_gen,
    label_of,
    sex_label,
    size_floor,
)
from surveycal.functions.dates import age_full, age_years, complete_birth_date

__all__ = [
    "age_full",
    "age_group",
    "age_years",
    "binary_label",
    "broadcast_if_small",
    "census_gender",
    "complete_birth_date",
    "gender_from_gen",
    "label_of",
    "row_bound",
    "sex_label",
    "size_floor",
    "strict_sum",
    "sum_or_zero",
]

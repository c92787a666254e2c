"""Birth-date completion and age, as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = _dt.date(2023, 12, 31)
# Date given to a packed birth date of unexpected length (its age lands in the oldest band).
DEFAULT_UNKNOWN_LENGTH_DATE = _dt.date(1800, 1, 1)
# Days per year in the age calculation.
DAYS_PER_YEAR = 365.25


def complete_birth_date(adob: Column, unknown_length_date: _dt.date | None = DEFAULT_UNKNOWN_LENGTH_DATE) -> Column:
    """Packed ``yyyyMMdd`` / ``yyyyMM`` / ``yyyy`` -> date.

    Six digits get day 15, four digits get 30 June, any other length the
    ``unknown_length_date`` (``None`` means null).  A date that does not exist
    (19900230, 199013) gives null rather than an error.
    """
    text = adob.cast("string")
    digits = F.length(text)
    fallback = (
        F.lit(None).cast("date") if unknown_length_date is None else F.lit(unknown_length_date)
    )
    month = F.when(digits == 4, F.lit("06")).otherwise(F.substring(text, 5, 2))
    day = F.when(digits == 4, F.lit("30")).when(digits == 6, F.lit("15")).otherwise(F.substring(text, 7, 2))
    # A cast is many times faster than parsing by a pattern, above all for dates that do not exist.
    complete = F.concat_ws("-", F.substring(text, 1, 4), month, day).try_cast("date")
    return F.when(adob.isNull(), F.lit(None).cast("date")).when(digits.isin(4, 6, 8), complete).otherwise(fallback)


def age_full(dob: Column, as_of: _dt.date = DEFAULT_AS_OF) -> Column:
    """Fractional age in years of 365.25 days."""
    return F.datediff(F.lit(as_of), dob) / F.lit(DAYS_PER_YEAR)


def age_years(dob: Column, as_of: _dt.date = DEFAULT_AS_OF) -> Column:
    """Whole years, floored (negative for a birth date after ``as_of``)."""
    return F.floor(age_full(dob, as_of)).cast("int")

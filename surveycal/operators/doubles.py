"""People who answered twice: once invited by mail, once through the web link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.functions.dates import complete_birth_date
from surveycal.functions.text import normal_postal


def same_people(first: DataFrame, second: DataFrame) -> DataFrame:
    """Pairs of rows that describe one person: ``first_id`` and ``second_id``.

    Both tables have ``studyid, gender, addr_mpostalcode, adob``.  A pair has the same
    gender and postal code and agreeing birth dates.  Dates agree if they are equal or if
    one gives only the year and month of the other.  Rows without a postal code, or
    without at least a valid year and month, match nobody.
    """

    def keyed(people: DataFrame, name: str) -> DataFrame:
        born = F.col("adob").cast("string")
        usable = F.length(born).isin(6, 8) & complete_birth_date(F.col("adob")).isNotNull()
        rows = people.where(usable).select(
            F.col("studyid").alias(f"{name}_id"), "gender", normal_postal(F.col("addr_mpostalcode")).alias("postal"),
            F.left(born, F.lit(6)).alias("month"), F.substring(born, 7, 2).alias(f"{name}_day"),
        )
        return rows.where("postal <> ''")

    pairs = keyed(first, "first").join(keyed(second, "second"), ["gender", "postal", "month"])
    return pairs.where("first_day = second_day or first_day = '' or second_day = ''").select("first_id", "second_id")

"""Declared schemas of the three inputs and the checks that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("upld_survey_type", T.IntegerType()),
    ("survey_mode", T.IntegerType()),
    ("q40agen", T.IntegerType()),
    ("q41gen_c01", T.IntegerType()),
    ("q41gen_c02", T.IntegerType()),
    ("q41gen_c03", T.IntegerType()),
    ("gen", T.IntegerType()),
    ("chsa", T.IntegerType()),
    ("chsa_pre_2023", T.IntegerType()),
    ("cdcsd", T.IntegerType()),
    ("hh_id", T.StringType()),
    ("aq2hh_size_calc", T.IntegerType()),
    ("adob", T.LongType()),
    ("addr_mpostalcode", T.StringType()),
    ("addr_mcity", T.StringType()),
    ("submitted_at", T.TimestampType()),
]

# Free-text answer column: read when present, never required.
RESPONDENT_OPTIONAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("q41gen_comment", T.StringType()),
]

SAMPLING_FRAME_FIELDS: list[tuple[str, T.DataType]] = [
    ("chsa_number", T.IntegerType()),
    ("chsa_name", T.StringType()),
    ("census_households_2021", T.LongType()),
    ("sampled_households", T.LongType()),
    ("pct_households_sampled", T.DoubleType()),
    ("pct_population_indigenous", T.DoubleType()),
    ("pct_population_racialized", T.DoubleType()),
]
SAMPLING_FRAME_REQUIRED = ("chsa_number", "census_households_2021", "sampled_households")

CENSUS_FIELDS: list[tuple[str, T.DataType]] = [
    ("row_id", T.IntegerType()),
    ("ref_date", T.IntegerType()),
    ("geo_name", T.StringType()),
    ("age_label", T.StringType()),
    ("gender_label", T.StringType()),
    ("value", T.LongType()),
    ("symbol", T.StringType()),
]
CENSUS_REQUIRED = ("age_label", "gender_label", "value")


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


class SchemaError(ValueError):
    """An input table lacks a required column or holds it with another type."""


def lower_case_columns(df: DataFrame, table: str) -> DataFrame:
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise SchemaError(f"{table}: columns {seen[low]!r} and {original!r} differ only by case")
        seen[low] = original
    return df.toDF(*lowered)


def conform(
    df: DataFrame,
    table: str,
    fields: list[tuple[str, T.DataType]],
    required: tuple[str, ...] | None = None,
) -> DataFrame:
    """Check names and types.

    Raises :class:`SchemaError` naming every missing or mistyped required column.
    Optional declared columns that are absent are added as typed nulls.
    """
    from pyspark.sql import functions as F

    present = {f.name: f.dataType for f in df.schema.fields}
    required_names = set(required) if required is not None else {n for n, _ in fields}
    problems: list[str] = []
    exprs = []
    for name, dtype in fields:
        actual = present.get(name)
        if actual is None:
            if name in required_names:
                problems.append(f"missing column {name!r}")
            else:
                exprs.append(F.lit(None).cast(dtype).alias(name))
            continue
        if actual == dtype:
            exprs.append(F.col(name))
        else:
            problems.append(
                f"column {name!r} has type {actual.simpleString()}, expected {dtype.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))
    return df.select(*exprs)

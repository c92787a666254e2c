"""What different trim bounds would cost and gain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveycal.operators.calibrate import BOUND_TOLERANCE, CalibrationError, Margin, exact_percentiles


def compare_trims(df: DataFrame, weight: str, margins: Sequence[Margin], cuts: Sequence[int]) -> DataFrame:
    """Trim a weight at several percentiles and report the results side by side.

    One row per ``cut``: the bounds at ``cut`` and ``100 - cut`` percent, the largest
    trimmed weight, the effective sample size, and the largest relative distance of a
    level's total from its margin.  Trimming follows :func:`surveycal.operators.calibrate.trim`.
    Two passes over the weights serve all cuts.  Without any weight there are no rows.
    """
    w = F.col(weight).cast("double")
    known = df.where(w.isNotNull())
    at = exact_percentiles(known, weight, sorted({p for cut in cuts for p in (cut, 100 - cut)}))
    if at[cuts[0]] is None:
        return df.sparkSession.createDataFrame([], RESULT)

    def outside(cut: int) -> tuple[Column, Column, float, float]:
        lower, upper = at[cut], at[100 - cut]
        return w < lower - BOUND_TOLERANCE * abs(lower), w > upper + BOUND_TOLERANCE * abs(upper), lower, upper

    sums = []
    for cut in cuts:
        below, above, lower, upper = outside(cut)
        sums.append(F.sum(F.when(below, w - lower).when(above, w - upper).otherwise(0.0)).alias(f"excess_{cut}"))
        sums.append(F.count_if(~below & ~above).alias(f"inside_{cut}"))
    removed = known.agg(*sums).first()
    if emptied := [cut for cut in cuts if not removed[f"inside_{cut}"]]:
        raise CalibrationError(f"no weight lies within the trim bounds at {emptied} percent")

    trimmed = []
    for cut in cuts:
        below, above, lower, upper = outside(cut)
        share = removed[f"excess_{cut}"] / removed[f"inside_{cut}"]
        t = F.when(below, F.lit(lower)).when(above, F.lit(upper)).otherwise(w + share)
        trimmed.append(F.struct(F.lit(cut).alias("cut"), F.sum(t).alias("t"), F.sum(t * t).alias("tt"), F.max(t).alias("largest")))
    variables = [v for v, _ in margins]
    # One row for each cell of the margins' variables.
    cells = known.groupBy(*variables).agg(F.array(*trimmed).alias("cuts")).select(*variables, F.inline("cuts"))
    whole = cells.groupBy("cut").agg(F.max("largest").alias("largest_weight"), (F.sum("t") ** 2 / F.sum("tt")).alias("effective_n"))
    drifts = None
    for v, margin in margins:
        level = cells.groupBy("cut", F.col(v).cast("string").alias("level")).agg(F.sum("t").alias("t"))
        every = margin.select("level", "freq").crossJoin(F.broadcast(cells.select("cut").distinct()))
        part = every.join(level, ["cut", "level"], "left").select("cut", (F.abs(F.coalesce("t", F.lit(0.0)) - F.col("freq")) / F.col("freq")).alias("drift"))
        drifts = part if drifts is None else drifts.unionByName(part)
    drift = drifts.groupBy("cut").agg(F.round(F.max("drift"), 4).alias("largest_drift"))
    bounds = df.sparkSession.createDataFrame([(cut, at[cut], at[100 - cut]) for cut in cuts], "cut int, lower double, upper double")
    return bounds.join(whole, "cut").join(drift, "cut").select(*[c.split()[0] for c in RESULT.split(", ")])


RESULT = "cut int, lower double, upper double, largest_weight double, effective_n double, largest_drift double"

"""Raking, percentiles, trimming, blending margins and post-stratification.

Raking works on cells, not people.  Everyone in one joint cell of the raking
variables receives the same factor in every step, so people are aggregated to
cells once (map-side partial sums), the sweeps run on the cell DataFrame (its
size is bounded by the product of the margins' level counts, not by the data),
and the final ``raked / starting`` cell ratio is broadcast back onto the people
in a single projection.  Each sweep is one small job: the new cell weights are
cached while the largest cell change (a scalar) is computed for the driver, and
every few sweeps they are written to the reliable checkpoint folder, so a lost
executor replays at most those few sweeps over the cell table.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveycal.functions.aggregates import broadcast_if_small, row_bound, sum_or_zero
from surveycal.session import cut_lineage

# Relative tolerance under which a weight counts as equal to a trim bound.
BOUND_TOLERANCE = 1e-12
# Raking sweeps between two reliable checkpoints of the cell table.
SWEEPS_PER_CHECKPOINT = 10


class CalibrationError(ValueError):
    """Raking or trimming cannot proceed (unmatched levels, empty interior, bad bounds)."""


Margin = tuple[str, DataFrame]  # (variable column, DataFrame(level string, freq number))


def _level(c: str) -> Column:
    return F.col(c).cast("string")


def check_levels(cells: DataFrame, margins: Sequence[Margin]) -> None:
    """Fail, naming them, when a level occurs in the data but not the margin or the reverse."""
    problems = None
    for var, m in margins:
        data_levels = cells.select(_level(var).alias("level")).distinct()
        margin_levels = m.select(F.col("level").cast("string").alias("level")).distinct()
        only_data = data_levels.join(margin_levels, "level", "left_anti").select(
            F.lit(var).alias("variable"), "level", F.lit("data").alias("side")
        )
        only_margin = margin_levels.join(data_levels, "level", "left_anti").select(
            F.lit(var).alias("variable"), "level", F.lit("margin").alias("side")
        )
        part = only_data.unionByName(only_margin)
        problems = part if problems is None else problems.unionByName(part)
    found = problems.collect()  # at most the levels of the data and of the margins
    if found:
        listed = ", ".join(f"{r['variable']}={r['level']!r} only in {r['side']}" for r in found)
        raise CalibrationError(f"raking levels do not match their margins: {listed}")


def rake_cells(
    cells: DataFrame,
    margins: Sequence[Margin],
    max_sweeps: int = 100,
    epsilon: float = 1.0,
) -> tuple[DataFrame, int]:
    """Iterative proportional fitting on a cell table ``(vars..., w0)``.

    One sweep visits the margins in order; each multiplies every cell by
    ``target(level) / current sum(level)``.  After a sweep the joint cells are
    compared with those before it; the fit stops when the largest absolute
    change is below ``epsilon`` (in weight units when ``epsilon >= 1``, else a
    fraction of the starting total) or after ``max_sweeps`` (with a warning).
    Returns the cells with ``w`` (raked total) and the number of sweeps.
    """
    variables = [v for v, _ in margins]
    cur = cells
    for i, (var, m) in enumerate(margins):
        target = m.select(F.col("level").cast("string").alias(f"_lvl{i}"), F.col("freq").cast("double").alias(f"_t{i}"))
        cur = cur.join(broadcast_if_small(target), _level(var) == F.col(f"_lvl{i}"), "left").drop(f"_lvl{i}")
    cur = cut_lineage(cur.withColumn("w", F.col("w0")))
    if epsilon < 1:
        total = cur.agg(F.sum("w0")).first()[0] or 0.0
        tol = epsilon * total
    else:
        tol = epsilon
    sweeps = 0
    cached = None
    for sweeps in range(1, max_sweeps + 1):
        nxt = cur.withColumn("w_prev", F.col("w"))
        for i, var in enumerate(variables):
            level_sum = F.sum("w").over(Window.partitionBy(var))
            nxt = nxt.withColumn("w", F.col("w") * F.try_divide(F.col(f"_t{i}"), level_sum))
        if sweeps % SWEEPS_PER_CHECKPOINT == 0:
            nxt = cut_lineage(nxt)
        else:
            nxt = nxt.persist()
        change = nxt.agg(F.max(F.abs(F.col("w") - F.col("w_prev")))).first()[0]
        if cached is not None:
            cached.unpersist()
        cached = nxt if sweeps % SWEEPS_PER_CHECKPOINT else None
        cur = nxt.drop("w_prev")
        if change is None or change < tol:
            break
    else:
        warnings.warn(f"raking did not converge within {max_sweeps} sweeps", RuntimeWarning, stacklevel=2)
    if cached is not None:
        cur = cut_lineage(cur)
        cached.unpersist()
    return cur.drop(*[f"_t{i}" for i in range(len(variables))]), sweeps


def rake_problems(
    cells: DataFrame, margins: Sequence[Margin], problem: str, max_sweeps: int = 100, epsilon: float = 1.0
) -> DataFrame:
    """Rake many small cell tables ``(problem, vars..., w0)`` at once, each until it stops by itself.

    A problem has at most as many cells as the levels of the margins allow, so each is
    fitted within one task, by the steps and the stop rule of :func:`rake_cells`.  A level
    that a problem lacks, or that a margin lacks, fails the job with both names.
    """
    variables = [v for v, _ in margins]
    # At most one row per problem and one per level.
    present = cells.groupBy(problem).agg(*[F.collect_set(_level(v)).alias(v) for v in variables]).collect()
    targets = {v: {r["level"]: float(r["freq"]) for r in m.select(F.col("level").cast("string"), "freq").collect()} for v, m in margins}
    wrong = [
        f"{problem}={row[problem]}: {v}={level!r} only in {'data' if level in row[v] else 'margin'}"
        for row in present for v in variables for level in sorted(set(row[v]) ^ set(targets[v]))
    ]
    if wrong:
        raise CalibrationError(f"raking levels do not match their margins: {', '.join(wrong)}")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        w = group["w0"].to_numpy(float)
        places = [pd.factorize(group[v].astype(str)) for v in variables]
        steps = [(place, np.array([targets[v][level] for level in levels])) for v, (place, levels) in zip(variables, places, strict=True)]
        limit = epsilon * w.sum() if epsilon < 1 else epsilon
        for _ in range(max_sweeps):
            before = w
            for place, target in steps:
                w = w * (target / np.bincount(place, w))[place]
            if np.abs(w - before).max() < limit:
                break
        else:
            warnings.warn(f"raking did not converge within {max_sweeps} sweeps", RuntimeWarning, stacklevel=2)
        return group.assign(w=w)

    return cells.groupBy(problem).applyInPandas(fit, T.StructType([*cells.schema, T.StructField("w", T.DoubleType())]))


def rake(
    df: DataFrame,
    weight: str,
    margins: Sequence[Margin],
    out_col: str = "wt_rake",
    max_sweeps: int = 100,
    epsilon: float = 1.0,
    check: bool = True,
) -> DataFrame:
    """Rake ``weight`` to the margins; ``out_col`` is null for rows that cannot be raked.

    Rows need a non-null weight and non-null raking variables.  A level present
    on one side only (data or margin) fails the job, naming it.
    """
    variables = [v for v, _ in margins]
    eligible = F.col(weight).isNotNull()
    for v in variables:
        eligible = eligible & F.col(v).isNotNull()
    cells = df.where(eligible).groupBy(*variables).agg(F.sum(F.col(weight).cast("double")).alias("w0"))
    cells = cut_lineage(cells)
    if check:
        check_levels(cells, margins)
    raked, _ = rake_cells(cells, margins, max_sweeps, epsilon)
    # With matching levels the cells are at most the product of the margins' level counts.
    bound = math.prod(row_bound(m) for _, m in margins) if check else None
    factors = broadcast_if_small(
        raked.select(*variables, F.try_divide(F.col("w"), F.col("w0")).alias("_factor")), known_rows=bound
    )
    out = df.join(factors, variables, "left")
    return out.withColumn(out_col, F.when(eligible, F.col(weight) * F.col("_factor"))).drop("_factor")


def post_stratify(df: DataFrame, weight: str, variable: str, margin_df: DataFrame, out_col: str = "wt_ps") -> DataFrame:
    """One-margin calibration: scale weights so each level's total equals its target.

    Weights keep their ratios within a level.  A level on one side only fails.
    """
    eligible = F.col(weight).isNotNull() & F.col(variable).isNotNull()
    sums = df.where(eligible).groupBy(variable).agg(F.sum(F.col(weight).cast("double")).alias("_sum"))
    sums = cut_lineage(sums)
    check_levels(sums, [(variable, margin_df)])
    target = margin_df.select(F.col("level").cast("string").alias("_lvl"), F.col("freq").cast("double").alias("_t"))
    # Levels match the margin's, so there is at most one factor per margin row.
    factors = broadcast_if_small(
        sums.join(target, _level(variable) == F.col("_lvl")).select(
            variable, F.try_divide(F.col("_t"), F.col("_sum")).alias("_factor")
        ),
        known_rows=row_bound(margin_df),
    )
    out = df.join(factors, variable, "left")
    return out.withColumn(out_col, F.when(eligible, F.col(weight) * F.col("_factor"))).drop("_factor")


# ---------------------------------------------------------------- percentiles


def _rank_targets(n: int, percents: Sequence[int]) -> dict[int, tuple[int, int]]:
    """0-based (low index, remainder out of 100) of each percent: h = (n-1) * p / 100."""
    return {p: divmod((n - 1) * p, 100) for p in percents}


def exact_percentiles(
    df: DataFrame, col: str, percents: Sequence[int] = tuple(range(101)), buckets: int = 1000
) -> dict[int, float | None]:
    """Exact unweighted percentiles with linear interpolation between order statistics.

    For ``n`` non-null values sorted ``x(1) <= ... <= x(n)`` and ``h = (n-1)p/100``:
    ``x(floor(h)+1) + (h - floor(h)) * (x(floor(h)+2) - x(floor(h)+1))``.  The
    position is computed in integers, so a bound that falls on an order
    statistic is that value exactly.

    Distributed plan: distinct values with counts (partial aggregation), then
    approximate quantiles of the distinct values cut them into ``buckets``
    ranges; one aggregation gives the row count per range, from which the
    driver knows which few ranges hold the wanted ranks.  Only those ranges are
    ranked, each in its own window partition, and only the wanted order
    statistics (at most two per percent) are collected.
    """
    from pyspark.ml.feature import Bucketizer

    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    distinct = cut_lineage(distinct)
    edges = distinct.agg(
        F.percentile_approx("v", [i / buckets for i in range(1, buckets)], 10 * buckets)
    ).first()[0]
    if edges is None:
        return {p: None for p in percents}
    splits = [-math.inf] + sorted(set(float(e) for e in edges)) + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(distinct)
    counts = sorted((int(r["b"]), int(r["n"])) for r in bucketed.groupBy("b").agg(F.sum("c").alias("n")).collect())
    n = sum(c for _, c in counts)
    targets = _rank_targets(n, percents)
    wanted_ranks = set()
    for lo, rem in targets.values():
        wanted_ranks.add(lo)
        if rem:
            wanted_ranks.add(lo + 1)
    offsets = {}
    running = 0
    for b, c in counts:
        offsets[b] = running
        running += c
    needed = {}
    for b, c in counts:
        start = offsets[b]
        if any(start <= r < start + c for r in wanted_ranks):
            needed[b] = start
    spark = df.sparkSession
    offset_df = spark.createDataFrame([(float(b), int(o)) for b, o in needed.items()], "b double, offset long")
    ranks_df = spark.createDataFrame([(int(r),) for r in sorted(wanted_ranks)], "r long")
    within = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        bucketed.join(F.broadcast(offset_df), "b")
        .withColumn("_end", F.col("offset") + F.sum("c").over(within))
        .withColumn("_start", F.col("_end") - F.col("c"))
    )
    hits = ranked.join(
        F.broadcast(ranks_df), (F.col("r") >= F.col("_start")) & (F.col("r") < F.col("_end"))
    ).select("r", "v")
    by_rank = {int(r["r"]): float(r["v"]) for r in hits.collect()}
    out: dict[int, float | None] = {}
    for p, (lo, rem) in targets.items():
        x_lo = by_rank[lo]
        out[p] = x_lo if rem == 0 else x_lo + (rem / 100.0) * (by_rank[lo + 1] - x_lo)
    return out


def percentile_table(spark, values: dict[int, float | None]) -> DataFrame:
    return spark.createDataFrame(
        [(int(p), None if v is None else float(v)) for p, v in sorted(values.items())], "percent int, value double"
    )


def approx_percentiles(df: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles 0..100 from a mergeable quantile sketch (one pass, no sort).

    Each value is one of the inputs and its rank is within ``n / accuracy`` of the exact rank.
    """
    pct = [p / 100 for p in range(101)]
    arr = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col).cast("double"), pct, accuracy).alias("a")
    )
    return arr.select(F.posexplode("a").alias("percent", "value")).select(
        F.col("percent").cast("int"), F.col("value").cast("double")
    )


# ------------------------------------------------------------------- trimming


def trim(df: DataFrame, weight: str, lower: float, upper: float, out_col: str) -> DataFrame:
    """Clamp weights to ``[lower, upper]`` and share the removed amount equally.

    ``excess = sum(w - clamped(w))`` over clamped weights (possibly negative) is
    added in equal shares to every other non-null weight, so the non-null total
    is kept.  One pass: margins may drift and a shared weight may cross a bound.
    Weights within a relative 1e-12 of a bound count as on it.  Fails when
    ``upper < lower`` or when no weight lies inside the bounds.
    """
    if upper < lower:
        raise CalibrationError(f"trim bounds reversed: upper {upper} < lower {lower}")
    w = F.col(weight).cast("double")
    lo = lower - BOUND_TOLERANCE * abs(lower)
    hi = upper + BOUND_TOLERANCE * abs(upper)
    below = w < lo
    above = w > hi
    stats = df.agg(
        F.sum(F.when(below, w - F.lit(lower)).when(above, w - F.lit(upper)).otherwise(F.lit(0.0))).alias("excess"),
        F.count_if(w.isNotNull() & ~below & ~above).alias("inside"),
    ).first()
    excess = float(stats["excess"] or 0.0)
    inside = int(stats["inside"] or 0)
    if inside == 0:
        raise CalibrationError(f"no weight lies within the trim bounds [{lower}, {upper}]")
    share = excess / inside
    return df.withColumn(
        out_col,
        F.when(w.isNull(), F.lit(None).cast("double"))
        .when(below, F.lit(float(lower)))
        .when(above, F.lit(float(upper)))
        .otherwise(w + F.lit(share)),
    )


def trim_to_percentiles(df: DataFrame, weight: str, out_col: str, low_pct: int = 1, high_pct: int = 99) -> DataFrame:
    """Trim to the exact ``low_pct`` and ``high_pct`` percentiles of the weights."""
    p = exact_percentiles(df, weight, (low_pct, high_pct))
    if p[low_pct] is None:
        return df.withColumn(out_col, F.lit(None).cast("double"))
    return trim(df, weight, p[low_pct], p[high_pct], out_col)


def delivered_bounds(df: DataFrame, weight: str) -> tuple[float | None, float | None]:
    """Bounds of the final trim: 1st percentile rounded half-even to 3 places, floor of the maximum."""
    p = exact_percentiles(df, weight, (1, 100))
    if p[1] is None:
        return None, None
    lower = df.sparkSession.range(1).select(F.bround(F.lit(p[1]), 3)).first()[0]
    return float(lower), float(math.floor(p[100]))


# ------------------------------------------------------------------- blending


def weighted_margins(
    df: DataFrame,
    weight: str = "wt_rake_trim",
    variables: Sequence[str] = ("age_group", "gender", "chsa_pre_2023"),
    area_col: str = "chsa_pre_2023",
) -> DataFrame:
    """Weight totals by each variable: ``(variable, level, freq)`` in one pass.

    Null weights are skipped (a level of only null weights totals 0); null
    levels are dropped and so are area levels that total 0.
    """
    sets = [[F.col(v)] for v in variables]
    cols = [F.col(v) for v in variables]
    agg = df.groupingSets(sets, *cols).agg(
        sum_or_zero(F.col(weight)).alias("freq"),
        *[F.grouping(v).alias(f"_g_{v}") for v in variables],
    )
    parts = None
    for v in variables:
        part = agg.where((F.col(f"_g_{v}") == 0) & F.col(v).isNotNull()).select(
            F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"), "freq"
        )
        if v == area_col:
            part = part.where(F.col("freq") != 0)
        parts = part if parts is None else parts.unionByName(part)
    return parts


def self_selected_weights(
    cohort: DataFrame, area_margin: DataFrame, area_col: str = "chsa_pre_2023", start: float = 1.0
) -> DataFrame:
    """``final_wt = start`` when the person's area is a level of the area margin, else null."""
    levels = broadcast_if_small(area_margin.select(F.col("level").cast("string").alias("_lvl")).distinct())
    out = cohort.join(levels, F.col(area_col).cast("string") == F.col("_lvl"), "left")
    return out.withColumn(
        "final_wt", F.when(F.col("_lvl").isNotNull(), F.lit(float(start))).otherwise(F.lit(None).cast("double"))
    ).drop("_lvl")


def blend_cohorts(sampled: DataFrame, self_selected: DataFrame) -> DataFrame:
    """Union by name; ``final_wt2`` is ``wt_rake_trim`` for type 2 and ``final_wt`` for type 1."""
    s = sampled.withColumn("upld_survey_type", F.lit(2))
    o = self_selected.withColumn("upld_survey_type", F.lit(1))
    both = s.unionByName(o, allowMissingColumns=True)
    return both.withColumn(
        "final_wt2",
        F.when(F.col("upld_survey_type") == 2, F.col("wt_rake_trim")).otherwise(F.col("final_wt")),
    )

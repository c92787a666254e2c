"""Exact quantiles of many columns from one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveycal.session import cut_lineage


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each value of each numeric column occurs: ``column_name, v, c``. Null is a value too."""
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return numbers.unpivot([], list(columns), "column_name", "v").groupBy("column_name", "v").agg(F.count("*").alias("c"))


def quantiles(counts: DataFrame, percents: Sequence[int]) -> dict[str, list[float]]:
    """Exact percentiles of each column in ``counts``, interpolated between neighbouring values.

    The distinct values of all columns are sorted into ranges together.  The sizes of the
    ranges tell where each range begins, so values are ranked within their range only, and
    just those at the wanted ranks are collected.  A column without values has no entry.
    """
    known = counts.where("v is not null")
    placed = known.repartitionByRange("column_name", "v").withColumn("range", F.spark_partition_id())
    placed = cut_lineage(placed, "value_counts")
    sizes = placed.groupBy("column_name", "range").agg(F.sum("c").alias("size"))
    before = F.sum("size").over(Window.partitionBy("column_name").orderBy("range")) - F.col("size")
    sizes = cut_lineage(sizes.select("column_name", "range", before.alias("before"), "size"), "value_ranges")
    totals = {r["column_name"]: r["n"] for r in sizes.groupBy("column_name").agg(F.sum("size").alias("n")).collect()}

    places = {name: [divmod((n - 1) * p, 100) for p in percents] for name, n in totals.items()}
    ranks = sorted({(name, rank) for name, found in places.items() for low, rest in found for rank in (low, low + (rest > 0))})
    if not ranks:
        return {}
    wanted = F.broadcast(counts.sparkSession.createDataFrame(ranks, "column_name string, rank long"))  # at most two ranks for each column and percentile
    within = F.sum("c").over(Window.partitionBy("column_name", "range").orderBy("v"))
    ended = placed.join(sizes, ["column_name", "range"]).withColumn("end", F.col("before") + within)
    hits = ended.join(wanted, "column_name").where((F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("c")))
    at = {(r["column_name"], r["rank"]): r["v"] for r in hits.select("column_name", "rank", "v").collect()}
    return {
        name: [at[name, low] if not rest else at[name, low] + rest / 100 * (at[name, low + 1] - at[name, low]) for low, rest in found]
        for name, found in places.items()
    }

"""Numbering the rows of very large groups without bringing a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveycal.session import cut_lineage


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the rows of each group from 0 (``pos``) and count them (``n``).

    Rows are sorted into ranges of all groups together, so a large group spreads over
    many tasks.  Only the counts of each range and group are added up in order.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(ranges, group, *order).sortWithinPartitions(group, *order)
    # The place holds the range in its upper bits and a running number in the lower 33.
    placed = cut_lineage(placed.withColumn("place", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    parts = placed.groupBy("range", group).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy(group)
    before = F.sum("size").over(whole.orderBy("range")) - F.col("size")
    parts = parts.select("range", group, (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    placed = placed.join(parts, ["range", group]).withColumn("pos", F.col("place") + F.col("shift"))
    return placed.drop("place", "range", "shift")

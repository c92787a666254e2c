"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of node ids, ``a`` and ``b``.  Each pass hangs the
    neighbours of every node onto the smallest of them, which halves long paths,
    until nothing changes.  A node with many links is handled by partial
    aggregation and a join that Spark can split, never by one task.
    """
    edges = cut_lineage(_downward(links.select("a", "b")), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("u"), F.least("a", "low").alias("low"))
        # Larger neighbours of each node go below its least neighbour, and then each node's smaller ones do.
        larger = edges.select(F.col("a").alias("v"), F.col("b").alias("u")).join(least, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(_downward(smaller.union(lowest)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def in_blocks(groups: DataFrame, group: str, node: str, size: int) -> DataFrame:
    """Place the members of groups so that all pairs in a group can be compared in tasks of bounded size.

    Adds ``pack``, the task, and for groups of more than ``size`` members also
    ``own``, the member's block, and ``pair``, the two blocks that the task compares.
    Small groups share tasks; members of large groups are repeated once a block.
    """
    packs = max(1, groups.count() // size)
    sizes = groups.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    placed = groups.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "own").alias("i"), F.greatest(i, "own").alias("j")))
    placed = placed.withColumn("pair", F.explode(pair))
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(packs))).otherwise(F.xxhash64(group, "pair"))
    return placed.withColumn("pack", pack).drop("blocks")

"""A Merkle tree over the rows of a dataset, with a proof for each row.

Every row becomes a digest, its leaf.  The leaves of a group (a source of documents)
stand in order; 16 neighbours at a time become one node, and so on up to the group's
own root, the subroot.  The subroots are joined in the same way to the root of the
dataset.  Whoever knows the root can check a single row with its proof: the digests
that stand beside the row's own way to the root.

The proofs come from pointer jumping.  Every node points to its parent and holds the
digests beside itself.  In each round it takes over the pointer of the node that it
points to, and appends that node's digests to its own, which doubles the distance.
The leaves under one node share its way to the root, so that way is held once for
them, and only the last step differs from leaf to leaf.

Null groups form a group of their own, the first.  Rows that are equal in their group
and key stand in the order of their digests.  An empty table has no root and no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveycal.functions.aggregates import broadcast_if_small
from surveycal.functions.ordering import numbered
from surveycal.session import cut_lineage

FAN_OUT = 16
# Nodes that many others point to are few, as each level has a sixteenth of the one below.
MOST_BROADCAST = 10_000
ADDED = {"subroot": "string", "root": "string", "proof": "array<struct<left:string,right:string>>"}
POINTER = f"id string, to string, height int, subroot string, steps {ADDED['proof']}"


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value with its length in bytes, ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the digests of its proof."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def joined(members: Column) -> Column:
    """The digests of neighbours, one after the other."""
    return F.array_join(F.transform(members, lambda m: m["digest"]), "")


def beside(members: Column, i: Column) -> Column:
    """The digests left and right of member ``i``."""
    return F.struct(joined(F.slice(members, F.lit(1), i)).alias("left"), joined(F.slice(members, i + 2, F.lit(FAN_OUT))).alias("right"))


def parents(nodes: DataFrame, level: int, held: list[str]) -> DataFrame:
    """One node for every 16 neighbours of a tree, with what they hold in ``members``."""
    members = F.sort_array(F.collect_list(F.struct("pos", "digest", *held)))
    runs = nodes.groupBy("tree", "n", F.expr(f"pos div {FAN_OUT}").alias("up")).agg(members.alias("members"))
    return runs.select(
        "tree",
        F.ceil(F.col("n") / FAN_OUT).alias("n"),
        F.col("up").alias("pos"),
        F.concat_ws(":", F.lit(level), "up", "tree").alias("id"),
        F.sha2(joined(F.col("members")), 256).alias("digest"),
        "members",
        (F.col("n") > 1).alias("joins"),
    )


def climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Join the nodes of each tree until one is left; ``largest`` is the most nodes that a tree has.

    Returns a pointer from each joined node to its parent, by level, and the last node of each tree.
    """
    pointers, last, level = [], [nodes.where("n = 1")], 1
    while largest > 1:
        level, largest = level + 1, math.ceil(largest / FAN_OUT)
        runs = cut_lineage(parents(nodes.where("n > 1"), level, ["id", "height", "subroot"]), "tree")
        below = runs.select(F.col("id").alias("to"), "members", F.posexplode("members").alias("i", "node"))
        pointers.append(below.select("node.id", "to", "node.height", "node.subroot", F.array(beside(F.col("members"), F.col("i"))).alias("steps")))
        height = F.array_max(F.transform("members", lambda m: m["height"])) + 1
        nodes = runs.select("tree", "n", "pos", "id", "digest", height.alias("height"), F.lit(None).cast("string").alias("subroot"))
        last.append(nodes.where("n = 1"))
    return pointers, reduce(DataFrame.unionByName, last)


def jump(pointers: DataFrame, distance: int) -> DataFrame:
    """Follow the pointers to the root: ``id``, and the ``steps`` and ``subroot`` on the way.

    ``distance`` is the most pointers on the way from any node.  Each round doubles what
    a pointer spans.  A node has at most 16 nodes one pointer below it, 256 two below,
    and so on, so that nodes with very many below them are few and are broadcast.
    """
    paths, spanned = cut_lineage(pointers, "paths"), 1
    while spanned < distance:
        ahead = paths.where(F.col("height") > spanned).select(
            F.col("id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("above")
        )
        going = paths.where("to is not null").join(broadcast_if_small(ahead, MOST_BROADCAST), "to")
        going = going.select("id", F.col("next").alias("to"), "height", F.coalesce("subroot", "above").alias("subroot"), F.concat("steps", "more").alias("steps"))
        paths = cut_lineage(going.unionByName(paths.where("to is null")), "paths")
        spanned *= 2
    return paths.select("id", "steps", "subroot")


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their own digest in ``leaf``.

    A proof lists for every level the digests ``left`` and ``right`` of the row's way to
    the root; :func:`fold` leads from a leaf to the root with it.  Select the columns to
    keep first, as all of them are shuffled.  Columns named like the new ones are replaced.
    """
    kept = F.struct(*[c for c in rows.columns if c not in ("subroot", "root", "proof")])
    # Null groups come first; all others keep their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = numbered(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), kept.alias("row")), "tree", ["key", "digest"])
    runs = parents(leaves, 1, ["row"])
    # The only row of a group is its subroot as it is.
    runs = cut_lineage(runs.withColumn("digest", F.when(F.col("joins"), F.col("digest")).otherwise(F.col("members")[0]["digest"])), "runs")

    nodes = runs.select("tree", "n", "pos", "id", "digest", F.lit(1).alias("height"), F.lit(None).cast("string").alias("subroot"))
    pointers, subroots = climb(nodes, runs.agg(F.max("n")).first()[0] or 0)
    tops = subroots.select(F.lit("-").alias("tree"), F.col("tree").alias("name"), "id", "digest", "height", F.col("digest").alias("subroot"))
    tops = numbered(tops, "tree", ["name"]).drop("name")
    to_root, root = climb(tops, tops.count())
    root = root.first()
    if root is None:
        return rows.select(*[c for c in rows.columns if c not in ("subroot", "root", "proof")], *[F.lit(None).cast(t).alias(c) for c, t in ADDED.items()])

    # Pointers end below the root, so that no join meets on it.
    at_root = F.col("to") == root["id"]
    ends = rows.sparkSession.createDataFrame([(root["id"], None, root["height"], root["subroot"], [])], POINTER)
    ways = reduce(DataFrame.unionByName, [*pointers, *to_root, ends])
    ways = ways.withColumn("subroot", F.when(at_root, F.coalesce("subroot", F.lit(root["subroot"]))).otherwise(F.col("subroot")))
    ways = jump(ways.withColumn("to", F.when(~at_root, F.col("to"))), len(pointers) + len(to_root))

    found = runs.select("id", "joins", "members", F.posexplode("members").alias("i", "node")).join(ways, "id")
    own = F.when(F.col("joins"), F.array(beside(F.col("members"), F.col("i")))).otherwise(F.array().cast(ADDED["proof"]))
    return found.select("node.row.*", "subroot", F.lit(root["digest"]).alias("root"), F.concat(own, "steps").alias("proof"))

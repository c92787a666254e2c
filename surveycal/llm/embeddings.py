"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours with the same label.  The
lists start from random-projection buckets.  The more vectors a label has, the finer
its buckets and the more tables of them there are, so that two vectors at the
threshold share a bucket with the same high chance at every size.  Each round then
compares the neighbours of every vector with each other, as neighbours of neighbours
are often neighbours too, until few vectors find new close ones.

A list may be full of closer neighbours, in a large group of near copies.  So every
comparison also notes which of the compared vectors links hold together, whatever
the lists have room for.  All that hangs together is finally compared in blocks,
which gives every link in the group.  Equal vectors are treated once.

At the end, sampled vectors are compared with all others.  If links are missing, the
search goes on from new buckets with longer lists.

Vectors that are null or zero, hold null or non-finite components, or have no label
link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.llm.graph import components, in_blocks
from surveycal.session import cut_lineage

NEIGHBOURS = 10
GROUP = 256
MISSED = 0.001  # chance that two vectors at the threshold share no bucket
FEW = 0.01  # share of vectors with new close neighbours that ends the rounds
AUDITED, MOST_AUDITED = 200, 20_000
ENOUGH_LINKS = 100
LEAST_RECALL = 0.99
ROUNDING = 1e-9
MARGIN = 0.02  # groups hang together through neighbours that are closer than the threshold less this


def stack(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=float)


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """The smallest place that links lead to from each place."""
    left = np.arange(len(linked))
    while (lower := np.minimum(left, np.where(linked, left, len(left)).min(axis=1))).tolist() != left.tolist():
        left = lower
    return left


def bucket_shape(size: int, threshold: float) -> tuple[int, int]:
    """Number of tables, and of signs that make a bucket, for so many vectors."""
    signs = max(0, math.ceil(math.log2(2 * size / GROUP)))
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** signs
    return (math.ceil(math.log(MISSED) / math.log(1 - together)) if together < 1 - MISSED else 1), signs


def start_buckets(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """The buckets of each vector: ``key`` and ``group``."""

    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series, sizes: pd.Series) -> pd.Series:
        planes: dict[tuple[int, int], np.ndarray] = {}
        out = []
        for v, size in zip(vectors, sizes, strict=True):
            if (len(v), size) not in planes:
                planes[len(v), size] = np.random.default_rng([seed, len(v)]).standard_normal((*bucket_shape(size, threshold), len(v)))
            signs = planes[len(v), size] @ v > 0
            out.append(signs @ (1 << np.arange(signs.shape[1])))
        return pd.Series(out)

    kinds = nodes.select("key", "v", "label", F.size("v").alias("length"))
    sizes = kinds.groupBy("label", "length").agg(F.count("*").alias("size"))
    placed = kinds.join(sizes, ["label", "length"]).select("key", "label", "length", F.posexplode(buckets("v", "size")).alias("table", "bucket"))
    return cut_lineage(placed.select("key", F.xxhash64("label", "length", "table", "bucket").alias("group")), "buckets")


def neighbourhoods(near: DataFrame) -> DataFrame:
    """Each vector with its neighbours and those that it is a neighbour of: ``key`` and ``group``."""
    near = near.where("near is not null")
    around = near.select(F.col("u").alias("group"), F.col("v").alias("key")).union(near.select("v", "u")).union(near.select("u", "u")).distinct()
    # Those of more than GROUP members are dealt out at random; other rounds make up for split neighbours.
    around = cut_lineage(around, "neighbourhoods")
    sizes = around.groupBy("group").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("key", "group"), F.col("parts"))
    return around.join(sizes, "group").select("key", F.xxhash64("group", part).alias("group"))


def nearest_within(groups: DataFrame, nodes: DataFrame, count: int, threshold: float) -> DataFrame:
    """The ``count`` nearest others of each member of the groups: ``u``, ``v`` and ``near``.

    Rows without ``near`` join members that links hold together.
    """

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"u": [], "v": [], "near": []})]
        for _, part in pack.sort_values("key").groupby("group", sort=False):
            keys, x, own = part["key"].to_numpy(), stack(part["v"]), part["own"].to_numpy()
            near = np.round(x @ x.T, 9)  # the same for a pair in every group
            np.fill_diagonal(near, -2)
            if part["pair"].iloc[0]["i"] != part["pair"].iloc[0]["j"]:  # each block is compared within itself elsewhere
                near[own[:, None] == own] = -2
            best = np.argsort(-near, axis=1)[:, :count]
            lists = pd.DataFrame({"u": np.repeat(keys, best.shape[1]), "v": keys[best].ravel(), "near": np.take_along_axis(near, best, 1).ravel()})
            left = smallest_linked(near >= threshold - ROUNDING)
            joined = left != np.arange(len(keys))
            found += [lists[lists["near"] > -2], pd.DataFrame({"u": keys[joined], "v": keys[left[joined]], "near": np.nan})]
        return pd.concat([f for f in found if len(f)] or found)

    packed = in_blocks(groups, "group", "key", 1_000)
    return packed.join(nodes.select("key", "v"), "key").groupBy("pack").applyInPandas(compare, "u long, v long, near double")


def best_lists(found: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` nearest neighbours of each vector, and all rows without ``near``."""
    known = F.col("near").isNotNull()
    ranked = F.sort_array(F.collect_set(F.when(known, F.struct("near", "v"))), asc=False)
    joined = F.collect_set(F.when(~known, F.struct("near", "v")))
    lists = found.groupBy("u").agg(F.concat(F.slice(ranked, 1, count), joined).alias("list"))
    return cut_lineage(lists.select("u", F.inline("list")).select("u", "v", "near"), "neighbours")


def near_duplicate_vectors(df: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links of each vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row a vector."""

    @F.pandas_udf("array<double>")
    def unit(vectors: pd.Series) -> pd.Series:
        def scaled(v: np.ndarray | None) -> np.ndarray | None:
            x = np.array([] if v is None else v, dtype=float)
            largest = np.abs(x).max(initial=0)
            if not np.isfinite(largest) or largest == 0:
                return None
            return x / largest / np.linalg.norm(x / largest)

        return vectors.map(scaled)

    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), unit(vector).alias("v"))
    usable = F.col("v").isNotNull() & F.col("label").isNotNull()
    rows = cut_lineage(rows.withColumn("key", F.when(usable, F.xxhash64("label", "v"))), "vectors")
    known = rows.where("key is not null")
    nodes = cut_lineage(known.groupBy("key").agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")), "distinct-vectors")

    count, seed, near = NEIGHBOURS, 0, None
    sample = sampled_links(nodes, threshold)
    while True:
        met = nearest_within(start_buckets(nodes, threshold, seed), nodes, count, threshold)
        near = best_lists(near.union(met) if near else met, count)
        news = 1.0
        while news > FEW:
            before = near
            near = best_lists(near.union(nearest_within(neighbourhoods(near), nodes, count, threshold)), count)
            close = near.where(F.col("near") >= threshold - MARGIN)
            fresh = close.join(before.select("u", "v", F.lit(1).alias("old")), ["u", "v"], "left").groupBy("u").agg(F.max(F.col("old").isNull().cast("int")).alias("new"))
            news = fresh.agg(F.coalesce(F.avg("new"), F.lit(0.0))).first()[0]
        groups = components(near.where(F.col("near").isNull() | (F.col("near") >= threshold - MARGIN)).select(F.col("u").alias("a"), F.col("v").alias("b")))
        if recall(sample, groups) >= LEAST_RECALL:
            break
        count, seed = 2 * count, seed + 1
    counts, links = links_in_groups(nodes.select("key", "v", "copies").join(groups.withColumnRenamed("node", "key"), "key"), threshold)
    parts = components(links).withColumnRenamed("node", "key")
    placed = rows.select("vec_id", "key").join(nodes.select("key", "copies"), "key", "left").join(counts, "key", "left").join(parts, "key", "left")
    placed = placed.withColumn("part", F.coalesce("component", "key"))
    smallest = placed.where("part is not null").groupBy("part").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))
    return placed.join(smallest, "part", "left").select(
        "vec_id", n_links.alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def sampled_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """All links of some vectors: ``a`` and ``b``. The sample grows until it has enough links or is very large."""
    size = AUDITED
    while True:
        sample = nodes.orderBy(F.xxhash64("key")).limit(size).select("key", "label", "v").toPandas()
        links = cut_lineage(nodes.select("key", "label", "v").mapInPandas(_links_with(sample, threshold), "a long, b long"), "sampled-links")
        if len(sample) < size or size >= MOST_AUDITED or links.count() >= ENOUGH_LINKS:
            return links
        size *= 10


def _links_with(sample: pd.DataFrame, threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = dict(list(batch.groupby(["label", batch["v"].map(len)])))
            for kind, chosen in sample.groupby(["label", sample["v"].map(len)]):
                for start in range(0, len(chosen) if kind in others else 0, 1_000):
                    some = chosen[start : start + 1_000]
                    a, b = some["key"].to_numpy(), others[kind]["key"].to_numpy()
                    i, j = np.nonzero((stack(some["v"]) @ stack(others[kind]["v"]).T >= threshold) & (a[:, None] != b))
                    yield pd.DataFrame({"a": a[i], "b": b[j]})

    return scan


def recall(links: DataFrame, groups: DataFrame) -> float:
    """Share of the links whose two ends are in the same group."""
    one, other = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
    found = F.coalesce((F.col("group_a") == F.col("group_b")).cast("int"), F.lit(0))
    return links.join(one, "a", "left").join(other, "b", "left").agg(F.coalesce(F.avg(found), F.lit(1.0))).first()[0]


def links_in_groups(members: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Number of vectors that each one links with, and links that join what belongs together."""

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in pack.groupby("component", sort=False):
            keys, x, copies = part["key"].to_numpy(), stack(part["v"]), part["copies"].to_numpy()
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            own = part["own"].to_numpy()
            if len(np.unique(own)) > 1:  # each block is compared within itself elsewhere
                linked &= own[:, None] != own
            elif part["pair"].iloc[0]["i"] != part["pair"].iloc[0]["j"]:
                linked[:] = False
            left = smallest_linked(linked)
            has = linked.any(axis=1)
            found.append(pd.DataFrame({"a": keys[has], "b": keys[left[has]], "others": (linked @ copies)[has]}))
        return pd.concat(found)

    packed = in_blocks(members, "component", "key", 1_000)
    found = cut_lineage(packed.groupBy("pack").applyInPandas(compare, "a long, b long, others long"), "vector-links")
    return found.groupBy(F.col("a").alias("key")).agg(F.sum("others").alias("others")), found.select("a", "b")

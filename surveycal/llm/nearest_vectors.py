"""Approximate search for the vectors with the largest inner product, by balanced posting lists.

The vectors are dealt out to lists around centroids, which are fitted on a bounded sample.
A vector near the border of several lists stands in each of them, so that a search needs
few lists.  A graph of neighbouring centroids in memory leads to the lists near a vector.
A search reads the nearest list and all others that are not much farther away; how much
farther is measured, so that the lists hold the wanted share of the true nearest vectors.

Vectors are scaled to length 1 with one more component, which makes the nearest vector by
distance the one with the largest inner product.  Long lists are searched in blocks.  Equal
vectors are searched once; as only the smallest ids among equals can be found, each vector
keeps just as many ids as a search returns.

Vectors that are null or zero, hold null or non-finite components, or have another length
than most take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveycal.session import cut_lineage

FITTED = 50_000  # sampled vectors, for the centroids
LIST_SIZE, MOST_LISTS = 1_000, 8_192
ROUNDS = 8
NEIGHBOURS = 16  # of each centroid, in the graph
MOST_COPIES, COPY_RATIO = 4, 1.2  # lists of one vector, and how much farther than the nearest they may be (squared)
AUDITED = 256
RECALL = 0.95
HELD_BLOCK, ASKED_BLOCK = 5_000, 1_000
SEED = 5


def stack(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=float)


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of vectors of length 1 from centres."""
    return np.maximum(1 + (centres**2).sum(-1) - 2 * x @ centres.T, 1e-12)


@dataclass
class Lists:
    """Centroids of the posting lists, and for each the nearest others."""

    centres: np.ndarray
    graph: np.ndarray
    longest: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Vectors to be found, at length 1 with one more component."""
        x = x / self.longest
        return np.hstack([x, np.sqrt(np.maximum(1 - (x**2).sum(1, keepdims=True), 0))])

    def nearest(self, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` lists nearest to each vector and their distances, found by walking the graph."""
        size, every = len(self.centres), np.arange(len(x))[:, None]
        width = min(size, max(2 * count, NEIGHBOURS))
        landmarks = np.arange(0, size, max(1, int(size**0.5)))
        near = distances(x, self.centres[landmarks])
        first = np.argsort(near, axis=1)[:, :width]
        found, near = landmarks[first], np.take_along_axis(near, first, 1)
        short = ((0, 0), (0, width - found.shape[1]))
        found, near = np.pad(found, short, constant_values=-1), np.pad(near, short, constant_values=np.inf)
        visited = found < 0
        while not visited.all():
            going = np.flatnonzero(~visited.all(axis=1))
            step = np.where(visited[going], np.inf, near[going]).argmin(axis=1)
            visited[going, step] = True
            more = self.graph[found[going, step]]
            away = 1 + (self.centres[more] ** 2).sum(-1) - 2 * np.einsum("id,ijd->ij", x[going], self.centres[more])
            away[(more[:, :, None] == found[going][:, None, :]).any(axis=2)] = np.inf
            both, lists = np.hstack([near[going], np.maximum(away, 1e-12)]), np.hstack([found[going], more])
            done = np.hstack([visited[going], ~np.isfinite(away)])
            best = np.argpartition(both, width - 1, axis=1)[:, :width]
            near[going], found[going], visited[going] = (np.take_along_axis(a, best, 1) for a in (both, lists, done))
            visited |= ~np.isfinite(near)
        order = np.argsort(near, axis=1)[:, :count]
        return found[every, order], near[every, order]


def fit_lists(sample: np.ndarray, total: int, longest: float) -> Lists:
    """Balanced centroids for ``total`` vectors, from a sample of them."""
    lists = Lists(np.empty((0, 0)), np.empty((0, 0)), longest)
    x, rng = lists.scaled(sample), np.random.default_rng(SEED)
    count = int(np.clip(total // LIST_SIZE, 1, min(MOST_LISTS, max(1, len(x) // 4))))
    centres = x[rng.choice(len(x), count, replace=False)]
    for _ in range(ROUNDS):
        home = np.concatenate([distances(part, centres).argmin(axis=1) for part in np.array_split(x, len(x) // 2_000 + 1)])
        sizes = np.bincount(home, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        # Centroids of very small lists go to the largest ones.
        small = np.flatnonzero(sizes < sizes.mean() / 4)
        crowded = np.flatnonzero(sizes[home] > 2 * sizes.mean())
        moved = min(len(small), len(crowded))
        centres[small[:moved]] = x[rng.choice(crowded, moved, replace=False)] if moved else centres[:0]
    near = min(count, NEIGHBOURS + 1)
    graph = [np.argsort(((part**2).sum(1) - 1)[:, None] + distances(part, centres), axis=1)[:, :near] for part in np.array_split(centres, count // 1_000 + 1)]
    return Lists(centres, np.concatenate(graph), longest)


def distinct_vectors(rows: DataFrame, count: int) -> DataFrame:
    """Each vector once, with its ``count`` smallest ids."""
    place = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    kept = rows.withColumn("place", place).where(F.col("place") <= count)
    return kept.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def key_of(vector: Column) -> Column:
    return F.concat_ws(":", F.xxhash64(vector), F.xxhash64(F.lit(SEED), vector))


def best_of(scores: np.ndarray, low: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest scores in each row; among equal ones, those with the smallest ids."""
    if scores.shape[1] > 4 * count:
        least = -np.partition(-scores, count, axis=1)[:, count]
        width = int((scores >= least[:, None]).sum(axis=1).max())
        some = np.argpartition(-scores, min(width, scores.shape[1]) - 1, axis=1)[:, :width]
    else:
        some = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    order = np.lexsort((low[some], -np.take_along_axis(scores, some, 1)), axis=1)[:, :count]
    return np.take_along_axis(some, order, 1)


def needed_ratio(queries: np.ndarray, nodes: DataFrame, lists: Lists, count: int) -> tuple[float, int]:
    """How much farther than the nearest list others must be searched, and how many lists that makes at most.

    Some queries are compared with all vectors, to see which lists hold the true nearest ones.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": [], "score": [], "lists": []})
        for batch in batches:
            scores = queries @ stack(batch["v"]).T
            top = best_of(scores, np.arange(len(batch)), count)
            found = pd.DataFrame({"query": np.repeat(np.arange(len(queries)), top.shape[1]), "score": np.take_along_axis(scores, top, 1).ravel()})
            best = pd.concat([best, found.assign(lists=batch["lists"].to_numpy()[top.ravel()])] if len(best) else [found.assign(lists=batch["lists"].to_numpy()[top.ravel()])])
            best = best.sort_values("score", ascending=False).groupby("query").head(count)
        yield best

    found = nodes.select("v", "lists").mapInPandas(compare, "query int, score double, lists array<int>")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    found = found.withColumn("place", place).where(F.col("place") <= count).toPandas()
    away = distances(directions(queries), lists.centres)
    away = away / away.min(axis=1, keepdims=True)
    needed = [away[query, near].min() for query, near in zip(found["query"], found["lists"], strict=True)]
    ratio = float(np.quantile(needed, RECALL)) * (1 + 1e-9)
    return ratio, int((away <= ratio).sum(axis=1).max())


def directions(x: np.ndarray) -> np.ndarray:
    """Queries at length 1; their added component is zero."""
    return np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))])


def search_lists(nodes: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """The ``count`` best vectors for each query in every list that it reads: ``key``, ``score`` and ``ids``.

    Both sides of a list are dealt out in blocks, and each task compares two blocks.
    """
    held = nodes.select("v", "ids", F.explode("lists").alias("list"))
    asked = wanted.select("key", "v", F.explode("lists").alias("list"))
    blocks = held.groupBy("list").agg(F.ceil(F.count("*") / HELD_BLOCK).cast("int").alias("held"))
    blocks = F.broadcast(blocks.join(asked.groupBy("list").agg(F.ceil(F.count("*") / ASKED_BLOCK).cast("int").alias("asked")), "list"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(blocks, "list").withColumn(f"{own}_block", F.pmod(F.xxhash64("v"), F.col(own)).cast("int"))
        return rows.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def compare(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"key": [], "score": [], "ids": []})
        x, q, low = stack(held["v"]), stack(asked["v"]), held["ids"].map(lambda ids: ids[0]).to_numpy()
        top = best_of(q @ x.T, low, count)
        # Summed up alike for a pair in every list, so that it has one score.
        scores = np.concatenate([(x[places] * one).sum(axis=1) for one, places in zip(q, top, strict=True)])
        return pd.DataFrame({"key": np.repeat(asked["key"].to_numpy(), top.shape[1]), "score": scores, "ids": held["ids"].to_numpy()[top.ravel()]})

    on = ["list", "held_block", "asked_block"]
    left, right = dealt(held, "held", "asked").select(*on, "v", "ids"), dealt(asked, "asked", "held").select(*on, "v", "key")
    return left.groupBy(*on).cogroup(right.groupBy(*on)).applyInPandas(compare, "key string, score double, ids array<long>")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the columns of ``vectors``.  A query doesn't find its own id; among
    equal scores the smaller id comes first.
    """
    empty = queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull())
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return empty
    one_length = F.size("v") == length["length"]
    nodes = cut_lineage(distinct_vectors(rows.where(one_length), count + 1), "vectors")
    asked = queries.select(F.col(vec_id).alias("query_id"), F.col(vector).alias("v")).where(usable(F.col("v")) & F.col("query_id").isNotNull() & one_length)
    asked = asked.distinct().withColumn("key", key_of(F.col("v")))
    wanted = cut_lineage(asked.groupBy("key").agg(F.first("v").alias("v")), "queries")

    def sampled(rows: DataFrame, most: int) -> np.ndarray:
        return stack(rows.select("v").orderBy(F.xxhash64("v"), "v").limit(most).toPandas()["v"])

    audited = sampled(wanted, AUDITED)
    if not len(audited):
        return empty
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    total, longest = nodes.agg(F.count("*"), F.max(norm)).first()
    lists = nodes.sparkSession.sparkContext.broadcast(fit_lists(sampled(nodes, FITTED), total, longest))

    @F.pandas_udf("array<int>")
    def homes(v: pd.Series) -> pd.Series:
        near, away = lists.value.nearest(lists.value.scaled(stack(v)), MOST_COPIES)
        return pd.Series([n[a <= COPY_RATIO * a[0]] for n, a in zip(near, away, strict=True)])

    nodes = cut_lineage(nodes.withColumn("lists", homes("v")), "homes")
    ratio, most = needed_ratio(audited, nodes, lists.value, count + 1)

    @F.pandas_udf("array<int>")
    def reads(v: pd.Series) -> pd.Series:
        near, away = lists.value.nearest(directions(stack(v)), most)
        return pd.Series([n[a <= ratio * a[0]] for n, a in zip(near, away, strict=True)])

    found = search_lists(nodes, wanted.withColumn("lists", reads("v")), count + 1)
    # A vector found in several lists has the same place each time.
    place = F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("score"), F.col("ids")[0]))
    found = found.withColumn("place", place).where(F.col("place") <= count + 1)
    best = F.collect_set(F.struct((-F.col("score")).alias("low"), "ids"))
    answers = asked.select("query_id", "key").join(found.groupBy("key").agg(best.alias("best")), "key")
    every = F.flatten(F.transform("best", lambda b: F.transform(b["ids"], lambda i: F.struct(b["low"].alias("low"), i.alias("id")))))
    others = F.slice(F.sort_array(F.filter(every, lambda e: e["id"] != F.col("query_id"))), 1, count)
    ranked = answers.select("query_id", F.posexplode(others).alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias("vec_id"), (-F.col("found.low")).alias("score"))

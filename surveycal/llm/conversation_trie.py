"""A prefix trie of conversations, built by peeling off their last turns.

Conversations that begin with the same turns share the nodes of those turns.  The trie
shows how much of a corpus is such shared beginnings, which a model need read only once.

Conversations are compared by the digests of their turns and sorted by them, so that all
conversations below one node are neighbours.  Each task then works on chunks of neighbours,
from the greatest depth down to the root: conversations that end at a depth join the nodes
that are left from below, the last turn is stripped, and nodes with the same beginning
become one.  A node is complete, with its sums, as soon as it is reached.

Only nodes on the way to the first or the last conversation of a chunk can have members in
other chunks.  Their sums are passed on, and one more peeling over just these ways
completes them.  A popular first turn thus never gathers its conversations in one task.

A conversation without turns belongs to the root.  Repeated turns count each time; turns
with the same number stand in order of role and text beginning.  A conversation's digests
are held together, 16 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.functions.aggregates import broadcast_if_small
from surveycal.session import cut_lineage

DIGEST_BYTES = 16
IDS_A_PIECE = 50_000
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()
NONE = np.iinfo(np.int64).max  # stands for a missing id, so that the smallest id is the smallest number

# What is added up for a node: its members, the smallest of them, its children, and leaves and saved words below it.
SUMS = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"]
N, LOW, CHILDREN, LEAVES, SAVED = range(5)
PEELED = f"kind string, depth long, {' long, '.join(SUMS)} long, ends_sha256 string, parent long, way long, parent_depth long, path binary, words array<long>"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order: ``conv_id`` and ``turns`` with their digests and numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("begin"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words")))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def merge_copies(batches: Iterator[pd.DataFrame], chunk_turns: int) -> Iterator[pd.DataFrame]:
    """One row for each distinct conversation, with a digest of the ids of its copies, in chunks of bounded size."""
    rows, turns = [], 0

    def chunk() -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["path", "words", "n_convs", "conv_id", "ends"])
        return out.assign(ends_sha256=[e.hexdigest() for e in out["ends"]], depth=out["words"].map(len), n_children=0, n_leaves=0, saved_tokens=0)

    for batch in batches:
        for path, words, ids, count, low in zip(*(batch[c] for c in ["path", "words", "ids", "count", "low"]), strict=True):
            if rows and rows[-1][0] == path:
                rows[-1][2] += count
                rows[-1][4].update(b"," + ids.encode())
                continue
            if turns >= chunk_turns:
                yield chunk()
                rows, turns = [], 0
            rows.append([path, words, count, low, hashlib.sha256(ids.encode())])
            turns += len(words) + 1
    if rows:
        yield chunk()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations share from their beginning."""
    size = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differ.argmax() if differ.any() else size) // DIGEST_BYTES


def peel(entries: pd.DataFrame, first_way: int | None = None) -> pd.DataFrame:
    """Peel the last turns off neighbouring conversations, from the greatest depth to the root.

    ``entries`` add sums to the node at a ``depth`` on a ``way``; one entry of each way
    holds its ``path`` and ``words``.  With ``first_way``, nodes on the first and the last
    way may go on elsewhere: their sums come back as ``open`` entries of two new ways, and
    their children name the way and depth of the parent.  Without it all nodes are complete,
    and ``parent`` rows tell which node each entry belongs to.
    """
    ways = entries[entries["path"].notna()].sort_values("path")
    paths, lengths = ways["path"].tolist(), ways["words"].map(len).to_numpy()
    shared = np.array([-1, *(shared_turns(a, b) for a, b in pairwise(paths))])
    words, begins = np.concatenate([*ways["words"], [0]]).astype(np.int64), np.cumsum(lengths) - lengths
    rows = pd.Series(np.arange(len(ways)), index=ways["way"]).reindex(entries["way"]).to_numpy()
    depths, sums, ends = entries["depth"].to_numpy(), entries[SUMS].to_numpy(np.int64), entries["ends_sha256"].to_numpy(object)
    borders = [] if first_way is None else sorted({0, len(ways) - 1})
    for row in borders:  # both borders take part at every depth
        count = lengths[row] + 1
        rows, depths = np.append(rows, np.full(count, row)), np.append(depths, np.arange(count))
        sums, ends = np.vstack([sums, np.tile([0, NONE, 0, 0, 0], (count, 1))]), np.append(ends, np.full(count, NO_ENDS, object))
    by_depth = np.argsort(depths, kind="stable")
    limits = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))

    out, unset = [], {"parent": NONE, "way": -1, "parent_depth": -1, "path": None, "words": None}

    def emit(kind: str, depth: int, sums: np.ndarray, ends: np.ndarray, **more: object) -> None:
        if len(sums):
            out.append(pd.DataFrame(dict(zip(SUMS, sums.T, strict=True)) | {"kind": kind, "depth": depth, "ends_sha256": ends} | unset | more))

    at, below, below_ends = np.empty(0, np.int64), np.empty((0, len(SUMS)), np.int64), np.empty(0, object)
    for depth in range(depths.max(), -1, -1):
        ended = by_depth[limits[depth] : limits[depth + 1]]
        children = below.copy()
        children[:, CHILDREN] = 1
        row, added = np.concatenate([at, rows[ended]]), np.vstack([children, sums[ended]])
        order = np.argsort(row, kind="stable")
        row, added = row[order], added[order]
        # Neighbours that share fewer turns than this depth belong to different nodes.
        new = np.append(True, (row[1:] != row[:-1]) & (shared[row[1:]] < depth))
        starts, node = np.flatnonzero(new), np.empty(len(row), np.int64)
        node[order] = np.cumsum(new) - 1
        total = np.add.reduceat(added, starts)
        total[:, LOW] = np.minimum.reduceat(added[:, LOW], starts)
        total_ends = np.full(len(starts), NO_ENDS, object)
        known = ends[ended] != NO_ENDS
        total_ends[node[len(at) :][known]] = ends[ended][known]

        ways_on = np.full(len(starts), -1)
        for side, border in reversed(list(enumerate(borders))):
            if lengths[border] >= depth:
                ways_on[-1 if side else 0] = first_way + side
        parent = node[: len(at)]
        is_open = ways_on >= 0
        emit("node", depth + 1, below, below_ends, parent=np.where(is_open[parent], NONE, total[parent, LOW]), way=ways_on[parent], parent_depth=depth)
        for side, border in enumerate(borders):
            if lengths[border] >= depth:
                own = np.flatnonzero(ways_on == first_way + side)  # none if both borders are in one node
                path = {"path": [paths[border]], "words": [ways["words"].iloc[border]]} if depth == lengths[border] else {}
                of_border = (total[own], total_ends[own]) if len(own) else (np.array([[0, NONE, 0, 0, 0]]), np.array([NO_ENDS], object))
                emit("open", depth, *of_border, way=first_way + side, **path)
        if first_way is None:
            emit("parent", depth, total[node[len(at) :]], ends[ended], way=entries["way"].to_numpy()[ended])

        total[:, LEAVES] = np.where(total[:, CHILDREN] == 0, 1, total[:, LEAVES])
        if depth:
            total[:, SAVED] += (total[:, N] - 1) * words[begins[row[starts]] + depth - 1]
        at, below, below_ends = row[starts][~is_open], total[~is_open], total_ends[~is_open]
    emit("node", 0, below, below_ends)
    return pd.concat(out)


def peel_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if entries := list(batches):
        yield peel(pd.concat(entries, ignore_index=True))


def prefix_trie(lists: DataFrame, chunk_turns: int = 500_000) -> DataFrame:
    """The nodes of the trie over ``lists`` of turns, as :func:`turn_lists` gives them.

    A node is named by its smallest member, ``conv_id``, and its ``depth``.  ``saved_tokens``
    counts the words that need not be read again below it: for each node the words of its
    last turn, once for every member but one.  ``ends_sha256`` is the digest of the ids
    of the conversations that end there, in order and joined by commas.  A task holds
    ``chunk_turns`` turns at a time.
    """

    def peel_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        way = TaskContext.get().partitionId() << 33
        for chunk in merge_copies(batches, chunk_turns):
            yield peel(chunk.assign(way=np.arange(len(chunk))), way)
            way += 2

    digests = F.array_join(F.transform("turns", lambda t: t["digest"]), "")
    words = F.transform("turns", lambda t: t["words"].cast("long"))
    paths = lists.select("conv_id", F.unhex(digests).alias("path"), words.alias("words"), F.expr(f"conv_id div {IDS_A_PIECE}").alias("piece"))
    copies = paths.groupBy("path", "piece").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("words").alias("words"))
    copies = copies.repartitionByRange("path").sortWithinPartitions("path", "piece")
    copies = copies.select("path", "words", F.array_join("ids", ",").alias("ids"), F.size("ids").alias("count"), F.col("ids")[0].alias("low"))

    peeled = cut_lineage(copies.mapInPandas(peel_ranges, PEELED), "trie")
    # Two ways for every chunk of turns are few enough for one task.
    top = cut_lineage(peeled.where("kind = 'open'").repartition(1).mapInPandas(peel_borders, PEELED), "trie_top")
    parents = top.where("kind = 'parent' and n_children > 0").select("way", F.col("depth").alias("parent_depth"), F.col("conv_id").alias("found"))
    nodes = peeled.where("kind = 'node'")
    below_borders = nodes.where("way >= 0").join(broadcast_if_small(parents), ["way", "parent_depth"])
    complete = nodes.where("way < 0").unionByName(top.where("kind = 'node'")).unionByName(below_borders.withColumn("parent", F.col("found")).drop("found"))
    return complete.select("conv_id", "depth", F.when(F.col("parent") < NONE, F.col("parent")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

"""Near-duplicate documents: MinHash bands, odd sketches and an exact check.

1. Each text becomes its set of distinct word shingles.  Texts with equal sets
   count as one from here on, so copies cost nothing more.
2. MinHash samples of a set are cut into bands.  Sets that share a band are
   candidates.
3. The samples are also folded into an odd sketch: a bitmap in which every sample
   flips one bit.  The number of bits in which two sketches differ estimates how
   similar their sets are, and candidates that are clearly too different stop
   there.  What the others hold together forms a group, so pages that only share
   boilerplate don't end up in one.
4. Groups are compared on their full sets.

Groups are compared in blocks of bounded size, and a block reports only the links
that join its parts, never all pairs.  Two sets whose similarity is just at the
threshold are missed with a chance of about one in a million, nearly all of it by
the bands.  That holds for thresholds of 80 % and more; lower ones miss more.

Null texts and texts without words have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.llm.graph import components, in_blocks
from surveycal.llm.words import hashed_texts, mix, run_hashes
from surveycal.session import cut_lineage

SHINGLE = 5
ROWS = 5
BANDS, MORE_BANDS = 24, 35  # for thresholds of 85 % and more, and for lower ones
SKETCHED = 120
SKETCH_BITS = 1024
BLOCK = 1_000
# An estimate is off by about 0.035.  With this slack the sketches lose fewer pairs than the bands at 0.85 (2 in 10 million), and about as few at 0.80.
SLACK = 0.2

_draw = np.random.default_rng(20)
SLOPES = _draw.integers(0, 1 << 32, size=MORE_BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
SHIFTS = _draw.integers(0, 1 << 32, size=MORE_BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle."""
    for words in hashed_texts(texts, lower=True):
        yield np.unique(run_hashes(words, min(SHINGLE, max(len(words), 1))))


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def samples(shingles: np.ndarray, count: int = SKETCHED) -> np.ndarray:
    """The first MinHash samples of a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), 1000):
        np.minimum(least, (short[start : start + 1000, None] * SLOPES[:count] + SHIFTS[:count]).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    bands = least.reshape(-1, ROWS).astype(np.uint64)
    total = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        total = mix(total + column)
    return total.astype(np.int64)


def odd_sketch(least: np.ndarray) -> bytes:
    """A bitmap in which each sample flips one bit."""
    places = mix(least.astype(np.uint64) + (np.arange(len(least), dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) % 2 == 1).tobytes()


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of the sets behind sketches, given as rows of 64-bit words."""
    differing = np.bitwise_count(sketch ^ others).sum(axis=-1)
    left = np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS * np.log(left) / (4 * SKETCHED)


def most_differing(percent: int) -> int:
    """The number of bits in which the sketches of two sets may differ before the sets count as clearly too different."""
    return int(SKETCH_BITS / 2 * (1 - np.exp(4 * SKETCHED * (percent / 100 - SLACK - 1) / SKETCH_BITS)))


def sketch_links(keys: np.ndarray, sketches: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join what belongs together judging by the sketches, given as rows of 64-bit words."""
    part, found = np.arange(len(keys)), []
    for i in range(len(keys)):
        near = np.bitwise_count(sketches[i] ^ sketches[i + 1 :]).sum(axis=1) <= most
        for other in np.unique(part[i + 1 :][near]):
            if other != part[i]:
                found.append((int(keys[i]), int(keys[other])))
                part[part == other] = part[i]
    return found


def links_within(keys: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join what belongs together among the given sets, confirmed on the full sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat := np.concatenate(sets), kind="stable")
    holders, ranked = owner[order], flat[order]
    part = np.arange(len(sets))
    found = []
    for i in range(len(sets)):
        later = np.arange(i + 1, len(sets))
        close = later[(part[later] != part[i]) & (estimated_similarity(sketches[i], sketches[later]) >= percent / 100 - SLACK)]
        if not len(close):
            continue
        first, last = np.searchsorted(ranked, sets[i], "left"), np.searchsorted(ranked, sets[i], "right")
        counts = last - first
        places = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        shared = np.bincount(holders[places], minlength=len(sets))[close]
        for j in close[100 * shared >= percent * (sizes[i] + sizes[close] - shared)]:
            if part[i] != part[j]:
                found.append((int(keys[i]), int(keys[j])))
                part[part == part[j]] = part[i]
    return found


def near_duplicates(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate class of each row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``row_key`` and ``chosen``.

    Texts are linked if their shingle sets overlap by ``percent`` of their union
    or more.  ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the rows with that id.  Null ids are passed over unless a class has no other.
    ``row_key`` is the hash of id and text, and ``chosen`` marks one such key a class,
    also where ids repeat or are null.
    """

    n_samples = ROWS * (BANDS if percent >= 85 else MORE_BANDS)

    @F.pandas_udf("n long, key long, bands array<long>, sketch array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for shingles in shingle_sets(texts):
                least = samples(shingles, n_samples)
                rows.append((len(shingles), set_key(shingles), band_keys(least), np.frombuffer(odd_sketch(least[:SKETCHED]), dtype=np.int64)) if len(shingles) else (0, 0, [], []))
            yield pd.DataFrame(rows, columns=["n", "key", "bands", "sketch"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = cut_lineage(rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), sign("text").alias("s")).select("doc_id", "row_key", "s.*"), "signatures")
    distinct = signed.where("n > 0").groupBy("key").agg(F.min("row_key").alias("row_key"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    candidates = components(likely_links(distinct, most_differing(percent)))
    links = cut_lineage(_confirmed(rows, distinct.select("key", "row_key"), candidates, percent), "near-duplicates")
    # Equal sets share a key, so a class is a component of keys.
    classes = signed.select("doc_id", "row_key", "n", "key").join(components(links).withColumnRenamed("node", "key"), "key", "left")
    classes = classes.withColumn("class", F.coalesce("component", "key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key")).alias("first")
    smallest = classes.where("n > 0").groupBy("class").agg(first)
    component = F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return classes.join(smallest, "class", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        "row_key",
        ((F.col("n") == 0) | (F.col("row_key") == F.col("first.row_key"))).alias("chosen"),
    )


def likely_links(distinct: DataFrame, most: int) -> DataFrame:
    """Links between sets that share a band and whose sketches differ in at most ``most`` bits.

    Each set is first held against the smallest key of its band.  Only bands in
    which some set is too far from that one have their other pairs compared.
    """
    banded = distinct.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a < last").drop("last")
    placed = cut_lineage(banded.join(shared, "band").where("a < key"), "bands")
    sketches = distinct.select("key", "sketch")
    differing = F.aggregate(F.zip_with("sketch", "first", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    pairs = placed.select("a", "key").distinct().join(sketches, "key").join(sketches.toDF("a", "first"), "a")
    pairs = cut_lineage(pairs.select("a", "key", (differing <= most).alias("near")), "band-pairs")
    mixed = placed.join(pairs.where("not near"), ["a", "key"], "left_semi").select("band").distinct()
    members = placed.join(mixed, "band", "left_semi")
    members = cut_lineage(members.select("band", "key").union(members.select("band", "a").distinct()), "mixed-bands")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, part in group.drop_duplicates(["band", "key"]).groupby("band", sort=False):
            links += sketch_links(part["key"].to_numpy(), np.stack(part["sketch"].to_list()), most)
        return pd.DataFrame(links, columns=["a", "key"], dtype="int64")

    blocks = in_blocks(members, "band", "key", BLOCK).select("pack", "band", "key").join(sketches, "key")
    return pairs.where("near").select("a", F.col("key").alias("b")).union(blocks.groupBy("pack").applyInPandas(compare, "a long, key long"))


def _confirmed(rows: DataFrame, distinct: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links between the distinct sets of each candidate group."""
    groups = cut_lineage(candidates.join(distinct.withColumnRenamed("key", "node"), "node"), "candidates")
    placed = in_blocks(groups, "component", "node", BLOCK)
    wanted = placed.groupBy("row_key", "node", "component").agg(F.collect_list("pack").alias("packs"))

    @F.pandas_udf("key long, sketch binary, shingles binary")
    def full_set(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [s for s in shingle_sets(texts)]
            yield pd.DataFrame({"key": [set_key(s) for s in sets], "sketch": [odd_sketch(samples(s)) if len(s) else b"" for s in sets], "shingles": [s.tobytes() for s in sets]})

    # The join type is fixed so that texts move in the same way at every size.
    keyed = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = keyed.join(wanted.hint("merge"), "row_key").select("component", "packs", full_set("text").alias("s"))
    members = found.select("component", "s.*", F.explode("packs").alias("pack"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, part in group.drop_duplicates("key").groupby("component", sort=False):
            if len(part) > 1:
                sets = [np.frombuffer(s, dtype=np.uint64) for s in part["shingles"]]
                sketches = np.frombuffer(b"".join(part["sketch"]), dtype=np.uint64).reshape(len(part), -1)
                links += links_within(part["key"].to_numpy(), sets, sketches, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.groupBy("pack").applyInPandas(compare, "a long, b long")

"""Approximate nearest vectors against a comparison with all of them."""

import numpy as np

from surveycal.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, key int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in vectors], SCHEMA)


def test_finds_nearly_all_nearest_vectors_with_exact_scores(spark):
    rng = np.random.default_rng(3)
    # Clusters of vectors of very different lengths, so that the largest product isn't the nearest direction.
    x = (rng.normal(size=(60, 12))[rng.integers(60, size=6_000)] + 0.4 * rng.normal(size=(6_000, 12))) * rng.lognormal(sigma=0.5, size=(6_000, 1))
    x = x.astype(np.float32)
    vectors = table(spark, [(i, v.tolist()) for i, v in enumerate(x)]).repartition(4)
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    assert len(found) == 300 * 10
    products = x.astype(float) @ x.T.astype(float)
    np.fill_diagonal(products, -np.inf)
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        assert rows["rank"].tolist() == list(range(1, 11))
        assert np.allclose(rows["score"], products[query, rows["vec_id"]], rtol=1e-12) and rows["score"].is_monotonic_decreasing
        hits += len(set(rows["vec_id"]) & set(np.argsort(-products[query])[:10]))
    assert hits / len(found) >= 0.95


def test_copies_ties_and_unusable_vectors(spark):
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [1.0, None]), (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]), (106, [1.0, 2.0, 3.0])]
    vectors = table(spark, [(i, [1.0, 0.0]) for i in range(50)] + [(60, [0.5, 9.0]), (61, [2.0, 0.0]), (61, [2.0, 0.0])] + odd)
    found = nearest_vectors(vectors, vectors.where("vec_id in (0, 3, 61, 100, 102)"), 4).collect()
    got = {q: [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in {r["query_id"] for r in found}}
    assert got == {
        0: [(61, 2.0), (1, 1.0), (2, 1.0), (3, 1.0)],
        3: [(61, 2.0), (0, 1.0), (1, 1.0), (2, 1.0)],
        61: [(0, 2.0), (1, 2.0), (2, 2.0), (3, 2.0)],
    }


def test_fewer_candidates_than_wanted_and_empty_tables(spark):
    two = table(spark, [(1, [1.0]), (2, [3.0])])
    assert [tuple(r) for r in nearest_vectors(two, two.where("vec_id = 1")).collect()] == [(1, 1, 2, 3.0)]
    assert nearest_vectors(two.limit(0), two).count() == 0
    assert nearest_vectors(two, two.limit(0)).count() == 0

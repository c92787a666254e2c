"""Merkle proofs against a tree that is built node by node, on small made-up rows."""

import hashlib

from pyspark.sql import functions as F

from surveycal.llm import merkle

SCHEMA = "doc_id long, source string, text string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root over some digests, and what stands left and right of each one's way to it."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16 :][:16]
            proofs[i].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
            at[i] = place // 16
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted([r for r in rows if r[1] == s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))) for s in sources]
    trees = [tree([leaf(*r[:3]) for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(r[0]), leaf(*r[:3]), subroot, root, proof + top)
        for group, (subroot, proofs), top in zip(groups, trees, tops, strict=True)
        for r, proof in zip(group, proofs, strict=True)
    )


def proven(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    return merkle.prove(leaves)


def test_proofs_equal_those_of_a_tree_built_node_by_node(spark):
    # One large source, sources of one row, a null and an empty source, null ids and texts, repeated rows, a long text.
    rows = [(i, "big", f"text {i}", 1) for i in range(600)]
    rows += [(1000 + i, f"source {i}", "x", 1) for i in range(40)]
    rows += [(2000, None, None, None), (2001, None, "é" * 50_000, 0), (2002, "", "", 0), (None, "big", None, 0), (7, "big", "text 7", 1)]
    found = proven(spark, rows)
    assert found.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect())
    assert got == expected(rows)


def test_a_proof_leads_only_its_own_row_to_the_root(spark):
    found = proven(spark, [(i, f"s{i % 3}", "Text", 0) for i in range(50)])
    changed = merkle.row_digest("doc_id", "source", F.lower("text"))
    folded = found.select((merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("own"), (merkle.fold(changed, F.col("proof")) == F.col("root")).alias("other"))
    assert {tuple(r) for r in folded.collect()} == {(True, False)}


def test_a_single_row_is_the_root_and_an_empty_table_has_none(spark):
    [row] = proven(spark, [(1, "a", "b", 0)]).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    none = proven(spark, [])
    assert none.count() == 0 and none.columns[-3:] == ["subroot", "root", "proof"]

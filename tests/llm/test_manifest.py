"""The manifest against a plain version of itself, on small rows made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from matchlake.llm import manifest

H = lambda *texts: sha256("".join(texts).encode()).hexdigest()
SCHEMA = "id long, tree string, text string, place string, node long"


def plain(rows, changed):
    """Every row's leaf, subroot, root, proof and the root that the changed row leads to."""
    def leaf(row):
        return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def climb(nodes, paths):
        """`paths`: for each node, the proofs that pass through it."""
        while len(nodes) > 1:
            runs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
            for run in runs:
                for k in run:
                    for path in paths[k]:
                        path.append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
            paths = [[path for k in run for path in paths[k]] for run in runs]
            nodes = [H(*(nodes[k] for k in run)) for run in runs]
        return nodes[0], paths[0]

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    tops, through, proofs = [], [], {}
    for tree in sorted(trees, key=lambda t: (t is not None, (t or "").encode())):
        ordered = sorted(trees[tree], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        paths = [[[]] for _ in ordered]
        mine = [p[0] for p in paths]
        top, passing = climb([leaf(r) for r in ordered], paths)
        tops.append(top)
        through.append(passing)
        proofs[tree] = (top, ordered, mine)
    root, _ = climb(tops, through)
    out = []
    for top, ordered, mine in proofs.values():
        for row, path in zip(ordered, mine):
            node = leaf(changed(row))
            for left, right in path:
                node = H(*left, node, *right)
            out.append((row[0], leaf(row), top, root, H(*(n for left, right in path for n in left + right)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 2, 10])
def test_manifest_matches_a_plain_version(spark, height):
    rng = random.Random(height)
    rows = [(k, rng.choice([None, "", "a", "b", "é", "z"]), rng.choice([None, "", "ü" * k, "x"]), "extra", 1)
            for k in range(60)]
    rows += [rows[3], rows[3], (None, "a", "no id", "extra", 1), (7, "a", "same id", "extra", 1), (99, "alone", "x", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.manifest(docs, ["id", "tree", "text"], "tree", "id", {"text": changed}, height)
    expected = plain([r[:3] for r in rows], lambda r: (*r[:2], r[2] + "!") if r[0] is not None and r[0] % 3 == 0 and r[2] is not None else r)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    assert {r[-1] for r in expected} == {True, False}


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a", None, None, None)], SCHEMA)
    row = manifest.manifest(one, ["id", "text"], "tree", "id").first()
    assert row.leaf == row.subroot == row.root == H("1:1-") and row.proof_sha256 == H() and row.verified
    assert manifest.manifest(one.limit(0), ["id", "text"], "tree", "id").count() == 0

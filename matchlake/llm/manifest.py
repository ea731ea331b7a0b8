"""A Merkle manifest of a table: one root for all rows, and a proof for each row.

Every row is a leaf.  The leaves of each tree (the rows that share a value, say a language) are
hashed two by two up to one node, and these nodes in turn up to the root.  A superblock is a run of
1,024 nodes under one node ten levels up, so its inside can be hashed apart from all others.  Only
the superblocks' own nodes are hashed further, again in superblocks.  Then each superblock's leaves
meet the nodes outside it that their proofs need.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.ranking import ranked
from matchlake.operators.joins import bounded
from matchlake.sources.workspace import work_folder, written

HEIGHT = 10


def digest(*texts: str) -> str:
    """Lower-case hex SHA-256 of the texts one after another."""
    return sha256("".join(texts).encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """Hash of a row: each field as '-' if null, else its length in bytes, ':' and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _levels(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """The nodes of a superblock level by level, up to its own node; `nodes` are the lowest."""
    nodes = nodes.sort_values("place")
    size = int(nodes["size"].iloc[0])
    levels = [nodes["node"].tolist()]
    for _ in range(min(height, (size - 1).bit_length())):
        low = levels[-1]
        levels.append([digest(*low[k:k + 2]) for k in range(0, len(low), 2)])
    return levels


def _siblings(levels: list[list[str]], k: int) -> Iterator[str]:
    """What node `k` is hashed with at each level: '<' or '>' for its side, then the node; '' if alone."""
    for nodes in levels[:-1]:
        other = k ^ 1
        yield ("<" if k & 1 else ">") + nodes[other] if other < len(nodes) else ""
        k >>= 1


def folded(leaf: str, steps: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for step in steps:
        leaf = digest(step[1:], leaf) if step[:1] == "<" else digest(leaf, step[1:])
    return leaf


def _block(nodes: DataFrame, height: int) -> Column:
    return F.shiftright(nodes["place"], height).alias("block")


def _superblock_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """The node above each superblock, numbered like the superblocks of its tree."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        place, size = int(block["place"].iloc[0]), int(block["size"].iloc[0])
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "node": _levels(block, height)[-1],
                             "place": place >> height, "size": ((size - 1) >> height) + 1})

    return nodes.groupBy("tree", _block(nodes, height)).applyInPandas(reduce, "tree string, node string, place long, size long")


def _paths(nodes: DataFrame, largest: int, height: int, folder: str) -> DataFrame:
    """(tree, place, steps, top): each node's siblings up to the top of its tree, and that top.

    `largest` is the number of nodes in the largest tree.
    """
    if largest <= 1:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("steps"), F.col("node").alias("top"))
    folder = f"{folder}/above"
    outer = _paths(written(_superblock_nodes(nodes, height), f"{folder}/nodes"), ((largest - 1) >> height) + 1, height, folder)

    def climb(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        levels, beyond = _levels(block, height), list(above["steps"].iloc[0])
        places = sorted(block["place"])
        return pd.DataFrame({"tree": block["tree"].iloc[0], "place": places,
                             "steps": [[*_siblings(levels, k), *beyond] for k in range(len(places))],
                             "top": above["top"].iloc[0]})

    return nodes.groupBy("tree", _block(nodes, height)).cogroup(outer.groupBy("tree", "place")) \
        .applyInPandas(climb, "tree string, place long, steps array<string>, top string")


def manifest(docs: DataFrame, fields: list[str], tree_column: str, id_column: str,
             received: dict[str, Column] | None = None, height: int = HEIGHT) -> DataFrame:
    """Each row's leaf, subroot, root and proof, and whether the row as received leads to the root.

    `fields` are hashed in the order given.  The rows with one value of `tree_column` form a tree in
    ascending order of `id_column`, nulls first; repeated ids are ordered by their leaves, and
    repeated rows are leaves of their own.  Trees are ordered by value, null first.  `received` gives
    fields as they arrived, where they may differ from `docs`: `folded_root` is made from that row and
    the siblings that `docs` has.  `proof_sha256` is the hash of all siblings from the leaf to the
    root.  Superblocks are `height` levels high.  Of each text only a hash is shuffled.  An empty table has no root and gives no rows.
    """
    received = received or {}
    folder = work_folder(docs.sparkSession, "manifest")
    kind = docs.schema[id_column].dataType
    hashed = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("id"), leaf_digest([F.col(f) for f in fields]).alias("node"),
        leaf_digest([received.get(f, F.col(f)) for f in fields]).alias("received"))
    leaves = ranked(written(hashed, f"{folder}/hashed"), "tree", ["id", "node", "received"], f"{folder}/leaves") \
        .withColumn("id", F.col("id").cast("string"))      # pandas would turn integers beside a null into floats
    largest = leaves.agg(F.max("size")).first()[0] or 1

    blocks = written(_superblock_nodes(leaves, height), f"{folder}/superblocks")
    inner = written(_paths(blocks, ((largest - 1) >> height) + 1, height, f"{folder}/inner"), f"{folder}/inner/paths")
    tops = ranked(inner.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                  F.col("top").alias("node")), "tree", ["name"], f"{folder}/tops")
    trees = tops.agg(F.max("size")).first()[0] or 1
    last = _paths(tops, trees, height, f"{folder}/last").select("place", F.col("steps").alias("last_steps"), F.col("top").alias("root"))
    last = tops.select("place", F.col("name").alias("tree")).join(last, "place").drop("place")
    outer = inner.join(bounded(written(last, f"{folder}/last/paths")), "tree").select(
        "tree", "place", F.concat("steps", "last_steps").alias("steps"), F.col("top").alias("subroot"), "root")

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, beyond = _levels(block, height), list(above["steps"].iloc[0])
        root = above["root"].iloc[0]
        proofs, roots = [], []
        for k, leaf in enumerate(block["received"]):
            steps = [*_siblings(levels, k), *beyond]
            proofs.append(digest(*(step[1:] for step in steps)))
            roots.append(folded(leaf, steps))
        return pd.DataFrame({"id": block["id"], "leaf": block["node"], "subroot": above["subroot"].iloc[0], "root": root,
                             "proof_sha256": proofs, "folded_root": roots, "verified": [r == root for r in roots]})

    proved = leaves.groupBy("tree", _block(leaves, height)).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        prove, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proved.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_column)

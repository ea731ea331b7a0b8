"""Near-duplicate documents: an n-gram Jaccard join over a MinHash LSH forest.

Each text gets one label per tree, a string of MinHash values; sorted, the labels form a prefix trie.
Texts that share a long enough prefix in any tree are candidates.  The join starts with long prefixes
and shortens them until the recall that the links found so far imply reaches the target.  Candidates
are then compared exactly, in blocks of bounded size.  Copies of one text are one entry throughout, and
links are counted where they are found, so a large group never becomes a row for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.batches import folded_words, shingles, sorted_groups, text_slices
from matchlake.llm.components import connected_components
from matchlake.sources.workspace import work_folder, written

TREES, DEPTH = 24, 8
BLOCK_TEXTS, BLOCK_WORDS = 512, 1 << 18


def chance_to_meet(similarity: np.ndarray | float, depth: int, trees: int = TREES) -> np.ndarray | float:
    """How likely two texts share a prefix of `depth` values in at least one tree."""
    return 1 - (1 - similarity ** depth) ** trees


def labels(row: np.ndarray, value: np.ndarray, n_rows: int) -> np.ndarray:
    """MinHash values of each row's shingles: (rows, trees, depth), 16 bits each."""
    result = np.zeros((n_rows, TREES * DEPTH), ">u2")
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    if len(starts):
        random = np.random.default_rng(7)
        short = (value >> np.uint64(32)).astype(np.uint32)
        for k in range(TREES * DEPTH):
            flip, factor = random.integers(0, 1 << 32, 2, dtype=np.uint32)
            least = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), starts)
            result[row[starts], k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return result.reshape(n_rows, TREES, DEPTH)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_key (null for texts without words), n_words and one label per tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = folded_words(batch.column("text"))
            counts, n = np.diff(words.starts), batch.num_rows
            data = labels(*shingles(words, size), n).tobytes()
            offsets = lambda count, step: pa.array(np.arange(count + 1, dtype=np.int32) * step)
            flat = pa.Array.from_buffers(pa.binary(), n * TREES,
                                         [None, offsets(n * TREES, 2 * DEPTH).buffers()[1], pa.py_buffer(data)])
            keys = pa.array([k if c else None for k, c in zip(batch.column("text_key").to_pylist(), counts)],
                            pa.binary())
            yield pa.record_batch([batch.column("doc_id"), keys, pa.array(counts),
                                   pa.ListArray.from_arrays(offsets(n, TREES), flat)],
                                  ["doc_id", "text_key", "n_words", "labels"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_key binary, n_words long, labels array<binary>")


def similar(row: np.ndarray, value: np.ndarray, n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the rows `left` with the rows `right`, from (row, value) pairs."""
    order = np.lexsort((row, value))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    row, value = row[new], value[new]
    sizes = np.bincount(row, minlength=n).astype(np.float32)
    step = np.zeros(len(value), np.int64)
    step[1:] = value[1:] != value[:-1]
    column = np.cumsum(step)
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], column[shared]
    common = np.zeros((len(left), len(right)), np.float32)
    cuts = np.flatnonzero(np.diff(column, prepend=-1))          # one entry per shared value
    for first in range(0, len(cuts), 4096):
        stop = cuts[first + 4096] if first + 4096 < len(cuts) else len(column)
        part = slice(cuts[first], stop)
        held = np.zeros((n, min(4096, len(cuts) - first)), np.float32)
        held[row[part], np.searchsorted(cuts, np.arange(part.start, part.stop), "right") - 1 - first] = 1
        common += held[left] @ held[right].T
    return common / np.maximum(sizes[left][:, None] + sizes[right] - common, 1)


def _verified(candidates: DataFrame, size: int, threshold: float, depth: int) -> DataFrame:
    """Compare the texts of each pair of blocks: text_key, hub, n_links, found and expected.

    `hub` is the smallest text that the links within the blocks lead to.  `expected` estimates how
    many links there are for those found, given how likely each was to be met.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["root", "i", "j"]):
            keys = np.array(group.column("text_key").to_pylist(), object)
            _, once = np.unique(keys, return_index=True)        # repeated rows are one text
            group, keys = group.take(once), keys[once]
            block, copies = group.column("block").to_numpy(), group.column("copies").to_numpy()
            i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            if len(keys) < 2 or not len(left) or not len(right):
                continue
            row, value = shingles(folded_words(group.column("text").combine_chunks()), size)
            alike = similar(row, value, len(keys), left, right)
            linked = alike >= threshold - 1e-6
            if i == j:
                np.fill_diagonal(linked, False)
            chances = np.where(linked, 1 / np.maximum(chance_to_meet(alike, depth), 1e-3), 0)
            links = np.zeros(len(keys), np.int64)
            links[left] += linked @ copies[right]
            if i != j:
                links[right] += linked.T @ copies[left]
            hub = np.arange(len(keys))
            while True:
                before = hub.copy()
                near = np.where(linked, hub[right], len(keys)).min(axis=1)
                hub[left] = np.minimum(hub[left], near)
                near = np.where(linked, hub[left][:, None], len(keys)).min(axis=0)
                hub[right] = np.minimum(hub[right], near)
                if (hub == before).all():
                    break
            found, expected = np.zeros(len(keys)), np.zeros(len(keys))
            found[left], expected[left] = linked.sum(axis=1), chances.sum(axis=1)
            some = np.flatnonzero(links)
            yield pa.record_batch([pa.array(keys[some], pa.binary()), pa.array(keys[hub[some]], pa.binary()),
                                   pa.array(links[some]), pa.array(found[some]), pa.array(expected[some])],
                                  ["text_key", "hub", "n_links", "found", "expected"])

    return candidates.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(
        run, "text_key binary, hub binary, n_links long, found double, expected double")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.99) -> DataFrame:
    """doc_id, class_id and n_links for every row of `docs` (doc_id, text).

    Two texts are linked if the sets of their runs of `size` lower-cased words have a Jaccard
    similarity of at least `threshold`; texts shorter than that are one run.  A class is what links
    connect, named by its smallest doc_id; n_links counts the other rows linked to a row, copies
    included.  A null text or one without words is a class of its own.
    """
    folder = work_folder(docs.sparkSession, "near-duplicates")
    keyed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"))
    signed = written(signatures(keyed, size), f"{folder}/signatures")
    texts = written(signed.where("text_key IS NOT NULL").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"),
        F.first("labels").alias("labels")), f"{folder}/texts")

    for depth in range(DEPTH, 0, -1):
        at = f"{folder}/depth-{depth}"
        places = texts.select("text_key", F.posexplode("labels").alias("tree", "label")).select(
            "text_key", "tree", F.substring("label", 1, 2 * depth).alias("prefix"))
        shared = places.groupBy("tree", "prefix").agg(F.min("text_key").alias("hub"), F.count("*").alias("n")) \
            .where("n > 1")
        met = connected_components(places.join(shared, ["tree", "prefix"]).select("text_key", "hub"), f"{at}/met")
        members = met.unionByName(met.select(F.col("root").alias("node"), "root").distinct()) \
            .withColumnRenamed("node", "text_key").join(texts.drop("labels"), "text_key")
        blocks = members.groupBy("root").agg(F.greatest(
            F.ceil(F.sum("n_words") / BLOCK_WORDS), F.ceil(F.count("*") / BLOCK_TEXTS)).alias("blocks"))
        members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks"))
        wanted = members.join(keyed.withColumnsRenamed({"doc_id": "first_id"}), ["text_key", "first_id"])
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
        paired = wanted.select("*", other).select("root", F.least("block", "other").alias("i"), F.greatest(
            "block", "other").alias("j"), "block", "text_key", "copies", "text")
        links = written(_verified(paired, size, threshold, depth), f"{at}/links")
        found, expected = links.agg(F.sum("found"), F.sum("expected")).first()
        if not expected or found >= recall * expected:
            break

    roots = connected_components(links.select("text_key", "hub"), f"{folder}/classes")
    counts = links.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    rooted = texts.drop("labels").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left") \
        .withColumn("root", F.coalesce("root", "text_key"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = rooted.join(names, "root").join(counts, "text_key", "left").select(
        "text_key", "class_id", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_key").join(classes, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """`docs` without the near copies: of each class the document with the smallest doc_id stays."""
    classes = near_duplicates(docs.select("doc_id", "text"), threshold, size)
    copies = classes.where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

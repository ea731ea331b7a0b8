"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, which puts it into a ring
(annulus) around that pivot.  For a query q and a ring with distances in [a, b] around p, the triangle
inequality puts every member at least max(a - |q-p|, |q-p| - b, 0) away, which bounds the inner
product from above.  A query first searches the ring it lies in; the score of its k-th hit then rules
out every ring whose bound is lower, and only the others are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.batches import sorted_groups
from matchlake.sources.workspace import work_folder, written

EXACT = float(1 << 53)      # whole numbers below this are exact in double precision


def scaled(vector: Column, factor: int = 1024) -> Column:
    """Components as whole numbers: floor(factor * x), with x in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))


def usable(vector: Column) -> Column:
    """Vectors that are not null and hold only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists as rows of equal width; a shorter vector counts as having zeros at its end."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    result = np.zeros((len(column), width), np.int64)
    result[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return result


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    size = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * a.shape[1]
    if size < EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def build_index(vectors: DataFrame, width: int, pivots: np.ndarray, ring_rows: int) -> DataFrame:
    """`vectors` (vec_id, vector) with cell, distance and norm, keyed by the nearest pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width).astype(float)
            norm = (rows**2).sum(axis=1)
            squares = norm[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            distance = np.linalg.norm(rows - pivots[cell], axis=1)
            yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(distance),
                                   pa.array(np.sqrt(norm))],
                                  ["vec_id", "vector", "cell", "distance", "norm"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, vector array<long>, cell long, distance double, "
                                   "norm double")


def _search(index: DataFrame, visits: DataFrame, width: int, k: int) -> DataFrame:
    """The k best of each visited block for each visiting query: query_id, vec_id, score.

    `visits` holds query_id, query and the block's cell, ring and slice.  A block's rows meet its
    queries in pieces, so neither side needs to fit into memory whole.
    """
    block = ["cell", "ring", "slice"]
    kind = index.schema["vec_id"].dataType.simpleString()
    both = index.select(*block, F.lit(0).alias("side"), "vec_id", "vector").unionByName(
        visits.select(*block, F.lit(1).alias("side"), F.col("query_id").alias("vec_id"),
                      F.col("query").alias("vector")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, held = None, None
        for table in sorted_groups(batches, [*block, "side"]):
            key = tuple(table.column(c)[0].as_py() for c in block)
            ids = table.column("vec_id").to_numpy()
            if table.column("side")[0].as_py() == 0:
                members, held = (ids, _matrix(table.column("vector"), width)), key
                continue
            if held != key:
                continue
            for start in range(0, len(ids), 1024):
                asking = ids[start:start + 1024]
                score = _products(_matrix(table.column("vector").slice(start, 1024), width), members[1])
                own = asking[:, None] == members[0]
                order = np.lexsort((np.broadcast_to(members[0], score.shape), -score, own), axis=1)[:, :k]
                row = np.repeat(np.arange(len(asking)), order.shape[1])
                best = order.reshape(-1)
                keep = ~own[row, best]
                yield pa.record_batch([pa.array(asking[row][keep]), pa.array(members[0][best][keep]),
                                       pa.array(score[row, best][keep])], ["query_id", "vec_id", "score"])

    return both.repartition(*block).sortWithinPartitions(*block, "side") \
        .mapInArrow(run, f"query_id {kind}, vec_id {kind}, score long")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 64,
          ring_rows: int = 4096) -> DataFrame:
    """Each query's k highest inner products with all other rows: query_id, rank, vec_id, score.

    `vectors` has vec_id and vector (whole numbers); `is_query` picks the rows that ask.  Ties go
    to the smaller vec_id.  Rows are whole: every vector is indexed, and a ring is searched unless
    its bound proves that it can't matter.  Pivots are at most `pivots` rows picked by hash.  Rings
    hold about `ring_rows` vectors; a ring that equal distances make larger is searched in slices.
    A row that repeats another's vec_id is a vector of its own, but never a hit of that id.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score long")
    chosen = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(pivots).toArrow()
    centres = np.unique(_matrix(chosen.column("vector"), width), axis=0).astype(float)
    keyed = written(build_index(vectors, width, centres, ring_rows), f"{folder}/keyed")

    # Ring limits per cell: quantiles of the distances, so rings hold about equally many vectors.
    cells = keyed.groupBy("cell").agg(F.count("*").alias("n"), F.percentile_approx(
        "distance", [x / 64 for x in range(1, 64)], 1000).alias("steps"))
    limits = cells.select("cell", F.array_distinct(F.expr(
        f"filter(steps, (x, i) -> (i + 1) % greatest(1, cast(64 * {ring_rows} / n AS int)) = 0)"))
        .alias("limits"))
    ring = F.size(F.filter("limits", lambda x: x < F.col("distance")))
    ringed = keyed.join(F.broadcast(limits), "cell").withColumn("ring", ring).drop("limits")
    sizes = ringed.groupBy("cell", "ring").agg(
        F.ceil(F.count("*") / (2 * ring_rows)).alias("slices"), F.min("distance").alias("nearest"),
        F.max("distance").alias("farthest"), F.max("norm").alias("norm"))
    sizes = written(sizes, f"{folder}/rings")
    index = written(ringed.drop("norm").join(sizes.select("cell", "ring", "slices"), ["cell", "ring"])
                    .withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices")), f"{folder}/index")
    queries = index.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                                           F.col("cell").alias("home"), F.col("ring").alias("home_ring"))

    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")
    at_home = queries.join(sizes, (F.col("home") == F.col("cell")) & (F.col("home_ring") == F.col("ring")))
    first = written(_best(_search(index, at_home.select("query_id", "query", "cell", "ring", slices),
                                  width, k), k), f"{folder}/first")
    reached = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("reached"))

    # Distances from each query to all pivots, then the rings whose bound reaches the k-th score.
    def spokes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("query"), width).astype(float)
            away = np.sqrt(np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T
                                      + (centres**2).sum(axis=1), 0))
            yield pa.record_batch([*batch.columns, pa.array(list(away)), pa.array((rows**2).sum(axis=1))],
                                  [*batch.schema.names, "away", "square"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    asked = queries.join(reached, "query_id", "left").mapInArrow(
        spokes, f"query_id {kind}, query array<long>, home long, home_ring int, reached long, "
                "away array<double>, square double")
    rays = asked.select("*", F.posexplode("away").alias("cell", "to_pivot")).drop("away") \
        .withColumn("cell", F.col("cell").cast("long"))
    gap = F.greatest(F.col("nearest") - F.col("to_pivot"), F.col("to_pivot") - F.col("farthest"), F.lit(0.0))
    bound = F.least((F.col("square") + F.col("norm") ** 2 - gap ** 2) / 2,
                    F.sqrt("square") * F.col("norm"))
    slack = 1 + F.col("norm") ** 2 * 1e-9      # rounding of the distances
    more = rays.join(sizes, "cell") \
        .where(~((F.col("cell") == F.col("home")) & (F.col("ring") == F.col("home_ring")))) \
        .where(F.col("reached").isNull() | (bound + slack >= F.col("reached")))
    second = _search(index, more.select("query_id", "query", "cell", "ring", slices), width, k)
    return _best(first.drop("rank").unionByName(second), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    return top_k(rows.select("vec_id", scaled(F.col("embedding")).alias("vector")),
                 F.col("vec_id") % 100 == 0)

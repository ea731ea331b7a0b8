"""Token ids on disk as patched frame-of-reference blocks.

Ids are kept in blocks of 128.  A block stores its minimum and the distances from it, packed at the
width that fits nine tenths of them; the distances that need more bits go to an exception list.
A *segment* is one row of the files: whole documents in id order, their lengths, and for each block
its minimum, its width and where it starts in the packed words, so any block can be read alone.
The files are Parquet, so Spark commits them whole and reads them from any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.batches import text_slices
from matchlake.llm.tokenizer import definition, encoder
from matchlake.sources.workspace import work_folder

BLOCK = 128
FITTING_SHARE = 0.9
BINARY_PARTS = ["minimum", "width", "block_start", "packed", "exception_at", "exception_value"]


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Blocks of `ids` (unsigned 32-bit) as the byte strings of BINARY_PARTS."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[:len(ids)] = ids
    table = padded.reshape(blocks, BLOCK)
    minimum = table.min(axis=1, initial=0xFFFFFFFF) if blocks else np.zeros(0, np.uint32)
    distance = table - minimum[:, None]
    bits = np.frexp(distance.astype(np.float64))[1].astype(np.uint8)    # 0 for a distance of 0
    at = int(FITTING_SHARE * (BLOCK - 1))
    width = np.partition(bits, at, axis=1)[:, at] if blocks else np.zeros(0, np.uint8)
    row, column = np.nonzero(bits > width[:, None])
    exceptions = distance[row, column]
    distance[row, column] = 0
    words = width.astype(np.int64) * (BLOCK // 32)
    start = np.cumsum(words) - words
    packed = np.zeros(int(words.sum()), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == w)
        values = np.ascontiguousarray(distance[chosen].T)
        out = np.zeros((w * BLOCK // 32, len(chosen)), np.uint32)
        for k in range(BLOCK):
            word, shift = divmod(k * w, 32)
            out[word] |= values[k] << np.uint32(shift)
            if shift + w > 32:
                out[word + 1] |= values[k] >> np.uint32(32 - shift)
        packed[start[chosen][:, None] + np.arange(len(out))] = out.T
    return {"minimum": minimum.astype("<u4").tobytes(), "width": width.tobytes(),
            "block_start": start.astype("<u4").tobytes(), "packed": packed.astype("<u4").tobytes(),
            "exception_at": (row * BLOCK + column).astype("<u4").tobytes(),
            "exception_value": exceptions.astype("<u4").tobytes()}


def unpack(parts: dict[str, bytes], n: int) -> np.ndarray:
    """The first `n` ids that `pack` stored."""
    read = lambda name: np.frombuffer(parts[name], "<u4")
    minimum, width, start = read("minimum"), np.frombuffer(parts["width"], np.uint8), read("block_start")
    packed = read("packed")
    distance = np.zeros((len(width), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == w)
        words = np.ascontiguousarray(packed[start[chosen][:, None] + np.arange(w * BLOCK // 32)].T)
        values = np.empty((BLOCK, len(chosen)), np.uint32)
        mask = np.uint32((1 << w) - 1)
        for k in range(BLOCK):
            word, shift = divmod(k * w, 32)
            value = words[word] >> np.uint32(shift)
            if shift + w > 32:
                value = value | (words[word + 1] << np.uint32(32 - shift))
            values[k] = value & mask
        distance[chosen] = values.T
    flat = distance.reshape(-1)
    flat[read("exception_at")] = read("exception_value")
    return (distance + minimum[:, None]).reshape(-1)[:n]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text",
                 segment_tokens: int = 1 << 20) -> None:
    """Encode every text, append `end_id`, and write the ids in ascending id order under `path`.

    A null text counts as empty.  Null ids come first; rows that share an id are ordered by text.
    `path/segments` holds the blocks, `path/parts` how many ids come before each part of them.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), 0, 0
        ids, names, lengths = [], [], []

        def segment() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids), "<u4")
            columns = {"part": [part], "start": [before], "doc_ids": pa.array([names], pa.list_(id_type)),
                       "lengths": [lengths]} | {k: [v] for k, v in pack(values).items()}
            return pa.record_batch(columns)

        for batch in text_slices(batches, "text"):
            id_type = batch.schema.field("doc_id").type
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for name, found in zip(batch.column("doc_id").to_pylist(), encoder(shared.value).encode(texts)):
                ids.append(found + end)
                names.append(name)
                lengths.append(len(found) // 4 + 1)
                held += lengths[-1]
                if held >= segment_tokens:
                    yield segment()
                    before, held = before + held, 0
                    ids, names, lengths = [], [], []
        if names:
            yield segment()

    ordered = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = (f"part long, start long, doc_ids array<{kind}>, lengths array<long>, "
              + ", ".join(f"{name} binary" for name in BINARY_PARTS))
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/segments")
    sizes = spark.read.parquet(f"{path}/segments").groupBy("part") \
        .agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("ids_before")) \
        .write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(f"{path}/segments").join(spark.read.parquet(f"{path}/parts"), "part")
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in ["start", "lengths", "ids_before",
                                                                        *BINARY_PARTS]}
                ends = np.cumsum(row["lengths"])
                ids = unpack(row, int(ends[-1])).astype("<u4")
                starts = ends - row["lengths"]
                yield pa.record_batch([
                    batch.column("doc_ids")[k].values, pa.array(starts + row["start"] + row["ids_before"]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return segments.mapInArrow(run, f"doc_id {kind}, start long, ids binary")


def token_file_contents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents' tokens to files, read the files, and describe what they hold."""
    path = work_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path,
                 definition(tokenizer_folder), end_id=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

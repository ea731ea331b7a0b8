"""Packing tokenised documents into fixed-length training sequences with little padding.

Documents are cut into full sequences and one shorter rest.  The rests are packed by their length
alone: from a histogram of lengths, longest first, each length joins the emptiest sequences that
still have room (shortest-pack-first).  The histogram has at most one entry per length, so packing
billions of rests is a small computation; its result, how many sequences hold which lengths, is then
joined back to the pieces by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.batches import text_slices
from matchlake.llm.tokenizer import definition, encoder
from matchlake.sources.workspace import work_folder, written


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, how many such sequences) for `counts` pieces of each length."""
    open_packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)   # by room left
    open_packs[capacity] = {(): sum(counts.values())}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            # The emptiest sequence in use that has room; a new one only if there is none.
            room = max((r for r, packs in open_packs.items() if length <= r < capacity and packs),
                       default=capacity)
            pattern, number = next(iter(open_packs[room].items()))
            fitting = room // length if room == capacity else 1
            used = min(number, max(left // fitting, 1))
            placed = min(fitting, left)
            if used == number:
                del open_packs[room][pattern]
            else:
                open_packs[room][pattern] = number - used
            after = open_packs[room - placed * length]
            grown = pattern + (length,) * placed
            after[grown] = after.get(grown, 0) + used
            left -= used * placed
    open_packs.pop(capacity, None)
    return [item for packs in open_packs.values() for item in packs.items()]


def slots(packs: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset) of each place in the patterns."""
    taken: dict[int, int] = defaultdict(int)
    result, sequence = [], 0
    for pattern, number in packs:
        offset = 0
        for length in pattern:
            result.append((length, taken[length], taken[length] + number - 1, sequence, offset))
            taken[length] += number
            offset += length
        sequence += number
    return result


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 with_ids: bool = False) -> DataFrame:
    """Documents' tokens, each followed by `end_id`, cut into pieces of at most `capacity`.

    `rank` counts a task's pieces of equal length, `part` names the task.  A null text counts as
    empty.  `with_ids` adds the ids themselves, as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in text_slices(batches, "text"):
            rows, pieces = [], []
            found = encoder(shared.value).encode([t or "" for t in batch.column("text").to_pylist()])
            for k, ids in enumerate(found):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((k, start, length, zlib.crc32(piece), total, part, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        pieces.append(piece)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            columns[0] = batch.column("doc_id").take(columns[0])
            yield pa.record_batch(columns + [pa.array(pieces, pa.binary())] * with_ids,
                                  names + ["ids"] * with_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]) + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024,
                     with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in which sequence.

    Every token lies in exactly one piece; the pieces of a sequence fill it from offset 0 without
    gaps.  An empty table gives no sequences; repeated rows are packed like any others.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer, end_id, capacity, with_ids),
                     f"{work_folder(spark, 'packing')}/pieces")
    by_part = pieces.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length",
                            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["count"] for r in
                 by_part.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = spark.createDataFrame(
        slots(pack_histogram(histogram, capacity)),
        "length long, first_rank long, last_rank long, first_sequence long, offset long")
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    inside = F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    # `places` has a few entries per length up to `capacity`, however many documents there are.
    return ranked.join(F.broadcast(places).withColumnRenamed("length", "slot_length"),
                       (F.col("length") == F.col("slot_length")) & inside).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        *["ids"] * with_ids)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"), definition(tokenizer_folder))

"""Byte-level BPE over texts of any length, and back to bytes.

Long texts are cut into overlapping chunks that are split into pre-tokens in parallel.  A split that
starts in mid-word soon falls in step with the one before it; where two neighbours agree on a
boundary within their overlap, the text can be cut for good.  The pieces are then encoded apart, and
their ids joined again.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.batches import text_slices

# How texts are split into pre-tokens for the public rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LOOKAHEAD = 3       # characters after a boundary that can still decide about it ("'re")


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file's content, read where the job starts and sent to its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def boundaries(text: str, pattern: str, whole_end: bool) -> np.ndarray:
    """Ends of pre-tokens at which the text may be cut.

    Only ends after a visible character qualify: a cut after white space could change how that
    white space is grouped.  Unless the text ends here, the last characters are left out, since what
    follows may change their split.
    """
    ends = [m.end() for m in regex.finditer(pattern, text)]
    last = len(text) if whole_end else len(text) - LOOKAHEAD
    return np.array([e for e in ends if e <= last and not text[e - 1].isspace()], np.int64)


def text_pieces(docs: DataFrame, pattern: str = SPLIT_PATTERN, chunk: int = 1 << 16,
                overlap: int = 1 << 12) -> DataFrame:
    """doc_id, text_key, piece, pieces, copies and text: whole short texts, and long ones cut at boundaries.

    If two neighbouring chunks share no boundary (one word longer than the overlap), the rest of
    that text stays in one piece.  Long rows that repeat id and text are cut once; `copies` counts them.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    short = rows.where(F.length("text") <= chunk).select(
        "doc_id", "text_key", F.lit(0).alias("piece"), F.lit(1).alias("pieces"), F.lit(1).alias("copies"), "text")
    long = rows.where(F.length("text") > chunk).groupBy("doc_id", "text_key").agg(
        F.first("text").alias("text"), F.count("*").cast("int").alias("copies"))
    count = F.ceil(F.length("text") / chunk).cast("int")
    chunks = long.select("doc_id", "text_key", F.explode(F.sequence(F.lit(0), count - 1)).alias("chunk"),
                         "text").select(
        "doc_id", "text_key", "chunk", (F.length("text") <= (F.col("chunk") + 1) * chunk + overlap)
        .alias("last"), F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            heads, tails = [], []
            for number, last, text in zip(*(batch.column(c).to_pylist() for c in ("chunk", "last", "text"))):
                found = boundaries(text, pattern, last)
                heads.append(found[found < overlap] + number * chunk)
                tails.append(found[found >= chunk] + number * chunk)
            yield pa.record_batch([*batch.columns[:3], pa.array(heads, pa.list_(pa.int64())),
                                   pa.array(tails, pa.list_(pa.int64()))],
                                  ["doc_id", "text_key", "chunk", "head", "tail"])

    split = chunks.repartition("doc_id", "text_key", "chunk").mapInArrow(
        run, f"doc_id {kind}, text_key long, chunk int, head array<long>, tail array<long>")
    ordered = split.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("chunk", "head", "tail"))).alias("c"))
    agreed = F.expr("transform(sequence(1, size(c) - 1), i -> "
                    "array_min(array_intersect(c[i - 1].tail, c[i].head)))")
    cuts = ordered.select("doc_id", "text_key", agreed.alias("cuts")).withColumn("cuts", F.expr(
        "slice(cuts, 1, if(array_position(transform(cuts, x -> x is null), true) = 0, size(cuts), "
        "cast(array_position(transform(cuts, x -> x is null), true) as int) - 1))"))
    pieces = long.join(cuts, [long.doc_id.eqNullSafe(cuts.doc_id), long.text_key == cuts.text_key]) \
        .select(long.doc_id, long.text_key, "copies", "text", "cuts", F.posexplode(
            F.concat(F.array(F.lit(0).cast("long")), "cuts")).alias("piece", "start")) \
        .select("doc_id", "text_key", "piece", (F.size("cuts") + 1).alias("pieces"), "copies", F.expr(
            "substring(text, cast(start as int) + 1, "
            "cast(coalesce(get(cuts, piece), length(text)) - start as int))").alias("text"))
    return short.unionByName(pieces)


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, chunk: int = 1 << 16,
           overlap: int = 1 << 12) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every whole text.

    A null text counts as empty and has no ids.  Rows that repeat both id and text keep their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    pieces = text_pieces(docs, pattern, chunk, overlap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            code = encoding(shared.value, pattern)
            ids = [np.array(code.encode_ordinary(text), "<u4").tobytes()
                   for text in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.columns[:5], pa.array(ids, pa.binary())],
                                  [*batch.schema.names[:5], "ids"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, piece int, pieces int, copies int, ids binary"
    whole = pieces.where("pieces = 1").mapInArrow(run, schema).select("doc_id", "copies", "ids")
    parts = pieces.where("pieces > 1").repartition("doc_id", "text_key", "piece").mapInArrow(run, schema)
    joined = parts.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts"), F.first("copies").alias("copies")) \
        .select("doc_id", "copies", F.aggregate("parts", F.lit(b""), lambda a, b: F.concat(a, b["ids"])).alias("ids"))
    return whole.unionByName(joined).select(
        "doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "ids")


def decode(encoded: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """`encoded` (doc_id, ids) with the bytes that the ids stand for, as `decoded`."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            code = encoding(shared.value, pattern)
            texts = [code.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                     for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    ranks = rank_file(tokenizer_folder)
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), ranks)
    return decode(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.batches import mixed, text_slices

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities, one row per bucket and one column per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each character n-gram in the lower-cased texts.

    Everything but letters counts as a word break, and an n-gram may begin or end with a break
    but not run over one, so digits, symbols and mark-up carry no weight.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    joined = "\n" + "\n".join(texts.to_pylist()) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    row = np.concatenate([[0], np.repeat(np.arange(len(texts)), lengths + 1)])
    points = np.where(_letters()[points], points, 0)
    keep = points != 0
    keep[1:] |= points[:-1] != 0
    keep[0] = True      # the break before the first text
    points, row = points[keep].astype(np.uint64), row[keep]
    rows, buckets = [], []
    for n in ORDERS:
        if len(points) < n:
            continue
        parts = [points[k:len(points) - n + 1 + k] for k in range(n)]
        valid = parts[0] != 0 if n == 1 else np.ones(len(parts[0]), bool)
        for inner in parts[1:-1]:
            valid &= inner != 0
        if n == 2:
            valid &= (parts[0] != 0) | (parts[1] != 0)
        value = np.full(int(valid.sum()), n, np.uint64)
        for part in parts:
            value = value * np.uint64(0x110003) + part[valid]
        rows.append(row[n - 1:][valid])
        buckets.append((mixed(value) % np.uint64(BUCKETS)).astype(np.int64))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(buckets)


def train(labelled: DataFrame, max_rows_per_language: int = 20_000,
          smoothing: float = 0.5) -> LanguageModel:
    """Learn from the columns text and lang.

    Each language is learned from at most about `max_rows_per_language` of its texts, picked by a
    hash of the text, so training costs the same however large the table is; the languages'
    shares come from all rows.  Rows with a null text or language teach nothing.  What reaches
    the driver is one count per language and bucket.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*(F.lit(x) for k in languages
                           for x in (k, min(1.0, max_rows_per_language / sizes[k]))))
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            row, bucket = ngram_buckets(batch.column("text"))
            names = batch.column("lang").dictionary_encode()
            code = names.indices.to_numpy(zero_copy_only=False)[row]
            for k, name in enumerate(names.dictionary.to_pylist()):
                found = np.bincount(bucket[code == k], minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.record_batch([pa.array([name] * len(used), pa.string()), pa.array(used),
                                   pa.array(found[used])], ["lang", "bucket", "n"])

    counts = picked.mapInArrow(count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.full((BUCKETS, len(languages)), smoothing)
    place = {name: k for k, name in enumerate(languages)}
    matrix[counts["bucket"], counts["lang"].map(place)] += counts["n"]
    prior = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()),
                         np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def scores(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability.

    A text that is null or has no letter is UNDETERMINED with probability 0.
    """
    row, bucket = ngram_buckets(texts)
    total = np.zeros((len(texts), len(model.languages)))
    for k in range(len(model.languages)):
        total[:, k] = np.bincount(row, model.log_likelihood[bucket, k], len(texts))
    some = np.bincount(row, minlength=len(texts)) > 0
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    total += model.log_prior
    best = total.argmax(axis=1)
    chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return ([model.languages[b] if s else UNDETERMINED for b, s in zip(best, some)],
            np.where(some, chance, 0.0))


def predict(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """`docs` without its text, with lang_pred and score; same-named columns are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = [c for c in docs.columns if c not in (text_column, "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            names, chance = scores(batch.column("text"), shared.value)
            yield pa.record_batch([*batch.columns[1:], pa.array(names, pa.string()), pa.array(chance)],
                                  [*carried, "lang_pred", "score"])

    rows = docs.select(F.col(text_column).alias("text"), *carried)
    schema = rows.select(*carried).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(run, schema)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents.

    The last third (by a checksum of the id) is marked held_out and teaches nothing, so its
    predictions measure the accuracy.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out).select("text", "lang"))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)

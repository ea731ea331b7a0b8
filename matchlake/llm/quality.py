"""Quality rules: fixed limits on document statistics, then trees learned from labelled documents.

Statistics are counted over whole texts in one pass.  The learned part is a set of gradient-boosted
trees over those statistics; more symbols, repeated lines or repeated phrases can only lower a
document's chance of being kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.batches import ascii_words, lines, text_slices
from matchlake.llm.boosted_trees import BoostedTrees, fit
from matchlake.sources.workspace import work_folder, written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_lines", "n_upper", "n_digits", "n_punctuation", "n_bytes"]
SYMBOLS = b"#*$%&|<>"
SLICE_BYTES = 1 << 20       # counting takes some 25 times the memory of the text at hand
# What the trees see, and whether the chance of being good may only fall (-1) as it grows.
FEATURES = {"log_words": 0, "mean_word": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
            "distinct_words": 0, "upper": 0, "digits": 0, "punctuation": 0, "line_words": 0}


def _class_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


BYTE_CLASSES = {
    "n_symbols": _class_table(SYMBOLS),
    "n_upper": _class_table(bytes(range(ord("A"), ord("Z") + 1))),
    "n_digits": _class_table(b"0123456789"),
    "n_punctuation": _class_table(b"!?.,;:'\"()[]{}-_=+/\\"),
}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every count in COUNTS for each text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    n = len(texts)
    words = ascii_words(texts)
    per_row = lambda rows, weights=None: np.bincount(rows, weights, n).astype(np.int64)
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    counts = {"n_words": per_row(words.row),
              "word_chars": per_row(words.row, lengths[words.code] if len(lengths) else None)}

    # A word counts as repeated if some window of three words over it occurs twice in its text.
    repeated = np.zeros(len(words.row) + 1, np.int64)
    if len(words.row) >= 3:
        inside = np.flatnonzero(words.row[2:] == words.row[:-2])
        pair = np.unique(words.code[:-1].astype(np.int64) * len(lengths) + words.code[1:],
                         return_inverse=True)[1]
        triple = np.unique(pair[inside].astype(np.int64) * len(lengths) + words.code[inside + 2],
                           return_inverse=True)[1]
        key = words.row[inside].astype(np.int64) * (int(triple.max(initial=0)) + 1) + triple
        _, back, times = np.unique(key, return_inverse=True, return_counts=True)
        twice = inside[times[back] > 1]
        for k in range(3):
            repeated[twice + k] = 1
    counts["n_repeat_words"] = per_row(words.row, repeated[:-1])
    distinct = np.unique(words.row.astype(np.int64) * max(len(lengths), 1) + words.code)
    counts["n_distinct_words"] = per_row(distinct // max(len(lengths), 1))

    split = lines(texts)
    has_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(split.vocabulary)), 0) \
        .to_numpy(zero_copy_only=False)
    real = has_word[split.code] if len(has_word) else np.zeros(0, bool)
    row, code = split.row[real], split.code[real]
    counts["n_lines"] = per_row(row)
    different = np.unique(row.astype(np.int64) * max(len(has_word), 1) + code)
    counts["n_dup_lines"] = counts["n_lines"] - per_row(different // max(len(has_word), 1))

    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    counts["n_bytes"] = sizes
    joined = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    ends = np.cumsum(sizes)
    for name, table in BYTE_CLASSES.items():
        found = np.flatnonzero(table[joined])
        counts[name] = np.searchsorted(found, ends) - np.searchsorted(found, ends - sizes)
    return counts


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The trees' inputs: shares and means, so that length alone doesn't decide."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, size = np.maximum(c["n_words"], 1), np.maximum(c["n_bytes"], 1)
    return np.stack([np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / size,
                     c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words,
                     c["n_distinct_words"] / words, c["n_upper"] / size, c["n_digits"] / size,
                     c["n_punctuation"] / size, words / np.maximum(c["n_lines"], 1)], axis=1)


def fails_limits(counts: dict[str, np.ndarray], least_words: int = 50,
                 most_repeated_percent: int = 50) -> np.ndarray:
    """Texts that are too short, or mostly repeat their own phrases."""
    words, repeated = np.asarray(counts["n_words"]), np.asarray(counts["n_repeat_words"])
    return (words < least_words) | (100 * repeated > most_repeated_percent * words)


def document_statistics(docs: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """One row per document: its id as `doc_id` and the counts of COUNTS over its whole text.

    A null text has zero of everything; repeated rows each get their own row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            counts = text_counts(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS)],
                                  ["doc_id", *COUNTS])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def train(statistics: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Trees that tell documents labelled quality 1 from those labelled 0.

    `labels` has doc_id and quality.  The trees are fitted on about `max_rows` labelled at most
    documents, chosen by a hash of their id, so the rows brought to one place are bounded.
    Documents that already fail the fixed limits and null labels are left out.  Without labels
    of both kinds, the model keeps (or rejects) everything, as the labels it saw.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").alias("good")) \
        .dropDuplicates(["doc_id"])
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = statistics.join(picked, "doc_id").toPandas().sort_values(["doc_id", *COUNTS])
    counts = {c: sample[c].to_numpy() for c in COUNTS}
    use = ~fails_limits(counts) if len(sample) else np.zeros(0, bool)
    return fit(features(counts)[use], sample["good"].to_numpy(float)[use],
               np.array(list(FEATURES.values())))


def verdicts(statistics: DataFrame, model: BoostedTrees, least_chance: float = 0.5) -> DataFrame:
    """`statistics` with base_failed, chance (the chance of being good) and kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, *_judged(
                {c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS},
                model, least_chance)], [*batch.schema.names, "base_failed", "chance", "kept"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in statistics.schema)
    return statistics.mapInArrow(run, schema + ", base_failed boolean, chance double, kept boolean")


def _judged(counts, model, least_chance) -> list[pa.Array]:
    failed, chance = fails_limits(counts), model.probability(features(counts))
    return [pa.array(failed), pa.array(chance), pa.array(~failed & (chance >= least_chance))]


def keep_good(docs: DataFrame, labels: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """The documents that pass the limits and the trees, with all their columns unchanged."""
    spark = docs.sparkSession
    statistics = written(document_statistics(docs), f"{work_folder(spark, 'quality')}/statistics")
    model = train(statistics, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            yield batch.filter(_judged(text_counts(batch.column("text")), model, least_chance)[2])

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, limits and the trees' verdict for every document of the folder's tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    statistics = written(document_statistics(docs), f"{work_folder(spark, 'quality')}/statistics")
    result = verdicts(statistics, train(statistics, labels))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"]
    return result.select(*first, "chance")

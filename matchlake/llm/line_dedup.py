"""Lines that repeat or nearly repeat an earlier line, found by an exact set-similarity join.

A line is the set of its lower-cased words, ordered from rare to common.  Two sets with a Jaccard
similarity of t or more must share a word among the first few of each (the prefix), have similar sizes,
and agree early enough in the order; a parity sketch bounds how many words they can differ in.  What
passes these filters is compared word for word.  Equal sets are one entry from the start.

A line only needs one earlier match to go.  So the lines that share a prefix word are walked through in
order, each looking back until it meets one that passes the filters: a family of a thousand variants
gives a thousand pairs, not a million.  Lines that look back further than the walk does, or whose
pairs turn out too different, meet all earlier lines in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.batches import folded_words, mixed, text_slices
from matchlake.sources.workspace import work_folder, written

FREQUENCY_BUCKETS = 1 << 18
FILTER_BUCKETS = 1 << 22
LOOK_BACK = 4096        # how far the walk goes before it leaves a line to the join


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts; a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in text_slices(batches, "text"):
            total += np.bincount((folded_words(batch.column("text")).hashes() % np.uint64(FREQUENCY_BUCKETS))
                                 .astype(np.int64), minlength=FREQUENCY_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket") \
        .agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(FREQUENCY_BUCKETS, np.int64)
    result[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return result


def line_sets(texts: pa.Array, frequency: np.ndarray) -> dict[str, np.ndarray]:
    """The word sets of all lines that have words, each ordered from rare to common.

    `row` and `number` say which line of which text; `starts` where each set begins in `words`.
    """
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    words = folded_words(parts.flatten())
    value = words.hashes()
    order = np.lexsort((value, frequency[(value % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)], words.row))
    line, value = words.row[order], value[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (value[1:] != value[:-1])
    line, value = line[new], value[new]
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    row = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return {"row": row[line[starts]], "number": number[line[starts]], "starts": starts, "words": value}


def set_keys(sets: dict[str, np.ndarray]) -> np.ndarray:
    """A 128-bit hash of each set as 16 bytes."""
    words, starts = mixed(sets["words"]), sets["starts"]
    if not len(starts):
        return np.zeros(0, "S16")
    halves = [np.add.reduceat(words, starts), np.add.reduceat(mixed(words + np.uint64(1)), starts)]
    return np.stack(halves, axis=1).astype("<u8")


def _key_array(keys: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * 16)
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, offsets.buffers()[1], pa.py_buffer(keys.tobytes())])


def _place(batch: pa.RecordBatch, sets: dict[str, np.ndarray]) -> np.ndarray:
    """A line's place in its document; a part of the text's hash keeps rows that share an id apart."""
    text_key = batch.column("text_key").to_numpy(zero_copy_only=False)[sets["row"]]
    return ((text_key & 0x7FFFFFFF) << 32) | sets["number"]


def _described(docs: DataFrame, frequency: np.ndarray, threshold: float) -> DataFrame:
    """One row per line with words: its set's key, size, sketch and prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = line_sets(batch.column("text"), shared.value)
            starts, words = sets["starts"], sets["words"]
            if not len(starts):
                continue
            sizes = np.diff(np.append(starts, len(words)))
            bits = np.uint64(1) << (mixed(words) >> np.uint64(58))
            second = (mixed(words) >> np.uint64(57)) & np.uint64(1)
            sketches = [np.bitwise_xor.reduceat(np.where(second == k, bits, np.uint64(0)), starts) for k in (0, 1)]
            # Sets of up to three words are similar only if equal, so they need no prefix.
            lengths = np.where(sizes > 3, sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1, 0)
            inside = np.repeat(starts, lengths) + np.arange(lengths.sum()) \
                - np.repeat(np.cumsum(lengths) - lengths, lengths)
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                                              pa.array((words[inside] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(sets["row"])), pa.array(_place(batch, sets)),
                _key_array(set_keys(sets)), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sketches), prefix],
                ["doc_id", "place", "set_key", "size", "sketch_a", "sketch_b", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, place long, set_key binary, size long, sketch_a long, "
                                "sketch_b long, prefix array<int>")


def _walked(entries: DataFrame, threshold: float) -> DataFrame:
    """For each line and prefix word, the nearest earlier line that passes the filters.

    `entries` has word, number, size, position and the sketches.  Returns later and earlier (numbers);
    earlier is null where the walk ended before the word's first line.
    """
    fields = ["word", "number", "size", "position", "sketch_a", "sketch_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, known = [], 0, 0

        def walk() -> tuple[pa.RecordBatch, list[np.ndarray]]:
            rows = [np.concatenate(columns) for columns in zip(*held)]
            word, number, size, position, a, b = rows
            first = np.maximum.accumulate(np.where(np.diff(word, prepend=word[0] - 1) != 0, np.arange(len(word)), 0))
            later, earlier, looking = [], [], np.arange(known, len(word))
            for back in range(1, LOOK_BACK + 1):
                looking = looking[looking - back >= first[looking]]
                if not len(looking):
                    break
                other = looking - back
                total = size[looking] + size[other]
                needed = np.ceil(total * threshold / (1 + threshold) - 1e-9)
                # Holds at the first word two lines share, which is enough: they meet there too.
                reach = np.minimum(size[looking] - position[looking], size[other] - position[other])
                differing = np.bitwise_count((a[looking] ^ a[other]).view(np.uint64)).astype(np.int64) \
                    + np.bitwise_count((b[looking] ^ b[other]).view(np.uint64))
                passes = (np.minimum(size[looking], size[other]) >= threshold * np.maximum(
                    size[looking], size[other]) - 1e-9) & (reach >= needed) & (differing <= total - 2 * needed)
                later.append(number[looking[passes]])
                earlier.append(number[other[passes]])
                looking = looking[~passes]
            # Carried rows cut off at the start of the buffer may hide earlier lines too.
            beyond = number[looking] if len(looking) else np.zeros(0, np.int64)
            pairs = pa.array(np.concatenate([*earlier, np.zeros(len(beyond), np.int64)]),
                             mask=np.append(np.zeros(sum(map(len, earlier)), bool), np.ones(len(beyond), bool)))
            tail = np.arange(max(first[-1], len(word) - LOOK_BACK), len(word))
            return pa.record_batch([pa.array(np.concatenate([*later, beyond])), pairs], ["later", "earlier"]), \
                [column[tail] for column in rows]

        for batch in batches:
            held.append([batch.column(f).to_numpy(zero_copy_only=False) for f in fields])
            waiting += batch.num_rows
            if waiting >= 1 << 19:
                found, tail = walk()
                held, waiting, known = [tail], 0, len(tail[0])
                yield found
        if waiting:
            yield walk()[0]

    return entries.select(*fields).repartition("word").sortWithinPartitions("word", "number").mapInArrow(
        run, "later long, earlier long")


def _may_match(threshold: float) -> Column:
    """The same filters for a line and an earlier one, as a join condition."""
    a, b = (lambda c: F.col(f"earlier.{c}")), (lambda c: F.col(f"later.{c}"))
    total = a("size") + b("size")
    needed = F.ceil(total * (threshold / (1 + threshold)) - 1e-9)
    reachable = F.least(a("size") - a("position"), b("size") - b("position"))
    differing = F.bit_count(a("sketch_a").bitwiseXOR(b("sketch_a"))) + F.bit_count(
        a("sketch_b").bitwiseXOR(b("sketch_b")))
    return (a("number") < b("number")) & (F.least(a("size"), b("size")) >= threshold * F.greatest(
        a("size"), b("size")) - 1e-9) & (reachable >= needed) & (differing <= total - 2 * needed)


def _confirmed(pairs: DataFrame, docs: DataFrame, frequency: np.ndarray, threshold: float) -> DataFrame:
    """The later lines of `pairs` (earlier, later: set keys) whose words really are that similar.

    The words are read from the texts again, for the lines that a fixed-size filter lets through.
    """
    spark = docs.sparkSession
    ends = pairs.select(F.explode(F.array("earlier", "later")).alias("set_key"))
    wanted = np.zeros(FILTER_BUCKETS, bool)
    low = F.substring("set_key", 1, 4)
    wanted[(ends.select(F.conv(F.hex(low), 16, 10).cast("long").alias("k")).select(
        (F.col("k") % FILTER_BUCKETS).cast("int").alias("k")).distinct().toArrow()["k"]).to_numpy()] = True
    shared, filtered = (spark.sparkContext.broadcast(x) for x in (frequency, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = line_sets(batch.column("text"), shared.value)
            keys = set_keys(sets)
            if not len(keys):
                continue
            head = np.frombuffer(keys.tobytes(), ">u4")[::4].astype(np.int64) % FILTER_BUCKETS
            chosen = np.flatnonzero(filtered.value[head])
            chosen = chosen[np.unique(keys[chosen], axis=0, return_index=True)[1]] if len(chosen) else chosen
            bounds = np.append(sets["starts"], len(sets["words"]))
            words = [sets["words"][bounds[k]:bounds[k + 1]].view(np.int64) for k in chosen]
            yield pa.record_batch([_key_array(keys[chosen]), pa.array(words, pa.list_(pa.int64()))],
                                  ["set_key", "words"])

    words = docs.mapInArrow(run, "set_key binary, words array<long>").join(
        ends.distinct(), "set_key", "left_semi").groupBy("set_key").agg(F.first("words").alias("words"))
    both = pairs.join(words.select(F.col("set_key").alias("earlier"), F.col("words").alias("a")), "earlier") \
        .join(words.select(F.col("set_key").alias("later"), F.col("words").alias("b")), "later")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= threshold * (F.size("a") + F.size("b") - common) - 1e-9).select(
        F.col("later").alias("set_key")).distinct()


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, text_key and the numbers (from 0) of the lines that have an earlier match."""
    folder = work_folder(docs.sparkSession, "lines")
    frequency = word_frequencies(docs)
    lines = written(_described(docs, frequency, threshold), f"{folder}/lines")
    # Numbered in the order of their first occurrence.
    sets = written(lines.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("uses"), *(F.first(c).alias(c) for c in (
            "size", "sketch_a", "sketch_b", "prefix"))).orderBy("first")
        .withColumn("number", F.monotonically_increasing_id()), f"{folder}/sets")
    entries = sets.select("number", "size", "sketch_a", "sketch_b", F.posexplode("prefix").alias("position", "word"))
    keys = sets.select("number", "set_key")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        named = pairs.join(keys.toDF("later_number", "later"), "later_number") \
            .join(keys.toDF("earlier_number", "earlier"), "earlier_number").select("earlier", "later")
        return written(_confirmed(written(named, f"{folder}/{name}-pairs"), docs, frequency, threshold),
                       f"{folder}/{name}")

    walked = written(_walked(entries, threshold).distinct(), f"{folder}/walked") \
        .toDF("later_number", "earlier_number")
    matched = confirmed(walked.where("earlier_number IS NOT NULL"), "near")
    unsettled = written(walked.select(F.col("later_number").alias("number")).distinct().join(keys, "number")
                        .join(matched, "set_key", "left_anti").select("number"), f"{folder}/unsettled")
    if not unsettled.isEmpty():
        later = entries.join(unsettled, "number", "left_semi").alias("later")
        pairs = later.join(entries.alias("earlier"), (F.col("later.word") == F.col("earlier.word"))
                           & _may_match(threshold)).select(
            F.col("later.number").alias("later_number"), F.col("earlier.number").alias("earlier_number")).distinct()
        matched = matched.unionByName(confirmed(pairs, "far"))
    # Most lines occur once and match nothing; only the others' sets meet the table of all lines.
    verdict = sets.select("set_key", "first", "uses").join(
        matched.withColumn("matched", F.lit(True)), "set_key", "left").where("matched OR uses > 1").drop("uses")
    repeats = lines.select("set_key", "doc_id", "place").join(verdict, "set_key").where(
        F.col("matched").isNotNull() | (F.struct("doc_id", "place") != F.col("first")))
    return repeats.groupBy("doc_id", F.shiftright("place", 32).alias("text_part")).agg(
        F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("repeated"))


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8, count_column: str | None = None) -> DataFrame:
    """`docs` (doc_id, text and any other columns) without the lines that match an earlier one.

    Earlier means a smaller doc_id, or further up in the same text.  Lines without words stay, and
    so do documents that lose all their lines, with an empty text.  Null texts stay null.  Rows that
    repeat both id and text lose the same lines.  `count_column` adds how many lines went.
    """
    text_key = F.xxhash64("text")
    found = repeated_lines(docs.select("doc_id", "text", text_key.alias("text_key")), threshold) \
        .withColumnRenamed("doc_id", "found_id")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("text"),
                       text_key.bitwiseAND(0x7FFFFFFF).alias("part"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("part") == F.col("text_part")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("repeated", k)), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept)
    result = joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns),
                           F.greatest(F.size("repeated"), F.lit(0)).alias("__lines"))
    return result.withColumnRenamed("__lines", count_column) if count_column else result.drop("__lines")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines it lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs, count_column="n_removed_lines")

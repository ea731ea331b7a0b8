"""Columnar helpers for functions that Spark runs over Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take about `max_bytes`, or one row if longer.

    Working memory is a multiple of the text at hand, so this bounds it whatever the batch size.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + max_bytes, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    row: np.ndarray         # which text each word belongs to
    code: np.ndarray        # each word's place in `vocabulary`
    vocabulary: pa.Array    # the distinct words
    n_rows: int

    @property
    def starts(self) -> np.ndarray:
        """Index of each text's first word, with the total at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        if not len(self.code):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False),
                                  categorize=False)[self.code]


def _coded(lists: pa.ListArray) -> Words:
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lists)), counts)
    coded = lists.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    real = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)
    if len(real) and not real.all():
        keep = real[code]
        row, code = row[keep], code[keep]
    return Words(row, code, coded.dictionary, len(lists))


def ascii_words(texts: pa.Array) -> Words:
    """Runs of characters other than space, tab and line breaks; a null text has none."""
    return _coded(pc.ascii_split_whitespace(pc.fill_null(texts, "")))


def folded_words(texts: pa.Array) -> Words:
    """Lower-cased words between white space of any script; a null text has none."""
    return _coded(pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))


def lines(texts: pa.Array) -> Words:
    """The lines of each text that hold a character, coded like words."""
    return _coded(pc.split_pattern(pc.fill_null(texts, ""), "\n"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that sums and products of hashes stay well mixed."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each run of `size` words; a text with fewer words is one run."""
    hashes, starts = words.hashes(), words.starts
    counts = np.diff(starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(words.n_rows), runs)
    first = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + starts[row]
    value = np.zeros(len(row), np.uint64)
    for k in range(size):
        inside = k < counts[row]
        word = np.where(inside, hashes[np.minimum(first + k, max(len(hashes) - 1, 0))]
                        if len(hashes) else np.uint64(0), np.uint64(0))
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(k + 1))
    return row, value


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by `keys`, one table at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key)
            change[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            key = tuple(batch.column(k)[start].as_py() for k in keys)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 8192) -> Iterator[pa.Table]:
    """Tables of about `rows` rows from a partition sorted by `keys`; no group is cut."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        change = np.zeros(count, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            change[1:] |= column[1:] != column[:-1]
        cut = int(np.flatnonzero(change)[-1]) if change.any() else 0
        if cut:
            yield table.slice(0, cut)
            held, count = table.slice(cut).to_batches(), count - cut
    if count:
        yield pa.Table.from_batches(held)

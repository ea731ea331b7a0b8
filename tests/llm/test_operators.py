"""Each operator against a plain version of itself, on small rows made up for the tests."""

import base64
import hashlib
import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm import byte_pairs, language, line_dedup, near_duplicates, packing, quality
from matchlake.llm import surrogates, token_files, tokenizer, vector_search
from matchlake.llm.boosted_trees import fit

LONG = "word " * 30_000 + "end"
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "a  b\n\n\n c", "it's they're  x", LONG, "日本語 テキスト。", "a", "a",
             " ", "ends in a space ", "two  ", "a \n ", " \t x "]


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, near copies in a family, exact copies, shared lines and odd ones."""
    rng = random.Random(5)
    base = words(rng, 120).split()
    family = []
    for k in range(25):
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = f"new{k}"
        family.append(" ".join(copy))
    shared = words(rng, 55, 10_000)
    mixed = [f"{words(rng, 30, 10_000)} {shared} {words(rng, 30, 10_000)}" for _ in range(3)]
    lines = ["\n".join([words(rng, 12), "a common line that many documents hold", words(rng, 9)]) for _ in range(20)]
    return family + family[:3] + mixed + lines + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have the names that the operators use themselves.
    rows = [(k, t, "x", k, "s") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, surrogates string, place long, lang string") \
        .repartition(3).cache()


def shingle_set(text, size=5):
    w = (text or "").lower().split()
    return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingle_set(t) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs.select("doc_id", "text")).collect()}
    assert found == {k: (root[k], links[k]) for k in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_lines_match_a_plain_search(docs, texts):
    seen, expected = [], {}
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            w = set(line.lower().split())
            if not w or not any(len(w & s) >= 0.8 * len(w | s) for s in seen):
                kept.append(line)
            if w:
                seen.append(w)
        expected[k] = None if text is None else "\n".join(kept)
    result = line_dedup.without_repeated_lines(docs)
    assert result.columns == docs.columns
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 8)).round(1)
    points[100:160] = points[100]                       # a vector that many rows share
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").where(
        vector_search.usable(F.col("embedding"))).select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=7, pivots=8, ring_rows=20)
    whole = np.floor(1024 * points).astype(int)
    expected = []
    for q in range(0, 400, 20):
        score = whole @ whole[q]
        best = [v for v in np.lexsort((np.arange(400), -score)) if v != q][:7]
        expected += [(q, n + 1, int(v), int(score[v])) for n, v in enumerate(best)]
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def library_ids(texts):
    plain = Tokenizer.from_str(tokenizer.definition())
    plain.encode_special_tokens = True
    return [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_any_white_space_is_encoded_like_the_library():
    rng = random.Random(12)
    texts = ["".join(rng.choices("ab ,.\n\t 1é\u00a0\u3000", k=rng.randrange(12))) for _ in range(5000)]
    found = tokenizer.TextEncoder(tokenizer.definition()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == library_ids(texts)


def test_token_files_round_trip(spark, docs, texts, scratch):
    path = f"{scratch}/tokens"
    token_files.write_tokens(docs, path, tokenizer.definition(), end_id=2, segment_tokens=1000)
    found, start = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}, 0
    for k, ids in enumerate(library_ids(texts)):
        assert found[k].start == start
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids + [2]
        start += len(ids) + 1


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 1000])
def test_blocks_hold_any_numbers(size):
    rng = np.random.default_rng(size)
    for high in (1, 2, 50_000, 2**32 - 1):
        ids = rng.integers(0, high, size).astype(np.uint32)
        ids[rng.random(size) < 0.05] = 2**32 - 1
        assert (token_files.unpack(token_files.pack(ids), size) == ids).all()


def test_packing_places_every_token_once(docs, texts):
    rows = packing.packed_sequences(docs, tokenizer.definition(), capacity=64, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for k, ids in enumerate(library_ids(texts)):
        assert b"".join(piece for _, piece in sorted(by_doc[k])) == np.array(ids + [0], "<u4").tobytes()
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.length for r in rows) > 0.95 * 64 * len(by_sequence)


def test_chunked_encoding_equals_the_library(docs, texts):
    ranks = byte_pairs.rank_file()
    code = byte_pairs.encoding(ranks, byte_pairs.SPLIT_PATTERN)
    assert isinstance(code, tiktoken.Encoding)
    encoded = byte_pairs.encode(docs, ranks, chunk=100, overlap=40)
    for r in byte_pairs.decode(encoded, ranks).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == np.array(code.encode_ordinary(text), "<u4").tobytes()
        assert hashlib.sha256(r.decoded).digest() == hashlib.sha256(text.encode()).digest()


def test_repeated_rows_of_any_length_are_encoded(spark):
    ranks = b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256))
    rows = [(1, text) for text in ("ab", "some words " * 40, "x" * 300) for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = byte_pairs.encode(docs, ranks, chunk=100, overlap=20).collect()
    assert sorted(bytes(r.ids)[::4].decode() for r in found) == sorted(text for _, text in rows)


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["zu", "xe", "qa"], "cc": ["ño", "éa", "ßu"]}
    make = lambda name: " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(20))
    rows = [(make(name), name) for name in parts for _ in range(60)] + [(None, "aa"), ("x", None), ("", "bb")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    new = [(make(name), name) for name in parts for _ in range(20)] + [(None, "und"), ("12 &", "und"), (LONG, None)]
    found = language.predict(spark.createDataFrame(new, "text string, score string"), model).collect()
    result = language.predict(spark.createDataFrame(new, "text string, lang string"), model).collect()
    assert all(r.lang in (None, r.lang_pred) and 0 <= r.score <= 1 for r in result)
    assert len(found) == len(new) and found[0].lang_pred == "aa"
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert language.scores(pa.array(["abc"]), nothing)[0] == ["und"]


def test_language_score_does_not_depend_on_the_other_texts():
    found = [sorted(b[r == k].tolist()) for texts, k in ((["ab c", "de"], 0), (["de", "ab c"], 1))
             for r, b in [language.ngram_buckets(pa.array(texts))]]
    assert found[0] == found[1]


def test_text_statistics_take_little_memory():
    texts = pa.array([("w" * 998 + ",\n") * 1000] * 4)
    tracemalloc.start()
    counts = quality.text_counts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts["n_punctuation"].tolist() == [1000] * 4
    assert peak < 8 * texts.nbytes


def test_quality_rules(spark, docs):
    rng = random.Random(2)
    good = [words(rng, 80, 5000) for _ in range(80)]
    bad = [" ".join(f"{w}###" for w in words(rng, 80, 5000).split()) for _ in range(80)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad + ["too short", None, LONG])],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(0, 160, 2)], "doc_id long, quality int")
    assert sorted(r.doc_id for r in quality.keep_good(rows, labels).collect()) == list(range(80))
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns


def test_trees_keep_to_their_direction():
    rng = np.random.default_rng(0)
    rows = rng.random((2000, 2))
    positive = (rows[:, 0] + 0.3 * np.sin(12 * rows[:, 0]) + 0.2 * rng.random(2000) > 0.6).astype(float)
    model = fit(rows, positive, np.array([1, 0]))
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(model.probability(grid)) >= -1e-9).all()
    assert ((model.probability(rows) > 0.5) == positive).mean() > 0.85


def test_surrogates_keep_kind_and_reference(spark):
    # Personal data made up for the test.
    rows = [(1, "Mrs Anna Kern and Mr Tom Roe wrote to a.b@mail.example.com. Kern: +1 (555) 010-9999, 4111111111111111"),
            (2, "a.b@mail.example.com or c.d@mail.example.com at 10.20.30.40, 12.5 percent of 2021"), (3, None), (4, ""),
            (5, " ".join(f"10.0.0.{k}" for k in range(10)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert found[3] is None and found[4] == ""
    assert not any(old in found[1] + found[2] for old in ("Kern", "Anna", "Roe", "a.b@", "c.d@", "10.20.30.40", "4111111111111111"))
    first, second = found[1].split(), found[2].split()
    assert first[1].endswith("a") and first[5].endswith("o") and first[2] == first[10].rstrip(":")
    assert first[9 - 0].rstrip(".") == second[0] != second[2]
    assert found[2].endswith("12.5 percent of 2021")
    assert len(set(found[5].split())) == 10
    card = [int(c) for c in first[-1]]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(card)) % 10 == 0


def test_national_phone_numbers(spark):
    # Numbers made up for the test.
    phones = ["(555) 010-0000", "555-010-0000", "555.010.0000", "030 1234567", "(030) 1234567", "020 7946 0000", "(11) 95550-0000"]
    harmless = ["(1998) 123-145", "2021-05-06", "06-05-2021", "1 250 000", "0.5551234", "(555) items", "pages 555-560", "10 1234567"]
    rows = [(k, f"Call {text} today.") for k, text in enumerate(phones + harmless)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    for k, text in rows:
        assert (found[k] != text) == (k < len(phones)) and shape(found[k]) == shape(text), text

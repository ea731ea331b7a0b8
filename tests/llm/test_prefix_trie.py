"""The prefix trie against a plain version of itself, on small rows made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from matchlake.llm import prefix_trie


def plain(conversations):
    """Each prefix's row, from whole sequences of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = lambda node: [m for m in members if m[:len(node)] == node]
    childless = {node for node in members if not any(m[:-1] == node and m for m in members)}
    return sorted((
        min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
        sum(len(m) == len(node) + 1 for m in below(node)), sum(m in childless for m in below(node)),
        sum((len(members[m]) - 1) * len(m[-1][1]) for m in below(node) if m),
        sha256(",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node)))).encode()).hexdigest())
        for node, convs in members.items())


@pytest.mark.parametrize("shard", [0, 1, 3, 12])
def test_trie_matches_a_plain_version(spark, shard):
    rng = random.Random(shard)
    conversations = {rng.randrange(10**6): [(rng.choice("ua"), rng.choice(["", "x", "né"])) for _ in range(rng.randrange(6))]
                     for _ in range(80)}
    common = [("u", "hello"), ("a", "hi")]
    conversations |= {10**7 + k: common for k in range(30)} | {10**8 + k: common * k for k in range(5)}
    conversations[5] = [("u", str(k)) for k in range(300)]
    conversations[6] = conversations[5][:200] + [("u", "other")] * 3
    rows = [(conv, k or None, role, text or None, "extra", "more")
            for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string, shard string")
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns.repartition(4), ids, shard)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == plain(conversations)


def test_repeated_and_missing_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = spark.createDataFrame([(1, 0, None, None), (1, 0, None, None), (2, None, "", "")], schema)
    found = sorted(prefix_trie.prefix_trie(rows).collect())
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in found] == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 1)]
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 40, 5000])
def test_parentheses_close_where_a_stack_says(n):
    rng, signs, open_now, expected = random.Random(n), [], [], {}
    while len(expected) < n:
        if open_now and (rng.random() < 0.5 or len(open_now) + len(expected) == n):
            expected[open_now.pop()] = len(signs)
            signs.append(-1)
        else:
            open_now.append(len(signs))
            signs.append(1)
    opens = np.array(sorted(expected))
    found = prefix_trie.find_close(np.cumsum(signs), opens)
    assert found.tolist() == [expected[k] for k in opens]

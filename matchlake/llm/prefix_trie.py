"""What conversations share from their first turn on, as a trie of their prefixes.

Conversations that begin with the same turns pass through the same nodes, so a trainer or a cache
can process such a prefix once.  Each conversation becomes a path of turn digests; paths in sorted
order visit the trie depth first.  The sorted paths are cut into shards, and each shard writes its
part of the trie as balanced parentheses: a node opens before its subtree and closes after it.  Finding a
closing parenthesis delimits the subtree, and differences of cumulative arrays count what is in it.
Nodes that lie on a cut stand in several shards, and their parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.ranking import ranked
from matchlake.operators.joins import bounded
from matchlake.sources.workspace import work_folder, written

KEY = 32                        # hex digits of a turn's digest
SHARD = 12                      # a shard holds 2 ** SHARD different conversations
SLICE = 4096                    # conversation ids joined in one piece before they are hashed
WIDTH = 64                      # parentheses in a block
NO_ENDS = sha256().hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, node_key string, parent_key string")


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses that open at `opens` close; `excess` counts those open after each place.

    Blocks of blocks keep the least excess in them, so a search skips the blocks that stay above.
    """
    levels = []
    while True:
        padded = np.full(-(-len(excess) // WIDTH) * WIDTH, np.iinfo(np.int32).max, np.int32)
        padded[:len(excess)] = excess
        levels.append(padded.reshape(-1, WIDTH))
        if len(levels[-1]) == 1:
            break
        excess = levels[-1].min(axis=1)
    closes = np.empty(len(opens), np.int64)
    for start in range(0, len(opens), 1 << 14):
        left = np.arange(start, min(start + (1 << 14), len(opens)))
        at, target = opens[left], levels[0].ravel()[opens[left]] - 1
        for height, blocks in enumerate(levels):
            hit = (blocks[at // WIDTH] <= target[:, None]) & (np.arange(WIDTH) > (at % WIDTH)[:, None])
            found = hit.any(axis=1)
            place = at[found] // WIDTH * WIDTH + hit[found].argmax(axis=1)
            for lower in levels[:height][::-1]:
                place = place * WIDTH + (lower[place] <= target[found, None]).argmax(axis=1)
            closes[left[found]] = place
            left, at, target = left[~found], at[~found] // WIDTH, target[~found]
    return closes


def _range_minimum(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The least value of each range; no range is empty."""
    result, width, table = np.empty(len(starts), values.dtype), 1, values
    reach = np.frexp(stops - starts)[1] - 1         # the largest power of two that fits
    for power in range(int(reach.max()) + 1):
        mine = reach == power
        result[mine] = np.minimum(table[starts[mine]], table[stops[mine] - width])
        table, width = np.minimum(table[:-width], table[width:]) if len(table) > width else table, 2 * width
    return result


def _common(a: str, b: str) -> int:
    """How many turns two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * KEY] == b[:middle * KEY] else (low, middle - 1)
    return low


def _prefix_keys(path: str, depth: int) -> Iterator[str]:
    """Names of the nodes of a path from the root to `depth`, the same in every shard."""
    running = sha256()
    for k in range(depth + 1):
        yield running.hexdigest()
        running.update(path[k * KEY:(k + 1) * KEY].encode())


def shard_nodes(rows: pd.DataFrame, before: str | None, after: str | None) -> pd.DataFrame:
    """The nodes of a shard of sorted, different paths; `before` and `after` are the paths around it.

    A node that the path before also has is counted as a child, a leaf or a text there.  Shared nodes
    carry a key, and what they hold is this shard's part only.
    """
    paths, n = rows["path"].tolist(), len(rows)
    lengths = np.array([len(path) // KEY for path in paths])
    common = np.array([-1, *map(_common, paths, paths[1:])])
    first = -1 if before is None else _common(before, paths[0])
    last = -1 if after is None else _common(paths[-1], after)

    new = lengths - common                                      # nodes that each path opens
    closing = np.append(np.concatenate([[-1], lengths[:-1]]) - common, lengths[-1] + 1)
    counts = np.column_stack([closing, np.append(new, 0)]).ravel()
    signs = np.repeat(np.tile(np.array([-1, 1], np.int32), n + 1), counts)
    excess = np.cumsum(signs, dtype=np.int32)
    opens = np.flatnonzero(signs > 0)
    nodes = np.arange(len(opens))
    stops = nodes + (find_close(excess, opens) - opens + 1) // 2     # the node after each subtree
    depth = excess[opens] - 1
    ends = np.cumsum(new) - 1                                   # the node where each path ends

    parent, spine = nodes - 1, []                               # spine: the present path's nodes by depth
    for start, stop, shared in zip(ends - new + 1, ends + 1, common):
        del spine[shared + 1:]
        parent[start] = spine[-1] if spine else -1
        spine += range(start, stop)
    own = np.ones(len(nodes), np.int64)
    own[:first + 1] = 0
    leaf = signs[opens + 1] < 0
    leaf[ends[-1]] &= last < lengths[-1]
    chars = np.concatenate([[0], *(c[max(k, 0):] for c, k in zip(rows["chars"], common))]).astype(np.int64)
    members = np.zeros(len(nodes), np.int64)
    members[ends] = rows["n_convs"]
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    least[ends] = rows["conv_id"]

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[stops] - sums[nodes]

    n_convs, conv_id = within(members), _range_minimum(least, nodes, stops)
    keys = np.full(len(nodes), None, object)
    keys[:first + 1] = list(_prefix_keys(paths[0], first)) if first >= 0 else []
    keys[spine[:last + 1]] = list(_prefix_keys(paths[-1], last)) if last >= 0 else []
    hashes = np.full(len(nodes), None, object)
    hashes[ends] = rows["ends_sha256"]
    inner = parent >= 0
    return pd.DataFrame({
        "conv_id": conv_id, "depth": depth, "parent_conv_id": pd.array(conv_id[parent], "Int64"),
        "n_convs": n_convs, "n_children": np.bincount(parent[inner], own[inner], len(nodes)).astype(np.int64),
        "n_leaves": within(leaf), "saved_tokens": within((n_convs - own) * chars), "ends_sha256": hashes,
        "node_key": keys, "parent_key": np.where(inner, keys[parent], None),
    }).assign(parent_conv_id=lambda d: d["parent_conv_id"].where(inner))


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different conversation from its members' ids, piece by piece in order."""
    path, running, first, n = None, sha256(), 0, 0

    def row() -> pa.RecordBatch:
        return pa.record_batch([[first], [n], [running.hexdigest()]], ["conv_id", "n_convs", "ends_sha256"])

    for batch in batches:
        for whole, ids, least, count in zip(*(batch.column(c).to_pylist() for c in ("whole", "ids", "first", "n"))):
            if whole != path:
                if n:
                    yield row()
                path, running, first, n = whole, sha256(), least, 0
            running.update(("," * (n > 0) + ids).encode())
            n += count
    if n:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for each different prefix of the conversations in `turns` (conv_id, turn, role, text).

    Turns follow their number, null first, and turns of one number follow their digest.  A null role or
    text counts as empty.  `conversations` may add ids (conv_id) that have no turn; they end at the root.
    Without any conversation there is no node.  Ids are integers and not null.

    conv_id is the prefix's smallest member and parent_conv_id that of the prefix one turn shorter.  n_leaves
    and saved_tokens count over the subtree; saved_tokens are the characters of last turns that
    members after the first needn't process again.  ends_sha256 hashes the ids that end at the node.

    Only digests of turns are shuffled.  A conversation's digests stand in one row, 36 bytes for each
    turn.  Members of one conversation, however many, are hashed in a stream.
    """
    folder = work_folder(turns.sparkSession, "trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, KEY)
    keyed = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", key.alias("key"),
                                             F.char_length(text).alias("chars")).alias("t"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = written(keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join("t.key", "").alias("path"), F.col("t.chars").alias("chars")), f"{folder}/conversations")

    pieces = whole.groupBy(F.sha2("path", 256).alias("whole"), F.floor(F.col("conv_id") / SLICE).alias("slice")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.min("conv_id").alias("first"), F.count("*").alias("n"))
    members = pieces.repartition("whole").sortWithinPartitions("whole", "slice") \
        .mapInArrow(_hash_members, "conv_id long, n_convs long, ends_sha256 string")
    different = ranked(whole.join(members, "conv_id").withColumn("all", F.lit("")), "all", ["path"], f"{folder}/different")

    # The rows next to a cut go to both shards, so that each knows the paths around it.
    mine, edge = F.shiftright("place", shard), F.col("place") % (1 << shard)
    shards = F.array_compact(F.array(mine, F.when(edge == 0, mine - 1), F.when(edge == (1 << shard) - 1, mine + 1)))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        side = np.sign((rows["place"].to_numpy() >> shard) - key[0])
        if not (side == 0).any():
            return pd.DataFrame(columns=[field.split()[0] for field in NODE.split(", ")])
        around = {s: path for s, path in zip(side, rows["path"]) if s}
        return shard_nodes(rows[side == 0].reset_index(drop=True), around.get(-1), around.get(1))

    parts = written(different.withColumn("shard", F.explode(shards)).groupBy("shard").applyInPandas(build, NODE),
                    f"{folder}/parts")
    merged = written(parts.where("node_key IS NOT NULL").groupBy("node_key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256")), f"{folder}/merged")
    nodes = parts.where("node_key IS NULL").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return nodes.join(bounded(parents), "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))

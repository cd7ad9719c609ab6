"""The prefix trie of conversations: which beginnings they share, and how many words need not be processed twice.

Conversations are sequences of turn codes. They are dealt to shards by ranges of these sequences, so that a beginning
shared by very many is spread over several shards. Each shard numbers its turns and inserts its sequences into a
ternary search tree, medians first, which keeps the siblings balanced. Children are always made after their parents, so
one pass backwards over the nodes adds up members, leaves and savings. Only the nodes on the paths of a shard's first and
last sequence can occur in other shards as well; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.common import materialize
from cohortkit.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
SHARD_TURNS = 200_000
BROADCAST_NODES = 500_000
MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                  *((m, pa.int64()) for m in MEASURES), ("ends_sha256", pa.string()), ("words", pa.int64()),
                  ("path", pa.binary()), ("parent_path", pa.binary()), ("ends", pa.string())])
NODE_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string, words long, path binary, parent_path binary, ends string")


class TernaryTree:
    """Nodes as parallel lists: a turn, links to siblings with smaller and larger turns, and to the first child."""

    def __init__(self):
        self.turn, self.low, self.high, self.below, self.parent = [-1], [0], [0], [0], [-1]

    def _add(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        for links in (self.low, self.high, self.below):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes from the root along ``turns``; missing ones are made."""
        path = [0]
        for turn in turns:
            at = path[-1]
            if not (node := self.below[at]):
                node = self.below[at] = self._add(turn, at)
            while self.turn[node] != turn:
                side = self.low if turn < self.turn[node] else self.high
                if not side[node]:
                    side[node] = self._add(turn, at)
                node = side[node]
            path.append(node)
        return path


def medians_first(n: int) -> Iterator[int]:
    """0..n-1, each range's middle before its halves."""
    waiting = [(0, n)]
    for low, high in waiting:
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def shard_nodes(keys: list[int], codes: list[list[bytes]], words: list[list[int]]) -> list[dict]:
    """The trie nodes of conversations in ascending order of (codes, key).

    Nodes that other shards may have too come with a path code, and count only what lies below their other children.
    """
    numbers = {code: i for i, code in enumerate(sorted(set(chain.from_iterable(codes))))}
    starts = [i for i in range(len(keys)) if not i or codes[i] != codes[i - 1]]
    tree = TernaryTree()
    members, least, own_words, ends = [0], [keys[0]], [0], defaultdict(str)
    edge: dict[int, bytes] = {}
    for k in medians_first(len(starts)):
        first, stop = starts[k], starts[k + 1] if k + 1 < len(starts) else len(keys)
        path = tree.insert([numbers[code] for code in codes[first]])
        for depth, node in enumerate(path):
            if node == len(members):
                members.append(0)
                least.append(keys[first])
                own_words.append(words[first][depth - 1])
            members[node] += stop - first
            least[node] = min(least[node], keys[first])
        ends[path[-1]] = ",".join(map(str, keys[first:stop]))
        if k in (0, len(starts) - 1):
            code = b""
            for node, turn in zip(path, [b"", *codes[first]]):
                code = edge[node] = hashlib.md5(code + turn).digest()

    children, leaves, saved = ([0] * len(members) for _ in range(3))
    for node in range(len(members) - 1, -1, -1):
        if node in edge:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * own_words[node]
        up = tree.parent[node]
        children[up] += 1
        leaves[up] += leaves[node]
        saved[up] += saved[node]

    depth, rows = [0] * len(members), []
    for node, up in enumerate(tree.parent):
        depth[node] = depth[up] + 1 if node else 0
        rows.append({
            "conv_id": least[node], "depth": depth[node], "parent_conv_id": None if up < 0 or up in edge else least[up],
            "n_convs": members[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
            "ends_sha256": None if node in edge else hashlib.sha256(ends[node].encode()).hexdigest(),
            "words": own_words[node], "path": edge.get(node), "parent_path": edge.get(up),
            "ends": ends[node] if node in edge and ends[node] else None})
    return rows


def merge_nodes(rows: list[dict]) -> list[dict]:
    """Nodes that several shards may share, added up by path code, with everything below them."""
    merged: dict[bytes, dict] = {}
    for row in rows:
        if (node := merged.get(row["path"])) is None:
            merged[row["path"]] = row
            continue
        node["conv_id"] = min(node["conv_id"], row["conv_id"])
        for measure in MEASURES:
            node[measure] += row[measure]
    for node in sorted(merged.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if up := merged.get(node["parent_path"]):
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = up["conv_id"]
    return list(merged.values())


def sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, codes, words): a 128-bit code and the number of words of every turn of a conversation, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("code"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "code", "words")

    def run(batches):
        key, codes, words = None, [], []
        row = lambda: pa.RecordBatch.from_pydict({"conv_id": pa.array([key]), "codes": pa.array([codes], pa.list_(pa.binary())),
                                                  "words": pa.array([words], pa.list_(pa.int64()))})
        for batch in batches:
            for now, code, n in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key:
                    if key is not None:
                        yield row()
                    key, codes, words = now, [], []
                codes.append(code)
                words.append(n)
        if key is not None:
            yield row()

    return ordered.mapInArrow(run, "conv_id long, codes array<binary>, words array<long>")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest conversation that begins so, depth the beginning's number of turns (0: the root), and
    parent_conv_id the conv_id of the beginning one turn shorter. n_convs counts the conversations, n_children the next
    turns found, n_leaves the beginnings in the subtree that none continues. saved_tokens adds up, over the subtree, the
    words of each last turn times the conversations beyond the first. ends_sha256 is the digest of the ids of the
    conversations that end here, ascending and joined by commas.

    Turns are ordered by turn (null first), then role and text; repeated rows are turns of their own, null roles and texts
    count as empty, and rows without conv_id are left out. ``conversations`` (conv_id) may add some without turns. Other
    columns are ignored. An empty table gives no rows. A task holds about 24 bytes for each turn of a conversation.
    """
    spark = turns.sparkSession
    ship_package(spark)
    found = sequences(turns)
    if conversations is not None:
        empty = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(
            turns.select(F.col("conv_id").cast("long")), "conv_id", "left_anti")
        found = found.union(empty.select("conv_id", F.array().cast("array<binary>"), F.array().cast("array<long>")))
    found = materialize(found)
    total = found.agg(F.sum(F.size("codes"))).collect()[0][0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TURNS))

    def build(batches):
        keys, codes, words = [], [], []
        for batch in batches:
            for own, column in zip((keys, codes, words), batch.columns):
                own += column.to_pylist()
        rows = shard_nodes(keys, codes, words) if keys else []
        for low in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[low:low + 10_000], NODE)

    ranged = found.repartitionByRange(shards, "codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    nodes = materialize(ranged.mapInArrow(build, NODE_COLUMNS))
    shared = nodes.where("path IS NOT NULL")

    def merge(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield pa.RecordBatch.from_pylist(merge_nodes(rows), NODE)

    def digest(batches):
        path, state = None, None
        row = lambda: pa.RecordBatch.from_pydict({"path": pa.array([path]), "digest": pa.array([state.hexdigest()])})
        for batch in batches:
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if now != path:
                    if path is not None:
                        yield row()
                    path, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if path is not None:
            yield row()

    # One task merges them: two paths a shard, whatever number of conversations these stand for.
    merged = materialize(shared.withColumn("ends", F.lit(None).cast("string")).repartition(1).mapInArrow(merge, NODE_COLUMNS))
    ends = (shared.where("ends IS NOT NULL").select("path", F.substring_index("ends", ",", 1).cast("long").alias("first"), "ends")
            .repartition("path").sortWithinPartitions("path", "first").mapInArrow(digest, "path binary, digest string"))
    small = F.broadcast if merged.count() <= BROADCAST_NODES else lambda table: table
    top = merged.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    parents = small(merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("found")))
    rest = nodes.where("path IS NULL").join(parents, "parent_path", "left").withColumn(
        "parent_conv_id", F.coalesce("found", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *MEASURES, "ends_sha256"]
    return top.select(columns).union(rest.select(columns))

"""The prefix trie of conversations: which openings are shared, by how many, and what
is saved by handling them once.

A turn is reduced to a digest of its role and text and the size of the text, and a
conversation to the run of these: its path. Paths are sorted over range-partitioned
shards. Some of the conversations stand between two shards, and the prefixes of these
splitters are the only nodes whose members can lie in several shards. They form the
skeleton. Each shard is read once, in order; it finishes all other nodes on its own and
gives a part of every skeleton node that it touches, and the parts are then added up.

No task holds more than one path and the unfinished nodes above and beside it. Texts are
never shuffled. A conversation is one row of 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.llm.text import stored

#: Bytes of a turn in a path: the digest and the size of the text.
TURN = 20
DIGEST = 16
#: Turns in a shard, about, and the fewest that are worth a shard of their own.
SHARD_TURNS = 200_000
LEAST_TURNS = 4_000
#: Sampled conversations for each shard, and the bytes of all splitters together, which
#: every task gets. Beyond that, shards become larger.
SAMPLED = 16
SPLITTER_BYTES = 1 << 25
#: Ids of conversations that end at a skeleton node, in one row.
ENDS = 50_000

NODES = """key binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string"""
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation in ``turns``, and of those without a turn
    that ``conversations`` names."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # With the size of the role first, no two turns give the same characters.
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    size = F.lpad(F.hex(F.octet_length(text)), 2 * (TURN - DIGEST), "0")
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", F.concat(digest, size).alias("turn_path")).alias("turn")
    )
    in_order = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["turn_path"])
    paths = hashed.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))
    if conversations is None:
        return paths
    named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return named.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def choose_splitters(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> list[tuple[bytes, int]]:
    """Conversations, as (path, conv_id), that cut all of them into even shards."""
    total = paths.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("path")), F.lit(0)).alias("b")).first()
    cores = paths.sparkSession.sparkContext.defaultParallelism
    turns = total["b"] // TURN
    shards = max(-(-turns // shard_turns), min(cores, turns // LEAST_TURNS))
    if shards <= 1:
        return []
    share = min(SAMPLED * shards / total["n"], SPLITTER_BYTES / total["b"])
    drawn = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 32)) < int(share * (1 << 32))
    sample = sorted((bytes(r["path"]), r["conv_id"]) for r in paths.where(drawn).collect())
    return [sample[i * len(sample) // shards] for i in range(1, shards)] if len(sample) >= shards else sample


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from their start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    low, high = 0, size // TURN
    while high - low > 1:
        middle = (low + high) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle
    return low


class Node:
    """An open node: what is known of the conversations below it so far."""

    __slots__ = ("least", "n", "children", "leaves", "saved", "ends", "below")

    def __init__(self):
        self.least = None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends = None
        self.below: list[dict] = []


class Shard:
    """Reads the sorted conversations of one shard and gives rows of ``NODES``.

    ``before`` is the first path of the shard, ``after`` that of the next one, or None
    at either end.
    """

    def __init__(self, before: bytes | None, after: bytes | None):
        self.before, self.after = before, after
        self.path = b""
        self.skeleton = 0
        self.open = [Node()]
        self.rows: list[dict] = []

    def add(self, path: bytes, conv_id: int) -> None:
        if path != self.path:
            self.close(_shared(path, self.path))
            self.path = path
            # Nodes down to this depth may have members in other shards.
            self.skeleton = max((_shared(path, x) for x in (self.before, self.after) if x is not None), default=0)
            self.open += [Node() for _ in range(len(path) // TURN + 1 - len(self.open))]
        node = self.open[-1]
        node.n += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if len(self.open) - 1 <= self.skeleton:
            node.ends = node.ends or []
            node.ends.append(str(conv_id))
            if len(node.ends) == ENDS:
                self._give_ends(node, len(self.open) - 1)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def close(self, depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while len(self.open) - 1 > depth:
            at = len(self.open) - 1
            self._finish(self.open.pop(), at, self.open[-1])

    def end(self) -> None:
        self.close(0)
        self._finish(self.open.pop(), 0, None)

    def _key(self, depth: int) -> bytes:
        return hashlib.md5(self.path[: depth * TURN]).digest()

    def _give_ends(self, node: Node, depth: int) -> None:
        self.rows.append({"key": self._key(depth), "conv_id": int(node.ends[0]), "ends": ",".join(node.ends)})
        node.ends = None

    def _finish(self, node: Node, depth: int, parent: Node | None) -> None:
        shared = depth <= self.skeleton
        size = int.from_bytes(self.path[depth * TURN - (TURN - DIGEST) : depth * TURN]) if depth else 0
        # The last shard of a node counts the node itself, the others only what is in it.
        last = not shared or self.after is None or self.after[: depth * TURN] != self.path[: depth * TURN]
        node.saved += size * (node.n - last)
        # Longer conversations sort last, so a node whose last member ends there has no child.
        if last and len(self.path) == depth * TURN:
            node.leaves += 1
        row = {
            "depth": depth,
            "conv_id": node.least,
            "n_convs": node.n,
            "n_children": node.children,
            "n_leaves": node.leaves,
            "saved_tokens": node.saved,
        }
        if shared:
            if node.ends:
                self._give_ends(node, depth)
            row |= {"key": self._key(depth), "parent": self._key(depth - 1) if depth else None}
            self.rows.append(row)
        else:
            for child in node.below:
                child["parent_conv_id"] = node.least
            self.rows += node.below
            row["ends_sha256"] = node.ends.hexdigest() if node.ends else NO_ENDS
            if depth - 1 <= self.skeleton:
                self.rows.append(row | {"parent": self._key(depth - 1)})
            else:
                parent.below.append(row)
        if parent is not None:
            parent.n += node.n
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
            parent.children += last
            parent.leaves += node.leaves
            parent.saved += node.saved


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each run of rows with the same key."""
    key, found = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] == key:
                found.update(b",")
            elif key is not None:
                yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [found.hexdigest()]})
            if row["key"] != key:
                key, found = row["key"], hashlib.sha256()
            found.update(row["ends"].encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [found.hexdigest()]})


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by ``turn``, missing ones first, and equal ones by their content; repeated
    rows are turns of their own. A missing role or text is an empty one. Rows without a
    conv_id belong to no conversation. ``conversations`` may name ids (``conv_id``) that
    have no turns. No conversations give no rows, otherwise the first node is the root,
    which has no turns.

    Of each node: conv_id (the smallest id that starts with it), depth (its turns),
    parent_conv_id, n_convs (conversations that start with it), n_children, n_leaves
    (childless nodes in its subtree), saved_tokens (bytes of text that needn't be handled
    again if each node of the subtree is handled once), and ends_sha256 (of the
    comma-joined ids that end there, in ascending order).
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "paths")
    splitters = spark.sparkContext.broadcast(choose_splitters(paths, shard_turns))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            shards = pa.array([bisect_right(splitters.value, row) for row in rows], pa.int32())
            yield batch.append_column("shard", shards)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        schema = pa.schema(
            [(x, pa.binary()) for x in ("key", "parent")]
            + [("depth", pa.int32())]
            + [(x, pa.int64()) for x in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
            + [(x, pa.string()) for x in ("ends_sha256", "ends")]
        )
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                if shard is None:
                    k, cuts = part.column("shard")[0].as_py(), splitters.value
                    shard = Shard(cuts[k - 1][0] if k else None, cuts[k][0] if k < len(cuts) else None)
                for path, conv_id in zip(part.column("path").to_pylist(), part.column("conv_id").to_pylist(), strict=True):
                    shard.add(path, conv_id)
                yield pa.RecordBatch.from_pylist(shard.rows, schema)
                shard.rows.clear()
        if shard is not None:
            shard.end()
            yield pa.RecordBatch.from_pylist(shard.rows, schema)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, shard int")
    shards = dealt.repartitionById(len(splitters.value) + 1, "shard").sortWithinPartitions("path", "conv_id")
    nodes = stored(shards.mapInArrow(scan, NODES), "nodes")

    ends = nodes.where("ends is not null").select("key", "conv_id", "ends")
    hashed = ends.repartition("key").sortWithinPartitions("key", "conv_id")
    hashed = hashed.mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    skeleton = (
        nodes.where("key is not null and ends is null")
        .groupBy("key")
        .agg(
            F.first("parent").alias("parent"),
            F.first("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(x).alias(x) for x in sums],
        )
        .join(hashed, "key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    )
    skeleton = stored(skeleton, "skeleton")
    # As many rows as the splitters have turns, so at most SPLITTER_BYTES / TURN.
    parents = F.broadcast(skeleton.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    alone = nodes.where("key is null").select("parent", *columns)
    joint = skeleton.select("parent", *[F.lit(None).cast("long").alias(c) if c == "parent_conv_id" else c for c in columns])
    return (
        alone.unionByName(joint)
        .join(parents, "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
        .select(*columns)
    )

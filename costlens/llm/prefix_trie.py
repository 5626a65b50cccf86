"""The prefix trie of many conversations: which openings they share, and how many tokens sharing them saves.

A conversation is a path of turns.  Paths are sorted and dealt to shards at
sampled splitters.  A prefix can reach over the end of a shard only if it is
also a prefix of the splitter there, so these prefixes form a small skeleton
that every task knows.  Each sorted shard finishes all other nodes by itself;
of the skeleton's nodes it gives partial aggregates, which are then combined.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.runtime import materialize

TURN_BYTES = 16
#: A splitter keeps this many turns, which bounds the skeleton by shards x turns; longer equal paths share a shard.
SPLITTER_TURNS = 256
#: Conversations sampled for each shard.  Only the balance of the shards depends on them.
SAMPLES = 20
#: Characters of ids that a skeleton node gives in one row.
ENDS_CHARS = 1 << 16

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
_FOUND = f"kind string, place int, words bigint, ends string, {NODE}"
_FOUND_ARROW = pa.schema(
    [("kind", pa.string()), ("place", pa.int32()), ("words", pa.int64()), ("ends", pa.string())]
    + [(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in NODE.split(", ")])


def collect_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from a table of single turns, ordered by turn (null first), then role and text."""
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.struct("turn", *said).alias("t")).groupBy("conv_id")
    return rows.agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(chats: DataFrame) -> DataFrame:
    """(conv_id, path, words): a fixed-width digest and the number of words of every turn."""

    def digest(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
        return F.substring(F.sha2(whole, 256), 1, 2 * TURN_BYTES)

    def words(t: Column) -> Column:
        return F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))

    return chats.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(F.transform("turns", digest), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("turns", words), F.array().cast("array<int>")).alias("words"))


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Where the sorted paths are cut; the first entry stands before all of them and makes the root a skeleton node."""
    known = paths.select(F.substring("path", 1, TURN_BYTES * SPLITTER_TURNS).alias("path"), "conv_id")
    sample = known.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLES * shards).collect()
    cuts = sorted((bytes(r.path), r.conv_id) for r in sample)[SAMPLES::SAMPLES]
    return [(b"", -(1 << 63)), *sorted(set(cuts))]


def _place(cuts: list[bytes], prefix: bytes) -> int | None:
    """The first splitter that starts with the prefix; with the depth it names a skeleton node."""
    at = bisect_left(cuts, prefix)
    return at if at < len(cuts) and cuts[at].startswith(prefix) else None


@dataclass(slots=True)
class _Node:
    depth: int
    place: int | None
    words: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    held: list[dict] = field(default_factory=list)  # finished children that wait for this node's conv_id

    def add(self, child: _Node) -> None:
        """Take in a finished child."""
        self.conv_id = child.conv_id if self.conv_id is None else min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved

    def finish(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.words

    def row(self, kind: str, **more) -> dict:
        return {"kind": kind, "depth": self.depth, "conv_id": self.conv_id, "n_convs": self.n_convs,
                "n_children": self.n_children, "n_leaves": self.n_leaves, "saved_tokens": self.saved} | more


def _ends_row(node: _Node) -> dict:
    row = {"kind": "ends", "place": node.place, "depth": node.depth, "conv_id": node.ends[0],
           "ends": ",".join(map(str, node.ends))}
    node.ends = []
    return row


def _close(node: _Node, parent: _Node | None) -> Iterator[dict]:
    """The rows that are known once no more paths pass through a node."""
    if node.place is not None:
        if node.ends:
            yield _ends_row(node)
        yield node.row("part", place=node.place, words=node.words)
        return
    node.finish()
    parent.add(node)
    for child in node.held:
        yield child | {"parent_conv_id": node.conv_id}
    row = node.row("node", ends_sha256=hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest())
    if parent.place is None:
        parent.held.append(row)
    else:
        yield row | {"place": parent.place}


def _walk(cuts: list[bytes]):
    """Read sorted shards; give finished nodes and partial aggregates of skeleton nodes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard, last, stack = None, b"", []

        def close_to(depth: int) -> Iterator[dict]:
            while len(stack) > depth:
                node = stack.pop()
                yield from _close(node, stack[-1] if stack else None)

        for batch in batches:
            for at, path, conv, words in zip(*(c.to_pylist() for c in batch.columns)):
                shared = 0
                if at == shard:
                    most = min(len(path), len(last)) // TURN_BYTES
                    while shared < most and path[shared * TURN_BYTES : (shared + 1) * TURN_BYTES] == last[
                            shared * TURN_BYTES : (shared + 1) * TURN_BYTES]:
                        shared += 1
                    yield from close_to(shared + 1)
                else:
                    yield from close_to(0)
                    stack.append(_Node(0, 0, 0))
                for depth in range(shared + 1, len(words) + 1):
                    on_skeleton = stack[-1].place is not None
                    place = _place(cuts, path[: depth * TURN_BYTES]) if on_skeleton else None
                    stack.append(_Node(depth, place, words[depth - 1]))
                shard, last, node = at, path, stack[-1]
                node.n_convs += 1
                node.conv_id = conv if node.conv_id is None else min(node.conv_id, conv)
                node.ends.append(conv)
                if node.place is not None and len(node.ends) * 20 > ENDS_CHARS:
                    yield _ends_row(node)
        yield from close_to(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in rows(batches):
            held.append(row)
            if len(held) == 4096:
                yield pa.RecordBatch.from_pylist(held, schema=_FOUND_ARROW)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema=_FOUND_ARROW)

    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each skeleton node in order, piece by piece."""
    key, digest = None, None

    def out(place: int, depth: int, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([depth]), pa.array([text])],
                                          names=["place", "depth", "digest"])

    for batch in batches:
        for place, depth, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (place, depth) == key:
                digest.update(b",")
            else:
                if key:
                    yield out(*key, digest.hexdigest())
                key, digest = (place, depth), hashlib.sha256()
            digest.update(text.encode())
    if key:
        yield out(*key, digest.hexdigest())


def _skeleton(found: DataFrame, cuts: list[bytes]) -> list[tuple]:
    """(place, *node) of every skeleton node: the shards' partial aggregates, combined from the deepest node up."""
    parts = found.where("kind = 'part'").groupBy("place", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    ends = found.where("kind = 'ends'").select("place", "depth", "conv_id", "ends").repartition("place", "depth")
    ends = ends.sortWithinPartitions("place", "depth", "conv_id").select("place", "depth", "ends")
    digests = {(r.place, r.depth): r.digest for r in ends.mapInArrow(
        _hash_ends, "place int, depth bigint, digest string").collect()}
    nodes = {(r.place, r.depth): _Node(r.depth, r.place, r.words, r.conv_id, r.n_convs, r.n_children, r.n_leaves,
                                       r.saved_tokens) for r in parts}
    parents = {}
    for place, depth in sorted(nodes, key=lambda k: -k[1]):
        nodes[place, depth].finish()
        if depth:
            parents[place, depth] = above = _place(cuts, cuts[place][: (depth - 1) * TURN_BYTES]), depth - 1
            nodes[above].add(nodes[place, depth])
    return [(k[0], n.conv_id, n.depth, nodes[parents[k]].conv_id if k in parents else None, n.n_convs, n.n_children,
             n.n_leaves, n.saved, digests.get(k, hashlib.sha256().hexdigest())) for k, n in nodes.items()]


def prefix_trie(chats: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations in `chats` (conv_id, turns array<struct<role, text>>).

    A node is named by `conv_id`, its smallest member, and `depth`, its number
    of turns; the root has depth 0 and all conversations as members.
    `saved_tokens` counts the words that need not be processed again where
    members share a node, over the node and all below it.  `ends_sha256`
    digests the ids of the members that end at the node.

    Null roles and texts count as empty, null turns as none; a conversation
    without turns ends at the root.  Rows that repeat a conv_id are members
    each; rows without one are left out, as no node could name them.  An empty
    table gives an empty result.  Further columns are ignored.
    """
    spark = chats.sparkSession
    paths = materialize(_paths(chats))
    splitters = _splitters(paths, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = [path for path, _ in splitters]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(splitters, row) for row in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.select(["path", "conv_id", "words"]).columns],
                                             names=["shard", "path", "conv_id", "words"])

    dealt = paths.mapInArrow(deal, "shard int, path binary, conv_id bigint, words array<int>").repartition("shard")
    found = materialize(dealt.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(_walk(cuts), _FOUND))
    skeleton = spark.createDataFrame(_skeleton(found, cuts), f"place int, {NODE}")
    columns = [c.split()[0] for c in NODE.split(", ")]
    above = skeleton.select("place", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    finished = found.where("kind = 'node'").join(F.broadcast(above), ["place", "depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(columns).unionByName(skeleton.select(columns))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix trie of the conversations table."""
    return prefix_trie(collect_turns(spark.read.parquet(f"{data_dir}/conversations.parquet")))

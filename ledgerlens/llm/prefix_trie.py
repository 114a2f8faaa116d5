"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns and dealt to shards at a few sampled
ones, the splitters. A node of the trie whose path no splitter follows has all
its members in one shard, which finishes it alone while reading its sorted rows
once. The paths of the splitters are the skeleton of the trie. It is small and
known to every task; for its nodes each shard gives partial figures, which are
added up afterwards. Splitters tell equal conversations apart by their id, so a
conversation that repeats very often is spread over several shards as well.

Only digests of turns are compared, sorted and shuffled, never their texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

#: Conversations sampled for each shard, to choose splitters.
SAMPLED_PER_SHARD = 30
#: Turns of a splitter that count, so that the skeleton stays small.
SPLITTER_TURNS = 200
#: Ids of a skeleton node that a shard hands on in one piece.
IDS_AT_ONCE = 50_000
ROWS_AT_ONCE = 10_000
NO_ENDS = hashlib.sha256().hexdigest()

#: What shards return: finished nodes, parts of skeleton nodes, and ids of conversations that end at skeleton nodes.
FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_bytes"]
FOUND = pa.schema(
    [("kind", pa.string()), ("skeleton", pa.int64()), ("place", pa.int64())]
    + [(name, pa.int64()) for name in FIGURES] + [("ends", pa.string())]
)
FOUND_COLUMNS = "kind string, skeleton long, place long, " + ", ".join(f"{n} long" for n in FIGURES) + ", ends string"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order: conv_id and turns, an array of (digest, n_bytes).

    Reads one row for each turn: conv_id, turn, role and text. A missing turn
    number comes first; turns that share a number follow each other by role,
    then by how their text starts. A missing role or text is empty, repeated
    rows are turns like any other, and n_bytes is the size of the text in UTF-8.
    The turns of one conversation meet in one task, 50 to 100 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.left(text, F.lit(16)).alias("start"),
        # The length of the role tells where the text begins.
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    rows = conversations.select("conv_id", turn.alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.digest, t.n_bytes)).alias("turns"))


class Skeleton:
    """The trie of the splitters' paths. Node 0 is the root; a node comes after its parent."""

    def __init__(self, splitters: list[tuple[list[bytes], int]]):
        self.splitters = splitters
        self.parents, self.depths = [-1], [0]
        self.children: dict[tuple[int, bytes], int] = {}
        for path, _ in splitters:
            at = 0
            for turn in path:
                if (at, turn) not in self.children:
                    self.children[at, turn] = len(self.parents)
                    self.parents.append(at)
                    self.depths.append(self.depths[at] + 1)
                at = self.children[at, turn]

    def shard(self, path: list[bytes], conv_id: int) -> int:
        return bisect_right(self.splitters, (list(path), conv_id))


class _Node:
    """A node on the path that a shard is reading, with the figures of its members so far."""

    __slots__ = ("skeleton", "n_bytes", "first", "n_convs", "n_children", "n_leaves", "saved", "ends", "pieces", "waiting")

    def __init__(self, skeleton: int, n_bytes: int):
        self.skeleton, self.n_bytes = skeleton, n_bytes
        self.first: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = self.pieces = 0
        self.ends: list[str] = []
        self.waiting: list[dict] = []


def _shard_nodes(rows: Iterator[tuple[int, int, list[bytes], list[int]]], skeleton: Skeleton) -> Iterator[dict]:
    """The nodes of sorted shards, from rows of (shard, conv_id, digests, sizes)."""
    shard, path, open_nodes = None, [], []

    def hand_on(node: _Node) -> Iterator[dict]:
        if node.ends:
            place = (shard << 32) + node.pieces
            yield {"kind": "ends", "skeleton": node.skeleton, "place": place, "ends": ",".join(node.ends)}
            node.pieces, node.ends = node.pieces + 1, []

    def close(depth: int) -> Iterator[dict]:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            above = open_nodes[-1] if open_nodes else None
            if above:
                above.n_convs += node.n_convs
                above.first = node.first if above.first is None else min(above.first, node.first)
            row = {"conv_id": node.first, "depth": len(open_nodes), "n_convs": node.n_convs, "n_children": node.n_children, "n_bytes": node.n_bytes}
            if node.skeleton >= 0:
                yield from hand_on(node)
                yield row | {"kind": "part", "skeleton": node.skeleton, "n_leaves": node.n_leaves, "saved_tokens": node.saved}
                continue
            for child in node.waiting:
                yield child | {"parent_conv_id": node.first}
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.n_bytes
            ends = hashlib.sha256(",".join(node.ends).encode()).hexdigest() if node.ends else NO_ENDS
            row |= {"kind": "node", "n_leaves": node.n_leaves, "saved_tokens": node.saved, "ends": ends}
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved += node.saved
            if above.skeleton >= 0:
                yield row | {"skeleton": above.skeleton}
            else:
                above.waiting.append(row)

    for at, conv_id, turns, sizes in rows:
        if at != shard:
            yield from close(0)
            shard, path, open_nodes = at, [], [_Node(0, 0)]
        shared = next((i for i, (a, b) in enumerate(zip(path, turns)) if a != b), min(len(path), len(turns)))
        yield from close(shared + 1)
        for turn, n_bytes in zip(turns[shared:], sizes[shared:]):
            above = open_nodes[-1].skeleton
            open_nodes.append(_Node(skeleton.children.get((above, turn), -1) if above >= 0 else -1, n_bytes))
        path, last = turns, open_nodes[-1]
        last.n_convs += 1
        last.first = conv_id if last.first is None else min(last.first, conv_id)
        last.ends.append(str(conv_id))
        if last.skeleton >= 0 and len(last.ends) >= IDS_AT_ONCE:
            yield from hand_on(last)
    yield from close(0)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) >= ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node over its pieces of ids, which come in order."""

    def digests() -> Iterator[dict]:
        node, digest = None, None
        for batch in batches:
            for skeleton, ends in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
                if skeleton != node:
                    if digest:
                        yield {"skeleton": node, "ends": digest.hexdigest()}
                    node, digest = skeleton, hashlib.sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
        if digest:
            yield {"skeleton": node, "ends": digest.hexdigest()}

    yield from _batches(digests(), pa.schema([("skeleton", pa.int64()), ("ends", pa.string())]))


def choose_skeleton(paths: DataFrame, shards: int) -> Skeleton:
    """Splitters that deal ``paths`` (conv_id, path) to about equal shards; a bounded sample reaches the driver."""
    wanted = SAMPLED_PER_SHARD * shards
    share = min(1.0, wanted / max(paths.count(), 1))
    sample = paths.select(F.slice("path", 1, SPLITTER_TURNS).alias("path"), "conv_id").sample(share, seed=5)
    rows = sorted((list(map(bytes, r.path)), r.conv_id) for r in sample.collect())
    return Skeleton([rows[len(rows) * i // shards] for i in range(1, shards)] if len(rows) >= shards else rows)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``sequences`` has one row for each conversation: conv_id and turns, as
    :func:`turn_sequences` gives them; turns may be empty. The columns:

    - conv_id: the smallest id of the members, which are the conversations that start so
    - depth: the number of turns; parent_conv_id: the same for the opening one turn shorter
    - n_convs, n_children: members, and openings that are one turn longer
    - n_leaves: childless nodes of the subtree, the node itself included
    - saved_tokens: over the subtree, the bytes of each node's last text times its members but one
    - ends_sha256: of the ids of the members that end here, ascending and joined by commas

    No conversations give no rows.
    """
    spark = sequences.sparkSession
    checkpoint_root(spark)
    paths = sequences.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.n_bytes").alias("sizes")).checkpoint()
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = choose_skeleton(paths, shards)
    shared = spark.sparkContext.broadcast(skeleton)

    @F.udf("int", useArrow=True)
    def shard(path, conv_id):
        return shared.value.shard(path, conv_id)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("shard", "conv_id", "path", "sizes"))))
        yield from _batches(_shard_nodes(rows, shared.value), FOUND)

    dealt = paths.withColumn("shard", shard("path", "conv_id")).repartitionById(shards, F.col("shard"))
    found = dealt.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(nodes, FOUND_COLUMNS).checkpoint()

    upper = spark.createDataFrame(
        _skeleton_rows(skeleton, found), "skeleton long, " + ", ".join(f"{n} long" for n in FIGURES) + ", ends string"
    )
    columns = [*FIGURES[:2], "parent_conv_id", *FIGURES[3:7], F.col("ends").alias("ends_sha256")]
    above = upper.select("skeleton", F.col("conv_id").alias("above"))
    lower = found.where("kind = 'node'").join(F.broadcast(above), "skeleton", "left")
    return lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns).unionByName(upper.select(columns))


def _skeleton_rows(skeleton: Skeleton, found: DataFrame) -> list[tuple]:
    """The finished skeleton nodes: at most one for each turn of a splitter."""
    parts = found.where("kind = 'part'").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("n_bytes").alias("n_bytes"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    figures = {r.skeleton: r.asDict() for r in parts.collect()}
    pieces = found.where("kind = 'ends'").select("skeleton", "place", "ends").repartition("skeleton")
    ends = pieces.sortWithinPartitions("skeleton", "place").select("skeleton", "ends").mapInArrow(_joined_digests, "skeleton long, ends string")
    ends = dict(map(tuple, ends.collect()))
    for node in sorted(figures, reverse=True):  # children before parents
        f = figures[node]
        f["n_leaves"] = f["n_leaves"] or 1
        f["saved_tokens"] += (f["n_convs"] - 1) * f["n_bytes"]
        if node:
            above = figures[skeleton.parents[node]]
            above["n_children"] += 1
            above["n_leaves"] += f["n_leaves"]
            above["saved_tokens"] += f["saved_tokens"]
    return [
        (node, f["conv_id"], skeleton.depths[node], figures[skeleton.parents[node]]["conv_id"] if node else None,
         f["n_convs"], f["n_children"], f["n_leaves"], f["saved_tokens"], f["n_bytes"], ends.get(node, NO_ENDS))
        for node, f in figures.items()
    ]


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie (see :func:`prefix_trie`) of conversations given turn by turn (see :func:`turn_sequences`)."""
    return prefix_trie(turn_sequences(conversations))

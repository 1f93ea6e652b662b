"""The prefix tree of conversations, which shows what many conversations share.

Conversations that start with the same turns share a path from the root. The
tree is built from sorted conversations instead of by inserting them one after
the other:

1. Each turn becomes a digest, and a conversation is the string of its turns'
   digests. Equal conversations are one row from then on, with their number.
2. The rows are sorted over the whole cluster. Neighbours with a common prefix of
   ``d`` turns meet in a node of depth ``d``.
3. Each block of sorted rows builds its own forest: the edges between neighbours
   are taken in descending length of their common prefix, and every merge of two
   components creates the node where they branch.
4. Paths that go on in a neighbouring block are contracted to their nodes, which
   are summed up over the blocks. A block knows how much its first and last row
   share with the rows beyond, so every node is counted by one block only and all
   figures simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labsheet.llm.batches import map_rows
from labsheet.session import cut_lineage, stored
from labsheet.sources.tables import read_table

TURN = 16  # bytes of a turn's digest
BLOCK_ROWS = 20_000
TURNS = "array<struct<digest:binary,size:int>>"
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


@dataclass(frozen=True)
class SharedOpenings:
    """A conversation opens with up to ``most - 1`` turns of the first conversation of its ``family`` ids."""

    family: int = 100
    most: int = 6


def conversations_of(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with the digest and the code points of each turn, in order.

    Turns without a number come first, and turns with the same number are ordered by role and text. A null role or text
    is empty. Turns without a conversation are left out.
    """
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    placed = told.select("conv_id", F.struct(F.row_number().over(order).alias("place"), digest.alias("digest"),
                                             F.length("text").alias("size")).alias("t"))
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["digest"], t["size"]))
    return placed.groupBy("conv_id").agg(ordered.cast(TURNS).alias("turns"))


def with_shared_openings(conversations: DataFrame, openings: SharedOpenings = SharedOpenings()) -> DataFrame:
    """Replace the first turns of each conversation by those of the first conversation of its family.

    How many is a checksum of the id. A shorter first conversation gives all it has, a missing one nothing.
    """
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(openings.family))
    heads = conversations.where(first == F.col("conv_id")).select(
        F.col("conv_id").alias("first_id"), F.slice("turns", 1, openings.most - 1).alias("head"))
    n = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % openings.most).cast("int")
    joined = conversations.withColumn("first_id", first).join(heads, "first_id", "left")
    return joined.select("conv_id", F.concat(
        F.slice(F.coalesce("head", F.array().cast(TURNS)), F.lit(1), n), F.slice("turns", n + 1, F.size("turns"))).alias("turns"))


def _ends(conversations: DataFrame) -> DataFrame:
    """``(key, sizes, first_id, n, ends)``: equal conversations as one row; ``ends`` digests their ids in order."""
    keyed = conversations.select("conv_id", F.unhex(F.array_join(F.transform("turns.digest", F.hex), "")).alias("key"),
                                 F.col("turns.size").alias("sizes"))
    classes = keyed.groupBy("key", "sizes").agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    classes = cut_lineage(classes)
    copies = keyed.select("conv_id", "key").join(classes.where("n > 1").select("key", "first_id"), "key").select(
        "first_id", "conv_id").repartition("first_id").sortWithinPartitions("first_id", "conv_id")

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Row by row, so that a conversation told by a third of all ids needs no more memory than any other."""
        for first_id, ids in groupby(rows, key=lambda row: row[0]):
            total = hashlib.sha256(str(first_id).encode())
            for _, conv_id in ids:
                if conv_id != first_id:
                    total.update(b",%d" % conv_id)
            yield first_id, total.hexdigest()

    several = map_rows(copies, digest, "first_id long, several string")
    return classes.join(several, "first_id", "left").select(
        "key", "sizes", "first_id", "n", F.coalesce("several", F.sha2(F.col("first_id").cast("string"), 256)).alias("ends"))


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """Turns that two conversations share at their start; -1 if there is no second one."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle - 1)
    return low


class Forest:
    """The branching and ending nodes over a block of sorted rows, each with its depth, children and rows."""

    def __init__(self, depths: list[int], shared: list[int]):
        """``shared[i]`` is the number of turns that rows ``i`` and ``i + 1`` share."""
        self.depth = list(depths)
        self.first = list(range(len(depths)))
        self.last = list(range(len(depths)))
        self.children: list[list[int]] = [[] for _ in depths]
        leader, top = list(range(len(depths))), list(range(len(depths)))

        def find(row: int) -> int:
            while leader[row] != row:
                leader[row] = row = leader[leader[row]]
            return row

        for at in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
            left, right = find(at), find(at + 1)
            node, other = top[left], top[right]
            if self.depth[node] > shared[at]:  # the two components branch in a new node
                self._add(shared[at], self.first[node], node)
                node = len(self.depth) - 1
            self.children[node].append(other)
            self.last[node] = self.last[other]
            leader[right] = left
            top[left] = node
        root = top[find(0)]
        if self.depth[root]:
            self._add(0, self.first[root], root)
            self.last[-1] = self.last[root]
            root = len(self.depth) - 1
        self.root = root

    def _add(self, depth: int, first: int, child: int) -> None:
        self.depth.append(depth)
        self.first.append(first)
        self.last.append(self.last[child])
        self.children.append([child])

    def downward(self) -> list[tuple[int, int]]:
        """``(node, parent)`` of all nodes, parents first; the root's parent is -1."""
        out, waiting = [], [(self.root, -1)]
        while waiting:
            node, parent = waiting.pop()
            out.append((node, parent))
            waiting.extend((child, node) for child in self.children[node])
        return out


def block_nodes(rows: list[tuple], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """All nodes over a block of rows ``(key, sizes, first_id, n, ends)``; ``before`` and ``after`` are the keys around it.

    A node that may lie in another block as well carries a digest of its path as ``node``, and its figures are this
    block's share. Nodes right below such a node name it as ``parent``.
    """
    keys = [row[0] for row in rows]
    forest = Forest([len(key) // TURN for key in keys], [common_turns(a, b) for a, b in zip(keys, keys[1:])])
    seen, ahead, end = common_turns(before, keys[0]), common_turns(keys[-1], after), len(rows) - 1
    order = forest.downward()
    count, least, leaves, saved = ([0] * len(forest.depth) for _ in range(4))
    found = []
    for node, parent in reversed(order):
        depth, first, below = forest.depth[node], forest.first[node], forest.children[node]
        ends, ids = None, [least[child] for child in below]
        if node <= end:  # conversations end here
            _, _, first_id, count[node], ends = rows[node]
            ids.append(first_id)
        least[node] = min(ids)
        count[node] += sum(count[child] for child in below)
        leaves[node] = sum(leaves[child] for child in below) if below else int(node < end or ahead < depth)
        saved[node] = sum(saved[child] for child in below)
        children = sum(forest.first[child] > 0 or depth + 1 > seen for child in below)
        for at in range(depth, forest.depth[parent] if parent >= 0 else -1, -1):  # and the turns that only lead here
            new = first > 0 or at > seen  # otherwise an earlier block has counted this node
            if at:
                saved[node] += (count[node] - new) * rows[first][1][at - 1]
            found.append((node, parent, at, children, leaves[node], saved[node], ends))
            children, ends = int(new), None
    paths: dict[tuple[int, int], bytes | None] = {}

    def path(node: int, depth: int) -> bytes | None:
        """The digest of the path to a node that may lie in another block, else None."""
        if (node, depth) not in paths:
            first = forest.first[node]
            inside = depth and (first > 0 or depth > seen) and (forest.last[node] < end or depth > ahead)
            paths[node, depth] = None if inside else hashlib.blake2b(keys[first][:depth * TURN], digest_size=16).digest()
        return paths[node, depth]

    for node, parent, at, children, n_leaves, n_saved, ends in found:
        above = node if at - 1 > (forest.depth[parent] if parent >= 0 else -1) else parent
        own, parents = path(node, at), path(above, at - 1) if at else None
        yield (own, parents, least[node], least[above] if at and parents is None else None, at, count[node], children,
               n_leaves, n_saved, ends if own or ends else NOTHING)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``(conv_id, turns)``, which ``conversations_of`` makes.

    A node is named by ``depth`` and ``conv_id``, the smallest conversation that runs through it. ``saved_tokens`` is
    what its subtree saves when equal openings are stored once, in code points. An empty table has no tree. A
    conversation without turns ends at the root.
    """
    ordered = cut_lineage(_ends(conversations).repartitionByRange("key").sortWithinPartitions("key"))
    # Two keys for each partition, which tell the blocks at its ends how they go on.
    ranges = sorted(ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key"), F.max("key")).collect())
    before = {b[0]: bytes(a[2]) for a, b in zip(ranges, ranges[1:])}
    after = {a[0]: bytes(b[1]) for a, b in zip(ranges, ranges[1:])}

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        held, last = [], before.get(part)
        for row in rows:
            if len(held) == BLOCK_ROWS:
                yield from block_nodes(held, last, row[0])
                held, last = [], held[-1][0]
            held.append(row)
        if held:
            yield from block_nodes(held, last, after.get(part))

    nodes = cut_lineage(map_rows(ordered, work, NODE))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    spread = stored(nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("parent_conv_id").alias("parent_conv_id"),
        F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in figures],
        F.coalesce(F.max("ends_sha256"), F.lit(NOTHING)).alias("ends_sha256")), "tree-nodes")
    names = spread.select(F.col("node").alias("parent"), F.col("conv_id").alias("spread_id"))
    return (nodes.where("node is null").unionByName(spread).join(names, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "spread_id"))
            .select("conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, each with the shared opening of its family."""
    return prefix_tree(with_shared_openings(conversations_of(read_table(spark, folder, "conversations"))))

"""The prefix tree of conversations against a tree that takes one conversation after the other."""

import hashlib
import random
import zlib

import pytest

from labsheet.llm import conversation_tree as tree
from labsheet.sources.tables import read_table
from landed import data_dir

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth string"


def rebuilt(rows):
    """The turns of each conversation after it got its family's opening."""
    turns = {}
    for conv_id, turn, role, text in rows:
        turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    shared = {c: zlib.crc32(str(c).encode()) % 6 for c in turns}
    return {c: turns.get(c - c % 100, [])[:shared[c]] + own[shared[c]:] for c, own in turns.items()}


def plain_tree(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        out.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                 leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def invented_turns():
    """Made-up chats with few different turns, so that many share their start; some repeat or lack a turn's number."""
    rng = random.Random(8)
    rows = []
    for conv_id in [*range(0, 260), *range(1001, 1040)]:
        for turn in range(rng.choice([1, 2, 3, 5, 9, 40])):
            text = rng.choice(["yes", "no", "perhaps", "é"]) if rng.random() < 0.6 else "and then"
            rows.append((conv_id, rng.choice([turn] * 12 + [None, 2]), rng.choice(["user", "user", None]),
                         rng.choice([text] * 9 + [None])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1, 7, 20_000])
def test_tree_equals_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(tree, "BLOCK_ROWS", block)
    rows = invented_turns()
    turns = spark.createDataFrame([(*r, "k", "d") for r in rows], SCHEMA)
    got = tree.prefix_tree(tree.with_shared_openings(tree.conversations_of(turns))).collect()
    want = plain_tree(rebuilt(rows))
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tree_of_whole_tables(spark, scale):
    rows = [tuple(r) for r in read_table(spark, data_dir(scale), "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert {tuple(r) for r in tree.conversation_tree(spark, data_dir(scale)).collect()} == plain_tree(rebuilt(rows))


def test_odd_tables(spark):
    def grown(rows):
        turns = spark.createDataFrame([(*r, "k", "d") for r in rows], SCHEMA)
        return {tuple(r) for r in tree.prefix_tree(tree.with_shared_openings(tree.conversations_of(turns))).collect()}

    assert grown([]) == grown([(None, 1, "user", "lost")]) == set()
    lone = next(c for c in range(101, 200) if zlib.crc32(str(c).encode()) % 6 == 5)  # its family's first one is missing
    assert grown([(lone, 1, "user", "hello")]) == plain_tree({lone: []})
    long = [(100, i, "user", "word " * 400) for i in range(3000)]
    assert grown(long) == plain_tree(rebuilt(long))

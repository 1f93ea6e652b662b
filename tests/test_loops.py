"""Loops and publishing order of waiting objects, against plain-Python versions."""

import random

import pytest

from labsheet import catalog
from labsheet.operators.loops import loops, publish_waves
from labsheet.sources.tables import read_table
from landed import data_dir

OBJECTS = "run_id long, path string, collection string, code string, parents array<string>"


def reached(parents):
    """Everything that each object reaches in one or more steps."""
    out = {}
    for start in parents:
        seen, waiting = set(), list(parents[start])
        while waiting:
            node = waiting.pop()
            if node not in seen:
                seen.add(node)
                waiting.extend(parents[node])
        out[start] = seen
    return out


def plan(objects):
    """Waves and loops by looking at all that each object reaches."""
    by_path = {(o.run_id, o.path): o.path for o in objects}
    by_code = {(o.run_id, o.collection, o.code): o.path for o in objects}
    parents = {o.path: {p for x in o.parents or [] if x is not None
                        for p in (by_path.get((o.run_id, x)), by_code.get((o.run_id, o.collection, x))) if p} for o in objects}
    far = reached(parents)
    in_loop = {a: min(b for b in far[a] if a in far[b]) for a in far if a in far[a]}
    blocked = {a: min(in_loop[b] for b in far[a] | {a} if b in in_loop) for a in far if (far[a] | {a}) & set(in_loop)}
    wave = {}
    for a in sorted(set(far) - set(blocked), key=lambda a: len(far[a])):
        wave[a] = 1 + max((wave[p] for p in parents[a]), default=0)
    return in_loop, {a: (wave.get(a), blocked.get(a)) for a in far}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_waiting_objects(spark, scale):
    folder = data_dir(scale)
    objects = read_table(spark, folder, "prepared_objects").collect()
    in_loop, waves = plan(objects)
    runs = {o.path: o.run_id for o in objects}
    got = [tuple(r) for r in catalog.parent_cycle_check(spark, folder).collect()]
    assert sorted(got) == sorted((runs[p], p, loop) for p, loop in in_loop.items())
    assert {r.path: (r.wave, r.loop_path) for r in catalog.publish_waves(spark, folder).collect()} == waves
    assert any(w is None for w, _ in waves.values()) and len(in_loop) > 10


def test_loops_of_many_shapes(spark):
    """A long ring, loops that share an object, a loop that leads to another, self-links and chains."""
    rng = random.Random(6)
    names = [f"n{i:03}" for i in rng.sample(range(1000), 300)]
    links = list(zip(names[:90], [*names[1:90], names[0]]))
    links += [(names[100], names[101]), (names[101], names[100]), (names[101], names[102]), (names[102], names[101])]
    links += [(names[102], names[0]), (names[110], names[110]), (names[111], names[110])]
    links += list(zip(names[120:150], names[121:151]))
    links += [(rng.choice(names[160:]), rng.choice(names[160:])) for _ in range(170)]
    parents = {n: {b for a, b in links if a == n} for n in names}
    far = reached(parents)
    want = {a: min(b for b in far[a] if a in far[b]) for a in far if a in far[a]}
    got = loops(spark.createDataFrame(links, "path string, parent string").distinct()).collect()
    assert sorted(map(tuple, got)) == sorted(want.items())


def test_no_objects(spark):
    assert publish_waves(spark.createDataFrame([], OBJECTS)).collect() == []
    rows = [(1, "/a/x", "/a", "x", None), (1, "/a/y", "/a", "y", ["x", "x", None, "/b/x"]), (2, "/b/x", "/b", "x", ["/b/x"])]
    assert {tuple(r) for r in publish_waves(spark.createDataFrame(rows, OBJECTS)).collect()} == {
        (1, "/a/x", 1, None), (1, "/a/y", 2, None), (2, "/b/x", None, "/b/x")}

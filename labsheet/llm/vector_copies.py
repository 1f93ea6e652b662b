"""Near-duplicate vectors with spherical-cap filters.

A filter is a direction, and it takes the vectors whose cosine with it exceeds
a limit: a cap of the sphere. Close vectors fall into common caps. Testing
every vector with every direction would be slow, so the directions form a
random product code: the coordinates are turned at random and cut into blocks,
each block has its own short list of codewords, and every combination of
codewords is a direction. The list decoder adds up a vector's products block by
block and drops a combination as soon as the remaining blocks can't lift it over
the limit.

Vectors that share a filter are compared with exact cosines, in blocks of
bounded size. A pair that shares several filters counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.llm.batches import map_rows
from labsheet.llm.components import connected_components
from labsheet.session import cut_lineage
from labsheet.sources.tables import read_table


@dataclass(frozen=True)
class CapFilters:
    """``codes`` independent product codes with ``codewords ** blocks`` directions each. A vector passes a filter when
    its product exceeds ``height`` standard deviations of a random product, and in each code at least its best filter.
    Of 20,000 random pairs of 64 dimensions with a cosine of 0.931, all shared a filter with these settings."""

    cosine: float = 0.93
    codes: int = 24
    blocks: int = 2
    codewords: int = 40
    height: float = 3.6
    block_rows: int = 2048


@lru_cache(maxsize=8)
def product_code(size: int, number: int, filters: CapFilters) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """A random turn of the space, and for each block its coordinates and codewords of equal length."""
    rng = np.random.default_rng([41, size, number])
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    parts = [p for p in np.array_split(np.arange(size), filters.blocks) if len(p)]
    words = [rng.standard_normal((filters.codewords, len(p))) for p in parts]
    return turn, parts, [w / np.linalg.norm(w, axis=1, keepdims=True) * np.sqrt(len(p) / size)
                         for w, p in zip(words, parts)]


def passed_filters(vectors: np.ndarray, filters: CapFilters) -> tuple[np.ndarray, np.ndarray]:
    """``(row, filter)`` for every filter that a unit vector passes."""
    size = vectors.shape[1]
    limit = filters.height / np.sqrt(size)
    rows, names = [], []
    for number in range(filters.codes):
        turn, parts, words = product_code(size, number, filters)
        turned = vectors @ turn
        products = [turned[:, p] @ w.T for p, w in zip(parts, words)]
        best_rest = np.cumsum([p.max(1) for p in products[::-1]], axis=0)[::-1]
        best_rest = np.vstack((best_rest[1:], np.zeros((1, len(vectors)))))
        # A vector that no direction comes near enough to passes the best one.
        own_limit = np.minimum(limit, sum(p.max(1) for p in products) - 1e-12)
        row, name, total = np.arange(len(vectors)), np.full(len(vectors), number), np.zeros(len(vectors))
        for product, rest in zip(products, best_rest):
            sums = total[:, None] + product[row]
            at, word = np.nonzero(sums >= (own_limit[row] - rest[row])[:, None])
            row, name, total = row[at], name[at] * filters.codewords + word, sums[at, word]
        rows.append(row)
        names.append(name * filters.codes + number)
    return np.concatenate(rows), np.concatenate(names)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Finite vectors other than zero, scaled to length 1 in double precision."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True).astype(np.float64)  # no square can overflow or vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _filtered(vectors: DataFrame, filters: CapFilters, kind: type) -> DataFrame:
    """``(vec_id, label, weight, vector, filters)``: each vector's bytes and the filters that it passes, in order."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for size, same_size in groupby(rows, key=lambda row: len(row[3])):
            held = list(same_size)
            for at in range(0, len(held), 1024):
                part = held[at:at + 1024]
                stacked = np.array([r[3] for r in part], kind)
                row, name = passed_filters(unit_vectors(stacked), filters)
                order = np.lexsort((name, row))
                lists = np.split(name[order], np.cumsum(np.bincount(row, minlength=len(part)))[:-1])
                for r, vector, own in zip(part, stacked, lists):
                    yield r[0], r[1], r[2], vector.tobytes(), own.tolist()

    return map_rows(vectors, work, "vec_id long, label long, weight long, vector binary, filters array<int>",
                    lambda row: len(row[3]) + 4 * len(row[4]))


def links_of_block(units: np.ndarray, earlier: list, halves: np.ndarray | None, cosine: float) -> np.ndarray:
    """Which pairs of a block's vectors link and have no earlier filter in common."""
    close = units @ units.T >= cosine
    np.fill_diagonal(close, False)
    if halves is not None:  # two blocks: pairs inside one are found where it meets itself
        close &= halves[:, None] != halves[None, :]
    if close.any():
        names, places = np.unique(np.concatenate(earlier).astype(np.int64), return_inverse=True)
        passed = np.zeros((len(units), len(names)), np.float32)
        passed[np.repeat(np.arange(len(units)), [len(e) for e in earlier]), places] = 1
        close &= passed @ passed.T == 0
    return close


def spanning_edges(close: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect what the symmetric matrix ``close`` connects."""
    waiting = close.any(1)
    while waiting.any():
        front = [int(waiting.argmax())]
        waiting[front[0]] = False
        while front:
            i = front.pop()
            found = np.flatnonzero(close[i] & waiting)
            waiting[found] = False
            for j in found.tolist():
                yield i, j
            front.extend(found.tolist())


def _found_links(filtered: DataFrame, filters: CapFilters, kind: type) -> DataFrame:
    """``(a, b, links)``: link counts of ``a`` where ``b`` is null, else an edge that connects linked vectors."""
    caps = filtered.select("vec_id", "label", F.explode("filters").alias("cap"))
    large = (caps.groupBy("label", "cap").agg(F.ceil(F.count(F.lit(1)) / filters.block_rows).cast("int").alias("blocks"),
                                              F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (caps.join(large, ["label", "cap"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "label", "cap", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    placed = (dealt.join(filtered.drop("label"), "vec_id").repartition("label", "cap", "low", "high")
              .sortWithinPartitions("label", "cap", "low", "high", "vec_id")
              .select("label", "cap", "low", "high", "own", "vec_id", "weight", "vector",
                      F.filter("filters", lambda f: f < F.col("cap")).alias("earlier")))

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, low, high), members in groupby(rows, key=lambda row: row[:4]):
            held = list(members)
            for _, same in groupby(sorted(held, key=lambda r: len(r[7])), key=lambda r: len(r[7])):
                part = list(same)
                if len(part) < 2:
                    continue
                units = unit_vectors(np.frombuffer(b"".join(r[7] for r in part), kind).reshape(len(part), -1))
                halves = np.array([r[4] for r in part]) if low != high else None
                close = links_of_block(units, [r[8] for r in part], halves, filters.cosine)
                if close.any():
                    counts = close @ np.array([r[6] for r in part], np.int64)
                    for i in np.flatnonzero(counts).tolist():
                        yield part[i][5], None, int(counts[i])
                    for i, j in spanning_edges(close):
                        yield part[i][5], part[j][5], 0

    return map_rows(placed, work, "a long, b long, links long")


def group_near_vectors(vectors: DataFrame, filters: CapFilters = CapFilters()) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Only vectors with equal labels and equal lengths link. A row whose label, id or vector is null, whose vector is
    empty or zero, or holds a null, an infinity or a NaN links with nothing. Equal vectors are one until the end, so
    many exact copies cost as much as one. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                        & ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0))
    usable = usable.withColumn("key", F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    classes = cut_lineage(usable.groupBy("key").agg(
        F.min(F.struct("vec_id", "label", "embedding")).alias("v"), F.count(F.lit(1)).alias("weight")))
    kind = np.float32 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64
    filtered = cut_lineage(_filtered(classes.select("v.vec_id", "v.label", "weight", "v.embedding"), filters, kind))
    found = cut_lineage(_found_links(filtered, filters, kind))
    linked = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    known = (classes.select("key", F.col("v.vec_id").alias("first"), "weight")
             .join(counts.withColumnRenamed("a", "first"), "first", "left")
             .join(linked.withColumnRenamed("node", "first"), "first", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                     F.coalesce("component", "first").alias("component")))
    of_row = usable.select(F.col("vec_id").alias("id"), "key").join(known, "key").groupBy("id").agg(
        F.max("links").alias("links"), F.min("component").alias("component"))
    return (rows.select("vec_id").join(of_row, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return group_near_vectors(read_table(spark, folder, "embeddings"))

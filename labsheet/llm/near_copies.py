"""Near-duplicate documents by MinHash and an LSH forest.

Documents are similar when their sets of word shingles overlap. The work goes
from short summaries to whole sets, and each step keeps only what it must:

1. Every text becomes its number of shingles, a digest of the whole set and a
   MinHash signature. Texts with equal sets are one class from here on, so
   thousands of exact copies weigh as much as one.
2. The forest holds several sorted orders of the signatures, each starting at
   another part of the signature. Similar texts share a long prefix in some
   order. Signatures that share no prefix of the least depth with any other
   class leave first. The rest is sorted, and each run with a common prefix is
   a region. A region that is too large is cut where the common prefix is
   shortest, which is a step down the tree there and nowhere else.
3. In each region, signatures that agree in enough places are connected. The
   connected groups over all orders are the candidates: a coarse superset.
4. In each candidate group the whole shingle sets are compared, and only links
   with the wanted overlap count. Groups of any size are cut into blocks, and
   every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.llm.batches import map_rows
from labsheet.llm.components import connected_components
from labsheet.llm.words import LOWER_ASCII, mix, window_hashes, word_hashes
from labsheet.session import cut_lineage
from labsheet.sources.tables import read_table

VALUES = 128  # MinHash values in a signature, two bytes each
_multipliers = np.random.default_rng(77).integers(1 << 62, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class CopyRules:
    """``percent``: least overlap, 100 * intersection / union. A pair at the limit shares a prefix of ``depth`` values in
    one of the ``orders`` with a probability of all but 1 in 10**6, and agrees in fewer than ``agreeing`` of the
    signature's 128 values with a similar one."""

    shingle: int = 5
    percent: int = 85
    orders: int = 16
    depth: int = 3
    agreeing: int = 88
    region_rows: int = 4096
    block_shingles: int = 2_000_000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle, a text without words has none."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII))
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, size))


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at:at + 2048] * _multipliers[:, None]).min(1), out=least)
    return mix(least).astype(">u2").tobytes()


def sketches(docs: DataFrame, rules: CopyRules) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, signature)``; ``set_a`` and ``set_b`` digest the whole set."""
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            s = shingle_set(text, rules.shingle)
            digest = [int(x.view(np.int64)) for x in (np.add.reduce(mix(s)), np.add.reduce(mix(s ^ _multipliers[0])))]
            yield doc_id, len(s), *digest, signature(s) if len(s) else None

    return map_rows(docs.select("doc_id", "text"), work,
                    "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def agreeing_rows(signatures: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Edges ``(i, j)`` that connect all rows whose signatures agree in at least ``least`` places."""
    waiting = np.arange(len(signatures))
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            i = front.pop()
            close = (signatures[waiting] == signatures[i]).sum(1) >= least
            for j in waiting[close]:
                yield i, j
            front.extend(waiting[close])
            waiting = waiting[~close]


def forest_edges(classes: DataFrame, rules: CopyRules) -> DataFrame:
    """Edges between classes (``rep``, ``signature``) that the forest finds close, enough to connect each group."""
    step = 2 * (VALUES // rules.orders)
    order = F.explode(F.sequence(F.lit(0), F.lit(rules.orders - 1))).alias("tree")
    start = F.col("tree") * step
    prefix = F.xxhash64("tree", F.substring(F.col("signature"), start + 1, F.lit(2 * rules.depth)))
    prefixes = classes.select("rep", "signature", order).select("rep", prefix.alias("prefix"))
    shared = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    company = prefixes.join(shared, "prefix", "left_semi").select("rep").distinct()
    turned = F.concat(F.substring(F.col("signature"), start + 1, F.lit(2 * VALUES)),
                      F.substring(F.col("signature"), F.lit(1), start))
    ordered = cut_lineage(classes.join(company, "rep").select("rep", "signature", order)
                          .select("tree", turned.alias("turned"), "rep"))
    n = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(n, "tree", "turned").sortWithinPartitions("tree", "turned", "rep")

    def connect(held: list[tuple]) -> Iterator[tuple]:
        if len(held) > 1:
            aligned = np.frombuffer(b"".join(r[1] for r in held), np.uint16).reshape(len(held), VALUES)
            for i, j in agreeing_rows(aligned, rules.agreeing):
                yield held[i][2], held[j][2]

    def common(a: tuple, b: tuple) -> int:
        """Leading values that two neighbours share; -1 in different trees."""
        if a[0] != b[0]:
            return -1
        return next((i // 2 for i in range(0, 2 * VALUES, 2) if a[1][i:i + 2] != b[1][i:i + 2]), VALUES)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        depths: list[int] = []
        for row in rows:
            depth = common(held[-1], row) if held else -1
            if depth < rules.depth:
                yield from connect(held)
                held, depths = [], []
            elif len(held) >= rules.region_rows:  # go down where the region divides best, and keep the seam linked
                half = len(held) // 2
                cut = half + min(range(len(held) - half), key=lambda i: depths[half + i])
                yield from connect(held[:cut])
                held, depths = held[cut - 1:], depths[cut - 1:]
            held.append(row)
            depths.append(depth)
        yield from connect(held)

    return map_rows(ordered, work, "a long, b long")


def overlapping(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links ``(i, j)`` that connect all sets with enough overlap, each compared with all that it isn't connected to."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(names), bool)
    waiting = np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        front = [first]
        while front and waiting.any():
            i = front.pop()
            own = places[starts[i]:starts[i] + sizes[i]]
            marked[own] = True
            if waiting.sum() * 4 < len(sets):  # few are left: look only at their shingles
                left = np.flatnonzero(waiting)
                shared = np.zeros(len(sets), np.int64)
                for j in left:
                    shared[j] = np.count_nonzero(marked[places[starts[j]:starts[j] + sizes[j]]])
            else:
                shared = np.bincount(owners[marked[places]], minlength=len(sets))
            marked[own] = False
            close = np.flatnonzero(waiting & (100 * shared >= percent * (sizes + sizes[i] - shared)))
            for j in close:
                yield i, int(j)
            waiting[close] = False
            front.extend(close.tolist())


def confirmed_links(docs: DataFrame, groups: DataFrame, rules: CopyRules) -> DataFrame:
    """Links between the members of each candidate group, confirmed on whole shingle sets.

    ``groups`` has ``(rep, group, n_shingles)``. A group with more shingles than one block holds is cut into several
    blocks by a hash of the id, and each pair of blocks is a task of its own.
    """
    blocks = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / rules.block_shingles).cast("int").alias("blocks"))
    dealt = (groups.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .select("rep", "group", "own", "blocks"))
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(dealt, "rep").dropDuplicates(["rep"])

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for rep, text, group, own, n_blocks in rows:
            shingles = shingle_set(text, rules.shingle).tobytes()
            for other in range(n_blocks):
                yield group, min(own, other), max(own, other), rep, shingles

    placed = map_rows(texts.select("rep", "text", "group", "own", "blocks"), sets,
                      "group long, low int, high int, rep long, shingles binary", lambda row: len(row[4]))
    placed = placed.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "rep")

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, key=lambda row: row[:3]):
            reps, held = [], []
            for *_, rep, shingles in members:
                reps.append(rep)
                held.append(np.frombuffer(shingles, np.uint64))
            for i, j in overlapping(held, rules.percent):
                yield reps[i], reps[j]

    return map_rows(placed, compare, "a long, b long")


def group_near_copies(docs: DataFrame, rules: CopyRules = CopyRules()) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest id that links of similar texts lead to, and ``kept`` marks the document with that
    id. A null or empty text has no shingles and links with nothing. Rows with a null id are returned, but not
    compared. Rows that repeat an id count as one document. Other columns are ignored.
    """
    own = cut_lineage(sketches(docs, rules))
    filled = own.where("n_shingles > 0 and doc_id is not null")
    classes = cut_lineage(filled.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min(F.struct("doc_id", "signature")).alias("first")).select(
        "set_a", "set_b", "n_shingles", F.col("first.doc_id").alias("rep"), F.col("first.signature").alias("signature")))
    groups = connected_components(forest_edges(classes.select("rep", "signature"), rules))
    members = classes.select("rep", "n_shingles").join(
        groups.select(F.col("node").alias("rep"), F.col("component").alias("group")), "rep")
    linked = connected_components(confirmed_links(docs, cut_lineage(members), rules))
    component = classes.select("set_a", "set_b", F.col("n_shingles").alias("n"), "rep").join(
        linked.withColumnRenamed("node", "rep"), "rep", "left").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), "n", F.coalesce("component", "rep").alias("found"))
    same = (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") == F.col("n"))
    found = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return (own.join(component, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), found).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_near_copies(read_table(spark, folder, "documents"))


def drop_near_copies(docs: DataFrame, rules: CopyRules = CopyRules()) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    dropped = group_near_copies(docs, rules).where("not kept").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")

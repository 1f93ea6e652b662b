"""The best documents for each query text, by the words that they share.

Documents are dealt into small indexes. An index has a posting list for each
word of the queries: the documents that hold it, in order, with the word's
impact there. A sparse table over each list gives the largest impact between any
two places at once.

A query is answered from the most promising documents down. The largest impacts
of its words between two documents add up to a bound on every score in between.
The interval with the highest bound is split at the document with the largest
impact. That document is scored, and both sides get bounds of their own. The
search ends when no bound reaches the scores already found, so the result is
exact while most documents are never scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labsheet.llm.batches import map_rows
from labsheet.session import stored
from labsheet.sources.tables import read_table

# A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
INDEX = ("doc_ids binary, sizes binary, terms binary, places binary, counts binary, n_docs long, n_terms long, "
         "held array<struct<term:int,docs:int>>")
INDEX_DOCS = 8192
INDEX_POSTINGS = 400_000
QUERY_CHARS = 4_000_000  # queries that are answered in one pass over the documents
AT_ONCE = 64  # intervals that are split together


@dataclass(frozen=True)
class Query:
    """One query text: its term numbers, and what an impact of each weighs."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Indexes of up to ``INDEX_DOCS`` documents each, over the terms in ``numbers``, with counts over all terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        known = shared.value
        ids, sizes, terms, places, counts = [], [], [], [], []
        n_docs = n_terms = 0

        def index() -> tuple:
            order = np.argsort(np.array(terms, np.int64), kind="stable")
            held = Counter(terms)
            columns = [np.array(ids, np.int64), np.array(sizes, np.int64),
                       *(np.array(c, np.int32)[order] for c in (terms, places, counts))]
            return (*(c.tobytes() for c in columns), n_docs, n_terms,
                    [{"term": t, "docs": n} for t, n in held.items()])

        for doc_id, text in rows:
            words = terms_of(text)
            n_docs += bool(words)
            n_terms += len(words)
            own = Counter(filter(known.__contains__, words))
            if own:
                terms += map(known.__getitem__, own)
                places += [len(ids)] * len(own)
                counts += own.values()
                ids.append(doc_id)
                sizes.append(len(words))
                if len(ids) >= INDEX_DOCS or len(terms) >= INDEX_POSTINGS:
                    yield index()
                    for held in (ids, sizes, terms, places, counts):
                        held.clear()
                    n_docs = n_terms = 0
        yield index()

    return map_rows(docs.where("doc_id is not null").select("doc_id", "text"), work, INDEX, lambda row: 1 << 22)


class PostingLists:
    """The posting lists of one index, one after the other, with the place of the largest impact in any range."""

    def __init__(self, doc_ids: np.ndarray, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.doc_ids, self.places, self.impacts = doc_ids, places, impacts
        self.keys = terms.astype(np.int64) * len(doc_ids) + places
        lengths = np.bincount(terms)
        self.starts = np.concatenate(([0], np.cumsum(lengths)))
        levels = max(int(lengths.max(initial=1)).bit_length(), 1)
        self.largest = np.tile(np.arange(len(impacts), dtype=np.int32), (levels, 1))
        for level in range(1, levels):
            half = 1 << (level - 1)
            left, right = self.largest[level - 1, :-half], self.largest[level - 1, half:]
            self.largest[level, :-half] = np.where(impacts[left] >= impacts[right], left, right)
        self.levels = np.log2(np.maximum(np.arange(int(lengths.max(initial=1)) + 1), 1)).astype(np.int64)

    def peaks(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the largest impact of each range stands, and that impact; 0 in an empty range."""
        level = self.levels[high - low]
        left = self.largest[level, np.minimum(low, len(self.impacts) - 1)]
        right = self.largest[level, high - (1 << level)]
        a, b = self.impacts[left], self.impacts[right]
        return np.where(a >= b, left, right), np.where(high > low, np.maximum(a, b), 0)

    def search(self, query: Query, wanted: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that can be among the ``wanted`` best and score ``least`` or more."""
        own = query.terms < len(self.starts) - 1
        terms, weights = query.terms[own], query.weights[own]
        low, high = self.starts[terms][None], self.starts[terms + 1][None]
        offsets = terms.astype(np.int64) * len(self.doc_ids)
        scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def bounded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
            at, impact = self.peaks(low, high)
            worth = impact * weights
            bound = worth.sum(1)
            split = self.places[at[np.arange(len(at)), worth.argmax(1)]]
            kept = bound >= max(least, 1)
            return low[kept], high[kept], bound[kept], split[kept]

        if not len(terms):
            return scores, found
        waiting = bounded(low, high)
        while len(waiting[0]):
            if len(waiting[0]) > AT_ONCE:
                order = np.argpartition(-waiting[2], AT_ONCE)
                low, high, _, split = (x[order[:AT_ONCE]] for x in waiting)
                waiting = tuple(x[order[AT_ONCE:]] for x in waiting)
            else:
                low, high, _, split = waiting
                waiting = tuple(x[:0] for x in waiting)
            target = offsets + split[:, None]
            middle = np.searchsorted(self.keys, target)
            there = self.keys[np.minimum(middle, len(self.keys) - 1)] == target
            score = (np.where(there, self.impacts[np.minimum(middle, len(self.keys) - 1)], 0) * weights).sum(1)
            scores, found = np.concatenate((scores, score)), np.concatenate((found, self.doc_ids[split]))
            if len(scores) >= wanted:
                least = max(least, int(np.partition(scores, -wanted)[-wanted]))
                scores, found = scores[scores >= least], found[scores >= least]
            sides = bounded(np.concatenate((low, middle + there)), np.concatenate((middle, high)))
            waiting = tuple(np.concatenate((x[waiting[2] >= least], y)) for x, y in zip(waiting, sides))
        return scores[scores >= max(least, 1)], found[scores >= max(least, 1)]


@dataclass(frozen=True)
class Scale:
    """Number of documents and of terms in all of them, which scale the impact of a term."""

    n_docs: int
    n_terms: int

    def weight(self, docs: int) -> int:
        """What a term weighs that occurs in so many documents."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * docs + 1)))

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The impact of a term with these counts in documents of these sizes; it rises ever less with each repeat."""
        length = 75 + 25 * sizes * self.n_docs // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def _best_of_indexes(indexes: DataFrame, queries: list[Query], scale: Scale, wanted: int) -> DataFrame:
    """``(number, doc_id, score)``: for each query, what can be among its best documents."""
    shared = indexes.sparkSession.sparkContext.broadcast(queries)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.value)
        for ids, sizes, terms, places, counts in rows:
            if not terms:
                continue
            places = np.frombuffer(places, np.int32)
            lists = PostingLists(np.frombuffer(ids, np.int64), np.frombuffer(terms, np.int32), places, scale.impacts(
                np.frombuffer(counts, np.int32).astype(np.int64), np.frombuffer(sizes, np.int64)[places]))
            for i, query in enumerate(shared.value):
                scores, found = best[i]
                more, others = lists.search(query, wanted, int(scores[-1]) if len(scores) == wanted else 0)
                scores, found = np.concatenate((scores, more)), np.concatenate((found, others))
                order = np.lexsort((found, -scores))[:wanted]
                best[i] = scores[order], found[order]
        for query, (scores, found) in zip(shared.value, best):
            for score, doc_id in zip(scores.tolist(), found.tolist()):
                yield query.number, doc_id, score

    return map_rows(indexes.select("doc_ids", "sizes", "terms", "places", "counts"), work,
                    "number long, doc_id long, score long")


def _answer(docs: DataFrame, texts: list[str | None], wanted: int) -> DataFrame:
    asked = [Counter(terms_of(text)) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    indexes = stored(index_documents(docs, numbers), "search-indexes")
    totals = indexes.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    scale = Scale(*totals)
    held = indexes.select(F.explode("held").alias("h")).groupBy("h.term").agg(F.sum("h.docs").alias("docs"))
    weights = {row.term: scale.weight(row.docs) for row in held.collect()}  # at most one row for each query term
    queries = []
    for number, own in enumerate(asked):
        terms = sorted((numbers[t], n) for t, n in own.items() if numbers[t] in weights)
        queries.append(Query(number, np.array([t for t, _ in terms], np.int64),
                             np.array([weights[t] * n for t, n in terms], np.int64)))
    return _best_of_indexes(indexes, queries, scale, wanted)


def rank_documents(docs: DataFrame, items: DataFrame, wanted: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)`` of the ``wanted`` best documents for the text of each item, best first.

    Equal scores are ranked by id, and documents without a common term aren't ranked. A null or empty text has no terms.
    Equal items are one; items that only share an id are ranked on their own. Documents without an id are left out.
    Repeated ids are documents of their own. Other columns are ignored. Many items are answered in several passes.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 100)).first()[0] or 1
    passes = math.ceil(size / QUERY_CHARS)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    out = None
    for part in range(passes):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        ids = items.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)],
                                                 "number long, item_id long")
        ranked = (_answer(docs, [row.text for row in asked], wanted).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= wanted).join(F.broadcast(ids), "number")
                  .select("item_id", "rank", "doc_id", "score"))
        out = ranked if out is None else out.unionByName(ranked)
    return out


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

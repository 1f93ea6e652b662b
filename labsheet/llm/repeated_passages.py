"""Remove passages that repeat across documents, found with compressed full-text indexes.

A window is a fixed number of consecutive words. A word goes when a window that
covers it also stands in a document with a smaller id. Comparing all windows
with all documents would read everything many times, so texts are first dealt
into shards that can be judged alone:

1. Of the short word groups inside a window, the one with the smallest hash is
   the window's anchor. Equal windows have equal anchors. Neighbouring windows
   with one anchor form a segment, so a document has few segments.
2. Anchors that occur in one document only can't belong to a repeated window
   and leave. Equal segments are counted once, for their smallest document.
3. The remaining segments of an anchor go to one shard. The shard indexes its
   texts and searches every window of the texts streamed through it.
4. Documents get their windows' results back and drop the covered words.

An anchor in very many texts, such as a common notice, would make a large
shard. Its segments are cut into single windows first. Equal windows then count
once, and different ones can go to different shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.llm.batches import map_rows
from labsheet.llm.word_index import WordIndex, repeated_intervals
from labsheet.llm.words import covered, segment_hashes, window_hashes, word_hashes
from labsheet.session import cut_lineage
from labsheet.sources.tables import read_table

ROW = ["doc_id", "text_key"]  # rows can share an id, so positions belong to an id and its text
SEGMENT = "anchor long, segment long, doc_id long, text_key long, first int, windows int"


@dataclass(frozen=True)
class PassageRules:
    """``window`` words must repeat. ``anchor`` words make an anchor. An index holds about ``index_words`` words, and an
    anchor whose segments have more is cut into single windows."""

    window: int = 50
    anchor: int = 12
    index_words: int = 1_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def text_segments(text: str | None, rules: PassageRules) -> tuple[np.ndarray, ...]:
    """``(anchor, segment, first, windows)`` of a text's segments; ``segment`` digests the segment's words."""
    words = word_hashes(_bytes(text))
    if len(words) < rules.window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    anchors = sliding_minimum(window_hashes(words, rules.anchor), rules.window - rules.anchor + 1)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    windows = np.diff(first, append=len(anchors))
    digests = segment_hashes(words, first, first + windows + rules.window - 1)
    return anchors[first].view(np.int64), digests.view(np.int64), first, windows


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def all_segments(docs: DataFrame, rules: PassageRules) -> DataFrame:
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_key, text in rows:
            for anchor, segment, first, windows in zip(*(a.tolist() for a in text_segments(text, rules))):
                yield anchor, segment, doc_id, text_key, first, windows

    return map_rows(docs, work, SEGMENT)


def _single_windows(texts: DataFrame, large: DataFrame, rules: PassageRules) -> DataFrame:
    """The segments ``large`` cut into segments of one window each."""
    by_doc = large.groupBy(*ROW).agg(F.collect_list(F.struct("anchor", "first", "windows")).alias("segments"))

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_key, text, segments in rows:
            words = word_hashes(_bytes(text))
            for s in segments:
                first = np.arange(s["first"], s["first"] + s["windows"])
                digests = segment_hashes(words, first, first + rules.window).view(np.int64)
                for at, digest in zip(first.tolist(), digests.tolist()):
                    yield s["anchor"], digest, doc_id, text_key, at, 1

    return map_rows(texts.join(by_doc, ROW).select(*ROW, "text", "segments"), work, SEGMENT)


def earliest_documents(texts: list[bytes], owners: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each window of each text, one after the other, the smallest owner of a text that holds the window."""
    numbers: dict[bytes, int] = {}
    symbols: list[int] = []
    starts = []
    for text, count in zip(texts, windows.tolist()):
        starts.append(np.arange(len(symbols), len(symbols) + count))
        symbols.extend([numbers.setdefault(w, len(numbers) + 1) for w in text.split()])
        symbols.append(0)  # no window reaches across the end of a text
    sequence, places = np.array(symbols, np.int64), np.concatenate(starts)
    index = WordIndex(sequence, length)
    earliest = np.repeat(owners, windows)
    found, low, high = repeated_intervals(index, sequence, places, length)
    if len(found):
        sizes = np.fromiter((t.count(b" ") + 2 for t in texts), np.int64, len(texts))
        ordered = np.append(np.repeat(owners, sizes)[index.order], np.iinfo(np.int64).max)
        lows, which = np.unique(low, return_inverse=True)
        highs = np.zeros_like(lows)
        highs[which] = high
        earliest[found] = np.minimum.reduceat(ordered, np.column_stack((lows, highs)).ravel())[::2][which]
    return earliest


def search_shards(texts: DataFrame, segments: DataFrame, rules: PassageRules) -> DataFrame:
    """``(anchor, segment, earliest)``: for each window of each distinct segment, the smallest document that has it."""
    distinct = segments.groupBy("anchor", "segment", "alone").agg(F.min(F.struct(*ROW, "first", "windows")).alias("s"))
    by_doc = distinct.groupBy("s.doc_id", "s.text_key").agg(
        F.collect_list(F.struct("anchor", "segment", "alone", "s.first", "s.windows")).alias("segments"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, own in rows:
            words = _bytes(text).split() if own else []
            for s in own or []:
                part = b" ".join(words[s["first"]:s["first"] + s["windows"] + rules.window - 1])
                yield s["anchor"], s["segment"], doc_id, s["windows"], part, s["alone"]

    # A left join, so that the documents are shuffled as they are for the last step, and only once for both.
    pieces = map_rows(texts.join(by_doc, ROW, "left").select("doc_id", "text", "segments"), cut,
                      "anchor long, segment long, owner long, windows int, words binary, alone boolean",
                      lambda row: len(row[4]))
    # Windows that were cut apart are each alone with their text, so any shard can take them.
    shard = F.when(F.col("alone"), F.xxhash64("anchor", "segment")).otherwise(F.col("anchor"))
    pieces = pieces.withColumn("shard", shard).drop("alone").repartition("shard").sortWithinPartitions("shard", "segment")

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        size, last = 0, None
        for row in rows:
            if size >= rules.index_words and row[5] != last:
                yield from judge(held)
                held, size = [], 0
            held.append(row)
            size += row[3] + rules.window
            last = row[5]
        if held:
            yield from judge(held)

    def judge(held: list[tuple]) -> Iterator[tuple]:
        windows = np.array([r[3] for r in held], np.int64)
        earliest = earliest_documents([r[4] for r in held], np.array([r[2] for r in held], np.int64), windows,
                                      rules.window)
        for row, part in zip(held, np.split(earliest, np.cumsum(windows)[:-1])):
            yield row[0], row[1], part.tolist()

    return map_rows(pieces, search, "anchor long, segment long, earliest array<long>",
                    lambda row: 8 * len(row[2]))


def repeated_starts(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """``(doc_id, text_key, marks)``: where windows start that also stand in a document with a smaller id."""
    texts = _keyed(docs)
    segments = cut_lineage(all_segments(texts.where("doc_id is not null"), rules))
    shared = segments.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.sum(F.col("windows") + rules.window).alias("size")).where("low < high").select(
        "anchor", (F.col("size") > rules.index_words).alias("large"))
    kept = cut_lineage(segments.join(shared, "anchor"))
    large = kept.where("large")
    kept = kept.withColumnRenamed("large", "alone")
    if not large.isEmpty():
        single = _single_windows(texts, large, rules).withColumn("alone", F.lit(True))
        kept = cut_lineage(kept.where("not alone").unionByName(single))
    earlier = F.transform("earliest", lambda e: e < F.col("doc_id"))
    return (kept.join(search_shards(texts, kept, rules), ["anchor", "segment"])
            .select(*ROW, "first", earlier.alias("earlier")).where(F.exists("earlier", lambda e: e))
            .groupBy(*ROW).agg(F.collect_list(F.struct("first", "earlier")).alias("marks")))


def remove_repeated_passages(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every document; kept words are joined by one space.

    A null or empty text has no words. Texts shorter than a window stay whole. A document without an id has no place in
    the order, so it stays whole and takes nothing from others. Rows that repeat an id are each cut by their own text,
    but never because of each other. Other columns are ignored.
    """
    marked = _keyed(docs).join(repeated_starts(docs, rules), ROW, "left")

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, marks in rows:
            words = _bytes(text).split()
            n = len(words)
            if marks:
                starts = np.zeros(n, bool)
                for m in marks:
                    at = m["first"] + np.flatnonzero(m["earlier"])
                    starts[at[at + rules.window <= n]] = True
                gone = covered(starts, rules.window, n)
                words = [w for w, out in zip(words, gone.tolist()) if not out]
            yield doc_id, n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")

    return map_rows(marked.select("doc_id", "text", "marks"), work,
                    "doc_id long, n_words long, n_removed long, kept_text string", lambda row: len(row[3]))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once repeated passages are removed."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Quality rules on repetition: how much of a text stands in repeated word windows and lines.

Words become 64-bit hashes, and windows of several lengths become rolling
hashes over them. For short windows the rules look at the most frequent one,
for longer windows at everything that any repeated window covers. Coverage is
measured in characters, so that a few long repeated words weigh as much as many
short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from labsheet.llm.batches import map_rows, rows_where
from labsheet.llm.words import covered, hashed_words, rolling_hashes
from labsheet.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest allowed share of a text's word characters, by window length, and of repeated lines."""

    most_frequent: dict[int, float] = field(default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16})
    min_frequent: int = 4  # a window that occurs less often is not called frequent, whatever its share
    repeated: dict[int, float] = field(default_factory=lambda: {5: 0.25, 7: 0.22, 10: 0.20})
    repeated_lines: float = 0.50
    repeated_line_chars: float = 0.30
    min_words: int = 10
    max_repeat_words_percent: int = 20


def repeated_windows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Whether each window occurs twice or more, and where the most frequent one stands; None if none repeats."""
    ranked = np.sort(hashes)
    if not (ranked[1:] == ranked[:-1]).any():
        return None
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    counts = np.diff(starts, append=len(ranked))
    out = np.zeros(len(hashes), bool)
    out[order] = np.repeat(counts > 1, counts)
    top = int(counts.argmax())
    return out, order[starts[top]:starts[top] + counts[top]]


def measure(text: str | None, limits: RepetitionLimits) -> tuple:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, worst)`` of one text.

    ``worst`` is the largest ratio of a repetition share to its limit; the
    method keeps a text while it is at most 1.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lengths = hashed_words(data)
    n, symbols = len(words), len(data) - len(data.translate(None, SYMBOLS))
    if not n:
        return 0, 0, symbols, 0, 0, 0.0
    word_chars = int(lengths.sum())
    lines, dup_lines, dup_chars = repeated_lines(data)
    shares = [dup_lines / lines / limits.repeated_lines, dup_chars / word_chars / limits.repeated_line_chars]
    repeat_words = 0
    for size, hashes in rolling_hashes(words, {5, *limits.most_frequent, *limits.repeated}):
        if (found := repeated_windows(hashes)) is None:
            break  # then no longer window repeats either
        repeated, top = found
        if size == 5:
            repeat_words = int(covered(repeated, size, n).sum())
        if size in limits.repeated:
            shares.append(lengths[covered(repeated, size, n)].sum() / word_chars / limits.repeated[size])
        if size in limits.most_frequent and len(top) >= limits.min_frequent:
            only = np.zeros(len(hashes), bool)
            only[top] = True
            shares.append(lengths[covered(only, size, n)].sum() / word_chars / limits.most_frequent[size])
    return n, word_chars, symbols, dup_lines, repeat_words, float(max(shares))


def repeated_lines(data: bytes) -> tuple[int, int, int]:
    """Lines that hold a word, those of them equal to an earlier line, and the word characters of the latter."""
    seen, lines, dup_lines, dup_chars = set(), 0, 0, 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            if line in seen:
                dup_lines += 1
                dup_chars += len(line.translate(None, SPACES).decode("utf-8", "surrogatepass"))
            seen.add(line)
    return lines, dup_lines, dup_chars


def quality_measures(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Repetition measures and the verdict ``kept`` for every document.

    Null and empty texts have no words and fail the rule on the smallest number
    of words. Texts of any length are measured whole. Rows are independent, so
    repeated ids each get their row; other columns are ignored.
    """
    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            n, chars, symbols, dup_lines, repeat_words, worst = measure(text, limits)
            failed = n < limits.min_words or 100 * repeat_words > limits.max_repeat_words_percent * n
            yield doc_id, n, chars, symbols, dup_lines, repeat_words, failed, not failed and worst <= 1, worst

    return map_rows(docs.select("doc_id", "text"), work,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, worst_share double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return quality_measures(read_table(spark, folder, "documents"))


def keep_good_documents(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The documents that pass the rules, with all their columns.

    The verdict is computed beside the text, without a join, so that documents
    with equal or null ids are each judged on their own text. Null and empty
    texts go, and an empty table stays empty.
    """
    def passed(text: str | None) -> bool:
        n, _, _, _, repeat_words, worst = measure(text, limits)
        return n >= limits.min_words and 100 * repeat_words <= limits.max_repeat_words_percent * n and worst <= 1

    return rows_where(docs, "text", passed)

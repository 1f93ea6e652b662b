"""Count the tokens of a unigram tokenizer without building the tokens.

A unigram tokenizer cuts a text into vocabulary pieces so that the sum of their
scores is largest. Only the number of pieces is wanted here, so the dynamic
program carries the best score and its piece count for each end position, and
no way back. An Aho-Corasick automaton lists all vocabulary pieces that end at
a position.

Ties follow the tokenizer's rule: of equally good ways to reach a position, the
one whose last piece starts first stays. A character that no piece covers alone
may be unknown, with a score below every piece; it then counts as one piece for
each of its UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000
REMEMBERED_CHARS = 48


class PieceCounter:
    """Counts the pieces of texts for a vocabulary of ``{piece: score}``."""

    def __init__(self, scores: dict[str, float]):
        self.found = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.singles = {p for p in scores if len(p) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, its leading space mark included."""
        n = len(word)
        score: list[float | None] = [None] * (n + 1)
        pieces = [0] * (n + 1)
        score[0] = 0.0
        at = 0

        def reach_unknown(end: int) -> None:
            if word[end - 1] not in self.singles:
                value = score[end - 1] + self.unknown
                if score[end] is None or value > score[end]:
                    score[end] = value
                    pieces[end] = pieces[end - 1] + len(word[end - 1].encode("utf-8"))

        for last, (length, own) in self.found.iter(word):  # longest first at each end
            end = last + 1
            while at < last:
                at += 1
                reach_unknown(at)
            before = score[end - length] + own
            if score[end] is None or before > score[end]:
                score[end] = before
                pieces[end] = pieces[end - length] + 1
        while at < n:
            at += 1
            reach_unknown(at)
        return pieces[n]

    def count(self, text: str) -> int:
        """Pieces of a text: each space starts a new word, and the text starts with a space mark."""
        if not text:
            return 0
        known, total = self.known, 0
        marked = text.replace(SPACE, " ")
        for word in (marked[1:] if marked[0] == " " else marked).split(" "):
            pieces = known.get(word)
            if pieces is None:
                pieces = self.count_word(SPACE + word)
                if len(word) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = pieces
            total += pieces
        return total


def read_scores(model: bytes) -> dict[str, float]:
    """Scores of the ordinary pieces of a model file; control and byte pieces never match text."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {reader.id_to_piece(i): reader.get_score(i) for i in range(reader.get_piece_size())
            if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))}


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(read_scores(model))


def count_tokens(docs: DataFrame, text: str = "text", into: str = "n_tokens", model_file: str | None = None
                 ) -> DataFrame:
    """Add the number of tokens of each text as a long. Null and empty texts have none; long texts count whole."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary of fixed size, under 1 MB

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(into, count(text))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")

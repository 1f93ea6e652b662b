"""Quality score by a vote of the nearest labelled texts in a latent-semantic space.

Texts become counts of hashed character trigrams and of repeated words. A truncated singular value
decomposition of a bounded sample of labelled texts gives the latent space.
The labelled vectors go to every task, which multiplies them with its texts'
vectors in blocks, so each text is compared with every labelled one. The
nearest neighbours vote with their label, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.llm.words import mix, word_hashes
from labsheet.sources.tables import read_table

TRIGRAMS = 2048
FEATURES = TRIGRAMS + 2


@dataclass(frozen=True)
class VoteSettings:
    """``max_labelled`` bounds the labelled sample that is fitted and sent to all tasks; the memory that it takes there
    is ``max_labelled * dimensions`` floats."""

    max_labelled: int = 4000
    dimensions: int = 64
    neighbours: int = 15
    sharpness: int = 8  # power of the similarity that a vote counts with
    threshold: float = 0.3


_byte = np.arange(256, dtype=np.uint64)
_CODES = [(mix(_byte + np.uint64(256 * i + 1)) >> np.uint64(40)).astype(np.uint32) for i in range(3)]


def text_counts(text: str | None) -> np.ndarray:
    """Damped counts of the text's hashed byte trigrams, relative to its length; at the end, the shares of words that
    repeat the word before and that repeat any earlier word."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    if len(data) < 3:
        return np.zeros(FEATURES, np.float32)
    codes = _CODES[0][data[:-2]] + _CODES[1][data[1:-1]] + _CODES[2][data[2:]]
    counts = np.bincount(codes % TRIGRAMS, minlength=FEATURES) / len(data)
    words = word_hashes(raw)
    if len(words) > 1:
        counts[-2] = (words[1:] == words[:-1]).mean()
        ranked = np.sort(words)
        counts[-1] = (ranked[1:] == ranked[:-1]).mean() ** 4  # common words repeat in any text
    return np.sqrt(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


@dataclass(frozen=True)
class NeighbourVote:
    """A fitted vote: the weights and axes of the latent space, the labelled vectors in it and their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    settings: VoteSettings

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, settings: VoteSettings) -> "NeighbourVote":
        if not len(labels):
            return cls(np.ones(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32),
                       np.zeros((0, 1), np.float32), labels, settings)
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = counts * weights
        # Random projection with two power steps: close to the leading singular vectors, at the cost of a few products.
        start = np.random.default_rng(5).standard_normal((len(counts), settings.dimensions + 10)).astype(np.float32)
        axes = np.linalg.qr(weighted.T @ start)[0]
        for _ in range(2):
            axes = np.linalg.qr(weighted.T @ (weighted @ axes))[0]
        turn = np.linalg.svd(weighted @ axes, full_matrices=False)[2][:settings.dimensions].T
        axes = axes @ turn
        return cls(weights, axes, _unit(weighted @ axes), labels.astype(np.float32), settings)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of neighbours with label 1, for a block of texts."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        prior = float(self.labels.mean())
        cosines = _unit((counts * self.weights) @ self.axes) @ self.vectors.T
        k = min(self.settings.neighbours, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** self.settings.sharpness
        total = votes.sum(1)
        # A small weight on the overall share decides for texts that resemble no labelled one.
        return np.clip(((votes * self.labels[near]).sum(1) + 1e-3 * prior) / (total + 1e-3), 0.0, 1.0)


def fit_vote(docs: DataFrame, labels: DataFrame, settings: VoteSettings = VoteSettings()) -> NeighbourVote:
    """Fit on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``), picked by a hash of their id.

    Rows without an id, a label or a document are left out.
    """
    sample = (labels.select("doc_id", "label").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_labelled))

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_counts(t).tobytes() for t in texts], dtype=object)

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_labelled rows
            .select("doc_id", "label", counts("text").alias("counts")).toPandas()
            .drop_duplicates("doc_id").sort_values("doc_id"))
    stacked = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, FEATURES)
    return NeighbourVote.fit(stacked, rows["label"].to_numpy(np.float32), settings)


def score_texts(docs: DataFrame, vote: NeighbourVote, text: str = "text", into: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row. Null, empty and very short texts get the overall share of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(vote)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [shared.value.score(np.stack([text_counts(t) for t in texts[i:i + 512]]))
                  for i in range(0, len(texts), 512)]
        return pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    return docs.withColumn(into, score(text))


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_documents(spark: SparkSession, folder: str, settings: VoteSettings = VoteSettings()) -> DataFrame:
    """Score every document, learning from the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    vote = fit_vote(docs, labels.where(~held_out(F.col("doc_id"))), settings)
    return score_texts(docs, vote).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= settings.threshold).cast("int").alias("predicted"))

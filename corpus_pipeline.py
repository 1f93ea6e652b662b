"""From raw documents to a tokenized training mix, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. It is
written as Parquet and read back as the next stage's ``docs``, so a lost
executor costs one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labsheet.llm import byte_bpe, mixing, near_copies, personal_data, repetition
from labsheet.session import new_run_dir
from labsheet.sources.tables import read_table

# Documents count as near copies from four fifths of common shingles on. Signatures of such pairs agree less than at the
# default limit, so more orders are searched and fewer agreeing values are asked for.
NEAR_COPIES = near_copies.CopyRules(percent=80, orders=20, agreeing=78)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that mostly repeat themselves."""
    return repetition.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs, NEAR_COPIES)


def personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and terms that disclose it with their kind."""
    return personal_data.generalise_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mixed_corpus(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", near_duplicates),
    ("personal data", personal),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    out = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

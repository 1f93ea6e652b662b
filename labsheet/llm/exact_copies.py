"""Exact duplicates, found by a stream that remembers every text it has seen.

Documents are read as a stream of files. The stream's state lives in a store on
disk, keyed by the digest of the text without its white space, and never
expires. For each digest it keeps the document that stays so far (its stable id
and where its content lies: file and row) and the number of documents. Rows are
summed up in every task before they reach the state, so a text with millions of
copies costs as much as one. Files that land later are compared with all
earlier ones without reading those again.

A digest that was seen before is a hit. Hits are checked on their full bytes:
the documents of the digest are grouped by their whole text, and what differs
from the text at the remembered place is a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.llm.key_filter import rows_with_keys
from labsheet.session import new_run_dir, stored
from labsheet.sources.tables import read_if_written, table_path

SPACES = " \t\n\v\f\r"
BYTES_PER_BATCH = 64 << 30
PLACE = "struct<file:string,row:long>"
FIRST = f"struct<fewer:int,no_id:boolean,doc_id:long,place:{PLACE}>"
STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Changes are uploaded instead of whole files of the store, and all stores of an executor share bounded memory.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each store reserves 4 MB of disk before it holds anything.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_spaces(text: str = "text") -> Column:
    """The text without white space; null counts as empty."""
    out = F.coalesce(F.col(text), F.lit(""))
    for space in SPACES:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _first() -> Column:
    """Orders documents of equal text: most code points first, then the smallest id."""
    return F.struct((-F.coalesce(F.length("text"), F.lit(0))).alias("fewer"), F.col("doc_id").isNull().alias("no_id"),
                    "doc_id", F.struct(F.col("_metadata.file_path").alias("file"),
                                       F.col("_metadata.row_index").alias("row")).alias("place"))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def remember_texts(spark: SparkSession, path: str, run: str, digest: Callable[[Column], Column] = sha256,
                   batch_bytes: int = BYTES_PER_BATCH) -> None:
    """Take the documents that have landed under ``path`` since the last call into the state kept under ``run``.

    Every batch writes the digests that it hit to a folder of its own, so a batch that is replayed after a failure
    replaces what it had written.
    """
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    # Streams take a plain path to be a folder. A pattern, here one that only the path itself matches, may name a file.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    docs = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
    seen = docs.select(digest(without_spaces()).alias("digest"), _first().alias("first")).groupBy("digest").agg(
        F.min("first").alias("first"), F.count(F.lit(1)).alias("n"))

    def write_hits(groups: DataFrame, batch: int) -> None:
        groups.where("n > 1").write.mode("overwrite").parquet(f"{run}/hits/batch={batch}")

    with _settings(spark, STATE):
        query = (seen.writeStream.outputMode("update").foreachBatch(write_hits)
                 .option("checkpointLocation", f"{run}/state").trigger(availableNow=True).start())
    query.awaitTermination()


def group_exact_copies(spark: SparkSession, path: str, run: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document under ``path``, all remembered before.

    Of equal texts the document with the most code points stays, then the one with the smallest id. Null and empty
    texts, and texts of white space only, are equal. Rows that repeat an id are documents of their own and ``kept`` is
    true for one of them. An id comes before none. Other columns are ignored.
    """
    hits = stored(read_if_written(spark, f"{run}/hits", f"digest string, first {FIRST}, n long, batch int")
                  .groupBy(F.col("digest").alias("hit")).agg(F.max_by("first", "n").alias("first"), F.max("n").alias("n")),
                  "latest-hits")
    bare = without_spaces()
    docs = spark.read.parquet(path).select("doc_id", _first().alias("own"), bare.alias("bare"), digest(bare).alias("hit"),
                                           sha256(bare).alias("text_sha256"))
    remembered = F.bool_or(F.col("own.place") == F.col("first.place"))
    texts = rows_with_keys(docs, "hit", hits.select("hit")).join(hits, "hit").groupBy("hit", "bare").agg(
        remembered.alias("remembered"), F.min("own").alias("own_first"), F.count(F.lit(1)).alias("own_n"))
    others = stored(texts.where("not remembered").select("hit").distinct(), "shared-digests")
    if others.isEmpty():
        own = docs.drop("bare").withColumns({"own_first": F.lit(None).cast(FIRST), "own_n": F.lit(None).cast("long")})
    else:  # different texts share a digest: their groups are told apart by the texts themselves
        split = texts.join(others, "hit", "left_semi").drop("remembered")
        own = docs.join(split, ["hit", "bare"], "left").drop("bare")
    stays = F.coalesce("own_first", "first", "own")
    return own.join(hits, "hit", "left").select(
        "doc_id", stays["doc_id"].alias("keep_id"), F.coalesce("own_n", "n", F.lit(1)).cast("long").alias("group_size"),
        (stays["place"] == F.col("own.place")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    run, path = new_run_dir(spark, "exact-copies"), table_path(folder, "documents")
    remember_texts(spark, path, run)
    return group_exact_copies(spark, path, run)

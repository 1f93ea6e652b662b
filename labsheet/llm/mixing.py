"""Mix sources to target shares with Pareto order sampling.

Each source gets a target number of words. The ratio of the target to the
source's size is the expected number of copies of each of its documents. Its
whole part is certain: every document is taken that often. The fraction is an
inclusion probability, and Pareto order sampling draws the remaining copies:
documents are ranked by the odds of a random number divided by the odds of
their inclusion probability, and the first ones are taken until the sample has
its fixed size, measured in words.

The rank is never built by sorting a whole source. Ranking values are counted
in narrow bands, and only the one band of a source that holds the end of its
sample is ordered row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labsheet.llm.words import WORD_PATTERN
from labsheet.session import cut_lineage
from labsheet.sources.tables import read_table

BANDS = 1 << 14
COPY = "number of the copy"


@dataclass(frozen=True)
class MixPlan:
    """``weights`` go to the sources in code-point order, null last, and repeat. ``share`` is the size of the mix
    relative to all documents, ``max_copies`` the most that a source can be repeated, ``seed`` fixes the draw."""

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    max_copies: int = 2
    seed: int = 11


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """``(source, source_size, target)``: each source's words and how many the mix takes of them.

    Sources whose weight asks for more than ``max_copies`` times their size stop
    there, and the excess is shared again by weight among the others. That has
    a closed form: ordered by size per weight, the first sources stop, and the
    rest share what is left. ``sizes`` is small, as it has one row a source.
    """
    groups = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(plan.max_copies))
    ranked = groups.withColumn("place", F.row_number().over(order)).withColumn(
        "weight", F.element_at(weights, ((F.col("place") - 1) % len(plan.weights) + 1).cast("int")))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("all_words") * F.lit(plan.share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The level rises as long as sources stop; the first source that doesn't stop sets it for itself and all after it.
    levelled = (ranked.withColumn("limit", limit)
                .withColumn("all_words", F.sum("source_size").over(everything))
                .withColumn("all_weights", F.sum("weight").over(everything)).withColumn("level", level)
                .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
                .withColumn("final", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "place",
                                                                         "level"))).over(everything)["level"]))
    target = F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)``; the mix takes each document ``copies`` times.

    ``docs`` needs ``doc_id``, ``source`` and ``size``; other columns are ignored. A null source is a
    source of its own; a document without words can be taken but adds nothing.
    The draw depends on the id and the seed alone, so reruns agree. Repeated
    ids draw the same number and are told apart arbitrarily. An empty table
    gives an empty mix.
    """
    docs = docs.select("doc_id", "source", "size")
    targets = source_targets(docs, plan)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.withColumn("certain", F.floor(copies + 1e-12)).withColumn(
        "chance", F.greatest(copies - F.col("certain"), F.lit(0.0)))
    # 52 random bits, in the middle of their step so that neither 0 nor 1 occurs.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(plan.seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    joined = docs.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))
                       ).drop("__source")
    rank = F.when(F.col("chance") > 0, _odds(F.col("__u")) / _odds(F.col("chance")))
    ranked = (joined.withColumn("__u", uniform).withColumn("__rank", rank)
              # p / (1 + p) brings ranks back to 0..1 in the same order, for bands of bounded number
              .withColumn("__band", F.floor(F.col("__rank") / (1 + F.col("__rank")) * BANDS)))
    wanted = F.col("target") - F.col("certain") * F.col("source_size")
    bands = (ranked.where("__rank is not null").groupBy("source", "__band")
             .agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted")))
    upto = Window.partitionBy("source").orderBy("__band")
    cut_band = (bands.withColumn("upto", F.sum("words").over(upto)).where("upto >= wanted")
                .groupBy("source").agg(F.min(F.struct("__band", (F.col("upto") - F.col("words")).alias("before"),
                                                         "wanted")).alias("c"))
                .select("source", F.col("c.__band").alias("__band"), F.col("c.before").alias("before"),
                        F.col("c.wanted").alias("wanted")))
    # Within the last band, take a document while that brings the sample nearer to its size.
    inside = ranked.join(cut_band.withColumnRenamed("source", "__s").withColumnRenamed("__band", "__b"),
                         F.col("source").eqNullSafe(F.col("__s")) & (F.col("__band") == F.col("__b")))
    in_order = Window.partitionBy("source").orderBy("__rank", "doc_id")
    taken_to = F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    last = (inside.withColumn("near", taken_to - F.col("size") / 2 <= F.col("wanted")).where("near")
            .groupBy("source").agg(F.max(F.struct("__rank", "doc_id")).alias("last")))
    cuts = (cut_band.join(last.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")), "left")
            .select(F.col("source").alias("__source"), F.col("__band").alias("__cut"), "last"))
    chosen = F.col("__rank").isNotNull() & (
        F.col("__cut").isNull() | (F.col("__band") < F.col("__cut")) | (
            (F.col("__band") == F.col("__cut")) & F.coalesce(F.struct("__rank", "doc_id") <= F.col("last"), F.lit(False))))
    return (ranked.join(cuts, F.col("source").eqNullSafe(F.col("__source")), "left")
            .withColumn("copies", (F.col("certain") + chosen.cast("int")).cast("int"))
            .select(*docs.columns, "source_size", "target", "copies"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the standard mix takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(cut_lineage(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_corpus(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    narrow = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    copies = mix_sources(narrow, plan).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.col("doc_id").alias("taken_id"), "copies")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]))
    repeats = F.explode(F.sequence(F.lit(1), copies["copies"]))
    return taken.select(*[docs[c] for c in docs.columns], repeats.alias(COPY)).drop(COPY)

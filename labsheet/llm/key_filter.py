"""Pick the rows of a large table by a set of keys without shuffling the rest of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18  # 64-bit words of the bit table, 2 MB; it is sent to every task, whatever the number of keys


def _slot(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(64 * WORDS))


def rows_with_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in the only column of ``keys``; rows with a null are left out.

    Each key sets a bit in a table of fixed size, and rows that meet no set bit go before anything is shuffled. The
    exact join then sees the wanted rows and few others: one in 30 with half a million keys, one in two with 12 million.
    """
    name, = keys.columns
    bits = keys.select(_slot(name).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
    table = df.sparkSession.range(WORDS).join(bits, F.col("id") == F.col("word"), "left").agg(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all"))
    slot = _slot(df[column])
    word = F.get(table.select("all.bits").scalar(), F.shiftright(slot, 6).cast("int"))
    likely = df.where(F.getbit(word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return likely.join(keys.select(F.col(name).alias("wanted key")), F.col(column) == F.col("wanted key"), "left_semi")

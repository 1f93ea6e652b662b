"""Every version of each print job's content, in the order in which the workbooks were edited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsheet.operators.records import Landing
from labsheet.session import stored
from labsheet.spec import JOB_FIELDS


def job_history(landing: Landing) -> DataFrame:
    """One row per version of a job, with its time of validity and the fields that it ``changed``.

    A workbook counts by the time of its last edit, not of its arrival, so a late one takes its place in the past.
    Only the first job with a code counts in each workbook, so a code that a shared log repeats on many rows costs one
    row of the history. Few codes are repeated in their workbook. Only these are stored and joined with the jobs.
    """
    key = ["file_id", "collection", "code"]
    repeated = stored(landing.jobs.groupBy(*key).agg(
        F.min("sheet_row").alias("first_row"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated").alias("r")
    edited = landing.tables.workbook_files.select("file_id", "modified_at")
    is_later = [F.col(f"j.{c}") == F.col(f"r.{c}") for c in key] + [F.col("j.sheet_row") > F.col("r.first_row")]
    jobs = landing.jobs.alias("j").join(repeated, is_later, "left_anti").join(edited, "file_id")

    order = Window.partitionBy("collection", "code").orderBy("modified_at", "source_file")
    before = F.lag(F.struct(*JOB_FIELDS)).over(order)
    differing = [F.when(~F.col(f).eqNullSafe(F.col("before")[f]), F.lit(f)) for f in sorted(JOB_FIELDS)]
    none = F.array().cast("array<string>")
    compared = jobs.withColumn("before", before).withColumn(
        "changed", F.when(F.col("before").isNull(), none).otherwise(F.array_compact(F.array(*differing))))
    versions = compared.where(F.col("before").isNull() | (F.size("changed") > 0))
    return versions.select(
        "collection", "code", F.row_number().over(order).cast("bigint").alias("version"), "source_file", "sheet_row",
        F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(order).alias("valid_to"), "changed")

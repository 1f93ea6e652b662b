"""Reports over an import: counts, diagnostics, profiles and data-quality findings.

All grouped counts are plain ``groupBy().agg()`` with partial aggregation, so
a hot group (a shared master log, a stock resin) is pre-aggregated map-side
before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labsheet.functions.cells import strip_ws
from labsheet.operators.records import Landing, clean_cells, data_row_counts, data_rows

LONG = "bigint"


@F.pandas_udf(StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """NFKC normal form (Spark SQL has no Unicode normalisation function); used on distinct header texts only."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """One row: total, created, skipped, failed (zeros with no jobs)."""
    return outcomes.agg(
        F.count(F.lit(1)).cast(LONG).alias("total"),
        *[F.count_if(F.col("status") == s).cast(LONG).alias(s) for s in ("created", "skipped", "failed")],
    )


def outcome_counts(outcomes: DataFrame, *keys) -> DataFrame:
    """jobs, created, skipped and failed per group."""
    return outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("jobs"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("created", "skipped", "failed")],
    )


def outcome_counts_by_reason(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("jobs"))


def level_of(reason: str = "reason") -> F.Column:
    r = F.col(reason)
    return F.when(r.isin("missing_name", "missing_code"), F.lit("WARNING")) \
        .when(r.isin("exists", "duplicate_in_run"), F.lit("INFO")).otherwise(F.lit("ERROR"))


def rejected_rows(landing: Landing) -> DataFrame:
    """Data rows with exactly one of name and code: the missing key is the reason."""
    return landing.rows.where(F.col("kind").isin("missing_name", "missing_code")).select(
        "source_file", "sheet_row", "name", "code", F.col("kind").alias("reason")
    )


def row_diagnostics(landing: Landing, outcomes: DataFrame) -> DataFrame:
    """Why each data row was not imported: WARNING for a missing key, INFO for a duplicate, ERROR otherwise."""
    rejects = rejected_rows(landing).select("source_file", "sheet_row", "code", "reason")
    not_created = outcomes.where(F.col("status") != "created").select("source_file", "sheet_row", "code", "reason")
    both = rejects.unionByName(not_created)
    return both.select("source_file", "sheet_row", "code", level_of().alias("level"), "reason")


def blank_counts(landing: Landing) -> DataFrame:
    return landing.rows.where(F.col("kind") == "blank").groupBy("source_file").agg(F.count(F.lit(1)).alias("blank"))


def fill_missing_columns(landing: Landing) -> DataFrame:
    """Per passing workbook, the optional fields whose header is absent, with its data-row count."""
    optional = F.array(*[F.struct(F.lit(f.field).alias("field"), F.lit(f.header).alias("header"))
                         for f in landing.spec.optional])
    wb = data_row_counts(landing, landing.header_check.where("ok"))
    exploded = wb.select("source_file", "headers", "rows", F.explode(optional).alias("o"))
    return exploded.where(~F.array_contains("headers", F.col("o.header"))).select(
        "source_file", F.col("o.field").alias("field"), "rows"
    )


def quarantine_workbooks(landing: Landing) -> DataFrame:
    """Workbooks failing the header check, with the missing headers and their data-row count."""
    return data_row_counts(landing, landing.header_check.where("not ok")).select("source_file", "missing", "rows")


def empty_value_profile(landing: Landing) -> DataFrame:
    """Per job field: rows, absent (raw null), nulled (raw non-null, cleaned null), filled.

    Only whether a text survives cleaning matters, so cells are cleaned where they lie and only a mark of them moves.
    """
    clean = clean_cells(landing.cells.withColumn("raw", F.col("text")))
    marks = clean.withColumn("text", F.when(F.col("text").isNotNull(), F.lit("+")).when(F.col("raw").isNotNull(), F.lit("-")))
    values = F.array(*[F.struct(F.lit(f.field).alias("field"), F.col(f.field).alias("mark")) for f in landing.spec.fields])
    counts = data_rows(marks, landing.blocks).select(F.inline(values)).groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"), F.count("mark").alias("given"), F.count_if(F.col("mark") == "+").alias("filled"))
    fields = landing.spec.mapping_frame(landing.spark).select("field")  # also without any data row
    rows, given, filled = (F.coalesce(F.col(c), F.lit(0).cast(LONG)) for c in ("rows", "given", "filled"))
    return F.broadcast(fields).join(counts, "field", "left").select(
        "field", rows.alias("rows"), (rows - given).alias("absent"), (given - filled).alias("nulled"), filled.alias("filled"))


def cell_kind_profile(landing: Landing) -> DataFrame:
    """Data cells of passing workbooks per job field and stored kind."""
    cells = landing.landed_cells.where(F.col("sheet_row") >= 3)
    passing = landing.passing.select("file_id")
    mapped = cells.join(passing, "file_id", "left_semi").join(landing.field_cols, ["file_id", "col_idx"])
    return mapped.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("cells"))


def description_coverage(described_jobs: DataFrame) -> DataFrame:
    """Per workbook with jobs: jobs and how many have an empty description."""
    return described_jobs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("description") == "").alias("empty")
    )


def unknown_headers(landing: Landing) -> DataFrame:
    """Header texts matching no spec header exactly, the number of workbooks using each, and a near match.

    ``near`` compares NFKC-normalised, whitespace-trimmed, lower-cased texts.
    The spec has a bounded number of headers, so its normalised form is broadcast.
    """
    spec = landing.spec.mapping_frame(landing.spark).select("header")

    def norm(c):
        return F.lower(strip_ws(nfkc(c)))

    hdr = landing.headers.join(landing.workbooks.select("file_id"), "file_id", "left_semi")
    unknown = hdr.join(F.broadcast(spec), "header", "left_anti")
    counts = unknown.groupBy("header").agg(F.countDistinct("file_id").alias("workbooks"))
    near = F.broadcast(spec.select(F.col("header").alias("near"), norm(F.col("header")).alias("_n")))
    near = near.groupBy("_n").agg(F.min("near").alias("near"))
    return counts.withColumn("_n", norm(F.col("header"))).join(near, "_n", "left").select(
        "header", "workbooks", "near"
    )

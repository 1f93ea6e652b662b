"""Workbook scan: landed workbooks, their first-sheet cells as text, and their headers.

The decoded ``sheet_cells`` table holds one row per workbook cell. A workbook
is a landed file that is not an editor lock file (``~$`` name); only its first
sheet counts, row 2 holds the headers and data starts on row 3. A re-delivered
batch may repeat a cell row exactly; every aggregate here is insensitive to
such copies (``max`` of equal values, distinct positions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labsheet.functions.cells import render_cell
from labsheet.functions.objects import collection_path
from labsheet.spec import ImportSpec

HEADER_ROW = 2
FIRST_DATA_ROW = 3


def is_lock_file(source_file) -> F.Column:
    name = F.substring_index(F.col(source_file) if isinstance(source_file, str) else source_file, "/", -1)
    return name.startswith("~$")


def landed_files(workbook_files: DataFrame) -> DataFrame:
    """Key and name of each landed workbook."""
    return workbook_files.where(~is_lock_file("source_file")).select("file_id", "source_file")


def landed_workbooks(workbook_files: DataFrame, lab_collections: DataFrame, spec: ImportSpec) -> DataFrame:
    """One row per landed workbook with its resolved target collection.

    The target is the file's ``target_collection``, else the default target;
    its path and accepted property keys come from ``lab_collections``.
    """
    colls = lab_collections.select(
        F.col("collection").alias("_target"),
        collection_path("space", "project", "code").alias("_collection_path"),
        F.col("property_keys"),
    )
    wb = workbook_files.where(~is_lock_file("source_file")).select(
        "file_id", "source_file", "landed_at", "uploaded_by",
        F.coalesce(F.col("target_collection"), F.lit(spec.default_target)).alias("_target"),
    )
    return wb.join(colls, "_target", "left").select(
        "file_id", "source_file", "landed_at", "uploaded_by",
        F.coalesce("_collection_path", "_target").alias("collection"),
        F.coalesce(F.col("property_keys"), F.array().cast("array<string>")).alias("property_keys"),
    )


def first_sheet_cells(sheet_cells: DataFrame) -> DataFrame:
    """Cells of the first sheet with their rendered text (filters reach the Parquet scan)."""
    return sheet_cells.where(F.col("sheet_idx") == 1).select(
        "file_id", "sheet_row", "col_idx", "kind", render_cell().alias("text")
    )


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell position; exact copies from re-delivered batches collapse."""
    return cells.dropDuplicates(["file_id", "sheet_row", "col_idx"])


def header_cells(cells: DataFrame) -> DataFrame:
    """Row-2 header text per workbook column, with ``leftmost`` marking the first column of a repeated header."""
    hdr = (
        cells.where(F.col("sheet_row") == HEADER_ROW)
        .groupBy("file_id", "col_idx")
        .agg(F.max("text").alias("header"))
        .where(F.col("header").isNotNull() & (F.col("header") != ""))
    )
    # Headers per workbook are bounded by its column count, so this window is small per partition key.
    first = F.min("col_idx").over(Window.partitionBy("file_id", "header"))
    return hdr.withColumn("leftmost", F.col("col_idx") == first)


def header_check(workbooks: DataFrame, headers: DataFrame, spec: ImportSpec) -> DataFrame:
    """One row per landed workbook: its distinct headers in column order, the missing required ones, ``ok``."""
    per_file = headers.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("col_idx", "header"))).alias("_hs")
    )
    required = F.array(*[F.lit(h) for h in spec.required_headers]).cast("array<string>")
    hs = F.coalesce(
        F.array_distinct(F.transform("_hs", lambda x: x["header"])), F.array().cast("array<string>")
    )
    out = workbooks.join(per_file, "file_id", "left").withColumn("headers", hs)
    out = out.withColumn("missing", F.array_except(required, F.col("headers")))
    return out.withColumn("ok", F.size("missing") == 0).drop("_hs")


def field_columns(headers: DataFrame, spec: ImportSpec) -> DataFrame:
    """Per workbook and job field, the leftmost column whose header equals the field's header exactly."""
    mapping = F.broadcast(spec.mapping_frame(headers.sparkSession).select("header", "field"))
    return (
        headers.where("leftmost").join(mapping, "header")
        .select("file_id", "field", "col_idx")
    )


def column_positions(headers: DataFrame, spec: ImportSpec) -> DataFrame:
    """One row per workbook: ``columns`` holds the leftmost matching column of every job field, null without one."""
    return headers.groupBy("file_id").agg(F.struct(*[
        F.min(F.when(F.col("header") == f.header, F.col("col_idx"))).alias(f.field) for f in spec.fields
    ]).alias("columns"))


def header_names(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Map key for each data cell: its header, ``Unnamed: N`` (0-based) without one, null for a repeated header."""
    named = cells.where(F.col("sheet_row") >= FIRST_DATA_ROW).join(
        headers.select("file_id", "col_idx", "header", "leftmost"), ["file_id", "col_idx"], "left"
    )
    key = (
        F.when(F.col("header").isNull(), F.concat(F.lit("Unnamed: "), (F.col("col_idx") - 1).cast("string")))
        .when(F.col("leftmost"), F.col("header"))
    )
    return named.withColumn("key", key)


def scan_rows(cells: DataFrame, headers: DataFrame, files: DataFrame) -> DataFrame:
    """One row per landed workbook and data row with at least one cell: ``cells`` maps header to raw text."""
    keyed = header_names(cells, headers)
    # A real header can read "Unnamed: N" as well; of equal keys the leftmost column stays.
    entries = F.array_sort(F.collect_set(F.when(F.col("key").isNotNull(), F.struct("col_idx", "key", "text"))))
    rows = keyed.groupBy("file_id", "sheet_row").agg(entries.alias("entries")).select("file_id", "sheet_row", F.expr(
        "map_from_entries(transform(filter(entries, (e, i) -> array_position(entries.key, e.key) = i + 1), "
        "e -> struct(e.key, e.text)))").alias("cells"))
    return rows.join(files, "file_id").select("source_file", "sheet_row", "cells")

"""Jobs of workbooks that were rejected only because a required header is written slightly differently."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsheet.functions.cells import strip_ws
from labsheet.operators.records import WORKBOOK_COLS, Landing, clean_cells, data_rows, in_blocks, row_kind
from labsheet.operators.reports import nfkc
from labsheet.session import stored


def recovered_workbooks(landing: Landing) -> DataFrame:
    """Rejected workbooks in which every required field has a column after all, with the header ``read`` for each field.

    An exact header wins. Else the leftmost column counts whose header differs
    only in case, outer white space or Unicode form and is no field's own header.
    """
    fields = landing.spec.fields
    rejected = landing.header_check.where(~F.col("ok")).select(*WORKBOOK_COLS)
    column = F.struct("col_idx", "header")
    loose = ~F.col("header").isin([f.header for f in fields])

    def read(f):
        plain = unicodedata.normalize("NFKC", f.header).strip().lower()
        exact = F.min(F.when(F.col("header") == f.header, column))
        return F.coalesce(exact, F.min(F.when(loose & (F.col("plain") == plain), column))).alias(f.field)

    headers = landing.headers.join(rejected.select("file_id"), "file_id", "left_semi")
    found = headers.withColumn("plain", F.lower(strip_ws(nfkc("header")))).groupBy("file_id").agg(
        F.struct(*[read(f) for f in fields]).alias("read"))
    for f in fields:
        if f.required:
            found = found.where(F.col("read")[f.field].isNotNull())
    return stored(rejected.join(found, "file_id"), "recovered")


def header_readings(landing: Landing, recovered: DataFrame) -> DataFrame:
    """Per recovered workbook: each header that was read as another one, and the field it fills."""
    entries = F.array(*[F.struct(F.lit(f.field).alias("field"), F.lit(f.header).alias("header"),
                                 F.col("read")[f.field]["header"].alias("written")) for f in landing.spec.fields])
    return recovered.select("source_file", F.inline(entries)).where(F.col("written") != F.col("header"))


def recovered_jobs(landing: Landing, recovered: DataFrame) -> DataFrame:
    """The clean jobs of recovered workbooks."""
    columns = F.struct(*[F.col("read")[f.field]["col_idx"].alias(f.field) for f in landing.spec.fields])
    blocks = in_blocks(recovered.select(*WORKBOOK_COLS, columns.alias("columns")), landing.cells)
    rows = data_rows(clean_cells(landing.cells), blocks)
    return rows.where(row_kind() == "job")

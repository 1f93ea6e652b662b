"""From decoded cells to print-job records.

``data_rows`` brings the cells of each data row together, which can lie far
apart in the table, in one shuffle. They travel by workbook and block of rows,
so a log that holds a tenth of all cells is spread over many tasks. With each
block travels the list of columns that hold its fields. Neighbouring cells of
a block travel as one row (``cell_runs``), since a row for each would have to
be written, sorted and read by itself. Tasks then pick the texts of many rows
at once from Arrow columns (``field_texts``): an array of cells for every row
would cost far more than the shuffle.

Cells are cleaned one by one before they are shuffled: one small expression
for a cell runs much faster than 25 of them side by side for a row.
``row_kind`` tags each row as blank, missing a key, or a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsheet.functions.cell_runs import RUN_SCHEMA, cell_runs, cells_of_runs
from labsheet.functions.cells import clean_cell, strip_ws
from labsheet.functions.field_texts import NO_COLUMN, field_texts
from labsheet.operators.objects import description_column
from labsheet.sources import workbooks as wbk
from labsheet.sources.tables import LabTables
from labsheet.session import ship_package, stored
from labsheet.spec import JOB_FIELDS, ImportSpec, load_spec

POSITION = ("source_file", "sheet_row")
WORKBOOK_COLS = ("file_id", "source_file", "landed_at", "collection", "property_keys")
BLOCK = ["file_id", "block"]
BLOCK_BITS = 12  # 4096 rows of a workbook form a block
CELLS_A_TASK = 1_000_000  # so many are sorted in memory at once


def data_cells(cells: DataFrame) -> DataFrame:
    """Cells of data rows with the ``block`` of rows that they belong to."""
    return cells.where(F.col("sheet_row") >= wbk.FIRST_DATA_ROW).withColumn("block", F.shiftright("sheet_row", BLOCK_BITS))


def in_blocks(workbooks: DataFrame, cells: DataFrame) -> DataFrame:
    """``workbooks`` once for each ``block`` of data rows with ``n_cells`` cells (stored, so that Spark knows its size)."""
    counts = data_cells(cells).groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("n_cells"))
    return stored(workbooks.join(counts, "file_id"), "blocks")


def data_rows(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per data row of the workbooks in ``blocks``: the workbook's columns and the text of each job field."""
    spark = blocks.sparkSession
    ship_package(spark)
    tasks = (blocks.agg(F.sum("n_cells")).first()[0] or 0) // CELLS_A_TASK
    tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    columns = F.array(*[F.coalesce(F.col("columns")[f], F.lit(NO_COLUMN)) for f in JOB_FIELDS])
    places = blocks.select(*BLOCK, F.posexplode(columns).alias("field", "col_idx")).select(
        *BLOCK, (-1 - F.col("field")).cast("bigint").alias("sheet_row"), "col_idx", F.lit(None).cast("string").alias("text"))
    runs = data_cells(cells).select(*places.columns).unionByName(places).mapInArrow(cell_runs, RUN_SCHEMA)
    pick = field_texts(JOB_FIELDS)
    rows = runs.repartition(tasks, *BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(
        lambda batches: pick(cells_of_runs(batches)),
        ", ".join(["file_id bigint, block bigint, sheet_row bigint", *[f"{f} string" for f in JOB_FIELDS]]))
    others = [c for c in blocks.columns if c not in (*BLOCK, "columns", "n_cells")]
    return rows.join(blocks.select(*BLOCK, *others), BLOCK).select("file_id", "sheet_row", *JOB_FIELDS, *others)


def clean_cells(cells: DataFrame) -> DataFrame:
    """Clean the text of every cell in place. Of the texts of other than text cells, only that of NaN counts as missing."""
    is_text = F.col("kind") == "text"
    stripped = cells.withColumn("stripped", F.when(is_text, strip_ws("text")))  # a step of its own, so that it runs once
    return stripped.withColumn(
        "text", F.when(is_text, clean_cell("text", "stripped")).otherwise(F.nullif("text", F.lit("nan")))).drop("stripped")


def row_kind(name="name", code="code") -> F.Column:
    """``blank``, ``missing_name``, ``missing_code`` or ``job`` for a cleaned row."""
    n, c = F.col(name), F.col(code)
    return (
        F.when(n.isNull() & c.isNull(), F.lit("blank"))
        .when(n.isNull(), F.lit("missing_name"))
        .when(c.isNull(), F.lit("missing_code"))
        .otherwise(F.lit("job"))
    )


class Landing:
    """The records of one import, built lazily from the landed tables.

    Each property is a DataFrame plan; properties share sub-plans so a query
    that uses several of them scans the cells once where Spark can reuse
    the exchange. Runs that need whole rows several times set ``keep_rows``:
    the cells are then pivoted and cleaned once, into a table.
    """

    def __init__(self, tables: LabTables, spec: ImportSpec | None = None, keep_rows: bool = False):
        self.tables = tables
        self.keep_rows = keep_rows
        self.spec = spec or load_spec(tables.column_spec, tables.lab_collections)
        self.spark = tables.sheet_cells.sparkSession

    @cached_property
    def workbooks(self) -> DataFrame:
        return wbk.landed_workbooks(self.tables.workbook_files, self.tables.lab_collections, self.spec)

    @cached_property
    def files(self) -> DataFrame:
        return wbk.landed_files(self.tables.workbook_files)

    @cached_property
    def cells(self) -> DataFrame:
        """Rendered first-sheet cells (all workbooks; lock files drop out when joined to workbooks)."""
        return wbk.first_sheet_cells(self.tables.sheet_cells)

    @cached_property
    def landed_cells(self) -> DataFrame:
        """Distinct first-sheet cell positions of landed workbooks, with ``source_file``."""
        return wbk.distinct_cells(self.cells.join(self.files, "file_id"))

    @cached_property
    def headers(self) -> DataFrame:
        """Header cells, one row per workbook column (stored: small, and read by several plans)."""
        return stored(wbk.header_cells(self.cells), "headers")

    @cached_property
    def header_check(self) -> DataFrame:
        """Landed workbooks with their header check and the column of each job field (stored, as the headers)."""
        checked = wbk.header_check(self.workbooks, self.headers, self.spec)
        return stored(checked.join(wbk.column_positions(self.headers, self.spec), "file_id", "left"), "workbooks")

    @cached_property
    def passing(self) -> DataFrame:
        """Workbooks that pass the header check."""
        return self.header_check.where("ok").select(*WORKBOOK_COLS)

    @cached_property
    def field_cols(self) -> DataFrame:
        return wbk.field_columns(self.headers, self.spec)

    @cached_property
    def mapped_rows(self) -> DataFrame:
        """Data rows of passing workbooks with raw (uncleaned) field texts."""
        return data_rows(self.cells, self.blocks)

    @cached_property
    def blocks(self) -> DataFrame:
        """Blocks of data rows of passing workbooks, with the column of each job field."""
        return in_blocks(self.header_check.where("ok").select(*WORKBOOK_COLS, "columns"), self.cells)

    @cached_property
    def rows(self) -> DataFrame:
        """Data rows of passing workbooks with cleaned fields and their ``kind``."""
        rows = data_rows(clean_cells(self.cells), self.blocks).withColumn("kind", row_kind())
        return stored(rows, "rows") if self.keep_rows else rows

    @cached_property
    def jobs(self) -> DataFrame:
        """Cleaned print jobs: rows with both a name and a code."""
        return self.rows.where(F.col("kind") == "job").drop("kind")

    def described(self, rows: DataFrame) -> DataFrame:
        """``rows`` of jobs with their ``description``, which is written for these jobs only.

        Plain fields take part in the join: they are smaller than descriptions, and Spark doesn't take them for a small table.
        """
        fields = F.struct(*[f.field for f in self.spec.fields if f.section is not None])
        found = rows.join(self.jobs.select("file_id", "sheet_row", fields.alias("described")), ["file_id", "sheet_row"])
        return found.withColumn("description", description_column(self.spec, "described.")).drop("described")

    def job_records(self) -> DataFrame:
        return self.jobs.select(*POSITION, *JOB_FIELDS)


def data_row_counts(landing: Landing, workbooks: DataFrame) -> DataFrame:
    """``workbooks`` with ``rows``, their number of data rows (zero without any); only their cells are counted."""
    cells = landing.cells.where(F.col("sheet_row") >= wbk.FIRST_DATA_ROW).select("file_id", "sheet_row")
    counts = (cells.join(workbooks.select("file_id"), "file_id", "left_semi").distinct()
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")))
    return workbooks.join(counts, "file_id", "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")))


def load_counts(landing: Landing) -> DataFrame:
    """Per landed workbook: header_ok, loaded, blank, missing_name, missing_code, jobs (zeros when empty).

    Rows of workbooks that fail the header check are counted as loaded and not looked at further.
    """
    kinds = {"blank": "blank", "missing_name": "missing_name", "missing_code": "missing_code", "job": "jobs"}
    counts = landing.rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("loaded"), *[F.count_if(F.col("kind") == k).alias(c) for k, c in kinds.items()])
    passing = landing.passing.join(counts, "file_id", "left")
    failing = data_row_counts(landing, landing.header_check.where("not ok").select("file_id", "source_file"))
    zero = F.lit(0).cast("bigint")
    return passing.select(
        "source_file", F.lit(True).alias("header_ok"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("loaded", *kinds.values())],
    ).unionByName(failing.select(
        "source_file", F.lit(False).alias("header_ok"), F.col("rows").alias("loaded"), *[zero.alias(c) for c in kinds.values()],
    ))

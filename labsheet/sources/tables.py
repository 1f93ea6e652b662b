"""Readers for the tables an import works on.

``sheet_cells`` holds one decoded workbook cell per row, ``workbook_files``
the landing listing, ``registry_objects`` the registry snapshot, and
``column_spec`` / ``lab_collections`` the settings. Each table is one Parquet
dataset under a folder given by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("sheet_cells", "workbook_files", "registry_objects", "column_spec", "lab_collections")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table that runs add to; it is empty while no run has written it yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class LabTables:
    sheet_cells: DataFrame
    workbook_files: DataFrame
    registry_objects: DataFrame
    column_spec: DataFrame
    lab_collections: DataFrame

    def with_registry(self, registry: DataFrame) -> "LabTables":
        return LabTables(self.sheet_cells, self.workbook_files, registry, self.column_spec, self.lab_collections)

    def with_workbooks(self, workbook_files: DataFrame) -> "LabTables":
        return LabTables(self.sheet_cells, workbook_files, self.registry_objects, self.column_spec,
                         self.lab_collections)


def load_tables(spark: SparkSession, folder: str) -> LabTables:
    return LabTables(*(read_table(spark, folder, n) for n in TABLE_NAMES))

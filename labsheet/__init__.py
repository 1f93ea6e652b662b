"""labsheet: import laboratory print-job workbooks into an object registry with Spark.

The library turns decoded workbook cells into clean print-job records,
classifies every job against a registry snapshot with the rules of a
sequential importer (existing codes are skipped, parents must exist, the
first valid row of a code creates it), shapes the new objects with their
descriptions, properties and lineage links, and writes them insert-only.

Everything is expressed as DataFrame operators so that Catalyst and AQE plan
the joins, aggregations and shuffles; nothing is collected to the driver
except the two bounded settings tables.
"""

from labsheet.spec import JOB_FIELDS, ImportSpec
from labsheet.sources.tables import LabTables, load_tables

__all__ = ["JOB_FIELDS", "ImportSpec", "LabTables", "load_tables"]

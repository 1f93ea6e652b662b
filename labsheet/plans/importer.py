"""Import runs: batch import into a registry, dry run, preview and rerun.

A batch import classifies every job against the registry, freezes the outcomes
in a stored table, and writes one object per created job, their parent
links, per-row outcomes, diagnostics and a run summary. Failed rows never fail
the run.

The registry is a snapshot, which is never rewritten, and the objects that runs
have added to it. Each run writes to folders of its own, and its tables count
only once all of them are complete. A run that stops half-way therefore changes
nothing, and is simply started again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsheet.functions.objects import object_path
from labsheet.operators import objects as obj
from labsheet.operators.outcomes import Classification, status_of
from labsheet.operators.records import Landing
from labsheet.operators.reports import quarantine_workbooks, row_diagnostics, run_summary
from labsheet.session import stored
from labsheet.sources.tables import read_if_written

REGISTRY_SCHEMA = (
    "perm_id string, code string, collection string, path string, object_type string, name string, "
    "description string, print_date string, parents array<string>, registered_at timestamp"
)
REGISTRY_COLUMNS = [f.split(" ")[0] for f in REGISTRY_SCHEMA.split(", ")]


class RegistryRuns:
    """A registry snapshot and the tables that import runs have written below ``folder``."""

    def __init__(self, snapshot: DataFrame, folder: str):
        self.snapshot = snapshot.select(*REGISTRY_COLUMNS)
        self.folder = folder.rstrip("/")
        self.spark = snapshot.sparkSession

    def write(self, run: str, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write one table of a run and return it as read back."""
        path = f"{self.folder}/{name}/run={run}"
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, run: str) -> None:
        """Make the tables of a run count, in one step."""
        row = self.spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
        row.write.mode("append").parquet(f"{self.folder}/finished")

    def table(self, name: str, schema: str) -> DataFrame:
        """The rows that all finished runs have written to one table."""
        finished = read_if_written(self.spark, f"{self.folder}/finished", "run string")
        rows = read_if_written(self.spark, f"{self.folder}/{name}", f"{schema}, run string")
        return rows.join(finished, "run", "left_semi").drop("run")

    def written_objects(self, run: str) -> DataFrame:
        """The objects of one run as read back, whether it is finished or not."""
        rows = read_if_written(self.spark, f"{self.folder}/objects", f"{REGISTRY_SCHEMA}, run string")
        return rows.where(F.col("run") == run).select(*REGISTRY_COLUMNS)

    def added(self) -> DataFrame:
        """The objects that finished runs have added."""
        return self.table("objects", REGISTRY_SCHEMA).select(*REGISTRY_COLUMNS)

    def registry(self) -> DataFrame:
        """All objects: the snapshot and what finished runs have added."""
        return self.snapshot.unionByName(self.added())


@dataclass
class ImportResult:
    outcomes: DataFrame      # source_file, sheet_row, code, status, reason
    objects: DataFrame       # registry rows added by this run

    def result(self) -> DataFrame:
        return self.outcomes.select("source_file", "sheet_row", "code", "status", "reason")


def created_objects(landing: Landing, classified: DataFrame) -> DataFrame:
    """Objects for the created rows of a classified (or frozen) outcome table."""
    return obj.build_objects(landing.described(classified.where(F.col("status") == "created")))


def read_back(outcomes: DataFrame, written: DataFrame) -> DataFrame:
    """Add ``read_perm_id``, each created job's permId as found by path among the ``written`` objects.

    A created row whose path is not found becomes ``failed`` / ``write_error``. Other rows take no part in the join.
    """
    found = written.select(F.col("path").alias("_path"), F.col("perm_id").alias("read_perm_id"))
    created = F.col("status") == "created"
    looked_up = outcomes.where(created).join(found, object_path("collection", "code") == F.col("_path"), "left").drop("_path")
    reason = F.when(F.col("read_perm_id").isNull(), F.lit("write_error")).otherwise(F.col("reason"))
    looked_up = looked_up.withColumn("reason", reason).withColumn("status", status_of("reason"))
    return looked_up.unionByName(outcomes.where(~created).withColumn("read_perm_id", F.lit(None).cast("string")))


def run_import(landing: Landing, runs: RegistryRuns) -> ImportResult:
    """Import all landed workbooks into the registry.

    The run writes ``objects``, ``edges``, ``outcomes``, ``diagnostics``, ``summary`` and ``quarantine`` (workbooks
    rejected by the header check).
    """
    run = uuid.uuid4().hex
    frozen = stored(Classification(landing, runs.registry()).outcomes, "outcomes")
    runs.write(run, "objects", obj.registry_rows(created_objects(landing, frozen)), "collection")
    written = runs.written_objects(run)
    runs.write(run, "edges", obj.link_parents(written))
    final = runs.write(run, "outcomes", read_back(frozen, written).select(
        "file_id", "source_file", "sheet_row", "landed_at", "collection", "code", "name", "resin_id",
        "substrate_id", "responsible_person", "status", "reason", "read_perm_id",
    ))
    runs.write(run, "diagnostics", row_diagnostics(landing, final))
    runs.write(run, "summary", run_summary(final))
    runs.write(run, "quarantine", quarantine_workbooks(landing))
    runs.finish(run)
    return ImportResult(outcomes=final, objects=written)


def dry_run(landing: Landing) -> DataFrame:
    """Every parsed job reported as would-be created; the registry is neither read nor written."""
    return landing.jobs.select(
        "source_file", "sheet_row", "code", "name", "resin_id", "substrate_id",
        F.lit("created").alias("status"), F.lit("dry_run").alias("reason"),
    )


def preview(landing: Landing, registry: DataFrame | None = None) -> DataFrame:
    """Full duplicate and parent checks without writing anything."""
    return Classification(landing, registry).result()

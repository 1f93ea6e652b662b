"""Ready-made jobs over a folder of landed tables.

Each function takes a Spark session and the folder holding ``sheet_cells``,
``workbook_files``, ``registry_objects``, ``column_spec`` and
``lab_collections`` (one Parquet dataset each) and returns a DataFrame.
Jobs that write (imports, sinks, streams) write under a fresh folder inside
the session's shared checkpoint folder and leave the input tables untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.functions import cells as cellfn
from labsheet.operators import ancestry, drift, history, lineage, loops, recovery, reports, revisions, settings
from labsheet.operators.lookups import registry_flags, scan_registry as registry_key_pairs
from labsheet.operators.objects import (
    build_objects as shape_objects, description_column, labelled_lines, link_parents as edges_of, registry_rows,
)
from labsheet.operators.outcomes import Classification
from labsheet.operators.records import POSITION, Landing, load_counts as workbook_load_counts
from labsheet.functions import objects as objfn
from labsheet.plans import importer, publish
from labsheet.session import new_run_dir, ship_package, stored
from labsheet.sources.tables import load_tables, read_table
from labsheet.spec import JOB_FIELDS


def _landing(spark: SparkSession, folder: str, keep_rows: bool = False) -> Landing:
    return Landing(load_tables(spark, folder), keep_rows=keep_rows)


def _classified(spark: SparkSession, folder: str) -> Classification:
    return Classification(_landing(spark, folder))


# --- workbook scan and records -------------------------------------------------

def scan_workbooks(spark, folder) -> DataFrame:
    """Data rows of landed workbooks as header-to-raw-text maps."""
    from labsheet.sources.workbooks import scan_rows
    L = _landing(spark, folder)
    return scan_rows(L.cells, L.headers, L.files)


def render_cell(spark, folder) -> DataFrame:
    """Every distinct first-sheet cell of landed workbooks with the text the importer sees."""
    L = _landing(spark, folder)
    return L.landed_cells.select("source_file", "sheet_row", "col_idx", "text")


def _data_cells(spark, folder) -> DataFrame:
    L = _landing(spark, folder)
    return L.landed_cells.where(F.col("sheet_row") >= 3)


def null_reader_tokens(spark, folder) -> DataFrame:
    """Data cells with reader missing-value tokens nulled (exact match, before trimming)."""
    return _data_cells(spark, folder).select(
        "source_file", "sheet_row", "col_idx", cellfn.null_reader_tokens("text").alias("value")
    )


def clean_cell(spark, folder) -> DataFrame:
    """Data cells after full cleaning."""
    return _data_cells(spark, folder).select("source_file", "sheet_row", "col_idx", cellfn.clean_cell("text").alias("value"))


def is_empty(spark, folder) -> DataFrame:
    """Data cells flagged as empty (null, blank, NaN-like or a sentinel)."""
    return _data_cells(spark, folder).select("source_file", "sheet_row", "col_idx", cellfn.is_empty("text").alias("empty"))


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a report once and return it as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_required_columns(spark, folder) -> DataFrame:
    """Per landed workbook: its headers, the missing required headers and whether it passes.

    The workbooks that fail are also written to the run folder's ``quarantine`` list.
    """
    landing = _landing(spark, folder)
    _written(reports.quarantine_workbooks(landing), f"{new_run_dir(spark, 'headers')}/quarantine")
    return landing.header_check.select("source_file", "headers", "missing", "ok")


def quarantine_workbooks(spark, folder) -> DataFrame:
    """Workbooks that lack a required header, as written to the run folder's ``quarantine`` list."""
    return _written(reports.quarantine_workbooks(_landing(spark, folder)),
                    f"{new_run_dir(spark, 'quarantine')}/quarantine")


def map_columns(spark, folder) -> DataFrame:
    """Data rows of passing workbooks with the 25 raw field texts."""
    return _landing(spark, folder).mapped_rows.select(*POSITION, *JOB_FIELDS)


def fill_missing_columns(spark, folder) -> DataFrame:
    return reports.fill_missing_columns(_landing(spark, folder))


def drop_blank_rows(spark, folder) -> DataFrame:
    return reports.blank_counts(_landing(spark, folder))


def reject_incomplete_rows(spark, folder) -> DataFrame:
    return reports.rejected_rows(_landing(spark, folder))


def parse_jobs(spark, folder) -> DataFrame:
    """Clean job records. Incomplete rows are written beside them, as ``kind=missing_name`` and ``kind=missing_code``."""
    rows = _landing(spark, folder).rows.where(F.col("kind") != "blank").select(*POSITION, *JOB_FIELDS, "kind")
    path = f"{new_run_dir(spark, 'parse')}/rows"
    rows.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where(F.col("kind") == "job").drop("kind")


def load_counts(spark, folder) -> DataFrame:
    return workbook_load_counts(_landing(spark, folder))


def unknown_headers(spark, folder) -> DataFrame:
    ship_package(spark)
    return reports.unknown_headers(_landing(spark, folder))


def empty_value_profile(spark, folder) -> DataFrame:
    return reports.empty_value_profile(_landing(spark, folder))


def cell_kind_profile(spark, folder) -> DataFrame:
    return reports.cell_kind_profile(_landing(spark, folder))


def recover_quarantined_jobs(spark, folder) -> DataFrame:
    """Jobs of workbooks rejected over the spelling of a header; the run folder lists which header was read as which."""
    ship_package(spark)
    landing = _landing(spark, folder)
    recovered = recovery.recovered_workbooks(landing)
    _written(recovery.header_readings(landing, recovered), f"{new_run_dir(spark, 'recover')}/header_readings")
    return recovery.recovered_jobs(landing, recovered).select(*POSITION, *JOB_FIELDS)


# --- job-level functions -----------------------------------------------------

def is_valid_code(spark, folder) -> DataFrame:
    return _landing(spark, folder).jobs.select(*POSITION, "code", cellfn.is_valid_code("code").alias("valid"))


def is_valid_perm_id(spark, folder) -> DataFrame:
    return _landing(spark, folder).jobs.select(
        *POSITION, cellfn.is_valid_perm_id("resin_id").alias("resin_valid"),
        cellfn.is_valid_perm_id("substrate_id").alias("substrate_valid"),
    )


def labelled_line(spark, folder) -> DataFrame:
    L = _landing(spark, folder)
    return labelled_lines(L.jobs, L.spec)


def build_description(spark, folder) -> DataFrame:
    L = _landing(spark, folder)
    return L.jobs.select(*POSITION, description_column(L.spec).alias("description"))


def description_coverage(spark, folder) -> DataFrame:
    L = _landing(spark, folder)
    return reports.description_coverage(L.jobs.select("source_file", description_column(L.spec).alias("description")))


def parent_ids(spark, folder) -> DataFrame:
    return _landing(spark, folder).jobs.select(*POSITION, objfn.parent_ids().alias("parents"))


def object_path(spark, folder) -> DataFrame:
    return _landing(spark, folder).jobs.select(*POSITION, "collection", objfn.object_path("collection", "code").alias("path"))


def property_map(spark, folder) -> DataFrame:
    L = _landing(spark, folder)
    return L.jobs.select(
        *POSITION,
        objfn.property_map("name", description_column(L.spec), "print_date", "property_keys").alias("properties"),
    )


def codes_across_workbooks(spark, folder) -> DataFrame:
    return lineage.codes_across_workbooks(_landing(spark, folder))


def job_history(spark, folder) -> DataFrame:
    """Every version of each job's content across all workbooks, when it applied and what changed."""
    return history.job_history(_landing(spark, folder, keep_rows=True))


def unusual_settings(spark, folder) -> DataFrame:
    """Numeric settings far outside the usual range of their field."""
    return settings.unusual_settings(_landing(spark, folder))


# --- registry lookups --------------------------------------------------------

def scan_registry(spark, folder) -> DataFrame:
    return registry_key_pairs(load_tables(spark, folder).registry_objects)


def _flags(spark, folder) -> DataFrame:
    L = _landing(spark, folder)
    narrow = L.jobs.select("source_file", "sheet_row", "collection", "code", "resin_id", "substrate_id")
    return registry_flags(narrow, L.tables.registry_objects)


def lookup_direct(spark, folder) -> DataFrame:
    return _flags(spark, folder).select(
        *POSITION, F.col("code_direct").alias("code_hit"), F.col("resin_direct").alias("resin_hit"),
        F.col("substrate_direct").alias("substrate_hit"),
    )


def lookup_by_code(spark, folder) -> DataFrame:
    return _flags(spark, folder).select(
        *POSITION, F.col("code_by_code").alias("code_hit"), F.col("resin_by_code").alias("resin_hit"),
        F.col("substrate_by_code").alias("substrate_hit"),
    )


def object_exists(spark, folder) -> DataFrame:
    return _flags(spark, folder).select(*POSITION, "code_exists", "resin_exists", "substrate_exists")


def skip_existing(spark, folder) -> DataFrame:
    return _flags(spark, folder).where(~F.col("code_exists")).select(*POSITION, "code")


def validate_parents(spark, folder) -> DataFrame:
    return _flags(spark, folder).select(*POSITION, F.col("registry_issue").alias("issue"))


# --- outcomes ----------------------------------------------------------------

def classify_outcome(spark, folder) -> DataFrame:
    return _classified(spark, folder).result()


def preview_outcomes(spark, folder) -> DataFrame:
    return importer.preview(_landing(spark, folder))


def outcome_counts_by_reason(spark, folder) -> DataFrame:
    return reports.outcome_counts_by_reason(_classified(spark, folder).outcomes)


def run_summary(spark, folder) -> DataFrame:
    return reports.run_summary(_classified(spark, folder).outcomes)


def row_diagnostics(spark, folder) -> DataFrame:
    c = _classified(spark, folder)
    return reports.row_diagnostics(c.landing, c.outcomes)


def outcomes_by_workbook(spark, folder) -> DataFrame:
    return reports.outcome_counts(_classified(spark, folder).outcomes, "source_file")


def outcomes_by_operator(spark, folder) -> DataFrame:
    return reports.outcome_counts(_classified(spark, folder).outcomes, "responsible_person")


def outcomes_by_collection(spark, folder) -> DataFrame:
    return reports.outcome_counts(_classified(spark, folder).outcomes, "collection")


def outcomes_by_landing_month(spark, folder) -> DataFrame:
    o = _classified(spark, folder).outcomes
    return reports.outcome_counts(o.withColumn("month", F.date_format(objfn.utc_date("landed_at"), "yyyy-MM")), "month")


def first_valid_wins(spark, folder) -> DataFrame:
    return lineage.first_valid_wins(_classified(spark, folder))


def resolve_same_run_parents(spark, folder) -> DataFrame:
    return lineage.resolve_same_run_parents(_classified(spark, folder))


def forward_parent_references(spark, folder) -> DataFrame:
    return lineage.forward_parent_references(_classified(spark, folder))


def parent_id_forms(spark, folder) -> DataFrame:
    return lineage.parent_id_forms(_classified(spark, folder))


def codes_equal_to_perm_ids(spark, folder) -> DataFrame:
    return lineage.codes_equal_to_perm_ids(_classified(spark, folder))


def unknown_parent_ids(spark, folder) -> DataFrame:
    return lineage.unknown_parent_ids(_classified(spark, folder))


def material_usage(spark, folder) -> DataFrame:
    return lineage.material_usage(_classified(spark, folder))


def parent_type_mismatches(spark, folder) -> DataFrame:
    return lineage.parent_type_mismatches(_classified(spark, folder))


def duplicate_codes_in_run(spark, folder) -> DataFrame:
    return lineage.duplicate_codes_in_run(_classified(spark, folder))


def ignored_revision_edits(spark, folder) -> DataFrame:
    landing = _landing(spark, folder, keep_rows=True)
    return lineage.ignored_revision_edits(Classification(landing), landing)


def case_only_code_matches(spark, folder) -> DataFrame:
    return lineage.case_only_code_matches(_classified(spark, folder))


# --- objects -----------------------------------------------------------------

def _created(spark, folder) -> DataFrame:
    c = Classification(_landing(spark, folder, keep_rows=True))
    return c.landing.described(c.outcomes.where(F.col("status") == "created"))


def build_objects(spark, folder) -> DataFrame:
    return shape_objects(_created(spark, folder))


def link_parents(spark, folder) -> DataFrame:
    return edges_of(shape_objects(_created(spark, folder)))


def resolved_parent_edges(spark, folder) -> DataFrame:
    return lineage.resolved_parent_edges(_classified(spark, folder))


# --- runs that write ---------------------------------------------------------

def _imported(spark, folder, label) -> tuple[importer.ImportResult, importer.RegistryRuns]:
    """Import all jobs on top of the folder's registry snapshot, with the run's tables under a fresh folder."""
    landing = _landing(spark, folder, keep_rows=True)
    runs = importer.RegistryRuns(landing.tables.registry_objects, new_run_dir(spark, label))
    return importer.run_import(landing, runs), runs


def import_jobs(spark, folder) -> DataFrame:
    """Full import on top of the registry snapshot; returns per-job outcomes."""
    return _imported(spark, folder, "import")[0].result()


def write_objects(spark, folder) -> DataFrame:
    """The registry rows an import adds (read back from the written table)."""
    return _imported(spark, folder, "write")[0].objects


def read_back_ids(spark, folder) -> DataFrame:
    """The permId of each created job's object, looked up by path after the write."""
    outcomes = _imported(spark, folder, "readback")[0].outcomes
    return outcomes.where(F.col("reason").isin("ok", "write_error")).select(
        "source_file", "sheet_row", objfn.object_path("collection", "code").alias("path"),
        F.col("read_perm_id").alias("perm_id"), "status", "reason",
    )


def _registry_after_import(spark, folder) -> DataFrame:
    runs = _imported(spark, folder, "registry")[1]
    return runs.snapshot.dropDuplicates().unionByName(runs.added())  # a run never adds an object twice


def refresh_registry(spark, folder) -> DataFrame:
    """The registry after an import, written as a new snapshot beside the old one, for later runs to start from."""
    snapshot = _written(_registry_after_import(spark, folder), f"{new_run_dir(spark, 'snapshot')}/registry_objects")
    return snapshot.drop("registered_at")


def reimport_jobs(spark, folder) -> DataFrame:
    """Import twice over the same workbooks; the second run's outcomes."""
    landing = _landing(spark, folder, keep_rows=True)
    runs = importer.RegistryRuns(landing.tables.registry_objects, new_run_dir(spark, "reimport"))
    importer.run_import(landing, runs)
    return importer.run_import(landing, runs).result()


def print_settings(spark, folder) -> DataFrame:
    """Settings of every print job in the registry after an import, read back from its description."""
    return settings.print_settings(_registry_after_import(spark, folder), _landing(spark, folder).spec)


def resin_settings(spark, folder) -> DataFrame:
    """How each resin has been printed: range and median of every numeric setting."""
    return settings.resin_settings(stored(_registry_after_import(spark, folder), "registry"), _landing(spark, folder).spec)


def trace_lineage(spark, folder) -> DataFrame:
    """All materials and jobs that each registry object descends from after an import."""
    return ancestry.ancestors(_imported(spark, folder, "registry")[1].registry())


def outdated_objects(spark, folder) -> DataFrame:
    """Registry objects that the workbooks have since changed, which reruns skip as existing."""
    return drift.outdated_objects(Classification(_landing(spark, folder, keep_rows=True)))


def apply_revisions(spark, folder) -> DataFrame:
    """New objects that revised workbooks change; the run folder gets the registry with these objects up to date."""
    run = new_run_dir(spark, "revisions")
    c = Classification(_landing(spark, folder, keep_rows=True))
    revised = _written(revisions.revised_objects(c), f"{run}/revised")
    _written(revisions.revised_registry(c, revised), f"{run}/registry_objects")
    return revised


def dry_run_import(spark, folder) -> DataFrame:
    """Every job as would-be created; the run folder gets these rows and their ``summary``, the registry nothing."""
    run = new_run_dir(spark, "dry-run")
    rows = _written(importer.dry_run(_landing(spark, folder)), f"{run}/outcomes")
    _written(reports.run_summary(rows), f"{run}/summary")
    return rows


# --- objects that wait to be published ----------------------------------------

def parent_cycle_check(spark, folder) -> DataFrame:
    """Waiting objects whose parents lead back to themselves, and the smallest path of their loop."""
    objects = read_table(spark, folder, "prepared_objects")
    found = loops.loops(loops.links_in_run(objects))
    return objects.select("run_id", "path").join(found, "path").select("run_id", "path", "loop_path")


def publish_waves(spark, folder) -> DataFrame:
    """In which wave each waiting object can be sent, parents first, or which loop blocks it."""
    return loops.publish_waves(read_table(spark, folder, "prepared_objects"))


def _stored(spark, folder) -> DataFrame:
    landing = _landing(spark, folder)
    return Classification(landing, replies=read_table(spark, folder, "save_replies")).stored()


def outcomes_by_replies(spark, folder) -> DataFrame:
    """Final outcome of every job as the registry service's known replies decide it; nothing is sent."""
    return _stored(spark, folder).drop("collection")


def import_jobs_publish_summary(spark, folder) -> DataFrame:
    """Outcomes and write errors per collection of an import whose saves the registry service answered."""
    return publish.summary_by_collection(_stored(spark, folder))

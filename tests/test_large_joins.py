"""Which tables the wide job rows are joined with: only small ones, and whole rows are read for those in question."""

from pyspark.sql import functions as F

from labsheet import catalog
from labsheet.operators.lookups import registry_flags
from landed import data_dir


def test_edits_are_compared_on_the_rows_in_question(spark):
    edits = catalog.ignored_revision_edits(spark, data_dir("sf0.001"))
    assert edits.count() and all("/compared/" in f for f in edits.inputFiles())


def test_history_joins_jobs_only_with_repeated_codes(spark):
    history = catalog.job_history(spark, data_dir("sf0.001"))
    assert any("/repeated/" in f for f in history.inputFiles())
    assert "LeftSemi" not in history._jdf.queryExecution().optimizedPlan().toString()


def test_parents_are_looked_up_apart_from_codes(spark):
    # Made-up jobs whose codes all exist, printed with one resin; the last job names a code as its substrate.
    registry = spark.range(50).select(
        F.format_string("id-%d", "id").alias("perm_id"), F.format_string("/C/J%d", "id").alias("path"),
        F.format_string("J%d", "id").alias("code"), F.lit("/C").alias("collection"))
    jobs = spark.range(1, 50).select(
        F.lit("/C").alias("collection"), F.format_string("J%d", "id").alias("code"), F.lit("id-0").alias("resin_id"),
        F.when(F.col("id") == 49, "J7").alias("substrate_id"))
    flags = registry_flags(jobs, registry)

    def keys(use):
        return {r["id"] for r in spark.read.parquet(*[f for f in flags.inputFiles() if f"/use={use}/" in f]).collect()}

    assert (keys("resin"), keys("substrate"), len(keys("code"))) == ({"id-0"}, {"J7"}, 49)
    found = flags.groupBy("code_by_code", "resin_perm_id", "substrate_by_code").count().collect()
    assert sorted(map(tuple, found)) == [(True, True, False, 48), (True, True, True, 1)]

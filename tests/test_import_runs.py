"""Batch imports that stop half-way and are started again."""

import pytest
from pyspark.sql import functions as F

from labsheet.operators import lookups
from labsheet.operators.records import Landing
from labsheet.plans import importer
from labsheet.session import stored
from labsheet.sources.tables import load_tables


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["link_parents", "row_diagnostics"])
def test_a_stopped_import_leaves_nothing_behind(spark, small_dir, tmp_path, monkeypatch, step):
    def stop(*args):
        raise Stopped

    landing = Landing(load_tables(spark, small_dir))
    runs = importer.RegistryRuns(landing.tables.registry_objects, str(tmp_path))
    before = runs.registry().count()
    with monkeypatch.context() as patch:
        patch.setattr(importer.obj if step == "link_parents" else importer, step, stop)
        with pytest.raises(Stopped):
            importer.run_import(landing, runs)
    assert (tmp_path / "objects").exists()
    assert runs.registry().count() == before

    result = importer.run_import(landing, runs)
    created = result.result().where("status = 'created'").count()
    assert created > 0
    assert runs.registry().count() == before + created
    edges = runs.table("edges", "child_path string, ordinal int, parent_id string")
    assert edges.groupBy("child_path", "ordinal").count().where(F.col("count") > 1).count() == 0
    assert {r[0] for r in edges.select("child_path").collect()} == {r[0] for r in result.objects.select("path").collect()}


def test_an_import_stores_each_of_its_tables_once(spark, small_dir, tmp_path, monkeypatch):
    """Tables that a run writes anyway, and job rows that are kept, are read back instead of being stored again."""
    labels = []

    def noted(df, label, *args):
        labels.append(label)
        return stored(df, label, *args)

    for module in (importer, lookups):
        monkeypatch.setattr(module, "stored", noted)
    landing = Landing(load_tables(spark, small_dir), keep_rows=True)
    importer.run_import(landing, importer.RegistryRuns(landing.tables.registry_objects, str(tmp_path)))
    assert sorted(labels) == ["named-keys", "outcomes"]

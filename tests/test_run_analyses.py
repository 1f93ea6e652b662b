"""Analyses of an import run compared with the row-by-row model.

The registry gets three made-up objects, so that some jobs name an object by
its permId, one by its path, and one differs from an existing code only in case.
"""

import hashlib
import os
import unicodedata
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labsheet import catalog
from labsheet.operators import reports
from labsheet.operators.outcomes import Classification
from labsheet.operators.records import Landing
from labsheet.plans import importer
from labsheet.sources.tables import load_tables
from sequential_model import Model, is_empty
from landed import data_dir

ROLES = ("resin", "substrate")
TYPES = {"resin": "RESIN", "substrate": "SUBSTRATE"}


def made_up_objects(m: Model) -> list[dict]:
    """Objects that clash with the codes of three jobs which would otherwise be created."""
    keys = sorted(k for k, v in m.classify().items() if v[0] == "created" and m.parsed[k]["code"].swapcase() != m.parsed[k]["code"])
    by_perm_id, by_path, by_case = (m.parsed[k]["code"] for k in keys[:3])
    target = m.collection(keys[2][0])
    base = dict(object_type="RESIN", name="made up", collection="/MADE/UP/OBJECTS")
    return [
        dict(base, perm_id=by_perm_id, code="MADE-UP-1", path="/MADE/UP/OBJECTS/MADE-UP-1"),
        dict(base, perm_id="made-up-2", code="MADE-UP-2", path=by_path),
        dict(base, perm_id="made-up-3", code=by_case.swapcase(), collection=target, path=f"{target}/{by_case.swapcase()}"),
    ]


class Case:
    def __init__(self, spark, source: str, folder: str):
        for name in ("sheet_cells", "workbook_files", "column_spec", "lab_collections"):
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
        registry = pq.read_table(f"{source}/registry_objects.parquet")
        added = pa.Table.from_pylist(made_up_objects(Model(source)), schema=registry.schema)
        pq.write_table(pa.concat_tables([registry, added]), f"{folder}/registry_objects.parquet")
        self.folder = folder
        self.model = Model(folder)
        self.out = self.model.classify()
        self.run = Classification(Landing(load_tables(spark, folder)))
        objects = self.model.registry.to_dict("records")
        self.perm_ids = {o["perm_id"]: o for o in objects}
        self.paths = {o["path"]: o for o in objects}
        self.codes = {(o["collection"], o["code"]): o for o in objects}

    def pos(self, key):
        return self.model.source(key[0]), key[1]

    def found(self, key, parent):
        """The registry object that a parent id names in a job's target."""
        return self.perm_ids.get(parent) or self.paths.get(parent) or self.codes.get((self.model.collection(key[0]), parent))

    def uses(self):
        """``(key, role, parent id)`` of all created jobs."""
        for key, (status, _) in self.out.items():
            if status == "created":
                for role in ROLES:
                    yield key, role, self.model.parsed[key][f"{role}_id"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, tmp_path_factory):
    return Case(spark, data_dir(request.param), str(tmp_path_factory.mktemp("tables")))


def by_key(df, *keys):
    """Rows as a dictionary from the key columns to the other values; a repeated key fails."""
    rows = df.collect()
    out = {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in rows}
    assert len(out) == len(rows)
    return out


def test_unknown_headers(case):
    m = case.model
    known = [s["header"] for s in m.spec_rows]

    def plain(text):
        return unicodedata.normalize("NFKC", text).strip().lower()

    files = Counter(h for headers in m.headers.values() for h in set(headers.values()) if h not in known)
    want = {(h,): (n, next((k for k in known if plain(k) == plain(h)), None)) for h, n in files.items()}
    assert by_key(reports.unknown_headers(case.run.landing), "header") == want


@pytest.mark.parametrize("column", ["source_file", "responsible_person", "collection", "month"])
def test_outcome_counts(spark, case, column):
    m = case.model
    value = {
        "source_file": lambda k: m.source(k[0]),
        "responsible_person": lambda k: m.parsed[k]["responsible_person"],
        "collection": lambda k: m.collection(k[0]),
        "month": lambda k: m.workbooks[k[0]]["landed_at"].strftime("%Y-%m"),
    }[column]
    counts = Counter((value(k), status) for k, (status, _) in case.out.items())
    want = {}
    for group in {g for g, _ in counts}:
        n = [counts[group, s] for s in ("created", "skipped", "failed")]
        want[(group,)] = (sum(n), *n)
    if column == "month":
        got = catalog.outcomes_by_landing_month(spark, case.folder)
    else:
        got = reports.outcome_counts(case.run.outcomes, column)
    assert by_key(got, column) == want


def test_preview_equals_outcomes(case):
    got = by_key(importer.preview(case.run.landing), "source_file", "sheet_row")
    assert got == {case.pos(k): (case.model.parsed[k]["code"], *v) for k, v in case.out.items()}


def test_read_back_and_refreshed_registry(spark, case):
    m = case.model
    paths = {case.pos(k): f"{m.collection(k[0])}/{m.parsed[k]['code']}" for k, v in case.out.items() if v[0] == "created"}
    ids = {path: hashlib.sha256(path.encode()).hexdigest() for path in paths.values()}
    got = by_key(catalog.read_back_ids(spark, case.folder), "source_file", "sheet_row")
    assert got == {k: (path, ids[path], "created", "ok") for k, path in paths.items()}
    after = catalog.refresh_registry(spark, case.folder)
    old = {(o["path"],): o["perm_id"] for o in m.registry.to_dict("records")}
    assert {k: v[0] for k, v in by_key(after, "path").items()} == old | {(p,): i for p, i in ids.items()}

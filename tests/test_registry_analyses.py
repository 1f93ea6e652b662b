"""Analyses of the registry after an import, compared with plain-Python versions on whole tables."""

import re
import statistics
import unicodedata

import pytest

from labsheet import catalog
from sequential_model import Model, clean
from landed import data_dir

OBJECTS = "perm_id string, path string, code string, collection string, object_type string, parents array<string>"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def trace(objects):
    """Ancestors by a breadth-first walk from each object."""
    direct, coded = {}, {}
    for o in objects:
        for key in {o["perm_id"], o["path"]}:
            direct.setdefault(key, set()).add(o["perm_id"])
        coded.setdefault((o["collection"], o["code"]), set()).add(o["perm_id"])
    up = {o["perm_id"]: {p for x in o["parents"] or [] if x is not None
                         for p in direct.get(x) or coded.get((o["collection"], x), ())} for o in objects}
    out = {}
    for start in up:
        level, steps = up[start], 1
        while level:
            for a in level:
                out[(start, a)] = steps
            level = {p for a in level for p in up[a] if (start, p) not in out}
            steps += 1
    return up, out


def test_lineage_and_settings(spark, folder, monkeypatch):
    registry = catalog.refresh_registry(spark, folder)
    monkeypatch.setattr(catalog, "refresh_registry", lambda *_: registry)
    objects = [r.asDict(recursive=True) for r in registry.collect()]
    up, want = trace(objects)
    assert {(r.perm_id, r.ancestor_id): r.steps for r in catalog.trace_lineage(spark, folder).collect()} == want

    labels = {s["field"]: s["header"] + ": " for s in Model(folder).spec_rows if s["section"] == s["section"]}
    settings = {}
    for o in objects:
        if o["object_type"] == "EXPERIMENTAL_STEP":
            found = settings[o["perm_id"]] = dict.fromkeys(labels)
            for line in (o["description"] or "").split("\n"):
                fits = [f for f in labels if line.startswith(labels[f])]
                if fits:
                    field = max(fits, key=lambda f: len(labels[f]))
                    if found[field] is None:
                        found[field] = line[len(labels[field]):]
    got = [r.asDict() for r in catalog.print_settings(spark, folder).collect()]
    assert {r.pop("perm_id"): r for r in got} == settings

    types = {o["perm_id"]: o["object_type"] for o in objects}
    values = {}
    for perm_id, fields in settings.items():
        for field, text in fields.items():
            if text is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip()):
                for parent in up[perm_id]:
                    if types[parent] == "RESIN":
                        values.setdefault((parent, field), []).append(float(text))
    want = {k: (len(v), min(v), pytest.approx(statistics.median(v)), max(v)) for k, v in values.items()}
    got = {(r.resin_id, r.field): (r.jobs, r.lowest, r.median, r.highest)
           for r in catalog.resin_settings(spark, folder).collect()}
    assert got == want and got


def test_recovered_jobs(spark, folder):
    m = Model(folder)
    exact = {s["header"] for s in m.spec_rows}

    def plain(text):
        return unicodedata.normalize("NFKC", text).strip().lower()

    want = {}
    for f in m.workbooks:
        if m.ok(f):
            continue
        heads = m.headers.get(f, {})
        column = {}
        for s in m.spec_rows:
            same = [c for c in sorted(heads) if heads[c] == s["header"]]
            near = [c for c in sorted(heads) if heads[c] not in exact and plain(heads[c]) == plain(s["header"])]
            column[s["field"]] = (same + near + [None])[0]
        if any(s["required"] and column[s["field"]] is None for s in m.spec_rows):
            continue
        for (file_id, row), cells in m.data_rows.items():
            job = {k: clean(cells.get(c)) for k, c in column.items()}
            if file_id == f and job["name"] is not None and job["code"] is not None:
                want[(m.source(f), row)] = job
    got = [r.asDict() for r in catalog.recover_quarantined_jobs(spark, folder).collect()]
    assert {(r.pop("source_file"), r.pop("sheet_row")): r for r in got} == want


def test_outdated_objects(spark, folder):
    m = Model(folder)
    out = m.classify()
    last = {(m.collection(k[0]), m.parsed[k]["code"]): k for k in m.order if out[k][1] == "exists"}
    described = {(r.source_file, r.sheet_row): r.properties for r in catalog.property_map(spark, folder).collect()}
    registry = m.registry.astype(object).where(m.registry.notna(), None).to_dict("records")
    direct = {o[k]: o["perm_id"] for o in registry for k in ("perm_id", "path")}
    coded = {(o["collection"], o["code"]): o["perm_id"] for o in registry}

    def same(text):
        return (text or "").strip().removesuffix(" 00:00:00").strip()

    want = {}
    for o in registry:
        key = last.get((o["collection"], o["code"]))
        if key is None:
            continue
        job, place = m.parsed[key], (m.source(key[0]), key[1])
        props = {k.lower().strip("$"): v for k, v in described[place].items()}
        new = {"name": props.get("name"), "print_date": next((v for k, v in props.items() if "date" in k), None),
               "description": next((v for k, v in props.items() if k not in ("name",) and "date" not in k), None)}
        ids = [x for x in (job["resin_id"], job["substrate_id"]) if x]
        parents = [direct.get(x) or coded.get((o["collection"], x)) or x for x in ids]
        changed = [c for c in new if same(new[c]) != same(o[c])]
        changed += ["parents"] if parents != list(o["parents"]) else []
        if changed:
            want[o["perm_id"]] = (*place, sorted(changed))
    got = {r.perm_id: (r.by_file, r.by_row, r.changed) for r in catalog.outdated_objects(spark, folder).collect()}
    assert got == want

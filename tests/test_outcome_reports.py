"""Outcome reports, objects and reruns compared with the row-by-row model on whole tables."""

import hashlib
from collections import Counter

import pandas as pd
import pytest

from labsheet import catalog
from sequential_model import Model, clean, is_empty
from landed import data_dir

SCALES = ["sf0.001", "odd"]
LEVEL = {"missing_name": "WARNING", "missing_code": "WARNING", "exists": "INFO", "duplicate_in_run": "INFO"}


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    m = Model(folder)
    return folder, m, m.classify()


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def pos(m, key):
    return (m.source(key[0]), key[1])


def test_first_valid_wins(spark, case):
    folder, m, _ = case
    got = {(r["collection"], r["code"]): (r["source_file"], r["sheet_row"]) for r in rows(catalog.first_valid_wins(spark, folder))}
    want = {k: pos(m, v) for k, v in m.creators.items()}
    assert got == want


def test_run_summary_and_reasons(spark, case):
    folder, m, out = case
    (s,) = rows(catalog.run_summary(spark, folder))
    st = Counter(v[0] for v in out.values())
    assert s == dict(total=len(out), created=st["created"], skipped=st["skipped"], failed=st["failed"])
    got = {(r["status"], r["reason"]): r["jobs"] for r in rows(catalog.outcome_counts_by_reason(spark, folder))}
    assert got == dict(Counter(out.values()))


def test_row_diagnostics(spark, case):
    folder, m, out = case
    got = {(r["source_file"], r["sheet_row"]): (r["code"], r["level"], r["reason"]) for r in rows(catalog.row_diagnostics(spark, folder))}
    want = {}
    for key, kind in m.kinds.items():
        if m.ok(key[0]) and kind in ("missing_name", "missing_code"):
            want[pos(m, key)] = (clean(m.raw[key]["code"]), "WARNING", kind)
    for key, (status, reason) in out.items():
        if status != "created":
            want[pos(m, key)] = (m.parsed[key]["code"], LEVEL.get(reason, "ERROR"), reason)
    assert got == want


def test_duplicate_codes_in_run(spark, case):
    folder, m, _ = case
    groups = {}
    for key in m.order:
        groups.setdefault((m.collection(key[0]), m.parsed[key]["code"]), []).append(key)
    want = {}
    for k, keys in groups.items():
        if len(keys) < 2:
            continue
        win = m.creators.get(k)
        want[k] = (len(keys), len({m.source(x[0]) for x in keys}), *pos(m, keys[0]),
                   *(pos(m, win) if win else (None, None)))
    got = {(r["collection"], r["code"]): (r["jobs"], r["workbooks"], r["first_file"], r["first_row"], r["win_file"], r["win_row"])
           for r in rows(catalog.duplicate_codes_in_run(spark, folder))}
    assert got == want


def _same_run_refs(m, forward):
    rank = {k: i for i, k in enumerate(m.order)}
    by_path = {f"{c}/{code}": key for (c, code), key in m.creators.items()}
    out = {}
    for key in m.order:
        j, coll = m.parsed[key], m.collection(key[0])
        for role in ("resin", "substrate"):
            v = j[f"{role}_id"]
            if is_empty(v):
                continue
            cands = [x for x in (by_path.get(v), m.creators.get((coll, v))) if x is not None]
            cands = [x for x in cands if (rank[x] > rank[key] if forward else rank[x] < rank[key])]
            if cands:
                out[(*pos(m, key), role)] = (v, pos(m, min(cands, key=rank.get)))
    return out


def test_resolve_same_run_parents(spark, case):
    folder, m, out = case
    reg = m.registry
    direct = set(reg["perm_id"]) | set(reg["path"])
    by_code = set(zip(reg["collection"], reg["code"]))
    want = {}
    for (f, r, role), (v, by) in _same_run_refs(m, forward=False).items():
        fid = next(k for k in m.workbooks if m.source(k) == f)
        if v in direct or (m.collection(fid), v) in by_code:
            continue
        want[(f, r, role)] = (v, *by)
    got = {(x["source_file"], x["sheet_row"], x["role"]): (x["parent_id"], x["by_file"], x["by_row"])
           for x in rows(catalog.resolve_same_run_parents(spark, folder))}
    assert got == want


def test_forward_parent_references(spark, case):
    folder, m, out = case
    want = {}
    for (f, r, role), (v, by) in _same_run_refs(m, forward=True).items():
        key = next(k for k in out if pos(m, k) == (f, r))
        if out[key][1] == f"{role}_not_found":
            want[(f, r, role)] = (v, *by)
    got = {(x["source_file"], x["sheet_row"], x["role"]): (x["parent_id"], x["by_file"], x["by_row"])
           for x in rows(catalog.forward_parent_references(spark, folder))}
    assert got == want


def test_unknown_parent_ids(spark, case):
    folder, m, out = case
    jobs, files = Counter(), {}
    for key, (_, reason) in out.items():
        for role in ("resin", "substrate"):
            if reason == f"{role}_not_found":
                k = (role, m.parsed[key][f"{role}_id"])
                jobs[k] += 1
                files.setdefault(k, set()).add(m.source(key[0]))
    want = {k: (n, len(files[k])) for k, n in jobs.items()}
    got = {(r["role"], r["parent_id"]): (r["jobs"], r["workbooks"]) for r in rows(catalog.unknown_parent_ids(spark, folder))}
    assert got == want


def _created_objects(m, out):
    objs = {}
    for key, (status, _) in out.items():
        if status == "created":
            j = m.parsed[key]
            path = f"{m.collection(key[0])}/{j['code']}"
            parents = [x for x in (j["resin_id"], j["substrate_id"]) if x is not None and x != ""]
            objs[path] = (key, j, parents)
    return objs


def test_build_objects_and_links(spark, case):
    folder, m, out = case
    objs = _created_objects(m, out)
    got = {r["path"]: (r["source_file"], r["sheet_row"], r["object_type"], r["code"], r["parents"])
           for r in rows(catalog.build_objects(spark, folder))}
    want = {p: (*pos(m, k), "EXPERIMENTAL_STEP", j["code"], par) for p, (k, j, par) in objs.items()}
    assert got == want
    edges = {(r["child_path"], r["ordinal"]): r["parent_id"] for r in rows(catalog.link_parents(spark, folder))}
    assert edges == {(p, i): x for p, (_, _, par) in objs.items() for i, x in enumerate(par)}


def test_import_then_reimport(spark, case):
    folder, m, out = case
    first = {(r["source_file"], r["sheet_row"]): (r["status"], r["reason"]) for r in rows(catalog.import_jobs(spark, folder))}
    assert first == {pos(m, k): v for k, v in out.items()}
    objs = _created_objects(m, out)
    written = {r["path"]: r["perm_id"] for r in rows(catalog.write_objects(spark, folder))}
    assert written == {p: hashlib.sha256(p.encode("utf-8")).hexdigest() for p in objs}
    new = pd.DataFrame([
        dict(perm_id=hashlib.sha256(p.encode("utf-8")).hexdigest(), path=p, collection=p.rsplit("/", 1)[0],
             code=j["code"]) for p, (_, j, _) in objs.items()
    ], columns=["perm_id", "path", "collection", "code"])
    reg2 = pd.concat([m.registry[["perm_id", "path", "collection", "code"]], new], ignore_index=True)
    want2 = {pos(m, k): v for k, v in m.classify(reg2).items()}
    second = {(r["source_file"], r["sheet_row"]): (r["status"], r["reason"]) for r in rows(catalog.reimport_jobs(spark, folder))}
    assert second == want2
    assert all(second[pos(m, k)] == ("skipped", "exists") for k, _, _ in objs.values())

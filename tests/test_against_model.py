"""Compare the Spark jobs with the row-by-row model on whole tables, including the odd-rows copy."""

import pytest

from labsheet import catalog
from sequential_model import Model, is_empty
from landed import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    return folder, Model(folder)


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_render_cell(spark, case):
    folder, m = case
    got = {(r["source_file"], r["sheet_row"], r["col_idx"]): r["text"] for r in rows(catalog.render_cell(spark, folder))}
    want = {(m.source(f), r, c): t for (f, r, c), (_, t) in m.cells.items()}
    assert got == want


def test_check_required_columns(spark, case):
    folder, m = case
    got = {r["source_file"]: (r["headers"], r["missing"], r["ok"]) for r in rows(catalog.check_required_columns(spark, folder))}
    want = {m.source(f): (hs, miss, not miss) for f, (hs, miss) in m.check.items()}
    assert got == want


def test_map_columns(spark, case):
    folder, m = case
    got = {(r.pop("source_file"), r.pop("sheet_row")): r for r in rows(catalog.map_columns(spark, folder))}
    want = {(m.source(f), row): v for (f, row), v in m.raw.items() if m.ok(f)}
    assert got == want


def test_parse_jobs(spark, case):
    folder, m = case
    got = {(r.pop("source_file"), r.pop("sheet_row")): r for r in rows(catalog.parse_jobs(spark, folder))}
    want = {(m.source(f), row): v for (f, row), v in m.parsed.items()}
    assert got == want


def test_load_counts(spark, case):
    folder, m = case
    got = {r.pop("source_file"): r for r in rows(catalog.load_counts(spark, folder))}
    want = {}
    for f in m.workbooks:
        kinds = [k for (ff, _), k in m.kinds.items() if ff == f]
        ok = m.ok(f)
        want[m.source(f)] = dict(
            header_ok=ok, loaded=len(kinds),
            blank=kinds.count("blank") if ok else 0,
            missing_name=kinds.count("missing_name") if ok else 0,
            missing_code=kinds.count("missing_code") if ok else 0,
            jobs=kinds.count("job") if ok else 0,
        )
    assert got == want


def test_scan_workbooks(spark, case):
    folder, m = case
    got = {(r["source_file"], r["sheet_row"]): r["cells"] for r in rows(catalog.scan_workbooks(spark, folder))}
    want = {}
    for (f, row), cols in m.data_rows.items():
        hmap = m.headers.get(f, {})
        seen, out = set(), {}
        for col in sorted(set(hmap) | set(cols)):
            h = hmap.get(col)
            key = h if h is not None else f"Unnamed: {col - 1}"
            if key in seen:
                continue
            seen.add(key)
            if col in cols:
                out[key] = cols[col]
        want[(m.source(f), row)] = out
    assert got == want


def test_classify_outcome(spark, case):
    folder, m = case
    got = {(r["source_file"], r["sheet_row"]): (r["status"], r["reason"]) for r in rows(catalog.classify_outcome(spark, folder))}
    want = {(m.source(f), row): v for (f, row), v in m.classify().items()}
    assert got == want


def test_is_empty_cells(spark, case):
    folder, m = case
    got = {(r["source_file"], r["sheet_row"], r["col_idx"]): r["empty"] for r in rows(catalog.is_empty(spark, folder))}
    want = {(m.source(f), r, c): is_empty(t) for (f, r, c), (_, t) in m.cells.items() if r >= 3}
    assert got == want

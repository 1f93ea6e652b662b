"""Versions and unusual numbers of jobs, compared with plain-Python versions on whole tables."""

import re
import statistics

import pytest

from labsheet import catalog
from landed import data_dir
from sequential_model import Model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_job_history(spark, folder):
    m = Model(folder)
    edited = {f.file_id: f.modified_at.to_pydatetime().replace(tzinfo=None) for f in m.files.itertuples()}
    first = {}
    for file_id, row in sorted(m.parsed):
        job = m.parsed[file_id, row]
        first.setdefault((m.collection(file_id), job["code"], file_id), (edited[file_id], m.source(file_id), row, job))
    jobs = {}
    for (collection, code, _), entry in first.items():
        jobs.setdefault((collection, code), []).append(entry)
    want = set()
    for key, entries in jobs.items():
        versions, last = [], None
        for at, file, row, job in sorted(entries, key=lambda e: e[:2]):
            changed = [] if last is None else sorted(f for f in job if job[f] != last[f])
            if last is None or changed:
                versions.append((file, row, at, tuple(changed)))
            last = job
        for i, (file, row, at, changed) in enumerate(versions):
            until = versions[i + 1][2] if i + 1 < len(versions) else None
            want.add((*key, i + 1, file, row, at, until, changed))
    got = [(*tuple(r)[:-1], tuple(r.changed)) for r in catalog.job_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[2] > 1 for r in got)


def test_unusual_settings(spark, folder):
    m = Model(folder)
    values = {}
    for key, job in m.parsed.items():
        for s in m.spec_rows:
            text = job[s["field"]]
            if s["section"] == s["section"] and text and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
                values.setdefault(s["field"], []).append((key, float(text)))
    want = {}
    for field, numbers in values.items():
        usual = statistics.median(v for _, v in numbers)
        spread = statistics.median(abs(v - usual) for _, v in numbers)
        for key, v in numbers:
            if spread and abs(v - usual) > 10 * spread:
                want[m.source(key[0]), key[1], field] = (m.parsed[key]["code"], v, usual)
    got = {(r.source_file, r.sheet_row, r.field): (r.code, r.value, r.usual)
           for r in catalog.unusual_settings(spark, folder).collect()}
    assert got == want

"""Outcomes of an import whose saves an external registry service answers, against the row-by-row model."""

from collections import Counter

import pandas as pd
import pytest

from labsheet import catalog
from landed import data_dir
from sequential_model import Model


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outcomes_by_replies(spark, scale):
    folder = data_dir(scale)
    m = Model(folder)
    answers = pd.read_parquet(f"{folder}/save_replies.parquet")
    out = m.classify(replies={(r.source_file, r.sheet_row): r.reply for r in answers.itertuples()})
    stored = {key: f"{coll}/{code}" for (coll, code), key in m.creators.items()}
    got = {(r.source_file, r.sheet_row): (r.status, r.reason, r.stored_path)
           for r in catalog.outcomes_by_replies(spark, folder).collect()}
    assert got == {(m.source(k[0]), k[1]): (*v, stored.get(k)) for k, v in out.items()}
    assert any(v[1] == "write_error" for v in out.values())
    counts = Counter((m.collection(k[0]), v[1]) for k, v in out.items())
    summary = {r.collection: r for r in catalog.import_jobs_publish_summary(spark, folder).collect()}
    assert {c: r.write_errors for c, r in summary.items()} == {c: counts[c, "write_error"] for c in summary}
    assert sum(r.jobs for r in summary.values()) == len(out)

"""Stages of the corpus pipeline with the limits that they run under."""

import random

import corpus_pipeline
from labsheet.sources.tables import table_path
from rows import SCHEMA, corpus, frame, words


def test_near_duplicate_stage_joins_four_fifths_overlap(spark):
    """Made-up pairs of 196 shingles each: four changed words leave 176 of 216 in common (0.81), five leave 171 of 221."""
    rng = random.Random(3)
    rows = []
    for pair in range(60):
        text = words(rng, 200, 10 ** 6)
        copy = list(text)
        for at in range(20, 180, 40 if pair < 40 else 32):
            copy[at] = "changed"
        rows += [(2 * pair, " ".join(text), "", "", 0, "", ""), (2 * pair + 1, " ".join(copy), "", "", 0, "", "")]
    kept = {r.doc_id for r in corpus_pipeline.near_duplicates(spark, frame(spark, rows), "").collect()}
    assert kept == {r[0] for r in rows if r[0] % 2 == 0 or r[0] >= 80}


def test_run_applies_every_stage(spark, tmp_path):
    rows = corpus(4)
    rows += [(500, "write to me@some.example please, as this text " + " ".join(words(random.Random(5), 40)), "xx", "s1", 0, "", "")]
    frame(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r.doc_id for r in corpus_pipeline.near_duplicates(spark, corpus_pipeline.quality(spark, frame(spark, rows), ""), "").collect()}
    assert {r.doc_id for r in out} <= left and len({r.doc_id for r in out}) > len(left) / 2
    assert any(r.token_ids for r in out) and not any("me@some" in r.text for r in out)
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], SCHEMA).write.parquet(table_path(empty, "documents"))
    assert corpus_pipeline.run(spark, empty).collect() == []

"""Exact duplicates against a dictionary of all texts, with files that land one after the other."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from labsheet.llm.exact_copies import group_exact_copies, remember_texts, sha256
from rows import corpus, frame


def grouped(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(docs)[1], len(docs), min(docs)[1] == doc_id, hashlib.sha256(bare.encode()).hexdigest())
            for bare, docs in groups.items() for _, doc_id in docs}


def found(spark, path, run, **options):
    return {r.doc_id: tuple(r)[1:] for r in group_exact_copies(spark, path, run, **options).collect()}


def one_letter(text):
    """A digest so short that different texts share it."""
    return F.substring(sha256(text), 1, 1)


@pytest.mark.parametrize("options", [{}, {"digest": one_letter}])
def test_documents_that_land_later(spark, tmp_path, options):
    rows = corpus(5)
    rows += [(1000 + r[0], " ".join(r[1] or ""), *r[2:]) for r in rows[::3]]  # longer, and equal without white space
    random.Random(1).shuffle(rows)
    path, run = str(tmp_path / "documents"), str(tmp_path / "run")
    landed = []
    for part in (rows[:70], rows[70:90], rows[90:]):
        frame(spark, part).repartition(3).write.mode("append").parquet(path)
        landed += part
        remember_texts(spark, path, run, batch_bytes=2000, **options)
        assert found(spark, path, run, **options) == grouped(landed)
    assert sum(not kept for _, _, kept, _ in grouped(rows).values()) > 30


def test_odd_tables(spark, tmp_path):
    path, run = str(tmp_path / "documents"), str(tmp_path / "run")
    frame(spark, []).write.parquet(path)
    remember_texts(spark, path, run)
    assert found(spark, path, run) == {}
    rows = [(None, "a  b", "", "", 0, "", ""), (7, "ab", "", "", 0, "", ""), (7, "ab", "", "", 0, "", ""),
            (None, None, "", "", 0, "", ""), (8, " ", "", "", 0, "", "")]
    frame(spark, rows).coalesce(1).write.mode("append").parquet(path)
    remember_texts(spark, path, run)
    got = [tuple(r)[:4] for r in group_exact_copies(spark, path, run).collect()]
    assert sorted(got, key=str) == [(7, None, 3, False), (7, None, 3, False), (8, 8, 2, True), (None, 8, 2, False),
                                    (None, None, 3, True)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").find("RocksDB") < 0

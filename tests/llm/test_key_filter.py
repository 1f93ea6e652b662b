"""Rows picked by keys, through the bit table and the exact join."""

import pytest

from labsheet.llm import key_filter


@pytest.mark.parametrize("words", [1, 1 << 12])
def test_rows_with_keys(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "WORDS", words)
    rows = [(i % 500 if i % 7 else None, f"t{i}") for i in range(2000)]
    keys = [*range(100, 200), 100, -5, None]
    df = spark.createDataFrame(rows, "key long, text string")
    got = key_filter.rows_with_keys(df, "key", spark.createDataFrame([(k,) for k in keys], "key long"))
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect())) == sorted(r for r in rows if r[0] in keys and r[0] is not None)
    assert key_filter.rows_with_keys(df, "key", spark.createDataFrame([], "k long")).collect() == []

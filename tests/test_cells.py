"""Cell cleaning expressions against a plain-Python statement of the same rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from labsheet.functions.cells import (
    CLEAN_SENTINELS, EMPTY_SENTINELS, NA_TOKENS, WHITESPACE, clean_cell, is_empty, null_reader_tokens, render_number,
    text_set,
)
from labsheet.functions.objects import utc_date
from labsheet.sources.workbooks import header_cells, scan_rows
from sequential_model import fmt_number


def model_clean(v):
    """Reader tokens to None, strip Python whitespace, cleaner sentinels to None."""
    if v is None or v in NA_TOKENS:
        return None
    t = v.strip()
    return None if t.lower() in CLEAN_SENTINELS else t


def model_empty(v):
    return v is None or v.strip().lower() in EMPTY_SENTINELS


# Made-up cell texts for the test: tokens, near-tokens, quotes, backslashes,
# non-ASCII letters and every whitespace character the cleaner strips.
ODD = [
    None, "", " ", "NA", " NA", "na", "N/A ", "n/a", "#N/A", "<NA>", "NaN", "+nan", "-nan", "None", "none ",
    "0", "0.0", "O'Brien", "back\\slash", "a\"b", "Ünïcödé", "µm", "x　", " y ",
    WHITESPACE, WHITESPACE + "code-1" + WHITESPACE, "in ner", "null", "NULL", "-1.#IND",
]


def test_text_set_round_trips_every_list(spark):
    row = spark.range(1).select(
        text_set(NA_TOKENS).alias("na"), text_set(CLEAN_SENTINELS).alias("clean"),
        text_set(EMPTY_SENTINELS).alias("empty"), text_set([WHITESPACE, "O'Brien", "a\\b"]).alias("odd"),
    ).first()
    assert list(row["na"]) == list(NA_TOKENS)
    assert list(row["clean"]) == list(CLEAN_SENTINELS)
    assert list(row["empty"]) == list(EMPTY_SENTINELS)
    assert list(row["odd"]) == [WHITESPACE, "O'Brien", "a\\b"]


def test_cleaning_matches_model(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD)], "i int, v string")
    rows = df.select(
        "i", null_reader_tokens("v").alias("na"), clean_cell("v").alias("clean"), is_empty(F.col("v")).alias("empty")
    ).orderBy("i").collect()
    for r in rows:
        v = ODD[r["i"]]
        assert r["na"] == (None if v is None or v in NA_TOKENS else v), repr(v)
        assert r["clean"] == model_clean(v), repr(v)
        assert r["empty"] == model_empty(v), repr(v)


def test_numbers_are_shortest_and_equal_numbers_equal(spark):
    numbers = [0.0, -0.0, 2e23, -2e23, 0.1 + 0.2, 1e22, 1e-7, 123456789012345.6, 1.2345678901234567, 3.0, -1.5, 1e300,
               5e-324, -5e-324, 1e-323, 1.5e-323, 4e-323, 1e-322, 1e-321, 2.2250738585072014e-308]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(numbers)], "i int, x double")
    got = {r.i: r.t for r in df.select("i", render_number("x").alias("t")).collect()}
    assert got == {i: fmt_number(x) for i, x in enumerate(numbers)}
    assert got[1] == "0" and got[2] == "2" + "0" * 23


def test_dates_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("select timestamp'2024-03-01 02:00:00+00:00' t, timestamp'2024-02-29 23:59:59+00:00' u")
        row = df.select(utc_date("t").cast("string").alias("t"), F.date_format(utc_date("u"), "yyyy-MM").alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.t, row.u) == ("2024-03-01", "2024-02")


def test_real_header_that_reads_like_a_missing_one(spark):
    """Made-up sheet: column 1 is headed "Unnamed: 1" and column 2 has no header, so both ask for one key."""
    cells = spark.createDataFrame([(1, 2, 1, "text", "Unnamed: 1"), (1, 2, 3, "text", "Code"), (1, 3, 1, "text", "left"),
                                   (1, 3, 2, "text", "right"), (1, 3, 3, "text", "c")],
                                  "file_id long, sheet_row long, col_idx int, kind string, text string")
    files = spark.createDataFrame([(1, "f")], "file_id long, source_file string")
    assert scan_rows(cells, header_cells(cells), files).first().cells == {"Unnamed: 1": "left", "Code": "c"}

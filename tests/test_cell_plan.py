"""How Spark runs the way from cells to objects: the cells move at most once, and the JVM can compile the code."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labsheet.functions import field_texts
from labsheet.operators.objects import build_objects, description_column, labelled_lines
from labsheet.operators.records import Landing, data_rows, in_blocks
from labsheet.operators.reports import empty_value_profile
from labsheet.sources.tables import load_tables
from labsheet.spec import JOB_FIELDS
from landed import data_dir


def test_cells_are_shuffled_once_without_broadcasts(spark):
    landing = Landing(load_tables(spark, data_dir("sf0.001")))
    landing.header_check
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {n: spark.conf.get(n) for n in names}
    try:
        spark.conf.set(names[0], "-1")
        spark.conf.set(names[1], "false")
        plan = landing.mapped_rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)
    # One shuffle for the cells and one for each use of the workbook table.
    assert plan.count("Exchange hashpartitioning(file_id") == 3, plan
    assert "Exchange hashpartitioning(file_id#" in plan and "sheet_row" not in "".join(
        line for line in plan.splitlines() if "Exchange" in line)


def test_one_large_workbook_is_read_by_many_tasks(spark):
    cells = spark.range(3, 40_003).selectExpr("1L file_id", "id sheet_row", "1 col_idx", "cast(id as string) text")
    columns = ", ".join(f"'{f}', {1 if f == 'code' else 'cast(null as int)'}" for f in JOB_FIELDS)
    books = spark.sql(f"select 1L file_id, named_struct({columns}) columns")
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {n: spark.conf.get(n) for n in names}
    try:
        for n, v in zip(names, ("-1", "false")):
            spark.conf.set(n, v)
        rows = data_rows(cells, in_blocks(books, cells))
        tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("rows"), F.count_if(F.col("code") == F.col("sheet_row").cast("string")).alias("right")).collect()
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)
    assert sum(t["rows"] for t in tasks) == sum(t["right"] for t in tasks) == 40_000
    assert max(t["rows"] for t in tasks) < 30_000


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_array_of_cells_is_built_for_a_row(spark):
    assert "collect_list" not in _plan(Landing(load_tables(spark, data_dir("sf0.001"))).rows)


def test_descriptions_are_written_after_the_join_that_selects_jobs(spark):
    landing = Landing(load_tables(spark, data_dir("sf0.001")), keep_rows=True)
    plan = _plan(landing.described(landing.jobs.select("file_id", "sheet_row").limit(5)))
    assert plan.index("concat_ws") < plan.index("Join"), plan


def test_profile_cleans_cells_before_they_move(spark):
    plan = _plan(empty_value_profile(Landing(load_tables(spark, data_dir("sf0.001")))))
    assert plan.index("RepartitionByExpression") < plan.index("lower("), plan


def test_fields_are_picked_from_blocks_that_span_batches(monkeypatch):
    monkeypatch.setattr(field_texts, "CELLS_AT_ONCE", 3)
    names = ["file_id", "block", "sheet_row", "col_idx", "text"]
    # Made-up cells of two workbooks: "a" is in column 2 of the first and column 1 of the second, "b" only in the second.
    cells = [(1, 0, 3, 2, "x"), (1, 0, -1, 2, None), (1, 0, -2, -1, None), (1, 0, 4, 1, "other"), (1, 0, 3, 2, "x"),
             (2, 0, 3, 1, "y"), (2, 0, 3, 4, "z"), (2, 0, -2, 4, None), (2, 0, -1, 1, None), (3, 0, 3, 1, "no place")]
    for size in (1, 2, 4, 10):
        batches = [pa.RecordBatch.from_pylist([dict(zip(names, c)) for c in cells[i:i + size]], pa.schema(
            [("file_id", pa.int64()), ("block", pa.int64()), ("sheet_row", pa.int64()), ("col_idx", pa.int32()),
             ("text", pa.string())])) for i in range(0, len(cells), size)]
        rows = [r for b in field_texts.field_texts(("a", "b"))(iter(batches)) for r in b.to_pylist()]
        assert [tuple(r.values()) for r in rows] == [(1, 0, 3, "x", None), (1, 0, 4, None, None), (2, 0, 3, "y", "z")]


STEPS = {
    "render": lambda landing: landing.cells,
    "rows": lambda landing: landing.rows,
    "objects": lambda landing: build_objects(landing.jobs.withColumn("description", description_column(landing.spec))),
    "lines": lambda landing: labelled_lines(landing.jobs, landing.spec),
    "profile": empty_value_profile,
}


@pytest.mark.parametrize("step", STEPS)
def test_generated_code_is_small_enough_to_compile(spark, capsys, step):
    """The JVM interprets methods above 8000 bytes for good, which takes many times as long for every row."""
    landing = Landing(load_tables(spark, data_dir("sf0.001")))
    landing.header_check
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        capsys.readouterr()
        STEPS[step](landing).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000

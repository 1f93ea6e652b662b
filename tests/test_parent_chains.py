"""Parents that are created in the same run, in long chains."""

import datetime
from types import SimpleNamespace
from labsheet.operators.outcomes import NARROW, Classification

REGISTRY = "perm_id string, path string, code string, collection string"
JOBS = ("file_id long, source_file string, sheet_row long, landed_at timestamp, collection string, "
        "property_keys array<string>, code string, name string, resin_id string, substrate_id string, "
        "print_date string, responsible_person string")


def test_chain_of_same_run_parents(spark):
    """Made-up jobs: each names the one before, by code or path. The chain breaks where a parent comes too late."""
    at = datetime.datetime(2024, 5, 1)
    parents = {f"j{i}": (f"j{i - 1}" if i % 2 else f"/A/j{i - 1}") for i in range(1, 10)}
    parents.update(j0="R", k1="k2", k2="R", k3="k1", j3b="j3")
    order = [f"j{i}" for i in range(10)] + ["k1", "k2", "k3", "k1", "j3b", "j5"]
    rows = [(1, "f", row, at, "/A", [], code, code, parents[code], "R", None, None) for row, code in enumerate(order, 3)]
    jobs = spark.createDataFrame(rows, JOBS)
    assert set(NARROW) == set(jobs.columns)
    registry = spark.createDataFrame([("R", "/M/r", "r", "/M")], REGISTRY)
    c = Classification(SimpleNamespace(jobs=jobs), registry)
    got = [r.reason for r in c.outcomes.orderBy("sheet_row").collect()]
    assert got == ["ok"] * 10 + ["resin_not_found", "ok", "resin_not_found", "ok", "ok", "duplicate_in_run"]

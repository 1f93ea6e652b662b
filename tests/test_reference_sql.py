"""Compare each record and lookup query with its reference SQL, run by DuckDB on the same tables."""

from collections import Counter
import datetime

import duckdb
import pytest

from labsheet import catalog
from labsheet.sources.tables import TABLE_NAMES, table_path
from labsheet.sql import reference_queries
from landed import data_dir

SCALES = ["sf0.001", "odd"]
QUERIES = reference_queries()


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    df = getattr(catalog, name)(spark, folder)
    rel = duck.execute(QUERIES[name])
    sql_cols = [d[0] for d in rel.description]
    want = Counter(norm(r) for r in rel.fetchall())
    assert df.columns == sql_cols
    got = Counter(norm(r) for r in df.collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}"
    )

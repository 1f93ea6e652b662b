"""Reference SQL for the record and lookup queries, for DuckDB over the same five tables.

Each ``<query>.sql`` file holds the final SELECT of one query; ``records_base.sql``
holds the common steps (landed workbooks, rendered and cleaned cells, header
check, field pivot, jobs, registry flags, descriptions) as common table
expressions. The tests run both the Spark job and this SQL on small tables
and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
BASE = "records_base"


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    base = (_HERE / f"{BASE}.sql").read_text(encoding="utf-8").rstrip()
    final = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return f"{base}\n{final}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != BASE)
    return {n: reference_sql(n) for n in names}

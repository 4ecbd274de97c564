"""Reference SQL for the queries whose result SQL can state exactly.

Each ``.sql`` file beside this module computes one query over views named
after the delivery tables; tests run them in DuckDB and compare with the
Spark result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


LIBRARY_ORACLES = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

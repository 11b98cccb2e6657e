"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is written for DuckDB over the
inbound tables registered as views under their own names.  Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

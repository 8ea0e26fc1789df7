"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the raw tables registered as views under their own names
and computes what the job of the same name returns.  Tests compare the jobs
with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL (DuckDB dialect) stating what each exactly defined job returns.

One file per job, named after the job, over the extracts registered as
views under their table names.  The tests run each file and compare the
job's result with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

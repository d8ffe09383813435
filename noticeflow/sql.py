"""Expected-result SQL of the jobs whose result can be stated in SQL.

Each ``<job name>.sql`` file beside the job modules states, in DuckDB SQL over
the tables (one view per table name), exactly what that job returns.  The
tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "jobs"


def expected_sql() -> dict[str, str]:
    """Job name -> the SQL statement of its expected result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

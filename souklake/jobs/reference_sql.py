"""DuckDB reference SQL of the jobs whose result SQL can state, one file each.

The files in ``sql/`` are written independently of the Spark code, from what
each job must return; tests run them over the same tables (registered as views
under their names) and compare the rows with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

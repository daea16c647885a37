"""End-to-end jobs and the named queries over a folder of stored tables.

``sql/`` holds, for many named queries, the expected result written as DuckDB SQL
over views named after the tables. They state what a query returns in plain
line-level terms, independently of the Spark plans, and the tests compare both.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(name: str) -> str | None:
    """The DuckDB statement of the named query's result, or None when there is none."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def queries_with_sql() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

"""DuckDB statements that state, in plain SQL, what some of the jobs return.

They are a second, independent formulation used to test the Spark jobs over the same
tables (registered as views under their table names). A job with no statement here has
semantics SQL cannot state directly (graph walks, approximations, streaming).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Query name to SQL text, for every statement shipped with the package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

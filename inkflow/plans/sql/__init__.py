"""Expected-result SQL (DuckDB dialect) stating what some queries return, one file per query.

Each file reads the input tables as views named after them and applies the
same run-parameter defaults as the Spark job (the latest date of the table).
The test suite compares each job with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The SQL stating what query ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

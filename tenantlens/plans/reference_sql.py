"""Reference SQL kept beside the plans: an independent statement of what some queries
return, written for DuckDB over the raw tables registered as views under their names.
Tests compare each query with its reference."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

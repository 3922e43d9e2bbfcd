"""Plain-SQL statements of what some jobs return, kept beside the plans as an
independent check. Each file reads the raw tables (``shop_<entity>``) by
name and is written for DuckDB."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

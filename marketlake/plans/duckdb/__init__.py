"""DuckDB statements that state independently what the reports return.

Each ``<query>.sql`` reads the raw tables (registered as views under their own names) through
the trusted-form definitions in ``_trusted_tables.sql``. Tests run both engines on the same
tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "_trusted_tables.sql"


def names() -> list[str]:
    """Queries that have a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.name.startswith("_"))


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``: trusted-table CTEs, then the query body."""
    body = (_HERE / f"{name}.sql").read_text()
    prelude = (_HERE / _PRELUDE).read_text()
    if body.lstrip().startswith(","):
        return prelude.rstrip() + "\n" + body
    return prelude.rstrip() + "\n" + body

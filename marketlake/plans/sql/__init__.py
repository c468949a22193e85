"""Spark SQL text of the standalone SQL reports, run by name over catalog tables."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The SQL reports, in publishing order.
SQL_REPORTS = (
    "best_selling_categories",
    "ticket_by_state",
    "rating_by_category",
    "delivery_time_by_state",
    "payment_methods",
)


def report_sql(name: str) -> str:
    if name not in SQL_REPORTS:
        raise KeyError(f"unknown SQL report {name!r}")
    return (_HERE / f"{name}.sql").read_text()

"""Column expressions shared by the jobs. All are built-in Spark functions (JVM, codegen)."""

from marketlake.functions.numeric import cents, mean_cents, percent, round_cents, round_ratio
from marketlake.functions.timeutil import (
    calendar_days,
    elapsed_days,
    elapsed_seconds,
    parse_date_text,
    year_month,
)

__all__ = [
    "calendar_days",
    "cents",
    "elapsed_days",
    "elapsed_seconds",
    "mean_cents",
    "parse_date_text",
    "percent",
    "round_cents",
    "round_ratio",
    "year_month",
]

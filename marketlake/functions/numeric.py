"""Exact rounding of ratios and money, as JVM-side column expressions.

Report metrics are rounded half away from zero on the *exact* value. Averaging doubles and
then rounding can land on the wrong side of a tie (``36.665`` stored as ``36.66499...``), so
every rounded metric here is built from integer numerators and denominators:

    q = (2 * |n| * 10^k + d) div (2 * d),   result = sign(n) * q / 10^k

Money is carried as whole cents (``long``), durations as whole seconds or days, counts as
longs. All arithmetic is decimal(38, 0), so it cannot overflow at any realistic scale.

Arguments may be column names, SQL expression text or integers (the expression is then
built as one SQL expression), or ``Column`` objects.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

Operand = Column | str | int


def sql_operand(x: Operand) -> str | None:
    """SQL text for a column name, expression text or integer; None for a Column."""
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if isinstance(x, str):
        return f"`{x}`" if _IDENT.match(x) else f"({x})"
    return None


def _col(c: Operand) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, int):
        return F.lit(c)
    return F.col(c) if _IDENT.match(c) else F.expr(c)


def cents(c: Operand) -> Column:
    """A money value (double with two decimals) as whole cents, NULL kept."""
    s = sql_operand(c)
    if s is not None:
        return F.expr(f"CAST(round({s} * 100) AS BIGINT)")
    return F.round(_col(c) * 100).cast("long")


def round_ratio(num: Operand, den: Operand, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` must be integer-valued. NULL when either is NULL or ``den`` is 0.
    """
    scale = 10**digits
    n, d = sql_operand(num), sql_operand(den)
    if n is not None and d is not None:
        wn, wd = f"CAST({n} AS DECIMAL(38,0))", f"CAST({d} AS DECIMAL(38,0))"
        q = f"((2 * abs({wn}) * {scale} + {wd}) div (2 * {wd}))"
        return F.expr(
            f"CASE WHEN {n} IS NULL OR {d} IS NULL OR {d} = 0 THEN CAST(NULL AS DOUBLE) "
            f"ELSE CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {scale}D END"
        )
    nc = _col(num).cast(_WIDE)
    dc = _col(den).cast(_WIDE)
    top = F.abs(nc) * F.lit(2 * scale).cast(_WIDE) + dc
    bottom = dc * F.lit(2).cast(_WIDE)
    qc = ((top - (top % bottom)) / bottom).cast(_WIDE)
    signed = F.when(nc < 0, -qc).otherwise(qc)
    return F.when(dc.isNull() | nc.isNull() | (dc == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale))
    )


def round_cents(total_cents: Operand, digits: int = 2) -> Column:
    """A sum of cents as money, rounded to ``digits`` decimals."""
    return round_ratio(total_cents, 100, digits)


def mean_cents(total_cents: Operand, count: Operand, digits: int = 2) -> Column:
    """Mean money value from a cents sum and a row count."""
    c = sql_operand(count)
    den: Operand = f"{c} * 100" if c is not None else _col(count) * F.lit(100)
    return round_ratio(total_cents, den, digits)


def percent(part: Operand, whole: Operand, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded exactly."""
    p = sql_operand(part)
    num: Operand = f"{p} * 100" if p is not None else _col(part) * F.lit(100)
    return round_ratio(num, whole, digits)

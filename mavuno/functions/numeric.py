"""Exact decimal arithmetic for report measures.

Spark's decimal division keeps only six fractional digits once operands are
wide, and rounding that quotient to two places can round twice (a true
12.3449996 becomes 12.345000 and then 12.35). ``div_round`` instead derives the
rounded quotient from an exact integer quotient and remainder, so every ratio,
mean and percentage is rounded exactly once, halves away from zero, entirely
with JVM-side built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(p: int, s: int) -> str:
    return f"decimal({p},{s})"


def div_round_sql(n: str, d: str, scale: int = 2, out_precision: int = 38) -> str:
    """SQL text of ``div_round`` for SQL operands (column names or expressions).

    The same expression as the Column form, built as one string so that a
    report with many ratios costs one call to the JVM per ratio.
    """
    f = f"CAST({10**scale} AS DECIMAL(20,0))"
    a = f"(abs({n}) * {f})"
    b = f"abs(nullif({d}, 0))"
    q0 = f"floor({a} / {b})"
    r0 = f"({a} - {q0} * {b})"
    q = f"(CASE WHEN {r0} < 0 THEN {q0} - 1 WHEN {r0} >= {b} THEN {q0} + 1 ELSE {q0} END)"
    r = f"(CASE WHEN {r0} < 0 THEN {r0} + {b} WHEN {r0} >= {b} THEN {r0} - {b} ELSE {r0} END)"
    mag = f"({q} + CASE WHEN {r} * 2 >= {b} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -{mag} ELSE {mag} END)"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) / {f} AS DECIMAL({out_precision},{scale}))"


def div_round(n, d, scale: int = 2, out_precision: int = 38) -> Column:
    """Exact ``n / d`` rounded half away from zero to ``scale`` places.

    Null when either side is null or ``d`` is zero. ``n`` and ``d`` are decimal
    or integral columns; the result is ``decimal(out_precision, scale)``. When
    both are strings they are read as SQL (a column name is one) and the
    expression is built in a single step.
    """
    if isinstance(n, str) and isinstance(d, str):
        return F.expr(div_round_sql(n, d, scale, out_precision))
    n, d = _col(n), _col(d)
    factor = F.lit(10**scale).cast(dec(20, 0))
    a = F.abs(n) * factor
    b = F.abs(F.nullif(d, F.lit(0)))
    q0 = F.floor(a / b)
    r0 = a - q0 * b
    q = F.when(r0 < 0, q0 - 1).when(r0 >= b, q0 + 1).otherwise(q0)
    r = F.when(r0 < 0, r0 + b).when(r0 >= b, r0 - b).otherwise(r0)
    mag = q + F.when(r * 2 >= b, 1).otherwise(0)
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return (signed.cast(dec(38, 0)) / factor).cast(dec(out_precision, scale))


def pct(n, d, scale: int = 2) -> Column:
    """Exact ``100 * n / d`` rounded once to ``scale`` places (null on a zero divisor)."""
    if isinstance(n, str) and isinstance(d, str):
        return div_round(f"(({n}) * 100)", d, scale)
    return div_round(_col(n) * F.lit(100), d, scale)


def round_half_up(c, scale: int = 2, precision: int = 38) -> Column:
    """Round a decimal half away from zero (``F.round`` on decimals is HALF_UP)."""
    return F.round(_col(c), scale).cast(dec(precision, scale))


def line_revenue(price="selling_price", qty="quantity_dispatched") -> Column:
    """Exact line revenue: unit price times dispatched quantity, decimal(33,5)."""
    return _col(price) * _col(qty)


def wall_micros(ts) -> Column:
    """Microseconds since 1970 on the wall clock of a zone-less timestamp, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(ts) if isinstance(ts, str) else ts) * 1_000_000).cast("long")

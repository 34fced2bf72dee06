"""Exact money arithmetic.

Amounts are decimals end to end: sums of decimals do not depend on partition
order, so ranks and thresholds built on them are repeatable.  Reports round
half away from zero; a rounded quotient is computed on integers so that no
intermediate rounding can move a value across a half-cent boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    """An exact decimal amount returned as the nearest double."""
    return c.cast("double")


def round2(c: Column) -> Column:
    """Round a decimal half away from zero to 2 places, returned as double."""
    return F.round(c, 2).cast("double")


def dec(value) -> Column:
    """An exact decimal literal of a Python int, str or Decimal."""
    d = Decimal(str(value))
    exponent = d.as_tuple().exponent
    scale = max(0, -exponent) if isinstance(exponent, int) else 0
    precision = max(len(d.as_tuple().digits) + max(0, exponent if isinstance(exponent, int) else 0), scale + 1)
    return F.lit(str(d)).cast(f"decimal({min(38, precision)},{scale})")


def div_round(num: Column, den: Column, digits: int = 2, scale: int = 2) -> Column:
    """``round(num / den, digits)`` half away from zero, computed exactly.

    ``num`` and ``den`` are integers or decimals with at most ``scale`` places.
    Both become integers ``n`` and ``d``; the result in units of
    ``10**-digits`` is ``sign(n*d) * ((2|n| + |d|) div (2|d|))``.  NULL when
    ``den`` is 0 or NULL.  Returned as double.
    """
    f = 10**scale
    n = (num.cast(f"decimal(38,{scale})") * F.lit(f * 10**digits)).cast("decimal(38,0)")
    d = (den.cast(f"decimal(38,{scale})") * F.lit(f)).cast("decimal(38,0)")
    a = (F.abs(n) * F.lit(2) + F.abs(d)).cast("decimal(38,0)")
    b = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    # Exact integral division: a - (a mod b) is a multiple of b.
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / float(10**digits))


def pct_round(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places."""
    return div_round(part * F.lit(100), whole, scale=scale)


def duck_div_round(num: str, den: str, digits: int = 2, scale: int = 2) -> str:
    """The same exact rounded quotient as :func:`div_round`, as DuckDB SQL text."""
    f = 10**scale
    n = f"(CAST(({num}) * {f} AS HUGEINT) * {10**digits})"
    d = f"CAST(({den}) * {f} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
        f" / {float(10**digits)} END)"
    )

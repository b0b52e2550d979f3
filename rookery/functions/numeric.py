"""Exact decimal rounding, half away from zero.

Averages and rates are computed from integer sums so that rounding happens once,
on the exact quotient.  Dividing decimals in Spark first rounds to six places,
and doubles misplace ties (23/80 as a percentage is 28.75, not 28.749999...).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INT = DecimalType(38, 0)


def div_half_up(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as decimal(38, scale).

    ``num`` and ``den`` must hold whole numbers and ``den`` must be positive; the
    result is NULL when ``den`` is NULL or not positive.
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    a = F.abs(n) * F.lit(2 * 10**scale).cast(_INT) + d
    b = d * F.lit(2).cast(_INT)
    q = ((a - a % b) / b).cast(_INT)
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed / F.lit(10**scale).cast(_INT)).cast(DecimalType(38, scale))
    return F.when(d > 0, value)


def percent_text(count: Column, total: Column) -> Column:
    """count / total as a percentage with one decimal and a '%' sign ('66.7%', '100.0%')."""
    pct = div_half_up(count * F.lit(100), total, 1).cast(DecimalType(4, 1))
    return F.concat(pct.cast("string"), F.lit("%"))


def round_percent(rate: Column) -> Column:
    """A stored rate (0..1) as percentage text; the stored value is rounded again."""
    pct = F.round(rate.cast(DecimalType(10, 4)) * F.lit(100), 1).cast(DecimalType(4, 1))
    return F.concat(pct.cast("string"), F.lit("%"))


def sql_div_half_up(num: str, den: str, scale: int) -> str:
    """SQL text (DuckDB) of :func:`div_half_up`, for reference queries."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"CAST(SIGN({n}) * ((2 * ABS({n}) * {10 ** scale} + {d}) // (2 * {d})) AS DECIMAL(38,0))"
    return q if scale == 0 else f"({q} * {10 ** -scale:.{scale}f})"


def sql_percent_text(count: str, total: str) -> str:
    """SQL text (DuckDB) of :func:`percent_text`."""
    return f"(CAST(CAST({sql_div_half_up(f'({count}) * 100', total, 1)} AS DECIMAL(4,1)) AS VARCHAR) || '%')"

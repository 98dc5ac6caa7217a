"""Demand and exact rounding helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def demand(classic="classic_trips", electric="electric_trips") -> Column:
    """Trips of a fact row: classic plus electric, a null count as 0.

    A fact row is already an aggregate of rides, so demand is always summed,
    never counted.
    """
    return F.coalesce(_col(classic), F.lit(0)) + F.coalesce(_col(electric), F.lit(0))


def round_ratio_half_away(num, den, factor: int = 1, digits: int = 2) -> Column:
    """round(factor * num / den, digits) on the exact rational, half away from zero.

    ``num`` and ``den`` are integer columns; the result is a double, null when
    ``den`` is 0 or null. Integer arithmetic avoids binary or decimal
    double-rounding at the .5 boundary.
    """
    scale = 10**digits
    n = _col(num).cast("long") * F.lit(factor * scale)
    d = _col(den).cast("long")
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0).cast("long")))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed / F.lit(float(scale)))


def round2_decimal(x) -> Column:
    """Round a double to 2 decimals once, half away from zero.

    Spark rounds the value as written rather than its nearest binary fraction,
    so 2.675 becomes 2.68 and 2.67499999996 becomes 2.67.
    """
    return F.round(_col(x).cast("double"), 2)

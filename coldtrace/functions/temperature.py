"""Temperature expressions: unit conversion, range deviation, drift bias."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when deviations are summed exactly as decimals: wide enough to
# hold a double's shortest decimal form of ordinary temperatures, and to
# discard the binary noise left by double subtraction.
DEVIATION_DECIMAL = "decimal(24,10)"


def to_celsius(value: Column | str, unit: Column | str) -> Column:
    """Celsius value of a reading.

    Only the exact unit ``'F'`` converts, as ``(v - 32) * 5 / 9`` rounded to
    two places with halves away from zero; every other unit (``'f'``,
    ``'c '``, null) passes the value through unrounded.
    """
    v, u = _col(value), _col(unit)
    return F.when(u == F.lit("F"), F.round((v - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0), 2)).otherwise(v)


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes null; other values are kept."""
    v = _col(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def range_deviation(t: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Degrees outside the inclusive safe range ``[lo, hi]``.

    Null when a bound is null; 0 inside the range and for a null temperature
    with both bounds known; never negative.
    """
    t, lo, hi = _col(t), _col(lo), _col(hi)
    return (
        F.when(lo.isNull() | hi.isNull(), F.lit(None).cast("double"))
        .when(t < lo, lo - t)
        .when(t > hi, t - hi)
        .otherwise(F.lit(0.0))
    )


def midpoint_deviation_decimal(t: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Signed distance from the range midpoint, as an exact decimal.

    Null when any operand is null.  Kept as a decimal so that means can be
    summed exactly and rounded half away from zero without binary drift.
    """
    t, lo, hi = _col(t), _col(lo), _col(hi)
    return (t - (lo + hi) / F.lit(2.0)).cast(DEVIATION_DECIMAL)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

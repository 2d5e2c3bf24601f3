"""Null-safe ratios and counts used by the risk reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        n.cast("double") / d.cast("double")
    )


def risk_counts(flag: Column | str = "spoilage_risk_flag") -> list[Column]:
    """legs, scoreable_legs, at_risk_legs and unscoreable_legs over a verdict column."""
    f = _col(flag)
    return [
        F.count(F.lit(1)).alias("legs"),
        F.count(f).alias("scoreable_legs"),
        F.count_if(f).alias("at_risk_legs"),
        F.count_if(f.isNull()).alias("unscoreable_legs"),
    ]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

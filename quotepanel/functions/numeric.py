"""Numeric expressions that keep NaN and division by zero out of results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so comparisons treat it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(num, den)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` with 0 for a zero denominator, as class metrics require."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def clip(col: Column, lower: Column | None = None, upper: Column | None = None) -> Column:
    """Clip to optional bounds; NULL stays NULL and a NULL bound clips nothing."""
    out = col
    if lower is not None:
        out = F.when(lower.isNotNull() & (out < lower), lower).otherwise(out)
    if upper is not None:
        out = F.when(upper.isNotNull() & (out > upper), upper).otherwise(out)
    return out

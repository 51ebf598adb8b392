"""Numeric helpers: NaN handling and NumPy-style half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(col: Column) -> Column:
    """The value as a double, with NaN turned into NULL (pandas treats both as missing)."""
    d = col.cast("double")
    return F.when(~F.isnan(d), d)


def is_missing(col: Column, is_double: bool = True) -> Column:
    """NULL, or NaN when the column is floating point."""
    if is_double:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def round_half_even(col: Column, places: int) -> Column:
    """Scale, round half to even, scale back: 0.125 -> 0.12, 2.675 -> 2.68 at two places.

    This is NumPy's rule. ``F.round`` rounds half up, and ``F.bround`` on the unscaled value
    rounds the exact binary expansion, which differs on values such as 1.015.
    """
    scale = float(10**places)
    return F.bround(col.cast("double") * F.lit(scale), 0) / F.lit(scale)

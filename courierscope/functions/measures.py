"""Rounding and ratios for reported measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals, returning DOUBLE.

    The value is rounded as a decimal so that the result does not depend on
    the binary expansion of the mean; values too large for the decimal fall
    back to rounding the double.
    """
    c = F.col(c) if isinstance(c, str) else c
    as_decimal = c.try_cast("decimal(38,12)")
    return F.coalesce(F.round(as_decimal, scale).cast("double"), F.round(c, scale))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as DOUBLE; NULL when ``whole`` is zero or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))

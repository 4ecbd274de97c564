"""Numeric helpers shared by the profiles and summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_even(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even at ``places`` decimals.

    The scaled value is rounded with ``rint``, which rounds half to even on
    the double itself, so 0.125 becomes 0.12 and 0.135 becomes 0.14.
    """
    scale = float(10 ** places)
    pct = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.rint(pct * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0.0 when ``den`` is zero."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))

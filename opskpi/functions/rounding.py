"""The two rounding rules of the KPI outputs.

* Analyst KPIs round half away from zero to two places on the exact ratio. They are
  computed in integers: ``round(a / b)`` is ``(2|a| + b) div (2b)`` with the sign of ``a``,
  so no floating-point step can move a value across a rounding boundary.
* Site and agent snapshots show the double value to two places: the decimal nearest
  to the exact binary value, ties to even (566.625 shows as 566.62). ``format_number``
  with a ``0.00`` pattern does exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_half_away(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero; NULL unless ``den > 0``."""
    q = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -q).otherwise(q))


def pct_hundredths(part: Column, total: Column) -> Column:
    """``100 * part / total`` in hundredths (long), rounded half away from zero."""
    return div_half_away(part * F.lit(10_000), total)


def from_hundredths(col: Column) -> Column:
    """Hundredths (long) as a two-place double."""
    return col.cast("double") / F.lit(100.0)


def pct_half_away(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded half away from zero to two places, as double."""
    return from_hundredths(pct_hundredths(part, total))


def two_places_ties_even(col: Column) -> Column:
    """The double value shown to two places (nearest to the binary value, ties to even)."""
    return F.call_function("format_number", col, F.lit("0.00")).try_cast("double")

"""Grouped rates and means, as aggregate expressions for a single ``groupBy`` per KPI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of 64-bit integers are kept in this type, which a few wild values can't overflow.
WHOLE = "decimal(38,0)"


def _whole_sum(value: Column) -> Column:
    """Exact sum of 64-bit integers as a whole decimal; NULL if there are none.

    The upper and lower 32 bits are summed apart, as plain integers, which can't overflow below two
    thousand million rows. A decimal sum takes several times as long for each row.
    """
    bits = value.cast("long")
    upper, lower = F.sum(F.shiftright(bits, 32)), F.sum(bits.bitwiseAND(F.lit(0xFFFFFFFF)))
    return upper.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + lower.cast("decimal(20,0)")


def safe_sum(value: Column) -> Column:
    """Exact sum of integers as a double; NULL if there are none."""
    return _whole_sum(value).cast("double")


def flagged_count(flag: Column) -> Column:
    """Rows whose flag equals 1; NULL and other values count as not flagged."""
    return F.count_if(flag == 1)


def flag_sum(flag: Column) -> Column:
    """Sum of an integer flag with NULL as 0 (a value of 2 counts twice)."""
    return F.coalesce(_whole_sum(F.coalesce(flag, F.lit(0))), F.lit(0)).try_cast("long")

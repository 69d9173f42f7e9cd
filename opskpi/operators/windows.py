"""Window steps over small aggregated KPI rows, always partitioned by their segment keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import div_half_away


def trailing_rows_mean_hundredths(value_h: str, keys: Sequence[str], order: Column, rows: int = 7) -> Column:
    """Mean of this row and up to ``rows - 1`` previous rows, rounded half away (hundredths).

    A frame of rows, not of days: missing dates are skipped and the first rows use
    shorter frames.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(rows - 1), 0)
    return div_half_away(F.sum(value_h).over(w), F.count(value_h).over(w))


def previous_row_delta(value: str, keys: Sequence[str], order: Column) -> Column:
    """Value minus the previous row's value; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(order)
    return F.col(value) - F.lag(value, 1).over(w)


def dense_rank_desc(value: str, keys: Sequence[str]) -> Column:
    """Descending dense rank inside ``keys``; ties share a rank (5, 5, 3 give 1, 1, 2)."""
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.col(value).desc())).cast("long")


def partition_total(value: str, keys: Sequence[str]) -> Column:
    """Sum of ``value`` over its partition."""
    return F.sum(value).over(Window.partitionBy(*keys))

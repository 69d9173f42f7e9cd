"""Blank handling for delivered text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(col: Column) -> Column:
    """True for NULL or the empty string (no trimming)."""
    return col.isNull() | (col == F.lit(""))


def default_if_blank(col: Column, value: str) -> Column:
    """Replace NULL or empty text by ``value``; other text is kept as delivered."""
    return F.when(is_blank(col), F.lit(value)).otherwise(col)

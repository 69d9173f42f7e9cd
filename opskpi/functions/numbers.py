"""Numeric text conversion.

Delivered numbers are text such as ``410``, `` 410``, ``12.9``, ``1e3`` or ``1_000``.
A value converts when, once surrounding white space is removed, it is a decimal numeral
(optional sign, digits with an optional fraction, optional exponent, single underscores
between digits). ``nan``, ``inf`` and words do not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"[0-9](?:_?[0-9])*"
# A decimal numeral: sign, mantissa with optional fraction (or a bare fraction), exponent.
NUMERAL = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_NUMERIC_TEXT = rf"^\s*({NUMERAL})\s*$"


_EXPONENT = r"[eE]"


def _numeral(col: Column) -> Column:
    text = F.regexp_replace(F.regexp_extract(col, _NUMERIC_TEXT, 1), "_", "")
    return F.when(text != F.lit(""), text)


def numeric_value(col: Column) -> Column:
    """The double value of a numeral text, NULL when it is not one."""
    return F.coalesce(col.try_cast("long").cast("double"), _numeral(col).try_cast("double"))


def truncated_long(col: Column) -> Column:
    """Numeral text truncated toward zero to a 64-bit integer; NULL when out of range.

    The digits before the point are converted as they are, at any length; only numerals with
    an exponent go through a decimal number first.
    """
    text = _numeral(col)
    whole = F.regexp_extract(text, r"^[+-]?[0-9]*", 0)
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    scaled = F.when(text.rlike(_EXPONENT), text.try_cast("decimal(38,18)").try_cast("long")).otherwise(digits.try_cast("long"))
    return F.coalesce(col.try_cast("long"), F.when(text.isNotNull(), scaled))

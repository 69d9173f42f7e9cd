"""Zone-free clock literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive wall-clock time, independent of any zone."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_literal(value: dt.date) -> Column:
    """A ``date`` literal."""
    return F.expr(f"DATE '{value.isoformat()}'")

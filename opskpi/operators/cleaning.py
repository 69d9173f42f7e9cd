"""Row-level cleaning steps of the case extract: defaults, open cases, durations, caps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import ntz_literal
from ..functions.numbers import truncated_long
from ..functions.text import default_if_blank
from ..settings import UNASSIGNED_AGENT, UNKNOWN


def fill_defaults(df: DataFrame) -> DataFrame:
    """Blank ``agent_id`` becomes the unassigned agent, blank ``issue_type`` becomes unknown."""
    return df.withColumns(
        {
            "agent_id": default_if_blank(F.col("agent_id"), UNASSIGNED_AGENT),
            "issue_type": default_if_blank(F.col("issue_type"), UNKNOWN),
        }
    )


def flag_open_cases(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A case without a parsed resolution is open and is measured up to ``as_of``."""
    return df.withColumns(
        {
            "is_open_case": F.col("resolved_ts").isNull().cast("int"),
            "resolved_ts": F.coalesce(F.col("resolved_ts"), ntz_literal(as_of)),
        }
    )


def resolution_duration(df: DataFrame) -> DataFrame:
    """Whole seconds from creation to resolution; a missing start or negative span is invalid.

    The timestamps are compared before the difference is truncated, so a span of -0.5 s
    is invalid rather than 0.
    """
    created, resolved = F.col("created_ts"), F.col("resolved_ts")
    seconds = F.when(
        created.isNotNull() & (resolved >= created),
        F.timestamp_diff("SECOND", created, resolved),
    )
    return df.withColumn("resolution_seconds", seconds.cast("long")).withColumn(
        "invalid_duration_flag", F.col("resolution_seconds").isNull().cast("int")
    )


def cap_from_above(df: DataFrame, column: str, cap: int, out: str) -> DataFrame:
    """``out`` = the smaller of ``column`` and ``cap``; NULL stays NULL, no lower cap."""
    c = F.col(column)
    return df.withColumn(out, F.when(c.isNotNull(), F.least(c, F.lit(int(cap)).cast("long"))))

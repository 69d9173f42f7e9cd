"""How long cases take to resolve, with open cases counted as still running.

The mean over resolved cases alone looks too short, as the slow ones are still open. The
Kaplan-Meier estimate takes an open case into account for as long as it has been seen to run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import ntz_literal
from ..functions.timestamps import normalize_timestamps
from ..storage import materialize
from .case_state import latest_lines
from .reviews import DAY_SECONDS, seconds_since_1970

_SLACK = 1e-9
# The logarithm that stands for none left.
_NONE_LEFT = -1e6


def _running_sums(df: DataFrame, keys: Sequence[str], order: str, values: dict[str, str], width: int) -> DataFrame:
    """Adds running sums along ``order``: first over spans of ``width``, then within each span, so that no task gets a whole group."""
    spans = df.withColumn("__span", F.floor(F.col(order) / width))
    before = Window.partitionBy(*keys).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    totals = spans.groupBy(*keys, "__span").agg(*(F.sum(v).alias(name) for name, v in values.items()))
    totals = totals.select(*(F.col(k).alias(f"__{k}") for k in keys), F.col("__span").alias("__at"),
                           *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__{name}") for name in values))
    same = F.col("__span") == F.col("__at")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"__{key}"))
    within = Window.partitionBy(*keys, "__span").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = spans.join(totals, same)
    summed = joined.withColumns({name: F.col(f"__{name}") + F.sum(v).over(within) for name, v in values.items()})
    return summed.select(*df.columns, *values)


def resolution_times(extract: DataFrame, as_of: dt.datetime, keys: Sequence[str] = ("site_code", "priority")) -> DataFrame:
    """Median and 90th percentile of the seconds to resolution per site and priority, from each case's latest line.

    ``total_cases`` and ``open_cases`` count the cases that take part: those whose creation time can
    be read and whose resolution, or ``as_of`` for open ones, isn't before it. A percentile is NULL
    while too many cases are open to tell it. NULL keys form groups of their own.
    """
    # Texts are read before the shuffle, so that the filter below tests values rather than read them again.
    timed = normalize_timestamps(extract, {"created_ts": "created_at", "resolved_ts": "resolved_at"}).withColumns({
        "__seconds": seconds_since_1970(F.coalesce("resolved_ts", ntz_literal(as_of))) - seconds_since_1970(F.col("created_ts")),
        "__resolved": F.col("resolved_ts").isNotNull().cast("long"),
    })
    cases = latest_lines(timed).where("__seconds >= 0").select(*keys, F.col("__seconds").alias("seconds"), F.col("__resolved").alias("resolved"))
    # At most one row for each second that a case can have run; stored, as each step below reads it several times.
    by_time = cases.groupBy(*keys, "seconds").agg(F.count("*").alias("ended"), F.sum("resolved").alias("resolved"))
    by_time = materialize(by_time, extract.sparkSession, "cases_by_time")
    totals = by_time.groupBy(*(F.col(k).alias(f"__{k}") for k in keys)).agg(
        F.sum("ended").alias("total_cases"), (F.sum("ended") - F.sum("resolved")).alias("open_cases")
    )
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"__{key}"))
    left = _running_sums(by_time, keys, "seconds", {"gone": "ended"}, DAY_SECONDS).join(totals, same)
    at_risk = F.col("total_cases") - F.col("gone") + F.col("ended")
    log_share = F.when(F.col("resolved") == at_risk, _NONE_LEFT).otherwise(F.log1p(-F.col("resolved") / at_risk))
    steps = left.withColumn("log_share", log_share).select(*keys, "seconds", "resolved", "total_cases", "open_cases", "log_share")
    curve = _running_sums(steps, keys, "seconds", {"log_left": "log_share"}, DAY_SECONDS)
    reached = lambda share: F.min(F.when((F.col("resolved") > 0) & (F.exp("log_left") <= share + _SLACK), F.col("seconds")))
    return curve.groupBy(*keys, "total_cases", "open_cases").agg(reached(0.5).alias("median_seconds"), reached(0.1).alias("p90_seconds"))

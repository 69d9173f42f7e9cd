"""What a site's staff faces: cases handled at once, cases about to breach, and the cases to expect.

The first two read the latest line of each case; the forecast reads the daily site snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import ntz_literal
from ..functions.numbers import truncated_long
from ..functions.segments import channel_segment
from ..functions.timestamps import normalize_timestamps
from ..operators.cleaning import cap_from_above
from ..operators.roster import default_agent, lookup_roster
from ..storage import materialize
from .case_state import latest_lines
from .reviews import DAY_SECONDS, seconds_since_1970

_EPOCH = dt.datetime(1970, 1, 1)
#: The years 1 to 9999, in seconds since 1970. Longer delays and targets give no time.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799
#: Cases without a due time are numbered in spans of so many lines, placed after all due minutes.
_SPAN_LINES, _AFTER_ALL = 100_000, 10**12
#: Lines whose handling one task sums up.
_TASK_LINES = 100_000
#: Days that a forecast looks ahead, and the weeks whose mean it takes.
HORIZON_DAYS, HISTORY_WEEKS = 14, 8


def _time_of(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ntz_literal(_EPOCH))


def _later(start: Column, seconds: Column) -> Column:
    """``start`` plus ``seconds``, both whole seconds; NULL outside the years 1 to 9999."""
    end = F.try_add(start, seconds)
    return F.when(end.between(_FIRST_SECOND, _LAST_SECOND), end)


def peak_handling_load(extract: DataFrame, cap: int) -> DataFrame:
    """The most cases that each site and channel segment handles at the same second of a day.

    Handling starts with the first response and lasts the handle time, ``cap`` at most. Cases
    without a handle time above 0 or with a creation date only are left out. Handling past
    midnight counts on both dates. Starts and ends are summed per second before they are put in
    order, so no group has more rows than a day has seconds. Dates are dealt over more tasks the
    more lines there are, so that a task's sums don't grow with the extract.
    """
    waited = F.greatest(F.coalesce(truncated_long(F.col("first_response_seconds")), F.lit(0)), F.lit(0))
    # Texts are read before the shuffle, so that later filters test values rather than read them again.
    timed = normalize_timestamps(extract, {"created_ts": "created_at"}).withColumns({
        "__created": F.when(F.col("created_at").contains(":"), seconds_since_1970(F.col("created_ts"))),
        "__waited": waited,
        "__handled": truncated_long(F.col("handle_seconds")),
    })
    capped = cap_from_above(latest_lines(timed), "__handled", cap, "__handled")
    handled = capped.where("__handled > 0 and __created is not null").select(
        "site_code",
        channel_segment(F.col("channel")).alias("channel_segment"),
        _later(F.col("__created"), F.col("__waited")).alias("start"),
        _later(F.try_add("__created", "__waited"), F.col("__handled")).alias("end"),
    ).where("end is not null")
    day = lambda second: F.floor(second / DAY_SECONDS)
    days = handled.withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end") - 1))))
    opening = F.col("day") * DAY_SECONDS
    days = days.withColumns({"start": F.greatest("start", opening), "end": F.least("end", opening + DAY_SECONDS)})
    one = F.lit(1).cast("long")
    changes = F.array(
        F.struct(F.col("start").alias("second"), one.alias("change"), (F.col("end") - F.col("start")).alias("handled")),
        F.struct(F.col("end").alias("second"), (-one).alias("change"), F.lit(0).cast("long").alias("handled")),
    )
    keys = ["site_code", "channel_segment", "day"]
    tasks = max(extract.sparkSession.sparkContext.defaultParallelism, extract.count() // _TASK_LINES)
    per_second = days.repartition(tasks, *keys).select(*keys, F.inline(changes)).groupBy(*keys, "second").agg(
        F.sum("change").alias("change"), F.sum("handled").alias("handled")
    )
    so_far = Window.partitionBy(*keys).orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct("cases", (-F.col("second")).alias("earliest")))
    peaks = per_second.withColumn("cases", F.sum("change").over(so_far)).groupBy(*keys).agg(
        peak.alias("peak"), F.sum("handled").alias("handled_seconds")
    )
    return peaks.select(
        "site_code",
        "channel_segment",
        F.to_date(_time_of(F.col("day") * DAY_SECONDS)).alias("work_date"),
        F.col("peak.cases").alias("peak_cases"),
        _time_of(-F.col("peak.earliest")).alias("peak_start"),
        "handled_seconds",
    )


def breach_watchlist(extract: DataFrame, roster: DataFrame, as_of: dt.datetime, soon_hours: float = 4) -> DataFrame:
    """Every case unresolved at ``as_of``, by when it breaches its SLA, with the team to act.

    ``urgency`` numbers a site's cases by due time; cases without a target come last, and ties go
    by arrival. Cases are counted per due minute first, so that no task orders a whole site.
    """
    now = ntz_literal(as_of)
    timed = normalize_timestamps(extract, {"created_ts": "created_at", "resolved_ts": "resolved_at"}).withColumn(
        "__due", _later(seconds_since_1970(F.col("created_ts")), truncated_long(F.col("sla_target_seconds")))
    )
    waiting = latest_lines(timed).where((F.col("created_ts") <= now) & (F.col("resolved_ts").isNull() | (F.col("resolved_ts") > now)))
    cases = lookup_roster(default_agent(waiting), roster).select(
        "case_id", "site_code", "priority", "agent_id", "team", "manager", "ingest_seq", F.col("__due").alias("due")
    )
    span = F.coalesce(F.floor(F.col("due") / 60), F.floor(F.col("ingest_seq") / _SPAN_LINES) + _AFTER_ALL)
    cases = materialize(cases.withColumn("span", span), extract.sparkSession, "waiting_cases")
    before = Window.partitionBy("site_code").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = cases.groupBy("site_code", "span").agg(F.count("*").alias("n")).select(
        F.col("site_code").alias("__site"), F.col("span").alias("__span"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    order = Window.partitionBy("site_code", "span").orderBy(F.col("due").asc_nulls_last(), "ingest_seq")
    numbered = cases.join(earlier, F.col("site_code").eqNullSafe(F.col("__site")) & (F.col("span") == F.col("__span")))
    due_at, soon = _time_of(F.col("due")), ntz_literal(as_of + dt.timedelta(hours=soon_hours))
    state = F.when(due_at.isNull(), "no_target").when(due_at < now, "overdue").when(due_at <= soon, "due_soon").otherwise("later")
    return numbered.select(
        "case_id", "site_code", "priority", "agent_id", "team", "manager", due_at.alias("due_at"), state.alias("state"),
        (F.col("earlier") + F.row_number().over(order)).alias("urgency"),
    )


def volume_forecast(snapshot: DataFrame) -> DataFrame:
    """New cases per site for the last two weeks of the snapshot, forecast from the dates before.

    A date gets the mean of the same weekday over the last eight weeks, or since the site's first
    case if that is later. ``plain_cases`` repeats the last week before, for comparison. Sites
    without an earlier case get no forecast.
    """
    counts = snapshot.select("site_code", "created_date", "total_cases")
    latest = counts.agg(F.max("created_date").alias("latest"))
    dated = counts.crossJoin(F.broadcast(latest)).withColumn("ahead", F.datediff("created_date", "latest") + HORIZON_DAYS - 1)
    # Days before the period have a negative distance; -7 to -1 are the last week.
    past = dated.where("ahead < 0").withColumns({"weekday": F.pmod("ahead", F.lit(7)), "week": F.floor(-(F.col("ahead") + 1) / 7)})
    within = F.col("week") < HISTORY_WEEKS
    weekdays = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda d: F.struct(
        d.alias("weekday"), F.coalesce(F.element_at("sums", d), F.lit(0)).alias("cases"), F.coalesce(F.element_at("last", d), F.lit(0)).alias("plain_cases")))
    by_weekday = past.groupBy("site_code", "latest", "weekday").agg(
        F.sum(F.when(within, F.col("total_cases")).otherwise(0)).alias("cases"),
        F.sum(F.when(F.col("week") == 0, F.col("total_cases")).otherwise(0)).alias("plain_cases"),
        F.min("ahead").alias("first"),
    )
    sites = by_weekday.groupBy("site_code", "latest").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "cases"))).alias("sums"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "plain_cases"))).alias("last"),
        F.min("first").alias("first"),
    )
    # Dates of the weekday from the site's first case on: one a week, the last of them at weekday - 7.
    seen = F.floor((F.col("weekday") - 7 - F.col("first")) / 7) + 1
    means = sites.select("site_code", "latest", "first", F.inline(weekdays)).withColumn(
        "forecast_cases", F.col("cases") / F.greatest(F.least(seen, F.lit(HISTORY_WEEKS)), F.lit(1))
    )
    ahead = means.withColumn("ahead", F.explode(F.array("weekday", F.col("weekday") + 7)))
    actual = dated.where("ahead >= 0").select(F.col("site_code").alias("__site"), F.col("ahead").alias("__ahead"), "total_cases")
    joined = ahead.join(actual, F.col("site_code").eqNullSafe(F.col("__site")) & (F.col("ahead") == F.col("__ahead")), "left")
    return joined.select(
        "site_code",
        F.date_add("latest", F.col("ahead") - HORIZON_DAYS + 1).alias("forecast_date"),
        F.coalesce("total_cases", F.lit(0)).alias("actual_cases"),
        F.col("forecast_cases").cast("double"),
        F.col("plain_cases").cast("double"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Summed absolute errors of the forecast and of the plain one, per site."""
    off = lambda column: F.sum(F.abs(F.col(column) - F.col("actual_cases")))
    return forecast.groupBy("site_code").agg(
        F.sum("actual_cases").alias("actual_cases"), off("forecast_cases").alias("forecast_error"), off("plain_cases").alias("plain_error")
    )

"""Do the status signals warn of what follows, and which level is normal for a weekday?

Both reviews read the small KPI tables, with a row per day and segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import from_hundredths, pct_hundredths

#: Earlier days of the same weekday that tell its normal level, and how many it takes at least.
PEER_DAYS, LEAST_PEERS = 8, 4
#: Makes the median deviation of normally distributed values equal their standard deviation.
_DEVIATION_SCALE = 1.4826
#: The spread is never taken for less than this share of the normal level.
_LEAST_SPREAD = 0.05
#: One day counts for this many spreads at most, so that a single outlier raises no alarm.
_HIGHEST_SCORE = 3.0
#: Spreads above normal that a day may have without adding to the sum, and the sum that raises the alarm.
_ALLOWANCE, _ALARM_SUM = 1.0, 5.0


def _hundredths(value: Column) -> Column:
    return F.round(value * 100).cast("decimal(20,0)")


def signal_cutoffs(sla: DataFrame, backlog: DataFrame, trend: DataFrame) -> DataFrame:
    """Precision and recall of each status signal at every possible cut-off.

    A signal's score is a site's worst value of the day: breach percentage, open-case percentage, or
    the response time in percent of its moving average. It is right if the next day brings a red
    SLA status anywhere at the site. One sweep from the highest score down gives all cut-offs; it
    runs over the distinct scores, of which two-place percentages allow some ten thousand.
    """
    ratio = pct_hundredths(_hundredths(F.col("avg_frt_sec")), _hundredths(F.col("frt_7d_ma")))
    values = {
        "sla": (sla, _hundredths(F.col("sla_breach_pct"))),
        "backlog": (backlog, _hundredths(F.col("open_case_pct"))),
        "response": (trend.where("frt_7d_ma > 0"), ratio),
    }
    scores = None
    for signal, (table, value) in values.items():
        days = table.where("report_date is not null").groupBy("site_code", "report_date").agg(F.max(value.cast("long")).alias("score"))
        days = days.select(F.lit(signal).alias("signal"), "*")
        scores = days if scores is None else scores.unionByName(days)
    red = sla.where("sla_status = 'red'").select(F.col("site_code").alias("red_site"), F.date_sub("report_date", 1).alias("day_before")).distinct()
    followed = scores.where("score is not null").join(
        red, F.col("site_code").eqNullSafe(F.col("red_site")) & (F.col("report_date") == F.col("day_before")), "left"
    )
    by_score = followed.groupBy("signal", "score").agg(F.count("*").alias("days"), F.count("day_before").alias("hits"))
    from_highest = Window.partitionBy("signal").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    swept = by_score.select(
        "signal",
        from_hundredths(F.col("score")).alias("cutoff"),
        F.sum("days").over(from_highest).alias("alert_days"),
        F.sum("hits").over(from_highest).alias("followed_by_red"),
        F.sum("hits").over(Window.partitionBy("signal")).alias("all_red"),
    )
    share = lambda total: F.try_divide(F.col("followed_by_red").cast("double"), F.col(total))
    return swept.withColumns({"precision": share("alert_days"), "recall": share("all_red")}).drop("all_red")


def _median(values: Column) -> Column:
    """The median of an array; of an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _shift_sums(days: Column) -> Column:
    """For each day's score, in order, how far the days up to it stand above normal in all."""

    def add(sums: Column, day: Column) -> Column:
        last = F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0.0))
        before = F.when(last > _ALARM_SUM, 0.0).otherwise(last)
        now = F.when(day["score"].isNull(), before).otherwise(F.greatest(before + day["score"] - _ALLOWANCE, F.lit(0.0)))
        return F.concat(sums, F.array(now))

    return F.aggregate(days, F.array().cast("array<double>"), add)


def response_shifts(trend: DataFrame) -> DataFrame:
    """Lasting shifts in first-response time, measured against each weekday's own level.

    A day is compared with the median of the last days of its weekday, in units of their median
    deviation, so quiet or busy weekends are normal. What days exceed beyond an allowance adds up
    until it raises an alarm (``is_shift``), then starts anew; a day without a score changes
    nothing. The sums of a site and segment run along its days, one value for each.
    """
    segment = ["site_code", "channel_segment"]
    peers = Window.partitionBy(*segment, F.dayofweek("report_date")).orderBy("report_date").rowsBetween(-PEER_DAYS, -1)
    days = trend.where("report_date is not null").select(*segment, "report_date", "avg_frt_sec")
    days = days.withColumn("peers", F.collect_list("avg_frt_sec").over(peers))
    baseline = F.when(F.size("peers") >= LEAST_PEERS, _median(F.col("peers")))
    days = days.withColumn("baseline_sec", baseline)
    distance = _median(F.transform("peers", lambda p: F.abs(p - F.col("baseline_sec"))))
    spread = F.when(F.col("baseline_sec").isNotNull(), F.greatest(distance * _DEVIATION_SCALE, F.col("baseline_sec") * _LEAST_SPREAD))
    days = days.withColumn("spread_sec", spread)
    over = (F.col("avg_frt_sec") - F.col("baseline_sec")) / F.col("spread_sec")
    # least() skips NULL, so a missing mean must not reach it.
    days = days.withColumn("score", F.when((F.col("spread_sec") > 0) & F.col("avg_frt_sec").isNotNull(), F.least(over, F.lit(_HIGHEST_SCORE))))
    columns = ["report_date", "avg_frt_sec", "baseline_sec", "spread_sec", "score"]
    series = days.groupBy(*segment).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("days"))
    summed = series.withColumn("sums", _shift_sums(F.col("days"))).select(*segment, F.explode(F.arrays_zip("days", "sums")).alias("day"))
    rows = summed.select(*segment, "day.days.*", F.col("day.sums").alias("shift_sum"))
    return rows.withColumn("is_shift", F.col("score").isNotNull() & (F.col("shift_sum") > _ALARM_SUM))

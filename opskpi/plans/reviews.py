"""Reviews behind the KPIs: late corrections, breach flags, queues, outliers, staffing and samples.

Most windows run over rows aggregated per site and day. The others order the lines of one case,
which are few, the cases of one customer, cut into spans of time, or the draw of a sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import truncated_long
from ..functions.rounding import pct_half_away
from ..functions.segments import case_complexity, channel_segment, priority_segment
from ..functions.text import default_if_blank, is_blank
from ..functions.timestamps import normalize_timestamps, parse_mixed_timestamp
from ..operators.aggregates import WHOLE
from ..operators.cleaning import cap_from_above
from ..operators.dedupe import dedupe_extract, keep_latest
from ..operators.windows import partition_total
from ..settings import UNKNOWN
from ..storage import materialize

DAY_SECONDS = 86_400
# Longer than all representable dates are apart.
_ENDLESS_SECONDS = 10**12


def delivery_date(source_file: Column) -> Column:
    """The date of the first folder named ``dt=YYYY-MM-DD``; NULL if there is none or it's no real date."""
    day = F.regexp_extract(source_file, r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    return F.when(F.year(day) >= 1, day)


def seconds_since_1970(ts: Column) -> Column:
    """Whole seconds since 1970 of a time without a zone."""
    days = F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long")
    return days * DAY_SECONDS + _second_of_day(ts)


def _second_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def late_resend_profile(extract: DataFrame) -> DataFrame:
    """Re-sent cases per delivery day, and those whose resolution or creation text changed.

    A line is compared with the one that arrived before it for the same case, whenever that was.
    NULL and empty text count as equal. ``earlier_days_changed`` is the number of days before the
    delivery whose figures the changes can move.
    """
    arrival = Window.partitionBy("case_id").orderBy("ingest_seq")
    lines = extract.select(
        "case_id",
        delivery_date(F.col("source_file")).alias("delivery_date"),
        F.coalesce("created_at", F.lit("")).alias("created"),
        F.coalesce("resolved_at", F.lit("")).alias("resolved"),
        "ingest_seq",
    )
    resent = lines.withColumns(
        {"created_before": F.lag("created").over(arrival), "resolved_before": F.lag("resolved").over(arrival)}
    ).where(F.col("created_before").isNotNull())
    resolution, creation = F.col("resolved") != F.col("resolved_before"), F.col("created") != F.col("created_before")
    day_before = F.to_date(parse_mixed_timestamp(F.col("created_before")))
    return resent.groupBy("delivery_date").agg(
        F.count_distinct("case_id").alias("resent_cases"),
        F.count_distinct(F.when(resolution, F.col("case_id"))).alias("resolution_changed_cases"),
        F.count_distinct(F.when(creation, F.col("case_id"))).alias("creation_changed_cases"),
        F.count_distinct(F.when(resolution | creation, F.col("case_id"))).alias("changed_cases"),
        F.count_distinct(F.when((resolution | creation) & (day_before < F.col("delivery_date")), day_before)).alias(
            "earlier_days_changed"
        ),
    )


def site_day_revisions(extract: DataFrame) -> DataFrame:
    """Every revision of each site's day, as deliveries add, correct or move cases.

    At the end of a delivery day a case stands as its latest line delivered by then. When that
    line changes, the case is taken off the day and site where it stood and added where it
    stands now; the running sums of these changes are the revisions. Lines whose file names no
    delivery day are left out, and so are cases while their creation time can't be read.
    """
    lines = extract.select("case_id", "ingest_seq", "site_code", "created_at", "resolved_at", "sla_breached",
                           delivery_date(F.col("source_file")).alias("delivery_date")).where("delivery_date is not null")
    by_day = keep_latest(lines, ["case_id", "delivery_date"], "ingest_seq")
    days = Window.partitionBy("case_id").orderBy("delivery_date")
    latest_before = F.max("ingest_seq").over(days.rowsBetween(Window.unboundedPreceding, -1))
    standing = by_day.withColumn("latest_before", latest_before).where("latest_before is null or ingest_seq > latest_before")
    figures = standing.select(
        "case_id",
        "delivery_date",
        F.struct(
            F.to_date(parse_mixed_timestamp(F.col("created_at"))).alias("created_date"),
            "site_code",
            parse_mixed_timestamp(F.col("resolved_at")).isNull().cast("long").alias("open"),
            F.coalesce((truncated_long(F.col("sla_breached")) == 1).cast("long"), F.lit(0)).alias("breached"),
        ).alias("now"),
    ).withColumn("before", F.lag("now").over(days))
    moves = figures.select(
        "delivery_date",
        F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("at")),
                          F.struct(F.lit(-1).alias("sign"), F.col("before").alias("at")))).alias("move"),
    ).select("delivery_date", "move.sign", "move.at.*").where("created_date is not null")
    counts = {"total_cases": F.lit(1), "open_cases": F.col("open"), "breached_cases": F.col("breached")}
    changes = moves.groupBy("created_date", "site_code", "delivery_date").agg(
        *(F.sum(F.col("sign") * value).alias(name) for name, value in counts.items())
    ).where("total_cases != 0 or open_cases != 0 or breached_cases != 0")
    history = Window.partitionBy("created_date", "site_code").orderBy("delivery_date")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "created_date",
        "site_code",
        "delivery_date",
        F.row_number().over(history).cast("long").alias("revision"),
        *(F.sum(name).over(so_far).alias(name) for name in counts),
        F.lead("delivery_date").over(history).isNull().alias("is_latest"),
    )


def sla_flag_audit(cleaned: DataFrame) -> DataFrame:
    """The delivered breach flag against the breach that a case's own times and target show, per day and site.

    Open cases take part with their age so far. Cases without a duration or target can't be checked.
    """
    target = truncated_long(F.col("sla_target_seconds"))
    checked = F.col("resolution_seconds").isNotNull() & target.isNotNull()
    late = checked & (F.col("resolution_seconds") > target)
    flagged = F.coalesce(truncated_long(F.col("sla_breached")) == 1, F.lit(False))
    marked = cleaned.where("created_ts is not null").select(
        F.to_date("created_ts").alias("created_date"), "site_code", "is_open_case",
        checked.alias("checked"), late.alias("late"), flagged.alias("flagged"),
    )
    return marked.groupBy("created_date", "site_code").agg(
        F.count("*").alias("total_cases"),
        F.count_if("checked").alias("checked_cases"),
        F.count_if(F.expr("checked and flagged")).alias("flagged_cases"),
        F.count_if("late").alias("late_cases"),
        F.count_if(F.expr("late and not flagged")).alias("missed_breaches"),
        F.count_if(F.expr("late and not flagged and is_open_case = 1")).alias("missed_open_breaches"),
        F.count_if(F.expr("checked and flagged and not late")).alias("false_breaches"),
    )


def opening_queue(extract: DataFrame) -> DataFrame:
    """Unresolved earlier cases with which each site opens a day, for days on which it gets new ones.

    A case enters the queue on the day after its creation and leaves it on the day after its
    resolution. Sums of these entries and exits give every day's queue without pairing cases
    with days.
    """
    cases = keep_latest(extract.select("case_id", "ingest_seq", "site_code", "created_at", "resolved_at", "sla_target_seconds"),
                        ["case_id"], "ingest_seq")
    timed = normalize_timestamps(cases, {"created_ts": "created_at", "resolved_ts": "resolved_at"}).where("created_ts is not null")
    # A target below 0 is exceeded at once, one beyond all dates never.
    target = F.least(F.greatest(truncated_long(F.col("sla_target_seconds")), F.lit(0)), F.lit(_ENDLESS_SECONDS))
    target = F.when(truncated_long(F.col("sla_target_seconds")).isNotNull(), target)
    days_to_target = F.floor((_second_of_day(F.col("created_ts")) + target) / DAY_SECONDS).cast("int")
    spans = timed.select(
        "site_code",
        F.to_date("created_ts").alias("created"),
        F.date_add(F.to_date("created_ts"), 1).alias("queued_from"),
        F.date_add(F.to_date("created_ts"), days_to_target + 1).alias("late_from"),
        F.date_add(F.to_date("resolved_ts"), 1).alias("gone_from"),
    )

    def change(day: str, new: int, queued: int, late: int, when: str) -> Column:
        return F.when(F.expr(when), F.struct(F.col(day).alias("queue_date"), F.lit(new).alias("new"),
                                             F.lit(queued).alias("queued"), F.lit(late).alias("late")))

    changes = F.array_compact(F.array(
        change("created", 1, 0, 0, "true"),
        change("queued_from", 0, 1, 0, "gone_from is null or gone_from > queued_from"),
        change("gone_from", 0, -1, 0, "gone_from > queued_from"),
        change("late_from", 0, 0, 1, "late_from is not null and (gone_from is null or gone_from > late_from)"),
        change("gone_from", 0, 0, -1, "gone_from > late_from"),
    ))
    daily = spans.select("site_code", F.inline(changes)).groupBy("site_code", "queue_date").agg(
        *(F.sum(c).alias(c) for c in ("new", "queued", "late"))
    )
    so_far = Window.partitionBy("site_code").orderBy("queue_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "queue_date",
        "site_code",
        F.col("new").alias("new_cases"),
        F.sum("queued").over(so_far).alias("queued_cases"),
        F.sum("late").over(so_far).alias("past_target_cases"),
    ).where("new_cases > 0")


def _kept_handle_times(extract: DataFrame) -> DataFrame:
    """Kept lines with a readable creation day, and their handle time."""
    kept = dedupe_extract(extract.select("ingest_seq", "case_id", "created_at", "site_code", "channel", "handle_seconds"))
    return kept.select(
        F.to_date(parse_mixed_timestamp(F.col("created_at"))).alias("created_date"),
        "site_code",
        "channel",
        truncated_long(F.col("handle_seconds")).alias("handle_seconds"),
    ).where("created_date is not null")


def outlier_rate_monitor(extract: DataFrame, cap: int) -> DataFrame:
    """Share of handle times above ``cap`` per day and channel, spellings kept apart."""
    counted = _kept_handle_times(extract).groupBy("created_date", "channel").agg(
        F.count("handle_seconds").alias("timed_cases"),
        F.count_if(F.col("handle_seconds") > cap).alias("outlier_cases"),
    )
    return counted.withColumn("outlier_pct", pct_half_away(F.col("outlier_cases"), F.col("timed_cases")))


def signal_frequency(sla: DataFrame, response: DataFrame, backlog: DataFrame) -> DataFrame:
    """How often each level of the SLA, response and backlog signals occurs per site and month."""
    signals = None
    for name, table, level in (("sla", sla, "sla_status"), ("response", response, "frt_signal"), ("backlog", backlog, "backlog_status")):
        rows = table.where("report_date is not null").select(
            F.trunc("report_date", "month").alias("month_start"), "site_code", F.lit(name).alias("signal"), F.col(level).alias("level")
        )
        signals = rows if signals is None else signals.unionByName(rows)
    counted = signals.groupBy("month_start", "site_code", "signal", "level").agg(F.count("*").alias("signal_rows"))
    total = partition_total("signal_rows", ["month_start", "site_code", "signal"])
    return counted.withColumn("pct_of_signal", pct_half_away(F.col("signal_rows"), total))


def weekday_staffing(extract: DataFrame, cap: int) -> DataFrame:
    """Daily cases and handling hours of each site and channel segment by weekday (1 is Monday).

    Means run over all dates of that weekday on which the site has any case, so a date without
    cases in the segment counts as 0. Handle times are capped at ``cap``.
    """
    capped = cap_from_above(_kept_handle_times(extract), "handle_seconds", cap, "handle_seconds")
    daily = capped.groupBy("site_code", channel_segment(F.col("channel")).alias("channel_segment"), "created_date").agg(
        F.count("*").alias("cases"), F.coalesce(F.sum(F.col("handle_seconds").cast(WHOLE)), F.lit(0)).alias("handled")
    )
    # Each date of a site counts once, on the first of its segments.
    first = F.row_number().over(Window.partitionBy("site_code", "created_date").orderBy("channel_segment")) == 1
    daily = daily.withColumn("weekday", F.weekday("created_date") + 1).withColumn("new_date", first.cast("long"))
    daily = daily.withColumn("observed_days", F.sum("new_date").over(Window.partitionBy("site_code", "weekday")))
    return daily.groupBy("site_code", "channel_segment", "weekday", "observed_days").agg(
        (F.sum("cases") / F.col("observed_days")).alias("mean_daily_cases"),
        F.when(F.count("*") < F.col("observed_days"), 0).otherwise(F.min("cases")).cast("long").alias("min_daily_cases"),
        F.max("cases").alias("max_daily_cases"),
        (F.sum("handled").cast("double") / 3600 / F.col("observed_days")).alias("mean_daily_handle_hours"),
    )


def repeat_contacts(extract: DataFrame, days: int = 7) -> DataFrame:
    """Share of cases after which the same customer opens another within ``days``, per site and issue type.

    A customer's cases are cut into spans of ``days``: the next case in reach lies in the same
    span or is the first of the next one, which is added to the end of each span. So a customer
    with a large share of all cases is spread over many tasks.
    """
    latest = keep_latest(extract.select("case_id", "ingest_seq", "customer_id", "site_code", "issue_type", "created_at"), ["case_id"], "ingest_seq")
    created = parse_mixed_timestamp(F.col("created_at"))
    width = max(1, days * DAY_SECONDS)
    cases = latest.where(~is_blank(F.col("customer_id")) & created.isNotNull()).select(
        "customer_id", "ingest_seq", "site_code", default_if_blank(F.col("issue_type"), UNKNOWN).alias("issue_type"), seconds_since_1970(created).alias("at")
    )
    cases = materialize(cases.withColumn("span", F.floor(F.col("at") / width)), extract.sparkSession, "customer_cases")
    next_spans = cases.groupBy("customer_id", "span").agg(F.min("at").alias("at")).withColumn("span", F.col("span") - 1)
    order = Window.partitionBy("customer_id", "span").orderBy("at", F.col("ingest_seq").asc_nulls_last())
    followed = cases.unionByName(next_spans, allowMissingColumns=True).withColumn("next_at", F.lead("at").over(order))
    counted = followed.where("ingest_seq is not null").groupBy("site_code", "issue_type").agg(
        F.count("*").alias("total_cases"), F.count_if(F.col("next_at") - F.col("at") <= days * DAY_SECONDS).alias("repeated_cases")
    )
    return counted.withColumn("repeat_pct", pct_half_away(F.col("repeated_cases"), F.col("total_cases")))


def weekly_qa_sample(cleaned: DataFrame, sample_size: int = 20, seed: int = 42) -> DataFrame:
    """``sample_size`` cases per week and site for manual checks, or all if there are fewer.

    Cases are drawn in the order of the SHA-256 digest of ``seed:ingest_seq``, so an auditor can
    repeat the draw, and neither row order nor file layout changes it.
    """
    segment = priority_segment(F.col("priority"))
    cases = cleaned.where("created_ts is not null").select(
        F.trunc(F.to_date("created_ts"), "week").alias("week_start"),
        "site_code", "ingest_seq", "case_id", "issue_type", "priority",
        segment.alias("priority_segment"),
        case_complexity(F.col("issue_type"), segment).alias("case_complexity"),
        "sla_breached",
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("ingest_seq").cast("string")).cast("binary"), 256)
    drawn = Window.partitionBy("week_start", "site_code").orderBy(digest)
    return cases.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= sample_size).drop("place")

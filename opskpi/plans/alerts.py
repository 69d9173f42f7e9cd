"""Alert rules over the analyst KPI tables, the action queue and the alert backtest.

Every rule reads a small aggregated KPI table. Streaks compare a row with the previous
row of its site and segment (a window partitioned by those keys) and require the two
dates to be consecutive calendar days, so a missing day breaks a streak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import from_hundredths, pct_hundredths
from ..functions.segments import severity_signal, signal_severity
from ..settings import BACKLOG_BAD_PCT, COMPLEX_SHARE_ALERT_PCT, RANK_DROP_MAX_MIX_CHANGE, RANK_DROP_MIN_DROP

ACTION_COLUMNS = (
    "alert_date",
    "site_code",
    "alert_type",
    "segment",
    "rule",
    "owner_role",
    "action",
    "response_min_minutes",
    "response_max_minutes",
)


def _with_previous(df: DataFrame, keys: list[str], date: str, columns: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(date)
    return df.withColumns({f"__prev_{c}": F.lag(c, 1).over(w) for c in [date, *columns]})


def _consecutive(date: str) -> F.Column:
    return F.datediff(F.col(date), F.col(f"__prev_{date}")) == 1


def sla_alerts(sla: DataFrame) -> DataFrame:
    """One red day in the critical segment, or two consecutive yellow days in any segment."""
    dated = sla.where(F.col("report_date").isNotNull())
    p1_red = dated.where((F.col("priority_segment") == "critical") & (F.col("sla_status") == "red")).select(
        F.col("report_date").alias("alert_date"), "site_code", "priority_segment", F.lit("p1_red").alias("rule"),
        "sla_breach_pct",
    )
    streak = _with_previous(dated, ["site_code", "priority_segment"], "report_date", ["sla_status"]).where(
        (F.col("sla_status") == "yellow") & (F.col("__prev_sla_status") == "yellow") & _consecutive("report_date")
    )
    two_yellow = streak.select(
        F.col("report_date").alias("alert_date"), "site_code", "priority_segment",
        F.lit("two_day_yellow").alias("rule"), "sla_breach_pct",
    )
    return p1_red.unionByName(two_yellow)


def backlog_alerts(backlog: DataFrame, bad_pct: float = BACKLOG_BAD_PCT) -> DataFrame:
    """Red open-case share per day, site and channel segment, summed over priority segments."""
    grouped = (
        backlog.where(F.col("report_date").isNotNull())
        .groupBy("report_date", "site_code", "channel_segment")
        .agg(F.sum("total_cases").alias("total_cases"), F.sum("open_cases").alias("open_cases"))
        .withColumn("__pct_h", pct_hundredths(F.col("open_cases"), F.col("total_cases")))
    )
    return grouped.where(F.col("__pct_h") >= F.lit(int(round(bad_pct * 100)))).select(
        F.col("report_date").alias("alert_date"),
        "site_code",
        "channel_segment",
        F.col("total_cases").cast("long"),
        F.col("open_cases").cast("long"),
        from_hundredths(F.col("__pct_h")).alias("open_case_pct"),
        (F.col("channel_segment") == "realtime").alias("is_realtime"),
    )


def response_alerts(trend: DataFrame) -> DataFrame:
    """The alert signal on a realtime channel, or on two consecutive days."""
    alerts = trend.where(F.col("report_date").isNotNull() & (F.col("frt_signal") == "alert"))
    cols = [F.col("report_date").alias("alert_date"), "site_code", "channel_segment"]
    realtime = alerts.where(F.col("channel_segment") == "realtime").select(
        *cols, F.lit("realtime_day").alias("rule"), "avg_frt_sec", "frt_7d_ma"
    )
    streak = _with_previous(alerts, ["site_code", "channel_segment"], "report_date", []).where(
        _consecutive("report_date")
    )
    two_day = streak.select(*cols, F.lit("two_day").alias("rule"), "avg_frt_sec", "frt_7d_ma")
    return realtime.unionByName(two_day)


def complexity_alerts(mix: DataFrame, share_pct: float = COMPLEX_SHARE_ALERT_PCT) -> DataFrame:
    """A site's complex share above the limit on a day and on the previous calendar day."""
    complex_rows = mix.where(F.col("report_date").isNotNull() & (F.col("case_complexity") == "complex"))
    streak = _with_previous(complex_rows, ["site_code"], "report_date", ["pct_of_site_day"]).where(
        _consecutive("report_date")
        & (F.col("pct_of_site_day") > F.lit(float(share_pct)))
        & (F.col("__prev_pct_of_site_day") > F.lit(float(share_pct)))
    )
    return streak.select(
        F.col("report_date").alias("alert_date"),
        "site_code",
        F.col("pct_of_site_day").alias("complex_pct"),
        F.col("__prev_pct_of_site_day").alias("prev_complex_pct"),
    )


def rank_drop_alerts(
    rank: DataFrame,
    mix: DataFrame,
    min_drop: int = RANK_DROP_MIN_DROP,
    max_mix_change: float = RANK_DROP_MAX_MIX_CHANGE,
) -> DataFrame:
    """Agents whose peer rank falls by ``min_drop`` or more from one day to the next while
    their site's complex share moves by at most ``max_mix_change`` points.

    The site's complex share per day is a small table joined to the candidate rows on
    site and day; a day without a complex row counts as 0.
    """
    keys = ["site_code", "team", "tenure_segment", "agent_id"]
    dated = rank.where(F.col("report_date").isNotNull())
    drops = _with_previous(dated, keys, "report_date", ["handled_rank_in_team_site"]).where(
        _consecutive("report_date")
        & (F.col("handled_rank_in_team_site") - F.col("__prev_handled_rank_in_team_site") >= F.lit(int(min_drop)))
    )
    share = mix.where(F.col("report_date").isNotNull() & (F.col("case_complexity") == "complex")).select(
        F.col("site_code").alias("__site"),
        F.col("report_date").alias("__day"),
        F.round(F.col("pct_of_site_day") * 100).cast("long").alias("__h"),
    )
    today, before = share.alias("today"), share.alias("before")
    joined = (
        drops.join(
            today,
            F.col("site_code").eqNullSafe(F.col("today.__site")) & (F.col("report_date") == F.col("today.__day")),
            "left",
        )
        .join(
            before,
            F.col("site_code").eqNullSafe(F.col("before.__site"))
            & (F.col("before.__day") == F.date_sub(F.col("report_date"), 1)),
            "left",
        )
        .withColumn("__change_h", F.coalesce(F.col("today.__h"), F.lit(0)) - F.coalesce(F.col("before.__h"), F.lit(0)))
    )
    kept = joined.where(F.abs(F.col("__change_h")) <= F.lit(int(round(max_mix_change * 100))))
    return kept.select(
        F.col("report_date").alias("alert_date"),
        *keys,
        F.col("__prev_handled_rank_in_team_site").cast("long").alias("prev_rank"),
        F.col("handled_rank_in_team_site").cast("long").alias("rank"),
        from_hundredths(F.col("__change_h")).alias("complex_pct_change"),
    )


def action_queue(
    sla: DataFrame,
    response: DataFrame,
    backlog: DataFrame,
    complexity: DataFrame,
    rank_drop: DataFrame,
    playbook: DataFrame,
) -> DataFrame:
    """All alerts in one queue with owner, action and response window from the playbook."""

    def shaped(df: DataFrame, alert_type: str, segment, rule) -> DataFrame:
        return df.select(
            "alert_date",
            "site_code",
            F.lit(alert_type).alias("alert_type"),
            (segment if segment is not None else F.lit(None)).cast("string").alias("segment"),
            rule.cast("string").alias("rule"),
        )

    alerts = (
        shaped(sla, "sla_breach", F.col("priority_segment"), F.col("rule"))
        .unionByName(shaped(response, "response_delay", F.col("channel_segment"), F.col("rule")))
        .unionByName(shaped(backlog, "backlog", F.col("channel_segment"), F.lit("red")))
        .unionByName(shaped(complexity, "complexity_mix", None, F.lit("two_day_over_35")))
        .unionByName(shaped(rank_drop, "rank_drop", F.col("agent_id"), F.lit("rank_drop")))
    )
    book = playbook.select(
        F.col("alert_type").alias("__type"),
        "owner_role",
        "action",
        F.col("response_min_minutes").cast("long"),
        F.col("response_max_minutes").cast("long"),
    )
    joined = alerts.join(book, F.col("alert_type") == F.col("__type"), "left")
    return joined.select(*ACTION_COLUMNS)


def alert_backtest(response: DataFrame, sla: DataFrame) -> DataFrame:
    """How often a response-alert day is followed by a red SLA day at the same site."""
    days = response.select("rule", "alert_date", "site_code").distinct()
    red = (
        sla.where(F.col("report_date").isNotNull() & (F.col("sla_status") == "red"))
        .select(F.col("site_code").alias("__site"), F.col("report_date").alias("__day"))
        .distinct()
    )
    joined = days.join(
        red,
        F.col("site_code").eqNullSafe(F.col("__site")) & (F.col("__day") == F.date_add(F.col("alert_date"), 1)),
        "left",
    )
    return joined.groupBy("rule").agg(
        F.count("*").alias("alert_days"),
        F.count("__day").alias("followed_by_red"),
    ).withColumn("precision", (F.col("followed_by_red") / F.col("alert_days")).cast("double"))


def manager_panel(snapshot: DataFrame, trend: DataFrame) -> DataFrame:
    """Per snapshot row: SLA and backlog status, the worst response signal of the day and P1 mix."""
    worst = (
        trend.where(F.col("report_date").isNotNull())
        .groupBy(F.col("report_date").alias("__day"), F.col("site_code").alias("__site"))
        .agg(F.max(signal_severity(F.col("frt_signal"))).alias("__severity"))
    )
    joined = snapshot.join(
        worst,
        (F.col("created_date") == F.col("__day")) & F.col("site_code").eqNullSafe(F.col("__site")),
        "left",
    )
    return joined.select(
        "created_date",
        "site_code",
        "sla_status",
        "backlog_status",
        severity_signal(F.col("__severity")).alias("frt_signal"),
        "p1_case_mix_pct",
    )

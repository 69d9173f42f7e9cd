"""The KPI tables.

Operational tables (site snapshot, agent productivity, weekly stability) read the cleaned
cases; analyst tables (SLA breach, response trend, backlog, productivity rank, complexity
mix) read the enriched cases. Every table is one grouped aggregate (partial on each task,
final after one shuffle on its keys); the window steps that follow run over the small
aggregated rows, partitioned by site and segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import truncated_long
from ..functions.rounding import (
    div_half_away,
    from_hundredths,
    pct_half_away,
    pct_hundredths,
    two_places_ties_even,
)
from ..functions.segments import case_complexity, channel_segment, priority_segment, status_band, trend_signal
from ..operators.aggregates import WHOLE, flag_sum, flagged_count, safe_sum
from ..operators.windows import (
    partition_total,
    previous_row_delta,
    trailing_rows_mean_hundredths,
    dense_rank_desc,
)
from ..settings import BACKLOG_BAD_PCT, BACKLOG_WARN_PCT, SLA_BAD_PCT, SLA_WARN_PCT, UNASSIGNED_AGENT

SNAPSHOT_KEYS = ("created_date", "site_code")
AGENT_DAY_KEYS = ("created_date", "agent_id", "team", "manager")


def _dated(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("created_ts").isNotNull()).withColumn("created_date", F.to_date("created_ts"))


def daily_site_snapshot(cleaned: DataFrame) -> DataFrame:
    """Volume, P1 mix, SLA breach, handle and response means and backlog per day and site.

    Bands compare the unrounded percentage with fixed bounds; shown values are the
    double to two places, ties to even.
    """
    agg = _dated(cleaned).groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("total_cases"),
        F.count_if(F.col("priority") == "P1").alias("__p1"),
        flag_sum(truncated_long(F.col("sla_breached"))).alias("__breached"),
        safe_sum(F.col("handle_seconds_capped")).alias("__handle_sum"),
        F.count("handle_seconds_capped").alias("__handle_n"),
        safe_sum(truncated_long(F.col("first_response_seconds"))).alias("__frt_sum"),
        F.count(truncated_long(F.col("first_response_seconds"))).alias("__frt_n"),
        flag_sum(F.col("is_open_case")).alias("open_cases"),
    )
    total = F.col("total_cases")
    sla_pct = F.lit(100) * F.col("__breached") / total
    open_pct = F.lit(100) * F.col("open_cases") / total
    return agg.select(
        "created_date",
        "site_code",
        "total_cases",
        two_places_ties_even(F.lit(100) * F.col("__p1") / total).alias("p1_case_mix_pct"),
        two_places_ties_even(sla_pct).alias("sla_breach_pct"),
        status_band(sla_pct, SLA_WARN_PCT, SLA_BAD_PCT).alias("sla_status"),
        two_places_ties_even(F.try_divide(F.col("__handle_sum"), F.col("__handle_n"))).alias("avg_handle_seconds"),
        two_places_ties_even(F.try_divide(F.col("__frt_sum"), F.col("__frt_n"))).alias("avg_first_response_seconds"),
        "open_cases",
        two_places_ties_even(open_pct).alias("open_case_pct"),
        status_band(open_pct, BACKLOG_WARN_PCT, BACKLOG_BAD_PCT).alias("backlog_status"),
    )


def agent_daily_productivity(cleaned: DataFrame) -> DataFrame:
    """Cases handled (open ones included), mean handle time and breach percentage per agent day."""
    agg = _dated(cleaned).groupBy(*AGENT_DAY_KEYS).agg(
        F.count("*").alias("handled_cases"),
        safe_sum(F.col("handle_seconds_capped")).alias("__handle_sum"),
        F.count("handle_seconds_capped").alias("__handle_n"),
        flag_sum(truncated_long(F.col("sla_breached"))).alias("__breached"),
    )
    return agg.select(
        *AGENT_DAY_KEYS,
        "handled_cases",
        two_places_ties_even(F.try_divide(F.col("__handle_sum"), F.col("__handle_n"))).alias("avg_handle_seconds"),
        two_places_ties_even(F.lit(100) * F.col("__breached") / F.col("handled_cases")).alias("sla_breach_pct"),
    )


def weekly_sla_stability(cleaned: DataFrame) -> DataFrame:
    """Breach percentage per site and Monday-started week, with the change from the week before."""
    d = F.to_date("created_ts")
    weekly = (
        cleaned.where(F.col("created_ts").isNotNull())
        .withColumn("week_start", F.date_sub(d, (F.dayofweek(d) + 5) % 7))
        .groupBy("site_code", "week_start")
        .agg(
            F.count("*").alias("total_cases"),
            flagged_count(truncated_long(F.col("sla_breached"))).alias("breached_cases"),
        )
        .withColumn("__pct_h", pct_hundredths(F.col("breached_cases"), F.col("total_cases")))
    )
    w = Window.partitionBy("site_code").orderBy("week_start")
    prev_week = F.lag("week_start", 1).over(w)
    prev_pct = F.lag("__pct_h", 1).over(w)
    change = F.when(F.datediff(F.col("week_start"), prev_week) == 7, F.col("__pct_h") - prev_pct)
    return weekly.select(
        "site_code",
        "week_start",
        "total_cases",
        "breached_cases",
        from_hundredths(F.col("__pct_h")).alias("sla_breach_pct"),
        from_hundredths(change).alias("wow_change_pct_points"),
    )


def _report_date(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("report_date", F.to_date("created_ts"))


def sla_breach_kpi(enriched: DataFrame) -> DataFrame:
    """Breach percentage per day, site and priority segment, banded by effective thresholds."""
    agg = _report_date(enriched).groupBy("report_date", "site_code", "priority_segment").agg(
        F.count("*").alias("total_cases"),
        flagged_count(F.col("sla_breached")).alias("__breached"),
        F.max(F.coalesce(F.col("warn_threshold_pct"), F.lit(SLA_WARN_PCT))).alias("__warn"),
        F.max(F.coalesce(F.col("bad_threshold_pct"), F.lit(SLA_BAD_PCT))).alias("__bad"),
    )
    pct = pct_half_away(F.col("__breached"), F.col("total_cases"))
    return agg.select(
        "report_date",
        "site_code",
        "priority_segment",
        "total_cases",
        pct.alias("sla_breach_pct"),
        status_band(pct, F.col("__warn"), F.col("__bad")).alias("sla_status"),
    )


def first_response_trend(enriched: DataFrame) -> DataFrame:
    """Daily mean first response per site and channel segment with a 7-row trend.

    Means are held as integer hundredths through the moving average, the delta and the
    signal comparison, so the output is exact on its two-place values.
    """
    keys = ["site_code", "channel_segment"]
    daily = (
        _report_date(enriched)
        .where(F.col("first_response_seconds").isNotNull())
        .groupBy("report_date", *keys)
        .agg(F.avg(F.col("first_response_seconds").try_cast("decimal(34,12)")).alias("__avg"))
        .withColumn("__avg_h", (F.round("__avg", 2) * 100).try_cast("long"))
        .drop("__avg")
    )
    order = F.col("report_date").asc_nulls_last()
    trended = daily.withColumns(
        {
            "__ma_h": trailing_rows_mean_hundredths("__avg_h", keys, order),
            "__delta_h": previous_row_delta("__avg_h", keys, order),
        }
    )
    return trended.select(
        "report_date",
        "site_code",
        "channel_segment",
        from_hundredths(F.col("__avg_h")).alias("avg_frt_sec"),
        from_hundredths(F.col("__ma_h")).alias("frt_7d_ma"),
        from_hundredths(F.col("__delta_h")).alias("frt_day_delta_sec"),
        trend_signal(F.col("__avg_h"), F.col("__ma_h")).alias("frt_signal"),
    )


def backlog_risk(enriched: DataFrame) -> DataFrame:
    """Share of each day's new cases still open per site, channel and priority segment."""
    agg = _report_date(enriched).groupBy("report_date", "site_code", "channel_segment", "priority_segment").agg(
        F.count("*").alias("total_cases"),
        flagged_count(F.col("is_open_case")).alias("open_cases"),
    )
    pct = pct_half_away(F.col("open_cases"), F.col("total_cases"))
    return agg.select(
        "report_date",
        "site_code",
        "channel_segment",
        "priority_segment",
        "total_cases",
        "open_cases",
        pct.alias("open_case_pct"),
        status_band(pct, BACKLOG_WARN_PCT, BACKLOG_BAD_PCT).alias("backlog_status"),
    )


def productivity_rank(enriched: DataFrame) -> DataFrame:
    """Agent-day productivity ranked by handled cases within day, site and team."""
    keys = ["report_date", "site_code", "team", "tenure_segment", "agent_id"]
    handle = F.col("handle_seconds_capped").cast(WHOLE)
    agg = _report_date(enriched).groupBy(*keys).agg(
        F.count("*").alias("handled_cases"),
        F.sum(handle).alias("__handle_sum"),
        F.count(handle).alias("__handle_n"),
        flagged_count(F.col("sla_breached")).alias("__breached"),
    )
    ranked = agg.withColumn("handled_rank_in_team_site", dense_rank_desc("handled_cases", ["report_date", "site_code", "team"]))
    return ranked.select(
        *keys,
        "handled_cases",
        from_hundredths(div_half_away(F.col("__handle_sum") * 100, F.col("__handle_n"))).alias("avg_handle_sec"),
        pct_half_away(F.col("__breached"), F.col("handled_cases")).alias("sla_breach_pct"),
        "handled_rank_in_team_site",
    )


def complexity_mix(enriched: DataFrame) -> DataFrame:
    """Share of complex, medium and simple cases per day and site (classes with cases only)."""
    agg = (
        _report_date(enriched)
        .withColumn("case_complexity", case_complexity(F.col("issue_type"), F.col("priority_segment")))
        .groupBy("report_date", "site_code", "case_complexity")
        .agg(F.count("*").alias("case_count"))
    )
    total = partition_total("case_count", ["report_date", "site_code"])
    return agg.select(
        "report_date",
        "site_code",
        "case_complexity",
        "case_count",
        pct_half_away(F.col("case_count"), total).alias("pct_of_site_day"),
    )


def case_mix_productivity(cleaned: DataFrame) -> DataFrame:
    """Each agent's handle time against what the site's cases of the same kind take on average.

    Cases are of one kind if they share site, channel segment and complexity. ``handle_index`` is 100
    for an agent who needs the average time for each of their cases, however hard these are, and
    lower for a faster one. Agents are ranked within site and team by the index to six places;
    cases without an agent count for the averages only. Means come from rows summed per agent and
    kind, so cases are never joined.
    """
    kind = ["site_code", "channel_segment", "case_complexity"]
    segments = cleaned.where("handle_seconds_capped is not null").withColumns(
        {
            "channel_segment": channel_segment(F.col("channel")),
            "case_complexity": case_complexity(F.col("issue_type"), priority_segment(F.col("priority"))),
        }
    )
    summed = segments.groupBy(*kind, "agent_id", "team").agg(F.count("*").alias("n"), F.sum(F.col("handle_seconds_capped").cast(WHOLE)).alias("seconds"))
    alike = Window.partitionBy(*kind)
    expected = F.col("n") * F.sum("seconds").over(alike).cast("double") / F.sum("n").over(alike)
    agents = summed.withColumn("expected", expected).where(F.col("agent_id") != UNASSIGNED_AGENT).groupBy("site_code", "agent_id", "team").agg(
        F.sum("n").alias("handled_cases"), F.sum("seconds").cast("long").alias("actual_seconds"), F.sum("expected").alias("expected_seconds")
    )
    index = F.when(F.col("expected_seconds") > 0, F.lit(100) * F.col("actual_seconds") / F.col("expected_seconds"))
    peers = Window.partitionBy("site_code", "team", F.col("handle_index").isNull()).orderBy(F.round("handle_index", 6))
    return agents.withColumn("handle_index", index).withColumn(
        "index_rank", F.when(F.col("handle_index").isNotNull(), F.dense_rank().over(peers)).cast("long")
    )

"""The enriched case table read by the analyst KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import numeric_value, truncated_long
from ..functions.segments import channel_segment, priority_segment, tenure_segment
from ..operators.roster import join_agent_dimension
from ..operators.thresholds import join_effective_thresholds

ENRICHED_COLUMNS = (
    "ingest_seq",
    "case_id",
    "customer_id",
    "site_code",
    "channel",
    "issue_type",
    "priority",
    "created_ts",
    "resolved_ts",
    "first_response_seconds",
    "handle_seconds_capped",
    "sla_breached",
    "is_open_case",
    "agent_id",
    "team",
    "manager",
    "tenure_months",
    "warn_threshold_pct",
    "bad_threshold_pct",
    "priority_segment",
    "channel_segment",
    "tenure_segment",
)


def threshold_matches(cleaned: DataFrame, thresholds: DataFrame, on_overlap: str = "all") -> DataFrame:
    """Each cleaned case with every threshold row in force for its site, priority and date."""
    cases = cleaned.select(
        "ingest_seq", "case_id", "site_code", "priority", F.to_date("created_ts").alias("created_date")
    )
    joined = join_effective_thresholds(cases, thresholds, on_overlap=on_overlap)
    return joined.select(
        "ingest_seq",
        "case_id",
        "site_code",
        "priority",
        "created_date",
        "threshold_id",
        "warn_threshold_pct",
        "bad_threshold_pct",
    )


def enrich_cases(cleaned: DataFrame, roster: DataFrame, thresholds: DataFrame, on_overlap: str = "all") -> DataFrame:
    """Typed cases joined to the agent dimension and effective thresholds, with segments.

    Both dimensions are left-joined, so repeated roster lines and overlapping ranges
    multiply cases, as analysts expect from the star join; ``on_overlap='latest'`` keeps
    only the latest-starting threshold row in force.
    """
    typed = cleaned.select(
        "ingest_seq",
        "case_id",
        "customer_id",
        "site_code",
        "channel",
        "issue_type",
        "priority",
        "created_ts",
        "resolved_ts",
        numeric_value(F.col("first_response_seconds")).alias("first_response_seconds"),
        F.col("handle_seconds_capped").cast("double").alias("handle_seconds_capped"),
        truncated_long(F.col("sla_breached")).alias("sla_breached"),
        "is_open_case",
        "agent_id",
        F.to_date("created_ts").alias("created_date"),
    )
    with_agent = join_agent_dimension(typed, roster)
    with_thresholds = join_effective_thresholds(with_agent, thresholds, on_overlap=on_overlap)
    return with_thresholds.select(
        *ENRICHED_COLUMNS[:19],
        priority_segment(F.col("priority")).alias("priority_segment"),
        channel_segment(F.col("channel")).alias("channel_segment"),
        tenure_segment(F.col("tenure_months")).alias("tenure_segment"),
    )

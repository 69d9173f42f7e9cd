"""Classification rules: segments, complexity, status bands and trend signals.

Matching is exact text; NULL and unknown values fall to the last branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def priority_segment(priority: Column) -> Column:
    """P1 is critical, P2 high, anything else standard."""
    return (
        F.when(priority == "P1", F.lit("critical"))
        .when(priority == "P2", F.lit("high"))
        .otherwise(F.lit("standard"))
    )


def channel_segment(channel: Column) -> Column:
    """Chat and phone are realtime, email async, anything else scheduled."""
    return (
        F.when(channel.isin("chat", "phone"), F.lit("realtime"))
        .when(channel == "email", F.lit("async"))
        .otherwise(F.lit("scheduled"))
    )


def tenure_segment(tenure_months: Column) -> Column:
    """Below 6 months new_hire, below 18 mid_tenure, else senior."""
    return (
        F.when(tenure_months < 6, F.lit("new_hire"))
        .when(tenure_months < 18, F.lit("mid_tenure"))
        .otherwise(F.lit("senior"))
    )


def case_complexity(issue_type: Column, priority_segment_col: Column) -> Column:
    """Payment, account or critical cases are complex; refunds and delays medium; else simple."""
    return (
        F.when(issue_type.isin("payment", "account") | (priority_segment_col == "critical"), F.lit("complex"))
        .when(issue_type.isin("refund", "delivery_delay"), F.lit("medium"))
        .otherwise(F.lit("simple"))
    )


def status_band(value: Column, warn: Column | float, bad: Column | float) -> Column:
    """red at or above ``bad``, yellow at or above ``warn``, else green."""
    return (
        F.when(value >= bad, F.lit("red"))
        .when(value >= warn, F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def trend_signal(value_h: Column, baseline_h: Column, watch_pct: int = 110, alert_pct: int = 120) -> Column:
    """alert above 1.20 x baseline, watch above 1.10 x, else normal.

    Both inputs are two-place values held as integer hundredths, and the ratios are
    whole percents, so the comparison is exact.
    """
    return (
        F.when(value_h * 100 > baseline_h * alert_pct, F.lit("alert"))
        .when(value_h * 100 > baseline_h * watch_pct, F.lit("watch"))
        .otherwise(F.lit("normal"))
    )


def signal_severity(signal: Column) -> Column:
    """Order of trend signals: alert is worse than watch, watch worse than normal."""
    return F.when(signal == "alert", 2).when(signal == "watch", 1).when(signal == "normal", 0)


def severity_signal(severity: Column) -> Column:
    """Inverse of :func:`signal_severity`."""
    return F.when(severity == 2, F.lit("alert")).when(severity == 1, F.lit("watch")).when(severity == 0, F.lit("normal"))

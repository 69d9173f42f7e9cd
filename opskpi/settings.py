"""Defaults shared by the jobs: column contracts, thresholds and run parameters."""

from __future__ import annotations

import datetime as dt

# Required and optional columns of the delivered case extract.
CASE_REQUIRED_COLUMNS = (
    "case_id",
    "customer_id",
    "site_code",
    "channel",
    "priority",
    "created_at",
    "handle_seconds",
    "sla_breached",
)
CASE_OPTIONAL_COLUMNS = (
    "issue_type",
    "first_response_seconds",
    "resolved_at",
    "sla_target_seconds",
    "agent_id",
)
# Raw column order of the case extract.
CASE_RAW_COLUMNS = (
    "ingest_seq",
    "case_id",
    "customer_id",
    "site_code",
    "channel",
    "issue_type",
    "priority",
    "created_at",
    "first_response_seconds",
    "handle_seconds",
    "resolved_at",
    "sla_target_seconds",
    "sla_breached",
    "agent_id",
    "source_file",
)

# Required and optional columns of the delivered agent roster.
ROSTER_REQUIRED_COLUMNS = ("agent_id", "team", "manager", "tenure_months")
ROSTER_OPTIONAL_COLUMNS = ("shift",)
ROSTER_RAW_COLUMNS = ("roster_seq", "agent_id", "team", "shift", "manager", "tenure_months")

# Sentinel agent for cases without a usable agent id.
UNASSIGNED_AGENT = "A999"
UNKNOWN = "unknown"

# Clock used for open cases when no other is given.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

# Readiness gates.
MAX_FILE_LAG_HOURS = 30
PARTIAL_ARRIVAL_RATIO = 0.90
MIN_ROWS_WITHOUT_MANIFEST = 1500
PARTIAL_ARRIVAL_POLICY = "warn"

# Outlier cap quantile for handle times.
HANDLE_CAP_QUANTILE = 0.99

# Fixed status bands of the site snapshot (percent, inclusive lower bounds).
SLA_WARN_PCT = 8.0
SLA_BAD_PCT = 12.0
BACKLOG_WARN_PCT = 10.0
BACKLOG_BAD_PCT = 18.0

# Response-time trend signal multipliers over the moving average.
TREND_WATCH_RATIO = 1.10
TREND_ALERT_RATIO = 1.20

# Validation.
MAX_CREATED_NULL_RATE = 0.02

# Alert rules.
COMPLEX_SHARE_ALERT_PCT = 35.0
RANK_DROP_MIN_DROP = 3
RANK_DROP_MAX_MIX_CHANGE = 5.0

# Open-ended threshold ranges end on this day.
OPEN_END_DATE = dt.date(2999, 12, 31)

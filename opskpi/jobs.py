"""Runnable jobs over a folder of delivered tables.

Each job takes a Spark session and the folder holding the delivered Parquet tables
(``case_extract``, ``agent_roster``, ``sla_thresholds``, ``file_inventory``,
``extract_manifest``, ``alert_playbook``) and returns a DataFrame. Parameters have the
defaults of the daily run and may be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.numbers import truncated_long
from .functions.timestamps import normalize_timestamps
from .operators.dedupe import dedupe_extract
from .operators.cleaning import cap_from_above, flag_open_cases, resolution_duration as _resolution
from .operators.roster import default_agent, lookup_roster, unmapped_agents
from .operators.thresholds import threshold_overlaps as _threshold_overlaps
from .operators import readiness as _readiness
from .operators import validation as _validation
from .plans import (
    alerts,
    analyst_tables,
    case_state,
    cleaning,
    enrichment,
    format_watch,
    incidents,
    kpis,
    resolution_times,
    reviews,
    rolling_cap,
    signal_checks,
    site_day_table,
    workload,
)
from .plans import daily_run as _run
from .sources.manifests import parse_manifests
from .streaming import ingest as streaming_ingest
from .settings import DEFAULT_AS_OF, RANK_DROP_MAX_MIX_CHANGE, RANK_DROP_MIN_DROP
from .sources.extract import (
    read_agent_roster,
    read_case_extract,
    read_sla_thresholds,
    read_table,
    table_path,
)
from .sources.sinks import write_parquet_table
from .storage import job_folder, materialize


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_case_extract(spark, table_path(tables_dir, "case_extract"))


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_agent_roster(spark, table_path(tables_dir, "agent_roster"))


def _thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sla_thresholds(spark, table_path(tables_dir, "sla_thresholds"))


def _cleaned(spark: SparkSession, tables_dir: str, as_of: dt.datetime, capped: bool = False) -> DataFrame:
    """The cleaned cases; handle times only if ``capped``, as finding the cap takes a pass of its own."""
    return cleaning.clean_cases(_extract(spark, tables_dir), _roster(spark, tables_dir), as_of, capped=capped)


def _enriched(spark: SparkSession, tables_dir: str, as_of: dt.datetime, capped: bool = False) -> DataFrame:
    return enrichment.enrich_cases(
        _cleaned(spark, tables_dir, as_of, capped), _roster(spark, tables_dir), _thresholds(spark, tables_dir)
    )


# Sources -------------------------------------------------------------------------------


def read_case_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case extract bound by name into its raw schema."""
    return _extract(spark, tables_dir)


def read_agent_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agent roster bound by name into its raw schema."""
    return _roster(spark, tables_dir)


# Cleaning ------------------------------------------------------------------------------


def dedupe_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines without repeats: first arrival per case and raw creation text."""
    return dedupe_extract(_extract(spark, tables_dir))


def normalize_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed creation and resolution time of every extract line."""
    parsed = normalize_timestamps(
        _extract(spark, tables_dir).select("ingest_seq", "created_at", "resolved_at"),
        {"created_ts": "created_at", "resolved_ts": "resolved_at"},
    )
    return parsed.select("ingest_seq", "created_ts", "resolved_ts")


def coerce_integers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric text columns of every extract line as truncated integers."""
    cols = ("first_response_seconds", "handle_seconds", "sla_target_seconds", "sla_breached")
    return _extract(spark, tables_dir).select("ingest_seq", *(truncated_long(F.col(c)).alias(c) for c in cols))


def resolution_duration_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open flag, resolution seconds and invalid-duration flag of every kept line."""
    kept = dedupe_extract(_extract(spark, tables_dir).select("ingest_seq", "case_id", "created_at", "resolved_at"))
    parsed = normalize_timestamps(kept, {"created_ts": "created_at", "resolved_ts": "resolved_at"})
    out = _resolution(flag_open_cases(parsed, as_of))
    return out.select("ingest_seq", "created_ts", "resolved_ts", "is_open_case", "resolution_seconds", "invalid_duration_flag")


def handle_p99_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 99th-percentile handle time of the kept lines, as a lower order statistic."""
    return cleaning.handle_p99(spark, _extract(spark, tables_dir))


def handle_p99_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the handle-time cap with the exact value count."""
    return cleaning.handle_p99_approx(_extract(spark, tables_dir))


def cap_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handle time of every kept line capped from above at the exact 99th percentile."""
    extract = _extract(spark, tables_dir)
    cap, _ = cleaning.handle_cap(extract)
    kept = dedupe_extract(extract.select("ingest_seq", "case_id", "created_at", "handle_seconds"))
    converted = kept.select("ingest_seq", truncated_long(F.col("handle_seconds")).alias("handle_seconds"))
    return cap_from_above(converted, "handle_seconds", cap, "handle_seconds_capped")


def roster_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team and manager of every kept line from the latest roster line of its agent."""
    kept = dedupe_extract(_extract(spark, tables_dir).select("ingest_seq", "case_id", "created_at", "agent_id"))
    return lookup_roster(default_agent(kept), _roster(spark, tables_dir)).select("ingest_seq", "agent_id", "team", "manager")


def clean_cases_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The cleaned case table, written once to the shared job folder and read back."""
    return materialize(_cleaned(spark, tables_dir, as_of, capped=True), spark, "cases_cleaned", job_folder(spark, "clean_cases"))


def raw_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-line counters before deduplication."""
    return cleaning.raw_audit(_extract(spark, tables_dir))


def clean_audit_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned-case counters after deduplication."""
    return cleaning.clean_audit(_cleaned(spark, tables_dir, as_of))


def agent_mapping_check_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Agent ids of cleaned cases that map to no roster agent, with their case counts."""
    return unmapped_agents(_cleaned(spark, tables_dir, as_of), _roster(spark, tables_dir))


# Enrichment ----------------------------------------------------------------------------


def join_effective_thresholds_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every cleaned case with the SLA threshold rows in force for it."""
    return enrichment.threshold_matches(_cleaned(spark, tables_dir, as_of), _thresholds(spark, tables_dir))


def enrich_cases_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The enriched case table, written to the job folder and published as view ``case_enriched``."""
    path = f"{job_folder(spark, 'enrich_cases')}/case_enriched"
    write_parquet_table(_enriched(spark, tables_dir, as_of, capped=True), path)
    out = spark.read.parquet(path)
    out.createOrReplaceTempView("case_enriched")
    return out


def threshold_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold rows of one site and priority whose effective ranges overlap."""
    return _threshold_overlaps(_thresholds(spark, tables_dir))


# KPIs ----------------------------------------------------------------------------------


def daily_site_snapshot_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily site snapshot with fixed status bands."""
    return kpis.daily_site_snapshot(_cleaned(spark, tables_dir, as_of, capped=True))


def agent_daily_productivity_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily cases, mean handle time and breach percentage per agent, team and manager."""
    return kpis.agent_daily_productivity(_cleaned(spark, tables_dir, as_of, capped=True))


def weekly_sla_stability_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Week-over-week SLA breach percentage per site."""
    return kpis.weekly_sla_stability(_cleaned(spark, tables_dir, as_of))


def sla_breach_kpi_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily SLA breach percentage per site and priority segment with effective bands."""
    return kpis.sla_breach_kpi(_enriched(spark, tables_dir, as_of))


def first_response_trend_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily first-response means with a seven-row moving average, delta and signal."""
    return kpis.first_response_trend(_enriched(spark, tables_dir, as_of))


def backlog_risk_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of each day's new cases still open per site, channel and priority segment."""
    return kpis.backlog_risk(_enriched(spark, tables_dir, as_of))


def productivity_rank_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Agent-day productivity with the dense rank inside site and team."""
    return kpis.productivity_rank(_enriched(spark, tables_dir, as_of, capped=True))


def case_mix_productivity_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each agent's handle time against that of the site's cases of the same kind."""
    return kpis.case_mix_productivity(_cleaned(spark, tables_dir, as_of, capped=True))


def complexity_mix_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily share of complex, medium and simple cases per site."""
    return kpis.complexity_mix(_enriched(spark, tables_dir, as_of))



# Readiness -----------------------------------------------------------------------------


def _config(spark: SparkSession, tables_dir: str, **params) -> _run.RunConfig:
    """Run parameters; without a ``run_clock`` the snapshot is replayed at its own clock."""
    clock = params.pop("run_clock", None) or params.pop("now", None)
    if clock is None:
        clock = _run.replay_clock(_raw(spark, tables_dir, "file_inventory"))
    return _run.RunConfig(run_clock=clock, **params)


def read_manifests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery manifests parsed into typed fields."""
    return parse_manifests(_raw(spark, tables_dir, "extract_manifest"))


def check_inputs_present_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files per feed; FAIL for a feed without any."""
    return _readiness.check_inputs_present(spark, _raw(spark, tables_dir, "file_inventory"))


def check_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns missing from the delivered extract and roster."""
    return _readiness.check_schema(spark, _raw(spark, tables_dir, "case_extract"), _raw(spark, tables_dir, "agent_roster"))


def check_freshness_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Hours since each feed's newest file against the lag limit."""
    cfg = _config(spark, tables_dir, **params)
    return _readiness.check_freshness(_raw(spark, tables_dir, "file_inventory"), cfg.run_clock, cfg.max_lag_hours)


def check_partial_arrival_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Lines received per announced file against the manifest estimate."""
    cfg = _config(spark, tables_dir, **params)
    return _readiness.check_partial_arrival(
        _extract(spark, tables_dir), read_manifests_job(spark, tables_dir), cfg.partial_arrival_policy,
        cfg.partial_arrival_ratio,
    )


def check_min_volume_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Raw line count against a minimum when no manifest was delivered."""
    cfg = _config(spark, tables_dir, **params)
    return _readiness.check_min_volume(
        _extract(spark, tables_dir), read_manifests_job(spark, tables_dir), cfg.partial_arrival_policy,
        cfg.min_rows_without_manifest,
    )


def check_non_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the case extract and the roster; FAIL when one is empty."""
    return _readiness.check_non_empty(_extract(spark, tables_dir), _roster(spark, tables_dir))


def readiness_report_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """File lag per feed and the volume warnings, as one row."""
    cfg = _config(spark, tables_dir, **params)
    return _run.readiness_summary(
        spark, _extract(spark, tables_dir), _raw(spark, tables_dir, "file_inventory"),
        _raw(spark, tables_dir, "extract_manifest"), cfg,
    )


def readiness_gate_job(spark: SparkSession, tables_dir: str, raise_on_fail: bool = True, **params) -> DataFrame:
    """The six readiness gates in order; the first FAIL raises a readiness error.

    With ``raise_on_fail=False`` the rows up to and including the first FAIL are returned.
    """
    cfg = _config(spark, tables_dir, **params)
    return _run.readiness_gate(
        spark,
        _raw(spark, tables_dir, "case_extract"),
        _raw(spark, tables_dir, "agent_roster"),
        _raw(spark, tables_dir, "file_inventory"),
        _raw(spark, tables_dir, "extract_manifest"),
        cfg,
        raise_on_fail=raise_on_fail,
    )


# Validation ----------------------------------------------------------------------------


def check_non_negative_handle_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """FAIL when a cleaned case has a negative capped handle time."""
    return _validation.check_non_negative_handle(_cleaned(spark, tables_dir, as_of, capped=True))


def check_pct_range_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """FAIL when a snapshot percentage is missing or outside 0-100."""
    return _validation.check_pct_range(kpis.daily_site_snapshot(_cleaned(spark, tables_dir, as_of)))


def check_row_count_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """FAIL when cleaning produced more rows than the raw extract."""
    return _validation.check_row_count(_extract(spark, tables_dir), _staged_cleaned(spark, tables_dir, as_of))


def check_created_null_rate_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """WARN when more than 2% of cleaned cases have no creation time."""
    return _validation.check_created_null_rate(_cleaned(spark, tables_dir, as_of))


def validation_report_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Validation checks in order, then the readiness warnings."""
    cfg = _config(spark, tables_dir, **params)
    extract = _extract(spark, tables_dir)
    cleaned = _staged_cleaned(spark, tables_dir, cfg.as_of)
    readiness = _run.readiness_summary(
        spark, extract, _raw(spark, tables_dir, "file_inventory"), _raw(spark, tables_dir, "extract_manifest"), cfg
    ).first()
    return _run.validation_report(
        spark, extract, cleaned, kpis.daily_site_snapshot(cleaned), list(readiness["readiness_warnings"]), cfg
    )


# The daily run ---------------------------------------------------------------------------


def _run_daily(spark: SparkSession, tables_dir: str, out_root: str | None = None, **params) -> _run.RunResult:
    cfg = _config(spark, tables_dir, **params)
    return _run.run_daily(
        spark,
        _raw(spark, tables_dir, "case_extract"),
        _raw(spark, tables_dir, "agent_roster"),
        _raw(spark, tables_dir, "file_inventory"),
        _raw(spark, tables_dir, "extract_manifest"),
        out_root or job_folder(spark, "daily_kpi_run", "staging"),
        cfg,
    )


def daily_kpi_run_job(spark: SparkSession, tables_dir: str, out_root: str | None = None, **params) -> DataFrame:
    """The scheduled run; one row per written output with its row count."""
    result = _run_daily(spark, tables_dir, out_root, **params)
    return _run.outputs_frame(spark, result.row_counts)


def data_quality_audit_job(spark: SparkSession, tables_dir: str, out_root: str | None = None, **params) -> DataFrame:
    """The run's audit record, as written to its audit document."""
    result = _run_daily(spark, tables_dir, out_root, **params)
    return spark.createDataFrame([result.audit], _run.AUDIT_SCHEMA)


def publish_decision_job(spark: SparkSession, tables_dir: str, out_root: str | None = None, **params) -> DataFrame:
    """The run's publish decision, read back from the document written last."""
    result = _run_daily(spark, tables_dir, out_root, **params)
    return spark.read.schema(_run.DECISION_SCHEMA).json(f"{result.folder}/publish_decision")


def publish_if_allowed_job(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, destination: str | None = None, **params
) -> DataFrame:
    """Run, then publish the staged outputs to the destination only when allowed."""
    result = _run_daily(spark, tables_dir, out_root, **params)
    dest = destination or job_folder(spark, "daily_kpi_run", "published")
    return _run.published_frame(spark, _run.publish_if_allowed(spark, result.folder, dest))


# Alerts ----------------------------------------------------------------------------------


def _staged_enriched(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime, folder: str | None = None, capped: bool = False
) -> DataFrame:
    """The enriched table built once and staged, for jobs that read several KPI tables."""
    return materialize(_enriched(spark, tables_dir, as_of, capped), spark, "case_enriched", folder)


def _staged_cleaned(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    """The cleaned table built once and staged, for jobs that read it several times."""
    return cleaning.stage_cases(_extract(spark, tables_dir), _roster(spark, tables_dir), job_folder(spark, "stage"), as_of)[0]


def sla_alerts_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Critical red days and two-day yellow streaks."""
    return alerts.sla_alerts(kpis.sla_breach_kpi(_enriched(spark, tables_dir, as_of)))


def backlog_alerts_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Red open-case shares per site and channel segment."""
    return alerts.backlog_alerts(kpis.backlog_risk(_enriched(spark, tables_dir, as_of)))


def response_alerts_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """First-response alerts on realtime channels or on two consecutive days."""
    return alerts.response_alerts(kpis.first_response_trend(_enriched(spark, tables_dir, as_of)))


def complexity_alerts_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Complex-case share above 35% on two consecutive days."""
    return alerts.complexity_alerts(kpis.complexity_mix(_enriched(spark, tables_dir, as_of)))


def rank_drop_alerts_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    min_drop: int = RANK_DROP_MIN_DROP,
    max_mix_change: float = RANK_DROP_MAX_MIX_CHANGE,
) -> DataFrame:
    """Sharp peer-rank drops while the site's complexity mix is stable."""
    enriched = _staged_enriched(spark, tables_dir, as_of)
    return alerts.rank_drop_alerts(
        kpis.productivity_rank(enriched), kpis.complexity_mix(enriched), min_drop, max_mix_change
    )


def action_queue_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    min_drop: int = RANK_DROP_MIN_DROP,
    max_mix_change: float = RANK_DROP_MAX_MIX_CHANGE,
) -> DataFrame:
    """Every alert with its owner, action and response window, written as a table."""
    folder = job_folder(spark, "action_queue")
    enriched = _staged_enriched(spark, tables_dir, as_of, folder)
    mix = kpis.complexity_mix(enriched)
    queue = alerts.action_queue(
        alerts.sla_alerts(kpis.sla_breach_kpi(enriched)),
        alerts.response_alerts(kpis.first_response_trend(enriched)),
        alerts.backlog_alerts(kpis.backlog_risk(enriched)),
        alerts.complexity_alerts(mix),
        alerts.rank_drop_alerts(kpis.productivity_rank(enriched), mix, min_drop, max_mix_change),
        _raw(spark, tables_dir, "alert_playbook"),
    )
    path = f"{folder}/action_queue"
    write_parquet_table(queue, path)
    return spark.read.parquet(path)


def incident_log_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Runs of alert days as incidents, each notified once.

    A later call with the same ``folder`` notifies only what is new since.
    """
    queue = action_queue_job(spark, tables_dir, as_of)
    latest = kpis.daily_site_snapshot(_cleaned(spark, tables_dir, as_of)).agg(F.max("created_date"))
    return incidents.log_incidents(spark, folder or job_folder(spark, "incident_log"), incidents.incidents(queue, latest))


def alert_backtest_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of response-alert days followed by a red SLA day at the same site."""
    enriched = _staged_enriched(spark, tables_dir, as_of)
    return alerts.alert_backtest(
        alerts.response_alerts(kpis.first_response_trend(enriched)), kpis.sla_breach_kpi(enriched)
    )


def manager_panel_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Site manager's daily panel: SLA and backlog status, worst response signal, P1 mix."""
    cleaned = _staged_cleaned(spark, tables_dir, as_of)
    enriched = enrichment.enrich_cases(cleaned, _roster(spark, tables_dir), _thresholds(spark, tables_dir))
    return alerts.manager_panel(kpis.daily_site_snapshot(cleaned), kpis.first_response_trend(enriched))


# Analyst refresh -------------------------------------------------------------------------

ANALYST_TABLES = {
    "sla_breach_kpi": kpis.sla_breach_kpi,
    "first_response_trend": kpis.first_response_trend,
    "backlog_risk": kpis.backlog_risk,
    "productivity_rank": kpis.productivity_rank,
    "complexity_mix": kpis.complexity_mix,
}


def sql_kpi_refresh_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        out_root: str | None = None) -> DataFrame:
    """Build the enriched table once, then write the five analyst KPI tables from it."""
    folder = out_root or job_folder(spark, "sql_kpi_refresh")
    enriched = _staged_enriched(spark, tables_dir, as_of, folder, capped=True)
    enriched.createOrReplaceTempView("case_enriched")
    rows = []
    for name, build in ANALYST_TABLES.items():
        path = f"{folder}/{name}"
        write_parquet_table(build(enriched), path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count long")


# Streaming and current state -------------------------------------------------------------


def _stream_extract(spark: SparkSession, tables_dir: str, with_counts: bool, folder: str | None) -> tuple[str, str]:
    folder = folder or job_folder(spark, "stream_extract")
    landing, counts = f"{folder}/landing", f"{folder}/counts"
    query = streaming_ingest.start_extract_stream(
        spark,
        table_path(tables_dir, "case_extract"),
        landing,
        f"{folder}/checkpoint",
        counts=counts if with_counts else None,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return landing, counts


def stream_extract_ingest_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the extract into a deduplicated landing table with parsed timestamps.

    A later call with the same ``folder`` goes on from its checkpoint.
    """
    landing, _ = _stream_extract(spark, tables_dir, False, folder)
    return streaming_ingest.landed_table(spark, landing)


def stream_site_day_counts_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the extract and keep per-site daily case, open and breach counts current.

    A later call with the same ``folder`` goes on from its checkpoint.
    """
    _, counts = _stream_extract(spark, tables_dir, True, folder)
    return streaming_ingest.latest_counts(spark, counts)


def upsert_case_state_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the delivered extract into the current-state case table in ``folder``; a new one by default."""
    return case_state.upsert_cases(spark, folder or job_folder(spark, "case_state"), _extract(spark, tables_dir))


# Reviews ---------------------------------------------------------------------------------


def late_resend_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent and changed cases per delivery day."""
    return reviews.late_resend_profile(_extract(spark, tables_dir))


def site_day_revisions_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every revision of each site's daily counts, written as a table."""
    path = f"{folder or job_folder(spark, 'site_day_revisions')}/site_day_revisions"
    write_parquet_table(reviews.site_day_revisions(_extract(spark, tables_dir)), path)
    return spark.read.parquet(path)


def sla_flag_audit_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Delivered breach flags against breaches recomputed from times and targets."""
    return reviews.sla_flag_audit(_cleaned(spark, tables_dir, as_of))


def opening_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved cases with which each site opens a day."""
    return reviews.opening_queue(_extract(spark, tables_dir))


def outlier_rate_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handle times above the outlier cap per day and channel."""
    extract = _extract(spark, tables_dir)
    return reviews.outlier_rate_monitor(extract, cleaning.handle_cap(extract)[0])


def signal_frequency_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How often each status signal fires per site and month."""
    enriched = _staged_enriched(spark, tables_dir, as_of)
    return reviews.signal_frequency(kpis.sla_breach_kpi(enriched), kpis.first_response_trend(enriched), kpis.backlog_risk(enriched))


def weekday_staffing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case volume and handling hours by weekday, site and channel segment."""
    extract = _extract(spark, tables_dir)
    return reviews.weekday_staffing(extract, cleaning.handle_cap(extract)[0])


def repeat_contacts_job(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """How often a customer opens another case soon after one."""
    return reviews.repeat_contacts(_extract(spark, tables_dir), days)


def weekly_qa_sample_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """The weekly case sample per site for manual checks."""
    return reviews.weekly_qa_sample(_cleaned(spark, tables_dir, as_of), sample_size, seed)


def analyst_tables_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Publishes cases, agents and SLA thresholds as named tables and profiles their columns."""
    return analyst_tables.publish_analyst_tables(
        _cleaned(spark, tables_dir, as_of, capped=True), _roster(spark, tables_dir), _raw(spark, tables_dir, "sla_thresholds"),
        folder or job_folder(spark, "analyst_tables"),
    )


def signal_cutoff_curve_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Precision and recall of each status signal at every possible cut-off."""
    enriched = _staged_enriched(spark, tables_dir, as_of)
    return signal_checks.signal_cutoffs(kpis.sla_breach_kpi(enriched), kpis.backlog_risk(enriched), kpis.first_response_trend(enriched))


def response_shift_watch_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Lasting shifts in first-response time against each weekday's own level."""
    return signal_checks.response_shifts(kpis.first_response_trend(_enriched(spark, tables_dir, as_of)))


def format_drift_watch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text formats of the case feed, those never delivered before marked as new."""
    return format_watch.format_drift(_extract(spark, tables_dir))


# Staffing --------------------------------------------------------------------------------


def peak_handling_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cases that each site and channel segment handles at once, per day."""
    extract = _extract(spark, tables_dir)
    return workload.peak_handling_load(extract, cleaning.handle_cap(extract)[0])


def breach_watchlist_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 11, 28, 12), soon_hours: float = 4
) -> DataFrame:
    """Unresolved cases by when they breach their SLA, with the team to act."""
    return workload.breach_watchlist(_extract(spark, tables_dir), _roster(spark, tables_dir), as_of, soon_hours)


def volume_forecast_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """New cases per site over the last two weeks as forecast before; also writes the errors against a plain forecast."""
    folder = folder or job_folder(spark, "volume_forecast")
    snapshot = kpis.daily_site_snapshot(_cleaned(spark, tables_dir, as_of))
    forecast = materialize(workload.volume_forecast(materialize(snapshot, spark, "site_days")), spark, "forecast", folder)
    write_parquet_table(workload.forecast_errors(forecast), f"{folder}/forecast_errors")
    return forecast.drop("plain_cases")


# Tables kept over time --------------------------------------------------------------------


def incremental_site_days_job(spark: SparkSession, tables_dir: str, replay_dates: int = 28, folder: str | None = None) -> DataFrame:
    """The daily site snapshot after a first load and the last ``replay_dates`` deliveries, one at a time."""
    extract = _extract(spark, tables_dir)
    cap, _ = cleaning.handle_cap(extract)
    return site_day_table.replay_deliveries(extract, folder or job_folder(spark, "site_days"), cap, replay_dates)


def resolution_survival_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Median and 90th percentile of the time to resolution per site and priority, open cases taken into account."""
    return resolution_times.resolution_times(_extract(spark, tables_dir), as_of)


def rolling_handle_cap_job(spark: SparkSession, tables_dir: str, days: int = 28, folder: str | None = None) -> DataFrame:
    """The outlier cap of the last ``days`` days at each delivery day, from one stored summary a day."""
    summaries = materialize(rolling_cap.day_summaries(_extract(spark, tables_dir)), spark, "handle_time_summaries", folder)
    return rolling_cap.rolling_caps(summaries, days)

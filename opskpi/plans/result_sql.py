"""DuckDB SQL stating what the cleaning, enrichment and KPI jobs return.

The statements read views named like the delivered tables (``case_extract``,
``agent_roster``, ``sla_thresholds``, ...). They are an independent statement of the
rules, used by the tests to check the Spark jobs on the same tables. The open-case clock
is fixed at 2026-01-01 00:00:00, the default of the jobs.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

# A decimal numeral with optional sign, fraction, exponent and single underscores.
_D = "[0-9](?:_?[0-9])*"
_NUMERAL = rf"[+-]?(?:{_D}(?:\.(?:{_D})?)?|\.{_D})(?:[eE][+-]?{_D})?"


def numeric_sql(col: str) -> str:
    """Double value of numeral text, else NULL."""
    txt = f"replace(regexp_extract({col}, '^\\s*({_NUMERAL})\\s*$', 1), '_', '')"
    return f"(CASE WHEN {txt} <> '' THEN TRY_CAST({txt} AS DOUBLE) END)"


def int_sql(col: str) -> str:
    """Numeral text truncated toward zero to BIGINT, NULL outside 64 bits."""
    d = numeric_sql(col)
    return (
        f"(CASE WHEN {d} >= -9223372036854775808.0 AND {d} < 9223372036854775808.0 "
        f"THEN CAST(trunc({d}) AS BIGINT) END)"
    )


def ts_sql(col: str) -> str:
    """Mixed-style timestamp text as TIMESTAMP, NULL unless one of four styles matches whole."""
    p = f"regexp_extract_all({col}, '[0-9]+')"
    iso = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {p}[1]::INT, {p}[2]::INT, {p}[3]::INT, {{h}}, {{mi}}, {{s}})"

    def build(y, m, d, h, mi, s):
        return (
            f"(CASE WHEN {p}[{y}]::INT >= 1 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', "
            f"{p}[{y}]::INT, {p}[{m}]::INT, {p}[{d}]::INT, {h}, {mi}, {s}), '%Y-%m-%d %H:%M:%S') END)"
        )

    del iso
    return (
        "(CASE "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}\\s+[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN {build(1, 2, 3, f'{p}[4]::INT', f'{p}[5]::INT', f'{p}[6]::INT')} "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}\\s+[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN {build(3, 1, 2, f'{p}[4]::INT', f'{p}[5]::INT', '0')} "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}\\s+[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN {build(3, 2, 1, f'{p}[4]::INT', f'{p}[5]::INT', '0')} "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN {build(1, 2, 3, '0', '0', '0')} "
        "END)"
    )


def half_away_sql(num: str, den: str) -> str:
    """Integer num/den rounded half away from zero (den > 0)."""
    return f"(CASE WHEN {den} > 0 THEN sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) END)"


def pct2_sql(part: str, total: str) -> str:
    """100 * part / total rounded half away from zero to two places."""
    return f"({half_away_sql(f'10000 * ({part})', total)} / 100.0)"


def even2_sql(expr: str) -> str:
    """Double shown to two places (ties to even on the binary value)."""
    return f"CAST(printf('%.2f', CAST({expr} AS DOUBLE)) AS DOUBLE)"


KEPT_CTE = """kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, coalesce(created_at, '') ORDER BY ingest_seq) AS rn
    FROM case_extract) WHERE rn = 1)"""

P99_CTE = f"""hv AS (SELECT {int_sql('handle_seconds')} AS v FROM kept),
hvals AS (SELECT v FROM hv WHERE v IS NOT NULL),
hn AS (SELECT count(*) AS n FROM hvals),
hranked AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS pos FROM hvals),
p99 AS (
  SELECT coalesce((SELECT v FROM hranked, hn
                   WHERE pos = CAST(floor(0.99::DOUBLE * CAST(hn.n - 1 AS DOUBLE)) AS BIGINT)), 0) AS cap,
         (SELECT n FROM hn) AS n)"""

ROSTER_LATEST_CTE = """roster_latest AS (
  SELECT agent_id, team, manager FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY roster_seq DESC) AS rn FROM agent_roster)
  WHERE rn = 1 AND agent_id <> 'A999')"""

CLEANED_CTE = f"""{KEPT_CTE},
{P99_CTE},
{ROSTER_LATEST_CTE},
parsed AS (
  SELECT k.*, {ts_sql('k.created_at')} AS created_ts0, {ts_sql('k.resolved_at')} AS resolved_ts0,
         {int_sql('k.handle_seconds')} AS h
  FROM kept k),
cleaned AS (
  SELECT p.ingest_seq, p.case_id, p.customer_id, p.site_code, p.channel,
         CASE WHEN p.issue_type IS NULL OR p.issue_type = '' THEN 'unknown' ELSE p.issue_type END AS issue_type,
         p.priority, p.created_at, p.first_response_seconds, p.handle_seconds, p.resolved_at,
         p.sla_target_seconds, p.sla_breached,
         CASE WHEN p.agent_id IS NULL OR p.agent_id = '' THEN 'A999' ELSE p.agent_id END AS agent_id,
         p.source_file,
         p.created_ts0 AS created_ts,
         coalesce(p.resolved_ts0, {AS_OF}) AS resolved_ts,
         CASE WHEN p.created_ts0 IS NOT NULL AND coalesce(p.resolved_ts0, {AS_OF}) >= p.created_ts0
              THEN CAST(date_diff('second', p.created_ts0, coalesce(p.resolved_ts0, {AS_OF})) AS BIGINT) END
           AS resolution_seconds,
         CASE WHEN p.created_ts0 IS NOT NULL AND coalesce(p.resolved_ts0, {AS_OF}) >= p.created_ts0
              THEN 0 ELSE 1 END AS invalid_duration_flag,
         CASE WHEN p.resolved_ts0 IS NULL THEN 1 ELSE 0 END AS is_open_case,
         CASE WHEN p.h IS NOT NULL THEN least(p.h, (SELECT cap FROM p99)) END AS handle_seconds_capped,
         CASE WHEN r.agent_id IS NOT NULL THEN r.team ELSE 'unknown' END AS team,
         CASE WHEN r.agent_id IS NOT NULL AND coalesce(r.manager, '') <> '' THEN r.manager ELSE 'unknown' END AS manager
  FROM parsed p
  LEFT JOIN roster_latest r
    ON r.agent_id = CASE WHEN p.agent_id IS NULL OR p.agent_id = '' THEN 'A999' ELSE p.agent_id END)"""

ENRICHED_CTE = f"""{CLEANED_CTE},
enriched AS (
  SELECT c.ingest_seq, c.case_id, c.customer_id, c.site_code, c.channel, c.issue_type, c.priority,
         c.created_ts, c.resolved_ts,
         {numeric_sql('c.first_response_seconds')} AS first_response_seconds,
         CAST(c.handle_seconds_capped AS DOUBLE) AS handle_seconds_capped,
         {int_sql('c.sla_breached')} AS sla_breached,
         c.is_open_case, c.agent_id,
         coalesce(a.team, 'unknown') AS team,
         coalesce(a.manager, 'unknown') AS manager,
         coalesce({int_sql('a.tenure_months')}, 0) AS tenure_months,
         t.warn_threshold_pct, t.bad_threshold_pct,
         CASE WHEN c.priority = 'P1' THEN 'critical' WHEN c.priority = 'P2' THEN 'high' ELSE 'standard' END
           AS priority_segment,
         CASE WHEN c.channel IN ('chat', 'phone') THEN 'realtime' WHEN c.channel = 'email' THEN 'async'
              ELSE 'scheduled' END AS channel_segment,
         CASE WHEN coalesce({int_sql('a.tenure_months')}, 0) < 6 THEN 'new_hire'
              WHEN coalesce({int_sql('a.tenure_months')}, 0) < 18 THEN 'mid_tenure' ELSE 'senior' END
           AS tenure_segment
  FROM cleaned c
  LEFT JOIN agent_roster a ON a.agent_id = c.agent_id
  LEFT JOIN sla_thresholds t
    ON t.site_code = c.site_code AND t.priority = c.priority
   AND CAST(c.created_ts AS DATE) BETWEEN t.effective_start_dt AND coalesce(t.effective_end_dt, DATE '2999-12-31'))"""

DEDUPED_EXTRACT_SQL = f"""WITH {KEPT_CTE}
SELECT * FROM kept"""

PARSED_TIMESTAMPS_SQL = f"""SELECT ingest_seq, {ts_sql('created_at')} AS created_ts, {ts_sql('resolved_at')} AS resolved_ts
FROM case_extract"""

COERCED_INTEGERS_SQL = f"""SELECT ingest_seq,
  {int_sql('first_response_seconds')} AS first_response_seconds,
  {int_sql('handle_seconds')} AS handle_seconds,
  {int_sql('sla_target_seconds')} AS sla_target_seconds,
  {int_sql('sla_breached')} AS sla_breached
FROM case_extract"""

HANDLE_P99_SQL = f"""WITH {KEPT_CTE},
{P99_CTE}
SELECT cap AS p99_handle_seconds, n AS n_values FROM p99"""

CLEANED_CASES_SQL = f"""WITH {CLEANED_CTE}
SELECT * FROM cleaned"""

RESOLUTION_DURATION_SQL = f"""WITH {CLEANED_CTE}
SELECT ingest_seq, created_ts, resolved_ts, is_open_case, resolution_seconds, invalid_duration_flag FROM cleaned"""

CAPPED_HANDLE_SQL = f"""WITH {CLEANED_CTE}
SELECT ingest_seq, {int_sql('handle_seconds')} AS handle_seconds, handle_seconds_capped FROM cleaned"""

ROSTER_LOOKUP_SQL = f"""WITH {CLEANED_CTE}
SELECT ingest_seq, agent_id, team, manager FROM cleaned"""

RAW_AUDIT_SQL = f"""WITH {KEPT_CTE}
SELECT count(*) AS raw_case_rows,
  count(*) FILTER (WHERE resolved_at IS NULL OR resolved_at = '') AS raw_case_missing_resolved,
  count(*) FILTER (WHERE agent_id IS NULL OR agent_id = '') AS raw_case_missing_agent,
  count(*) - (SELECT count(*) FROM kept) AS raw_case_duplicates
FROM case_extract"""

CLEAN_AUDIT_SQL = f"""WITH {CLEANED_CTE}
SELECT count(*) AS clean_case_rows,
  count(*) FILTER (WHERE resolution_seconds IS NULL) AS clean_missing_resolution_seconds,
  count(*) FILTER (WHERE invalid_duration_flag = 1) AS clean_invalid_duration_flag,
  count(*) FILTER (WHERE is_open_case = 1) AS open_case_count
FROM cleaned"""

SNAPSHOT_BODY = f"""snap_g AS (
  SELECT CAST(created_ts AS DATE) AS created_date, site_code, count(*) AS n,
    count(*) FILTER (WHERE priority = 'P1') AS p1,
    coalesce(sum(coalesce({int_sql('sla_breached')}, 0)), 0) AS br,
    sum(handle_seconds_capped) AS hs, count(handle_seconds_capped) AS hn,
    sum({int_sql('first_response_seconds')}) AS fs, count({int_sql('first_response_seconds')}) AS fn,
    sum(is_open_case) AS op
  FROM cleaned WHERE created_ts IS NOT NULL GROUP BY 1, 2),
snap AS (
  SELECT created_date, site_code, n AS total_cases,
    {even2_sql('100 * p1 / n')} AS p1_case_mix_pct,
    {even2_sql('100 * br / n')} AS sla_breach_pct,
    CASE WHEN 100 * br / n >= 12 THEN 'red' WHEN 100 * br / n >= 8 THEN 'yellow' ELSE 'green' END AS sla_status,
    CASE WHEN hn > 0 THEN {even2_sql('hs / hn')} END AS avg_handle_seconds,
    CASE WHEN fn > 0 THEN {even2_sql('fs / fn')} END AS avg_first_response_seconds,
    CAST(op AS BIGINT) AS open_cases,
    {even2_sql('100 * op / n')} AS open_case_pct,
    CASE WHEN 100 * op / n >= 18 THEN 'red' WHEN 100 * op / n >= 10 THEN 'yellow' ELSE 'green' END AS backlog_status
  FROM snap_g)"""

DAILY_SITE_SNAPSHOT_SQL = f"""WITH {CLEANED_CTE},
{SNAPSHOT_BODY}
SELECT * FROM snap"""

AGENT_DAILY_PRODUCTIVITY_SQL = f"""WITH {CLEANED_CTE},
ag_g AS (
  SELECT CAST(created_ts AS DATE) AS created_date, agent_id, team, manager, count(*) AS n,
    sum(handle_seconds_capped) AS hs, count(handle_seconds_capped) AS hn,
    coalesce(sum(coalesce({int_sql('sla_breached')}, 0)), 0) AS br
  FROM cleaned WHERE created_ts IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT created_date, agent_id, team, manager, n AS handled_cases,
  CASE WHEN hn > 0 THEN {even2_sql('hs / hn')} END AS avg_handle_seconds,
  {even2_sql('100 * br / n')} AS sla_breach_pct
FROM ag_g"""

WEEKLY_SLA_STABILITY_SQL = f"""WITH {CLEANED_CTE},
wk_w AS (
  SELECT site_code, CAST(date_trunc('week', created_ts) AS DATE) AS week_start, count(*) AS total_cases,
    count(*) FILTER (WHERE {int_sql('sla_breached')} = 1) AS breached_cases
  FROM cleaned WHERE created_ts IS NOT NULL GROUP BY 1, 2),
wk_h AS (SELECT *, {half_away_sql('10000 * breached_cases', 'total_cases')} AS pct_h FROM wk_w)
SELECT a.site_code, a.week_start, a.total_cases, a.breached_cases, a.pct_h / 100.0 AS sla_breach_pct,
  (a.pct_h - b.pct_h) / 100.0 AS wow_change_pct_points
FROM wk_h a LEFT JOIN wk_h b ON b.site_code IS NOT DISTINCT FROM a.site_code AND b.week_start = a.week_start - INTERVAL 7 DAY"""

THRESHOLD_MATCHES_SQL = f"""WITH {CLEANED_CTE}
SELECT c.ingest_seq, c.case_id, c.site_code, c.priority, CAST(c.created_ts AS DATE) AS created_date,
  t.threshold_id, t.warn_threshold_pct, t.bad_threshold_pct
FROM cleaned c LEFT JOIN sla_thresholds t
  ON t.site_code = c.site_code AND t.priority = c.priority
 AND CAST(c.created_ts AS DATE) BETWEEN t.effective_start_dt AND coalesce(t.effective_end_dt, DATE '2999-12-31')"""

ENRICHED_CASES_SQL = f"""WITH {ENRICHED_CTE}
SELECT * FROM enriched"""

SLA_BODY = f"""sla_g AS (
  SELECT CAST(created_ts AS DATE) AS report_date, site_code, priority_segment, count(*) AS total_cases,
    count(*) FILTER (WHERE sla_breached = 1) AS br,
    max(coalesce(warn_threshold_pct, 8)) AS w, max(coalesce(bad_threshold_pct, 12)) AS b
  FROM enriched GROUP BY 1, 2, 3),
sla AS (
  SELECT report_date, site_code, priority_segment, total_cases, {pct2_sql('br', 'total_cases')} AS sla_breach_pct,
    CASE WHEN {pct2_sql('br', 'total_cases')} >= b THEN 'red'
         WHEN {pct2_sql('br', 'total_cases')} >= w THEN 'yellow' ELSE 'green' END AS sla_status
  FROM sla_g)"""

TREND_BODY = f"""frt_g AS (
  SELECT CAST(created_ts AS DATE) AS report_date, site_code, channel_segment,
    sum(CAST(round(first_response_seconds * 1000000) AS BIGINT)) AS su, count(*) AS n
  FROM enriched WHERE first_response_seconds IS NOT NULL GROUP BY 1, 2, 3),
frt_a AS (SELECT *, {half_away_sql('su', 'n * 10000')} AS avg_h FROM frt_g),
frt_m AS (
  SELECT *,
    sum(avg_h) OVER w7 AS s7, count(avg_h) OVER w7 AS c7,
    avg_h - lag(avg_h) OVER w1 AS delta_h
  FROM frt_a
  WINDOW w7 AS (PARTITION BY site_code, channel_segment ORDER BY report_date ASC NULLS LAST
                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY site_code, channel_segment ORDER BY report_date ASC NULLS LAST)),
frt_r AS (SELECT *, {half_away_sql('s7', 'c7')} AS ma_h FROM frt_m),
trend AS (
  SELECT report_date, site_code, channel_segment, avg_h / 100.0 AS avg_frt_sec, ma_h / 100.0 AS frt_7d_ma,
    delta_h / 100.0 AS frt_day_delta_sec,
    CASE WHEN avg_h * 100 > ma_h * 120 THEN 'alert' WHEN avg_h * 100 > ma_h * 110 THEN 'watch' ELSE 'normal' END
      AS frt_signal
  FROM frt_r)"""

BACKLOG_BODY = f"""bl_g AS (
  SELECT CAST(created_ts AS DATE) AS report_date, site_code, channel_segment, priority_segment,
    count(*) AS total_cases, count(*) FILTER (WHERE is_open_case = 1) AS open_cases
  FROM enriched GROUP BY 1, 2, 3, 4),
backlog AS (
  SELECT *, {pct2_sql('open_cases', 'total_cases')} AS open_case_pct,
    CASE WHEN {pct2_sql('open_cases', 'total_cases')} >= 18 THEN 'red'
         WHEN {pct2_sql('open_cases', 'total_cases')} >= 10 THEN 'yellow' ELSE 'green' END AS backlog_status
  FROM bl_g)"""

RANK_BODY = f"""pr_g AS (
  SELECT CAST(created_ts AS DATE) AS report_date, site_code, team, tenure_segment, agent_id,
    count(*) AS handled_cases, sum(CAST(handle_seconds_capped AS BIGINT)) AS hs,
    count(handle_seconds_capped) AS hn, count(*) FILTER (WHERE sla_breached = 1) AS br
  FROM enriched GROUP BY 1, 2, 3, 4, 5),
prank AS (
  SELECT report_date, site_code, team, tenure_segment, agent_id, handled_cases,
    {half_away_sql('100 * hs', 'hn')} / 100.0 AS avg_handle_sec,
    {pct2_sql('br', 'handled_cases')} AS sla_breach_pct,
    CAST(dense_rank() OVER (PARTITION BY report_date, site_code, team ORDER BY handled_cases DESC) AS BIGINT)
      AS handled_rank_in_team_site
  FROM pr_g)"""

MIX_BODY = f"""mix_g AS (
  SELECT CAST(created_ts AS DATE) AS report_date, site_code,
    CASE WHEN issue_type IN ('payment', 'account') OR priority_segment = 'critical' THEN 'complex'
         WHEN issue_type IN ('refund', 'delivery_delay') THEN 'medium' ELSE 'simple' END AS case_complexity,
    count(*) AS case_count
  FROM enriched GROUP BY 1, 2, 3),
mix AS (
  SELECT report_date, site_code, case_complexity, case_count,
    {pct2_sql('case_count', 'sum(case_count) OVER (PARTITION BY report_date, site_code)')} AS pct_of_site_day
  FROM mix_g)"""

SLA_BREACH_KPI_SQL = f"""WITH {ENRICHED_CTE},
{SLA_BODY}
SELECT * FROM sla"""

FIRST_RESPONSE_TREND_SQL = f"""WITH {ENRICHED_CTE},
{TREND_BODY}
SELECT * FROM trend"""

BACKLOG_RISK_SQL = f"""WITH {ENRICHED_CTE},
{BACKLOG_BODY}
SELECT * FROM backlog"""

PRODUCTIVITY_RANK_SQL = f"""WITH {ENRICHED_CTE},
{RANK_BODY}
SELECT * FROM prank"""

COMPLEXITY_MIX_SQL = f"""WITH {ENRICHED_CTE},
{MIX_BODY}
SELECT * FROM mix"""

THRESHOLD_OVERLAPS_SQL = """SELECT a.threshold_id AS threshold_id_a, b.threshold_id AS threshold_id_b, a.site_code, a.priority,
  greatest(a.effective_start_dt, b.effective_start_dt) AS overlap_start,
  least(coalesce(a.effective_end_dt, DATE '2999-12-31'), coalesce(b.effective_end_dt, DATE '2999-12-31')) AS overlap_end
FROM sla_thresholds a JOIN sla_thresholds b
  ON a.site_code = b.site_code AND a.priority = b.priority AND a.threshold_id < b.threshold_id
 AND a.effective_start_dt <= coalesce(b.effective_end_dt, DATE '2999-12-31')
 AND b.effective_start_dt <= coalesce(a.effective_end_dt, DATE '2999-12-31')"""

AGENT_MAPPING_CHECK_SQL = f"""WITH {CLEANED_CTE}
SELECT agent_id, count(*) AS case_rows, count(created_ts) AS dated_case_rows
FROM cleaned
WHERE agent_id = 'A999' OR agent_id NOT IN (SELECT agent_id FROM agent_roster)
GROUP BY agent_id"""

# Query name -> statement, for every job whose result the SQL states exactly.
STATEMENTS = {
    "dedupe_extract": DEDUPED_EXTRACT_SQL,
    "normalize_timestamps": PARSED_TIMESTAMPS_SQL,
    "coerce_integers": COERCED_INTEGERS_SQL,
    "resolution_duration": RESOLUTION_DURATION_SQL,
    "handle_p99": HANDLE_P99_SQL,
    "cap_outliers": CAPPED_HANDLE_SQL,
    "roster_lookup": ROSTER_LOOKUP_SQL,
    "clean_cases": CLEANED_CASES_SQL,
    "raw_audit": RAW_AUDIT_SQL,
    "clean_audit": CLEAN_AUDIT_SQL,
    "agent_mapping_check": AGENT_MAPPING_CHECK_SQL,
    "join_effective_thresholds": THRESHOLD_MATCHES_SQL,
    "enrich_cases": ENRICHED_CASES_SQL,
    "threshold_overlaps": THRESHOLD_OVERLAPS_SQL,
    "daily_site_snapshot": DAILY_SITE_SNAPSHOT_SQL,
    "agent_daily_productivity": AGENT_DAILY_PRODUCTIVITY_SQL,
    "weekly_sla_stability": WEEKLY_SLA_STABILITY_SQL,
    "sla_breach_kpi": SLA_BREACH_KPI_SQL,
    "first_response_trend": FIRST_RESPONSE_TREND_SQL,
    "backlog_risk": BACKLOG_RISK_SQL,
    "productivity_rank": PRODUCTIVITY_RANK_SQL,
    "complexity_mix": COMPLEXITY_MIX_SQL,
}


SLA_ALERTS_SQL = f"""WITH {ENRICHED_CTE},
{SLA_BODY},
sla_d AS (SELECT *, lag(report_date) OVER w AS prev_date, lag(sla_status) OVER w AS prev_status
      FROM sla WHERE report_date IS NOT NULL
      WINDOW w AS (PARTITION BY site_code, priority_segment ORDER BY report_date))
SELECT report_date AS alert_date, site_code, priority_segment, 'p1_red' AS rule, sla_breach_pct
FROM sla_d WHERE priority_segment = 'critical' AND sla_status = 'red'
UNION ALL
SELECT report_date, site_code, priority_segment, 'two_day_yellow', sla_breach_pct
FROM sla_d WHERE sla_status = 'yellow' AND prev_status = 'yellow' AND report_date - prev_date = 1"""

BACKLOG_ALERTS_SQL = f"""WITH {ENRICHED_CTE},
{BACKLOG_BODY},
bl_s AS (SELECT report_date, site_code, channel_segment, sum(total_cases) AS total_cases, sum(open_cases) AS open_cases
      FROM backlog WHERE report_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT report_date AS alert_date, site_code, channel_segment, CAST(total_cases AS BIGINT) AS total_cases,
  CAST(open_cases AS BIGINT) AS open_cases, {pct2_sql('open_cases', 'total_cases')} AS open_case_pct,
  channel_segment = 'realtime' AS is_realtime
FROM bl_s WHERE {half_away_sql('10000 * open_cases', 'total_cases')} >= 1800"""

RESPONSE_ALERT_BODY = """ra AS (SELECT *, lag(report_date) OVER (PARTITION BY site_code, channel_segment ORDER BY report_date) AS prev_date
      FROM trend WHERE report_date IS NOT NULL AND frt_signal = 'alert'),
response AS (
  SELECT report_date AS alert_date, site_code, channel_segment, 'realtime_day' AS rule, avg_frt_sec, frt_7d_ma
  FROM ra WHERE channel_segment = 'realtime'
  UNION ALL
  SELECT report_date, site_code, channel_segment, 'two_day', avg_frt_sec, frt_7d_ma
  FROM ra WHERE report_date - prev_date = 1)"""

RESPONSE_ALERTS_SQL = f"""WITH {ENRICHED_CTE},
{TREND_BODY},
{RESPONSE_ALERT_BODY}
SELECT * FROM response"""

COMPLEXITY_ALERTS_SQL = f"""WITH {ENRICHED_CTE},
{MIX_BODY},
cx AS (SELECT *, lag(report_date) OVER w AS prev_date, lag(pct_of_site_day) OVER w AS prev_pct
      FROM mix WHERE report_date IS NOT NULL AND case_complexity = 'complex'
      WINDOW w AS (PARTITION BY site_code ORDER BY report_date))
SELECT report_date AS alert_date, site_code, pct_of_site_day AS complex_pct, prev_pct AS prev_complex_pct
FROM cx WHERE report_date - prev_date = 1 AND pct_of_site_day > 35 AND prev_pct > 35"""

ALERT_BACKTEST_SQL = f"""WITH {ENRICHED_CTE},
{TREND_BODY},
{SLA_BODY},
{RESPONSE_ALERT_BODY},
days AS (SELECT DISTINCT rule, alert_date, site_code FROM response),
red AS (SELECT DISTINCT site_code, report_date FROM sla WHERE report_date IS NOT NULL AND sla_status = 'red')
SELECT rule, count(*) AS alert_days, count(red.report_date) AS followed_by_red,
  count(red.report_date) / count(*) AS precision
FROM days LEFT JOIN red ON red.site_code IS NOT DISTINCT FROM days.site_code
  AND red.report_date = days.alert_date + 1
GROUP BY rule"""

MANAGER_PANEL_SQL = f"""WITH {ENRICHED_CTE},
{TREND_BODY},
{SNAPSHOT_BODY},
worst AS (SELECT report_date, site_code,
        max(CASE frt_signal WHEN 'alert' THEN 2 WHEN 'watch' THEN 1 WHEN 'normal' THEN 0 END) AS sev
      FROM trend WHERE report_date IS NOT NULL GROUP BY 1, 2)
SELECT s.created_date, s.site_code, s.sla_status, s.backlog_status,
  CASE w.sev WHEN 2 THEN 'alert' WHEN 1 THEN 'watch' WHEN 0 THEN 'normal' END AS frt_signal, s.p1_case_mix_pct
FROM snap s LEFT JOIN worst w ON w.report_date = s.created_date AND w.site_code IS NOT DISTINCT FROM s.site_code"""

READ_MANIFESTS_SQL = """SELECT file_path,
  CASE WHEN json_valid(manifest_json) AND json_type(manifest_json) = 'OBJECT'
       THEN json_extract_string(manifest_json, '$.generated_at_utc') END AS generated_at_utc,
  CASE WHEN json_valid(manifest_json) AND json_type(manifest_json, '$.expected_case_rows') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(manifest_json, '$.expected_case_rows') AS BIGINT) END AS expected_case_rows,
  CASE WHEN json_valid(manifest_json) AND json_type(manifest_json) = 'OBJECT'
       THEN json_extract_string(manifest_json, '$.notes') END AS notes
FROM extract_manifest"""

PARTIAL_ARRIVAL_SQL = f"""WITH m AS ({READ_MANIFESTS_SQL}),
e AS (SELECT file_path, max(expected_case_rows) AS expected_case_rows FROM m
      WHERE expected_case_rows IS NOT NULL GROUP BY 1),
r AS (SELECT source_file, count(*) AS n FROM case_extract GROUP BY 1)
SELECT e.file_path, e.expected_case_rows, coalesce(r.n, 0) AS received_rows,
  CASE WHEN coalesce(r.n, 0) < 0.90::DOUBLE * e.expected_case_rows THEN 'WARN' ELSE 'PASS' END AS status
FROM e LEFT JOIN r ON r.source_file = e.file_path"""

MIN_VOLUME_SQL = """SELECT count(*) AS raw_rows, CASE WHEN count(*) < 1500 THEN 'WARN' ELSE 'PASS' END AS status
FROM case_extract HAVING (SELECT count(*) FROM extract_manifest) = 0"""

INPUTS_PRESENT_SQL = """SELECT f.feed, count(i.file_path) AS files,
  CASE WHEN count(i.file_path) = 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (VALUES ('cases', 0), ('agents', 1)) f(feed, o) LEFT JOIN file_inventory i ON i.feed = f.feed
GROUP BY f.feed, f.o"""

NON_EMPTY_SQL = """SELECT 'case_extract' AS table_name, count(*) AS row_count,
  CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM case_extract
UNION ALL
SELECT 'agent_roster', count(*), CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END FROM agent_roster"""

NON_NEGATIVE_HANDLE_SQL = f"""WITH {CLEANED_CTE}
SELECT count(*) FILTER (WHERE handle_seconds_capped < 0) AS negative_rows,
  CASE WHEN count(*) FILTER (WHERE handle_seconds_capped < 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM cleaned"""

PCT_RANGE_SQL = f"""WITH {CLEANED_CTE},
{SNAPSHOT_BODY}
SELECT count(*) FILTER (WHERE sla_breach_pct IS NULL OR isnan(sla_breach_pct) OR sla_breach_pct < 0
                        OR sla_breach_pct > 100 OR open_case_pct IS NULL OR isnan(open_case_pct)
                        OR open_case_pct < 0 OR open_case_pct > 100) AS bad_rows,
  CASE WHEN count(*) FILTER (WHERE sla_breach_pct IS NULL OR isnan(sla_breach_pct) OR sla_breach_pct < 0
                        OR sla_breach_pct > 100 OR open_case_pct IS NULL OR isnan(open_case_pct)
                        OR open_case_pct < 0 OR open_case_pct > 100) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM snap"""

ROW_COUNT_SQL = f"""WITH {KEPT_CTE}
SELECT (SELECT count(*) FROM case_extract) AS raw_case_rows, (SELECT count(*) FROM kept) AS clean_case_rows,
  CASE WHEN (SELECT count(*) FROM kept) > (SELECT count(*) FROM case_extract) THEN 'FAIL' ELSE 'PASS' END AS status"""

CREATED_NULL_RATE_SQL = f"""WITH {CLEANED_CTE}
SELECT coalesce(count(*) FILTER (WHERE created_ts IS NULL) / nullif(count(*), 0), 0.0) AS null_rate,
  CASE WHEN coalesce(count(*) FILTER (WHERE created_ts IS NULL) / nullif(count(*), 0), 0.0) > 0.02
       THEN 'WARN' ELSE 'PASS' END AS status
FROM cleaned"""

STREAMED_LANDING_SQL = f"""WITH {KEPT_CTE}
SELECT *, {ts_sql('created_at')} AS created_ts, {ts_sql('resolved_at')} AS resolved_ts FROM kept"""

STREAMED_DAY_COUNTS_SQL = f"""WITH {KEPT_CTE},
p AS (SELECT *, {ts_sql('created_at')} AS c, {ts_sql('resolved_at')} AS r FROM kept)
SELECT CAST(c AS DATE) AS created_date, site_code, count(*) AS total_cases,
  count(*) FILTER (WHERE r IS NULL) AS open_cases,
  CAST(coalesce(sum(coalesce({int_sql('sla_breached')}, 0)), 0) AS BIGINT) AS breached
FROM p WHERE c IS NOT NULL GROUP BY 1, 2"""

CURRENT_CASE_STATE_SQL = """SELECT case_id, ingest_seq, customer_id, site_code, channel, issue_type, priority, created_at,
  first_response_seconds, handle_seconds, resolved_at, sla_target_seconds, sla_breached, agent_id, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY ingest_seq DESC) AS rn FROM case_extract)
WHERE rn = 1"""

CASE_EXTRACT_SQL = "SELECT * FROM case_extract"
AGENT_ROSTER_SQL = "SELECT * FROM agent_roster"

STATEMENTS.update(
    {
        "sla_alerts": SLA_ALERTS_SQL,
        "backlog_alerts": BACKLOG_ALERTS_SQL,
        "response_alerts": RESPONSE_ALERTS_SQL,
        "complexity_alerts": COMPLEXITY_ALERTS_SQL,
        "alert_backtest": ALERT_BACKTEST_SQL,
        "manager_panel": MANAGER_PANEL_SQL,
        "read_manifests": READ_MANIFESTS_SQL,
        "check_partial_arrival": PARTIAL_ARRIVAL_SQL,
        "check_min_volume": MIN_VOLUME_SQL,
        "check_inputs_present": INPUTS_PRESENT_SQL,
        "check_non_empty": NON_EMPTY_SQL,
        "check_non_negative_handle": NON_NEGATIVE_HANDLE_SQL,
        "check_pct_range": PCT_RANGE_SQL,
        "check_row_count": ROW_COUNT_SQL,
        "check_created_null_rate": CREATED_NULL_RATE_SQL,
        "stream_extract_ingest": STREAMED_LANDING_SQL,
        "stream_site_day_counts": STREAMED_DAY_COUNTS_SQL,
        "upsert_case_state": CURRENT_CASE_STATE_SQL,
        "read_case_extract": CASE_EXTRACT_SQL,
        "read_agent_roster": AGENT_ROSTER_SQL,
    }
)

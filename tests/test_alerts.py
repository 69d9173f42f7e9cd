"""Alert rules on KPI rows built here: streaks need consecutive calendar days."""

from __future__ import annotations

import datetime as dt

from opskpi.plans import alerts

D = dt.date(2025, 10, 1)


def day(n: int) -> dt.date:
    return D + dt.timedelta(days=n)


SLA_SCHEMA = "report_date date, site_code string, priority_segment string, total_cases long, sla_breach_pct double, sla_status string"


def test_sla_alerts_red_critical_and_yellow_streaks(spark):
    rows = [
        (day(0), "S1", "critical", 10, 20.0, "red"),
        (day(0), "S1", "high", 10, 9.0, "yellow"),
        (day(1), "S1", "high", 10, 9.5, "yellow"),
        (day(3), "S1", "high", 10, 9.0, "yellow"),
        (day(3), "S1", "standard", 10, 13.0, "red"),
        (None, "S1", "critical", 3, 50.0, "red"),
    ]
    got = sorted(tuple(r) for r in alerts.sla_alerts(spark.createDataFrame(rows, SLA_SCHEMA)).collect())
    assert got == [(day(0), "S1", "critical", "p1_red", 20.0), (day(1), "S1", "high", "two_day_yellow", 9.5)]


def test_response_alerts_realtime_and_two_day(spark):
    schema = ("report_date date, site_code string, channel_segment string, avg_frt_sec double, frt_7d_ma double, "
              "frt_day_delta_sec double, frt_signal string")
    rows = [
        (day(0), "S1", "async", 300.0, 200.0, None, "alert"),
        (day(1), "S1", "async", 310.0, 220.0, 10.0, "alert"),
        (day(3), "S1", "async", 330.0, 230.0, 20.0, "alert"),
        (day(0), "S1", "realtime", 100.0, 80.0, None, "alert"),
        (day(1), "S1", "realtime", 90.0, 85.0, -10.0, "normal"),
    ]
    got = sorted(r["rule"] + str(r["alert_date"]) + r["channel_segment"]
                 for r in alerts.response_alerts(spark.createDataFrame(rows, schema)).collect())
    assert got == [f"realtime_day{day(0)}realtime", f"two_day{day(1)}async"]


def test_complexity_and_backlog_alerts(spark):
    mix = spark.createDataFrame(
        [(day(0), "S1", "complex", 4, 40.0), (day(1), "S1", "complex", 4, 36.0), (day(2), "S1", "complex", 1, 35.0),
         (day(4), "S1", "complex", 5, 50.0), (day(5), "S1", "complex", 5, 50.0)],
        "report_date date, site_code string, case_complexity string, case_count long, pct_of_site_day double",
    )
    got = sorted((r["alert_date"], r["complex_pct"], r["prev_complex_pct"]) for r in alerts.complexity_alerts(mix).collect())
    assert got == [(day(1), 36.0, 40.0), (day(5), 50.0, 50.0)]
    backlog = spark.createDataFrame(
        [(day(0), "S1", "realtime", "high", 10, 1, 10.0, "yellow"), (day(0), "S1", "realtime", "critical", 1, 1, 100.0, "red"),
         (day(0), "S1", "async", "high", 100, 17, 17.0, "yellow")],
        "report_date date, site_code string, channel_segment string, priority_segment string, total_cases long, "
        "open_cases long, open_case_pct double, backlog_status string",
    )
    got = [tuple(r) for r in alerts.backlog_alerts(backlog).collect()]
    assert got == [(day(0), "S1", "realtime", 11, 2, 18.18, True)]


def test_rank_drop_with_stable_mix_and_action_queue(spark, sf0001):
    rank = spark.createDataFrame(
        [(day(0), "S1", "T", "senior", "A1", 9, 1), (day(1), "S1", "T", "senior", "A1", 2, 4),
         (day(0), "S1", "T", "senior", "A2", 5, 2), (day(2), "S1", "T", "senior", "A2", 1, 6)],
        "report_date date, site_code string, team string, tenure_segment string, agent_id string, handled_cases long, "
        "handled_rank_in_team_site long",
    )
    mix = spark.createDataFrame([(day(0), "S1", "complex", 3, 30.0), (day(1), "S1", "complex", 3, 32.5)],
                                "report_date date, site_code string, case_complexity string, case_count long, pct_of_site_day double")
    drops = alerts.rank_drop_alerts(rank, mix, min_drop=3, max_mix_change=5.0)
    assert [tuple(r) for r in drops.collect()] == [(day(1), "S1", "T", "senior", "A1", 1, 4, 2.5)]
    assert alerts.rank_drop_alerts(rank, mix, min_drop=3, max_mix_change=2.0).count() == 0
    playbook = spark.read.parquet(f"{sf0001}/alert_playbook.parquet")
    empty_sla = spark.createDataFrame([], "alert_date date, site_code string, priority_segment string, rule string, sla_breach_pct double")
    empty_resp = spark.createDataFrame([], "alert_date date, site_code string, channel_segment string, rule string, avg_frt_sec double, frt_7d_ma double")
    empty_backlog = spark.createDataFrame([], "alert_date date, site_code string, channel_segment string, total_cases long, open_cases long, open_case_pct double, is_realtime boolean")
    empty_cx = spark.createDataFrame([], "alert_date date, site_code string, complex_pct double, prev_complex_pct double")
    queue = alerts.action_queue(empty_sla, empty_resp, empty_backlog, empty_cx, drops, playbook).collect()
    assert len(queue) == 1 and queue[0]["alert_type"] == "rank_drop" and queue[0]["segment"] == "A1"
    assert queue[0]["owner_role"] is not None and queue[0]["response_max_minutes"] is not None


def test_backtest_and_manager_panel(spark):
    response = spark.createDataFrame(
        [(day(0), "S1", "realtime", "realtime_day", 1.0, 1.0), (day(0), "S1", "async", "realtime_day", 1.0, 1.0),
         (day(2), "S1", "realtime", "two_day", 1.0, 1.0)],
        "alert_date date, site_code string, channel_segment string, rule string, avg_frt_sec double, frt_7d_ma double",
    )
    sla = spark.createDataFrame([(day(1), "S1", "high", 5, 20.0, "red"), (day(3), "S1", "high", 5, 0.0, "green")], SLA_SCHEMA)
    got = sorted(tuple(r) for r in alerts.alert_backtest(response, sla).collect())
    assert got == [("realtime_day", 1, 1, 1.0), ("two_day", 1, 0, 0.0)]
    snapshot = spark.createDataFrame([(day(0), "S1", "red", "green", 12.5), (day(1), "S1", "green", "green", 0.0)],
                                     "created_date date, site_code string, sla_status string, backlog_status string, p1_case_mix_pct double")
    trend = spark.createDataFrame(
        [(day(0), "S1", "async", "watch"), (day(0), "S1", "realtime", "normal"), (None, "S1", "async", "alert")],
        "report_date date, site_code string, channel_segment string, frt_signal string",
    )
    got = sorted((r["created_date"], r["frt_signal"]) for r in alerts.manager_panel(snapshot, trend).collect())
    assert got == [(day(0), "watch"), (day(1), None)]

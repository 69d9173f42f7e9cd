"""Peak load, breach watchlist, volume forecast, text formats and incidents against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.functions.numbers import truncated_long
from opskpi.plans import incidents, kpis, workload

from .plans import plan_text
from .test_reviews import DAY, as_set, latest, lines, tables

__all__ = ["lines", "tables"]


def whole_numbers(spark, tables):
    """The numbers of each line, by arrival."""
    return {r.ingest_seq: r for r in jobs.coerce_integers_job(spark, tables).collect()}


def test_peak_handling_load(spark, tables, lines):
    numbers, cap = whole_numbers(spark, tables), jobs.handle_p99_job(spark, tables).first()[0]
    segments, handled = {"chat": "realtime", "phone": "realtime", "email": "async"}, defaultdict(list)
    total = 0
    for r in latest(lines):
        n = numbers[r["ingest_seq"]]
        if not r["created"] or ":" not in r["created_at"] or (n.handle_seconds or 0) <= 0:
            continue
        start = r["created"] + dt.timedelta(seconds=max(n.first_response_seconds or 0, 0))
        end = start + dt.timedelta(seconds=min(n.handle_seconds, cap))
        total += min(n.handle_seconds, cap)
        while start < end:
            midnight = dt.datetime.combine(start.date() + DAY, dt.time())
            handled[r["site_code"], segments.get(r["channel"], "scheduled"), start.date()].append((start, min(end, midnight)))
            start = min(end, midnight)
    expected = set()
    for key, spans in handled.items():
        at_once = {start: sum(a <= start < b for a, b in spans) for start, _ in spans}
        peak = max(at_once.values())
        expected.add((*key, peak, min(s for s, n in at_once.items() if n == peak), sum(int((b - a).total_seconds()) for a, b in spans)))
    assert as_set(jobs.peak_handling_load_job(spark, tables)) == expected
    assert sum(r[-1] for r in expected) == total > 0


def test_breach_watchlist(spark, tables, lines):
    as_of, numbers, by_site = dt.datetime(2025, 11, 10, 9, 30), whole_numbers(spark, tables), defaultdict(list)
    for r in latest(lines):
        if r["created"] and r["created"] <= as_of and not (r["resolved"] and r["resolved"] <= as_of):
            target = numbers[r["ingest_seq"]].sla_target_seconds
            due = None if target is None else r["created"] + dt.timedelta(seconds=target)
            by_site[r["site_code"]].append((due is None, due or as_of, r["ingest_seq"], r["case_id"], due))
    expected = set()
    for site, cases in by_site.items():
        for place, (*_, case, due) in enumerate(sorted(cases, key=lambda c: c[:3]), 1):
            late = due and ("overdue" if due < as_of else "due_soon" if due <= as_of + dt.timedelta(hours=30) else "later")
            expected.add((case, site, due, late or "no_target", place))
    found = jobs.breach_watchlist_job(spark, tables, as_of, soon_hours=30)
    assert as_set(found.select("case_id", "site_code", "due_at", "state", "urgency")) == expected
    teams = {(r.agent_id, r.team, r.manager) for r in jobs.roster_lookup_job(spark, tables).collect()}
    assert {(r.agent_id, r.team, r.manager) for r in found.collect()} <= teams | {("A999", "unknown", "unknown")}


def plain_forecast(days, latest_day, site):
    start, first = latest_day - 13 * DAY, min(d for s, d in days if s == site)
    for ahead in range(14):
        day = start + ahead * DAY
        before = [d for w in range(1, 11) if first <= (d := day - 7 * w * DAY) < start][:8]
        yield site, day, days.get((site, day), 0), sum(days.get((site, d), 0) for d in before) / max(len(before), 1)


def test_volume_forecast(spark, tables):
    days = {(r.site_code, r.created_date): r.total_cases for r in jobs.daily_site_snapshot_job(spark, tables).collect()}
    last = max(d for _, d in days)
    sites = {s for s, d in days if d < last - 13 * DAY}
    found = as_set(jobs.volume_forecast_job(spark, tables))
    assert found == {row for s in sites for row in plain_forecast(days, last, s)}


def test_forecast_beats_last_week_and_sees_no_later_case(spark, sf001):
    snapshot = kpis.daily_site_snapshot(jobs.clean_cases_job(spark, sf001)).persist()
    forecast = workload.volume_forecast(snapshot)
    errors = workload.forecast_errors(forecast).agg(F.sum("forecast_error"), F.sum("plain_error")).first()
    assert errors[0] <= errors[1]
    busy = F.when(F.col("created_date") > dt.date(2025, 11, 16), F.col("total_cases") * 9).otherwise(F.col("total_cases"))
    columns = ["site_code", "forecast_date", "forecast_cases"]
    assert as_set(workload.volume_forecast(snapshot.withColumn("total_cases", busy)).select(columns)) == as_set(forecast.select(columns))


def test_format_drift(spark, tables, lines):
    numbers, found = whole_numbers(spark, tables), defaultdict(list)
    for r in lines:
        n = numbers[r["ingest_seq"]]
        values = {"created_at": r["created"], "resolved_at": r["resolved"], **{c: n[c] for c in n.__fields__ if c != "ingest_seq"}}
        for column, value in values.items():
            if r[column]:
                found[column, re.sub("[A-Za-z]", "a", re.sub("[0-9]", "9", r[column]))].append((value is None, r["delivered"]))
    first = {key: min((d for _, d in cells if d), default=None) for key, cells in found.items()}
    earliest = {c: min((d for (column, _), d in first.items() if column == c and d), default=None) for c, _ in found}
    expected = {(*key, len(cells), sum(bad for bad, _ in cells), first[key], bool(first[key]) and first[key] > earliest[key[0]]) for key, cells in found.items()}
    assert as_set(jobs.format_drift_watch_job(spark, tables)) == expected


def made_up_queue(spark, alerts):
    """Alerts that the test makes up: (day of November, site, segment, rule)."""
    rows = [(dt.date(2025, 11, day) if day else None, site, "sla_breach", segment, rule, "lead", "act") for day, site, segment, rule in alerts]
    return spark.createDataFrame(rows, "alert_date date, site_code string, alert_type string, segment string, rule string, owner_role string, action string")


def test_incidents_are_runs_of_days_and_notified_once(spark, tmp_path):
    folder, today = str(tmp_path), spark.createDataFrame([(dt.date(2025, 11, 9),)], "day date")
    alerts = [(1, "s", "a", "x"), (2, "s", "a", "y"), (2, "s", "a", "x"), (4, "s", "a", "x"), (9, "s", None, "x"), (8, None, None, "x"), (None, "s", "a", "x")]

    def log(found):
        logged = incidents.log_incidents(spark, folder, incidents.incidents(made_up_queue(spark, found), today)).collect()
        sent = incidents.notifications(spark, folder).collect()
        return {(r.site_code, r.segment, r.first_alert_date.day, r.last_alert_date.day, r.alert_days, tuple(r.rules), r.is_open) for r in logged}, Counter((r.site_code, r.segment, r.notified_date.day) for r in sent)

    runs = {("s", "a", 1, 2, 2, ("x", "y"), False), ("s", "a", 4, 4, 1, ("x",), False), ("s", None, 9, 9, 1, ("x",), True), (None, None, 8, 8, 1, ("x",), False)}
    sent = Counter([("s", "a", 1), ("s", "a", 4), ("s", None, 9), (None, None, 8)])
    assert log(alerts) == (runs, sent)
    assert log(alerts) == (runs, sent)
    # A late alert joins two incidents, another lengthens one at its start, and one is new.
    joined, later = log([*alerts, (3, "s", "a", "x"), (7, None, None, "x"), (6, "t", "a", "x")])
    assert ("s", "a", 1, 4, 4, ("x", "y"), False) in joined and (None, None, 7, 8, 2, ("x",), False) in joined
    assert later == sent + Counter([("t", "a", 6)])


def test_every_alert_lies_in_one_incident(spark, tables):
    queue = {(r.alert_type, r.site_code, r.segment, r.alert_date) for r in jobs.action_queue_job(spark, tables).where("alert_date is not null").collect()}
    days = [(r.alert_type, r.site_code, r.segment, r.first_alert_date + i * DAY) for r in jobs.incident_log_job(spark, tables).collect() for i in range(r.alert_days)]
    assert len(days) == len(set(days)) and set(days) == queue


def test_more_lines_are_summed_by_more_tasks(spark, sf0001, monkeypatch):
    extract = jobs.read_case_extract_job(spark, sf0001)
    monkeypatch.setattr(workload, "_TASK_LINES", 100)
    plan = plan_text(workload.peak_handling_load(extract, 1000))
    tasks = re.findall(r"hashpartitioning\(site_code.*, (\d+)\), REPARTITION_BY_NUM", plan)
    assert tasks == [str(extract.count() // 100)]

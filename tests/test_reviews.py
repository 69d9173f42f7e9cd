"""Review jobs against plain Python over the same lines, and the laws that tie them to other results."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.functions.numbers import truncated_long
from opskpi.functions.timestamps import normalize_timestamps
from opskpi.plans import reviews
from opskpi.sources.extract import read_case_extract, table_path

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def lines(spark, tables):
    """All extract lines in arrival order, with parsed times, target, flag and delivery day."""
    parsed = normalize_timestamps(
        read_case_extract(spark, table_path(tables, "case_extract")), {"created": "created_at", "resolved": "resolved_at"}
    ).withColumns({"target": truncated_long(F.col("sla_target_seconds")), "flag": truncated_long(F.col("sla_breached"))})
    found = [r.asDict() for r in parsed.orderBy("ingest_seq").collect()]
    for r in found:
        day = re.search(r"(?:^|/)dt=(\d{4}-\d\d-\d\d)/", r["source_file"])
        r["delivered"] = dt.date.fromisoformat(day[1]) if day else None
    return found


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def latest(lines):
    return {r["case_id"]: r for r in lines}.values()


def test_opening_queue(spark, tables, lines):
    by_site = defaultdict(list)
    for r in latest(lines):
        if r["created"]:
            by_site[r["site_code"]].append(r)
    expected = set()
    for site, cases in by_site.items():
        for day, new in Counter(r["created"].date() for r in cases).items():
            opening = dt.datetime.combine(day, dt.time())
            queue = [r for r in cases if r["created"] < opening and not (r["resolved"] and r["resolved"] < opening)]
            late = [r for r in queue if r["target"] is not None and (opening - r["created"]).total_seconds() > r["target"]]
            expected.add((day, site, new, len(queue), len(late)))
    assert as_set(jobs.opening_queue_job(spark, tables)) == expected


def test_site_day_revisions(spark, tables, lines):
    delivered = defaultdict(list)
    for r in lines:
        if r["delivered"]:
            delivered[r["delivered"]].append(r)
    standing, shown, history = {}, {}, defaultdict(list)
    for day in sorted(delivered):
        for r in delivered[day]:
            if r["case_id"] not in standing or standing[r["case_id"]]["ingest_seq"] < r["ingest_seq"]:
                standing[r["case_id"]] = r
        now = defaultdict(lambda: [0, 0, 0])
        for r in standing.values():
            if r["created"]:
                counts = now[r["created"].date(), r["site_code"]]
                counts[0] += 1
                counts[1] += r["resolved"] is None
                counts[2] += r["flag"] == 1
        for key in now.keys() | shown.keys():
            if (counts := now.get(key, [0, 0, 0])) != shown.get(key, [0, 0, 0]):
                history[key].append((day, *counts))
        shown = dict(now)
    expected = {
        (*key, day, i + 1, *counts, i + 1 == len(revisions))
        for key, revisions in history.items()
        for i, (day, *counts) in enumerate(revisions)
    }
    assert as_set(jobs.site_day_revisions_job(spark, tables)) == expected


def test_late_resend_profile(spark, tables, lines):
    before, found = {}, defaultdict(lambda: [set(), set(), set(), set(), set()])
    for r in lines:
        if earlier := before.get(r["case_id"]):
            sets = found[r["delivered"]]
            sets[0].add(r["case_id"])
            changed = [(r[c] or "") != (earlier[c] or "") for c in ("resolved_at", "created_at")]
            for i, hit in enumerate([*changed, any(changed)], 1):
                if hit:
                    sets[i].add(r["case_id"])
            if any(changed) and earlier["created"] and r["delivered"] and earlier["created"].date() < r["delivered"]:
                sets[4].add(earlier["created"].date())
        before[r["case_id"]] = r
    expected = {(day, *map(len, sets)) for day, sets in found.items()}
    assert as_set(jobs.late_resend_profile_job(spark, tables)) == expected


@pytest.mark.parametrize("days", [0, 7])
def test_repeat_contacts(spark, tables, lines, days):
    customers, total, repeated = defaultdict(list), Counter(), Counter()
    for r in latest(lines):
        if r["created"] and r["customer_id"]:
            customers[r["customer_id"]].append(r)
    for cases in customers.values():
        cases.sort(key=lambda r: (r["created"], r["ingest_seq"]))
        for r, following in zip(cases, [*cases[1:], None]):
            key = r["site_code"], r["issue_type"] or "unknown"
            total[key] += 1
            repeated[key] += following is not None and following["created"] - r["created"] <= days * DAY
    got = {tuple(r)[:4] for r in jobs.repeat_contacts_job(spark, tables, days).collect()}
    assert got == {(*key, n, repeated[key]) for key, n in total.items()}


def test_weekday_staffing(spark, tables):
    capped = {r.ingest_seq: r.handle_seconds_capped for r in jobs.cap_outliers_job(spark, tables).collect()}
    cases, hours, dates = Counter(), Counter(), defaultdict(set)
    for r in jobs.clean_cases_job(spark, tables).where("created_ts is not null").collect():
        segment = {"chat": "realtime", "phone": "realtime", "email": "async"}.get(r.channel, "scheduled")
        day = r.created_ts.date()
        cases[r.site_code, segment, day] += 1
        hours[r.site_code, segment, day.isoweekday()] += (capped[r.ingest_seq] or 0) / 3600
        dates[r.site_code, day.isoweekday()].add(day)
    for r in (rows := jobs.weekday_staffing_job(spark, tables).collect()):
        seen = [cases[r.site_code, r.channel_segment, day] for day in dates[r.site_code, r.weekday]]
        assert (r.observed_days, r.min_daily_cases, r.max_daily_cases) == (len(seen), min(seen), max(seen))
        assert r.mean_daily_cases == pytest.approx(sum(seen) / len(seen))
        assert r.mean_daily_handle_hours == pytest.approx(hours[r.site_code, r.channel_segment, r.weekday] / len(seen))
    assert {(r.site_code, r.channel_segment, r.weekday) for r in rows} == set(hours)


def test_weekly_sample_can_be_drawn_again(spark, tables):
    groups = defaultdict(list)
    for r in jobs.clean_cases_job(spark, tables).where("created_ts is not null").collect():
        day = r.created_ts.date()
        groups[day - day.weekday() * DAY, r.site_code].append(r.ingest_seq)
    digest = lambda seq: hashlib.sha256(f"7:{seq}".encode()).hexdigest()
    expected = {(*key, seq) for key, seqs in groups.items() for seq in sorted(seqs, key=digest)[:3]}
    got = jobs.weekly_qa_sample_job(spark, tables, sample_size=3, seed=7)
    assert as_set(got.select("week_start", "site_code", "ingest_seq")) == expected


def test_outliers_are_the_values_that_the_cap_changes(spark, tables, lines):
    capped = {r.ingest_seq: r.handle_seconds_capped for r in jobs.cap_outliers_job(spark, tables).collect()}
    delivered = {r.ingest_seq: r.handle_seconds for r in jobs.coerce_integers_job(spark, tables).collect()}
    timed, outliers = Counter(), Counter()
    for r in lines:
        if r["ingest_seq"] in capped and r["created"]:
            key = r["created"].date(), r["channel"]
            timed[key] += capped[r["ingest_seq"]] is not None
            outliers[key] += capped[r["ingest_seq"]] != delivered[r["ingest_seq"]]
    got = {tuple(r)[:4] for r in jobs.outlier_rate_monitor_job(spark, tables).collect()}
    assert got == {(*key, n, outliers[key]) for key, n in timed.items()}


def test_breach_flags(spark):
    """Made-up cases: late and flagged, late but not flagged, open and late, flagged in time, no target."""
    rows = [(90, "60", "1", 0), (90, "60", "0", 0), (90, "60", None, 1), (60, "60", "1.0", 0), (90, None, "1", 0)]
    cases = spark.createDataFrame(rows, "resolution_seconds long, sla_target_seconds string, sla_breached string, is_open_case int")
    cases = cases.selectExpr("*", "timestamp_ntz'2025-10-05 07:08:09' created_ts", "string(null) site_code")
    assert [tuple(r) for r in reviews.sla_flag_audit(cases).collect()] == [(dt.date(2025, 10, 5), None, 5, 4, 2, 3, 2, 1, 1)]


def test_flag_audit_adds_up(spark, tables):
    audit = jobs.sla_flag_audit_job(spark, tables)
    assert audit.where("late_cases != flagged_cases + missed_breaches - false_breaches").isEmpty()
    assert audit.agg(F.sum("total_cases")).first()[0] == jobs.daily_site_snapshot_job(spark, tables).agg(F.sum("total_cases")).first()[0]


def test_signal_frequency_counts_every_row(spark, tables):
    got = jobs.signal_frequency_job(spark, tables).groupBy("signal").agg(F.sum("signal_rows")).collect()
    tables_of = {"sla": jobs.sla_breach_kpi_job, "response": jobs.first_response_trend_job, "backlog": jobs.backlog_risk_job}
    assert dict(map(tuple, got)) == {name: job(spark, tables).where("report_date is not null").count() for name, job in tables_of.items()}


def test_analyst_tables_are_replaced(spark, tables, tmp_path):
    first = as_set(jobs.analyst_tables_job(spark, tables, folder=str(tmp_path)))
    assert as_set(jobs.analyst_tables_job(spark, tables, folder=str(tmp_path))) == first
    assert spark.sql("select count(*) from fact_cases_raw").first()[0] == jobs.dedupe_extract_job(spark, tables).count()
    assert ("dim_agents", "agent_id", jobs.read_agent_roster_job(spark, tables).count(), 0) in first

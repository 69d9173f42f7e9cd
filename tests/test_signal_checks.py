"""Signal cut-offs, response shifts and rolling caps against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.functions.numbers import truncated_long
from opskpi.plans.reviews import delivery_date
from opskpi.plans.rolling_cap import day_summaries, rolling_caps
from opskpi.plans.signal_checks import response_shifts

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_cutoffs_equal_trying_each(spark, tables):
    sla, backlog, trend = (job(spark, tables).collect() for job in (jobs.sla_breach_kpi_job, jobs.backlog_risk_job, jobs.first_response_trend_job))
    ratio = lambda r: float((100 * Decimal(str(r.avg_frt_sec)) / Decimal(str(r.frt_7d_ma))).quantize(Decimal("0.01"), ROUND_HALF_UP))
    found = {
        "sla": [(r, r.sla_breach_pct) for r in sla],
        "backlog": [(r, r.open_case_pct) for r in backlog],
        "response": [(r, ratio(r)) for r in trend if r.frt_7d_ma > 0],
    }
    red = {(r.site_code, r.report_date) for r in sla if r.sla_status == "red"}
    expected = {}
    for signal, rows in found.items():
        days = defaultdict(list)
        for r, score in rows:
            if r.report_date:
                days[r.site_code, r.report_date].append(score)
        scores = {key: max(s) for key, s in days.items()}
        hits = {key for key in scores if (key[0], key[1] + DAY) in red}
        for cutoff in set(scores.values()):
            alerts = {key for key, s in scores.items() if s >= cutoff}
            right = len(alerts & hits)
            expected[signal, cutoff] = len(alerts), right, right / len(alerts), right / len(hits) if hits else None
    got = jobs.signal_cutoff_curve_job(spark, tables).collect()
    assert len(got) == len(expected) and {(r.signal, r.cutoff): tuple(r[2:]) for r in got} == expected


def plain_shifts(rows):
    """The watch's rules in plain Python, for the days of one site and segment."""
    total, alarm, out = 0.0, False, {}
    for i, (day, value) in enumerate(rows):
        peers = [v for d, v in rows[:i] if d.weekday() == day.weekday()][-8:]
        level = spread = score = None
        if len(peers) >= 4:
            level = median(peers)
            spread = max(1.4826 * median(abs(p - level) for p in peers), 0.05 * level)
            score = min((value - level) / spread, 3) if spread > 0 else None
        total = 0.0 if alarm else total
        total = total if score is None else max(0.0, total + score - 1)
        alarm = score is not None and total > 5
        out[day] = level, spread, score, total, alarm
    return out


def assert_shifts(trend, got):
    series = defaultdict(list)
    for r in trend.collect():
        if r.report_date:
            series[r.site_code, r.channel_segment].append((r.report_date, r.avg_frt_sec))
    expected = {(*key, day): values for key, rows in series.items() for day, values in plain_shifts(sorted(rows)).items()}
    rows = {(r.site_code, r.channel_segment, r.report_date): tuple(r[4:]) for r in got.collect()}
    assert rows.keys() == expected.keys() and got.count() == len(rows)
    for key, values in rows.items():
        assert values == pytest.approx(expected[key])


def test_response_shifts_equal_plain_ones(spark, tables):
    assert_shifts(jobs.first_response_trend_job(spark, tables), jobs.response_shift_watch_job(spark, tables))


def test_a_planted_shift_is_found_and_weekends_are_not(spark):
    """Made-up response times: slow weekends all along, and all days slower from the hundredth on."""
    start = dt.date(2025, 1, 6)
    level = lambda i: (900 if i % 7 > 4 else 300) + 7 * (i * 5 % 4) + (120 if i >= 100 else 0)
    rows = [("s", "async", start + i * DAY, float(level(i))) for i in range(110)] + [("s", "async", None, 1.0), (None, "async", start, 0.0)]
    trend = spark.createDataFrame(rows, "site_code string, channel_segment string, report_date date, avg_frt_sec double")
    got = response_shifts(trend)
    assert_shifts(trend, got)
    alarms = [(r.report_date - start).days for r in got.where("is_shift").orderBy("report_date").collect()]
    assert 100 <= alarms[0] <= 104


@pytest.mark.parametrize("days", [1, 3, 28])
def test_caps_of_any_span_come_from_stored_summaries(spark, data_root, tmp_path, days):
    for name in ("sf0.01", "odd"):
        tables = str(data_root / name)
        kept = jobs.dedupe_extract_job(spark, tables).select(delivery_date(F.col("source_file")).alias("day"), truncated_long(F.col("handle_seconds")).alias("v"))
        values = defaultdict(list)
        for r in kept.where("day is not null and v is not null").collect():
            values[r.day].append(r.v)
        got = {r.delivery_date: r for r in jobs.rolling_handle_cap_job(spark, tables, days, str(tmp_path / name)).collect()}
        assert got.keys() == values.keys()
        for day, row in got.items():
            span = sorted(v for d, found in values.items() if day - (days - 1) * DAY <= d <= day for v in found)
            n, wanted = len(span), math.floor(0.99 * (len(span) - 1))
            slack = math.ceil(0.002 * n)
            assert row.n_values == n and row.cap_seconds in span[max(0, wanted - slack) : wanted + slack + 1]


def test_no_lines_give_no_caps(spark, data_root):
    extract = jobs.read_case_extract_job(spark, str(data_root / "odd")).limit(0)
    assert rolling_caps(day_summaries(extract)).count() == 0

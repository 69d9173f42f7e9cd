"""Control totals, dated rosters, incremental days, resolution times and case mix against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.functions.timestamps import normalize_timestamps
from opskpi.plans.cleaning import clean_cases
from opskpi.plans.kpis import daily_site_snapshot
from opskpi.plans.reconciliation import compare_totals, control_totals
from opskpi.plans.resolution_times import resolution_times
from opskpi.plans.roster_history import credit_teams, roster_history
from opskpi.plans.site_day_table import apply_delivery, site_days

from .plans import plan_text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_totals_name_each_differing_site_and_day(spark, tables):
    extract = jobs.read_case_extract_job(spark, tables)
    totals = control_totals(extract)
    assert compare_totals(totals, control_totals(extract.orderBy(F.rand(1)))).where("status != 'equal'").isEmpty()
    latest = jobs.upsert_case_state_job(spark, tables).withColumn("n", F.count("*").over(Window.partitionBy("case_id")))
    gone, changed = [r.case_id for r in latest.where("n = 1").orderBy("ingest_seq").limit(2).collect()]
    received = extract.where(~F.col("case_id").eqNullSafe(gone)).withColumn(
        "customer_id", F.when(F.col("case_id") == changed, F.lit("somebody else")).otherwise(F.col("customer_id"))
    )
    found = compare_totals(totals, control_totals(received)).where("status != 'equal'").collect()
    days = {r.case_id: (r.day, r.site_code) for r in normalize_timestamps(latest, {"t": "created_at"}).withColumn("day", F.to_date("t")).where(F.col("case_id").isin(gone, changed)).collect()}
    assert {(r.created_date, r.site_code) for r in found} == set(days.values())
    assert sum(r.difference for r in found) == -1


def test_each_case_gets_the_team_in_force(spark):
    """Made-up roster lines and cases, with ties, gaps, missing values and an agent without a line."""
    rng, day = random.Random(4), dt.date(2025, 9, 1)
    lines = [(i, rng.choice("abcd"), rng.choice(["t1", "t2", "", None]), rng.choice(["m", "", None]), day + dt.timedelta(rng.randint(0, 20))) for i in range(40)]
    lines += [(100, None, "t", "m", day), (101, "a", "t", "m", None), (102, "A999", "t", "m", day)]
    cases = [(i, rng.choice(["a", "b", "c", "d", "e", "A999", None]), dt.datetime(2025, 8, 25) + dt.timedelta(hours=rng.randint(0, 700)) if i % 9 else None) for i in range(300)]
    history = roster_history(spark.createDataFrame(lines, "roster_seq long, agent_id string, team string, manager string, valid_from date"))
    got = {r.i: (r.valid_from, r.team, r.manager) for r in credit_teams(spark.createDataFrame(cases, "i long, agent_id string, created_ts timestamp_ntz"), history).collect()}
    expected = {}
    for i, agent, created in cases:
        held = [(r[4], r[0], r[2], r[3]) for r in lines if r[1] == agent and agent not in (None, "A999") and created and r[4] and r[4] <= created.date()]
        start, _, team, manager = max(held, key=lambda r: r[:2]) if held else (None, 0, "unknown", None)
        expected[i] = start, team, manager or "unknown"
    assert got == expected
    periods = defaultdict(list)
    for r in history.collect():
        periods[r.agent_id].append((r.valid_from, r.valid_to or dt.date.max))
    assert all(a[1] < b[0] for found in periods.values() for a, b in zip(sorted(found), sorted(found)[1:]))


@pytest.mark.parametrize("replay_dates", [0, 3])
def test_deliveries_one_by_one_give_the_whole_snapshot(spark, tables, replay_dates, tmp_path):
    got = jobs.incremental_site_days_job(spark, tables, replay_dates, str(tmp_path))
    whole = jobs.daily_site_snapshot_job(spark, tables)
    rows = lambda df: sorted(map(str, df.select(whole.columns).collect()))
    assert rows(got) == rows(whole)
    assert got.where("(refreshes = 0) != (last_delivery_date is null)").isEmpty()
    if not replay_dates:
        assert got.where("refreshes > 0").isEmpty()


def test_untouched_days_keep_their_files(spark, tables, tmp_path):
    extract = jobs.read_case_extract_job(spark, tables)
    files = lambda: {(f.path, f.stat().st_mtime_ns) for d in os.scandir(tmp_path / "site_days") if d.is_dir() for f in os.scandir(d)}
    assert len(apply_delivery(extract, str(tmp_path), 1000, None)) > 3
    before, table = files(), sorted(map(str, site_days(spark, str(tmp_path)).collect()))
    late = extract.where("created_at like '2025-10-05 %'").limit(1).withColumn("case_id", F.lit("another"))
    for _ in range(2):
        assert apply_delivery(late, str(tmp_path), 1000, dt.date(2025, 12, 1)) == [dt.date(2025, 10, 5)]
        assert all("2025-10-05" in path for path, _ in before - files())
        touched = site_days(spark, str(tmp_path)).where("refreshes > 0").collect()
        assert {(r.created_date, r.refreshes) for r in touched} == {(dt.date(2025, 10, 5), 1)}
    assert apply_delivery(extract.limit(20), str(tmp_path), 1000, dt.date(2025, 12, 2)) == []
    assert len(set(table) - set(map(str, site_days(spark, str(tmp_path)).collect()))) >= 1


def test_a_delivery_adds_its_lines_to_the_stored_ones(spark, sf0001, tmp_path):
    """Stored lines are written anew only on days on which an earlier arrival takes the place of one."""
    extract, roster = jobs.read_case_extract_job(spark, sf0001), jobs.read_agent_roster_job(spark, sf0001)
    files = lambda: {f for f in (tmp_path / "cases").rglob("*.parquet")}
    apply_delivery(extract, str(tmp_path), 1000, None)
    first, day = files(), extract.where("created_at like '2025-10-05 %'")
    late = day.limit(3).withColumn("case_id", F.concat(F.lit("late"), F.col("ingest_seq")))
    assert apply_delivery(late.unionByName(day), str(tmp_path), 1000, dt.date(2025, 12, 1)) == [dt.date(2025, 10, 5)]
    assert first < files()
    # Made up for the test: the lines of a day as they would have arrived before all others.
    earlier = day.withColumns({"ingest_seq": F.col("ingest_seq") - 10**9, "priority": F.lit("P1"), "handle_seconds": F.lit("7")})
    for _ in range(2):
        assert apply_delivery(earlier, str(tmp_path), 1000, dt.date(2025, 12, 2)) == [dt.date(2025, 10, 5)]
        assert {f.parent.name for f in first - files()} == {"created_date=2025-10-05"}
        whole = daily_site_snapshot(clean_cases(extract.unionByName(late).unionByName(earlier), roster, cap=1000))
        assert sorted(map(str, site_days(spark, str(tmp_path)).select(whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_resolution_times_count_open_cases_as_running(spark, tables):
    as_of, groups = dt.datetime(2026, 1, 1), defaultdict(list)
    for r in normalize_timestamps(jobs.upsert_case_state_job(spark, tables), {"created": "created_at", "resolved": "resolved_at"}).collect():
        if r.created and (seconds := int(((r.resolved or as_of) - r.created).total_seconds())) >= 0:
            groups[r.site_code, r.priority].append((seconds, r.resolved is not None))
    expected = set()
    for key, cases in groups.items():
        left, reached = 1.0, {}
        for t in sorted({t for t, done in cases if done}):
            left *= 1 - sum(done for u, done in cases if u == t) / sum(u >= t for u, _ in cases)
            for share in (0.5, 0.1):
                if left <= share + 1e-9:
                    reached.setdefault(share, t)
        expected.add((*key, len(cases), sum(not done for _, done in cases), reached.get(0.5), reached.get(0.1)))
    got = [tuple(r) for r in jobs.resolution_survival_job(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_resolution_times_read_the_extract_once(spark, sf0001):
    """The steps after the count per second share one stored table, and each time text is converted once."""
    times = resolution_times(jobs.read_case_extract_job(spark, sf0001), dt.datetime(2026, 1, 1))
    assert "created_at" not in plan_text(times)
    parsed = normalize_timestamps(spark.createDataFrame([("0000-01-01 00:00:00",), ("0001-01-01",)], "t string"), {"ts": "t"})
    assert plan_text(parsed).count("try_cast") == 1
    assert [r.ts for r in parsed.collect()] == [None, dt.datetime(1, 1, 1)]


def test_means_are_rounded_once(spark):
    """Made-up cases: 51 of 101 take a second, so the mean is 0.50495 and not 0.505."""
    from opskpi.plans.kpis import productivity_rank

    cases = spark.range(101).selectExpr(
        "timestamp_ntz'2025-10-05 07:08:09' created_ts", "'s' site_code", "'t' team", "'new' tenure_segment", "'a' agent_id",
        "bigint(id < 51) handle_seconds_capped", "0 sla_breached",
    )
    assert productivity_rank(cases).first().avg_handle_sec == 0.5


def test_agents_are_measured_by_their_mix_of_cases(spark, tables):
    kinds, agents = defaultdict(list), defaultdict(list)
    for r in jobs.clean_cases_job(spark, tables).where("handle_seconds_capped is not null").collect():
        hard = r.issue_type in ("payment", "account") or r.priority == "P1"
        complexity = 2 if hard else int(r.issue_type in ("refund", "delivery_delay"))
        kind = r.site_code, {"chat": 1, "phone": 1, "email": 2}.get(r.channel, 3), complexity
        kinds[kind].append(r.handle_seconds_capped)
        agents[r.site_code, r.agent_id, r.team].append((kind, r.handle_seconds_capped))
    rows = {(r.site_code, r.agent_id, r.team): r for r in jobs.case_mix_productivity_job(spark, tables).collect()}
    assert rows.keys() == {a for a in agents if a[1] != "A999"}
    for key, row in rows.items():
        expected = sum(sum(kinds[kind]) / len(kinds[kind]) for kind, _ in agents[key])
        assert (row.handled_cases, row.actual_seconds) == (len(agents[key]), sum(s for _, s in agents[key]))
        assert row.expected_seconds == pytest.approx(expected)
        better = {round(r.handle_index, 6) for k, r in rows.items() if (k[0], k[2]) == (key[0], key[2]) and r.handle_index is not None}
        assert row.index_rank == (None if row.handle_index is None else 1 + sum(i < round(row.handle_index, 6) for i in better))

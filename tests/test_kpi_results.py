"""KPI tables over a few cases, with results worked out by hand. All cases are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opskpi.functions.numbers import truncated_long
from opskpi.functions.timestamps import parse_mixed_timestamp
from opskpi.plans import case_state, kpis
from opskpi.settings import CASE_RAW_COLUMNS
from opskpi.sources.extract import read_case_extract

CASES = "created_ts timestamp_ntz, site_code string, priority string, sla_breached string, handle_seconds_capped long, first_response_seconds string, is_open_case int"
DAY = dt.datetime(2025, 10, 1, 9)


def snapshot(spark, rows):
    return [r.asDict() for r in kpis.daily_site_snapshot(spark.createDataFrame(rows, CASES)).orderBy("created_date").collect()]


def test_snapshot_bands_compare_the_unrounded_share(spark):
    # 300 of 2,501 cases are 11.995 %: shown as 12.0 but below the red limit of 12.
    rows = [(DAY, "s", "P1", "1", 100, "60", 0)] * 300 + [(DAY, "s", "P2", "0", 200, None, 1)] * 2201
    (day,) = snapshot(spark, rows)
    assert (day["total_cases"], day["sla_breach_pct"], day["sla_status"]) == (2501, 12.0, "yellow")
    assert (day["avg_first_response_seconds"], day["avg_handle_seconds"], day["open_cases"]) == (60.0, 188.0, 2201)


def test_snapshot_counts_a_flag_of_two_twice_and_leaves_undated_cases_out(spark):
    rows = [(DAY, "s", "P1", "2", None, None, 0), (DAY, "s", "P1", "0", None, None, 0), (None, "s", "P1", "1", 5, "5", 1)]
    (day,) = snapshot(spark, rows)
    assert (day["total_cases"], day["sla_breach_pct"], day["avg_handle_seconds"], day["open_cases"]) == (2, 100.0, None, 0)


def test_huge_values_do_not_fail_a_snapshot(spark):
    (day,) = snapshot(spark, [(DAY, "s", "P3", "9000000000000000000", None, "9000000000000000000", 0)] * 4)
    assert day["avg_first_response_seconds"] == 9e18


ENRICHED = "created_ts timestamp_ntz, site_code string, channel_segment string, first_response_seconds double"


def test_response_trend_averages_rows_not_days(spark):
    days = [(1, 10.0), (1, 11.0), (3, 20.0), (4, 1e13)]
    rows = [(dt.datetime(2025, 10, d), "s", "chat", v) for d, v in days] + [(None, "s", "chat", 7.0)]
    got = kpis.first_response_trend(spark.createDataFrame(rows, ENRICHED)).orderBy(F.col("report_date").asc_nulls_last()).collect()
    assert [r.avg_frt_sec for r in got] == [10.5, 20.0, 1e13, 7.0]
    assert [r.frt_7d_ma for r in got][:2] == [10.5, 15.25]
    assert [r.frt_day_delta_sec for r in got][:2] == [None, 9.5]


def test_rank_shares_places(spark):
    schema = "created_ts timestamp_ntz, site_code string, team string, tenure_segment string, agent_id string, handle_seconds_capped double, sla_breached long"
    rows = [(DAY, "s", "t", "new", a, 10.0, 0) for a, n in (("a", 5), ("b", 5), ("c", 3)) for _ in range(n)]
    got = {r.agent_id: r.handled_rank_in_team_site for r in kpis.productivity_rank(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": 1, "b": 1, "c": 2}


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("9007199254740993", 9007199254740993),
        ("1234567890123456789", 1234567890123456789),
        ("9223372036854775808", None),
        ("-9223372036854775808", -(1 << 63)),
        ("1234567890123456789.9", 1234567890123456789),
        ("1_000", 1000),
        ("1e3", 1000),
        ("-.9", 0),
        ("nan", None),
    ],
)
def test_numerals_convert_exactly_at_any_length(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(truncated_long(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text", ["2025-10-05\n", "2025-10-05 07:08:09\n", "10/05/2025 07:08\n", "05-10-2025 07:08\n"])
def test_times_with_a_final_line_break_are_not_read(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_mixed_timestamp(F.col("t"))).first()[0] is None


def raw_line(seq, case, agent="A1", site="s"):
    known = {"ingest_seq": seq, "case_id": case, "agent_id": agent, "site_code": site, "created_at": "2025-10-01"}
    return {c: known.get(c) for c in CASE_RAW_COLUMNS}


def raw_frame(spark, rows, drop=()):
    schema = ", ".join(f"{c} {'long' if c == 'ingest_seq' else 'string'}" for c in CASE_RAW_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in CASE_RAW_COLUMNS) for r in rows], schema).drop(*drop)


def test_parquet_files_with_different_columns_lose_nothing(spark, tmp_path):
    folder = str(tmp_path / "extract")
    raw_frame(spark, [raw_line(1, "C1")], drop=["agent_id"]).coalesce(1).write.mode("append").parquet(folder)
    raw_frame(spark, [raw_line(2, "C2")]).withColumn("extra", F.lit("x")).coalesce(1).write.mode("append").parquet(folder)
    got = {r.case_id: (r.agent_id, r.extra) for r in read_case_extract(spark, folder).collect()}
    assert got == {"C1": (None, None), "C2": ("A1", "x")}


def test_csv_files_are_bound_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    columns = [c for c in CASE_RAW_COLUMNS if c != "ingest_seq"]
    for name, order, case in (("a", columns, "C1"), ("b", columns[::-1], "C2")):
        row = raw_line(0, case)
        (folder / f"{name}.csv").write_text(",".join(order) + "\n" + ",".join(row[c] or "" for c in order) + "\n")
    got = [(r.ingest_seq, r.case_id, r.site_code, r.agent_id) for r in read_case_extract(spark, str(folder), fmt="csv").collect()]
    assert sorted(got)[0][1:] == ("C1", "s", "A1") and sorted(got)[1][1:] == ("C2", "s", "A1")


def test_case_table_lasts_and_passes_over_half_written_versions(spark, tmp_path):
    root = tmp_path / "state"
    case_state.upsert_cases(spark, str(root), raw_frame(spark, [raw_line(1, "C1"), raw_line(2, "C2")]))
    broken = root / "version=2"
    raw_frame(spark, [raw_line(3, "C3")]).write.parquet(str(broken))
    (broken / "_SUCCESS").unlink()
    got = case_state.upsert_cases(spark, str(root), raw_frame(spark, [raw_line(4, "C1", site="new")]))
    assert {r.case_id: r.site_code for r in got.collect()} == {"C1": "new", "C2": "s"}

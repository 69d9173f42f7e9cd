"""Operators on rows built here: dedupe, order statistics, roster lookup, thresholds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from opskpi.operators.dedupe import dedupe_extract
from opskpi.operators.quantile import approx_lower_quantile, exact_lower_quantile, order_statistic_position
from opskpi.operators.roster import join_agent_dimension, lookup_roster
from opskpi.operators.thresholds import join_effective_thresholds, threshold_overlaps

from .plans import plan_text


def test_dedupe_keeps_first_arrival_and_raw_text(spark):
    rows = [
        (3, "C1", "2025-10-01 10:00:00", "late copy"),
        (1, "C1", "2025-10-01 10:00:00", "first"),
        (2, "C1", "10/01/2025 10:00", "other style"),
        (4, "C1", "2025-10-01  10:00:00", "inner spaces differ"),
        (5, "C2", None, "null"),
        (6, "C2", "", "empty equals null"),
        (7, "c2", "", "case matters"),
    ]
    df = spark.createDataFrame(rows, "ingest_seq long, case_id string, created_at string, note string")
    kept = sorted(r["ingest_seq"] for r in dedupe_extract(df).collect())
    assert kept == [1, 2, 4, 5, 7]


def test_dedupe_plan_limits_groups_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, "C1", "x")], "ingest_seq long, case_id string, created_at string")
    plan = plan_text(dedupe_extract(df))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def brute_force_quantile(values, q):
    values = sorted(v for v in values if v is not None)
    return (values[order_statistic_position(q, len(values))], len(values)) if values else (0, 0)


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [3, 1, 2],
        [7, 7, 7, 7],
        [-120, -35, 0, 410, 1000, 24000, None],
        list(range(1000)) + [None] * 3,
        [random.Random(1).randint(-(10**12), 10**12) for _ in range(3000)],
        [random.Random(2).choice([1, 2, 3, 10**9]) for _ in range(500)],
        [],
    ],
)
def test_exact_quantile_matches_sorting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for q in (0.0, 0.5, 0.99, 1.0):
        assert exact_lower_quantile(df, "v", q, buckets=64) == brute_force_quantile(values, q)


def test_approx_quantile_within_stated_rank_error(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 25000) for _ in range(20000)]
    row = approx_lower_quantile(spark.createDataFrame([(v,) for v in values], "v long"), "v", 0.99).first()
    s = sorted(values)
    n = len(s)
    target = order_statistic_position(0.99, n)
    tol = -(-n // 1000)
    positions = [j for j, v in enumerate(s) if v == row["value"]]
    assert row["n"] == n and any(abs(j - target) <= tol for j in positions)


ROSTER = [
    (1, "A1", "TA", "M-1", "5"),
    (2, "A1", "TB", "", "7"),
    (3, "A2", "", "M-2", "12.5"),
    (4, "A999", "TX", "M-9", "3"),
    (5, "A3", None, None, "n/a"),
]


def test_roster_lookup_latest_line_wins(spark):
    roster = spark.createDataFrame(ROSTER, "roster_seq long, agent_id string, team string, manager string, tenure_months string")
    cases = spark.createDataFrame([(1, "A1"), (2, "A2"), (3, "A999"), (4, "A404"), (5, "A3"), (6, "a1")],
                                  "ingest_seq long, agent_id string")
    got = {r["ingest_seq"]: (r["team"], r["manager"]) for r in lookup_roster(cases, roster).collect()}
    assert got == {
        1: ("TB", "unknown"),
        2: ("", "M-2"),
        3: ("unknown", "unknown"),
        4: ("unknown", "unknown"),
        5: (None, "unknown"),
        6: ("unknown", "unknown"),
    }


def test_agent_dimension_multiplies_and_defaults(spark):
    roster = spark.createDataFrame(ROSTER, "roster_seq long, agent_id string, team string, manager string, tenure_months string")
    cases = spark.createDataFrame([(1, "A1"), (2, "A999"), (3, "A404"), (4, "A3")], "ingest_seq long, agent_id string")
    got = sorted((r["ingest_seq"], r["team"], r["manager"], r["tenure_months"]) for r in join_agent_dimension(cases, roster).collect())
    assert got == [
        (1, "TA", "M-1", 5),
        (1, "TB", "", 7),
        (2, "TX", "M-9", 3),
        (3, "unknown", "unknown", 0),
        (4, "unknown", "unknown", 0),
    ]


THRESHOLDS = [
    (1, "S1", "P1", dt.date(2025, 9, 1), dt.date(2025, 9, 10), 7.0, 11.0),
    (2, "S1", "P1", dt.date(2025, 9, 10), None, 7.5, 11.5),
    (3, "S1", "P2", dt.date(2025, 9, 5), dt.date(2025, 9, 6), 8.0, 12.0),
    (4, "S1", "P2", dt.date(2025, 9, 7), dt.date(2025, 9, 30), 8.5, 12.5),
]
TH_SCHEMA = ("threshold_id long, site_code string, priority string, effective_start_dt date, effective_end_dt date, "
             "warn_threshold_pct double, bad_threshold_pct double")


def test_threshold_ranges_include_both_ends_and_overlaps_multiply(spark):
    th = spark.createDataFrame(THRESHOLDS, TH_SCHEMA)
    cases = spark.createDataFrame(
        [(1, "S1", "P1", dt.date(2025, 9, 10)), (2, "S1", "P1", dt.date(2026, 5, 1)), (3, "S1", "P2", dt.date(2025, 9, 4)),
         (4, "S1", "P2", None), (5, "S9", "P1", dt.date(2025, 9, 5)), (6, "S1", "P2", dt.date(2025, 9, 30))],
        "ingest_seq long, site_code string, priority string, created_date date",
    )
    got = sorted((r["ingest_seq"], r["threshold_id"]) for r in join_effective_thresholds(cases, th).collect())
    assert got == [(1, 1), (1, 2), (2, 2), (3, None), (4, None), (5, None), (6, 4)]
    plan = plan_text(join_effective_thresholds(cases, th))
    assert "Join LeftOuter" in plan and "NestedLoop" not in plan


def test_threshold_overlaps_find_shared_days(spark):
    th = spark.createDataFrame(THRESHOLDS + [(5, "S1", "P1", dt.date(2025, 12, 1), None, 1.0, 2.0)], TH_SCHEMA)
    got = sorted(tuple(r) for r in threshold_overlaps(th).collect())
    assert got == [
        (1, 2, "S1", "P1", dt.date(2025, 9, 10), dt.date(2025, 9, 10)),
        (2, 5, "S1", "P1", dt.date(2025, 12, 1), dt.date(2999, 12, 31)),
    ]


def test_latest_threshold_in_force_keeps_one_row_per_case(spark):
    th = spark.createDataFrame(
        THRESHOLDS + [(6, "S1", "P2", dt.date(2025, 9, 10), dt.date(2025, 9, 12), 9.0, 13.0)], TH_SCHEMA
    )
    days = [dt.date(2025, 9, d) for d in range(1, 31)] + [dt.date(2026, 1, 1), None]
    cases = spark.createDataFrame(
        [(i, "S1", p, d) for i, (p, d) in enumerate((p, d) for p in ("P1", "P2") for d in days)],
        "ingest_seq long, site_code string, priority string, created_date date",
    )
    got = {r["ingest_seq"]: r["threshold_id"] for r in join_effective_thresholds(cases, th, on_overlap="latest").collect()}
    assert len(got) == cases.count()

    def brute(priority, day):
        if day is None:
            return None
        live = [t for t in THRESHOLDS + [(6, "S1", "P2", dt.date(2025, 9, 10), dt.date(2025, 9, 12), 9.0, 13.0)]
                if t[2] == priority and t[3] <= day <= (t[4] or dt.date(2999, 12, 31))]
        return max(live, key=lambda t: (t[3], t[0]))[0] if live else None

    for i, (p, d) in enumerate((p, d) for p in ("P1", "P2") for d in days):
        assert got[i] == brute(p, d), (p, d)


def test_hot_dedupe_key_keeps_its_first_arrival(spark):
    # One key repeated for a third of the lines, arriving in scrambled order.
    rng = random.Random(3)
    hot = [(s, "C0", "2025-10-01") for s in rng.sample(range(1, 3001), 1000)]
    rest = [(s, f"C{s}", "2025-10-01") for s in range(3001, 5001)]
    df = spark.createDataFrame(hot + rest, "ingest_seq long, case_id string, created_at string").repartition(7)
    kept = {r["case_id"]: r["ingest_seq"] for r in dedupe_extract(df).collect()}
    assert len(kept) == 2001 and kept["C0"] == min(s for s, _, _ in hot)


def test_sums_are_exact_beyond_64_bits(spark):
    """Sums of extreme integers, taken without a decimal for each row."""
    from opskpi.operators.aggregates import flag_sum, safe_sum

    rows = spark.createDataFrame([("a", 2**63 - 1), ("a", 2**63 - 1), ("b", -(2**63)), ("b", -5), ("c", -5), ("c", 3), ("d", None)], "k string, v long")
    sums = rows.groupBy("k").agg(safe_sum(rows.v).alias("s"), flag_sum(rows.v).alias("f"))
    assert {tuple(r) for r in sums.collect()} == {("a", float(2**64 - 2), None), ("b", float(-(2**63) - 5), None), ("c", -2.0, -2), ("d", None, 0)}
    assert "sum(cast" not in plan_text(sums).lower()

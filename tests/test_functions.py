"""Column rules: timestamp styles, numerals, rounding and segments, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opskpi.functions.numbers import numeric_value, truncated_long
from opskpi.functions.rounding import div_half_away, pct_half_away, two_places_ties_even
from opskpi.functions.segments import case_complexity, channel_segment, priority_segment, tenure_segment
from opskpi.functions.timestamps import normalize_timestamps

TS_CASES = [
    ("2025-10-05 07:08:09", dt.datetime(2025, 10, 5, 7, 8, 9)),
    ("2025-1-5 7:8:9", dt.datetime(2025, 1, 5, 7, 8, 9)),
    ("2025-10-05  07:08:09", dt.datetime(2025, 10, 5, 7, 8, 9)),
    ("2025-10-05\t07:08:09", dt.datetime(2025, 10, 5, 7, 8, 9)),
    ("10/05/2025 07:08", dt.datetime(2025, 10, 5, 7, 8)),
    ("05-10-2025 07:08", dt.datetime(2025, 10, 5, 7, 8)),
    ("2025-10-05", dt.datetime(2025, 10, 5)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2025-03-09 02:30:00", dt.datetime(2025, 3, 9, 2, 30)),
    ("2025-1-5", dt.datetime(2025, 1, 5)),
    ("1/5/2025 7:8", dt.datetime(2025, 1, 5, 7, 8)),
    ("5-1-2025  7:08", dt.datetime(2025, 1, 5, 7, 8)),
    ("2023-02-29", None),
    ("31/12/2025 10:00", None),
    (" 2025-10-05 07:08:09", None),
    ("2025-10-05 07:08:09 ", None),
    ("2025-10-05T07:08:09", None),
    ("2025-10-05 07:08:09.5", None),
    ("2025-10-05 07:08", None),
    ("0000-01-01 00:00:00", None),
    ("2025-02-30 10:00:00", None),
    ("2025-13-01", None),
    ("2025-10-05 24:00:00", None),
    ("2025-10-05 07:60:00", None),
    ("2025-10-05 07:08:60", None),
    ("13/05/2025 07:08", None),
    ("10/05/25 07:08", None),
    ("20251-10-05", None),
    ("not-a-date", None),
    ("", None),
    (None, None),
]


def test_timestamp_styles(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TS_CASES)], "i int, s string")
    got = {r["i"]: r["ts"] for r in normalize_timestamps(df, {"ts": "s"}).collect()}
    for i, (text, want) in enumerate(TS_CASES):
        assert got[i] == want, (text, got[i], want)


def test_timestamps_do_not_move_with_session_zone(spark):
    df = spark.createDataFrame([("2025-03-09 02:30:00",), ("2025-11-02 01:30:00",)], "s string")
    before = [r["ts"] for r in normalize_timestamps(df, {"ts": "s"}).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [r["ts"] for r in normalize_timestamps(df, {"ts": "s"}).collect()]
        kinds = normalize_timestamps(df, {"ts": "s"}).schema["ts"].dataType.simpleString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 11, 2, 1, 30)]
    assert kinds == "timestamp_ntz"


INT_CASES = [
    ("12.9", 12),
    ("-12.9", -12),
    ("1e3", 1000),
    ("1_000", 1000),
    ("1.0", 1),
    (" 410", 410),
    ("410 ", 410),
    ("+7", 7),
    (".5", 0),
    ("5.", 5),
    ("-0.5", 0),
    ("9e18", 9000000000000000000),
    ("-9223372036854775808", -9223372036854775808),
    ("1e19", None),
    ("nan", None),
    ("inf", None),
    ("n/a", None),
    ("1__000", None),
    ("_1", None),
    ("1_", None),
    ("0x10", None),
    ("12d", None),
    ("1 000", None),
    ("", None),
    (None, None),
]


def test_integer_coercion(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(INT_CASES)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", truncated_long(F.col("s")).alias("v")).collect()}
    for i, (text, want) in enumerate(INT_CASES):
        assert got[i] == want, (text, got[i], want)


def test_numeric_value_keeps_fractions(spark):
    df = spark.createDataFrame([("186.5",), ("1e3",), ("nan",), ("",)], "s string")
    assert [r[0] for r in df.select(numeric_value(F.col("s"))).collect()] == [186.5, 1000.0, None, None]


@pytest.mark.parametrize(
    "part,total,want",
    [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (1, 16, 6.25), (1, 32, 3.13), (300, 2501, 12.0), (0, 5, 0.0),
     (5, 5, 100.0)],
)
def test_percent_half_away_from_zero(spark, part, total, want):
    df = spark.createDataFrame([(part, total)], "a long, b long")
    assert df.select(pct_half_away(F.col("a"), F.col("b"))).first()[0] == want


def test_integer_division_half_away_mirrors_negatives(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (-4, 3), (7, 0)], "a long, b long")
    assert [r[0] for r in df.select(div_half_away(F.col("a"), F.col("b"))).collect()] == [3, -3, -1, None]


@pytest.mark.parametrize(
    "value,want", [(566.625, 566.62), (2.675, 2.67), (0.125, 0.12), (0.375, 0.38), (12.0, 12.0), (-1.005, -1.0)]
)
def test_two_places_ties_to_even_on_the_binary_value(spark, value, want):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(two_places_ties_even(F.col("x"))).first()[0] == want
    assert float(f"{value:.2f}") == want


def test_segments_match_exact_text(spark):
    rows = [("P1", "chat", 5, "payment"), ("P2", "phone", 6, "refund"), ("p2", "Chat", 17, "delivery_delay"),
            ("P1 ", "email", 18, "unknown"), (None, None, None, None), ("P3", "callback", 0, "account")]
    df = spark.createDataFrame(rows, "p string, c string, t long, i string")
    out = df.select(
        priority_segment(F.col("p")).alias("ps"),
        channel_segment(F.col("c")).alias("cs"),
        tenure_segment(F.coalesce(F.col("t"), F.lit(0))).alias("ts"),
    )
    got = [tuple(r) for r in out.collect()]
    assert got == [
        ("critical", "realtime", "new_hire"),
        ("high", "realtime", "mid_tenure"),
        ("standard", "scheduled", "mid_tenure"),
        ("standard", "async", "senior"),
        ("standard", "scheduled", "new_hire"),
        ("standard", "scheduled", "new_hire"),
    ]
    cx = df.select(case_complexity(F.col("i"), priority_segment(F.col("p")))).collect()
    assert [r[0] for r in cx] == ["complex", "medium", "medium", "simple", "simple", "complex"]


def test_rules_hold_without_ansi_mode(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        test_timestamp_styles(spark)
        test_integer_coercion(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)

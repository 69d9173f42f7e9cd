"""Header files bound by name, arrival order on a scan, and the CSV sink format.

The case lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from opskpi.errors import SchemaDriftError
from opskpi.sources.extract import read_agent_roster, read_case_extract

HEADER = "priority,case_id,site_code,customer_id,channel,created_at,handle_seconds,sla_breached,extra_note"
LINES = [
    'P1,C3,S1,U1,chat,2025-10-01 10:00:00,300,0,"first, quoted"',
    "P2,C1,S1,U2,email,10/01/2025 11:00,1e3,1,",
    "P3,C2,S2,U3,phone,,n/a,,last",
]


def write_lines(path, header, lines):
    path.write_text("\n".join([header, *lines]) + "\n")


def test_csv_extract_binds_by_name_and_keeps_arrival_order(spark, tmp_path):
    write_lines(tmp_path / "a.csv", HEADER, LINES)
    df = read_case_extract(spark, str(tmp_path / "a.csv"), fmt="csv")
    rows = df.orderBy("ingest_seq").collect()
    assert [r["case_id"] for r in rows] == ["C3", "C1", "C2"]
    assert df.columns[:15][0] == "ingest_seq" and df.columns[-1] == "extra_note"
    assert rows[0]["extra_note"] == "first, quoted"
    assert rows[0]["issue_type"] is None and rows[0]["resolved_at"] is None and rows[0]["agent_id"] is None
    assert rows[1]["handle_seconds"] == "1e3"


def test_missing_required_columns_are_named_in_order(spark, tmp_path):
    write_lines(tmp_path / "b.csv", "case_id,site_code,created_at", ["C1,S1,2025-10-01"])
    with pytest.raises(SchemaDriftError) as err:
        read_case_extract(spark, str(tmp_path / "b.csv"), fmt="csv")
    assert err.value.missing == ["channel", "customer_id", "handle_seconds", "priority", "sla_breached"]
    write_lines(tmp_path / "r.csv", "agent_id,team,tenure_months", ["A1,TA,3"])
    with pytest.raises(SchemaDriftError) as err:
        read_agent_roster(spark, str(tmp_path / "r.csv"), fmt="csv")
    assert err.value.missing == ["manager"]


def test_csv_with_embedded_newline_needs_multiline(spark, tmp_path):
    write_lines(tmp_path / "m.csv", HEADER, ['P1,C9,S1,U1,chat,2025-10-01,5,0,"two\nlines"', LINES[1]])
    df = read_case_extract(spark, str(tmp_path / "m.csv"), fmt="csv", multiline=True)
    rows = df.orderBy("ingest_seq").collect()
    assert [r["case_id"] for r in rows] == ["C9", "C1"] and rows[0]["extra_note"] == "two\nlines"

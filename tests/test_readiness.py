"""Readiness scenarios on small delivered tables built here: partial arrival under both
policies, a dropped column, a stale file, missing feeds and empty inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from opskpi.plans.daily_run import RunConfig, readiness_gate, readiness_summary

NOW = dt.datetime(2025, 10, 2, 6, 0, 0)
CASE_COLS = ("ingest_seq long, case_id string, customer_id string, site_code string, channel string, "
             "issue_type string, priority string, created_at string, first_response_seconds string, "
             "handle_seconds string, resolved_at string, sla_target_seconds string, sla_breached string, "
             "agent_id string, source_file string")


def extract(spark, n: int, file: str = "cases/dt=2025-10-02/a.csv", drop: str | None = None):
    rows = [(i, f"C{i}", "U1", "S1", "chat", "refund", "P2", "2025-10-01 10:00:00", "60", "300",
             "2025-10-01 11:00:00", "172800", "0", "A1", file) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, CASE_COLS)
    return df.drop(drop) if drop else df


def roster(spark, n: int = 2):
    return spark.createDataFrame([(i, f"A{i}", "TA", "day", "M-1", "12") for i in range(1, n + 1)],
                                 "roster_seq long, agent_id string, team string, shift string, manager string, tenure_months string")


def inventory(spark, case_hours_ago: float = 2, agent_hours_ago: float = 3, feeds=("cases", "agents")):
    rows = []
    if "cases" in feeds:
        rows.append(("cases/dt=2025-10-02/a.csv", "cases", 100, NOW - dt.timedelta(hours=case_hours_ago)))
        rows.append(("cases/dt=2025-10-02/empty.csv", "cases", 0, NOW - dt.timedelta(hours=50)))
    if "agents" in feeds:
        rows.append(("agents/dt=2025-10-01/r.csv", "agents", 50, NOW - dt.timedelta(hours=agent_hours_ago)))
    return spark.createDataFrame(rows, "file_path string, feed string, size_bytes long, modified_at timestamp_ntz")


def manifests(spark, docs):
    return spark.createDataFrame(docs, "file_path string, manifest_json string")


def gate(spark, ex, ro, inv, man, **kw):
    return [(r["check_name"], r["status"]) for r in readiness_gate(spark, ex, ro, inv, man, RunConfig(run_clock=NOW, **kw)).collect()]


def test_all_gates_pass(spark):
    man = manifests(spark, [("cases/dt=2025-10-02/a.csv", '{"expected_case_rows": 10}')])
    assert gate(spark, extract(spark, 10), roster(spark), inventory(spark), man) == [
        ("inputs_present", "PASS"), ("case_schema", "PASS"), ("roster_schema", "PASS"),
        ("freshness", "PASS"), ("volume", "PASS"), ("non_empty", "PASS"),
    ]

"""Comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("case_extract", "agent_roster", "sla_thresholds", "file_inventory", "extract_manifest", "alert_playbook")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    """Equal column names and equal multisets of rows (doubles compared to 1e-9)."""
    assert list(df.columns) == list(expected_cols), (df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, mismatches[:5]

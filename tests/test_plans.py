"""Physical plans: no Python in the hot path, pruned scans, hash joins, partitioned windows."""

from __future__ import annotations

import re

import pytest

from opskpi import jobs
from opskpi.plans import cleaning, enrichment, kpis

from .plans import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def cleaned(spark, sf0001):
    return jobs._cleaned(spark, sf0001, jobs.DEFAULT_AS_OF)


def test_no_python_evaluation_in_kpi_plans(spark, sf0001, cleaned):
    enriched = enrichment.enrich_cases(cleaned, jobs._roster(spark, sf0001), jobs._thresholds(spark, sf0001))
    frames = [
        kpis.daily_site_snapshot(cleaned),
        kpis.agent_daily_productivity(cleaned),
        kpis.sla_breach_kpi(enriched),
        kpis.first_response_trend(enriched),
        kpis.productivity_rank(enriched),
        kpis.complexity_mix(enriched),
        kpis.backlog_risk(enriched),
    ]
    for df in frames:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_snapshot_reads_only_the_columns_it_needs(cleaned):
    text = plan_text(kpis.daily_site_snapshot(cleaned))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("customer_id" not in s and "source_file" not in s for s in schemas)


def test_windows_are_partitioned(spark, sf0001, cleaned):
    enriched = enrichment.enrich_cases(cleaned, jobs._roster(spark, sf0001), jobs._thresholds(spark, sf0001))
    text = plan_text(kpis.first_response_trend(enriched))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_cleaning_deduplicates_once(spark, sf0001):
    extract = jobs._extract(spark, sf0001)
    cleaned = cleaning.clean_cases(extract, jobs._roster(spark, sf0001), cap=1000)
    text = plan_text(cleaned)
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text

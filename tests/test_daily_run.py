"""The daily run on the smallest tables: outputs, reruns, readiness stops and publishing."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.errors import DataReadinessError
from opskpi.operators.dedupe import dedupe_extract, dedupe_in_arrival_order
from opskpi.plans import cleaning, daily_run

from .plans import plan_text


def test_run_writes_every_output_with_matching_counts(spark, sf0001, tmp_path):
    out = str(tmp_path / "runs")
    counts = {r["output_name"]: r["row_count"] for r in jobs.daily_kpi_run_job(spark, sf0001, out_root=out).collect()}
    assert list(counts) == list(daily_run.OUTPUTS)
    assert counts["cases_cleaned"] == jobs.clean_cases_job(spark, sf0001).count()
    assert counts["kpi_daily_snapshot"] == jobs.daily_site_snapshot_job(spark, sf0001).count()
    assert counts["agent_productivity_daily"] == jobs.agent_daily_productivity_job(spark, sf0001).count()
    (run,) = os.listdir(out)
    folder = f"{out}/{run}"
    snapshot = spark.read.option("header", True).csv(f"{folder}/kpi_daily_snapshot")
    assert snapshot.count() == counts["kpi_daily_snapshot"]
    keys = [(r["created_date"], r["site_code"] or "") for r in snapshot.collect()]
    assert keys == sorted(keys)
    audit = json.loads(spark.read.text(f"{folder}/data_quality_audit").first()[0])
    assert set(audit) == {"audit", "validation_checks", "readiness"}
    assert audit["audit"]["raw_case_rows"] - audit["audit"]["raw_case_duplicates"] == audit["audit"]["clean_case_rows"]
    decision = json.loads(spark.read.text(f"{folder}/publish_decision").first()[0])
    failed = any(line.startswith("FAIL") for line in audit["validation_checks"])
    assert decision["publish_allowed"] is (not failed)
    # A rerun of the same run replaces its outputs.
    jobs.daily_kpi_run_job(spark, sf0001, out_root=out)
    assert os.listdir(out) == [run]
    assert spark.read.option("header", True).csv(f"{folder}/kpi_daily_snapshot").count() == counts["kpi_daily_snapshot"]


def test_readiness_failure_writes_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "runs")
    with pytest.raises(DataReadinessError):
        jobs.daily_kpi_run_job(spark, sf0001, out_root=out, run_clock=dt.datetime(2030, 1, 1))
    assert not os.path.exists(out)


def staged_run(spark, folder, allowed):
    # A made-up staged run: tiny tables and documents written by the test.
    spark.createDataFrame([("1", "a"), ("2", "")], "k string, v string").coalesce(1).write.option("header", True).csv(
        f"{folder}/cases_cleaned")
    for name in ("kpi_daily_snapshot", "agent_productivity_daily"):
        spark.createDataFrame([("x",)], "k string").write.option("header", True).csv(f"{folder}/{name}")
    spark.createDataFrame([("{}",)], "value string").write.text(f"{folder}/data_quality_audit")
    if allowed is not None:
        doc = json.dumps({"publish_allowed": allowed, "generated_at_utc": "2025-10-01T00:00:00"})
        spark.createDataFrame([(doc,)], "value string").write.text(f"{folder}/publish_decision")


@pytest.mark.parametrize("allowed", [True, False, None])
def test_publish_only_when_allowed(spark, tmp_path, allowed):
    run = str(tmp_path / "staging" / "run=20251001T000000")
    staged_run(spark, run, allowed)
    dest = str(tmp_path / "published")
    os.makedirs(dest)
    marker = f"{dest}/previous.txt"
    with open(marker, "w") as fh:
        fh.write("previous content")
    rows = daily_run.publish_if_allowed(spark, run, dest)
    assert [name for name, _ in rows] == list(daily_run.OUTPUTS)
    assert all(flag is (allowed is True) for _, flag in rows)
    assert open(marker).read() == "previous content"
    if allowed:
        folder = daily_run.published_folder(spark, dest)
        assert "/run=20251001T000000/" in folder
        copied = spark.read.text(f"{folder}/cases_cleaned").collect()
        source = spark.read.text(f"{run}/cases_cleaned").collect()
        assert [r[0] for r in copied] == [r[0] for r in source]
        daily_run.publish_if_allowed(spark, run, dest)
        assert daily_run.published_folder(spark, dest) != folder and os.path.isdir(folder.removeprefix("file:"))
    else:
        assert sorted(os.listdir(dest)) == ["previous.txt"]
        assert daily_run.published_folder(spark, dest) is None


def test_counters_taken_while_writing_equal_the_audits(spark, data_root, tmp_path):
    for name in ("sf0.001", "odd"):
        tables = str(data_root / name)
        cleaned, counts = cleaning.stage_cases(
            jobs.read_case_extract_job(spark, tables), jobs.read_agent_roster_job(spark, tables), str(tmp_path / name)
        )
        audit = jobs.clean_audit_job(spark, tables).first().asDict()
        assert {k: counts[k] for k in audit} == audit
        assert counts["negative"] == cleaned.where("handle_seconds_capped < 0").count()
        assert counts["undated"] == cleaned.where("created_ts is null").count()


def test_staged_cases_of_odd_extracts(spark, sf0001, tmp_path):
    """An extract without lines, and one in which every handle time is negative."""
    extract, roster = jobs.read_case_extract_job(spark, sf0001), jobs.read_agent_roster_job(spark, sf0001)
    cleaned, counts = cleaning.stage_cases(extract.where("ingest_seq < 0"), roster, str(tmp_path / "none"))
    assert cleaned.isEmpty() and set(counts.values()) == {0}
    negative = extract.withColumn("handle_seconds", F.when(F.col("ingest_seq") % 2 == 0, F.concat(F.lit("-"), F.col("ingest_seq"))))
    cleaned, counts = cleaning.stage_cases(negative.where("ingest_seq > 0"), roster, str(tmp_path / "negative"))
    assert 0 < counts["negative"] == cleaned.where("handle_seconds_capped < 0").count() < counts["clean_case_rows"]


def test_staging_shuffles_the_extract_once(spark, sf0001):
    cases = cleaning._uncapped_cases(jobs.read_case_extract_job(spark, sf0001), jobs.read_agent_roster_job(spark, sf0001), jobs.DEFAULT_AS_OF)
    assert len(re.findall(r"Arguments: hashpartitioning\(case_id", plan_text(cases))) == 1


def test_whole_lines_move_only_into_arrival_order(spark, sf0001):
    cases = cleaning.cases_by_arrival(jobs.read_case_extract_job(spark, sf0001), jobs.read_agent_roster_job(spark, sf0001)).persist()
    try:
        assert len(re.findall(r"Arguments: rangepartitioning\(", plan_text(cases))) == 1
        cases.count()
        written = cleaning.cap_and_count(cases)[0].orderBy("ingest_seq")
        assert "Exchange" not in plan_text(written).split("InMemoryRelation")[0]
        assert [r.ingest_seq for r in written.collect()] == sorted(r.ingest_seq for r in jobs.dedupe_extract_job(spark, sf0001).collect())
    finally:
        cases.unpersist()


def test_arrival_order_keeps_the_same_lines(spark):
    """Made-up lines: repeats, shared and missing arrival numbers, missing and empty keys."""
    lines = spark.createDataFrame(
        [(5, "a", "x", 1), (2, "a", "x", 2), (2, "b", "x", 3), (9, "b", "x", 4), (None, "c", "x", 5), (1, "c", "x", 6),
         (7, None, None, 7), (3, None, "", 8), (4, "d", "x", 9), (4, "d", "x", 9), (4, "a", "y", 10)],
        "ingest_seq long, case_id string, created_at string, line int",
    )
    kept = [r.line for r in dedupe_in_arrival_order(lines).collect()]
    assert kept[0] == 5 and sorted(kept[1:3]) == [2, 3] and kept[3] == 8 and sorted(kept[4:]) == [9, 10]
    assert sorted(kept) == sorted(r.line for r in dedupe_extract(lines).collect())


def test_more_lines_are_sorted_by_more_tasks(spark):
    """Made-up lines: the sort of whole lines deals them over tasks by their number, whatever the session's default."""
    lines = spark.range(1_300_000).selectExpr("id as ingest_seq", "string(id) as case_id", "'x' as created_at")
    tasks = [int(re.search(r"rangepartitioning\(ingest_seq\S* ASC NULLS FIRST, (\d+)\)", plan_text(dedupe_in_arrival_order(lines, n)))[1])
             for n in (None, 5, 20_000_000, 150_000_000, 1_000_000_000)]
    assert tasks == [13, spark.sparkContext.defaultParallelism, 200, 200, 1000]

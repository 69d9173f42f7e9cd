"""Streaming ingest across restarts and batch replays, and the current-state case table.

The extract of the odd tables is split here into delivery files by arrival order, so the
stream sees several deliveries; the files are the test's own copies.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from opskpi.functions.timestamps import normalize_timestamps
from opskpi.operators.dedupe import dedupe_extract
from opskpi.plans.case_state import current_cases, latest_lines, latest_version, upsert_cases
from opskpi.sources.extract import read_case_extract
from opskpi.streaming.ingest import LandingBatch, day_counts, landed_table, latest_counts, start_extract_stream


def split_deliveries(spark, odd, folder, parts=4):
    df = read_case_extract(spark, f"{odd}/case_extract.parquet")
    bounds = df.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for k in range(parts):
        part = df.where((F.col("ingest_seq") >= lo + k * step) & (F.col("ingest_seq") < lo + (k + 1) * step))
        path = f"{folder}/delivery_{k}"
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return df, paths


def place(paths, source, first, last, base_time):
    """Move delivery files into the watched folder with increasing modification times."""
    for k in range(first, last):
        for name in os.listdir(paths[k]):
            if name.endswith(".parquet"):
                target = f"{source}/d{k}_{name}"
                os.link(f"{paths[k]}/{name}", target)
                os.utime(target, (base_time + k, base_time + k))


def test_stream_restart_gives_batch_result(spark, odd, tmp_path):
    full, paths = split_deliveries(spark, odd, str(tmp_path / "deliveries"))
    source = tmp_path / "incoming"
    source.mkdir()
    landing, counts, ckpt = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    base = time.time() - 1000
    place(paths, str(source), 0, 2, base)
    q = start_extract_stream(spark, str(source), landing, ckpt, counts=counts, max_files_per_trigger=1)
    q.awaitTermination()
    first_run = landed_table(spark, landing).count()
    place(paths, str(source), 2, 4, base)
    q = start_extract_stream(spark, str(source), landing, ckpt, counts=counts, max_files_per_trigger=1)
    q.awaitTermination()

    expected = normalize_timestamps(dedupe_extract(full), {"created_ts": "created_at", "resolved_ts": "resolved_at"})
    got = landed_table(spark, landing)
    assert first_run < got.count()
    assert sorted(r[0] for r in got.select("ingest_seq").collect()) == sorted(
        r[0] for r in expected.select("ingest_seq").collect()
    )
    assert got.subtract(expected.select(*got.columns)).count() == 0
    want = {tuple(r) for r in day_counts(expected).collect()}
    assert {tuple(r) for r in latest_counts(spark, counts).collect()} == want


def test_replayed_batch_neither_loses_nor_repeats(spark, odd, tmp_path):
    full = read_case_extract(spark, f"{odd}/case_extract.parquet")
    early, late = full.where(F.col("ingest_seq") <= 12000), full.where(F.col("ingest_seq") > 12000)
    landing, counts = str(tmp_path / "landing"), str(tmp_path / "counts")
    handler = LandingBatch(landing, counts)
    handler(early, 0)
    handler(late, 1)
    once = (landed_table(spark, landing).count(), sorted((tuple(r) for r in latest_counts(spark, counts).collect()), key=str))
    handler(late, 1)
    twice = (landed_table(spark, landing).count(), sorted((tuple(r) for r in latest_counts(spark, counts).collect()), key=str))
    assert once == twice
    assert once[0] == dedupe_extract(full).count()


def test_a_batch_reads_only_its_own_days(spark, odd, tmp_path):
    full = read_case_extract(spark, f"{odd}/case_extract.parquet").withColumn("note", F.lit("kept"))
    handler = LandingBatch(str(tmp_path / "landing"))
    handler(full.drop("note"), 0)
    landed = spark.read.parquet(str(tmp_path / "landing"))
    day = landed.where("landed_day > 0").first().landed_day
    batch = landed.where(F.col("landed_day") == day).withColumn("__key", F.coalesce("created_at", F.lit("")))
    seen = handler.seen_keys(landed, batch)
    assert seen.count() == batch.count()
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "landed_day#" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]
    # Nothing new: the batch lands without rows, and the table stays readable.
    handler(full, 1)
    assert landed_table(spark, str(tmp_path / "landing")).count() == landed.count()
    more = full.limit(1).withColumn("case_id", F.lit("another case"))
    handler(more, 2)
    assert landed_table(spark, str(tmp_path / "landing")).where("note = 'kept'").count() == 1


@pytest.mark.parametrize("fold_after", [16, 2])
def test_case_state_is_order_free_and_idempotent(spark, odd, tmp_path, monkeypatch, fold_after):
    monkeypatch.setattr("opskpi.plans.case_state.FOLD_AFTER", fold_after)
    full = read_case_extract(spark, f"{odd}/case_extract.parquet")
    cuts = [(0, 8000), (8000, 16000), (16000, 10**9)]
    deliveries = [full.where((F.col("ingest_seq") > a) & (F.col("ingest_seq") <= b)) for a, b in cuts]
    root = str(tmp_path / "state")
    for d in deliveries:
        upsert_cases(spark, root, d)
    one_by_one = upsert_cases(spark, root, deliveries[-1])
    at_once = latest_lines(full)
    assert latest_version(spark, root) == 4 and os.path.exists(f"{root}/whole=4") is (fold_after == 2)
    assert current_cases(spark, root).count() == one_by_one.count()
    assert one_by_one.count() == at_once.count() == full.select("case_id").distinct().count()
    assert one_by_one.subtract(at_once).count() == 0 and at_once.subtract(one_by_one).count() == 0

"""A current-state case table kept up to date by merging deliveries.

``state/version=<n>`` holds the latest line of each case in the n-th delivery, so a delivery
costs its own size. After every ``FOLD_AFTER`` deliveries, ``state/whole=<n>`` takes the
latest line of every case up to that version. Readers take the newest whole table and the
deliveries after it, and keep the line with the greatest ``ingest_seq`` per case. This is
idempotent and order-free: re-applying a delivery leaves the content unchanged, and applying
deliveries one at a time or all at once gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators.dedupe import keep_latest
from ..settings import CASE_RAW_COLUMNS
from ..storage import file_system

STATE_COLUMNS = ("case_id", *(c for c in CASE_RAW_COLUMNS if c != "case_id"))
FOLD_AFTER = 16


def latest_lines(lines: DataFrame) -> DataFrame:
    """The latest line per case, with further delivered columns after the fixed ones."""
    extras = [c for c in lines.columns if c not in STATE_COLUMNS]
    return keep_latest(lines, ["case_id"], "ingest_seq").select(*STATE_COLUMNS, *extras)


def _complete(spark: SparkSession, state_root: str, kind: str) -> list[int]:
    """Numbers of the tables of one kind that Spark has marked complete; what a stopped merge left is passed over."""
    fs, marks = file_system(spark, f"{state_root.rstrip('/')}/{kind}=*/_SUCCESS")
    return sorted(int(m.getPath().getParent().getName().split("=")[1]) for m in fs.globStatus(marks) or [])


def latest_version(spark: SparkSession, state_root: str) -> int:
    """The number of deliveries merged so far."""
    return max([0, *_complete(spark, state_root, "version")])


def current_cases(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest line of every case in a table with at least one delivery."""
    root, whole = state_root.rstrip("/"), _complete(spark, state_root, "whole")[-1:]
    later = [v for v in _complete(spark, state_root, "version") if v > sum(whole)]
    paths = [f"{root}/whole={n}" for n in whole] + [f"{root}/version={n}" for n in later]
    tables = [spark.read.parquet(path) for path in paths]
    if len(tables) == 1:
        return tables[0]
    return latest_lines(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables))


def upsert_cases(spark: SparkSession, state_root: str, delivery: DataFrame) -> DataFrame:
    """Merge one delivery into the case table and return the table."""
    root, version = state_root.rstrip("/"), latest_version(spark, state_root) + 1
    latest_lines(delivery).write.mode("overwrite").parquet(f"{root}/version={version}")
    if version % FOLD_AFTER == 0:
        current_cases(spark, root).write.mode("overwrite").parquet(f"{root}/whole={version}")
    return current_cases(spark, root)

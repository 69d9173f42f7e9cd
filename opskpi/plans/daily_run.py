"""The scheduled daily run: gate, clean, aggregate, validate, write, decide, publish.

Outputs of a run are written to its own staging folder, named after the run clock, so a
rerun replaces that run's outputs and never appends. The decision document is written
last. Publishing copies a run's staged outputs to the destination only when its decision
allows it, then moves the destination's pointer document to that run.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType

from ..errors import DataReadinessError
from ..operators import readiness as R
from ..operators.validation import CHECK_SCHEMA, check_messages, publish_allowed, validation_rows
from ..settings import (
    CASE_REQUIRED_COLUMNS,
    DEFAULT_AS_OF,
    MAX_CREATED_NULL_RATE,
    MAX_FILE_LAG_HOURS,
    MIN_ROWS_WITHOUT_MANIFEST,
    PARTIAL_ARRIVAL_POLICY,
    PARTIAL_ARRIVAL_RATIO,
    ROSTER_REQUIRED_COLUMNS,
)
from ..sources.extract import read_agent_roster, read_case_extract
from ..sources.manifests import parse_manifests
from ..sources.sinks import copy_csv_table, copy_text_document, write_csv_table, write_json_document
from ..storage import file_system
from . import cleaning, kpis

OUTPUTS = ("cases_cleaned", "kpi_daily_snapshot", "agent_productivity_daily", "data_quality_audit", "publish_decision")
_POINTER = "number long, run string, folder string, outputs array<string>"
TWO_PLACE_MEASURES = (
    "p1_case_mix_pct",
    "sla_breach_pct",
    "avg_handle_seconds",
    "avg_first_response_seconds",
    "open_case_pct",
)


@dataclasses.dataclass(frozen=True)
class RunConfig:
    """Parameters of one daily run. ``run_clock`` also serves as the readiness clock."""

    run_clock: dt.datetime
    as_of: dt.datetime = DEFAULT_AS_OF
    max_lag_hours: float = MAX_FILE_LAG_HOURS
    partial_arrival_policy: str = PARTIAL_ARRIVAL_POLICY
    partial_arrival_ratio: float = PARTIAL_ARRIVAL_RATIO
    min_rows_without_manifest: int = MIN_ROWS_WITHOUT_MANIFEST
    max_created_null_rate: float = MAX_CREATED_NULL_RATE

    @property
    def run_id(self) -> str:
        return self.run_clock.strftime("%Y%m%dT%H%M%S")


def replay_clock(inventory: DataFrame) -> dt.datetime:
    """A clock for replaying a delivered snapshot: the newest landing of the feed that
    landed longest ago, i.e. the last moment at which every feed had just delivered."""
    row = inventory.groupBy("feed").agg(F.max("modified_at").alias("m")).agg(F.min("m").alias("m")).first()
    return row["m"] if row["m"] is not None else DEFAULT_AS_OF


# Readiness -----------------------------------------------------------------------------


def volume_check(extract: DataFrame, manifests: DataFrame, cfg: RunConfig) -> tuple[DataFrame, DataFrame, str]:
    """The partial-arrival rows, the low-volume rows and which one decides the volume gate.

    Partial arrival applies when a manifest gives a usable count, the minimum volume
    when there are no manifests, and neither when manifests give no usable count.
    """
    partial = R.check_partial_arrival(extract, manifests, cfg.partial_arrival_policy, cfg.partial_arrival_ratio)
    volume = R.check_min_volume(extract, manifests, cfg.partial_arrival_policy, cfg.min_rows_without_manifest)
    stats = manifests.agg(F.count("*").alias("rows"), F.count("expected_case_rows").alias("usable")).first()
    mode = "partial" if stats["usable"] > 0 else ("volume" if stats["rows"] == 0 else "none")
    return partial, volume, mode


def readiness_gate(
    spark: SparkSession,
    raw_extract: DataFrame,
    raw_roster: DataFrame,
    inventory: DataFrame,
    raw_manifests: DataFrame,
    cfg: RunConfig,
    raise_on_fail: bool = False,
    found: dict | None = None,
) -> DataFrame:
    """Run the six gates in order and stop at the first FAIL.

    Order: inputs present, case schema, roster schema, freshness, volume, non-empty.
    Later gates are not evaluated after a FAIL; with ``raise_on_fail`` the FAIL raises
    :class:`DataReadinessError` instead of returning. When ``found`` is given it receives
    the feed lags and the readiness warnings, so a run can report them without
    recomputing the checks.
    """
    rows: list[tuple] = []

    def add(name: str, status: str, message: str) -> bool:
        rows.append((len(rows) + 1, name, status, f"{status}: {message}"))
        if status == "FAIL" and raise_on_fail:
            raise DataReadinessError(f"{name}: {message}")
        return status == "FAIL"

    present = R.check_inputs_present(spark, inventory).collect()
    missing_feeds = [r["feed"] for r in present if r["status"] == "FAIL"]
    if add("inputs_present", "FAIL" if missing_feeds else "PASS",
           f"no landed file for {missing_feeds}" if missing_feeds else "both feeds have landed files"):
        return spark.createDataFrame(rows, CHECK_SCHEMA)
    for name, df, required in (
        ("case_schema", raw_extract, CASE_REQUIRED_COLUMNS),
        ("roster_schema", raw_roster, ROSTER_REQUIRED_COLUMNS),
    ):
        missing = sorted(c for c in required if c not in set(df.columns))
        if add(name, "FAIL" if missing else "PASS",
               f"missing columns {missing}" if missing else "all required columns present"):
            return spark.createDataFrame(rows, CHECK_SCHEMA)
    extract = read_case_extract(spark, raw_extract)
    roster = read_agent_roster(spark, raw_roster)
    fresh = R.check_freshness(inventory, cfg.run_clock, cfg.max_lag_hours).collect()
    if found is not None:
        found["case_file_lag_hours"], found["agent_file_lag_hours"] = R.feed_lags(fresh)
    stale = [f"{r['feed']} lag={r['lag_hours']}h" for r in fresh if r["status"] == "FAIL"]
    lags = ", ".join(f"{r['feed']} lag={r['lag_hours']}h" for r in fresh)
    if add("freshness", "FAIL" if stale else "PASS",
           f"newest file is older than {cfg.max_lag_hours} hours: {', '.join(stale)}" if stale else f"{lags}"):
        return spark.createDataFrame(rows, CHECK_SCHEMA)
    manifests = parse_manifests(raw_manifests)
    partial, volume, mode = volume_check(extract, manifests, cfg)
    if mode == "none":
        status, message = "PASS", "manifests give no usable row count"
        warnings = []
    else:
        check = partial.persist() if mode == "partial" else volume
        try:
            g = R.gate_status(check).first()
            warnings = R.readiness_warnings(
                R.shortfall_stats(check, volume.limit(0)) if mode == "partial" else R.shortfall_stats(partial.limit(0), check)
            )
        finally:
            check.unpersist()
        status = g["status"]
        message = f"{mode} check over {g['rows']} row(s)"
    if found is not None:
        found["readiness_warnings"] = warnings
    if add("volume", status, message):
        return spark.createDataFrame(rows, CHECK_SCHEMA)
    counts = {r["table_name"]: r["row_count"] for r in R.check_non_empty(extract, roster).collect()}
    empty = [t for t, n in counts.items() if n == 0]
    add("non_empty", "FAIL" if empty else "PASS",
        f"empty input {empty}" if empty else f"{counts['case_extract']} case lines, {counts['agent_roster']} roster lines")
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def readiness_summary(spark: SparkSession, extract: DataFrame, inventory: DataFrame, raw_manifests: DataFrame,
                      cfg: RunConfig) -> DataFrame:
    """Lags per feed and the readiness warnings of the volume checks (one row)."""
    manifests = parse_manifests(raw_manifests)
    freshness = R.check_freshness(inventory, cfg.run_clock, cfg.max_lag_hours)
    partial, volume, _ = volume_check(extract, manifests, cfg)
    return R.readiness_report(spark, freshness, partial, volume)


# Validation ----------------------------------------------------------------------------


def validation_report(
    spark: SparkSession,
    extract: DataFrame,
    cleaned: DataFrame,
    snapshot: DataFrame,
    readiness_warnings: list[str],
    cfg: RunConfig,
) -> DataFrame:
    """Checks 1-4 in order, then one row per readiness warning."""
    clean = cleaned.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("handle_seconds_capped") < 0).alias("negative"),
        F.count_if(F.col("created_ts").isNull()).alias("undated"),
    ).first()
    raw_rows = extract.count()
    bad = snapshot.agg(F.count_if(_bad_pct("sla_breach_pct") | _bad_pct("open_case_pct")).alias("bad")).first()["bad"]
    rate = clean["undated"] / clean["rows"] if clean["rows"] else 0.0
    checks = check_messages(clean["negative"], bad, raw_rows, clean["rows"], rate, cfg.max_created_null_rate)
    return spark.createDataFrame(validation_rows(checks, readiness_warnings), CHECK_SCHEMA)


def _bad_pct(c: str):
    col = F.col(c)
    return col.isNull() | F.isnan(col) | (col < 0) | (col > 100)


AUDIT_COUNTERS = (
    "raw_case_rows",
    "raw_case_missing_resolved",
    "raw_case_missing_agent",
    "raw_case_duplicates",
    "clean_case_rows",
    "clean_missing_resolution_seconds",
    "clean_invalid_duration_flag",
    "open_case_count",
)


def audit_row(raw: dict, clean: dict, checks: list[tuple], readiness: dict) -> dict:
    """The flat audit record: eight counters, check lines and readiness figures."""
    out = {k: int(raw[k]) for k in AUDIT_COUNTERS[:4]}
    out.update({k: int(clean[k]) for k in AUDIT_COUNTERS[4:]})
    out["validation_checks"] = [r[3] for r in sorted(checks)]
    out["case_file_lag_hours"] = readiness["case_file_lag_hours"]
    out["agent_file_lag_hours"] = readiness["agent_file_lag_hours"]
    out["readiness_warnings"] = list(readiness["readiness_warnings"])
    return out


AUDIT_SCHEMA = (
    "raw_case_rows long, raw_case_missing_resolved long, raw_case_missing_agent long, raw_case_duplicates long, "
    "clean_case_rows long, clean_missing_resolution_seconds long, clean_invalid_duration_flag long, "
    "open_case_count long, validation_checks array<string>, case_file_lag_hours double, "
    "agent_file_lag_hours double, readiness_warnings array<string>"
)

DECISION_SCHEMA = StructType(
    [StructField("publish_allowed", BooleanType(), False), StructField("generated_at_utc", TimestampNTZType(), False)]
)


def audit_document(audit: DataFrame) -> DataFrame:
    """The audit record nested as ``{audit, validation_checks, readiness}``."""
    return audit.select(
        F.struct(*AUDIT_COUNTERS).alias("audit"),
        "validation_checks",
        F.struct("case_file_lag_hours", "agent_file_lag_hours", "readiness_warnings").alias("readiness"),
    )


def decision_frame(spark: SparkSession, allowed: bool, cfg: RunConfig) -> DataFrame:
    """One row: whether publishing is allowed, stamped with the run clock."""
    return spark.createDataFrame([(bool(allowed), cfg.run_clock)], DECISION_SCHEMA)


# The run -------------------------------------------------------------------------------


@dataclasses.dataclass
class RunResult:
    """What a run wrote: its folder, the row count of each output and the decision."""

    folder: str
    row_counts: dict
    checks: list
    audit: dict
    publish_allowed: bool


def run_daily(
    spark: SparkSession,
    raw_extract: DataFrame,
    raw_roster: DataFrame,
    inventory: DataFrame,
    raw_manifests: DataFrame,
    out_root: str,
    cfg: RunConfig,
) -> RunResult:
    """Gate, clean, compute the site and agent KPIs, validate and write the run outputs.

    A readiness FAIL raises before anything is written. Outputs are written even when
    validation fails; only the decision differs. Whole lines are shuffled once, into arrival
    order: the cleaned table stays with the tasks in that order, and every later step reads it there.
    """
    readiness: dict = {}
    readiness_gate(spark, raw_extract, raw_roster, inventory, raw_manifests, cfg, raise_on_fail=True, found=readiness)
    extract = read_case_extract(spark, raw_extract)
    roster = read_agent_roster(spark, raw_roster)
    folder = f"{out_root.rstrip('/')}/run={cfg.run_id}"

    # A rerun must not be published by the decision of the run that it replaces.
    write_json_document(decision_frame(spark, False, cfg), f"{folder}/publish_decision")
    raw = cleaning.raw_counts(extract).first().asDict()
    cases = cleaning.cases_by_arrival(extract, roster, cfg.as_of, raw["raw_case_rows"]).persist()
    try:
        cleaned, clean = cleaning.cap_and_count(cases)
        raw["raw_case_duplicates"] = raw["raw_case_rows"] - clean["clean_case_rows"]
        write_csv_table(cleaned, f"{folder}/cases_cleaned", order_by=["ingest_seq"])
        snap, agent_rows = _write_measures(cleaned, folder)
    finally:
        cases.unpersist()

    rate = clean["undated"] / clean["clean_case_rows"] if clean["clean_case_rows"] else 0.0
    checks = validation_rows(
        check_messages(clean["negative"], snap["bad"], raw["raw_case_rows"], clean["clean_case_rows"], rate,
                       cfg.max_created_null_rate),
        readiness["readiness_warnings"],
    )
    audit = audit_row(raw, clean, checks, readiness)
    write_json_document(audit_document(spark.createDataFrame([audit], AUDIT_SCHEMA)), f"{folder}/data_quality_audit")

    allowed = publish_allowed(checks)
    write_json_document(decision_frame(spark, allowed, cfg), f"{folder}/publish_decision")
    counts = {
        "cases_cleaned": int(clean["clean_case_rows"]),
        "kpi_daily_snapshot": int(snap["rows"]),
        "agent_productivity_daily": int(agent_rows),
        "data_quality_audit": 1,
        "publish_decision": 1,
    }
    return RunResult(folder, counts, checks, audit, allowed)


def _write_measures(cleaned: DataFrame, folder: str) -> tuple[Row, int]:
    """Write the site snapshot and the agent table; the snapshot's rows and bad percentages, and the agent rows."""
    # Both are small aggregates: keep them while they are checked, counted and written.
    snapshot = kpis.daily_site_snapshot(cleaned).persist()
    agents = kpis.agent_daily_productivity(cleaned).persist()
    try:
        snap = snapshot.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_bad_pct("sla_breach_pct") | _bad_pct("open_case_pct")).alias("bad"),
        ).first()
        write_csv_table(snapshot, f"{folder}/kpi_daily_snapshot", order_by=list(kpis.SNAPSHOT_KEYS),
                        two_place_columns=TWO_PLACE_MEASURES)
        agent_rows = agents.count()
        write_csv_table(agents, f"{folder}/agent_productivity_daily", order_by=list(kpis.AGENT_DAY_KEYS),
                        two_place_columns=("avg_handle_seconds", "sla_breach_pct"))
    finally:
        snapshot.unpersist()
        agents.unpersist()
    return snap, agent_rows


def read_decision(spark: SparkSession, folder: str) -> bool:
    """The staged decision of a run; a missing document or flag counts as not allowed."""
    try:
        rows = spark.read.schema("publish_allowed boolean, generated_at_utc string").json(
            f"{folder}/publish_decision"
        ).collect()
    except Exception:
        return False
    return bool(rows) and rows[0]["publish_allowed"] is True


def publish_if_allowed(spark: SparkSession, run_folder: str, destination: str,
                       outputs: tuple[str, ...] = OUTPUTS) -> list[tuple[str, bool]]:
    """Copy a run's staged outputs to ``destination`` only when its decision allows it.

    Outputs land in a new folder under ``destination`` each time. A pointer document that
    names it is added last, so readers that follow the newest pointer (see
    :func:`published_folder`) get either the previous run or the whole new one, never a part.
    When publishing is not allowed, nothing under the destination changes.
    """
    allowed = read_decision(spark, run_folder)
    if allowed:
        run_name = run_folder.rstrip("/").rsplit("/", 1)[-1]
        number = time.time_ns()
        target = f"{destination.rstrip('/')}/{run_name}/published={number}"
        for name in outputs:
            src = f"{run_folder}/{name}"
            if name in ("data_quality_audit", "publish_decision"):
                copy_text_document(spark, src, f"{target}/{name}")
            else:
                copy_csv_table(spark, src, f"{target}/{name}")
        pointer = spark.createDataFrame([(number, run_name, target, list(outputs))], _POINTER)
        write_json_document(pointer, f"{destination.rstrip('/')}/pointers/{number}")
    return [(name, allowed) for name in outputs]


def published_folder(spark: SparkSession, destination: str) -> str | None:
    """The folder that holds the outputs published last; None if nothing has been."""
    fs, marks = file_system(spark, f"{destination.rstrip('/')}/pointers/*/_SUCCESS")
    complete = [m.getPath().getParent().toString() for m in fs.globStatus(marks) or []]
    if not complete:
        return None
    newest = max(complete, key=lambda p: int(p.rsplit("/", 1)[1]))
    return spark.read.schema(_POINTER).json(newest).first()["folder"]


def outputs_frame(spark: SparkSession, counts: dict) -> DataFrame:
    """One row per output: name and row count."""
    return spark.createDataFrame([(k, int(counts[k])) for k in OUTPUTS], "output_name string, row_count long")


def published_frame(spark: SparkSession, rows: list[tuple[str, bool]]) -> DataFrame:
    """One row per staged output: name and whether it was published."""
    return spark.createDataFrame(rows, StructType([StructField("output_name", StringType(), False),
                                                   StructField("published", BooleanType(), False)]))

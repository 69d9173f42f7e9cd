"""From the raw case extract to the cleaned case table, with its audit counters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import truncated_long
from ..functions.text import is_blank
from ..functions.timestamps import normalize_timestamps
from ..operators.cleaning import cap_from_above, fill_defaults, flag_open_cases, resolution_duration
from ..operators.dedupe import dedupe_extract, dedupe_in_arrival_order, extract_dedupe_key
from ..operators.quantile import approx_lower_quantile, exact_lower_quantile, quantile_frame
from ..operators.roster import lookup_roster
from ..settings import CASE_RAW_COLUMNS, DEFAULT_AS_OF, HANDLE_CAP_QUANTILE
from ..storage import materialize

DERIVED_COLUMNS = (
    "created_ts",
    "resolved_ts",
    "resolution_seconds",
    "invalid_duration_flag",
    "is_open_case",
    "handle_seconds_capped",
    "team",
    "manager",
)
_CAPPED = "handle_seconds_capped"


def kept_handle_values(extract: DataFrame) -> DataFrame:
    """Converted handle time of every line that deduplication keeps (NULL where it fails).

    One aggregate keyed like the dedupe: ``min_by`` over the arrival order picks the kept
    line's value with a partial aggregate on each task, so repeated keys are combined
    before the shuffle and only four narrow columns move.
    """
    return (
        extract.select(
            F.col("case_id"),
            extract_dedupe_key(F.col("created_at")).alias("__key"),
            F.col("ingest_seq"),
            truncated_long(F.col("handle_seconds")).alias("handle_seconds"),
        )
        .groupBy("case_id", "__key")
        .agg(F.min_by("handle_seconds", "ingest_seq").alias("handle_seconds"))
        .select("handle_seconds")
    )


def handle_cap(extract: DataFrame, q: float = HANDLE_CAP_QUANTILE) -> tuple[int, int]:
    """``(p99, n)``: exact lower ``q`` quantile of the kept lines' handle times, 0 if none."""
    return _cap_of(kept_handle_values(extract), q)


def handle_p99(spark: SparkSession, extract: DataFrame, q: float = HANDLE_CAP_QUANTILE) -> DataFrame:
    """One row: ``p99_handle_seconds`` and ``n_values``."""
    value, n = handle_cap(extract, q)
    return quantile_frame(spark, value, n, "p99_handle_seconds", "n_values")


def handle_p99_approx(extract: DataFrame, q: float = HANDLE_CAP_QUANTILE) -> DataFrame:
    """One row: a sketch estimate of the cap (rank error within 0.001 n) and the exact ``n``."""
    est = approx_lower_quantile(kept_handle_values(extract), "handle_seconds", q)
    return est.select(
        F.col("value").alias("p99_handle_seconds_approx"), F.col("n").alias("n_values")
    )


def clean_cases(
    extract: DataFrame,
    roster: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    cap: int | None = None,
    capped: bool = True,
) -> DataFrame:
    """Deduplicate, parse, default, flag, cap and roster-enrich the raw case extract.

    Only deduplication removes rows. ``cap`` is the handle-time cap; by default the exact
    99th percentile over the whole deduplicated extract, found first from a narrow
    aggregate of the kept lines' handle times, so the full-width pipeline runs once with
    the cap as a constant. Without ``capped``, for results that don't read it,
    ``handle_seconds_capped`` stays NULL and no cap is looked for. Runs in which several
    outputs read the table use :func:`stage_cases`.
    """
    if not capped:
        return _uncapped_cases(extract, roster, as_of).withColumn(_CAPPED, F.lit(None).cast("long"))
    if cap is None:
        cap, _ = handle_cap(extract)
    return cap_from_above(_uncapped_cases(extract, roster, as_of), _CAPPED, cap, _CAPPED)


def stage_cases(
    extract: DataFrame, roster: DataFrame, folder: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> tuple[DataFrame, dict[str, int]]:
    """The cleaned cases from a table written below ``folder``, and their counters.

    The extract is shuffled once. The stored table keeps whole handle times; see :func:`cap_and_count`.
    """
    cases = _uncapped_cases(extract, roster, as_of)
    return cap_and_count(materialize(cases, extract.sparkSession, "cases_uncapped", folder))


def cases_by_arrival(
    extract: DataFrame, roster: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, lines: int | None = None
) -> DataFrame:
    """The cleaned cases with whole handle times, sorted by ``ingest_seq``.

    Deduplication leaves them in that order, so the last sort moves no lines unless the roster
    is too large to be sent to every task. ``lines`` is the extract's number of lines, if known.
    """
    return _uncapped_cases(extract, roster, as_of, partial(dedupe_in_arrival_order, lines=lines)).orderBy("ingest_seq")


def cap_and_count(stored: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Kept cases with their handle times capped, and the counters of the cleaned table.

    ``stored`` is read several times. The counters are those of :func:`clean_audit`,
    ``negative`` capped handle times and cases without a creation time (``undated``).
    """
    cap, _ = _cap_of(stored.select(F.col(_CAPPED).alias("handle_seconds")))
    cleaned = cap_from_above(stored, _CAPPED, cap, _CAPPED)
    counts = cleaned.agg(
        *_clean_counters(),
        F.count_if(F.col(_CAPPED) < 0).alias("negative"),
        F.count_if(F.col("created_ts").isNull()).alias("undated"),
    ).first()
    return cleaned, counts.asDict()


def _uncapped_cases(
    extract: DataFrame, roster: DataFrame, as_of: dt.datetime, dedupe: Callable[[DataFrame], DataFrame] = dedupe_extract
) -> DataFrame:
    """The cleaned cases with whole handle times where the capped ones go."""
    extras = [c for c in extract.columns if c not in CASE_RAW_COLUMNS]
    parsed = normalize_timestamps(dedupe(extract), {"created_ts": "created_at", "resolved_ts": "resolved_at"})
    flagged = resolution_duration(flag_open_cases(fill_defaults(parsed), as_of))
    cases = lookup_roster(flagged.withColumn(_CAPPED, truncated_long(F.col("handle_seconds"))), roster)
    return cases.select(*CASE_RAW_COLUMNS, *DERIVED_COLUMNS, *extras)


def _cap_of(values: DataFrame, q: float = HANDLE_CAP_QUANTILE) -> tuple[int, int]:
    narrow = values.where(F.col("handle_seconds").isNotNull()).persist()
    try:
        return exact_lower_quantile(narrow, "handle_seconds", q)
    finally:
        narrow.unpersist()


def raw_counts(extract: DataFrame) -> DataFrame:
    """Raw lines, and those without a resolution time or an agent, in one scan without a shuffle of lines."""
    return extract.agg(
        F.count("*").alias("raw_case_rows"),
        F.count_if(is_blank(F.col("resolved_at"))).alias("raw_case_missing_resolved"),
        F.count_if(is_blank(F.col("agent_id"))).alias("raw_case_missing_agent"),
    )


def raw_audit(extract: DataFrame) -> DataFrame:
    """Counters over all raw lines, before deduplication.

    Lines are first counted per dedupe key (a partial-and-final aggregate), so the
    number of kept lines is the number of key groups and the table is scanned once.
    """
    per_key = (
        extract.select(
            "case_id",
            extract_dedupe_key(F.col("created_at")).alias("__key"),
            is_blank(F.col("resolved_at")).cast("long").alias("__no_resolution"),
            is_blank(F.col("agent_id")).cast("long").alias("__no_agent"),
        )
        .groupBy("case_id", "__key")
        .agg(
            F.count("*").alias("__lines"),
            F.sum("__no_resolution").alias("__no_resolution"),
            F.sum("__no_agent").alias("__no_agent"),
        )
    )
    totals = per_key.agg(
        F.coalesce(F.sum("__lines"), F.lit(0)).cast("long").alias("raw_case_rows"),
        F.coalesce(F.sum("__no_resolution"), F.lit(0)).cast("long").alias("raw_case_missing_resolved"),
        F.coalesce(F.sum("__no_agent"), F.lit(0)).cast("long").alias("raw_case_missing_agent"),
        F.count("*").alias("__kept"),
    )
    return totals.select(
        "raw_case_rows",
        "raw_case_missing_resolved",
        "raw_case_missing_agent",
        (F.col("raw_case_rows") - F.col("__kept")).alias("raw_case_duplicates"),
    )


def _clean_counters() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("clean_case_rows"),
        F.count_if(F.col("resolution_seconds").isNull()).alias("clean_missing_resolution_seconds"),
        F.count_if(F.col("invalid_duration_flag") == 1).alias("clean_invalid_duration_flag"),
        F.count_if(F.col("is_open_case") == 1).alias("open_case_count"),
    ]


def clean_audit(cleaned: DataFrame) -> DataFrame:
    """Counters over the cleaned cases, after deduplication."""
    return cleaned.agg(*_clean_counters())

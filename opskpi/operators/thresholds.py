"""Effective-dated SLA thresholds: the interval join and overlap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import date_literal
from ..settings import OPEN_END_DATE


def effective_end(col) -> F.Column:
    """Last day of a range; an open end means the far-future end date."""
    return F.coalesce(col, date_literal(OPEN_END_DATE))


def latest_in_force(thresholds: DataFrame) -> DataFrame:
    """Thresholds re-cut into non-overlapping ranges, the latest-starting row winning.

    Each site and priority's range boundaries (every start and every day after an end)
    cut the calendar into segments; a segment takes the covering row with the greatest
    start (then the greatest id). Work is over the small threshold table only; adjacent
    segments of the same row are left as they are, since they match the same cases.
    """
    base = thresholds.select(
        "threshold_id",
        "site_code",
        "priority",
        F.col("effective_start_dt").alias("start"),
        effective_end(F.col("effective_end_dt")).alias("end"),
        "warn_threshold_pct",
        "bad_threshold_pct",
    )
    cuts = base.select("site_code", "priority", F.col("start").alias("cut")).unionByName(
        base.select("site_code", "priority", F.date_add(F.col("end"), 1).alias("cut"))
    ).distinct()
    w = Window.partitionBy("site_code", "priority").orderBy("cut")
    segments = cuts.select(
        "site_code", "priority", F.col("cut").alias("seg_start"), F.date_sub(F.lead("cut").over(w), 1).alias("seg_end")
    ).where(F.col("seg_end").isNotNull())
    covering = segments.join(
        base,
        ["site_code", "priority"],
    ).where((F.col("start") <= F.col("seg_start")) & (F.col("end") >= F.col("seg_end")))
    pick = Window.partitionBy("site_code", "priority", "seg_start").orderBy(
        F.col("start").desc(), F.col("threshold_id").desc()
    )
    return (
        covering.withColumn("__rank", F.row_number().over(pick))
        .where(F.col("__rank") == 1)
        .select(
            "threshold_id",
            "site_code",
            "priority",
            F.col("seg_start").alias("effective_start_dt"),
            F.col("seg_end").alias("effective_end_dt"),
            "warn_threshold_pct",
            "bad_threshold_pct",
        )
    )


def join_effective_thresholds(
    cases: DataFrame, thresholds: DataFrame, date_col: str = "created_date", on_overlap: str = "all"
) -> DataFrame:
    """Left interval join of cases to the threshold rows in force on their date.

    Equal site and priority (exact text) and the date within the inclusive range. The
    equality keys make this a hash join with a residual range condition, never a nested
    loop. With ``on_overlap='all'`` overlapping ranges give a case several rows; with
    ``'latest'`` the latest-starting row in force wins and every case keeps one row. A
    case without a match (or without a date) keeps one row with NULL thresholds.
    """
    if on_overlap == "latest":
        thresholds = latest_in_force(thresholds)
    elif on_overlap != "all":
        raise ValueError(f"on_overlap must be 'all' or 'latest', not {on_overlap!r}")
    dim = thresholds.select(
        F.col("threshold_id"),
        F.col("site_code").alias("__site"),
        F.col("priority").alias("__priority"),
        F.col("effective_start_dt").alias("__start"),
        effective_end(F.col("effective_end_dt")).alias("__end"),
        F.col("warn_threshold_pct"),
        F.col("bad_threshold_pct"),
    )
    cond = (
        (F.col("site_code") == F.col("__site"))
        & (F.col("priority") == F.col("__priority"))
        & (F.col(date_col) >= F.col("__start"))
        & (F.col(date_col) <= F.col("__end"))
    )
    return cases.join(dim, cond, "left").drop("__site", "__priority", "__start", "__end")


def threshold_overlaps(thresholds: DataFrame) -> DataFrame:
    """Pairs of threshold rows of one site and priority whose inclusive ranges share a day.

    A self-join on site and priority with a range condition; pairs are only formed
    within one site and priority, whose rows are few.
    """
    base = thresholds.select(
        "threshold_id",
        "site_code",
        "priority",
        F.col("effective_start_dt").alias("start"),
        effective_end(F.col("effective_end_dt")).alias("end"),
    )
    a, b = base.alias("a"), base.alias("b")
    cond = (
        (F.col("a.site_code") == F.col("b.site_code"))
        & (F.col("a.priority") == F.col("b.priority"))
        & (F.col("a.threshold_id") < F.col("b.threshold_id"))
        & (F.col("a.start") <= F.col("b.end"))
        & (F.col("b.start") <= F.col("a.end"))
    )
    return a.join(b, cond, "inner").select(
        F.col("a.threshold_id").alias("threshold_id_a"),
        F.col("b.threshold_id").alias("threshold_id_b"),
        F.col("a.site_code").alias("site_code"),
        F.col("a.priority").alias("priority"),
        F.greatest(F.col("a.start"), F.col("b.start")).alias("overlap_start"),
        F.least(F.col("a.end"), F.col("b.end")).alias("overlap_end"),
    )

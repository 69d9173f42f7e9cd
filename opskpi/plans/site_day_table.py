"""The daily site snapshot as a stored table of which each delivery replaces only the days it changes.

``cases/created_date=<day>`` holds the kept lines of a day's cases and ``site_days/created_date=<day>``
the snapshot made from them. A delivery is compared with those stored lines that it may repeat, and
adds its new lines to their days. Only if one of them takes the place of a stored line, the lines
of that day are written anew. Lines that are stored already aren't added again, so a delivery
that was stopped, or comes again, can be applied once more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import truncated_long
from ..operators.dedupe import extract_dedupe_key, keep_first
from ..settings import DEFAULT_AS_OF, ROSTER_RAW_COLUMNS
from ..storage import file_system, materialize
from .cleaning import clean_cases
from .kpis import daily_site_snapshot
from .reviews import delivery_date

# What the snapshot reads of a case, and what tells its lines apart.
_STORED = "ingest_seq, case_id, created_at, site_code, priority, sla_breached, first_response_seconds, handle_seconds_capped, is_open_case, created_ts"


def _stored_days(spark: SparkSession, table: str, days: list[dt.date]) -> DataFrame | None:
    """The stored rows of some days; only their folders are opened."""
    fs, root = file_system(spark, table)
    paths = [f"{table}/created_date={day}" for day in days]
    found = [path for path in paths if fs.exists(file_system(spark, path)[1])]
    return spark.read.option("basePath", table).parquet(*found) if found else None


def _replace_days(rows: DataFrame, table: str) -> None:
    """Writes the days in ``rows``; the files of other days stay as they are."""
    by_day = rows.repartition("created_date").write.partitionBy("created_date")
    by_day.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def _add_lines(lines: DataFrame, table: str) -> None:
    """Adds lines to the days in ``table``, in one file for each day."""
    lines.repartition("created_date").write.partitionBy("created_date").mode("append").parquet(table)


def _days_of(spark: SparkSession, table: str) -> list[dt.date]:
    fs, root = file_system(spark, table)
    names = [found.getPath().getName() for found in fs.listStatus(root)]
    return [dt.date.fromisoformat(name.split("=")[1]) for name in names if name.startswith("created_date=")]


def apply_delivery(lines: DataFrame, folder: str, cap: int, delivered: dt.date | None) -> list[dt.date]:
    """Merges one delivery into the tables in ``folder`` and returns the days that it touched.

    Of lines with the same case and creation text the first arrival is kept, whichever delivery
    brought it. ``delivered`` is the delivery's date, or None for a first load, which isn't
    counted as a refresh. Handle times are capped at ``cap``. Lines without a readable creation
    time have no day and are left out.
    """
    spark, table = lines.sparkSession, f"{folder}/cases"
    no_agents = spark.range(1).limit(0).select(*(F.lit(None).cast("long" if c == "roster_seq" else "string").alias(c) for c in ROSTER_RAW_COLUMNS))
    cleaned = clean_cases(lines, no_agents, DEFAULT_AS_OF, cap=cap).where("created_ts is not null")
    # Numbers are stored as plain ones, since a day's lines are read again for each delivery that touches it.
    plain = {c: truncated_long(F.col(c)).cast("string") for c in ("sla_breached", "first_response_seconds")}
    fresh = cleaned.withColumns(plain).selectExpr(*_STORED.split(", "), "to_date(created_ts) created_date").withColumn("delivered", F.lit(delivered).cast("date"))
    fs, root = file_system(spark, table)
    if fs.exists(root):
        days = _merge_lines(materialize(fresh, spark, "delivery"), table, delivered)
    else:
        _add_lines(fresh, table)
        days = _days_of(spark, table)
    if not days:
        return []
    snapshot = daily_site_snapshot(_stored_days(spark, table, days))
    _replace_days(snapshot.join(_refreshes(spark, folder, days, delivered), "created_date"), f"{folder}/site_days")
    return sorted(days)


def _merge_lines(fresh: DataFrame, table: str, delivered: dt.date | None) -> list[dt.date]:
    """Stores the lines of a delivery that are kept and returns the days that hold any of them."""
    spark, key = fresh.sparkSession, [F.col("case_id"), extract_dedupe_key(F.col("created_at"))]
    before = _stored_days(spark, table, [r.created_date for r in fresh.select("created_date").distinct().collect()])
    both = fresh.withColumn("stored", F.lit(False))
    if before is not None:
        # Few stored lines come again. They are found by one number a line, and then compared by their texts.
        mark = F.xxhash64(*key)
        again = before.select(*fresh.columns, mark.alias("mark")).join(fresh.select(mark.alias("mark")), "mark", "left_semi")
        both = both.unionByName(again.drop("mark").withColumn("stored", F.lit(True)))
    # A line that comes again doesn't take the place of its stored self.
    order = [F.col("ingest_seq"), F.col("delivered").asc_nulls_first(), F.col("stored").desc()]
    held = both.withColumn("held", F.max("stored").over(Window.partitionBy(*key)))
    merged = materialize(keep_first(held, key, order), spark, "merged_cases")
    touched = merged.where(F.col("delivered").eqNullSafe(F.lit(delivered).cast("date"))).groupBy("created_date").agg(
        F.max(~F.col("stored")).alias("new"), F.max(~F.col("stored") & F.col("held")).alias("replaces")
    ).collect()
    new = merged.where("not stored").select(fresh.columns)
    replaced = [r.created_date for r in touched if r.replaces]
    if any(r.new and not r.replaces for r in touched):
        _add_lines(new.where(~F.col("created_date").isin(replaced)), table)
    if replaced:
        whole = _stored_days(spark, table, replaced).select(fresh.columns).unionByName(new.where(F.col("created_date").isin(replaced)))
        _replace_days(materialize(keep_first(whole, key, order[:2]), spark, "changed_days"), table)
    return [r.created_date for r in touched]


def _refreshes(spark: SparkSession, folder: str, days: list[dt.date], delivered: dt.date | None) -> DataFrame:
    """For each touched day, the last delivery after the first load and how many there were."""
    stored = _stored_days(spark, f"{folder}/site_days", days)
    earlier = {} if stored is None else {
        r.created_date: (r.last, r.n)
        for r in stored.groupBy("created_date").agg(F.max("last_delivery_date").alias("last"), F.max("refreshes").alias("n")).collect()
    }
    rows = []
    for day in days:
        last, n = earlier.get(day, (None, 0))
        rows.append((day, delivered or last, n + (delivered is not None and delivered != last)))
    return spark.createDataFrame(rows, "created_date date, last_delivery_date date, refreshes long")


def site_days(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot of all days."""
    table = spark.read.parquet(f"{folder}/site_days").withColumn("created_date", F.col("created_date").cast("date"))
    return table.select("created_date", *(c for c in table.columns if c not in ("created_date", "last_delivery_date", "refreshes")), "last_delivery_date", "refreshes")


def replay_deliveries(extract: DataFrame, folder: str, cap: int, replay_dates: int = 28) -> DataFrame:
    """Loads all lines before the last ``replay_dates`` delivery dates at once, then applies one delivery for each of these."""
    spark, delivery = extract.sparkSession, delivery_date(F.col("source_file"))
    files = extract.select("source_file").distinct()
    dates = sorted(r.delivery for r in files.select(delivery.alias("delivery")).where("delivery is not null").distinct().collect())
    later = dates[len(dates) - min(replay_dates, len(dates)) :]
    if not later:
        apply_delivery(extract, folder, cap, None)
        return site_days(spark, folder)
    apply_delivery(extract.where(~delivery.isin(later) | delivery.isNull()), folder, cap, None)
    # One folder for each date, so that a delivery costs its own lines only.
    dated = materialize(extract.withColumn("delivery", delivery).where(F.col("delivery").isin(later)), spark, "dated_lines", partition_by=["delivery"])
    for date in later:
        apply_delivery(dated.where(F.col("delivery") == date).drop("delivery"), folder, cap, date)
    return site_days(spark, folder)

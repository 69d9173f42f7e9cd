"""Alerts of consecutive days as one incident, with one notification each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import write_parquet_table
from ..storage import file_system

SUBJECT = ("alert_type", "site_code", "segment")


def incidents(queue: DataFrame, latest_day: DataFrame) -> DataFrame:
    """Unbroken runs of alert days of the same type, site and segment, whatever their rules.

    ``latest_day`` has one row and column: the last day with cases. An incident that lasts until
    then is open. NULL sites and segments form groups of their own; alerts without a date are left
    out. A run is found by its date less its place, which stays the same from one day to the next.
    """
    days = queue.where("alert_date is not null").groupBy(*SUBJECT, "alert_date").agg(
        F.collect_set("rule").alias("rules"), F.min(F.struct("owner_role", "action")).alias("task")
    )
    place = F.row_number().over(Window.partitionBy(*SUBJECT).orderBy("alert_date"))
    runs = days.withColumn("run", F.date_sub("alert_date", place)).groupBy(*SUBJECT, "run").agg(
        F.min("alert_date").alias("first_alert_date"),
        F.max("alert_date").alias("last_alert_date"),
        F.count("*").alias("alert_days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("rules")))).alias("rules"),
        F.min("task").alias("task"),
    )
    latest = latest_day.toDF("latest_day")
    return runs.crossJoin(F.broadcast(latest)).select(
        *SUBJECT, "first_alert_date", "last_alert_date", "alert_days", "rules", "task.owner_role", "task.action",
        F.coalesce(F.col("last_alert_date") == F.col("latest_day"), F.lit(False)).alias("is_open"),
    )


def _same_incident() -> Column:
    """Whether a notification was sent for a day of the incident, also if it has grown at either end since."""
    same = F.col("__notified").between(F.col("first_alert_date"), F.col("last_alert_date"))
    for key in SUBJECT:
        same &= F.col(key).eqNullSafe(F.col(f"__{key}"))
    return same


def notifications(spark: SparkSession, folder: str) -> DataFrame | None:
    """All notifications sent so far; None before the first."""
    path = f"{folder.rstrip('/')}/notifications"
    fs, done = file_system(spark, f"{path}/_SUCCESS")
    return spark.read.parquet(path) if fs.exists(done) else None


def log_incidents(spark: SparkSession, folder: str, found: DataFrame) -> DataFrame:
    """Writes the incident table and adds a notification for each incident that has none yet.

    A rerun, a further day, or late alerts that lengthen or join incidents send nothing again.
    """
    root = folder.rstrip("/")
    write_parquet_table(found, f"{root}/incidents")
    logged = spark.read.parquet(f"{root}/incidents")
    sent, new = notifications(spark, root), logged
    if sent is not None:
        new = logged.join(sent.select(*(F.col(k).alias(f"__{k}") for k in SUBJECT), F.col("notified_date").alias("__notified")), _same_incident(), "left_anti")
    new.select(*SUBJECT, F.col("first_alert_date").alias("notified_date"), "owner_role", "action").write.mode("append").parquet(f"{root}/notifications")
    return logged

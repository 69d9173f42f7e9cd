"""The named tables that analysts query with SQL."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import numeric_value, truncated_long


def publish_analyst_tables(cleaned: DataFrame, roster: DataFrame, thresholds: DataFrame, folder: str) -> DataFrame:
    """Creates or replaces ``fact_cases_raw``, ``dim_agents`` and ``dim_site_sla_thresholds``.

    Their files go to a new place under ``folder`` each time, so a rerun never appends, and what
    an earlier session left behind doesn't stop it. Returns a row for each table and column with
    the table's rows and the column's NULLs, as read back by name.
    """
    spark = cleaned.sparkSession
    tables = {
        "fact_cases_raw": cleaned.withColumns(
            {"first_response_seconds": numeric_value(F.col("first_response_seconds")), "sla_breached": truncated_long(F.col("sla_breached"))}
        ),
        "dim_agents": roster.withColumn("tenure_months", truncated_long(F.col("tenure_months"))),
        "dim_site_sla_thresholds": thresholds,
    }
    version = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.mode("overwrite").format("parquet").option("path", f"{folder.rstrip('/')}/{version}/{name}").saveAsTable(name)
    return reduce(DataFrame.unionByName, (_column_profile(spark.table(name), name) for name in tables))


def _column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: the rows of the table and those in which the column is NULL."""
    nulls = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("null_count")) for c in table.columns]
    counted = table.agg(F.count("*").alias("row_count"), F.array(*nulls).alias("columns"))
    return counted.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
        "table_name", "column_name", "row_count", "null_count"
    )

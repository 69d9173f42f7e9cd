"""Laws that hold on the delivered tables, and results independent of partitioning and zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from opskpi import jobs


def test_counts_reconcile(spark, odd):
    raw = jobs.raw_audit_job(spark, odd).first()
    clean = jobs.clean_audit_job(spark, odd).first()
    assert raw["raw_case_rows"] == clean["clean_case_rows"] + raw["raw_case_duplicates"]
    assert clean["clean_missing_resolution_seconds"] == clean["clean_invalid_duration_flag"]
    snapshot = jobs.daily_site_snapshot_job(spark, odd).agg(F.sum("total_cases"), F.sum("open_cases")).first()
    dated = jobs.clean_cases_job(spark, odd).where(F.col("created_ts").isNotNull())
    assert snapshot[0] == dated.count()
    assert snapshot[1] == dated.where(F.col("is_open_case") == 1).count()
    counts = jobs.stream_site_day_counts_job(spark, odd).agg(F.sum("total_cases"), F.sum("open_cases")).first()
    assert tuple(counts) == tuple(snapshot)


def test_complexity_shares_sum_to_100(spark, odd):
    sums = jobs.complexity_mix_job(spark, odd).groupBy("report_date", "site_code").agg(F.sum("pct_of_site_day").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100) > 0.02).count() == 0


def test_results_do_not_depend_on_partitions_or_zone(spark, sf0001):
    def rows():
        return sorted(
            (tuple(r) for r in jobs.first_response_trend_job(spark, sf0001).collect()), key=lambda r: tuple(map(str, r))
        )

    base = rows()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert rows() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)

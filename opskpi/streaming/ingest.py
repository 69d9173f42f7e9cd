"""Streaming ingest of extract lines into a deduplicated landing table and running counts.

Each micro-batch is handled by ``foreachBatch``:

1. repeats inside the batch are dropped, keeping the first arrival (lowest ``ingest_seq``);
2. lines whose dedupe key already landed in an earlier batch are removed. Repeats share their
   creation text and so their day, by which the landing table is partitioned: a batch reads
   only the days that it holds;
3. the new lines are written to ``landing/epoch=<batch id>`` with overwrite;
4. optionally, per-site daily counts are advanced from the previous version to
   ``counts/epoch=<batch id>``.

Every write is keyed by the batch id and only reads earlier batches, so a batch that is
replayed after a restart rewrites exactly what it wrote before: no line is lost, landed
twice or counted twice. The stream's checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.numbers import truncated_long
from ..functions.timestamps import normalize_timestamps
from ..operators.dedupe import dedupe_extract, extract_dedupe_key
from ..storage import is_file
from ..sources.extract import read_case_extract

COUNT_KEYS = ("created_date", "site_code")
COUNT_COLUMNS = ("total_cases", "open_cases", "breached")
# The day of lines without a creation time; others count from 1970.
UNDATED = -1_000_000


def _read_epochs(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException:
        return None
    return df.where(F.col("epoch") < F.lit(before))


def landed_table(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table: every line kept so far, without the columns it is partitioned by."""
    return spark.read.option("mergeSchema", True).parquet(landing).drop("epoch", "landed_day")


def latest_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The newest version of the running counts."""
    versions = spark.read.parquet(counts)
    last = versions.agg(F.max("epoch").alias("e")).first()["e"]
    return versions.where(F.col("epoch") == F.lit(last)).drop("epoch")


def day_counts(lines: DataFrame) -> DataFrame:
    """Cases, open cases and breach sum per creation day and site over parsed lines."""
    return (
        lines.where(F.col("created_ts").isNotNull())
        .groupBy(F.to_date("created_ts").alias("created_date"), "site_code")
        .agg(
            F.count("*").alias("total_cases"),
            F.count_if(F.col("resolved_ts").isNull()).alias("open_cases"),
            F.coalesce(F.sum(F.coalesce(truncated_long(F.col("sla_breached")), F.lit(0))), F.lit(0)).alias("breached"),
        )
    )


class LandingBatch:
    """``foreachBatch`` handler writing deduplicated lines (and counts) per batch id."""

    def __init__(self, landing: str, counts: str | None = None):
        self.landing = landing.rstrip("/")
        self.counts = counts.rstrip("/") if counts else None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = normalize_timestamps(dedupe_extract(batch), {"created_ts": "created_at", "resolved_ts": "resolved_at"})
        day = F.coalesce(F.unix_date(F.to_date("created_ts")), F.lit(UNDATED))
        lines = lines.withColumn("landed_day", day).withColumn("__key", extract_dedupe_key(F.col("created_at"))).persist()
        try:
            new, prior = lines, _read_epochs(spark, self.landing, epoch_id)
            if prior is not None:
                new = lines.join(self.seen_keys(prior, lines), ["case_id", "__key"], "left_anti").select(*lines.columns)
            path = f"{self.landing}/epoch={epoch_id}"
            new = new.drop("__key").hint("rebalance", F.col("landed_day"))
            new.write.mode("overwrite").partitionBy("landed_day").parquet(path)
            if new.isEmpty():  # a partitioned write of no rows leaves no columns to read
                new.drop("landed_day").write.mode("overwrite").parquet(f"{path}/landed_day={UNDATED}")
        finally:
            lines.unpersist()
        if self.counts:
            self._advance_counts(spark, spark.read.parquet(path), epoch_id)

    @staticmethod
    def seen_keys(prior: DataFrame, batch: DataFrame) -> DataFrame:
        """Keys of this batch that landed in earlier batches, from the partitions of its days.

        The batch's keys are small next to the landing table, so Spark can broadcast them and
        scan the key columns without a shuffle; only the matches, at most one per batch key,
        meet the batch again. The driver sees the batch's distinct days.
        """
        days = [r.landed_day for r in batch.select("landed_day").distinct().collect()]
        landed = prior.where(F.col("landed_day").isin(days))
        landed = landed.select("case_id", extract_dedupe_key(F.col("created_at")).alias("__key"))
        return landed.join(batch.select("case_id", "__key"), ["case_id", "__key"], "left_semi").distinct()

    def _advance_counts(self, spark: SparkSession, new: DataFrame, epoch_id: int) -> None:
        delta = day_counts(new)
        previous = _read_epochs(spark, self.counts, epoch_id)
        if previous is not None:
            last = previous.agg(F.max("epoch").alias("e")).first()["e"]
            if last is not None:
                base = previous.where(F.col("epoch") == F.lit(last)).drop("epoch")
                delta = base.unionByName(delta).groupBy(*COUNT_KEYS).agg(
                    *(F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS)
                )
        delta.select(*COUNT_KEYS, *(F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS)).write.mode(
            "overwrite"
        ).parquet(f"{self.counts}/epoch={epoch_id}")


def start_extract_stream(
    spark: SparkSession,
    source_dir: str,
    landing: str,
    checkpoint: str,
    counts: str | None = None,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream over Parquet extract files in ``source_dir``.

    Files are taken oldest first. With ``available_now`` the query processes what has
    arrived and stops; otherwise it keeps running. Returns the streaming query.
    """
    known = spark.read.option("mergeSchema", True)
    if path_glob:
        known = known.option("pathGlobFilter", path_glob)
    elif is_file(spark, source_dir):  # streams read folders
        source_dir, path_glob = source_dir.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(known.parquet(source_dir if not path_glob else f"{source_dir.rstrip('/')}/{path_glob}").schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = read_case_extract(spark, reader.parquet(source_dir))
    writer = lines.writeStream.foreachBatch(LandingBatch(landing, counts)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

"""Order-aware deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines that one task sorts, and the most when there are many tasks.
_TASK_LINES, _MOST_TASK_LINES = 100_000, 1_000_000
#: Up to so many tasks, Spark writes a shuffle straight to files; for more, it sorts the lines in memory first.
_DIRECT_TASKS = 200


def keep_first(df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key group under ``order_by``; other columns unchanged.

    ``row_number() == 1`` lets Spark place a partial group limit before the shuffle, so
    each task sends at most one row per key: a key holding a large share of the rows is
    reduced map-side and never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def extract_dedupe_key(created_at: Column) -> Column:
    """Raw creation text as a dedupe key; NULL and the empty string count as equal."""
    return F.coalesce(created_at, F.lit(""))


def dedupe_extract(extract: DataFrame) -> DataFrame:
    """Drop repeated extract lines: equal ``case_id`` and raw ``created_at``, first arrival kept."""
    return keep_first(
        extract,
        [F.col("case_id"), extract_dedupe_key(F.col("created_at"))],
        [F.col("ingest_seq").asc()],
    )


def dedupe_in_arrival_order(extract: DataFrame, lines: int | None = None) -> DataFrame:
    """The lines of :func:`dedupe_extract` sorted by ``ingest_seq``, for one shuffle of whole lines.

    The first arrival of each key comes from the key columns alone, combined on each task. It
    joins the sort as a mark that stands right before the line to keep. ``lines`` is the number
    of lines in ``extract``, counted if not given: the more there are, the more tasks sort them,
    so that a task's share fits its memory.
    """
    seq, key = F.col("ingest_seq"), extract_dedupe_key(F.col("created_at"))
    # A line without a number comes before all others.
    first = F.when(F.count(seq) == F.count("*"), F.min(seq)).alias("ingest_seq")
    marks = extract.groupBy("case_id", key.alias("created_at")).agg(first).withColumn("__mark", F.lit(True))
    marked = extract.withColumn("__mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    tasks = _sort_tasks(extract.count() if lines is None else lines, extract.sparkSession.sparkContext.defaultParallelism)
    w = Window.partitionBy("ingest_seq", "case_id", key).orderBy(F.col("__mark").desc())
    after_mark = marked.repartitionByRange(tasks, "ingest_seq").withColumn("__kept", ~F.col("__mark") & F.lag("__mark").over(w))
    return after_mark.where("__kept").select(*extract.columns).orderBy("ingest_seq")


def _sort_tasks(lines: int, least: int) -> int:
    """Tasks that sort so many whole lines: one for each 100,000, but above 200 tasks one for each million."""
    return max(least, min(lines // _TASK_LINES, _DIRECT_TASKS), lines // _MOST_TASK_LINES)


def keep_latest(df: DataFrame, keys: Sequence[Column | str], seq: str) -> DataFrame:
    """Keep the row with the greatest ``seq`` per key (a later line supersedes an earlier one)."""
    return keep_first(df, keys, [F.col(seq).desc()])

"""Exact and approximate order statistics of an integer column.

The exact statistic is the value at 0-based position ``floor(q * (n - 1))`` of the sorted
values (a lower order statistic, never an interpolation). It is found by narrowing a
value range with distributed histograms: every pass is one partial-and-final aggregate
returning at most ``buckets`` rows, and the range shrinks by that factor each pass, so
the driver never sees more than one small histogram and no task sorts the column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

DEFAULT_BUCKETS = 4096


def order_statistic_position(q: float, n: int) -> int:
    """0-based position of the lower ``q`` quantile among ``n`` sorted values."""
    return int(q * (n - 1)) if n > 0 else 0


def exact_lower_quantile(values: DataFrame, column: str, q: float, buckets: int = DEFAULT_BUCKETS) -> tuple[int, int]:
    """``(value, n)``: the exact lower ``q`` quantile of the non-null ``column`` values.

    Returns ``(0, 0)`` when there are no values. ``values`` should be persisted by the
    caller when it is expensive, because each pass rescans it.
    """
    v = F.col(column)
    present = values.select(v.cast("long").alias("v")).where(F.col("v").isNotNull())
    stats = present.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(stats["n"])
    if n == 0:
        return 0, 0
    target = order_statistic_position(q, n)
    lo, hi, below = int(stats["lo"]), int(stats["hi"]), 0
    col = F.col("v")
    while True:
        span = hi - lo + 1
        in_range = present.where(col.between(lo, hi))
        if span <= buckets:
            counts = sorted(in_range.groupBy("v").count().collect(), key=lambda r: r["v"])
            run = below
            for row in counts:
                run += row["count"]
                if run > target:
                    return int(row["v"]), n
            raise AssertionError("order statistic not found in its range")
        width = math.ceil(span / buckets)
        bucket = F.call_function("div", col.cast("decimal(20,0)") - F.lit(lo), F.lit(width))
        hist = sorted(in_range.groupBy(bucket.alias("b")).count().collect(), key=lambda r: r["b"])
        run = below
        for row in hist:
            if run + row["count"] > target:
                b = int(row["b"])
                lo, hi, below = lo + b * width, min(hi, lo + b * width + width - 1), run
                break
            run += row["count"]
        else:
            raise AssertionError("order statistic not found in the histogram")


def approx_lower_quantile(values: DataFrame, column: str, q: float, accuracy: int = 100_000) -> DataFrame:
    """One row ``(value, n)`` with a quantile sketch: rank error at most ``n / accuracy``.

    A single partial-and-final aggregate; ``n`` is exact. The value is 0 when ``n`` is 0.
    """
    v = F.col(column).cast("long")
    return values.where(v.isNotNull()).agg(
        F.coalesce(F.percentile_approx(v, q, accuracy), F.lit(0)).cast("long").alias("value"),
        F.count("*").alias("n"),
    )


def quantile_frame(spark: SparkSession, value: int, n: int, value_name: str, n_name: str) -> DataFrame:
    """A one-row DataFrame holding a computed order statistic."""
    schema = StructType([StructField(value_name, LongType(), False), StructField(n_name, LongType(), False)])
    return spark.createDataFrame([(int(value), int(n))], schema)

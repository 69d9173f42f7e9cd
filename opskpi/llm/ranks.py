"""Gapless positions and running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize


def partition_running_sum(batches: Iterator[pa.RecordBatch], amount: str) -> Iterator[pa.RecordBatch]:
    """Adds ``part``, the task's partition, and ``before``, the sum of ``amount`` over its earlier rows."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
        after = total + np.cumsum(sizes)
        columns = [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(after - sizes)]
        if len(sizes):
            total = int(after[-1])
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "before"])


def add_partition_offsets(rows: DataFrame, amount: str) -> DataFrame:
    """Turns ``before`` within each ``part`` into the sum over all rows of the table that come earlier.

    ``rows`` is a written table, so its partitions stay as they are between the passes. The
    table of offsets has one row for each partition, which bounds what is broadcast.
    """
    tops = rows.groupBy("part").agg(F.max(F.col("before") + F.col(amount)).alias("top"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select("part", F.coalesce(F.sum("top").over(earlier), F.lit(0)).alias("offset"))
    joined = rows.join(F.broadcast(offsets), "part")
    return joined.withColumn("before", F.col("before") + F.col("offset")).drop("part", "offset")


def running_totals(df: DataFrame, order: Sequence[str | Column], amount: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``amount`` over all rows that sort earlier by ``order``.

    With an amount of 1 in each row, ``before`` is the row's position from 0. Rows are dealt
    by range of the whole key, so that one frequent value doesn't end in one task. ``df``
    must be narrow: its columns pass through Python, and it is written once to the shared
    folder. It may have no columns ``part`` and ``before``.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    summed = ranged.mapInArrow(lambda b: partition_running_sum(b, amount), f"{schema}, part int, before long")
    return add_partition_offsets(materialize(summed, df.sparkSession, "running_totals"), amount)

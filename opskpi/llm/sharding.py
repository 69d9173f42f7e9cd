"""Shards along a Hilbert curve, so that readers can skip files by several columns at once.

Each metadata column is cut into ranges of about equally many rows. The Hilbert curve visits
all combinations of ranges and keeps near ones together; documents are sorted along it and
cut into runs. Each file then holds narrow ranges of every column, which Parquet's minimum
and maximum values tell to readers.
"""

from __future__ import annotations

import os.path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ranks import running_totals

# Each column is cut into 2 to this power ranges.
BITS = 5


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of points given as rows of coordinates below 2 ** ``bits``."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in reversed(range(1, bits)):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            upper = axes[i] & bit > 0
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(1, bits):
        flip ^= np.where(axes[-1] & 1 << level > 0, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis ^ flip) >> level & 1
    return index


def _ordinals(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Numbers in the order of each column's values; of texts, the bytes after what all values share."""
    texts = [c for c in columns if docs.schema[c].dataType.typeName() == "string"]
    ends = docs.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max))).first() if texts else {}
    found = []
    for c in columns:
        if c in texts:
            shared = len(os.path.commonprefix([(ends[f"{f}_{c}"] or "").encode() for f in ("min", "max")]))
            part = F.rpad(F.substring(F.col(c).cast("binary"), shared + 1, 6), 6, F.lit(b"\0"))
            found.append(F.conv(F.hex(part), 16, 10).cast("double"))
        else:
            found.append(F.col(c).cast("double"))
    return found


def _ranges(docs: DataFrame, columns: list[str]) -> list[Column]:
    """The range of each column's value, from 0; null is in the first."""
    ordinals, parts = _ordinals(docs, columns), 1 << BITS
    steps = [i / parts for i in range(1, parts)]
    limits = docs.agg(*(F.percentile_approx(o, steps, 10_000).alias(str(i)) for i, o in enumerate(ordinals))).first()
    counted = []
    for ordinal, limit in zip(ordinals, limits):
        above = F.lit(0)
        for i, value in enumerate(sorted(set(limit or []))):
            above = F.when(ordinal > value, i + 1).otherwise(above)
        counted.append(above)
    return counted


def write_shards(docs: DataFrame, path: str, columns: list[str], shards: int, id_col: str = "doc_id") -> None:
    """Writes all rows to folders ``shard=0`` and on, in Hilbert order of ``columns``.

    Shards differ by one row at most, as long as ids are unique (rows that share an id and
    range stay in one shard). Within a shard, files follow each other along the curve. The
    files also have ``curve_index`` and ``row_order``; columns of these names, or named
    shard, are replaced. Nulls stand in the first range of their column. A table without rows
    gives one shard with an empty file.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "curve_index", "row_order")
    cells = np.stack(np.unravel_index(np.arange(1 << BITS * len(columns)), [1 << BITS] * len(columns)), axis=1)
    curve = pd.DataFrame({"__cell": np.arange(len(cells)), "curve_index": hilbert_index(cells, BITS)})
    cell = F.lit(0)
    for part in _ranges(docs, columns):
        cell = cell * (1 << BITS) + part
    # The table has a row for each cell of the grid, whatever the number of documents.
    placed = docs.withColumn("__cell", cell.cast("long")).join(F.broadcast(spark.createDataFrame(curve)), "__cell").drop("__cell")

    order = [F.col("curve_index"), F.col(id_col)]
    keys = running_totals(placed.select("curve_index", id_col, F.lit(1).alias("one")), order, "one")
    n = keys.count()
    starts = keys.where(F.col("before").isin([-(-i * n // shards) for i in range(1, shards)])).orderBy("before").collect()
    shard = F.lit(0)
    for i, start in enumerate(starts):
        beyond = F.col("curve_index") > start.curve_index
        if start[id_col] is not None:
            beyond = beyond | (F.col("curve_index") == start.curve_index) & F.coalesce(F.col(id_col) >= start[id_col], F.lit(False))
        shard = F.when(beyond, i + 1).otherwise(shard)
    ordered = (
        placed.withColumn("shard", shard)
        .repartitionByRange("shard", *order)
        .sortWithinPartitions("shard", *order)
        .withColumn("row_order", F.monotonically_increasing_id())
    )
    if n:
        ordered.write.partitionBy("shard").parquet(path)
    else:
        # A partitioned write of no rows leaves no file, and readers need one for the columns.
        ordered.drop("shard").write.parquet(f"{path}/shard=0")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all shards with ``slot``, their place within the shard from 0; a column of that name is replaced."""
    files = spark.read.parquet(path).withColumn("__run", F.shiftright("row_order", 33))
    # One row for each file: its first row, and how many rows of the shard come before it.
    runs = files.groupBy("shard", "__run").agg(F.min("row_order").alias("__first"), F.count("*").alias("__n"))
    earlier = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    slot = F.col("row_order") - F.col("__first") + F.col("__offset")
    return files.join(F.broadcast(runs), ["shard", "__run"]).withColumn("slot", slot).drop("__run", "__first", "__offset", "row_order")

"""Loading CSV files in which some lines have too few or too many cells.

Such lines are set aside with their file, cells and reason; all others are loaded as usual.
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..storage import materialize
from .extract import read_headed_csv, with_arrival_order


def _file_name(path: Column) -> Column:
    """The delivered file's name: the ``source_file=`` folder in which a file lies, or else its whole path."""
    # A plus sign stands for itself in paths, but for a blank to the decoder.
    plain = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return plain(F.regexp_replace(plain(path), r"^.*/source_file=([^/]+)/.*$", "$1"))


@F.arrow_udf(ArrayType(StringType()))
def _cells(lines: pa.Array) -> pa.Array:
    """The cells of each line, empty ones as null."""
    csv.field_size_limit(2**31 - 1)
    rows = (next(csv.reader(io.StringIO(line, newline=""))) for line in lines.to_pylist())
    return pa.array([[cell or None for cell in row] for row in rows], pa.list_(pa.string()))


def load_with_quarantine(
    spark: SparkSession, landing: str, folder: str, seq_column: str = "ingest_seq", landed_lines: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Writes the good and the malformed lines of all header CSV files below ``landing`` to tables in ``folder``.

    The first table has the files' columns and source_file. The second has source_file,
    ``seq_column`` (a long, NULL if it can't be read), reason (too_few_cells or too_many_cells),
    cell_count and cells. Separators, quotes and line breaks within quotes belong to their cell;
    empty cells are NULL. Files without ``seq_column`` have their lines numbered. The files are
    parsed once. If ``landed_lines`` is given, both tables must have that many lines together.
    """
    lines = read_headed_csv(spark, landing, multiline=True, malformed="__line")
    if seq_column not in lines.columns:
        lines = with_arrival_order(lines, seq_column)
    lines = lines.withColumns({"source_file": _file_name(F.col("__file")), "is_good": F.col("__line").isNull()})
    lines = lines.drop("__file", "__block", "__pos")
    # Split by folder, so that reading one kind of line skips the other.
    lines.write.partitionBy("is_good").parquet(f"{folder}/lines")
    stored = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    good = stored.where("is_good").drop("__line", "header_cells", "is_good")
    bad = stored.where("not is_good").select("source_file", F.col(seq_column).try_cast("long").alias(seq_column), "header_cells", _cells("__line").alias("cells"))
    count = F.size("cells")
    reason = F.when(count < F.col("header_cells"), "too_few_cells").otherwise("too_many_cells")
    quarantine = materialize(bad.select("source_file", seq_column, reason.alias("reason"), count.alias("cell_count"), "cells"), spark, "quarantine", folder)
    if landed_lines is not None and (loaded := good.count() + quarantine.count()) != landed_lines:
        raise ValueError(f"{loaded} of {landed_lines} landed lines were loaded or set aside")
    return good, quarantine

"""Readers of the case extract, the agent roster and the dimension tables.

Delivered tables are bound by column name, never by position: required columns are
checked, absent optional columns appear as NULL, and extra columns pass through after
the fixed ones. Text cells stay exactly as delivered (no trimming, no inference).
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..errors import SchemaDriftError
from ..settings import (
    CASE_OPTIONAL_COLUMNS,
    CASE_RAW_COLUMNS,
    CASE_REQUIRED_COLUMNS,
    ROSTER_OPTIONAL_COLUMNS,
    ROSTER_RAW_COLUMNS,
    ROSTER_REQUIRED_COLUMNS,
)

TABLE_NAMES = (
    "case_extract",
    "agent_roster",
    "sla_thresholds",
    "file_inventory",
    "extract_manifest",
    "alert_playbook",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table under a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with the columns of all its files, not only the first one's."""
    return spark.read.option("mergeSchema", True).parquet(path)


def read_headed_csv(spark: SparkSession, source, multiline: bool, malformed: str | None = None) -> DataFrame:
    """Header CSV files, each bound by its own header; columns that a file lacks are NULL in its rows.

    Files in all folders below ``source`` count. Those with the same header are read
    together. The driver sees one header line a file. With ``malformed``, a column of that name
    holds the whole text of each line whose number of cells isn't its header's, else NULL, and
    ``header_cells`` that number.
    """
    options = {"header": True, "escape": '"', "inferSchema": False, "multiLine": multiline}
    if malformed:
        # Only a reader that takes all columns notices missing and surplus cells.
        options |= {"columnNameOfCorruptRecord": malformed, "columnPruning": False}

    def lines_of(header: str, files: list[str]) -> DataFrame:
        schema = _text_columns(header)
        whole = StructType([*schema, StructField(malformed, StringType())]) if malformed else schema
        found = with_position(spark.read.schema(whole).options(**options).csv(sorted(map(literal_path, files))))
        return found.withColumn("header_cells", F.lit(len(schema))) if malformed else found

    lines = spark.read.option("recursiveFileLookup", True).text(source).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    headers = lines.where("block = 0 and value != ''").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    read = [lines_of(g.header, g.files) for g in groups]
    if not read:
        return spark.read.options(**options).csv(source)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read)


def _text_columns(header: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in next(csv.reader([header.lstrip("\ufeff")]))])


def literal_path(uri: str) -> str:
    """A listed file's path for a reader, which would take some characters for a pattern."""
    return re.sub(r"([][*?{}\\])", r"\\\1", unquote(uri))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one named Parquet table; filters and projections push down to the scan."""
    return _read_parquet(spark, table_path(tables_dir, name))


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required column names absent from ``df``, compared exactly, sorted ascending."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def bind_by_name(
    df: DataFrame,
    table: str,
    ordered: Sequence[str],
    required: Sequence[str],
    optional: Sequence[str],
    seq_column: str,
) -> DataFrame:
    """Project a delivered table onto its fixed column order, checking required columns."""
    missing = missing_columns(df, required)
    if missing:
        raise SchemaDriftError(table, missing)
    present = set(df.columns)
    cols = []
    for name in ordered:
        if name in present:
            cols.append(F.col(name).cast("long" if name == seq_column else "string").alias(name))
        elif name in optional:
            cols.append(F.lit(None).cast("string").alias(name))
        elif name == seq_column:
            raise SchemaDriftError(table, [name])
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    extras = [F.col(c) for c in df.columns if c not in set(ordered)]
    return df.select(*cols, *extras)


_POSITION = ("__file", "__block", "__pos")


def with_position(df: DataFrame) -> DataFrame:
    """A file scan with each row's file and place in it, captured before any shuffle."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
    )


def with_arrival_order(df: DataFrame, seq_column: str) -> DataFrame:
    """Numbers the rows of a scan with positions by file path, then by place in the file."""
    return df.orderBy(*_POSITION).withColumn(seq_column, F.monotonically_increasing_id() + 1)


def _load(spark: SparkSession, source, fmt: str, seq_column: str, multiline: bool = False) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if fmt == "csv":
        # Quoted cells with embedded newlines need multiLine, which makes each file one task.
        df = read_headed_csv(spark, source, multiline)
        if seq_column not in df.columns:
            df = with_arrival_order(df, seq_column)
        return df.drop(*_POSITION)
    if fmt == "parquet":
        return _read_parquet(spark, source)
    return spark.read.format(fmt).load(source)


def read_landed_lines(spark: SparkSession, folder: str, seq_column: str) -> DataFrame:
    """The lines of all header CSV files below a folder as they came, with line breaks inside cells.

    Empty cells are NULL. Columns aren't checked. If the files have no ``seq_column``, lines
    are numbered by file path and place.
    """
    return _load(spark, folder, "csv", seq_column, multiline=True)


def read_case_extract(spark: SparkSession, source, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """The case extract in its fixed raw schema; raises :class:`SchemaDriftError`.

    ``source`` is a path (Parquet by default, or header CSV with ``fmt='csv'``) or a
    DataFrame. ``ingest_seq`` is the arrival order of each line.
    """
    df = _load(spark, source, fmt, "ingest_seq", multiline)
    return bind_by_name(
        df, "case_extract", CASE_RAW_COLUMNS, CASE_REQUIRED_COLUMNS, CASE_OPTIONAL_COLUMNS, "ingest_seq"
    )


def read_agent_roster(spark: SparkSession, source, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """The agent roster in its raw schema; a later ``roster_seq`` supersedes an earlier one."""
    df = _load(spark, source, fmt, "roster_seq", multiline)
    return bind_by_name(
        df, "agent_roster", ROSTER_RAW_COLUMNS, ROSTER_REQUIRED_COLUMNS, ROSTER_OPTIONAL_COLUMNS, "roster_seq"
    )


def read_sla_thresholds(spark: SparkSession, source) -> DataFrame:
    """Effective-dated SLA bands per site and priority."""
    df = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    return df.select(
        F.col("threshold_id").cast("long"),
        F.col("site_code").cast("string"),
        F.col("priority").cast("string"),
        F.col("effective_start_dt").cast("date"),
        F.col("effective_end_dt").cast("date"),
        F.col("warn_threshold_pct").cast("double"),
        F.col("bad_threshold_pct").cast("double"),
    )

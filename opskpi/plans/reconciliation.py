"""Reconciling delivered cases with the control totals of the system that they come from.

A control total holds, for a site and creation day, the number of cases and a fingerprint of
their content: the sum of a hash of each case, which doesn't depend on their order. The source
system sends such totals with its deliveries; ``control_totals`` makes them on either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import parse_mixed_timestamp
from ..operators.aggregates import WHOLE
from ..settings import CASE_RAW_COLUMNS
from .case_state import latest_lines

#: What a case is, apart from how and when its line was delivered.
CASE_CONTENT = tuple(c for c in CASE_RAW_COLUMNS if c not in ("ingest_seq", "source_file"))


def control_totals(extract: DataFrame, content: Sequence[str] = CASE_CONTENT) -> DataFrame:
    """Cases and the fingerprint of their ``content`` per site and creation day, from each case's latest line.

    NULL sites and unreadable days form groups of their own. NULL and empty text count as equal,
    as delivered files don't tell them apart.
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in content]
    return (
        latest_lines(extract)
        .select("site_code", F.to_date(parse_mixed_timestamp(F.col("created_at"))).alias("created_date"), F.xxhash64(*cells).alias("hash"))
        .groupBy("created_date", "site_code")
        .agg(F.count("*").alias("cases"), F.sum(F.col("hash").cast(WHOLE)).alias("fingerprint"))
    )


def compare_totals(expected: DataFrame, received: DataFrame) -> DataFrame:
    """Each site and day with both counts and a status.

    ``missing`` if nothing was received, ``unexpected`` if nothing was announced,
    ``count_differs``, ``content_differs`` if as many cases hold something else, or ``equal``.
    """
    theirs, ours = expected.alias("theirs"), received.alias("ours")
    same = F.col("theirs.created_date").eqNullSafe(F.col("ours.created_date")) & F.col("theirs.site_code").eqNullSafe(F.col("ours.site_code"))
    joined = theirs.join(ours, same, "full")
    status = (
        F.when(F.col("ours.cases").isNull(), "missing")
        .when(F.col("theirs.cases").isNull(), "unexpected")
        .when(F.col("ours.cases") != F.col("theirs.cases"), "count_differs")
        .when(F.col("ours.fingerprint") != F.col("theirs.fingerprint"), "content_differs")
        .otherwise("equal")
    )
    either = lambda name: F.coalesce(F.col(f"theirs.{name}"), F.col(f"ours.{name}")).alias(name)
    count = lambda side: F.coalesce(F.col(f"{side}.cases"), F.lit(0))
    return joined.select(
        either("created_date"),
        either("site_code"),
        count("theirs").alias("expected_cases"),
        count("ours").alias("received_cases"),
        (count("ours") - count("theirs")).alias("difference"),
        status.alias("status"),
    )

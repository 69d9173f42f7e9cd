"""The handle-time cap over time, from one small stored summary for each delivery day.

A summary is a quantile sketch: its size is bounded however many cases the day brings, and
sketches of several days merge into that of the whole span. Old case lines aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import truncated_long
from ..operators.dedupe import extract_dedupe_key
from ..settings import HANDLE_CAP_QUANTILE
from .reviews import delivery_date

#: Values that a sketch keeps at its finest level. Ranks are then off by less than 0.1 % of all values
#: in 99 of 100 sketches, and by 0.2 % practically never; a day of fewer values is kept exactly.
SKETCH_VALUES = 4096


def day_summaries(extract: DataFrame) -> DataFrame:
    """A sketch of the kept lines' handle times for each delivery day: delivery_date, n_values, sketch.

    Repeated lines count once, on the day of the first. Missing and unreadable handle times and
    lines whose file names no delivery day are left out.
    """
    line = F.struct(truncated_long(F.col("handle_seconds")).alias("seconds"), delivery_date(F.col("source_file")).alias("delivery_date"))
    kept = (
        extract.select("case_id", extract_dedupe_key(F.col("created_at")).alias("key"), "ingest_seq", line.alias("line"))
        .groupBy("case_id", "key")
        .agg(F.min_by("line", "ingest_seq").alias("line"))
        .select("line.*")
    )
    present = kept.where("seconds is not null and delivery_date is not null")
    return present.groupBy("delivery_date").agg(F.count("*").alias("n_values"), F.kll_sketch_agg_bigint("seconds", SKETCH_VALUES).alias("sketch"))


def rolling_caps(summaries: DataFrame, days: int = 28, q: float = HANDLE_CAP_QUANTILE) -> DataFrame:
    """For each delivery day, the ``q`` quantile of all handle times delivered in the ``days`` days up to it.

    ``summaries`` is a stored table of :func:`day_summaries`; any number of days and any quantile
    come from the same one. The cap is always one of the values.
    """
    ends = summaries.select(F.col("delivery_date").alias("span_end"))
    covers = F.explode(F.sequence("delivery_date", F.date_add("delivery_date", days - 1)))
    spans = summaries.select(covers.alias("span_end"), "n_values", "sketch").join(ends, "span_end")
    merged = spans.groupBy("span_end").agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_bigint("sketch", SKETCH_VALUES).alias("sketch"))
    cap = F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q)))
    return merged.select(F.col("span_end").alias("delivery_date"), "n_values", cap.alias("cap_seconds"))

"""Text formats in which the case feed delivers its times and numbers."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import truncated_long
from ..functions.timestamps import parse_mixed_timestamp
from .reviews import delivery_date

#: The watched columns, and what reads each.
READERS = {
    "created_at": parse_mixed_timestamp,
    "resolved_at": parse_mixed_timestamp,
    "first_response_seconds": truncated_long,
    "handle_seconds": truncated_long,
    "sla_target_seconds": truncated_long,
    "sla_breached": truncated_long,
}


def format_drift(extract: DataFrame) -> DataFrame:
    """Each format of each watched column: its lines, those that can't be read, and its first delivery.

    A format is the text with digits written as 9 and letters as a. It is new if the column was
    delivered before without it. All lines count, repeated ones too; NULL and empty texts don't.
    """
    known, shapes = string.digits + string.ascii_letters, "9" * len(string.digits) + "a" * len(string.ascii_letters)
    cells = F.array(*(
        F.struct(F.lit(name).alias("column_name"), F.translate(F.col(name), known, shapes).alias("format"), reader(F.col(name)).isNull().alias("unread"))
        for name, reader in READERS.items()
    ))
    lines = extract.select(delivery_date(F.col("source_file")).alias("delivered"), F.inline(cells)).where("format != ''")
    formats = lines.groupBy("column_name", "format").agg(
        F.count("*").alias("line_count"), F.count_if("unread").alias("unread_lines"), F.min("delivered").alias("first_delivery_date")
    )
    earliest = formats.groupBy("column_name").agg(F.min("first_delivery_date").alias("earliest"))
    is_new = F.coalesce(F.col("first_delivery_date") > F.col("earliest"), F.lit(False))
    return formats.join(earliest, "column_name").withColumn("is_new", is_new).drop("earliest")

"""Mixed-style timestamp text.

A value is read by the first of four styles that matches it whole:

* ``Y-M-D h:m:s``
* ``M/D/Y h:m`` (month first)
* ``D-M-Y h:m`` (day first)
* ``Y-M-D`` (midnight)

The year has four digits; the other fields have one or two digits and must form a real
date and time. A run of inner white space counts as one space. Anything else, including
outer spaces, a ``T`` separator, fractions of a second and year 0000, gives NULL. Times
carry no zone: the result is ``timestamp_ntz`` and never moves with the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_N2 = r"[0-9]{1,2}"
# Year 0 is no year. The patterns leave it out, so that a value is converted and not looked at again.
_Y = r"(?!0000)[0-9]{4}"
_GAP = r"\s+"
# The four delivered styles, in the order they are tried; the first one is also tried
# with exactly one space, the common case that needs no rewriting.
_YMD_HMS_ONE_SPACE = rf"^{_Y}-{_N2}-{_N2} {_N2}:{_N2}:{_N2}\z"
STYLE_PATTERNS = (
    rf"^{_Y}-{_N2}-{_N2}{_GAP}{_N2}:{_N2}:{_N2}\z",
    rf"^({_N2})/({_N2})/({_Y}){_GAP}({_N2}):({_N2})\z",
    rf"^({_N2})-({_N2})-({_Y}){_GAP}({_N2}):({_N2})\z",
    rf"^{_Y}-{_N2}-{_N2}\z",
)


def canonical_timestamp_text(col: Column) -> Column:
    """Rewrite a value of one of the four styles as ``Y-M-D h:m[:s]``, else NULL.

    Month-first and day-first values are reordered by their captured fields and given
    zero seconds; a run of inner white space becomes one space.
    """
    return (
        F.when(col.rlike(_YMD_HMS_ONE_SPACE), col)
        .when(col.rlike(STYLE_PATTERNS[0]), F.regexp_replace(col, _GAP, " "))
        .when(col.rlike(STYLE_PATTERNS[1]), F.regexp_replace(col, STYLE_PATTERNS[1], "$3-$1-$2 $4:$5:00"))
        .when(col.rlike(STYLE_PATTERNS[2]), F.regexp_replace(col, STYLE_PATTERNS[2], "$3-$2-$1 $4:$5:00"))
        .when(col.rlike(STYLE_PATTERNS[3]), col)
    )


def parse_mixed_timestamp(col: Column) -> Column:
    """Column expression for one mixed-style text column (see module doc).

    The canonical text is cast to ``timestamp_ntz``, which rejects impossible dates and
    times and never applies a zone.
    """
    return canonical_timestamp_text(col).try_cast("timestamp_ntz")


def normalize_timestamps(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add one parsed ``timestamp_ntz`` column per ``{output: source}`` text column."""
    return df.withColumns({out: parse_mixed_timestamp(F.col(src)) for out, src in columns.items()})

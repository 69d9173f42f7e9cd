"""Finding passages of test sets in training documents.

The windows of some consecutive words of all test items form a hash table that every task
holds; documents are scanned word by word against it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialize

# Words of test items in one broadcast table (at most about 200 bytes each). Larger test sets are scanned for in turns.
MAX_TABLE_WORDS = 2_000_000
# Lower-cases A-Z and turns every other ASCII character that isn't a letter or digit into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
FOUND = "n_words long, spans array<struct<first long, end long>>, items array<string>"
_FOUND_TYPE = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


def normal_words(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(WORD_BYTES).split()


class WindowTable:
    """Windows of test items by length, as packed word numbers, with the items that hold them."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            words = normal_words(text)
            numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32)
            if length := min(window, len(words)):
                table = self.windows.setdefault(length, {})
                for i in range(len(words) - length + 1):
                    table.setdefault(numbers[i : i + length].tobytes(), set()).update([item] if item is not None else [])

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows, in order and apart, and the items found."""
        get = self.numbers.get
        numbers = np.array([get(w, 0) for w in words], np.int32)
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        covered, items = np.zeros(len(words) + 1, np.int32), set()
        for length, table in self.windows.items():
            # Only where all words occur in test items can a window begin.
            for i in np.flatnonzero(known[length:] - known[:-length] == length).tolist():
                if (found := table.get(numbers[i : i + length].tobytes())) is not None:
                    covered[i] += 1
                    covered[i + length] -= 1
                    items |= found
        return _ranges(covered), items


def _ranges(steps: np.ndarray) -> list[tuple[int, int]]:
    """Ranges where the running sum of ``steps`` is above zero."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(steps) > 0]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _merged(spans: list[tuple[int, int]], earlier: list[dict], n_words: int) -> list[tuple[int, int]]:
    steps = np.zeros(n_words + 1, np.int32)
    for first, end in [*spans, *((s["first"], s["end"]) for s in earlier)]:
        steps[first] += 1
        steps[end] -= 1
    return _ranges(steps)


def _window_tables(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[WindowTable]:
    """Tables of at most about MAX_TABLE_WORDS words; the driver holds the items of one at a time."""
    rows, n_words = [], 0
    for item, text in items.select(items[id_col].cast("string"), items[text_col].cast("string")).toLocalIterator():
        rows.append((item, text.encode() if text is not None else None))
        n_words += len(normal_words(rows[-1][1]))
        if n_words >= MAX_TABLE_WORDS:
            yield WindowTable(rows, window)
            rows, n_words = [], 0
    yield WindowTable(rows, window)


def _finder(table) -> Column:
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, earlier in zip(texts, found):
            words = normal_words(text.as_py())
            spans, items = table.value.find(words)
            if earlier := earlier.as_py():
                spans, items = _merged(spans, earlier["spans"], len(words)), items | {*earlier["items"]}
            out.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted(items)})
        return pa.array(out, _FOUND_TYPE)

    return find


def find_test_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    into: str = "found",
) -> DataFrame:
    """``docs`` with a column ``into``: number of words, word ranges that test items cover, and the items.

    Every ``window`` consecutive words of an item are looked for; a shorter item is looked for
    whole, and one without words never occurs. ``spans`` are ranges of word numbers from 0,
    in order and apart; ``items`` are the distinct ids of items with an occurring window,
    sorted as text (an item without an id covers words but isn't listed). Null and empty
    texts have no words. An earlier column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    rows = docs.withColumn(into, F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array').replace(' struct', ':struct')}>"))
    for i, table in enumerate(_window_tables(items, item_id_col, item_text_col, window)):
        if i:  # each turn is a stage of its own, so that tasks hold one table at a time
            rows = materialize(rows, spark, "passages")
        find = _finder(spark.sparkContext.broadcast(table))
        rows = rows.withColumn(into, find(F.col(text_col).cast("binary"), F.col(into)))
    return rows


def covered_words(spans: Column) -> Column:
    """Words in a list of ranges."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans``; a line break stands in for each range."""
    import re

    word = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), ranges.to_pylist()):
            if text and spans:
                at = [m.span() for m in word.finditer(text)]
                kept, start = [], 0
                for s in spans:
                    kept.append(text[start : at[s["first"]][0]])
                    start = at[s["end"] - 1][1]
                text = b"\n".join([*kept, text[start:]])
            out.append(None if text is None else text.decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return cut(text.cast("binary"), spans)

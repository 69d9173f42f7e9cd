"""Removing lines that occur before, in the same words or with a few edits.

Two lines within a few edits share at least one of the segments into which the shorter one
is cut, near the same place. The lines that share a segment in this way are compared with each
other, and only those within the allowed edits are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .batches import batch_slices
from .components import connected_components
from .phrases import SET_BITS, in_bit_set

# Lines compared with each other in one group of rows; the lines of more common segments are dealt out in pairs of parts.
GROUP_LINES = 2000
# Line hashes that a task remembers, so as not to send the same line again and again.
_SEEN_LINES = 1_000_000


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the ``edits`` + 1 nearly equal segments of a line."""
    short, longer = divmod(length, edits + 1)
    sizes = [short + (i > edits - longer) for i in range(edits + 1)]
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def line_keys(line: str, edits: int) -> set[int]:
    """Hashes of the substrings by which a line meets all lines within ``edits`` edits.

    For each length of an equally long or shorter line and each of its segments, these are
    the substrings at the places to which edits before and after can move it. With the same
    length and place, they are the line's own segments, by which longer lines find it.
    """
    n, keys = len(line), set()
    for length in range(max(edits + 1, n - edits), n + 1):
        for i, (start, size) in enumerate(segments(length, edits)):
            moved = start + n - length
            first = max(0, start - i, moved - (edits - i))
            last = min(n - size, start + i, moved + edits - i)
            for at in range(first, last + 1):
                keys.add(xxhash.xxh64_intdigest(line[at : at + size].encode("utf-8", "replace"), length * (edits + 1) + i))
    return keys


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions or substitutions turn ``a`` into ``b``.

    For each number of errors, the bits of an integer say on which of the 2 * edits + 1
    diagonals the texts read so far can be matched; all diagonals advance together.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    while end > start and a[end - min(len(a), len(b)) + len(a) - 1] == b[end - min(len(a), len(b)) + len(b) - 1]:
        end -= 1
    rest = min(len(a), len(b)) - end
    a, b = a[start : len(a) - rest], b[start : len(b) - rest]
    places: dict[str, int] = {}
    for j, char in enumerate(b):
        places[char] = places.get(char, 0) | 1 << j + edits
    inside = (1 << len(b) + edits + 1) - (1 << edits)  # places 0 to len(b) of b
    band = (1 << 2 * edits + 1) - 1
    reached = [(1 << edits + d + 1) - (1 << edits) & inside for d in range(edits + 1)]
    for i, char in enumerate(a):
        same, before = places.get(char, 0) >> i & band, reached
        reached = []
        for d in range(edits + 1):
            now = before[d] & same
            if d:
                now |= before[d - 1] | before[d - 1] >> 1 | reached[d - 1] << 1
            reached.append(now & band & inside >> i + 1)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> len(b) - len(a) + edits & 1)


def _new_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Lines of a column ``text`` with their hashes, each once as far as the task remembers."""
    seen: set[int] = set()
    for batch in batch_slices(batches, "text"):
        found = []
        for text in batch.column("text").to_pylist():
            for raw in (text or b"").split(b"\n"):
                # Cheap checks first: no line has more characters than bytes.
                if len(raw) >= least_chars and (line_id := xxhash.xxh64_intdigest(raw, 42)) not in seen:
                    if len(line := raw.decode("utf-8", "replace")) >= least_chars:
                        seen.add(line_id)
                        found.append((line_id, line))
        if len(seen) > _SEEN_LINES:
            seen.clear()
        yield found


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and line, the distinct ones whose key has more than one line."""
    key, line, shared = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        # The last row waits for the next batch, which may go on with its key.
        key, line = np.concatenate([key, batch.column("key").to_numpy()]), np.concatenate([line, batch.column("line").to_numpy()])
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (line[1:] != line[:-1])])[: len(key)]
        key, line = key[new], line[new]
        again = key[1:] == key[:-1]
        taken = np.concatenate([[shared], again])[: len(key)] | np.concatenate([again, [False]])[: len(key)]
        yield pa.RecordBatch.from_arrays([pa.array(key[:-1][taken[:-1]]), pa.array(line[:-1][taken[:-1]])], names=["key", "node"])
        key, line, shared = key[-1:], line[-1:], bool(taken[-1:].any())
    if shared:
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(line)], names=["key", "node"])


def _link_near(rows: list[tuple[int, str]], edits: int) -> list[tuple[int, int]]:
    """Links that connect all lines within ``edits`` edits; lines already connected aren't compared again."""
    groups: list[list[tuple[int, str]]] = []
    links = []
    for line_id, line in sorted(rows, key=lambda r: (len(r[1]), r[0])):
        joined, others = [(line_id, line)], []
        for group in groups:
            near = None
            for other_id, other in reversed(group):
                if other_id == line_id or within_edits(other, line, edits):
                    near = other_id
                    break
            if near is None:
                others.append(group)
            else:
                links.append((near, line_id))
                joined = group + joined
        joined.sort(key=lambda r: len(r[1]))
        groups = [*others, joined]
    return [(a, b) for a, b in links if a != b]


def _bit_set(nodes: DataFrame) -> np.ndarray:
    """A bit set of hashes for :func:`in_bit_set`; its size is fixed, and a few other hashes seem to be in it."""
    place = F.shiftrightunsigned("node", 65 - SET_BITS.bit_length())
    slots = nodes.select(place.alias("place")).selectExpr("place div 64 slot", "shiftleft(1L, int(place % 64)) bits")
    rows = slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(SET_BITS // 64, np.int64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint8)


def near_lines(docs: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """``node`` and ``component`` for lines, as hashes, that have others within ``edits`` edits."""
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("binary").alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _new_lines(batches, least_chars):
            pairs = [(key, line_id) for line_id, line in found for key in line_keys(line, edits)]
            columns = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], names=["key", "line"])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _new_lines(batches, least_chars):
            ids = np.array([f[0] for f in found], np.uint64)
            wanted = in_bit_set(to_compare.value, ids)
            found_lines = pa.array([f[1] for f in found], pa.string()).filter(pa.array(wanted))
            yield pa.RecordBatch.from_arrays([pa.array(ids[wanted].view(np.int64)), found_lines], names=["node", "line"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        links: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            links += _link_near([(r[3], r[4]) for r in group], edits)
        columns = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], names=["a", "b"])

    by_key = texts.mapInArrow(keys, "key long, line long").repartition("key").sortWithinPartitions("key", "line")
    shared = materialize(by_key.mapInArrow(_shared_keys, "key long, node long"), spark, "shared_segments")
    # Few lines share a segment with another one; only their texts are dealt out.
    to_compare = spark.sparkContext.broadcast(_bit_set(shared.select("node")))
    found = texts.mapInArrow(lines, "node long, line string").groupBy("node").agg(F.first("line").alias("line"))
    found = materialize(found, spark, "line_texts")
    sizes = shared.groupBy("key").agg(F.ceil(F.count("*") / GROUP_LINES).cast("int").alias("parts")).where("parts > 1")
    rows = shared.join(materialize(sizes, spark, "common_segments"), "key", "left").join(found, "node")
    parts = F.coalesce("parts", F.lit(1))
    dealt = (
        rows.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "node", "line")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
    )
    return connected_components(dealt.mapInArrow(compare, "a long, b long"))


def repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_lines and ``repeated``, the numbers (from 0) of lines to remove.

    Lines that are equal, or linked by steps of at most ``edits`` edits, form a class; its
    first line by document id and place stays, the others are repeated. Lines of fewer than
    ``least_chars`` characters repeat only equal ones, as few edits can turn them into quite
    another; empty lines take no part. n_lines counts all lines that hold anything; null and
    empty texts have none. Rows with the same id are taken as one document whose lines share
    their numbers.
    """
    spark = docs.sparkSession
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).where("line != ''")
    lines = materialize(lines.select("doc_id", "place", F.xxhash64("line").alias("node")), spark, "lines")
    near = materialize(near_lines(docs, edits, least_chars), spark, "near_lines")
    classed = lines.join(near, "node", "left").select("doc_id", "place", F.coalesce("component", "node").alias("class"))
    classed = materialize(classed, spark, "line_classes")
    firsts = classed.groupBy("class").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
    firsts = materialize(firsts.where("n > 1").select("class", "first"), spark, "first_lines")
    repeated = classed.join(firsts, "class").where(F.struct("doc_id", "place") != F.col("first"))
    repeated = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("repeated"))
    n_lines = F.coalesce(F.regexp_count("text", F.lit(r"(?m)^[^\n]+")), F.lit(0)).cast("long")
    counted = materialize(docs.select("doc_id", n_lines.alias("n_lines")), spark, "line_counts")
    none = F.array().cast("array<int>")
    return counted.join(repeated, "doc_id", "left").select("doc_id", "n_lines", F.coalesce("repeated", none).alias("repeated"))


def without_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` found; other columns stay as they are."""
    found = repeated.where(F.size("repeated") > 0).select(F.col("doc_id").alias("__repeated_id"), F.col("repeated").alias("__repeated"))
    joined = docs.join(found, docs[id_col] == found["__repeated_id"], "left")
    kept = F.filter(F.split(docs[text_col], "\n", -1), lambda line, i: ~F.array_contains("__repeated", i))
    text = F.when(F.col("__repeated").isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))

"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

All distinct fingerprints are compared exactly, tile by tile. Two fingerprints with
population counts further apart than the radius can't be within it, so tiles hold
fingerprints with one count, and only tiles with near counts meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .batches import text_slices
from .components import connected_components

SHINGLE_SEED = 42
# Fingerprints in a tile, about; a pair of tiles then takes 1 MB.
TILE = 65_536
# Pairs compared at a time, which keeps the work in the processor's caches.
_AT_ONCE = 1 << 18
_LOWER_CASE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a whole text.

    A bit is 1 if it is set in over half the hashes of all shingles, repeats included. A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").translate(_LOWER_CASE).split()
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SHINGLE_SEED) if words else 0
    runs = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([xxhash.xxh64_intdigest(s, SHINGLE_SEED) for s in map(b" ".join, runs)], ">u8")
    ones = sum(
        np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        for i in range(0, len(hashes), 4096)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed long with the same 64 bits."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [simhash(t, shingle_words) for part in text_slices(texts) for t in part.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text.cast("binary"))


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs at most ``radius`` bits apart, in blocks.

    Both sides are taken in the order of the population count of their lower halves, so that
    each block meets only the stretch of the other side whose counts are near enough.
    """
    halves = [np.bitwise_count(side.astype(np.uint32)).astype(np.int16) for side in (left, right)]
    orders = [np.argsort(h, kind="stable") for h in halves]
    left, right = left[orders[0]], right[orders[1]]
    counts, others = halves[0][orders[0]], halves[1][orders[1]]
    step = max(1, _AT_ONCE // max(1, len(right)))
    for i in range(0, len(left), step):
        block = left[i : i + step]
        first = np.searchsorted(others, counts[i] - radius)
        end = np.searchsorted(others, counts[i + len(block) - 1] + radius, "right")
        near = np.flatnonzero(np.bitwise_count(block[:, None] ^ right[None, first:end]) <= radius)
        if len(near):
            a, b = np.divmod(near, end - first)
            yield orders[0][i + a], orders[1][first + b]


def _least_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all near pairs do, at most one for each fingerprint."""
    nodes = np.unique(np.concatenate([left, right]))
    at_left, at_right = np.searchsorted(nodes, left), np.searchsorted(nodes, right)
    root = np.arange(len(nodes))
    for a, b in near_pairs(left, right, radius):
        a, b = at_left[a], at_right[b]
        while True:
            ra, rb = root[a], root[b]
            if (ra == rb).all():
                break
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct longs ``print`` such that all at most ``radius`` bits apart are connected.

    The number of comparisons grows with the square of the distinct fingerprints.
    """
    spark = prints.sparkSession
    sizes = {r.ones: r.n for r in prints.groupBy(F.bit_count("print").alias("ones")).agg(F.count("*").alias("n")).collect()}
    # Tiles are numbered by population count; those near enough to a tile are then a range of numbers.
    first, tiles, end = {}, {}, 0
    for ones in range(65):
        first[ones], tiles[ones] = end, -(-sizes.get(ones, 0) // TILE)
        end += tiles[ones]
    by_ones = lambda values: F.element_at(F.array(*(F.lit(v) for v in values)), F.bit_count("print") + 1)
    starts, shares = by_ones(first[i] for i in range(65)), by_ones(max(1, tiles[i]) for i in range(65))
    last = by_ones(max(first[j] + tiles[j] for j in range(i, min(64, i + radius) + 1)) - 1 for i in range(65))
    numbered = prints.select("print", (starts + F.pmod(F.xxhash64("print"), shares)).cast("int").alias("tile"), last.alias("last"))
    tiled = materialize(numbered.groupBy("tile", "last").agg(F.collect_list("print").alias("prints")), spark, "tiles")
    left = tiled.select(F.col("prints").alias("left"), F.explode(F.sequence("tile", "last")).alias("tile"))
    pairs = left.join(tiled.select("tile", F.col("prints").alias("right")), "tile").select("left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                sides = [s.values.to_numpy(zero_copy_only=False).view(np.uint64) for s in (left, right)]
                links = [pa.array(x.view(np.int64)) for x in _least_links(*sides, radius)]
                yield pa.RecordBatch.from_arrays(links, names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest id that can be reached over links, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any other.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), fingerprint(docs[text_col], shingle_words).alias("print"))
    rows = materialize(rows, spark, "fingerprints")
    firsts = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first")), spark, "distinct_fingerprints")
    members = connected_components(link_fingerprints(firsts.select("print"), radius)).withColumnRenamed("node", "print")
    members = materialize(members, spark, "members")
    grouped = members.join(firsts, "print")
    least = materialize(grouped.groupBy("component").agg(F.min("first").alias("least")), spark, "least")
    linked = members.join(least, "component").select("print", "least")
    classes = firsts.join(linked, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    classes = materialize(classes, spark, "classes")
    return rows.join(classes, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

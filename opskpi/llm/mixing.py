"""Mixing sources to target weights, in blocks of words.

Each source's documents, in the order of their ids, form one stream of words that is cut
into blocks of a fixed length. Every output shard gets a random number of blocks from each
source; a pseudorandom permutation of the source's blocks says which, and starts anew when
all have been taken.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .ranks import running_totals

# Slots of a source that one row stands for until they are dealt out.
_SLOTS_AT_ONCE = 1 << 16


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], total_share: float, most_repeats: float) -> DataFrame:
    """``sources`` (number, source_size) with ``target``: the words that the mix should take of each.

    Source number i has weight i modulo their count. All targets add up to ``total_share`` of
    all words. None is above ``most_repeats`` times its source's size: what is over goes to
    the others by their weights, until none is above.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight)
    limit = F.col("source_size") * float(most_repeats)
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, full = 0.0, -1
    while True:
        # Sources at their limit by the level so far; it only rises, so they stay there.
        above = F.col("weight") * level >= limit
        n, taken, rest = rows.agg(
            F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n == full or not rest:
            return rows.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")
        full, level = n, max(level, (total - (taken or 0)) / rest)


def permute(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(n) puts each index; each ``key`` has its own.

    Four Feistel rounds permute the next larger even power of 2; results beyond n go through
    again until they fall within.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, key, n = index.astype(np.uint64), key.astype(np.uint64), n.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        low, high = value[todo] & mask[todo], value[todo] >> half[todo]
        for i in range(4):
            mixed = (low + key[todo] + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            low, high = high ^ (mixed >> np.uint64(32)) & mask[todo], low
        value[todo] = high << half[todo] | low
        todo = todo[value[todo] >= n[todo]]
    return value.astype(np.int64)


def _deal_slots(batches: Iterator[pa.RecordBatch], shards: int, seed: int) -> Iterator[pa.RecordBatch]:
    """For each run of a source's slots: the block in each slot, its shard and its place there."""
    for batch in batches:
        for number, n_blocks, n_slots, first in zip(*(c.to_pylist() for c in batch.columns)):
            slot = np.arange(first, min(n_slots, first + _SLOTS_AT_ONCE))
            draw = np.random.default_rng([seed, number]).multinomial(n_slots, [1 / shards] * shards)
            turn, index = np.divmod(slot, n_blocks)
            key = (turn + 1) * 0x5851F42D + number * 0x2545F491 + seed
            block = permute(index, np.full(len(slot), n_blocks), key)
            place = permute(slot, np.full(len(slot), 1 << 62), key)
            shard = np.searchsorted(np.cumsum(draw), slot, "right")
            columns = [np.full(len(slot), number), block, shard.astype(np.int32), place, turn.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["number", "block", "shard", "place", "turn"])


def _copy_number(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> Column:
    """Tells rows with the same id apart, from 0; equal rows may change places."""
    source = docs[source_col]
    same_id = Window.partitionBy(docs[id_col]).orderBy(source.isNull(), source, F.xxhash64(docs[text_col].cast("string")))
    return F.row_number().over(same_id) - 1


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 128,
    shards: int = 16,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents with their shares, and the pieces of the mix.

    The first table has doc_id, size (words), source_size, target (both of the source), and
    number and start, which tell the document's source and place in its stream. The second
    has a row for each piece of a document in a block that the mix takes: number, start,
    doc_id, copy (tells rows with the same id apart), first_word and n_words (of the document),
    shard, place (blocks of a shard stand in this order), block and turn (0 where the block is
    taken for the first time).

    Sources are numbered by code point, null last, and weigh ``weights`` in turn; see
    :func:`source_targets`. No word is taken more than ``most_repeats`` times, and a source's
    words come within about half a block of its target. The same rows give the same mix.
    Texts without words take no part. The last block of a source may be shorter. Each row is
    a document of its own, also if its id or all of it occurs again.
    """
    spark = docs.sparkSession
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        docs[source_col].alias("source"),
        count_words(docs[text_col]).alias("size"),
        _copy_number(docs, id_col, source_col, text_col).alias("copy"),
    )
    placed = running_totals(rows, [F.col("source").isNull(), F.col("source"), F.col("doc_id"), F.col("copy")], "size")
    sums = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("source_start"))
    numbered = running_totals(sums.withColumn("one", F.lit(1)), [F.col("source").isNull(), F.col("source")], "one")
    sources = numbered.withColumnRenamed("before", "number").drop("one")
    sources = materialize(source_targets(sources, weights, total_share, most_repeats), spark, "sources")

    joined = placed.join(sources, placed.source.eqNullSafe(sources.source))
    shares = joined.select("doc_id", "copy", "size", "source_size", "target", "number", (F.col("before") - F.col("source_start")).alias("start"))
    shares = materialize(shares, spark, "shares")

    n_blocks = F.ceil(F.col("source_size") / block_words)
    n_slots = F.round(F.col("target") / F.col("source_size") * n_blocks).cast("long")
    runs = (
        sources.where("source_size > 0 and target > 0")
        .select("number", n_blocks.alias("n_blocks"), n_slots.alias("n_slots"))
        .where("n_slots > 0")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(_SLOTS_AT_ONCE).cast("long"))).alias("first"))
    )
    slots = runs.repartition("number", "first").mapInArrow(
        lambda b: _deal_slots(b, shards, seed), "number long, block long, shard int, place long, turn int"
    )

    end = F.col("start") + F.col("size")
    cut = shares.where("size > 0").select(
        "number", "start", "doc_id", "copy", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block")
    )
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    pieces = cut.select(
        "number",
        "start",
        "doc_id",
        "copy",
        "block",
        (first - F.col("start")).alias("first_word"),
        (F.least(F.col("end"), (F.col("block") + 1) * block_words) - first).alias("n_words"),
    )
    # Here and below, stored tables look small enough to broadcast, as they compress well, but grow with the corpus.
    return shares, pieces.hint("merge").join(slots, ["number", "block"])


def taken_words(shares: DataFrame, mix: DataFrame) -> DataFrame:
    """``shares`` with ``taken``: the words that the mix takes of each document, repeats counted."""
    taken = mix.groupBy("number", "start").agg(F.sum("n_words").alias("n"))
    joined = shares.hint("merge").join(taken, ["number", "start"], "left")
    # A text without words has the same start as the next one.
    return joined.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("n", F.lit(0))).otherwise(0).cast("long")).drop("n")


def mixed_documents(
    docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``docs`` as the mix takes them: a row for each turn in which blocks with a document's words are taken.

    The text is cut to these words, with a line break where words between them are missing.
    Other columns stay as they are. Documents that the mix doesn't take, and those without an
    id, are left out. ``docs`` must be the rows from which the mix was made.
    """
    import re

    word = re.compile(rb"[^\x20\x09-\x0D]+")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), pieces.to_pylist()):
            ranges: list[list[int]] = []
            for s in sorted(spans, key=lambda s: s["first_word"]):
                if ranges and ranges[-1][1] == s["first_word"]:
                    ranges[-1][1] += s["n_words"]
                else:
                    ranges.append([s["first_word"], s["first_word"] + s["n_words"]])
            at = [m.span() for m in word.finditer(text)]
            whole = ranges == [[0, len(at)]]
            kept = text if whole else b"\n".join(text[at[a][0] : at[b - 1][1]] for a, b in ranges)
            out.append(kept.decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    # One row for each id, with the pieces of all its copies and turns, so that the join needs the id only.
    turns = mix.groupBy("doc_id", "copy", "turn").agg(F.collect_list(F.struct("first_word", "n_words")).alias("pieces"))
    taken = turns.groupBy(F.col("doc_id").alias("__taken_id")).agg(F.collect_list(F.struct("copy", "pieces")).alias("__turns"))
    taken = materialize(taken, docs.sparkSession, "taken_pieces")
    numbered = docs.withColumn("__copy", _copy_number(docs, id_col, source_col, text_col))
    joined = numbered.hint("merge").join(taken, numbered[id_col] == taken["__taken_id"])
    own = F.filter("__turns", lambda t: t["copy"] == F.col("__copy"))
    rows = joined.select(*docs.columns, F.explode(own).alias("__turn"))
    texts = {text_col: cut(rows[text_col].cast("binary"), F.col("__turn.pieces"))}
    return rows.select(*(texts[c].alias(c) if c in texts else rows[c] for c in docs.columns))

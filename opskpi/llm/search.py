"""Ranking documents for short texts by the words they share, straight from the texts.

An Aho-Corasick automaton of the words of all queries, each guarded by a blank on both sides, runs
over every document and counts how often each word occurs. Nothing is kept of the documents: one
scan counts in how many of them each word occurs, and another scores them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import batch_slices
from .contamination import WORD_BYTES, normal_words

# Words of queries in one automaton (about 300 bytes for each different one); more queries are searched for in turns.
MAX_QUERY_WORDS = 500_000
# Scores worked out at a time.
_MAX_SCORES = 2_000_000


class QueryWords:
    """The automaton of some queries' words, and for each word the queries that hold it and how often."""

    def __init__(self, queries: list[tuple[object, list[bytes]]]):
        from ahocorasick import Automaton

        self.ids = [q for q, _ in queries]
        numbers: dict[bytes, int] = {}
        held = [(numbers.setdefault(w, len(numbers)), i, n) for i, (_, words) in enumerate(queries) for w, n in Counter(words).items()]
        self.n_words = len(numbers)
        word, query, times = np.array(held, np.int64).reshape(-1, 3).T
        order = np.argsort(word, kind="stable")
        self.query, self.times = query[order], times[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=self.n_words))])
        self.automaton = Automaton()
        for w, number in numbers.items():
            self.automaton.add_word(f" {w.decode('latin-1')} ", number)
        if numbers:
            self.automaton.make_automaton()

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text; and text, word and number of occurrences for each query word found in it."""
        lengths, hits = [], []
        for i, text in enumerate(texts.to_pylist()):
            plain = (text or b"").translate(WORD_BYTES)
            words = plain.split()
            lengths.append(len(words))
            if words and self.n_words:
                # Latin letters stand for the bytes, so that a place in the text is a byte.
                found = map(itemgetter(1), self.automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
                hits.append(np.fromiter(found, np.int64) + i * self.n_words)
        keys, times = np.unique(np.concatenate([np.zeros(0, np.int64), *hits]), return_counts=True)
        return np.array(lengths, np.int64), keys // max(1, self.n_words), keys % max(1, self.n_words), times


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[QueryWords]:
    """Queries with at most about MAX_QUERY_WORDS words in all; the driver holds one such block at a time."""
    block, n = [], 0
    for query, text in queries.select(id_col, queries[text_col].cast("string")).toLocalIterator():
        block.append((query, normal_words(text.encode() if text is not None else None)))
        n += len(block[-1][1])
        if n >= MAX_QUERY_WORDS:
            yield QueryWords(block)
            block, n = [], 0
    if block:
        yield QueryWords(block)


def _statistics(texts: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and for each query word the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_words = np.zeros(shared.value.n_words, np.int64), 0, 0
        for batch in batch_slices(batches, "text"):
            lengths, _, word, _ = shared.value.count(batch.column("text"))
            held += np.bincount(word, minlength=len(held))
            n_docs, n_words = n_docs + int((lengths > 0).sum()), n_words + int(lengths.sum())
        word = np.flatnonzero(held)
        keys, sums = np.concatenate([[-2, -1], word]), np.concatenate([[n_docs, n_words], held[word]])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], names=["word", "n"])

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    sums = {r.word: r.n for r in rows}
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(shared.value.n_words)], np.int64)


def _best(found: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` best rows of each query among rows of query, score, missing id and id."""
    found = found[np.lexsort((found[:, 3], found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < most]


def _scored(texts: DataFrame, shared, n_docs: int, n_words: int, weights: np.ndarray, most: int) -> DataFrame:
    """The best documents of each task for each query."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, best = shared.value, np.zeros((0, 4), np.int64)
        n_queries = len(words.ids)
        bar = np.zeros(n_queries, np.int64)  # a score that enough documents of this task reach
        for batch in batch_slices(batches, "text"):
            lengths, text, word, times = words.count(batch.column("text"))
            ids = batch.column("doc_id")
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            scale = np.array([75 + 25 * n * n_docs // n_words for n in lengths.tolist()] if n_words else [], np.int64)
            gain = weights[word] * (1_000_000_000 * times // (1000 * times + 12 * scale[text]))
            step = max(1, _MAX_SCORES // n_queries)
            for start in range(0, len(lengths), step):
                a, b = np.searchsorted(text, [start, start + step])
                n = (words.ends[word[a:b] + 1] - words.ends[word[a:b]]).astype(np.int64)
                # Each word found stands once for each query that holds it; in runs, so that memory stays bounded.
                scores = np.zeros(min(step, len(lengths) - start) * n_queries, np.int64)
                runs = np.flatnonzero(np.diff(np.cumsum(n) // _MAX_SCORES, prepend=-1))
                for i, j in zip(runs, [*runs[1:], len(n)]):
                    held = np.repeat(words.ends[word[a:b][i:j]] - np.cumsum(n[i:j]) + n[i:j], n[i:j]) + np.arange(n[i:j].sum())
                    place = np.repeat(text[a:b][i:j] - start, n[i:j]) * n_queries + words.query[held]
                    np.add.at(scores, place, np.repeat(gain[a:b][i:j], n[i:j]) * words.times[held])
                doc, query = np.nonzero((scores > 0).reshape(-1, n_queries) & (scores.reshape(-1, n_queries) >= bar))
                rows = np.stack([query, scores.reshape(-1, n_queries)[doc, query], missing[start + doc], ids[start + doc]], 1)
                best = _best(np.concatenate([best, rows]), most)
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=n_queries) == most)
                bar[full] = best[np.searchsorted(best[:, 0], full, "right") - 1, 1]
        columns = [pa.array(best[:, 0]), pa.array(best[:, 3], mask=best[:, 2] > 0), pa.array(best[:, 1])]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return texts.mapInArrow(score, "query long, doc_id long, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    most: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``most`` best documents for each query with a score above 0: the query's id, rank from 1, doc_id and score.

    Words are runs of ASCII letters and digits and other characters, A-Z in lower case. Rare words
    weigh more, repeats add less and less, and long documents need more of them. All scores are
    whole numbers, so they are the same on any machine; equal ones are ranked by id, documents
    without one last. Every row is a document of its own, also if ids or texts repeat, and every
    query row gets its own ranks. Null and empty texts match nothing. Scores stay exact up to 2^63.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("binary").alias("text"))
    id_type = queries.schema[query_id_col].dataType.simpleString()
    schema = f"`{query_id_col}` {id_type}, rank int, doc_id long, score long"
    ranked = spark.createDataFrame([], schema)
    for words in _query_blocks(queries, query_id_col, query_text_col):
        shared = spark.sparkContext.broadcast(words)
        n_docs, n_words, held = _statistics(texts, shared)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        found = _scored(texts, shared, n_docs, n_words, weights, most)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        ids = spark.createDataFrame(list(enumerate(words.ids)), f"query long, id {id_type}")
        ranked = ranked.unionByName(best.join(ids, "query").select(F.col("id").alias(query_id_col), "rank", "doc_id", "score"))
    return ranked

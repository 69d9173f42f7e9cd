"""Ranked search against scoring every document for every query. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from opskpi.llm import search
from opskpi.llm.search import rank_documents

RNG = random.Random(9)
WORDS = ["tree", "Tree", "stone", "the", "the", "the", "é", "x\x1cy", "a_b", "7", "tre", "trees"]
TEXTS = [None, "", "...", "the", "the the", "the", "tree-stone", *(" ".join(RNG.choices(WORDS, k=RNG.randint(1, 40))) for _ in range(80)), "the tree " * 20_000]
QUERIES = [(1, "the tree"), (2, None), (3, "unknown"), (4, "The the STONE é 7"), (4, "a"), (None, "trees"), (6, "...")]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def by_scoring_all(rows, most):
    counts = [(i, Counter(terms(text))) for i, text, *_ in rows]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for query, text in QUERIES:
        scores = []
        for i, c in counts:
            m = 100 - 25 + 25 * c.total() * n_docs // total
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in other for _, other in counts) + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        ranked = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:most]
        found += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(ranked, 1)]
    return Counter(found)


@pytest.fixture(scope="module")
def rows():
    """Texts with repeated rows, repeated ids and missing ones, and columns named like those used inside."""
    return [(None if i % 17 == 5 else i % 60, text, "query", 1) for i, text in enumerate(TEXTS + TEXTS[:30])]


@pytest.fixture(scope="module")
def tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, query string, score int").repartition(5).cache()
    return docs, spark.createDataFrame(QUERIES, "item_id long, text string")


@pytest.mark.parametrize("most", [3, 500])
def test_ranks_equal_those_of_scoring_every_document(tables, rows, most):
    assert Counter(map(tuple, rank_documents(*tables, most=most).collect())) == by_scoring_all(rows, most)


def test_blocks_of_queries_and_scores_change_nothing(tables, rows, monkeypatch):
    monkeypatch.setattr(search, "MAX_QUERY_WORDS", 2)
    expected = by_scoring_all(rows, 20)
    assert Counter(map(tuple, rank_documents(*tables).collect())) == expected


def test_empty_tables(tables):
    docs, queries = tables
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
    assert rank_documents(docs.where("text is null"), queries).count() == 0

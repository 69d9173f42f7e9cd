"""Phrase mining against counting every phrase. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from opskpi.llm import phrases
from opskpi.llm.phrases import collocations, frequent_phrases

RNG = random.Random(5)
WORDS = ["new", "york", "New", "the", "of", "und", "é", "a\x1cb", "x", "city", "hall"]
ODD = [None, "", " \t", ".,;", "new york city hall new york" + " city" * 7, "York.new", "a" * 100, "new york " * 4_000 + ". of the"]


@pytest.fixture(scope="module")
def rows():
    """Odd texts and random ones, some of them repeated, in three languages and without one."""
    texts = ODD + ["".join(RNG.choice(WORDS) + RNG.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(RNG.randint(1, 60))) for _ in range(150)]
    texts += texts[20:50]
    return [(i % 50 or None, t, ["en", "de", None, "und"][i % 4], 5, "p") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, phrase string").repartition(4).cache()


def plain_counts(rows):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, least, most):
    found = set()
    for lang, counts in plain_counts(rows).items():
        n, scored = counts[""], []
        often = {p: a for p, a in counts.items() if " " in p and a >= least}
        hidden = {inner for p, a in often.items() for inner in often if f" {inner} " in f" {p} " and inner != p and a >= often[inner]}
        for phrase, a in often.items():
            words = phrase.split(" ")
            cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((1000 * a * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            if phrase not in hidden:
                scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return found


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_every_frequent_phrase_is_counted_whatever_the_sample_holds(docs, rows, share, monkeypatch):
    monkeypatch.setattr(phrases, "_SLICE_BYTES", 10_000)
    got = {(r.lang, bytes(r.phrase).decode()): r.n for r in frequent_phrases(docs, 9, share).collect()}
    assert got == {(lang, p): n for lang, counts in plain_counts(rows).items() for p, n in counts.items() if n >= 9}


@pytest.mark.parametrize("most", [12, 2000])
def test_collocations_equal_plain_ones(docs, rows, most):
    got = [tuple(r) for r in collocations(docs, 6, most).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_collocations(rows, 6, most)


def test_tables_without_words(docs):
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("text is null or text = ''")).count() == 0
